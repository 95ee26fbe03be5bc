"""Mix sources to target weights by a hash threshold per source.

Every document has a fixed hash. A source's target is met by whole passes over the
source plus the documents whose hash lies below a threshold. The threshold comes from
histograms of words by source and hash bucket: the bucket in which the running sum
crosses the budget is the only one refined by the next bits, so no document is sorted
and the decision is one comparison per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkrec.operators.splits import positions_in_order
from sparkrec.session import scratch_path
from sparkrec.sources.tables import table_path

HASH_BITS = 60
LEVEL_BITS = 10
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of words of a text; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources, by code point with null last, the ``weights`` in turn."""
    ranked = positions_in_order(sources.withColumn("_g", F.lit(0)), ["_g"],
                                [F.col("source").asc_nulls_last()])
    values = F.array(*[F.lit(float(w)) for w in weights])
    return ranked.withColumn("weight", F.element_at(
        values, (F.col("_pos") % len(weights) + 1).cast("int"))).drop("_pos", "_g")


def capped_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target``: each source's part of the budget by weight, within its cap.

    The budget is ``share`` of all words. A target stops at ``max_epochs`` times its
    source's size and what it cannot use is shared again by weight, until no target is
    above its cap. Only sums over the table of sources reach the driver.
    """
    cap = F.col("source_size") * float(max_epochs)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    per_weight, capped = 0.0, -1
    while True:
        at_cap = cap <= F.col("weight") * F.lit(per_weight)
        now, held, weight = sources.agg(
            F.count(F.when(at_cap, 1)), F.sum(F.when(at_cap, cap)),
            F.sum(F.when(~at_cap, F.col("weight")))).first()
        if now == capped or not weight:
            break
        capped, per_weight = now, max(per_weight, (share * total - (held or 0.0)) / weight)
    full = F.lit(not weight)
    return sources.withColumn("target", F.when(full, cap).otherwise(
        F.least(cap, F.col("weight") * F.lit(per_weight))))


def hash_thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source, the hash below which documents of about ``rest`` words lie.

    ``sizes`` has source, size and hash; ``budgets`` has source and rest, less than the
    source's size. The result is within half a document of the budget, as near as
    whole documents allow. Documents with equal hashes stay together.
    """
    shift = HASH_BITS
    open_ = budgets.select("source", "rest", F.lit(0).cast("long").alias("low"))
    done = None
    while shift > 0:
        shift -= LEVEL_BITS
        o = open_.select(F.col("source").alias("s"), "rest", "low")
        inside = sizes.join(o, F.col("source").eqNullSafe(F.col("s")) & (
            F.shiftright("hash", shift + LEVEL_BITS) == F.shiftright("low", shift + LEVEL_BITS)))
        bucket = F.shiftright("hash", shift)
        sums = inside.groupBy("source", "rest", bucket.alias("bucket")).agg(
            F.sum("size").alias("words"), F.min("hash").alias("first"), F.max("hash").alias("last"))
        upto = Window.partitionBy("source").orderBy("bucket").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        crossing = (sums.withColumn("upto", F.sum("words").over(upto))
                    .filter((F.col("upto") > F.col("rest")) &
                            (F.col("upto") - F.col("words") <= F.col("rest")))
                    .withColumn("rest", F.col("rest") - (F.col("upto") - F.col("words"))))
        path = scratch_path(sizes.sparkSession, "mix-level")
        crossing.write.parquet(path)
        crossing = sizes.sparkSession.read.parquet(path)
        # one hash left in the bucket: take it if that comes nearer to the budget
        single = F.col("first") == F.col("last")
        ended = crossing.filter(single).select("source", (
            F.col("first") + F.when(2 * F.col("rest") > F.col("words"), 1).otherwise(0)
        ).alias("threshold"))
        done = ended if done is None else done.unionByName(ended)
        open_ = crossing.filter(~single).select(
            "source", "rest", F.shiftleft("bucket", shift).alias("low"))
        if open_.isEmpty():
            break
    return done


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5,
                max_epochs: float = 2.0) -> DataFrame:
    """Add how often the mix takes each document.

    Adds ``size`` (words), ``source_size``, ``target`` (words, of the whole source) and
    ``copies`` (0 up to the rounded-up ``max_epochs``). A null source is a source of its
    own, null and empty texts have size 0, repeated rows count as rows and are taken or
    left together, and an empty table gives an empty result. Other columns stay.
    """
    spark = docs.sparkSession
    key = F.coalesce(F.xxhash64(F.lit(11), F.col("doc_id").cast("string")), F.lit(0))
    hashed = docs.withColumns({"size": word_count("text"),
                               "hash": key.bitwiseAND((1 << HASH_BITS) - 1)})
    path = scratch_path(spark, "mix-sizes")
    hashed.select("source", "size", "hash").write.parquet(path)
    sizes = spark.read.parquet(path)
    path = scratch_path(spark, "mix-sources")
    cyclic_weights(sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
                   weights).write.parquet(path)
    targets = capped_targets(spark.read.parquet(path), share, max_epochs)
    targets = targets.withColumn("passes", F.coalesce(
        F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)))
    budgets = targets.select("source", (F.col("target") - F.col("passes") * F.col("source_size"))
                             .alias("rest")).filter("rest > 0")
    limits = hash_thresholds(sizes, budgets).withColumnRenamed("source", "s")
    plan = (targets.join(limits, F.col("source").eqNullSafe(F.col("s")), "left")
            .select(F.col("source").alias("_source"), "source_size", "target", "passes",
                    F.coalesce("threshold", F.lit(0)).alias("_threshold")))
    return (hashed.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", (F.col("passes") + F.when(F.col("hash") < F.col("_threshold"), 1)
                                   .otherwise(0)).cast("int"))
            .drop("_source", "_threshold", "passes", "hash"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents: per document its size and the words the mix takes of it.

    Sources weigh 5, 2 and 1 in turn and share one and a half times all words; no source
    is repeated more than twice.
    """
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("copies")).alias("taken"))
