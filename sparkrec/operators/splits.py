"""Seeded sampling, train/test splits, batch assignment and negative sampling.

Every random choice is a hash of the row's values and a seed, so a rerun (or a
task retried after an executor is lost) makes the same choice, and no driver
state is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.functions.core import uniform01
from sparkrec.session import ensure_checkpoint_dir, saved


def subsample(df: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw hashes all of the row's values with the seed: the same seed keeps
    the same rows, and identical rows share their draw.
    """
    return df.where(uniform01(seed, *df.columns) < fraction)


def random_split(df: DataFrame, train_fraction: float = 0.8, seed: int = 29,
                 split_col: str = "split") -> DataFrame:
    """Add ``split``: 'train' with probability ``train_fraction``, else 'test'.

    Uses a seed different from :func:`subsample`'s so the two draws are independent.
    """
    u = uniform01(seed, *df.columns)
    return df.withColumn(split_col, F.when(u < train_fraction, "train").otherwise("test"))


def approx_cutoff(df: DataFrame, col: str = "ts", q: float = 0.8,
                  accuracy: int = 10_000) -> Column:
    """Scalar subquery: an approximate ``q`` quantile of ``col`` (rank error about 1/accuracy).

    ``percentile_approx`` merges per-partition sketches, so it never gathers the
    column in one place; the value is computed once and inlined into the plan.
    """
    return df.select(F.percentile_approx(col, q, accuracy)).scalar()


def time_split(df: DataFrame, q: float = 0.8, accuracy: int = 10_000, col: str = "ts",
               split_col: str = "split") -> DataFrame:
    """Split at an approximate ``q`` quantile of time: ``ts <= cutoff`` is train."""
    cutoff = approx_cutoff(df, col, q, accuracy)
    return (df.withColumn("cutoff", cutoff.cast("long"))
            .withColumn(split_col, F.when(F.col(col) <= F.col("cutoff"), "train").otherwise("test")))


def exact_cutoff(df: DataFrame, col: str = "ts", q: float = 0.8) -> Column:
    """Scalar subquery: the smallest value c with at least ``q`` of rows at or below c.

    ``col`` holds whole seconds. Rows are counted per day first; only the times of the day
    that holds the cutoff are then counted one by one, so no task sees all distinct times.
    """
    upto = F.sum("n").over(Window.orderBy("key").rowsBetween(Window.unboundedPreceding, 0))
    times = df.where(F.col(col).isNotNull()).select(F.col(col).alias("t"))
    day = F.floor(F.col("t") / 86_400)
    days = (times.groupBy(day.alias("key")).agg(F.count("*").alias("n")).withColumn("upto", upto)
            .withColumn("wanted", q * F.sum("n").over(Window.partitionBy())))
    found = (days.where(F.col("upto") >= F.col("wanted")).orderBy("key").limit(1)
             .select(F.col("key").alias("day"), "wanted", (F.col("upto") - F.col("n")).alias("before")))
    seconds = (times.join(F.broadcast(found), day == F.col("day")).groupBy(
        F.col("t").alias("key"), "wanted", "before").agg(F.count("*").alias("n")).withColumn("upto", upto))
    return seconds.where(F.col("before") + F.col("upto") >= F.col("wanted")).agg(F.min("key")).scalar()


def positions_in_order(df: DataFrame, group: list[str], order: list[Column],
                       num_partitions: int | None = None) -> DataFrame:
    """Add ``_pos``: the 0-based position of each row within its group in ``order``.

    Works without putting a group into one task: rows are range-partitioned on
    (group, order) so even a single huge group spreads over many partitions,
    each partition is sorted, and a row's position is its index inside the
    partition plus the rows of its group in earlier partitions. The tagged rows
    are checkpointed to the shared checkpoint folder so the partition ids used
    for the offsets and for the rows are the same ones, even after a retry.
    ``order`` should make rows unique, or tie only rows that are interchangeable.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group] + list(order)
    tagged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    tagged = tagged.checkpoint(eager=True)
    parts = tagged.groupBy(*group, "_pid").agg(F.count(F.lit(1)).alias("_cnt"),
                                               F.min("_local").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    out = tagged.join(offsets.select(*group, "_pid", "_offset", "_first"), [*group, "_pid"])
    return out.withColumn("_pos", F.col("_offset") + F.col("_local") - F.col("_first")).drop(
        "_pid", "_local", "_offset", "_first")


#: Equal ranges of the order's hash, as a power of two. Each is sorted by itself.
RANGE_BITS = 12


def assign_batches(df: DataFrame, size: int = 128, shards: int = 1, seed: int = 31,
                   drop_last: bool = False) -> DataFrame:
    """Shuffle rows with a seed and cut each shard into batches of ``size`` rows.

    Adds ``shard`` (0..shards-1), ``batch`` (0, 1, ... within the shard) and
    ``position`` (0..size-1 within the batch). The order is a hash of the row's
    values and the seed, so identical rows are interchangeable. With ``drop_last`` the
    incomplete last batch of each shard is removed.

    Hashes spread evenly, so equal ranges of them hold about as many rows. A row's
    place is its rank in its range plus the rows of the ranges before. The rows are
    kept as a table first, as they are read twice, and are then shuffled once.
    """
    cols = df.columns
    h, tie = (F.xxhash64(F.lit(s), *[F.col(c) for c in cols]) for s in (seed, seed + 2))
    shard = F.pmod(F.xxhash64(F.lit(seed + 1), *[F.col(c) for c in cols]), F.lit(shards)).cast("int")
    keyed = saved(df.withColumns({"shard": shard, "_h": h}), "shuffled-rows").withColumn(
        "_range", F.shiftright("_h", 64 - RANGE_BITS))
    before = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = keyed.groupBy("shard", "_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "shard", "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy("shard")).alias("_total"))
    rank = F.row_number().over(Window.partitionBy("shard", "_range").orderBy("_h", tie))
    place = F.col("_before") + F.col("_rank") - 1
    out = keyed.withColumn("_rank", rank).join(F.broadcast(ranges), ["shard", "_range"]).withColumns({
        "batch": F.floor(place / size).cast("long"),
        "position": F.pmod(place, F.lit(size)).cast("int"),
    })
    if drop_last:
        out = out.where(F.col("batch") < F.floor(F.col("_total") / size))
    return out.select(*cols, "shard", "batch", "position")


def sample_negatives(df: DataFrame, slots: list[str], n_items: Column | int, seed: int = 41,
                     prefix: str = "neg_item_", suffixes: list[str] | None = None) -> DataFrame:
    """For each slot column add a random item id in 1..n other than the slot's id.

    A null slot gives 0 (padding). The draw is uniform over the allowed ids: pick r in
    1..n-1 and step over the slot's own id, or in 1..n if that lies outside 1..n.
    """
    n = F.lit(n_items) if isinstance(n_items, int) else n_items
    suffixes = suffixes or [str(i + 1) for i in range(len(slots))]
    new = {}
    for slot, suffix in zip(slots, suffixes):
        h = F.xxhash64(F.lit(seed), F.lit(slot), *[F.col(c) for c in df.columns])
        r = F.pmod(h, n - 1) + 1
        pick = F.when(~F.col(slot).between(1, n), F.pmod(h, n) + 1).when(r >= F.col(slot), r + 1).otherwise(r)
        new[f"{prefix}{suffix}"] = F.when(F.col(slot).isNull(), F.lit(0)).otherwise(pick).cast("long")
    return df.withColumns(new)
