"""Item sequences, item2vec training, embedding files and neighbour search.

* :func:`item_sequences` - liked items per user in numeric time order.
* :func:`train_item2vec` - skip-gram Word2Vec (MLlib) over those sequences.
* :func:`parse_vector_lines` / :func:`vector_lines` - the ``id:v1 ... vN`` file format.
* :func:`similar_items` - exact top-k cosine neighbours of every item, computed
  over pairs of item blocks so that no all-pairs table is ever materialised and
  no block holds more than ``block_size`` items.
* :func:`nearest_exact` / :func:`lsh_buckets` / :func:`nearest_lsh` - Euclidean
  neighbours of a query vector, exactly or through random-projection hashing.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.operators.splits import positions_in_order

DIM = 10
# Default query vector of the nearest-item search, in order.
DEFAULT_QUERY = [0.795, 0.583, 1.120, 0.850, 0.174, -0.839, -0.0633, 0.249, 0.673, -0.237]

_NUM = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"


def item_sequences(ratings: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Per user with a liked row: ``items`` (liked ids by ts then item_id) and ``items_text``.

    Map-side partial aggregation collects each user's (ts, item) pairs per task,
    so the shuffle carries compact lists; the sort is per user.
    """
    liked = ratings.where((F.col("rating") >= threshold) & F.col("item_id").isNotNull()
                          & F.col("ts").isNotNull())
    seqs = liked.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("ts", "item_id"))).alias("_pairs"))
    items = F.transform("_pairs", lambda p: p["item_id"])
    return seqs.select("user_id", items.alias("items"),
                       F.array_join(items.cast("array<string>"), " ").alias("items_text"))


def training_chunks(ratings: DataFrame, threshold: float = 3.5, length: int = 1_000) -> DataFrame:
    """``user_id, items``: each user's liked items in time order, cut into lists of bounded length.

    Word2Vec itself looks at no more than 1,000 items at a time, so the cut changes no context, and
    a user with many rows never becomes one list in one task.
    """
    liked = ratings.where((F.col("rating") >= threshold) & F.col("item_id").isNotNull()
                          & F.col("ts").isNotNull()).select("user_id", "ts", "item_id")
    placed = positions_in_order(liked, ["user_id"], [F.col("ts"), F.col("item_id")])
    return placed.groupBy("user_id", F.floor(F.col("_pos") / length).alias("_chunk")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_pos", "item_id"))), lambda p: p["item_id"]).alias("items")
    ).drop("_chunk")


def train_item2vec(sequences: DataFrame, dim: int = DIM, window: int = 5, iters: int = 10,
                   min_count: int = 5, seed: int = 42, partitions: int = 1):
    """Fit skip-gram Word2Vec on ``items`` (as tokens). Returns the MLlib model.

    ``partitions`` > 1 trains on several executors at once (MLlib averages the
    partial models after each iteration); 1 matches single-stream training.
    """
    from pyspark.ml.feature import Word2Vec

    tokens = sequences.select(F.col("items").cast("array<string>").alias("tokens"))
    w2v = Word2Vec(vectorSize=dim, windowSize=window, maxIter=iters, minCount=min_count,
                   seed=seed, numPartitions=partitions, inputCol="tokens", outputCol="_v")
    return w2v.fit(tokens)


def model_vectors(model) -> DataFrame:
    """The model's vectors as ``item_id long, vector array<double>``."""
    from pyspark.ml.functions import vector_to_array

    return model.getVectors().select(F.col("word").cast("long").alias("item_id"),
                                     vector_to_array("vector").alias("vector"))


def vector_lines(vectors: DataFrame) -> DataFrame:
    """Render ``id:v1 v2 ... vN`` text lines (column ``value``), one per item."""
    return vectors.select(F.concat(F.col("item_id").cast("string"), F.lit(":"),
                                   F.array_join(F.col("vector").cast("array<string>"), " "))
                          .alias("value"))


def write_vector_file(vectors: DataFrame, path: str) -> None:
    """Write the embedding file as text lines, replacing earlier output, in parallel."""
    vector_lines(vectors).write.mode("overwrite").text(path)


def parse_vector_lines(lines: DataFrame, dim: int = DIM) -> DataFrame:
    """Classify each ``line``: parsed ``item_id``, ``vector`` and a ``reason`` when invalid."""
    t = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    has_colon = F.instr(t, ":") > 0
    id_text = F.substring_index(t, ":", 1)
    rest = F.expr("substr(regexp_replace(line, '^\\\\s+|\\\\s+$', ''), "
                  "instr(regexp_replace(line, '^\\\\s+|\\\\s+$', ''), ':') + 1)")
    parts = F.split(rest, " ", -1)
    values_ok = F.forall(parts, lambda p: p.rlike(f"^{_NUM}$"))
    vector = F.transform(parts, lambda p: p.try_cast("double"))
    reason = (F.when(t == "", "empty")
              .when(~has_colon, "id")
              .when(~id_text.rlike(r"^\d+$") | id_text.try_cast("long").isNull(), "id")
              .when((F.size(parts) != dim) | F.array_contains(parts, ""), "count")
              .when(F.exists(parts, lambda p: F.lower(p).rlike("nan|inf")), "value")
              .when(~values_ok, "value")
              .when(F.exists(vector, lambda x: x.isNull() | (F.abs(x) == float("inf"))), "value"))
    return lines.select(
        "line",
        F.when(reason.isNull(), id_text.cast("long")).alias("item_id"),
        F.when(reason.isNull(), vector).alias("vector"),
        F.when(reason.isNull(), t).alias("_text"),
        reason.alias("reason"),
    )


def load_vectors(lines: DataFrame, dim: int = DIM) -> tuple[DataFrame, DataFrame]:
    """Valid vectors (one row per id) and quarantined lines with a reason.

    Identical repeated lines give one row; an id with two different valid lines
    is rejected entirely (both lines go to quarantine).
    """
    parsed = parse_vector_lines(lines, dim)
    valid = parsed.where(F.col("reason").isNull())
    per_id = valid.groupBy("item_id").agg(
        F.count_distinct("_text").alias("_variants"),
        F.first("vector").alias("vector"))
    good = per_id.where(F.col("_variants") == 1).select("item_id", "vector")
    conflicts = (valid.join(per_id.where(F.col("_variants") > 1).select("item_id"), "item_id")
                 .select("line", F.lit("conflict").alias("reason")))
    bad = parsed.where(F.col("reason").isNotNull()).select("line", "reason").unionByName(conflicts)
    return good, bad


def dot(a: str | Column, b: str | Column) -> Column:
    """Dot product of two equal-length double arrays."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, v: s + v)


def norm(a: str | Column) -> Column:
    return F.sqrt(dot(a, a))


def euclidean(a: str | Column, q: Sequence[float]) -> Column:
    a = F.col(a) if isinstance(a, str) else a
    qa = F.array(*[F.lit(float(v)) for v in q])
    return F.sqrt(F.aggregate(F.zip_with(a, qa, lambda x, y: (x - y) * (x - y)),
                              F.lit(0.0), lambda s, v: s + v))


def nearest_exact(vectors: DataFrame, query: Sequence[float] = DEFAULT_QUERY,
                  k: int = 5) -> DataFrame:
    """The ``k`` items closest to ``query`` by Euclidean distance, ties by smaller id.

    A distributed top-k: each task keeps its best k rows before the final merge.
    """
    dist = vectors.select("item_id", euclidean("vector", query).alias("distance"))
    top = dist.orderBy("distance", "item_id").limit(k)
    w = Window.partitionBy().orderBy("distance", "item_id")
    return top.select(F.row_number().over(w).alias("rank"), "item_id", "distance")


def _top_k_block_pairs(k: int):
    schema = "item_id long, neighbour_id long, similarity double"

    def score(batches):
        for pdf in batches:
            out = []
            for left, right in zip(pdf["left"], pdf["right"]):
                li = np.array([m["item_id"] for m in left], dtype=np.int64)
                lv = np.array([m["vector"] for m in left], dtype=np.float64)
                ri = np.array([m["item_id"] for m in right], dtype=np.int64)
                rv = np.array([m["vector"] for m in right], dtype=np.float64)
                ln = np.linalg.norm(lv, axis=1)
                rn = np.linalg.norm(rv, axis=1)
                sims = (lv @ rv.T) / np.outer(ln, rn)
                sims[li[:, None] == ri[None, :]] = -np.inf
                take = min(k, len(ri))
                # Order by similarity descending, then by smaller neighbour id.
                order = np.lexsort((np.broadcast_to(ri, sims.shape), -sims), axis=1)[:, :take]
                rows = np.repeat(li, take)
                nb = ri[order].ravel()
                sv = np.take_along_axis(sims, order, axis=1).ravel()
                keep = np.isfinite(sv)
                out.append(pd.DataFrame({"item_id": rows[keep], "neighbour_id": nb[keep],
                                         "similarity": np.clip(sv[keep], -1.0, 1.0)}))
            if out:
                yield pd.concat(out, ignore_index=True)
            else:
                yield pd.DataFrame({"item_id": pd.Series([], dtype="int64"),
                                    "neighbour_id": pd.Series([], dtype="int64"),
                                    "similarity": pd.Series([], dtype="float64")})

    return score, schema


def similar_items(vectors: DataFrame, k: int = 20, block_size: int = 2_000) -> DataFrame:
    """For every item, the ``k`` other items with the highest cosine similarity.

    Items are hashed into ``B = ceil(n / block_size)`` blocks. Each of the B*B
    block pairs is one task that scores its two blocks with a matrix product and
    keeps the best k per item; a final top-k per item merges the B candidate
    lists. Memory per task is bounded by ``block_size``; nothing goes through
    the driver but the item count. Zero-length vectors take no part.
    """
    live = vectors.where(norm("vector") > 0)
    n = live.count()
    blocks_n = max(1, math.ceil(n / block_size))
    member = F.struct("item_id", "vector")
    blocks = live.groupBy(F.pmod(F.xxhash64("item_id"), F.lit(blocks_n)).alias("blk")).agg(
        F.collect_list(member).alias("members"))
    left = blocks.select(F.col("blk").alias("lb"), F.col("members").alias("left"),
                         F.explode(F.sequence(F.lit(0), F.lit(blocks_n - 1))).alias("rb"))
    right = blocks.select(F.col("blk").alias("rb"), F.col("members").alias("right"))
    pairs = left.join(right, "rb").select("left", "right").repartition(
        min(blocks_n * blocks_n, 4096))
    score, schema = _top_k_block_pairs(k)
    cands = pairs.mapInPandas(score, schema)
    w = Window.partitionBy("item_id").orderBy(F.col("similarity").desc(), F.col("neighbour_id"))
    return (cands.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("item_id", "rank", "neighbour_id", "similarity"))


def similar_to(vectors: DataFrame, item: int, k: int = 20) -> DataFrame:
    """The ``k`` items most cosine-similar to one item; none when it has no vector."""
    anchor = vectors.where(F.col("item_id") == item).select("vector").scalar()
    cosine = F.try_divide(dot("vector", "_anchor"), norm("vector") * norm("_anchor"))
    others = vectors.where(F.col("item_id") != item).withColumn("_anchor", anchor)
    return (others.select("item_id", cosine.alias("similarity"))
            .where(F.col("similarity").isNotNull()).orderBy(F.desc("similarity"), "item_id").limit(k))


def lsh_model(vectors: DataFrame, bucket_length: float = 0.1, tables: int = 3, seed: int = 7):
    """Fit MLlib's random-projection LSH (only the dimension is taken from the data)."""
    from pyspark.ml.feature import BucketedRandomProjectionLSH
    from pyspark.ml.functions import array_to_vector

    data = vectors.select("item_id", array_to_vector("vector").alias("_v"))
    lsh = BucketedRandomProjectionLSH(inputCol="_v", outputCol="_h", bucketLength=bucket_length,
                                      numHashTables=tables, seed=seed)
    return lsh.fit(data), data


def lsh_buckets(vectors: DataFrame, bucket_length: float = 0.1, tables: int = 3,
                seed: int = 7) -> DataFrame:
    """Per item, ``buckets``: one bucket id per hash table, ``floor(x . r_t / length)``."""
    from pyspark.ml.functions import vector_to_array

    model, data = lsh_model(vectors, bucket_length, tables, seed)
    hashed = model.transform(data)
    return hashed.select("item_id", F.transform(
        "_h", lambda v: vector_to_array(v)[0].cast("long")).alias("buckets"))


def nearest_lsh(vectors: DataFrame, query: Sequence[float] = DEFAULT_QUERY, k: int = 5,
                bucket_length: float = 0.1, tables: int = 3, seed: int = 7) -> DataFrame:
    """Approximate ``k`` nearest items: candidates share a bucket with the query in some table.

    Candidates are found by an equi-join on (table, bucket) against the query's
    three buckets, then ranked by exact distance.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array

    spark = vectors.sparkSession
    model, data = lsh_model(vectors, bucket_length, tables, seed)
    q = spark.createDataFrame([(list(map(float, query)),)], "vector array<double>")
    q_hash = model.transform(q.select(array_to_vector("vector").alias("_v"))).select(
        F.posexplode(F.transform("_h", lambda v: vector_to_array(v)[0])).alias("t", "b"))
    items = model.transform(data).select("item_id", F.posexplode(
        F.transform("_h", lambda v: vector_to_array(v)[0])).alias("t", "b"))
    cands = items.join(F.broadcast(q_hash), ["t", "b"], "left_semi").select("item_id").distinct()
    scored = cands.join(vectors, "item_id").select(
        "item_id", euclidean("vector", query).alias("distance"))
    top = scored.orderBy("distance", "item_id").limit(k)
    w = Window.partitionBy().orderBy("distance", "item_id")
    return top.select(F.row_number().over(w).alias("rank"), "item_id", "distance")


def cosine_quality(vectors: DataFrame, sequences: DataFrame) -> DataFrame:
    """Mean cosine of co-liked pairs versus all pairs, as one row.

    ``co_liked``: mean cosine over pairs of items adjacent in a user's sequence
    (a join on position, never all pairs of a sequence). ``all_pairs``: mean over
    every pair of distinct items, from the summed unit vectors:
    ``(|sum u|^2 - n) / (n (n - 1))``.
    """
    unit = vectors.where(norm("vector") > 0).select(
        "item_id", F.transform("vector", lambda x: x / norm("vector")).alias("u"))
    pos = sequences.select("user_id", F.posexplode("items").alias("pos", "item_id"))
    nxt = pos.select("user_id", (F.col("pos") - 1).alias("pos"), F.col("item_id").alias("b"))
    pairs = (pos.join(nxt, ["user_id", "pos"]).where(F.col("item_id") != F.col("b"))
             .join(unit, "item_id")
             .join(unit.select(F.col("item_id").alias("b"), F.col("u").alias("ub")), "b"))
    co = pairs.agg(F.avg(dot("u", "ub")).alias("co_liked"))
    dims = unit.select(F.posexplode("u").alias("d", "x")).groupBy("d").agg(F.sum("x").alias("s"))
    sq = dims.agg(F.sum(F.col("s") * F.col("s")).alias("ss"))
    stats = unit.agg(F.count(F.lit(1)).cast("double").alias("n"))
    # One-row tables joined on a constant key: a scalar combination, not a product.
    one = F.lit(1)
    allp = (sq.withColumn("_k", one).join(stats.withColumn("_k", one), "_k")
            .select(((F.col("ss") - F.col("n")) / (F.col("n") * (F.col("n") - 1))).alias("all_pairs")))
    return co.withColumn("_k", one).join(allp.withColumn("_k", one), "_k").drop("_k")
