"""Approximate nearest neighbours by inner product over learned partitions.

The neighbour graph of a sample of vectors is cut into balanced partitions that keep
neighbours together. A softmax classifier learns which partition a vector belongs to; it
files every vector under its likeliest partition and sends each query to the several most
probable ones, where exact inner products rank the candidates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkrec.session import scratch_path
from sparkrec.sources.tables import table_path

#: Largest number of vectors, and of queries, that one task compares at a time.
BLOCK_ROWS = 8192


def valid_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector can be compared: not null or zero, all components finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.filter(F.col(vector).isNotNull() & ~bad & F.exists(vector, lambda x: x != 0))


def neighbour_graph(vectors: np.ndarray, degree: int = 10) -> np.ndarray:
    """Each vector's ``degree`` nearest others by inner product."""
    found = np.empty((len(vectors), degree), np.int64)
    for i in range(0, len(vectors), 128):
        far = -(vectors[i:i + 128] @ vectors.T)
        far[np.arange(len(far)), np.arange(i, i + len(far))] = np.inf
        found[i:i + 128] = np.argpartition(far, degree, axis=1)[:, :degree]
    return found


def balanced_partitions(vectors: np.ndarray, graph: np.ndarray, parts: int, slack: float = 1.2,
                        rounds: int = 30) -> np.ndarray:
    """Cut the graph into ``parts`` of at most ``slack`` times the mean size.

    Starts from balanced projections on principal axes; then vectors move, most pulled
    first, to the partition that holds most of their neighbours, where there is room.
    """
    n = len(vectors)
    label, groups = np.zeros(n, np.int64), [np.arange(n)]
    while len(groups) < parts:
        group = groups.pop(int(np.argmax([len(g) for g in groups])))
        centred = vectors[group] - vectors[group].mean(0)
        axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = group[np.argsort(centred @ axis, kind="stable")]
        groups += [order[:len(order) // 2], order[len(order) // 2:]]
    for p, group in enumerate(groups):
        label[group] = p
    both = np.stack([np.repeat(np.arange(n), graph.shape[1]), graph.ravel()])
    source, target = np.concatenate([both, both[::-1]], 1)
    limit = int(np.ceil(slack * n / parts))
    for _ in range(rounds):
        pull = np.bincount(source * parts + label[target], minlength=n * parts).reshape(n, parts)
        best = pull.argmax(1)
        gain = pull[np.arange(n), best] - pull[np.arange(n), label]
        size, moved = np.bincount(label, minlength=parts), 0
        for i in np.argsort(-gain, kind="stable")[:int((gain > 0).sum())].tolist():
            if size[best[i]] < limit:
                size[label[i]] -= 1
                size[best[i]] += 1
                label[i], moved = best[i], moved + 1
        if moved < n // 1000 + 1:
            break
    return label


def fit_router(vectors: np.ndarray, label: np.ndarray, parts: int, steps: int = 300) -> np.ndarray:
    """Softmax weights (the last row is the intercept) that tell a vector's partition."""
    x = np.hstack([vectors, np.ones((len(vectors), 1))])
    wanted = np.eye(parts)[label]
    weights, speed, force = (np.zeros((x.shape[1], parts)) for _ in range(3))
    for step in range(1, steps + 1):
        logits = x @ weights
        chance = np.exp(logits - logits.max(1, keepdims=True))
        slope = x.T @ (chance / chance.sum(1, keepdims=True) - wanted) / len(x) + 1e-5 * weights
        speed, force = 0.9 * speed + 0.1 * slope, 0.99 * force + 0.01 * slope ** 2
        weights -= 0.3 * speed / (1 - 0.9 ** step) / (np.sqrt(force / (1 - 0.99 ** step)) + 1e-9)
    return weights


def fit_partitions(rows: DataFrame, max_rows: int, parts: int) -> tuple[np.ndarray, float]:
    """Router and length scale from at most ``max_rows`` vectors, picked by a hash of their id.

    Equal vectors count once, so that repeats don't fill a partition by themselves.
    """
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(max_rows).select("vector").toPandas()
    if not len(sample):
        return np.zeros((1, 1)), 1.0
    vectors = np.unique(np.stack(sample["vector"].to_numpy()).astype(np.float64), axis=0)
    scale = float(np.sqrt((vectors ** 2).sum(1).mean()))
    vectors /= scale
    parts = max(1, min(parts, len(vectors) // 50))
    if parts == 1:
        return np.zeros((vectors.shape[1] + 1, 1)), scale
    label = balanced_partitions(vectors, neighbour_graph(vectors), parts)
    return fit_router(vectors, label, parts), scale


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = 20, parts: int = 32,
                       probes: int = 24, max_fit_rows: int = 20_000) -> DataFrame:
    """Each query's ``k`` nearest rows by inner product: query_id, rank, id and score.

    Both tables have ``id`` and ``vector``; a query is not its own neighbour. Ties go to the
    smaller id. Rows with null, zero or non-finite vectors take no part, rows that repeat
    an id count once each, and an empty table gives no rows. Partitions are compared in
    blocks of bounded size, whatever share of the rows a partition holds.
    """
    spark = rows.sparkSession
    rows, queries = valid_vectors(rows, "vector"), valid_vectors(queries, "vector")
    shared = spark.sparkContext.broadcast(fit_partitions(rows, max_fit_rows, parts))

    def route(count: int):
        def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weights, scale = shared.value
            for batch in batches:
                if not len(batch):
                    continue
                column = batch.column("vector")
                x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                x = x.reshape(len(batch), -1) / scale
                logits = x @ weights[:-1] + weights[-1] if weights.shape[1] > 1 else np.zeros((len(x), 1))
                top = np.argsort(-logits, axis=1, kind="stable")[:, :count]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), column, pa.array(list(top.astype(np.int32)))],
                    ["id", "vector", "parts"])
        return assign

    schema = f"id long, vector {dict(rows.dtypes)['vector']}, parts array<int>"
    path = scratch_path(spark, "vectors")
    (rows.select(F.col("id").cast("long"), "vector").mapInArrow(route(1), schema)
     .select("id", "vector", F.col("parts")[0].alias("part")).write.parquet(path))
    filed = spark.read.parquet(path)
    sent = (queries.select(F.col("id").cast("long"), "vector").mapInArrow(route(probes), schema)
            .select("id", "vector", F.explode("parts").alias("part")))

    # blocks: a partition's rows and its queries are dealt out so that each pair of blocks meets once
    sizes = filed.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    asked = sent.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("groups"))
    grid = F.broadcast(sizes.join(asked, "part"))  # one row per partition of the router
    deal = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = filed.join(grid, "part").withColumn("block", deal("blocks")).withColumn("group", each("groups"))
    right = sent.join(grid, "part").withColumn("group", deal("groups")).withColumn("block", each("blocks"))
    key = ["part", "block", "group"]
    found = (left.select(*key, "id", "vector").groupBy(*key)
             .cogroup(right.select(*key, "id", "vector").groupBy(*key))
             .applyInPandas(lambda a, b: _best_in_block(a, b, k), "query_id long, id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def _best_in_block(rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The block's k best rows for each query, ranked by one summation order for all pairs."""
    if not len(rows) or not len(queries):
        return pd.DataFrame({"query_id": [], "id": [], "score": []})
    ids, vectors = rows["id"].to_numpy(), np.stack(rows["vector"].to_numpy()).astype(np.float64)
    found = []
    for start in range(0, len(queries), 256):
        part = queries.iloc[start:start + 256]
        asked = np.stack(part["vector"].to_numpy()).astype(np.float64)
        near = asked @ vectors.T
        for q, x, scores in zip(part["id"].to_numpy(), asked, near, strict=True):
            scores[ids == q] = -np.inf
            floor = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
            close = np.flatnonzero((scores >= floor - 1e-9 * (1 + abs(floor))) & (scores > -np.inf)
                                   if np.isfinite(floor) else scores > -np.inf)
            exact = (vectors[close] * x).sum(1)
            best = np.lexsort((ids[close], -exact))[:k]
            found.append(pd.DataFrame({"query_id": q, "id": ids[close][best], "score": exact[best]}))
    return pd.concat(found)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every 20th embedding."""
    rows = spark.read.parquet(table_path(root, "embeddings")).select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_neighbours(rows, rows.filter(F.col("id") % 20 == 0)).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")
