"""Splits, batches, negatives, vectors and search on small inputs built here."""

import math

import numpy as np
from pyspark.sql import functions as F

from sparkrec.operators import embeddings as E
from sparkrec.operators import splits


def test_subsample_and_split_are_seeded_and_disjoint(spark):
    df = spark.range(20000).withColumnRenamed("id", "k")
    a = splits.random_split(splits.subsample(df, 0.1, 3), 0.8, 4)
    b = splits.random_split(splits.subsample(df, 0.1, 3), 0.8, 4)
    n = a.count()
    assert abs(n - 2000) < 4 * math.sqrt(20000 * 0.1 * 0.9)
    assert a.exceptAll(b).count() == 0
    train = a.where("split = 'train'").count()
    assert abs(train - 0.8 * n) < 4 * math.sqrt(n * 0.8 * 0.2)
    other = splits.subsample(df, 0.1, 5)
    assert other.exceptAll(splits.subsample(df, 0.1, 3)).count() > 0


def test_batches_cover_every_row_once(spark):
    df = spark.range(1000).withColumnRenamed("id", "k").union(spark.range(5).withColumnRenamed("id", "k"))
    out = splits.assign_batches(df, size=128, shards=2, seed=9)
    assert out.count() == 1005
    sizes = out.groupBy("shard", "batch").count().collect()
    per_shard = {}
    for r in sizes:
        per_shard.setdefault(r.shard, []).append((r.batch, r["count"]))
    for batches in per_shard.values():
        batches.sort()
        assert all(c == 128 for _, c in batches[:-1]) and batches[-1][1] <= 128
    assert out.groupBy("shard", "batch", "position").count().where("count > 1").count() == 0
    dropped = splits.assign_batches(df, size=128, shards=2, seed=9, drop_last=True)
    assert dropped.groupBy("shard", "batch").count().where("count != 128").count() == 0


def test_negatives_never_hit_their_slot(spark):
    df = spark.createDataFrame([(i, (i % 7) + 1 if i % 5 else None) for i in range(3000)],
                               "k long, slot long")
    out = splits.sample_negatives(df, ["slot"], 7, seed=2, suffixes=["x"]).collect()
    for r in out:
        if r.slot is None:
            assert r.neg_item_x == 0
        else:
            assert 1 <= r.neg_item_x <= 7 and r.neg_item_x != r.slot


def test_vector_lines_parse_and_reject(spark):
    # Made-up embedding lines, including malformed ones.
    lines = ["1:" + " ".join(["0.5"] * 10), " 2:" + " ".join(["1e-3"] * 10) + " ",
             "3:" + " ".join(["0.1"] * 9), "4:" + " ".join(["nan"] * 10), "no colon", "",
             "5:" + " ".join(["1"] * 10), "5:" + " ".join(["2"] * 10),
             "1:" + " ".join(["0.5"] * 10)]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    good, bad = E.load_vectors(df)
    got = {r.item_id: r.vector for r in good.collect()}
    assert set(got) == {1, 2}
    assert got[2] == [0.001] * 10
    reasons = {r.reason for r in bad.collect()}
    assert {"count", "value", "id", "empty", "conflict"} <= reasons


def test_similar_items_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vecs = rng.normal(size=(60, 10))
    vecs[5] = 0.0  # a zero-length vector takes no part
    df = spark.createDataFrame([(i + 1, [float(x) for x in v]) for i, v in enumerate(vecs)],
                               "item_id long, vector array<double>")
    got = E.similar_items(df, k=5, block_size=7).collect()
    unit = vecs / np.maximum(np.linalg.norm(vecs, axis=1, keepdims=True), 1e-300)
    sims = unit @ unit.T
    live = [i for i in range(60) if i != 5]
    for i in live:
        others = sorted((-sims[i, j], j + 1) for j in live if j != i)[:5]
        mine = sorted((r.rank, r.neighbour_id) for r in got if r.item_id == i + 1)
        assert [n for _, n in mine] == [j for _, j in others]
    assert all(r.item_id != 6 and r.neighbour_id != 6 for r in got)


def test_nearest_exact_and_lsh(spark):
    rng = np.random.default_rng(4)
    vecs = rng.normal(size=(200, 10))
    df = spark.createDataFrame([(i + 1, [float(x) for x in v]) for i, v in enumerate(vecs)],
                               "item_id long, vector array<double>")
    q = [float(x) for x in vecs[17] + 0.01]
    exact = E.nearest_exact(df, q, 5).orderBy("rank").collect()
    d = np.linalg.norm(vecs - np.array(q), axis=1)
    assert [r.item_id for r in exact] == [int(i) + 1 for i in np.argsort(d)[:5]]
    approx = E.nearest_lsh(df, q, 5).orderBy("rank").collect()
    dist = [r.distance for r in approx]
    assert dist == sorted(dist)
    for r in approx:
        assert abs(r.distance - d[r.item_id - 1]) < 1e-9
    buckets = E.lsh_buckets(df).collect()
    assert all(len(r.buckets) == 3 for r in buckets)


def test_batches_read_their_input_once(spark):
    read = spark.sparkContext.accumulator(0)

    def noted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    out = splits.assign_batches(spark.range(1000).mapInArrow(noted, "id long"), size=100)
    assert out.groupBy("batch").count().where("count = 100").count() == 10
    assert read.value == 1000
