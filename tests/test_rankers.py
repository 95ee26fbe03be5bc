"""Saved rankers must score samples as they did when they were fitted."""

import pytest

from sparkrec.operators import models
from sparkrec.plans import rankers


@pytest.fixture(scope="module")
def split(spark, small_root):
    return rankers._split(spark, small_root)


@pytest.mark.parametrize("name", ["neural_cf", "two_tower", "wide_deep"])
def test_reloaded_ranker_gives_the_same_scores(spark, small_root, split, tmp_path, monkeypatch, name):
    monkeypatch.setattr(rankers, "_split", lambda *_: split)
    key = ["user_id", "ts", "item_id", "score"]
    fitted = getattr(rankers, f"{name}_ranker")(spark, small_root, model_root=str(tmp_path)).toPandas()
    again = rankers.score_saved(spark, split[1], str(tmp_path), name).toPandas()
    fitted, again = (d[key].sort_values(key).reset_index(drop=True) for d in (fitted, again))
    assert len(fitted) == split[1].count() > 0
    assert (fitted[key[:3]] == again[key[:3]]).all().all()
    assert (fitted["score"] - again["score"]).abs().max() < 1e-9


def test_ids_unseen_in_training_get_zero_vectors(spark):
    users = spark.createDataFrame([(1, [1.0] * 10)], "user_id long, uf array<double>")
    items = spark.createDataFrame([(5, [2.0] * 10)], "item_id long, if_ array<double>")
    rows = spark.createDataFrame([(1, 6), (2, 5)], "user_id long, item_id long")
    found = {r["user_id"]: r for r in models.with_factors(rows, users, items).collect()}
    assert found[1]["uf"] == [1.0] * 10 and found[1]["if_"] == [0.0] * 10
    assert found[2]["uf"] == [0.0] * 10 and found[2]["if_"] == [2.0] * 10


def test_factors_and_networks_learn_from_disjoint_rows(spark):
    rows = spark.range(1000).selectExpr("id user_id", "id % 7 item_id", "id ts")
    first, second = (rankers._quarters(rows, q) for q in (rankers.FACTOR_ROWS, rankers.NETWORK_ROWS))
    assert first.count() + second.count() == 1000
    assert first.intersect(second).isEmpty()
