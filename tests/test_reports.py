"""Test results from logs, judged recommendation lists and embedding files that give back what was trained."""

import math
from datetime import datetime

import pytest

from sparkrec.operators import embeddings as E
from sparkrec.operators import monitoring
from sparkrec.plans import embeddings


def test_report_takes_the_last_finite_number_of_each_measure(spark):
    start = datetime(2024, 1, 1)
    trials = spark.createDataFrame(
        [(1, "t", "ranker", "Completed", 0.1, 2, 64, start, datetime(2024, 1, 1, 0, 1, 30))] * 2
        + [(2, "t", "ranker", "Stopped", 0.1, 2, 64, start, None)],
        "trial_id long, tuning_job string, task string, status string, learning_rate double, epochs int, "
        "batch_size int, started_at timestamp_ntz, ended_at timestamp_ntz")
    # log lines made up for this test
    lines = [(1, 5, "\nTest Loss 0.5, Test Accuracy 0.7, Test Loss 1.2e-3, Test Loss nan"), (1, 9, "Test Accuracy nan"),
             (1, 2, "Test Loss 9, Test PR AUC .25"), (1, 6, "test loss 3"), (1, 7, "accuracy=0.8;"), (1, 8, "Test Loss 1e999")]
    logs = spark.createDataFrame([(*r, start) for r in lines * 2], "run_id long, line_no long, line string, logged_at timestamp_ntz")
    first, second = monitoring.experiment_report(trials, logs).orderBy("trial_id").collect()
    assert first[7:] == (90.0, 0.8, 1.2e-3, 0.7, None, 0.25)
    assert second[7:] == (None,) * 6


def test_chunks_hold_each_liked_item_once_in_order(spark):
    rows = [(u, t, t % 13, 4.0) for u in (1, 2) for t in range(25)] + [(1, 3, 99, 1.0), (1, None, 98, 5.0)]
    ratings = spark.createDataFrame(rows, "user_id long, ts long, item_id long, rating double")
    chunks = [r["items"] for r in E.training_chunks(ratings, length=10).where("user_id = 1").collect()]
    whole = [t % 13 for t in range(25)]
    assert sorted(chunks) == sorted([whole[:10], whole[10:20], whole[20:]])


def test_published_file_gives_back_the_vectors(spark, small_root, tmp_path):
    out = str(tmp_path)
    found = {r.item_id: r for r in embeddings.build_embeddings_publish(spark, small_root, out).collect()}
    trained = spark.read.parquet(f"{out}/vectors").collect()
    assert {r.item_id: r.vector for r in trained} == {i: r.vector for i, r in found.items()} and trained
    assert all(r.line.startswith(f"{i}:") for i, r in found.items())
    other = spark.createDataFrame(trained[1:], "item_id long, vector array<double>")
    with pytest.raises(ValueError, match="does not give back"):
        embeddings.published_vectors(spark, f"{out}/embedding_file", other)


def test_items_similar_to_one_item(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, [0.0, 1.0]), (4, [0.0, 0.0])],
                                    "item_id long, vector array<double>")
    assert [r.item_id for r in E.similar_to(vectors, 1).collect()] == [2, 3]
    assert E.similar_to(vectors, 9).collect() == []
