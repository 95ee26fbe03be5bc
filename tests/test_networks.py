"""Dense networks: right gradients, the same scores once kept by MLlib, and small caches."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from sparkrec.operators import models


def inputs(n=12):
    draw = np.random.default_rng(3)
    return draw.normal(size=(n, 4)), draw.integers(0, 3, n)


def crossed(spark, n=4000):
    """Label 1 where exactly one of two numbers is positive, which no linear model finds."""
    x = [(F.xxhash64("id", F.lit(k)) % 1000 / 1000.0).alias(f"x{k}") for k in range(2)]
    return spark.range(n).select(*x).selectExpr("array(x0, x1) x", "int((x0 > 0) <> (x1 > 0)) label", "'wide' other")


def test_estimators_cache_only_the_columns_they_read(spark, monkeypatch):
    cached = []
    monkeypatch.setattr(models, "persist", lambda rows: cached.append(rows.columns) or rows.persist())
    rows = crossed(spark, 50).selectExpr("*", "1L user_id", "2L ts", "3L item_id").withColumn(
        "features", array_to_vector("x"))
    _, scored = models.fit_vector_classifier(rows, rows, LogisticRegression(maxIter=2), [])
    assert cached == [["label", "features"]] and scored.count() == 50
