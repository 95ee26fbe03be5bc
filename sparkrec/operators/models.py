"""Ranking and digit models trained with distributed MLlib estimators.

The rankers keep each model family's inputs, task and output (P(label = 1) per
test sample) but train with MLlib: id embeddings are ALS factors learned from
the training ratings, and wide/linear parts are ``LogisticRegression``. Dense networks (sigmoid hidden layers) are trained
by mini-batches in all partitions at once (see :mod:`sparkrec.operators.averaging`) and
kept as ``MultilayerPerceptronClassificationModel``.

Fitted models are saved under a numeric ``YYYYmmddHHMMSS`` version folder.
"""

from __future__ import annotations

import datetime as _dt
import logging

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.operators import averaging
from sparkrec.operators import evaluation as V
from sparkrec.operators.dense import DenseNetwork
from sparkrec.schemas import NUMERIC_FEATURES

log = logging.getLogger("sparkrec.models")

OUTPUT = ["user_id", "ts", "item_id", "label", "score"]
RANK = 10
FACTOR_TABLES = ("user_factors", "item_factors")


def version_stamp(now: _dt.datetime | None = None) -> str:
    """A numeric model version: the UTC time as YYYYmmddHHMMSS."""
    return (now or _dt.datetime.now(_dt.timezone.utc)).strftime("%Y%m%d%H%M%S")


def save_versioned(model, root: str, version: str | None = None, factors=None) -> str:
    """Save an MLlib model under ``root/<version>`` and return that path.

    ``factors``, the user and item tables that the model's inputs need, go beside it.
    """
    path = f"{root.rstrip('/')}/{version or version_stamp()}"
    model.write().overwrite().save(path)
    for name, table in zip(FACTOR_TABLES, factors or (), strict=False):
        table.write.mode("overwrite").parquet(f"{path}/{name}")
    return path


def load_newest(spark, root: str) -> tuple[PipelineModel, list[DataFrame]]:
    """The newest pipeline under ``root`` and its factor tables (none if it has none)."""
    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no saved model under {root}")
    path = f"{root.rstrip('/')}/{version}"
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{FACTOR_TABLES[0]}")
    has_factors = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path)
    factors = [spark.read.parquet(f"{path}/{name}") for name in FACTOR_TABLES] if has_factors else []
    return PipelineModel.load(path), factors


def latest_version(spark, root: str) -> str | None:
    """The largest numeric version folder under ``root`` (listed through Hadoop)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
    versions = sorted(n for n in names if n.isdigit())
    return versions[-1] if versions else None


def numeric_columns() -> list[Column]:
    return [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC_FEATURES]


def als_factors(train: DataFrame, rank: int = RANK, seed: int = 7, iters: int = 10,
                implicit: bool = False):
    """User and item factor tables (``user_id``/``item_id``, ``uf``/``if_`` arrays) from ALS.

    Trained on the like labels of the training rows, so a user-item dot product
    estimates how likely the user is to like the item. ALS partitions users and
    items into blocks, so heavy users and popular items are spread out.

    With ``implicit``, only liked rows count, as implicit preferences: the dot
    product then ranks how strongly a user prefers an item.
    """
    rows = train.where(F.col("label") == 1) if implicit else train.where(F.col("label").isNotNull())
    ratings = rows.select(
        F.col("user_id").cast("int").alias("u"), F.col("item_id").cast("int").alias("i"),
        F.col("label").cast("float").alias("r"))
    model = ALS(rank=rank, maxIter=iters, regParam=0.05, userCol="u", itemCol="i", ratingCol="r",
                seed=seed, coldStartStrategy="drop", implicitPrefs=implicit).fit(ratings)
    users = model.userFactors.select(F.col("id").cast("long").alias("user_id"),
                                     F.col("features").cast("array<double>").alias("uf"))
    items = model.itemFactors.select(F.col("id").cast("long").alias("item_id"),
                                     F.col("features").cast("array<double>").alias("if_"))
    return model, users, items


def with_factors(df: DataFrame, users: DataFrame, items: DataFrame, rank: int = RANK) -> DataFrame:
    """Attach factors; ids unseen in training get zero vectors."""
    z = F.array_repeat(F.lit(0.0), rank)
    return (df.join(users, "user_id", "left").join(items, "item_id", "left")
            .withColumn("uf", F.coalesce("uf", z)).withColumn("if_", F.coalesce("if_", z)))


def network_model(spark, layers: list[int], weights: np.ndarray, features: str = "features"):
    """An MLlib network that holds ``weights`` (see :meth:`DenseNetwork.in_order`); it is not trained further."""
    holder = MultilayerPerceptronClassifier(layers=layers, maxIter=0, initialWeights=Vectors.dense(weights),
                                            labelCol="label", featuresCol=features)
    rows = [(float(k), Vectors.dense([0.0] * layers[0])) for k in range(layers[-1])]
    return holder.fit(spark.createDataFrame(rows, ["label", features]))


def training_plan(rows: int) -> dict[str, int]:
    """Epochs, passes an epoch and rows of a mini-batch for a table of ``rows``.

    Every row is used at least three times. Few rows are used more often, and many rows make larger batches.
    """
    rows = max(rows, 1)
    return {"epochs": min(8, max(3, 8_000_000 // rows)), "passes": min(10, max(1, 100_000 // rows)),
            "batch_size": min(2048, max(256, rows // 1000))}


def fit_network(rows: DataFrame, layers: list[int], seed: int = 7, step: float = 0.003) -> PipelineModel:
    """Scale the ``raw`` vector, then a sigmoid network with a softmax output, as one pipeline.

    Trained by mini-batches on ``x`` (the same values as an array) and ``label`` in all partitions at once, so a
    few passes over the rows suffice.
    """
    spark, network = rows.sparkSession, DenseNetwork(layers)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(
        rows.select(array_to_vector("x").alias("raw")))
    mean, spread = scaler.mean.toArray(), scaler.std.toArray()
    scale = np.divide(1.0, spread, out=np.zeros_like(spread), where=spread > 0)

    def gradients(w: averaging.Weights, x: np.ndarray, label: np.ndarray) -> averaging.Weights:
        # single precision is enough for a step and takes half the time
        return network.gradients({k: v.astype(np.float32) for k, v in w.items()},
                                 ((x - mean) * scale).astype(np.float32), label)

    weights = averaging.fit(rows, network.start(seed), gradients, learning_rate=step, seed=seed,
                            **training_plan(rows.count()))
    return PipelineModel(stages=[scaler, network_model(spark, layers, network.in_order(weights))])


def positive_score(probability: Column) -> Column:
    """P(label = 1) from an MLlib probability vector."""
    return F.get(vector_to_array(probability), 1)


def scored_rows(model, rows: DataFrame) -> DataFrame:
    """``user_id, ts, item_id, label, score`` of rows that carry the model's inputs."""
    return model.transform(rows).select(*OUTPUT[:-1], positive_score(F.col("probability")).alias("score"))


def test_report(scored: DataFrame) -> DataFrame:
    """One row of test metrics: n_test, accuracy, log_loss, roc_auc, pr_auc.

    The scored rows are cached first: the three metrics read them several times,
    and re-running the model transform for each read costs far more than
    keeping one small table.
    """
    rows = scored.select(F.lit(1).alias("_all"), "label", F.col("score").alias("p")).where(
        F.col("label").isin(0, 1) & F.col("p").isNotNull() & ~F.isnan("p"))
    rows = persist(rows)
    rows.count()
    b = V.binary_metrics(rows, ["_all"])
    roc = V.roc_auc(rows, ["_all"]).select("_all", "roc_auc")
    pr = V.pr_auc(rows, ["_all"]).select("_all", "pr_auc")
    return (b.join(roc, "_all").join(pr, "_all")
            .select(F.col("n_rows").alias("n_test"), "accuracy", "log_loss", "roc_auc", "pr_auc"))


def persist(df: DataFrame) -> DataFrame:
    """Keep an estimator's input cached: MLlib passes over it once per iteration."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def fit_array_mlp(train: DataFrame, test: DataFrame, x: Column, n_inputs: int,
                  hidden: list[int], seed: int = 7, step: float = 0.003):
    """Fit a sigmoid network on the array column ``x`` and score ``test``.

    Returns the fitted pipeline and ``user_id, ts, item_id, label, score`` rows.
    """
    rows = averaging.placed(train.where(F.col("label").isNotNull()).select("label", x.cast("array<float>").alias("x")))
    model = fit_network(rows, [n_inputs, *hidden, 2], seed, step)
    rows.unpersist()
    return model, scored_rows(model, test.withColumn("raw", array_to_vector(x)))


def fit_vector_classifier(train: DataFrame, test: DataFrame, estimator, stages: list):
    """Fit ``stages`` (feature builders) plus ``estimator`` and score ``test``.

    Only the columns that these read are cached.
    """
    read = {c for s in [*stages, estimator] for p in ("inputCol", "inputCols", "featuresCol") if s.hasParam(p)
            and s.isDefined(p) for c in (s.getOrDefault(p) if p == "inputCols" else [s.getOrDefault(p)])}
    tr = persist(train.where(F.col("label").isNotNull()).select("label", *[c for c in train.columns if c in read]))
    model = Pipeline(stages=[*stages, estimator]).fit(tr)
    tr.unpersist()
    return model, scored_rows(model, test)
