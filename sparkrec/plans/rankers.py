"""Ranker training jobs: fit on training samples, score the test samples.

Every ranker reads the samples whose item statistics come from training rows
only (split at the exact 80% time cutoff), fits on ``split = 'train'`` and
returns ``user_id, ts, item_id, label, score`` for every test row. The fitted
model is saved under ``<model_root>/<name>/<YYYYmmddHHMMSS>``; without a
``model_root`` a fresh folder under the shared checkpoint folder is used.

Id factors are learned from labels, so a network fitted on the same rows would
trust them too much. Factors, networks and the wide part therefore learn from
disjoint shares of the training rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.functions.core import in_vocab_index
from sparkrec.operators import averaging
from sparkrec.operators import features as X
from sparkrec.operators import models as ML
from sparkrec.operators.embeddings import dot
from sparkrec.operators.factorization import FactorizationMachine
from sparkrec.operators.samples import VECTOR_COLUMNS
from sparkrec.plans.embeddings import item_vectors
from sparkrec.plans.samples import samples_with_train_stats
from sparkrec.schemas import GENRES
from sparkrec.session import scratch_path
from sparkrec.sources import tables

CROSS_BUCKETS = 10_000
#: Users share this many indicator positions, so a model's size does not grow with them.
USER_BUCKETS = 1 << 16
#: Quarters of the training rows, by a hash of the row.
FACTOR_ROWS, NETWORK_ROWS = (0, 1), (2, 3)


def _model_root(spark: SparkSession, model_root: str | None, name: str) -> str:
    return f"{(model_root or scratch_path(spark, 'models')).rstrip('/')}/{name}"


def _split(spark: SparkSession, root: str, vectors: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Train and test samples, written once to the shared scratch folder and read back.

    With item ``vectors``, they carry those of their item and history.

    Writing cuts the long sample-building lineage: every later pass of the
    estimators scans a table instead of re-planning the window job, and a lost
    executor does not force the samples to be rebuilt.
    """
    path = scratch_path(spark, "ranker-samples")
    samples_with_train_stats(spark, root, vectors=vectors).write.mode("overwrite").parquet(path)
    s = spark.read.parquet(path)
    return s.where(F.col("split") == "train"), s.where(F.col("split") == "test")


def _quarters(rows: DataFrame, which: tuple[int, ...]) -> DataFrame:
    """The given quarters of the rows."""
    return rows.where(F.pmod(F.xxhash64("user_id", "item_id", "ts"), F.lit(4)).isin(*which))


def _numerics() -> F.Column:
    return F.array(*ML.numeric_columns())


def _genre_index_array() -> F.Column:
    return F.array(*[in_vocab_index(c, GENRES).cast("double") for c in X.GENRE_COLUMNS])


def _save(spark, model, model_root, name, scored: DataFrame | None = None, factors=None) -> str:
    """Save the model and its id ``factors`` under a new version.

    With ``scored``, also append its test report.

    The report (n_test, accuracy, log_loss, roc_auc, pr_auc, version) goes to
    ``<model_root>/<name>/metrics`` and to the log.
    """
    base = _model_root(spark, model_root, name)
    version = ML.version_stamp()
    path = ML.save_versioned(model, base, version, factors)
    if scored is not None:
        _report(scored, base, version, name)
    return path


def _report(scored: DataFrame, base: str, version: str, name: str) -> None:
    """Append the test report of a model's version to its metrics and to the log."""
    report = ML.test_report(scored).withColumn("version", F.lit(version))
    report.write.mode("append").parquet(f"{base}/metrics")
    ML.log.info("%s test metrics: %s", name, report.first().asDict())


def _embedding_inputs() -> F.Column:
    return F.concat("uf", "if_", _numerics())


def embedding_mlp_scores(train: DataFrame, test: DataFrame, seed: int = 7,
                         step: float = 0.003,
                         network_rows: tuple[int, ...] = NETWORK_ROWS):
    """ALS id embeddings (width 10) plus seven numerics through a 128-128 network."""
    _, *factors = ML.als_factors(_quarters(train, FACTOR_ROWS), seed=seed)
    tr = ML.with_factors(_quarters(train, network_rows), *factors)
    model, scored = ML.fit_array_mlp(tr, ML.with_factors(test, *factors), _embedding_inputs(),
                                     2 * ML.RANK + 7, [128, 128], seed, step)
    return model, scored, factors


def embedding_mlp_ranker(spark: SparkSession, root: str, model_root: str | None = None,
                         seed: int = 7) -> DataFrame:
    train, test = _split(spark, root)
    model, scored, factors = embedding_mlp_scores(train, test, seed)
    _save(spark, model, model_root, "embedding_mlp", scored, factors)
    return scored


def _wide_inputs(rows: DataFrame, deep, factors) -> DataFrame:
    """The deep network's score as a logit, and the bucket of the candidate-history cross."""
    f = ML.with_factors(rows, *factors).withColumn("raw", array_to_vector(_embedding_inputs()))
    p = ML.positive_score(F.col("probability"))
    clipped = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    scored = deep.transform(f).withColumn("deep_logit", F.log(clipped / (1 - clipped)))
    h = X.md5_hash32(7, F.col("item_id"), F.coalesce(F.col("recent_item_1"), F.lit(0)))
    return scored.drop("features", "probability", "prediction", "rawPrediction", "raw").withColumn(
        "cross_bucket", F.pmod(h, F.lit(CROSS_BUCKETS)).cast("double"))


def wide_deep_scores(train: DataFrame, test: DataFrame, seed: int = 7, step: float = 0.003):
    """Deep network score (as a logit) and the one-hot cross, combined under one sigmoid.

    The wide part learns from rows that neither the network nor the factors have seen.
    """
    deep_rows, wide_rows = NETWORK_ROWS
    deep, _, factors = embedding_mlp_scores(train, test, seed, step, (deep_rows,))
    stages = [
        OneHotEncoder(inputCols=["cross_bucket"], outputCols=["cross_vec"], dropLast=False,
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["deep_logit", "cross_vec"], outputCol="features"),
    ]
    lr = LogisticRegression(maxIter=50, regParam=0.01, labelCol="label", featuresCol="features")
    wide, scored = ML.fit_vector_classifier(
        _wide_inputs(_quarters(train, (wide_rows,)), deep, factors),
        _wide_inputs(test, deep, factors), lr, stages)
    return (deep, wide, factors), scored


def wide_deep_ranker(spark: SparkSession, root: str, model_root: str | None = None,
                     seed: int = 7) -> DataFrame:
    train, test = _split(spark, root)
    (deep, wide, factors), scored = wide_deep_scores(train, test, seed)
    base = _model_root(spark, model_root, "wide_deep")
    _save(spark, deep, base, "deep", factors=factors)
    _save(spark, wide, base, "wide", scored)
    return scored


def score_saved(spark: SparkSession, samples: DataFrame, model_root: str, name: str) -> DataFrame:
    """Score samples with the newest saved ``embedding_mlp``, ``neural_cf``, ``two_tower`` or ``wide_deep``."""
    base = f"{model_root.rstrip('/')}/{name}"
    if name == "wide_deep":
        deep, factors = ML.load_newest(spark, f"{base}/deep")
        model, _ = ML.load_newest(spark, f"{base}/wide")
        return ML.scored_rows(model, _wide_inputs(samples, deep, factors))
    model, factors = ML.load_newest(spark, base)
    rows = ML.with_factors(samples, *factors)
    inputs = {"embedding_mlp": ("raw", _embedding_inputs()), "neural_cf": ("raw", F.concat("uf", "if_")),
              "two_tower": ("features", F.array(dot("uf", "if_")))}
    column, x = inputs[name]
    return ML.scored_rows(model, rows.withColumn(column, array_to_vector(x)))


def _indicators(train: DataFrame, test: DataFrame, spark: SparkSession, root: str):
    """Indicator positions split into the four one-hot blocks (item, user, two genres)."""
    n = tables.movies(spark, root).select(F.max("item_id")).scalar()

    def idx(df: DataFrame) -> DataFrame:
        ig = in_vocab_index("item_genre_1", GENRES)
        ug = in_vocab_index("user_genre_1", GENRES)
        return df.withColumns({
            "_item": F.when((F.col("item_id") >= 1) & (F.col("item_id") <= n), F.col("item_id"))
            .otherwise(0).cast("double"),
            "_ig": F.when(ig >= 0, ig).otherwise(len(GENRES)).cast("double"),
            "_ug": F.when(ug >= 0, ug).otherwise(len(GENRES)).cast("double"),
            "_user": F.pmod(F.xxhash64("user_id"), F.lit(USER_BUCKETS)).cast("double"),
            "_nums": array_to_vector(_numerics()),
        })

    stages = [
        OneHotEncoder(inputCols=["_item", "_user", "_ig", "_ug"],
                      outputCols=["_item_v", "_user_v", "_ig_v", "_ug_v"], dropLast=False,
                      handleInvalid="keep"),
        StandardScaler(inputCol="_nums", outputCol="_nums_s", withMean=False, withStd=True),
    ]
    return idx(train), idx(test), stages


def fm_ranker(spark: SparkSession, root: str, model_root: str | None = None,
              seed: int = 7) -> DataFrame:
    """Factorization machine (factor size 10) on one-hot indicators and scaled numerics."""
    train, test = _split(spark, root)
    tr, te, _ = _indicators(train, test, spark, root)
    items = tables.movies(spark, root).select(F.max("item_id")).first()[0] or 0
    spreads = train.where(F.col("label").isNotNull()).select(
        *[F.stddev_samp(c) for c in ML.numeric_columns()]).first()
    scaled = [c / F.lit(s) if s else F.lit(0.0) for c, s in zip(ML.numeric_columns(), spreads, strict=True)]
    x = F.array("_item", "_user", "_ig", "_ug", *scaled)
    machine = FactorizationMachine([items + 1, USER_BUCKETS, len(GENRES) + 1, len(GENRES) + 1], len(scaled), 10)
    rows = averaging.placed(tr.where(F.col("label").isNotNull()).select("label", x.alias("x")))
    fitted = averaging.fit(rows, machine.start(seed), machine.gradients, learning_rate=0.01, seed=seed,
                           **ML.training_plan(rows.count()))
    rows.unpersist()
    base, version = _model_root(spark, model_root, "fm"), ML.version_stamp()
    averaging.save(spark, fitted, f"{base}/{version}")
    shared = spark.sparkContext.broadcast(fitted)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = machine.apply(shared.value, averaging.matrix(batch.column("x"))) if len(batch) else []
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(p, pa.float64())], ML.OUTPUT)

    scored = te.select(*ML.OUTPUT[:-1], x.alias("x")).mapInArrow(
        score, "user_id long, ts long, item_id long, label int, score double")
    _report(scored, base, version, "fm")
    return scored


def field_fm_ranker(spark: SparkSession, root: str, model_root: str | None = None,
                    seed: int = 7) -> DataFrame:
    """First-order indicators, scaled numerics and the five-field interaction vector."""
    vectors = item_vectors(spark, root)
    train, test = _split(spark, root, vectors)
    movies = tables.movies(spark, root)

    def inter(df: DataFrame) -> DataFrame:
        p = X.profile_vectors(df, vectors, movies)
        fields = [F.col(c) for c in ("_item", "_user", "_ig", "_ug", "_h1")]
        return p.withColumn("_inter", array_to_vector(X.fm_interaction(fields))).drop(
            "_item", "_user", "_ig", "_ug", "_h1", *VECTOR_COLUMNS)

    tr, te, stages = _indicators(inter(train), inter(test), spark, root)
    stages.append(VectorAssembler(
        inputCols=["_item_v", "_user_v", "_ig_v", "_ug_v", "_nums_s", "_inter"],
        outputCol="features"))
    lr = LogisticRegression(maxIter=60, regParam=0.001, labelCol="label", featuresCol="features")
    model, scored = ML.fit_vector_classifier(tr, te, lr, stages)
    _save(spark, model, model_root, "field_fm", scored)
    return scored


def neural_cf_ranker(spark: SparkSession, root: str, model_root: str | None = None,
                     seed: int = 7) -> DataFrame:
    """ALS user and item factors (rank 10) concatenated through a 10-10 network."""
    train, test = _split(spark, root)
    _, *factors = ML.als_factors(_quarters(train, FACTOR_ROWS), seed=seed)
    tr, te = (ML.with_factors(rows, *factors) for rows in (_quarters(train, NETWORK_ROWS), test))
    model, scored = ML.fit_array_mlp(tr, te, F.concat("uf", "if_"), 2 * ML.RANK, [10, 10], seed)
    _save(spark, model, model_root, "neural_cf", scored, factors)
    return scored


#: Ratings that a user's or item's bias needs to count half.
BIAS_ROWS = 10


def tower_factors(seen: DataFrame, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """User and item towers of width 10 learned from labelled rows.

    Each tower holds 8 ALS factors plus two bias slots: the user tower is ``[factors, user bias,
    1]`` and the item tower ``[factors, 1, item bias]``. A bias is how far the mean label lies
    from the overall mean, drawn towards 0 where ratings are few.
    """
    _, users, items = ML.als_factors(seen, rank=ML.RANK - 2, seed=seed)
    overall = seen.select(F.avg("label")).scalar()
    surplus = F.sum(F.col("label") - overall) / (F.count("label") + BIAS_ROWS)
    ub = seen.groupBy("user_id").agg(surplus.alias("_ub"))
    ib = seen.groupBy("item_id").agg(surplus.alias("_ib"))
    return (users.join(ub, "user_id").select("user_id", F.concat("uf", F.array("_ub", F.lit(1.0))).alias("uf")),
            items.join(ib, "item_id").select("item_id", F.concat("if_", F.array(F.lit(1.0), "_ib")).alias("if_")))


def fit_two_tower(train: DataFrame, test: DataFrame, seed: int = 7):
    """The fitted model, scored ``test`` rows and the towers (see :func:`two_tower_ranker`)."""
    users, items = tower_factors(_quarters(train, FACTOR_ROWS), seed)

    def towers(df: DataFrame) -> DataFrame:
        return ML.with_factors(df, users, items).withColumn(
            "features", array_to_vector(F.array(dot("uf", "if_"))))

    lr = LogisticRegression(maxIter=50, labelCol="label", featuresCol="features")
    model, scored = ML.fit_vector_classifier(towers(_quarters(train, NETWORK_ROWS)), towers(test), lr, [])
    return model, scored, (users, items)


def two_tower_ranker(spark: SparkSession, root: str, model_root: str | None = None,
                     seed: int = 7) -> DataFrame:
    """sigmoid(a * (user tower . item tower) + b) with towers of width 10 learned from train.

    The towers' product is factor affinity plus both biases; ``a`` and ``b`` are fitted on other
    training rows than the towers. Ids unseen in training get zero vectors.
    """
    model, scored, factors = fit_two_tower(*_split(spark, root), seed)
    _save(spark, model, model_root, "two_tower", scored, factors)
    return scored


def _history_ranker(spark, root, model_root, seed, summary: F.Column, name: str) -> DataFrame:
    train, test = _split(spark, root, item_vectors(spark, root))
    x = F.concat(summary, X.vector_or_zeros("vector"), _numerics(), _genre_index_array())
    model, scored = ML.fit_array_mlp(train, test, x, 10 + 10 + 7 + 8, [128, 64], seed)
    _save(spark, model, model_root, name, scored)
    return scored


def attention_ranker(spark: SparkSession, root: str, model_root: str | None = None,
                     seed: int = 7) -> DataFrame:
    """Attention-pooled history, candidate vector, numerics and genre indices, 128-64 network."""
    return _history_ranker(spark, root, model_root, seed, X.pooled_history(), "attention")


def sequence_ranker(spark: SparkSession, root: str, model_root: str | None = None,
                    seed: int = 7) -> DataFrame:
    """Evolved interest state, candidate vector, numerics and genre indices, 128-64 network."""
    return _history_ranker(spark, root, model_root, seed, X.interest_state(), "sequence")


GATE = 0.9


def ranker_train_gate(spark: SparkSession, root: str, model_root: str | None = None,
                      seed: int = 7, threshold: float = GATE) -> DataFrame:
    """Train wide-and-deep, evaluate on the test split, promote only above the threshold.

    The metrics row is appended to ``<model_root>/wide_deep/metrics``; a promoted
    model is also written to ``<model_root>/wide_deep/published/<version>``.
    """
    train, test = _split(spark, root)
    (deep, wide, factors), scored = wide_deep_scores(train, test, seed)
    base = _model_root(spark, model_root, "wide_deep")
    version = ML.version_stamp()
    ML.save_versioned(deep, f"{base}/deep", version, factors)
    ML.save_versioned(wide, f"{base}/wide", version)
    report = ML.test_report(scored)
    row = report.select(F.lit("wide_deep").alias("model"), "n_test", "accuracy", "log_loss",
                        "roc_auc", "pr_auc",
                        F.coalesce((F.col("accuracy") > threshold), F.lit(False)).alias("promoted"))
    row = row.withColumn("version", F.lit(version))
    row.write.mode("append").parquet(f"{base}/metrics")
    promoted = spark.read.parquet(f"{base}/metrics").where(F.col("version") == version)
    if promoted.where("promoted").count() > 0:
        ML.save_versioned(deep, f"{base}/published/deep", version, factors)
        ML.save_versioned(wide, f"{base}/published/wide", version)
    return promoted.drop("version")


def tuning_lr_grid(spark: SparkSession, root: str, rates=(0.001, 0.01, 0.1),
                   model_root: str | None = None, seed: int = 7) -> DataFrame:
    """Wide-and-deep trained once per learning rate; test metrics per run.

    Each run is recorded as a tracked trial row in ``<model_root>/lr_grid/trials``; only
    this call's rows are returned.
    """
    train, test = _split(spark, root)
    base, call = _model_root(spark, model_root, "lr_grid"), uuid.uuid4().hex
    for rate in rates:
        _, scored = wide_deep_scores(train, test, seed, rate)
        rep = ML.test_report(scored).select(F.lit(float(rate)).alias("learning_rate"),
                                            "accuracy", "roc_auc")
        rep.withColumn("call", F.lit(call)).write.mode("append").parquet(f"{base}/trials")
    return spark.read.parquet(f"{base}/trials").where(F.col("call") == call).drop("call")
