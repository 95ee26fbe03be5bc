"""Session settings the jobs rely on, and scratch locations that survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects. Adaptive execution re-plans joins at runtime: a side
# that turns out small (measured, not guessed) is broadcast, skewed shuffle
# partitions of a join are split, and small shuffle partitions are coalesced.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "sparkrec", extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings, for local runs and tests.

    On a cluster, pass the cluster's master and a shuffle partition count sized
    so that one partition stays well under executor memory.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the cluster's shared checkpoint folder, using ``fallback`` only when none is set.

    The folder named by ``spark.checkpoint.dir`` must be on shared storage so that
    a lost executor does not take cut lineage with it. Only a local-mode session
    (one machine, nothing to lose) may fall back to a fresh local folder.
    """
    sc = spark.sparkContext
    current = sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current
    if sc.getCheckpointDir() is not None:
        return sc.getCheckpointDir()
    if fallback is None and sc.master.startswith("local") and not sc.master.startswith("local-cluster"):
        fallback = tempfile.mkdtemp(prefix="sparkrec-checkpoints-")
    if fallback is None:
        raise ValueError("set spark.checkpoint.dir to a shared folder before running this job")
    sc.setCheckpointDir(fallback)
    return fallback


def scratch_path(spark: SparkSession, name: str, fallback: str | None = None) -> str:
    """A fresh sub-folder of the shared checkpoint folder for an intermediate table."""
    base = ensure_checkpoint_dir(spark, fallback)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def small_batches(spark: SparkSession, size: str = "8m") -> Iterator[None]:
    """Tables written inside hand rows to Python in Arrow batches of ``size``, not of the session's limit.

    Both a task and its Python worker hold whole batches, so this bounds what large rows cost in memory.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def saved(rows: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back, which cuts its lineage."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)
