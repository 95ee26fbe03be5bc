"""Typed scans of the input tables.

Every table is one Parquet file (or folder) named ``<root>/<name>.parquet``. The
declared schema is applied at the scan, so the reader neither infers types nor
reads columns that a job does not select.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrec import schemas


#: Bytes of files that one micro-batch of a stream takes.
BATCH_BYTES = 256 << 20


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """The table's path for a stream; written as a pattern, it may name a file or a folder of files."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def batch_limit(files: int | None = None) -> dict[str, str]:
    """Reader options that bound a stream's micro-batch: by ``files``, or by bytes if that is not given.

    Every micro-batch costs some seconds, so their number should follow the data, not how many files hold it.
    """
    return {"maxFilesPerTrigger": str(files)} if files else {"maxBytesPerTrigger": str(BATCH_BYTES)}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``root`` with its declared schema."""
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def ratings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ratings")


def movies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "movies")
