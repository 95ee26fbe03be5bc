"""CSV interchange of training samples (the trainers' input format).

Writing: one folder per split (``set=train``, ``set=test``), CSV with a header and 28 columns
(the samples' and ``split``), replacing earlier output, written by all tasks in parallel.

Reading: every part file of every split folder. Records are read as texts and parsed here instead
of relying on the CSV reader's malformed-record modes, whose outcome depends on which columns a
query reads. A record is malformed when it has another field count or a non-empty numeric field
that does not parse; empty numeric fields become 0, empty genre fields stay null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrec import schemas
from sparkrec.sources.csv_tables import read_checked, write_csv

COLUMNS = [*schemas.SAMPLE_COLUMNS, "split"]
HEADER = ",".join(COLUMNS)
FOLDER = "set"


def write_sample_folders(df: DataFrame, out: str) -> None:
    """Write samples with their ``split`` as header CSV, one folder per split, overwriting ``out``."""
    write_csv(df.select(*COLUMNS, F.col("split").alias(FOLDER)), out, [FOLDER])


def parsed_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Typed samples of all records, ``split`` from the folder's name, and ``_bad`` for malformed ones."""
    rows = read_checked(spark, folder, COLUMNS)
    bad, parsed = F.col("_bad"), []
    for name, kind in schemas.SAMPLE_FIELDS:
        if isinstance(kind, T.StringType):
            parsed.append(F.col(name))
            continue
        typed = F.col(name).try_cast(kind)
        bad = bad | (F.col(name).isNotNull() & typed.isNull())
        parsed.append(F.when(F.col(name).isNull(), F.lit(0).cast(kind)).otherwise(typed).alias(name))
    return rows.select(*parsed, F.col(FOLDER).cast("string").alias("split"), bad.alias("_bad"))


def read_sample_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Kept records of an export, typed as samples, plus ``split``."""
    return parsed_samples(spark, folder).where(~F.col("_bad")).drop("_bad")


def count_skipped(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed records per split folder."""
    return parsed_samples(spark, folder).where("_bad").groupBy("split").agg(F.count(F.lit(1)).alias("skipped"))
