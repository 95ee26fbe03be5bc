"""Batch jobs over raw inputs: rating uploads and the digit matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.operators import samples as S
from sparkrec.session import scratch_path
from sparkrec.sources import digits as D
from sparkrec.sources import tables
from sparkrec.sources import uploads as U


def rating_upload_ingest(spark: SparkSession, root: str, out: str | None = None,
                         quarantine_out: str | None = None) -> DataFrame:
    """Validate uploaded rating lines; valid ones become typed ratings.

    The valid rows are written to ``out`` as Parquet and the invalid lines with their reasons
    to ``quarantine_out``, each replacing the earlier output in one overwrite, so a rerun after
    a stop neither loses nor doubles a line. Without paths, fresh scratch folders are used.
    """
    out, quarantine_out = out or scratch_path(spark, "uploads"), quarantine_out or scratch_path(spark, "quarantine")
    classified = U.classify_lines(tables.read_table(spark, root, "rating_uploads"))
    U.valid_ratings(classified).write.mode("overwrite").parquet(out)
    U.quarantine(classified).write.mode("overwrite").parquet(quarantine_out)
    return spark.read.parquet(out)


def upload_training_samples(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Training samples of just the newly uploaded ratings, written as a table.

    The write is one overwrite of deterministic rows, so a rerun after a stop neither loses nor
    doubles a sample.
    """
    out = out or scratch_path(spark, "upload-samples")
    new = U.valid_ratings(U.classify_lines(tables.read_table(spark, root, "rating_uploads")))
    S.samples_of_new_ratings(tables.ratings(spark, root), new, tables.movies(spark, root)).write.mode(
        "overwrite").parquet(out)
    return spark.read.parquet(out)


def rating_upload_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Invalid uploaded lines with file name, line number, text and reason, written as a table."""
    out = out or scratch_path(spark, "upload-quarantine")
    U.quarantine(U.classify_lines(tables.read_table(spark, root, "rating_uploads"))).write.mode(
        "overwrite").parquet(out)
    return spark.read.parquet(out)


def digit_matrix_read(spark: SparkSession, root: str) -> DataFrame:
    """Each digit row as split, label and a 784-value feature array."""
    return D.read_matrix(tables.read_table(spark, root, "digits"))


def digits_csv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each digit row as a headerless CSV line (label first; none for test), one folder a split."""
    lines = D.csv_lines(tables.read_table(spark, root, "digits"))
    D.write_csv_splits(lines, out or scratch_path(spark, "digit-lines"))
    return lines


def digits_normalized_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Scale the exported train and validation digits to 0..1 and write them for the trainers.

    Reads every part file of each split's exported folder, divides each pixel by 255 once
    and writes one folder of headerless CSV per split, label first. Returns the written rows.
    """
    raw, out = scratch_path(spark, "digit-lines"), out or scratch_path(spark, "digits-normalized")
    lines = D.csv_lines(tables.read_table(spark, root, "digits"))
    D.write_csv_splits(lines.where(F.col("split").isin("train", "validation")), raw)
    fields = F.split("value", ",", -1)
    scaled = F.transform(F.slice(fields, 2, D.WIDTH ** 2), lambda x: (x.try_cast("double") / 255).cast("string"))
    D.write_csv_splits(spark.read.text(raw).select(
        "split", F.array_join(F.concat(F.slice(fields, 1, 1), scaled), ",", "").alias("line")), out)
    return spark.read.text(out).select(
        F.col("split").cast("string").alias("split"), F.get(fields, 0).try_cast("int").alias("label"),
        F.transform(F.slice(fields, 2, D.WIDTH ** 2), lambda x: x.try_cast("double")).alias("features"))


def digit_image_grid(spark: SparkSession, root: str) -> DataFrame:
    """Each digit row reshaped into a 28 by 28 grid of ints."""
    return D.image_grid(tables.read_table(spark, root, "digits"))
