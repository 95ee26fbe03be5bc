"""Text files whose lines are known by their number, and sources merged by it.

Files that belong together but share no key, such as images and their labels, match line by line.
A line's number must then not depend on how files are split among tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def numbered_lines(spark: SparkSession, path: str, source: str = "file_name") -> DataFrame:
    """``<source>, position, line`` of the text files in the folders ``<path>/<source>=...``.

    Positions start at 0 in each source, and empty lines count. A source's files follow each other
    by path. Tasks number the lines of their piece of a file; only the sizes of these pieces, a row
    each, are summed in order, so a file of any size is read in parallel.
    """
    lines = (spark.read.schema(f"value string, {source} string").text(path)
             .select(source, F.col("value").alias("line"), F.col("_metadata.file_path").alias("_path"),
                     F.col("_metadata.file_block_start").alias("_start"))
             .withColumn("_at", F.monotonically_increasing_id()))
    before = Window.partitionBy(source).orderBy("_path", "_start").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (lines.groupBy(source, "_path", "_start").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop(source, "_n"))
    position = F.col("_at") - F.col("_first") + F.col("_before")
    return lines.join(pieces, ["_path", "_start"]).select(source, position.alias("position"), "line")


def labelled_pixels(pixels: DataFrame, labels: DataFrame) -> DataFrame:
    """``file_name, position, label, features``: numbered pixel and label lines merged by their number.

    Pixel lines hold comma-separated values. Empty fields and empty label lines give null, and a line
    that only one side has is kept with null for the other.
    """
    features = F.transform(F.split("pixels", ",", -1), lambda v: F.nullif(F.trim(v), F.lit("")).cast("int"))
    merged = pixels.withColumnRenamed("line", "pixels").join(
        labels.withColumnRenamed("line", "label"), ["file_name", "position"], "full")
    return merged.select("file_name", "position", F.nullif(F.trim("label"), F.lit("")).cast("int").alias("label"),
                         features.alias("features"))
