"""CSV files with headers whose texts survive exactly.

One quoting rule holds for writing and reading: a field may stand in double quotes, and a quote
inside is written twice. Nothing is trimmed, backslashes mean nothing, and quoted fields may hold
line breaks. A null is an empty field, so an empty text comes back as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrec import schemas

FORMAT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8", "nullValue": "",
          "emptyValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
RATING_HEADER = ["userId", "movieId", "rating", "timestamp"]
MOVIE_HEADER = ["movieId", "title", "genres"]


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write every partition as a part file with its own header, replacing earlier output.

    All texts are quoted, as the writer leaves some that need it bare otherwise.
    """
    df.write.mode("overwrite").options(**FORMAT, quoteAll=True).partitionBy(*(partition_by or [])).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = True) -> DataFrame:
    """Read every part file under ``path`` by position.

    Files whose texts hold no line breaks can be cut into splits; pass ``line_breaks`` False.
    """
    return spark.read.options(**FORMAT, multiLine=line_breaks, enforceSchema=True).schema(schema).csv(path)


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Ratings from files with the header ``userId,movieId,rating,timestamp``."""
    return read_csv(spark, path, schemas.RATINGS, line_breaks=False)


def read_movies(spark: SparkSession, path: str) -> DataFrame:
    """The catalogue from files with the header ``movieId,title,genres``."""
    return read_csv(spark, path, schemas.MOVIES)


def write_ratings(ratings: DataFrame, path: str) -> None:
    write_csv(ratings.select("user_id", "item_id", "rating", "ts").toDF(*RATING_HEADER), path)


def write_movies(movies: DataFrame, path: str) -> None:
    write_csv(movies.select("item_id", "title", "genres").toDF(*MOVIE_HEADER), path)


def read_checked(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """All records as texts, and ``_bad``: whether a record has another number of fields."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in [*names, "_record"]])
    rows = (spark.read.options(**FORMAT, multiLine=True, enforceSchema=True, columnPruning=False,
                               columnNameOfCorruptRecord="_record").schema(schema).csv(path))
    return rows.withColumn("_bad", F.col("_record").isNotNull()).drop("_record")
