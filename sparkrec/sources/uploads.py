"""Uploaded rating CSV lines: validation, quarantine and typed output.

Each line is checked on its own, so the same code serves the batch ingest and
the streaming ingest. A line is first stripped of a leading byte-order mark and
a trailing carriage return. Blank lines and header lines are skipped. A data
line is valid when it has exactly four comma-separated fields which, after
trimming spaces and one pair of surrounding double quotes, parse as: integer
user and item ids, a dot-decimal rating from 0.5 to 5.0 and a positive
integer time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER_FIELDS = ["userid", "movieid", "rating", "timestamp"]
_INT = r"^[+-]?\d+$"
_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
KEY = ["file_name", "line_no"]


def _field(fields: Column, i: int) -> Column:
    raw = F.regexp_replace(F.get(fields, i), r"^\s+|\s+$", "")
    return F.regexp_replace(raw, r'^"(.*)"$', "$1")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind`` ('blank', 'header', 'valid', 'invalid'), ``reason`` and parsed values."""
    text = F.regexp_replace(F.regexp_replace("line", "^\ufeff", ""), "\r$", "")
    fields = F.split(text, ",", -1)
    f = [_field(fields, i) for i in range(4)]
    is_blank = F.trim(text) == ""
    lowered = F.transform(fields, lambda x: F.lower(F.trim(x)))
    is_header = lowered == F.array(*[F.lit(h) for h in HEADER_FIELDS])
    user = F.when(f[0].rlike(_INT), f[0].try_cast("long"))
    item = F.when(f[1].rlike(_INT), f[1].try_cast("long"))
    rating = F.when(f[2].rlike(_DECIMAL), f[2].try_cast("double"))
    ts = F.when(f[3].rlike(_INT), f[3].try_cast("long"))
    reason = (F.when(F.size(fields) != 4, "fields")
              .when(user.isNull(), "user_id")
              .when(item.isNull(), "item_id")
              .when(rating.isNull(), "rating")
              .when((rating < 0.5) | (rating > 5.0), "rating")
              .when(ts.isNull(), "ts")
              .when(ts <= 0, "ts"))
    kind = (F.when(is_blank, "blank").when(is_header, "header")
            .when(reason.isNull(), "valid").otherwise("invalid"))
    return lines.select("*", kind.alias("kind"),
                        F.when(kind == "invalid", reason).alias("reason"),
                        user.alias("user_id"), item.alias("item_id"),
                        rating.alias("rating"), ts.alias("ts"))


def valid_ratings(classified: DataFrame) -> DataFrame:
    """Typed ratings of valid lines, one row per (file_name, line_no)."""
    return (classified.where(F.col("kind") == "valid")
            .select(*KEY, "user_id", "item_id", "rating", "ts")
            .dropDuplicates(KEY))


def quarantine(classified: DataFrame) -> DataFrame:
    """Invalid data lines with file name, line number, text and reason."""
    return (classified.where(F.col("kind") == "invalid")
            .select(*KEY, "line", "reason").dropDuplicates(KEY))
