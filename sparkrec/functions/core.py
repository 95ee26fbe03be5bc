"""Column -> Column helpers used across the operators.

All of them are built-in Spark expressions, so they run inside the JVM (and,
outside higher-order lambdas, inside whole-stage code generation).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_YEAR = 1990
_TRAILING_YEAR = r"\((\d{4})\)$"
_TRAILING_YEAR_SUFFIX = r"\s*\(\d{4}\)$"
_EDGE_SPACE = r"^\s+|\s+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def release_year(title: str | Column, default: int = DEFAULT_YEAR) -> Column:
    """Year of a trailing ``(dddd)`` in the stripped title, else ``default``.

    Null, short and year-less titles all give the default instead of failing.
    """
    digits = F.regexp_extract(strip(title), _TRAILING_YEAR, 1)
    return F.coalesce(F.nullif(digits, F.lit("")).try_cast("int"), F.lit(default))


def clean_title(title: str | Column) -> Column:
    """The stripped title without a trailing ``(dddd)`` year, stripped again; null stays null."""
    return strip(F.regexp_replace(strip(title), _TRAILING_YEAR_SUFFIX, ""))


def pipe_tokens(genres: str | Column) -> Column:
    """The pipe-delimited tokens of a genre string, exactly as written; null stays null."""
    return F.split(col(genres), r"\|")


def slots(arr: str | Column, k: int, prefix: str) -> list[Column]:
    """The first ``k`` elements of an array as columns ``prefix1..prefixk``, null-padded."""
    return [F.get(col(arr), i).alias(f"{prefix}{i + 1}") for i in range(k)]


def round2(x: str | Column) -> Column:
    """Round half-even to 2 decimals on the binary value, as a double."""
    return F.rint(col(x) * 100.0) / 100.0


def mean_from_sums(s1: Column, n: Column) -> Column:
    """Mean from a sum and a count; null when the count is 0."""
    return F.when(n > 0, s1 / n)


def sample_std_from_sums(s1: Column, s2: Column, n: Column) -> Column:
    """Sample standard deviation from the count, sum and sum of squares.

    For values on a coarse grid (half stars, whole years) these sums are exact in
    floating point, so the result does not depend on summation order or on the
    partitioning. Null when fewer than two values exist.
    """
    var = (n * s2 - s1 * s1) / (n * (n - 1))
    return F.when(n > 1, F.sqrt(F.greatest(var, F.lit(0.0))))


def md5_hash32(seed: int | str, *keys: str | Column) -> Column:
    """Portable pseudo-random integer in [0, 2**32): the first 8 hex digits of md5(seed:key).

    ``key`` is the decimal text of the key columns joined by ':'. The same seed and
    key give the same value in any engine that has MD5.
    """
    key = F.concat_ws(":", *[col(k).cast("string") for k in keys])
    text = F.concat(F.lit(f"{seed}:"), key)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def uniform01(seed: int, *keys: str | Column) -> Column:
    """A deterministic draw in [0, 1) from a seed and row values (64-bit xxhash)."""
    h = F.xxhash64(F.lit(seed), *[col(k) for k in keys])
    # Keep the low 53 bits so the draw is an exact double.
    return (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)


def in_vocab_index(c: str | Column, vocab: Sequence[str], missing: int = -1) -> Column:
    """Zero-based position of ``c`` in ``vocab`` (exact match), else ``missing``."""
    pos = F.array_position(F.array(*[F.lit(v) for v in vocab]), col(c))
    return F.when(pos > 0, (pos - 1).cast("int")).otherwise(F.lit(missing).cast("int"))
