"""Reject documents whose text statistics are robust multivariate outliers.

Fixed limits on text statistics suit no two languages or sources alike. Here each
(language, source) gets a minimum-covariance-determinant estimate of the centre and
scatter of its transformed statistics: starting from the medians, the share of
documents nearest by Mahalanobis distance is kept and the estimate repeated on it.
Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.session import scratch_path
from sparkrec.sources.tables import table_path

WINDOW = 8
GROUP = ("lang", "source")
#: Transformed statistics and the least standard deviation that each is given. Most clean
#: texts have no symbols or repeats at all, so the plain scatter would be singular. A few good
#: texts do repeat a line or a phrase; those two get about the scatter that good texts have.
FEATURES = {"word_length": 0.01, "symbol_share": 0.01, "line_share": 0.03, "repeat_share": 0.06}
#: Scatter of the nearest 75% of four-dimensional normal data, to that of all.
SUBSET, SUBSET_SCALE = 0.75, 1.485
#: Squared distance that no text labelled good exceeds. The statistics have longer tails than
#: normal data, whose limit would reject one good text in forty.
MAX_DISTANCE = 100.0


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of ``text``.

    ``n_repeat_words`` counts the words in runs of eight that occur twice or more in the
    text. Null and empty texts have only zeros.
    """
    text, words = F.coalesce("text", F.lit("")), F.col("_words")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    runs = F.when(F.size(words) >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(words) - WINDOW + 1),
        lambda i: F.xxhash64(F.slice(words, i, WINDOW)))).otherwise(
        F.array().cast("array<bigint>"))
    ordered = F.when(F.size("_runs") > F.size(F.array_distinct("_runs")), F.sort_array(F.transform(
        "_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    same = lambda x, i: F.coalesce(F.get("_ordered", i)["h"] == x["h"], F.lit(False))
    again = F.sort_array(F.transform(F.filter(
        "_ordered", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]))
    covered = F.aggregate(
        F.transform("_again", lambda x, i: F.least(F.lit(WINDOW), F.coalesce(
            F.get("_again", i + 1) - x, F.lit(WINDOW)))), F.lit(0), lambda total, x: total + x)
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    return (docs.withColumns({
        "_words": F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""), "_lines": lines,
        "n_symbols": symbols.cast("long"),
        "word_chars": F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long")})
        .withColumns({"n_words": F.size("_words").cast("long"),
                      "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")})
        .withColumn("_runs", runs).withColumn("_ordered", ordered).withColumn("_again", again)
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
        .drop("_words", "_lines", "_runs", "_ordered", "_again"))


def _features() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {"word_length": F.col("word_chars") / words,
            "symbol_share": F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
            "line_share": F.sqrt(F.col("n_dup_lines") / words),
            "repeat_share": F.sqrt(F.col("n_repeat_words") / words)}


def with_whitening(groups: DataFrame) -> DataFrame:
    """Add ``w_i_j``, the inverse of the Cholesky factor of each group's scatter ``c_*_*``."""
    names = list(FEATURES)
    product = lambda x, y, ks: sum((F.col(x(k)) * F.col(y(k)) for k in ks), F.lit(0.0))
    for i, a in enumerate(names):
        for j in range(i + 1):
            rest = F.col(f"c_{names[j]}_{a}") - product(
                lambda k: f"l_{i}_{k}", lambda k: f"l_{j}_{k}", range(j))
            groups = groups.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-12)))
                                       if i == j else rest / F.col(f"l_{j}_{j}"))
        for j in range(i):
            inner = product(lambda k: f"l_{i}_{k}", lambda k: f"w_{k}_{j}", range(j, i))
            groups = groups.withColumn(f"w_{i}_{j}", -inner / F.col(f"l_{i}_{i}"))
        groups = groups.withColumn(f"w_{i}_{i}", 1 / F.col(f"l_{i}_{i}"))
    return groups.drop(*[f"l_{i}_{j}" for i in range(len(names)) for j in range(i + 1)])


def squared_distance() -> Column:
    """Mahalanobis distance of the features to the group's centre, by its whitening matrix."""
    away = [F.col(a) - F.col(f"m_{a}") for a in FEATURES]
    rows = [sum((F.col(f"w_{i}_{j}") * away[j] for j in range(i + 1)), F.lit(0.0))
            for i in range(len(away))]
    return sum((z * z for z in rows), F.lit(0.0))


def scatter_estimates(points: DataFrame, steps: int = 4) -> DataFrame:
    """Centre and scatter of the least scattered three quarters of each group's points."""
    names = list(FEATURES)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    least = {(a, a): floor ** 2 for a, floor in FEATURES.items()}
    groups = points.groupBy(*GROUP).agg(*[F.percentile_approx(a, 0.5, 1000).alias(f"m_{a}") for a in names]).withColumns(
        {f"w_{i}_{j}": F.lit(1.0 / FEATURES[a] if i == j else 0.0)
         for i, a in enumerate(names) for j in range(i + 1)})
    for _ in range(steps):
        near = with_groups(points, groups).withColumn("_d", squared_distance()).select(
            *GROUP, *names, "_d")
        radius = near.groupBy(*GROUP).agg(F.percentile_approx("_d", SUBSET, 1000).alias("_r"))
        inner = with_groups(near, radius).filter("_d <= _r")
        sums = inner.groupBy(*GROUP).agg(
            *[F.avg(a).alias(f"m_{a}") for a in names],
            *[(F.covar_pop(a, b) * SUBSET_SCALE + least.get((a, b), 0.0)).alias(f"c_{a}_{b}")
              for a, b in pairs])
        path = scratch_path(points.sparkSession, "scatter")
        with_whitening(sums).write.parquet(path)
        groups = points.sparkSession.read.parquet(path)
    return groups


def with_groups(rows: DataFrame, groups: DataFrame, how: str = "inner") -> DataFrame:
    """Join each row with its group's values; null keys are groups too."""
    keyed = groups.withColumnsRenamed({g: f"_{g}" for g in GROUP})
    on = [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in GROUP]
    return rows.join(keyed, on, how).drop(*[f"_{g}" for g in GROUP])


def flag_outliers(docs: DataFrame, max_distance: float = MAX_DISTANCE, min_words: int = 20,
                  max_repeat_percent: int = 30) -> DataFrame:
    """Text statistics, ``base_failed`` and ``kept`` for each document.

    Base rules come first: fewer than ``min_words`` words or more than
    ``max_repeat_percent`` of words in repeated runs. Documents that pass are kept unless
    their ``distance`` from their language and source is over ``max_distance``. Null language
    or source is a group of its own; null and empty texts fail the base rules; repeated
    rows are judged alike. Returns doc_id, lang, source and these columns.
    """
    stats = text_statistics(docs.select("doc_id", "text", *GROUP)).drop("text")
    path = scratch_path(docs.sparkSession, "text-statistics")
    stats.withColumn("base_failed", (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))).write.parquet(path)
    points = docs.sparkSession.read.parquet(path).withColumns(_features())
    groups = scatter_estimates(points.filter(~F.col("base_failed")))
    return (with_groups(points, groups, "left").withColumn("distance", squared_distance())
            .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= max_distance))
            .select("doc_id", *GROUP, "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "distance", "base_failed", "kept"))


def document_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return flag_outliers(docs).drop(*GROUP, "distance")
