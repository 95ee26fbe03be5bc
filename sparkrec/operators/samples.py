"""Training samples: one row per rating with its label, item features and user history.

The job answers, for each rating, "what did we know about this user and this
item just before it happened?":

* the label (liked = rating of at least 3.5),
* item features parsed once per catalogue item (release year, first genres),
* item rating statistics (count, mean, sample deviation),
* the user's trailing history over the previous 100 ratings in time order:
  the five newest liked items, rating count, release-year and rating
  statistics and the five most frequent genres among liked items.

Plan shape: the item dimension (catalogue features plus statistics, one row per
item) joins the ratings once; adaptive execution broadcasts it when it is small
and splits hot items otherwise. The seven history features share one window, so
the fact table is shuffled once by user (and by time block for heavy users, see
:mod:`sparkrec.operators.history`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec import schemas
from sparkrec.functions.core import (
    clean_title, mean_from_sums, pipe_tokens, release_year,
    round2, sample_std_from_sums,
)
from sparkrec.operators.history import BLOCK, HALO, blocked_window_input
from sparkrec.operators.sliding import WANTED, slide_over_history

LIKE_THRESHOLD = 3.5
HISTORY_ROWS = 100
MIN_HISTORY = 2
RECENT_SLOTS = 5
ITEM_GENRE_SLOTS = 3
USER_GENRE_SLOTS = 5
SAMPLE_ORDER = ["ts", "item_id", "rating"]
#: The item's own vector and those of the recent items, in samples that are built with vectors.
VECTOR_COLUMNS = ["vector", *[f"recent_vector_{i + 1}" for i in range(RECENT_SLOTS)]]
# Heavy users (more rows than this) are split into time blocks of about this size.
DEFAULT_BLOCK_ROWS = 500_000


def add_label(df: DataFrame, threshold: float = LIKE_THRESHOLD) -> DataFrame:
    """``label`` 1 when ``rating >= threshold``, else 0 (a null rating gives 0)."""
    return df.withColumn("label", F.when(F.col("rating") >= threshold, 1).otherwise(0).cast("int"))


def sample_rows(ratings: DataFrame) -> DataFrame:
    """Ratings that can become samples: known item and time. Repeated rows stay."""
    return ratings.where(F.col("item_id").isNotNull() & F.col("ts").isNotNull())


def liked(df: DataFrame, threshold: float = LIKE_THRESHOLD) -> DataFrame:
    """Liked rating rows with a known item and time."""
    return sample_rows(df).where(F.col("rating") >= threshold)


def movie_features(movies: DataFrame) -> DataFrame:
    """Parse each catalogue item once: clean title, release year, first three genres."""
    tokens = pipe_tokens("genres")
    return movies.select(
        "item_id",
        clean_title("title").alias("title_clean"),
        release_year("title").alias("release_year"),
        *[F.get(tokens, i).alias(f"genre_{i + 1}") for i in range(ITEM_GENRE_SLOTS)],
    )


def item_stats(ratings: DataFrame, prefix: str = "rating_") -> DataFrame:
    """Per item: rows, and mean and sample deviation of its non-null ratings.

    Deviation is 0 when fewer than two ratings exist; the mean is null without
    any. Both are rounded half-even to 2 decimals. Partial aggregation keeps
    popular items cheap: each map task sends one row per item.
    """
    r = F.col("rating")
    agg = ratings.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(r).alias("_n"),
        F.sum(r).alias("_s1"),
        F.sum(r * r).alias("_s2"),
    )
    n = F.col("_n").cast("double")
    return agg.select(
        "item_id",
        F.col("_rows").alias(f"{prefix}count"),
        round2(mean_from_sums(F.col("_s1"), n)).alias(f"{prefix}mean"),
        F.coalesce(round2(sample_std_from_sums(F.col("_s1"), F.col("_s2"), n)), F.lit(0.0))
        .alias(f"{prefix}std"),
    )


def item_genres() -> dict[str, Column]:
    """``item_genre_1..3``: the first of an item's genre tokens."""
    return {f"item_genre_{i + 1}": F.get(pipe_tokens("_genres"), i) for i in range(ITEM_GENRE_SLOTS)}


def item_dimension(movies: DataFrame, stats: DataFrame) -> DataFrame:
    """One row per item in the catalogue or the statistics: parsed features plus statistics.

    Titles are parsed here, once per item, never per rating. ``_genres`` stays one string, as it is
    much smaller than its tokens where ratings carry it.
    """
    items = movies.select(
        "item_id",
        release_year("title").alias("release_year"),
        F.col("genres").alias("_genres"),
    )
    return stats.join(items, "item_id", "full").select(
        "item_id",
        "release_year",
        *[genre.alias(name) for name, genre in item_genres().items()],
        "_genres",
        F.col("rating_count").alias("item_rating_count"),
        F.col("rating_mean").alias("item_rating_mean"),
        F.col("rating_std").alias("item_rating_std"),
    )


def attach_items(rows: DataFrame, dims: DataFrame) -> DataFrame:
    """Left-join the item dimension; unknown items keep the row with default features.

    An item without statistics gets count 0, a null mean and deviation 0; an item
    missing from the catalogue gets year 1990 and no genres.
    """
    return rows.join(dims, "item_id", "left").withColumns({
        "release_year": F.coalesce("release_year", F.lit(1990)),
        "item_rating_count": F.coalesce("item_rating_count", F.lit(0).cast("long")),
        "item_rating_std": F.coalesce("item_rating_std", F.lit(0.0)),
    })


def user_history(df: DataFrame, n: int = HISTORY_ROWS,
                 block_rows: int | None = DEFAULT_BLOCK_ROWS,
                 keys: DataFrame | None = None, order: list[str] | None = None,
                 only: str | None = None, derived: dict[str, Column] | None = None) -> DataFrame:
    """Add the trailing-history columns over each user's previous ``n`` rows.

    Rows are ordered by ts, item_id, rating (nulls first) or by ``order``; the current row is
    excluded. Needs ``user_id, ts, item_id, rating, release_year`` and ``_genres`` (the
    item's genres as one string), which is dropped, and adds ``label``. With ``only``, a boolean column, just
    the rows where it is true are returned; the others only serve as history. Where rows carry a
    ``vector``, the recent items' vectors are added as ``recent_vector_1..5``.

    Rows are shuffled and sorted once by user and time. The label, the genre tokens and the ``derived`` columns,
    which follow from a row's others, are added behind the shuffle and so do not travel. Each task then slides over its rows with
    running counts (see :mod:`sparkrec.operators.sliding`), so a row costs the same however long
    the history is.
    """
    order = order or SAMPLE_ORDER
    wanted = ~F.col(HALO) & (F.col(only) if only else F.lit(True))
    sorted_rows = blocked_window_input(df, "user_id", n, block_rows, keys=keys).repartition(
        "user_id", BLOCK).sortWithinPartitions("user_id", BLOCK, *[F.col(c).asc_nulls_first() for c in order])
    placed = add_label(sorted_rows).withColumns({WANTED: wanted, **(derived or {})}).withColumn(
        "_genres", pipe_tokens("_genres"))
    kept = [c for c in placed.columns if c not in ("_genres", BLOCK, HALO, WANTED)]
    yn, rn = (F.col(c).cast("double") for c in ("_yn", "_rn"))
    carried = "vector" if "vector" in kept else None
    return slide_over_history(placed, kept, n, RECENT_SLOTS, USER_GENRE_SLOTS, carried).select(
        *kept,
        *[f"recent_item_{i + 1}" for i in range(RECENT_SLOTS)],
        "user_rating_count",
        mean_from_sums(F.col("_ys1"), yn).cast("int").alias("user_year_mean"),
        round2(sample_std_from_sums(F.col("_ys1"), F.col("_ys2"), yn)).alias("user_year_std"),
        round2(mean_from_sums(F.col("_rs1"), rn)).alias("user_rating_mean"),
        round2(sample_std_from_sums(F.col("_rs1"), F.col("_rs2"), rn)).alias("user_rating_std"),
        *[f"user_genre_{i + 1}" for i in range(USER_GENRE_SLOTS)],
        *(VECTOR_COLUMNS[1:] if carried else []),
    )


def build_samples(ratings: DataFrame, movies: DataFrame, stats: DataFrame | None = None,
                  n: int = HISTORY_ROWS, min_history: int = MIN_HISTORY,
                  block_rows: int | None = DEFAULT_BLOCK_ROWS, vectors: DataFrame | None = None) -> DataFrame:
    """Training samples with the 27 columns of :data:`sparkrec.schemas.SAMPLE_COLUMNS`.

    ``stats`` defaults to :func:`item_stats` over all sample rows; pass statistics
    computed from training rows only to keep the test period out of the features.
    Rows whose user has fewer than ``min_history`` earlier rows are dropped.

    ``vectors`` (``item_id, vector``) adds :data:`VECTOR_COLUMNS`, null where an item has none. They
    join the item dimension and travel with the history, so the ratings join once however many
    vectors a sample needs.
    """
    rows = sample_rows(ratings).select("user_id", "item_id", "rating", "ts")
    if stats is None:
        stats = item_stats(rows)
    dims = item_dimension(movies, stats)
    if vectors is not None:
        dims = dims.join(vectors, "item_id", "full")
    joined = attach_items(rows, dims.drop(*item_genres()))
    samples = user_history(joined, n=n, block_rows=block_rows, keys=rows, derived=item_genres())
    return samples.where(F.col("user_rating_count") >= min_history).select(
        *[F.col(c).cast(t) for c, t in schemas.SAMPLE_FIELDS], *(VECTOR_COLUMNS if vectors is not None else [])
    )


def samples_of_new_ratings(ratings: DataFrame, new: DataFrame, movies: DataFrame, n: int = HISTORY_ROWS,
                           min_history: int = MIN_HISTORY,
                           block_rows: int | None = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Training samples of ``new`` ratings alone, over the history of ``ratings`` and themselves.

    ``new`` also has ``file_name`` and ``line_no``, which name a row and are returned. Only the
    earlier ratings of users with new ones take part, and features are computed for new rows only,
    so a refresh costs what is new and not what is known. Of equal ratings, known ones come first.
    """
    latest = new.groupBy("user_id").agg(F.max("ts").alias("_latest"))
    known = (sample_rows(ratings).join(latest, "user_id").where(F.col("ts") <= F.col("_latest"))
             .select("user_id", "item_id", "rating", "ts", F.lit(None).cast("string").alias("file_name"),
                     F.lit(None).cast("long").alias("line_no"), F.lit(False).alias("_new")))
    added = new.select("user_id", "item_id", "rating", "ts", "file_name", "line_no", F.lit(True).alias("_new"))
    stats = item_stats(ratings.select("item_id", "rating").unionByName(new.select("item_id", "rating")))
    rows = known.unionByName(added)
    history = user_history(attach_items(rows, item_dimension(movies, stats).drop(*item_genres())), n, block_rows,
                           keys=rows, order=[*SAMPLE_ORDER, "_new", "file_name", "line_no"], only="_new",
                           derived=item_genres())
    return history.where(F.col("user_rating_count") >= min_history).select(
        "file_name", "line_no", *[F.col(c).cast(t) for c, t in schemas.SAMPLE_FIELDS])
