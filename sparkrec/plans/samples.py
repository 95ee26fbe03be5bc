"""Sample-generation jobs over the ``ratings`` and ``movies`` tables.

Each job has the form ``job(spark, root, ...) -> DataFrame`` where ``root`` is
the folder holding the input tables. Jobs are lazy: nothing runs until the
result is written or collected.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkrec import schemas
from sparkrec.functions.core import pipe_tokens
from sparkrec.operators import samples as S
from sparkrec.operators import splits
from sparkrec.sources import tables
from sparkrec.sources.sample_files import count_skipped, read_sample_folders, write_sample_folders
from sparkrec.session import saved, scratch_path

log = logging.getLogger("sparkrec.samples")


def training_samples(spark: SparkSession, root: str, block_rows: int | None = S.DEFAULT_BLOCK_ROWS,
                     vectors: DataFrame | None = None) -> DataFrame:
    """Every rating as a training sample: label, item features and trailing user history.

    With item ``vectors``, each sample also carries its item's and its recent items' vectors.
    """
    return S.build_samples(tables.ratings(spark, root), tables.movies(spark, root),
                           block_rows=block_rows, vectors=vectors)


def write_training_samples(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the samples and write them as a Parquet table, replacing earlier output.

    Without ``out``, a fresh scratch folder is used.

    The write is a single overwrite of the whole table; rerunning after a stop
    recomputes the same rows, because every step is deterministic.
    """
    out = out or scratch_path(spark, "samples")
    training_samples(spark, root).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def movie_features(spark: SparkSession, root: str) -> DataFrame:
    """Each catalogue item parsed once into a clean title, release year and first three genres."""
    return S.movie_features(tables.movies(spark, root))


def item_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per rated item: rows, mean and sample deviation of its ratings (2 decimals)."""
    return S.item_stats(tables.ratings(spark, root))


def rating_count(spark: SparkSession, root: str) -> DataFrame:
    """The number of rating rows as delivered, repeats and nulls included."""
    return tables.ratings(spark, root).agg(F.count(F.lit(1)).alias("n_rows"))


def rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per rating value (null is a value) and each value's share of all rows.

    The per-value counts are a tiny aggregate; the total is their sum over a
    global window on that small result, so the fact table is scanned once.
    """
    counts = tables.ratings(spark, root).groupBy("rating").agg(
        F.count(F.lit(1)).alias("rating_count"))
    total = F.sum("rating_count").over(Window.partitionBy())
    return counts.select("rating", "rating_count",
                         (F.col("rating_count") / total).alias("share"))


def item_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Per user, the liked items in time order (the input of item embedding training)."""
    from sparkrec.operators.embeddings import item_sequences as seqs
    return seqs(tables.ratings(spark, root))


def user_genre_profile(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Per user, the ``k`` genres seen most often among all liked items.

    Counting is a two-level aggregation: (user, genre) counts with the first
    occurrence, then the top ``k`` per user by a bounded window. No user's rows
    are ever collected into one list, so a heavy user costs no more than its
    number of distinct genres.
    """
    liked = S.liked(tables.ratings(spark, root)).select("user_id", "item_id", "ts")
    per_user = liked.groupBy("user_id").agg(F.count(F.lit(1)).alias("liked_count"))
    genres = tables.movies(spark, root).select(
        "item_id", F.posexplode(pipe_tokens("genres")).alias("tok_pos", "genre"))
    tokens = liked.join(genres, "item_id")
    counts = tokens.groupBy("user_id", "genre").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct("ts", "item_id", "tok_pos")).alias("_first"))
    w = Window.partitionBy("user_id").orderBy(F.col("_n").desc(), F.col("_first").asc())
    top = (counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
           .groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("_r", "genre"))).alias("_g")))
    out = per_user.join(top, "user_id", "left")
    return out.select("user_id", "liked_count",
                      *[F.get("_g", i)["genre"].alias(f"genre_{i + 1}") for i in range(k)])


def _ordered_positions(df: DataFrame, order: list[str]) -> F.Column:
    return F.row_number().over(Window.partitionBy().orderBy(
        *[F.col(c).asc_nulls_first() for c in order])).cast("long")


def sample_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` samples ordered by user, time, item and rating, numbered from 1.

    ``orderBy().limit()`` runs as a distributed top-n (each task keeps n rows).
    """
    order = ["user_id", "ts", "item_id", "rating"]
    top = training_samples(spark, root).orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
    return top.select(_ordered_positions(top, order).alias("position"), *schemas.SAMPLE_COLUMNS)


def user_timeline(spark: SparkSession, root: str, user: int = 7) -> DataFrame:
    """One user's samples in time order with positions 1, 2, ...

    The user filter is applied to the ratings before any window, so only that
    user's rows are processed; the history window is per user, so the result is
    the same as filtering the full sample table.
    """
    ratings = tables.ratings(spark, root).where(F.col("user_id") == user)
    all_ratings = tables.ratings(spark, root)
    stats = S.item_stats(S.sample_rows(all_ratings))
    samples = S.build_samples(ratings, tables.movies(spark, root), stats=stats)
    order = ["ts", "item_id", "rating"]
    placed = splits.positions_in_order(samples, ["user_id"], [F.col(c).asc_nulls_first() for c in order])
    return placed.select((F.col("_pos") + 1).cast("long").alias("position"), *schemas.SAMPLE_COLUMNS)


def rating_time_cutoff(spark: SparkSession, root: str, q: float = 0.8) -> DataFrame:
    """An approximate ``q`` quantile of rating time and the count of timed rows."""
    ts = tables.ratings(spark, root).where(F.col("ts").isNotNull())
    return ts.agg(F.percentile_approx("ts", q, 10_000).cast("long").alias("cutoff"),
                  F.count(F.lit(1)).alias("n_rows"))


def samples_with_train_stats(spark: SparkSession, root: str, q: float = 0.8,
                             block_rows: int | None = S.DEFAULT_BLOCK_ROWS,
                             vectors: DataFrame | None = None) -> DataFrame:
    """Samples whose item statistics use only ratings at or before the time cutoff.

    The cutoff is the smallest time with at least ``q`` of timed rows at or before
    it (an exact quantile), so test-period ratings never leak into item features.
    Adds ``split``: 'train' at or before the cutoff, else 'test'.
    """
    rows = S.sample_rows(tables.ratings(spark, root))
    cutoff = splits.exact_cutoff(rows, "ts", q)
    stats = S.item_stats(rows.where(F.col("ts") <= cutoff))
    samples = S.build_samples(rows, tables.movies(spark, root), stats=stats, block_rows=block_rows,
                              vectors=vectors)
    return samples.withColumn("split", F.when(F.col("ts") <= cutoff, "train").otherwise("test"))


def history_negatives(spark: SparkSession, root: str, seed: int = 41) -> DataFrame:
    """One random negative item per history slot 2..5, never the slot's own item.

    ``n`` is the largest catalogue item id (a scalar subquery over ``movies``).
    """
    n = tables.movies(spark, root).select(F.max("item_id")).scalar()
    samples = training_samples(spark, root)
    return splits.sample_negatives(samples, [f"recent_item_{k}" for k in range(2, 6)], n,
                                   seed=seed, suffixes=["2", "3", "4", "5"])


def batch_assignment(spark: SparkSession, root: str, size: int = 128, shards: int = 1,
                     seed: int = 31, drop_last: bool = False) -> DataFrame:
    """Samples shuffled with a seed and cut into batches of ``size`` per shard."""
    return splits.assign_batches(training_samples(spark, root), size=size, shards=shards,
                                 seed=seed, drop_last=drop_last)


def _drawn(spark: SparkSession, root: str, seed: int) -> DataFrame:
    """A seeded 10% of the samples, kept as a table, so that they are built once."""
    return saved(splits.subsample(training_samples(spark, root), 0.1, seed), "drawn-samples")


def _exported(spark: SparkSession, split: DataFrame, out: str | None) -> DataFrame:
    """Also write the split rows as CSV folders."""
    write_sample_folders(split, out or scratch_path(spark, "sample-export"))
    return split


def sample_split_random(spark: SparkSession, root: str, seed: int = 17,
                        out: str | None = None) -> DataFrame:
    """A seeded 10% sample of the samples, split 80/20 into train and test.

    The split is also written to ``out`` (without it, a fresh scratch folder) as CSV folders
    ``set=train`` and ``set=test``, with header, overwriting, all partitions in parallel.
    """
    return _exported(spark, splits.random_split(_drawn(spark, root, seed), 0.8, seed + 12), out)


def sample_split_by_time(spark: SparkSession, root: str, seed: int = 17,
                         out: str | None = None) -> DataFrame:
    """A seeded 10% sample split at its approximate 80th percentile of time, also written as CSV folders."""
    split = splits.time_split(_drawn(spark, root, seed), 0.8)
    return _exported(spark, split.select(*schemas.SAMPLE_COLUMNS, "split", "cutoff"), out)


def sample_file_read(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Read exported sample CSV folders back with the sample schema.

    Without ``folder``, the random split is first exported to a fresh scratch folder. The number
    of skipped records per split goes to the log.
    """
    if folder is None:
        folder = scratch_path(spark, "sample-export")
        sample_split_random(spark, root, out=folder)
    log.info("skipped records: %s", {r.split: r.skipped for r in count_skipped(spark, folder).collect()})
    return read_sample_folders(spark, folder)


def ratings_with_items(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating with the title and genres of its item; both null for unknown items."""
    return ratings.join(movies.select("item_id", "title", "genres"), "item_id", "left").select(
        "user_id", "item_id", "rating", "ts", "title", "genres")
