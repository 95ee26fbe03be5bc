"""Feature encoding and embedding interactions for the ranking models.

Everything here is a column expression over samples, so the sample table is never
regrouped. Samples built with item vectors already carry those of their item and
its history; the interactions are array expressions evaluated row by row in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.functions.core import in_vocab_index, md5_hash32
from sparkrec.operators.embeddings import DIM, dot
from sparkrec.operators.samples import VECTOR_COLUMNS
from sparkrec.operators.splits import positions_in_order
from sparkrec.schemas import GENRES, NUMERIC_FEATURES

KEY_COLUMNS = ["user_id", "ts", "item_id", "rating"]
HISTORY_SLOTS = [f"recent_item_{k}" for k in range(1, 6)]
RECENT_VECTORS = VECTOR_COLUMNS[1:]
GENRE_COLUMNS = ([f"item_genre_{k}" for k in range(1, 4)]
                 + [f"user_genre_{k}" for k in range(1, 6)])


def zeros(dim: int = DIM) -> Column:
    return F.array_repeat(F.lit(0.0), dim)


def sigmoid(x: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-x))


def genre_indices(samples: DataFrame) -> DataFrame:
    """Each of the eight genre columns as its position in the 19-genre vocabulary, or -1."""
    return samples.select(*KEY_COLUMNS, *[in_vocab_index(c, GENRES).alias(f"{c}_index")
                                          for c in GENRE_COLUMNS])


def id_range_encoding(samples: DataFrame, n: Column | int) -> DataFrame:
    """Item and history ids checked against the domain 0..n (0 is padding)."""
    n = F.lit(n) if isinstance(n, int) else n

    def index(c: str, null_value: int | None) -> Column:
        ok = (F.col(c) >= 1) & (F.col(c) <= n)
        out = F.when(ok, F.col(c)).otherwise(F.lit(-1))
        if null_value is not None:
            out = F.when(F.col(c).isNull(), F.lit(null_value)).otherwise(out)
        return out.cast("long")

    cols = {"item_index": index("item_id", None)}
    for k, slot in enumerate(HISTORY_SLOTS, 1):
        cols[f"history_index_{k}"] = index(slot, 0)
    in_range = F.lit(True)
    for c in cols.values():
        in_range = in_range & (c != -1)
    return samples.select(*KEY_COLUMNS, *[v.alias(k) for k, v in cols.items()],
                          in_range.alias("in_range"))


def user_ranks(samples: DataFrame) -> DataFrame:
    """0-based rank of each distinct user id, ascending, computed without one global task."""
    users = samples.select("user_id").distinct()
    return positions_in_order(users, [], [F.col("user_id")]).withColumnRenamed("_pos", "user_rank")


def indicator_indices(samples: DataFrame, n: Column | int) -> DataFrame:
    """Active positions of the item, user, item-genre and user-genre one-hot blocks.

    Layout: items 0..n (0 for out-of-domain ids), then the m users, then 20 item
    genre slots (19 known, 1 unknown), then 20 user genre slots.
    """
    n = F.lit(n) if isinstance(n, int) else n
    ranks = user_ranks(samples)
    m = ranks.select(F.count(F.lit(1))).scalar()
    with_rank = samples.join(ranks, "user_id")
    unknown = len(GENRES)

    def genre_pos(c: str) -> Column:
        idx = in_vocab_index(c, GENRES)
        return F.when(idx >= 0, idx).otherwise(F.lit(unknown)).cast("long")

    base = n + 1 + m
    return with_rank.select(
        *KEY_COLUMNS,
        F.when((F.col("item_id") >= 1) & (F.col("item_id") <= n), F.col("item_id"))
        .otherwise(F.lit(0)).cast("long").alias("item_pos"),
        (n + 1 + F.col("user_rank")).cast("long").alias("user_pos"),
        (base + genre_pos("item_genre_1")).cast("long").alias("item_genre_pos"),
        (base + unknown + 1 + genre_pos("user_genre_1")).cast("long").alias("user_genre_pos"),
    )


def candidate_history_cross(samples: DataFrame, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Hash bucket of (candidate item, newest liked item or 0), for the wide part."""
    h = md5_hash32(seed, F.col("item_id"), F.coalesce(F.col("recent_item_1"), F.lit(0)))
    return samples.select(*KEY_COLUMNS, F.pmod(h, F.lit(buckets)).cast("long").alias("cross_bucket"))


def vector_or_zeros(c: str, dim: int = DIM) -> Column:
    return F.coalesce(F.col(c), zeros(dim))


def history_embedding_lookup(samples: DataFrame) -> DataFrame:
    """Candidate vector and the five history-slot vectors (zeros for padding or unknown ids)."""
    return samples.select(*KEY_COLUMNS, vector_or_zeros("vector").alias("item_vector"),
                          F.array(*[vector_or_zeros(c) for c in RECENT_VECTORS]).alias("history_vectors"))


def dense_features(samples: DataFrame) -> DataFrame:
    """``features``: the seven numerics (null as 0) then the candidate vector (or zeros)."""
    nums = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMERIC_FEATURES]
    return samples.select(*KEY_COLUMNS, "label", F.concat(F.array(*nums), vector_or_zeros("vector")).alias("features"))


def mean_vector(vecs: Sequence[Column], dim: int = DIM) -> Column:
    """Element-wise mean of the non-null vectors among ``vecs``; zeros when none."""
    arr = F.filter(F.array(*vecs), lambda v: v.isNotNull())
    total = F.aggregate(arr, zeros(dim), lambda acc, v: F.zip_with(acc, v, lambda a, b: a + b))
    cnt = F.size(arr)
    return F.when(cnt > 0, F.transform(total, lambda x: x / cnt)).otherwise(zeros(dim))


def genre_vectors(vectors: DataFrame, movies: DataFrame, dim: int = DIM) -> DataFrame:
    """Per first-genre token: the mean vector of the items whose first token it is."""
    first = movies.select("item_id", F.get(F.split("genres", r"\|"), 0).alias("genre"))
    per = first.join(vectors, "item_id").where(F.col("genre").isNotNull())
    summed = per.select("genre", F.posexplode("vector").alias("d", "x")).groupBy("genre", "d").agg(
        F.avg("x").alias("x"))
    return summed.groupBy("genre").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("d", "x"))), lambda s: s["x"]).alias("vector"))


def profile_vectors(samples: DataFrame, vectors: DataFrame, movies: DataFrame,
                    dim: int = DIM) -> DataFrame:
    """Add ``_item``, ``_user`` (mean of history vectors), ``_ig``, ``_ug`` and ``_h1`` vectors.

    The vectors of all genres are one row, which every sample gets by a scalar subquery: no join of
    the samples on a handful of genre keys, of which one may hold a third of all rows.
    """
    entry = F.struct("genre", "vector")
    by_genre = F.map_from_entries(F.collect_list(entry))
    all_genres = genre_vectors(vectors, movies, dim).select(by_genre).scalar()
    return samples.withColumns({
        "_item": vector_or_zeros("vector", dim),
        "_user": mean_vector([F.col(c) for c in RECENT_VECTORS], dim),
        "_h1": vector_or_zeros(RECENT_VECTORS[0], dim),
        "_ig": F.coalesce(F.element_at(all_genres, F.col("item_genre_1")), zeros(dim)),
        "_ug": F.coalesce(F.element_at(all_genres, F.col("user_genre_1")), zeros(dim)),
    })


def pair_interactions(samples: DataFrame, vectors: DataFrame, movies: DataFrame) -> DataFrame:
    """Four dot products between item, user, item-genre and user-genre vectors."""
    p = profile_vectors(samples, vectors, movies)
    return p.select(*KEY_COLUMNS,
                    dot("_item", "_user").alias("dot_item_user"),
                    dot("_ig", "_ug").alias("dot_genre_genre"),
                    dot("_ig", "_user").alias("dot_genre_user"),
                    dot("_item", "_ug").alias("dot_item_genre"))


def fm_interaction(fields: Sequence[Column]) -> Column:
    """Per dimension, (sum of field values)^2 - sum of squared field values."""
    fields = list(fields)
    total = fields[0]
    squares = F.transform(fields[0], lambda x: x * x)
    for f in fields[1:]:
        total = F.zip_with(total, f, lambda a, b: a + b)
        squares = F.zip_with(squares, f, lambda a, b: a + b * b)
    return F.zip_with(total, squares, lambda s, q: s * s - q)


def field_interactions(samples: DataFrame, vectors: DataFrame, movies: DataFrame) -> DataFrame:
    """Second-order interaction vector over item, user, item genre, user genre and newest like."""
    p = profile_vectors(samples, vectors, movies)
    fields = [F.col(c) for c in ("_item", "_user", "_ig", "_ug", "_h1")]
    return p.select(*KEY_COLUMNS, fm_interaction(fields).alias("interaction"))


def _with_affinity(hist: Column, cand: Column) -> Column:
    """Each vector ``v`` that is there, with ``a`` = sigmoid(v . c), computed once per vector."""
    live = F.filter(hist, lambda v: v.isNotNull())
    return F.transform(live, lambda v: F.struct(v.alias("v"), sigmoid(dot(v, cand)).alias("a")))


def attention_pool(hist: Column, cand: Column, dim: int = DIM) -> Column:
    """Sum of history vectors weighted by sigmoid(e . c); nulls skipped; zeros when empty."""
    return F.aggregate(_with_affinity(hist, cand), zeros(dim), lambda acc, e: F.zip_with(
        acc, e["v"], lambda a, x: a + e["a"] * x))


def evolve_interest(hist_oldest_first: Column, cand: Column, dim: int = DIM) -> Column:
    """Fold s = (1 - a) s + a e with a = sigmoid(e . c), oldest first, from zeros."""
    return F.aggregate(_with_affinity(hist_oldest_first, cand), zeros(dim), lambda s, e: F.zip_with(
        s, e["v"], lambda si, ei: (1 - e["a"]) * si + e["a"] * ei))


def pooled_history() -> Column:
    """The recent items' vectors of a sample, pooled by affinity to its item."""
    return attention_pool(F.array(*RECENT_VECTORS), vector_or_zeros("vector"))


def interest_state() -> Column:
    """The recent items' vectors of a sample, folded from the oldest to the newest."""
    return evolve_interest(F.array(*reversed(RECENT_VECTORS)), vector_or_zeros("vector"))


# Default fixed linear model: weight 1 on item_rating_mean and user_rating_mean, bias -7.
DEFAULT_WEIGHTS = [0.0, 0.0, 1.0, 0.0, 0.0, 1.0, 0.0] + [0.0] * DIM
DEFAULT_BIAS = -7.0


def fixed_weight_scores(dense: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS,
                        bias: float = DEFAULT_BIAS) -> DataFrame:
    """sigmoid(w . features + b) per sample, as an endpoint with fixed weights would score."""
    w = F.array(*[F.lit(float(x)) for x in weights])
    return dense.select("user_id", "ts", "item_id", "label",
                        sigmoid(dot("features", w) + F.lit(bias)).alias("score"))
