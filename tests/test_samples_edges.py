"""Training-sample features on small hand-built rows, including odd ones."""

from pyspark.sql import functions as F

from sparkrec.functions.core import clean_title, release_year
from sparkrec.operators import samples as S
from sparkrec.schemas import MOVIES, RATINGS


def _movies(spark, rows):
    return spark.createDataFrame(rows, MOVIES)


def _ratings(spark, rows):
    return spark.createDataFrame(rows, RATINGS)


def test_titles(spark):
    df = spark.createDataFrame(
        [("Heat (1995)",), ("Heat (1995)   ",), ("Up",), (None,), ("No Year Here",), ("\tAmélie (2001) ",)],
        "title string")
    got = df.select(release_year("title").alias("y"), clean_title("title").alias("t")).collect()
    assert [r.y for r in got] == [1995, 1995, 1990, 1990, 1990, 2001]
    assert [r.t for r in got] == ["Heat", "Heat", "Up", None, "No Year Here", "Amélie"]


def test_label_threshold(spark):
    df = S.add_label(_ratings(spark, [(1, 1, 3.0, 10), (1, 2, 3.5, 11), (1, 3, None, 12)]))
    assert [r.label for r in df.orderBy("ts").collect()] == [0, 1, 0]


def test_item_stats_single_and_pair(spark):
    r = _ratings(spark, [(1, 1, 4.0, 1), (1, 2, 3.0, 2), (2, 2, 4.0, 3), (3, 3, None, 4)])
    got = {row.item_id: row for row in S.item_stats(r).collect()}
    assert (got[1].rating_count, got[1].rating_mean, got[1].rating_std) == (1, 4.0, 0.0)
    assert (got[2].rating_count, got[2].rating_mean, got[2].rating_std) == (2, 3.5, 0.71)
    assert (got[3].rating_count, got[3].rating_mean, got[3].rating_std) == (1, None, 0.0)


def test_history_cap_and_min_history(spark):
    # One like, then 101 dislikes: row 101 still sees the like, row 102 does not.
    rows = [(1, 1, 5.0, 1000)] + [(1, 100 + i, 1.0, 1001 + i) for i in range(101)]
    rows += [(2, 1, 4.0, 5), (2, 2, 4.0, 6)]  # a user with two ratings gives no sample
    movies = _movies(spark, [(1, "A (2000)", "Drama|Comedy")])
    out = S.build_samples(_ratings(spark, rows), movies).orderBy("ts").collect()
    by_ts = {r.ts: r for r in out}
    assert all(r.user_id == 1 for r in out)
    assert len(out) == 100
    assert by_ts[1000 + 100].recent_item_1 == 1 and by_ts[1000 + 100].user_rating_count == 100
    assert by_ts[1000 + 101].recent_item_1 is None and by_ts[1000 + 101].user_rating_count == 100
    assert by_ts[1000 + 100].user_genre_1 == "Drama" and by_ts[1000 + 100].user_genre_2 == "Comedy"


def test_unknown_item_and_numeric_time_order(spark):
    # 999999999 precedes 1000000000 numerically, not as text.
    rows = [(1, 5, 4.0, 1000000000), (1, 6, 4.0, 999999999), (1, 7, 4.0, 1000000001),
            (1, 8, 2.0, 1000000002)]
    movies = _movies(spark, [(6, "B (1995)", "War"), (5, "C (1996)", "War|Action"),
                             (7, "D", None)])
    out = {r.ts: r for r in S.build_samples(_ratings(spark, rows), movies).collect()}
    last = out[1000000002]
    assert (last.recent_item_1, last.recent_item_2, last.recent_item_3) == (7, 5, 6)
    assert last.user_genre_1 == "War" and last.user_genre_2 == "Action"
    assert last.user_year_mean == int((1995 + 1996 + 1990) / 3)
    assert last.release_year == 1990 and last.item_genre_1 is None


def test_genre_ties_follow_first_occurrence(spark):
    genres = ["War|Musical|Western|Drama", "Comedy|Drama|IMAX"]
    movies = _movies(spark, [(1, "A (2000)", genres[0]), (2, "B (2000)", genres[1]),
                             (3, "C (2000)", "Drama")])
    rows = [(1, 1, 5.0, 1), (1, 2, 5.0, 2), (1, 3, 1.0, 3)]
    last = [r for r in S.build_samples(_ratings(spark, rows), movies).collect() if r.ts == 3][0]
    got = [last.user_genre_1, last.user_genre_2, last.user_genre_3, last.user_genre_4, last.user_genre_5]
    assert got == ["Drama", "War", "Musical", "Western", "Comedy"]


def test_unknown_genre_tokens_are_counted(spark):
    movies = _movies(spark, [(1, "A (2000)", "Sports|Drama"), (2, "B (2000)", "Sports|Sports"),
                             (3, "C (2000)", "(no genres listed)")])
    rows = [(1, 1, 5.0, 1), (1, 2, 5.0, 2), (1, 3, 5.0, 3), (1, 1, 1.0, 4)]
    last = [r for r in S.build_samples(_ratings(spark, rows), movies).collect() if r.ts == 4][0]
    assert [last.user_genre_1, last.user_genre_2, last.user_genre_3] == ["Sports", "Drama",
                                                                         "(no genres listed)"]


def test_heavy_user_blocks_match_plain_window(spark, small_root):
    from sparkrec.sources import tables
    r, m = tables.ratings(spark, small_root), tables.movies(spark, small_root)
    plain = S.build_samples(r, m, block_rows=None)
    blocked = S.build_samples(r, m, block_rows=200)
    assert plain.count() == blocked.count()
    assert plain.exceptAll(blocked).count() == 0
    assert blocked.exceptAll(plain).count() == 0


def test_heavy_users_do_not_join_items_again(spark):
    movies = _movies(spark, [(1, "A (2000)", "Drama")])
    ratings = _ratings(spark, [(1, 1, 4.0, 86_400 * i) for i in range(500)])
    plain, blocked = (S.build_samples(ratings, movies, block_rows=rows)._jdf.queryExecution().optimizedPlan()
                      .toString().count("AS release_year#") for rows in (None, 200))
    assert blocked == plain > 0


def test_blocks_of_uneven_days_match_plain_window(spark):
    movies = _movies(spark, [(i, f"A ({1990 + i})", "Drama|War" if i % 3 else "Comedy") for i in range(1, 8)])
    days = [d for d in range(60) for _ in range((1, 3, 150, 7, 450)[d % 5])]
    ratings = _ratings(spark, [(i % 50 // 49, i % 9, i % 11 / 2, 86_400 * d + i) for i, d in enumerate(days)])
    plain, blocked = (S.build_samples(ratings, movies, block_rows=rows) for rows in (None, 200))
    assert blocked.count() == plain.count() and plain.exceptAll(blocked).isEmpty()


def test_repeated_rows_are_kept(spark):
    movies = _movies(spark, [(1, "A (2000)", "Drama")])
    rows = [(1, 1, 4.0, 1), (1, 1, 4.0, 2), (1, 1, 4.0, 2), (1, 1, 4.0, 3)]
    out = S.build_samples(_ratings(spark, rows), movies)
    assert out.count() == 2
    assert sorted(r.user_rating_count for r in out.collect()) == [2, 3]
    assert out.where(F.col("item_rating_count") != 4).count() == 0


def test_ratings_carry_genres_as_one_string(spark):
    movies = spark.createDataFrame([(1, "A (2001)", "Drama|War")], "item_id long, title string, genres string")
    stats = S.item_stats(spark.createDataFrame([(1, 4.0)], "item_id long, rating double"))
    row = S.item_dimension(movies, stats).first()
    assert (row._genres, row.item_genre_1, row.item_genre_2, row.item_genre_3) == ("Drama|War", "Drama", "War", None)
