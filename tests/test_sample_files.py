"""Sample CSV export and import round-trip exactly; malformed records are skipped."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrec import schemas
from sparkrec.operators import splits
from sparkrec.plans import samples
from sparkrec.sources import csv_tables
from sparkrec.sources.sample_files import (HEADER, count_skipped, read_sample_folders,
                                            write_sample_folders)
from tests.helpers import assert_same_rows


def test_export_reads_back_exactly(spark, small_root, tmp_path):
    out = str(tmp_path / "export")
    exported = samples.sample_split_random(spark, small_root, out=out)
    back = read_sample_folders(spark, out)
    cols = schemas.SAMPLE_COLUMNS + ["split"]
    # Empty numeric fields read back as 0, so null numbers round-trip as 0.
    numeric = [n for n, t in schemas.SAMPLE_FIELDS if t.typeName() != "string"]
    a = exported.select(*cols).fillna(0, subset=numeric).toPandas()
    b = back.select(*cols).toPandas()
    assert len(a) == len(b) > 0
    assert_same_rows(b, a)


def test_time_split_draws_its_samples_once(spark, small_root, monkeypatch):
    drawn, split = [], splits.time_split
    monkeypatch.setattr(splits, "time_split", lambda rows, q: drawn.append(rows) or split(rows, q))
    rows = samples.sample_split_by_time(spark, small_root).collect()
    assert "MapInArrow" not in drawn[0]._jdf.queryExecution().toString()
    assert len(rows) == drawn[0].count() and all((r.ts <= r.cutoff) == (r.split == "train") for r in rows)


def test_malformed_records_are_skipped(spark, tmp_path):
    folder = tmp_path / "set=train"
    folder.mkdir()
    good = ",".join(["1", "2", "4.0", "100", "1", "1995", "Drama", "", "", "3", "3.5", "0.5",
                     "", "", "", "", "", "2", "1990", "", "4.0", "", "", "", "", "", "", "train"])
    short = ",".join(["1", "2", "4.0"])
    bad_number = good.replace("4.0", "four", 1)
    (folder / "part-0.csv").write_text("\n".join([HEADER, good, short, bad_number]) + "\n")
    rows = read_sample_folders(spark, str(tmp_path)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.item_id, r.rating, r.item_genre_2, r.recent_item_1, r.user_year_std) == (1, 4.0, None, 0, 0.0)
    skipped = count_skipped(spark, str(tmp_path)).where(F.col("split") == "train").first()
    assert skipped.skipped == 2


def test_odd_texts_survive_in_samples_and_tables(spark, tmp_path):
    # made-up texts with everything that CSV may trip over
    odd = ["a,b", 'say "hi"', '"', '""', "back\\slash", '\\"', "two\nlines", "\r\n", "a\rb", " space ", "\t", "é中🎉", "#x",
           "userId,movieId,rating,timestamp", "null", None, ""]
    movies = spark.createDataFrame([(i, t, t) for i, t in enumerate(odd)], schemas.MOVIES)
    ratings = spark.createDataFrame([(1, i, 0.1 + i, 10 ** 12 + i) for i in range(len(odd))] * 2
                                    + [(2, None, None, None), (3, 999, 5.0, 1)], schemas.RATINGS)
    for parts in (1, 4):
        csv_tables.write_ratings(ratings.repartition(parts), str(tmp_path / "ratings"))
        csv_tables.write_movies(movies.repartition(parts), str(tmp_path / "movies"))
        back = samples.ratings_with_items(csv_tables.read_ratings(spark, str(tmp_path / "ratings")),
                                          csv_tables.read_movies(spark, str(tmp_path / "movies"))).collect()
        texts = dict(enumerate(t or None for t in odd))
        expected = [(*r, texts.get(r.item_id), texts.get(r.item_id)) for r in ratings.collect()]
        assert sorted(map(tuple, back), key=str) == sorted(expected, key=str)
    row = {n: None for n in schemas.SAMPLE_COLUMNS}
    exported = spark.createDataFrame(
        [tuple({**row, "item_id": i, "item_genre_1": t, "user_genre_5": t}.values()) + ("test",)
         for i, t in enumerate(odd)], T.StructType([*schemas.SAMPLES.fields, T.StructField("split", T.StringType())]))
    write_sample_folders(exported, str(tmp_path / "samples"))
    found = {r.item_id: (r.item_genre_1, r.user_genre_5, r.split)
             for r in read_sample_folders(spark, str(tmp_path / "samples")).collect()}
    assert found == {i: (t or None, t or None, "test") for i, t in enumerate(odd)}
