"""Edge cases of sample files, vector files, negatives, cutoffs and streams over part files."""

from collections import Counter

from pyspark.sql import functions as F

from sparkrec import schemas
from sparkrec.operators import embeddings, samples, splits
from sparkrec.plans import ingest
from sparkrec.sources import sample_files, tables
from sparkrec.streaming import uploads


def test_long_tied_history_matches_brute_force(spark):
    # invented ratings: runs of equal rows, longer than the history of 100
    movies = [(i, f"M ({1990 + i})", g) for i, g in enumerate(["War|Drama", "Drama|Comedy", "Western", "IMAX|War"])]
    rows = [(1, i % 4, 5.0 if i % 3 else 2.0, i // 130) for i in range(600)]
    found = samples.build_samples(
        spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long"),
        spark.createDataFrame(movies, "item_id long, title string, genres string")).collect()
    ordered, expected = sorted(rows, key=lambda r: (r[3], r[1], r[2])), []
    for i in range(2, len(ordered)):
        liked = [g for r in ordered[max(0, i - 100):i] if r[2] >= 3.5 for g in movies[r[1]][2].split("|")]
        top = sorted(Counter(liked).items(), key=lambda x: (-x[1], liked.index(x[0])))
        expected.append((ordered[i][3], ordered[i][1], [g for g, _ in top][:5]))
    mine = [(r.ts, r.item_id, [g for k in range(1, 6) if (g := r[f"user_genre_{k}"])]) for r in found]
    assert sorted(mine) == sorted(expected)


def test_exact_cutoff(spark):
    times = [5, 5, 7, 86_400, 86_401, 86_401, 90_000, 500_000, None]
    df = spark.createDataFrame([(t,) for t in times], "ts long")
    known = sorted(t for t in times if t is not None)
    for q in (0.1, 0.5, 0.8, 1.0):
        smallest = next(t for t in known if sum(x <= t for x in known) >= q * len(known))
        assert df.limit(1).select(splits.exact_cutoff(df, "ts", q)).first()[0] == smallest


def test_negatives_reach_every_allowed_id(spark):
    df = spark.range(400).select("id", F.lit(9).cast("long").alias("far"), F.lit(3).cast("long").alias("near"))
    rows = splits.sample_negatives(df, ["far", "near"], 7).collect()
    assert {r.neg_item_1 for r in rows} == set(range(1, 8))
    assert {r.neg_item_2 for r in rows} == set(range(1, 8)) - {3}


def test_bad_vector_lines_are_quarantined(spark):
    lines = ["1:" + " ".join(["1"] * 10), "2:1e999 " + " ".join(["1"] * 9), "9" * 25 + ":" + " ".join(["1"] * 10)]
    good, bad = embeddings.load_vectors(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert [r.item_id for r in good.collect()] == [1]
    assert sorted(r.reason for r in bad.collect()) == ["id", "value"]


def test_quoted_fields_survive_the_round_trip(spark, tmp_path):
    value = {t: v for t, v in (("string", 'a, "b", c'), ("double", "1.5"))}
    row = spark.range(1).select(*[F.lit(value.get(t.simpleString(), "1")).cast(t).alias(c)
                                  for c, t in schemas.SAMPLE_FIELDS], F.lit("train").alias("split"))
    sample_files.write_sample_folders(row, str(tmp_path / "out"))
    assert sample_files.read_sample_folders(spark, str(tmp_path / "out")).collect() == row.collect()


def test_stream_reads_a_folder_of_part_files(spark, small_root, tmp_path):
    lines = tables.read_table(spark, small_root, "rating_uploads")
    lines.repartition(3).write.parquet(f"{tmp_path}/rating_uploads.parquet")
    streamed = uploads.rating_upload_stream(spark, str(tmp_path)).count()
    assert streamed == ingest.rating_upload_ingest(spark, small_root).count() > 0


def test_quarantines_hold_what_ingest_leaves_out(spark, data_root):
    lines = tables.read_table(spark, data_root, "rating_uploads").dropDuplicates(["file_name", "line_no"])
    bad = ingest.rating_upload_quarantine(spark, data_root)
    reasons = {r.reason for r in bad.select("reason").distinct().collect()}
    assert "fields" in reasons and reasons <= {"fields", "user_id", "item_id", "rating", "ts"}
    good = ingest.rating_upload_ingest(spark, data_root)
    key = ["file_name", "line_no"]
    rest = lines.join(bad, key, "left_anti").join(good, key, "left_anti")
    assert rest.filter(~F.lower("line").contains("userid") & (F.trim("line") != "")).count() == 0


def test_normalized_digits_are_scaled_once(spark, small_root):
    found = ingest.digits_normalized_export(spark, small_root)
    raw = ingest.digit_matrix_read(spark, small_root).filter("split <> 'test'").select(
        "split", "label", F.transform("features", lambda x: x / 255).alias("features"))
    assert found.count() == raw.count() > 0
    assert found.exceptAll(raw).isEmpty()
