"""Streams give the batch result; learned item vectors put co-liked items closer."""

from sparkrec.operators import embeddings as E
from sparkrec.plans import embeddings, ingest
from sparkrec.schemas import RATING_UPLOADS
from sparkrec.sources import tables
from sparkrec.streaming import uploads


def test_upload_stream_equals_batch(spark, small_root, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    streamed = uploads.rating_upload_stream(spark, small_root, out=out, checkpoint=ck).toPandas()
    batch = ingest.rating_upload_ingest(spark, small_root).toPandas()
    key = ["file_name", "line_no"]
    assert len(streamed) == len(batch)
    merged = streamed.merge(batch, on=list(batch.columns), how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    # A restart from the same checkpoint finds nothing new and adds no rows.
    again = uploads.rating_upload_stream(spark, small_root, out=out, checkpoint=ck).toPandas()
    assert len(again) == len(streamed)
    assert not again.duplicated(key).any()


def test_item2vec_puts_co_liked_items_closer(spark, data_root):
    seqs = E.item_sequences(tables.ratings(spark, data_root))
    vectors = E.model_vectors(E.train_item2vec(seqs, seed=3, partitions=2))
    assert vectors.count() > 0
    row = E.cosine_quality(vectors, seqs).first()
    assert row.co_liked > row.all_pairs


def test_small_upload_files_share_a_micro_batch(spark, tmp_path):
    for i in range(4):
        lines = [(f"f{i}.csv", 1, "userId,movieId,rating,timestamp"), (f"f{i}.csv", 2, f"{i},5,4.0,1000")]
        spark.createDataFrame(lines, RATING_UPLOADS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/lines")
    uploads.start_upload_stream(spark, f"{tmp_path}/lines", f"{tmp_path}/out", f"{tmp_path}/state").awaitTermination()
    assert uploads.ingested_ratings(spark, f"{tmp_path}/out").count() == 4
    assert len(list((tmp_path / "out" / "ratings").glob("batch=*"))) == 1


def test_training_uses_the_whole_cluster_where_there_are_items_enough():
    tasks = [embeddings.training_partitions(items, 12) for items in (0, 400_000, 700_000, 40_000_000)]
    assert tasks == [4, 4, 7, 12]
