"""Continuous ingest of uploaded rating lines with validation, quarantine and restart.

The source is a file stream of upload line tables. Every line is classified by
the same rules as the batch ingest; repeated (file_name, line_no) keys are
dropped with streaming state, so a line listed twice, even in two different
micro-batches, yields one row. Each micro-batch writes its valid rows and its
quarantined lines into folders named after the batch id, replacing them if the
batch is replayed after a failure, so output is exactly once. The checkpoint
records which input files are done: a restart resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec import schemas
from sparkrec.session import scratch_path
from sparkrec.sources import uploads as U
from sparkrec.sources.tables import batch_limit, stream_path


def _write_batch(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        (batch.where(F.col("kind") == "valid").select(*U.KEY, "user_id", "item_id", "rating", "ts")
         .write.mode("overwrite").parquet(f"{out}/ratings/batch={batch_id}"))
        (batch.where(F.col("kind") == "invalid").select(*U.KEY, "line", "reason")
         .write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}"))
        batch.unpersist()
    return write


def start_upload_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                        files_per_trigger: int | None = None, available_now: bool = True,
                        pattern: str = "*.parquet"):
    """Start the ingest stream from the upload-line files under ``source``."""
    lines = (spark.readStream.schema(schemas.RATING_UPLOADS)
             .options(**batch_limit(files_per_trigger))
            .option("pathGlobFilter", pattern).parquet(source))
    classified = U.classify_lines(lines).dropDuplicates(U.KEY)
    writer = (classified.writeStream.foreachBatch(_write_batch(out))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def ingested_ratings(spark: SparkSession, out: str) -> DataFrame:
    """All valid rows written by the stream so far."""
    return spark.read.schema(
        "file_name string, line_no long, user_id long, item_id long, rating double, ts long"
    ).parquet(f"{out}/ratings").drop("batch")


def rating_upload_stream(spark: SparkSession, root: str, out: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Run the ingest stream over ``root``'s upload lines until caught up; return its rows."""
    out = out or scratch_path(spark, "upload-stream-out")
    checkpoint = checkpoint or scratch_path(spark, "upload-stream-checkpoint")
    q = start_upload_stream(spark, stream_path(root, "rating_uploads"), out, checkpoint)
    q.awaitTermination()
    return ingested_ratings(spark, out)
