"""Per-day ingest counts while raw detail envelopes arrive as a stream.

Rows, failed lookups and distinct movies per UTC day of ``ingested_at``.
Late rows count toward their own day whenever they arrive, so no watermark
drops anything.

Exact distinct counts are not a streaming aggregate, so each micro-batch is
pre-aggregated to (day, movie_id) with its row and failure counts and
written under its own batch id. A replayed batch (after a restart from the
checkpoint) overwrites its own folder instead of adding a second copy, so
progress is neither lost nor double-counted. The final per-day numbers are a
batch aggregate over those partial counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.columns import utc_day


def per_movie_day(batch: DataFrame) -> DataFrame:
    """(day, movie_id, rows, failed) of a batch of (movie_id, ingested_at, failed) rows."""
    return batch.groupBy(utc_day("ingested_at").alias("day"), "movie_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("failed").alias("failed"),
    )


def daily_counts(partials: DataFrame) -> DataFrame:
    """(day, rows, failed, movies) from per-(day, movie) partial counts of any number of batches."""
    return partials.groupBy("day").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("failed").cast("bigint").alias("failed"),
        F.count_distinct("movie_id").alias("movies"),
    )


def start_ingest_counts(spark: SparkSession, source: str, state_folder: str, files_per_batch: int = 100):
    """Start the stream over Parquet envelopes landing in ``source`` (a folder or a glob).

    ``state_folder`` holds the checkpoint and the per-batch partial counts;
    reuse it to resume. Only the columns the counts need are read: the id, the
    time and one payload leaf, which is enough to tell a failed lookup. Each
    micro-batch takes up to ``files_per_batch`` new files.
    """
    state_folder = state_folder.rstrip("/")
    partials_path = f"{state_folder}/partials"
    stream = (
        spark.readStream.schema(schemas.raw_details(["adult"]))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
        .select("movie_id", "ingested_at", F.col("payload_json").isNull().alias("failed"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (per_movie_day(batch).write.mode("overwrite")
         .parquet(f"{partials_path}/batch={batch_id}"))

    return (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{state_folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def read_daily_counts(spark: SparkSession, state_folder: str) -> DataFrame:
    """Current per-day counts from the partial counts written so far."""
    partials = spark.read.schema("day DATE, movie_id BIGINT, rows BIGINT, failed BIGINT").parquet(
        f"{state_folder.rstrip('/')}/partials"
    )
    return daily_counts(partials)


def run_ingest_counts(spark: SparkSession, source: str, state_folder: str, files_per_batch: int = 100) -> DataFrame:
    """Process everything available in ``source`` and return the per-day counts."""
    query = start_ingest_counts(spark, source, state_folder, files_per_batch)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return read_daily_counts(spark, state_folder)
