"""Stream counts equal batch counts; a restart neither drops nor double-counts."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from marquee import schemas
from marquee.streaming import ingest_counts


def envelopes(spark, rows):
    return spark.createDataFrame(
        [(m, None if failed else ("T",), t) for m, failed, t in rows],
        "movie_id BIGINT, payload_json STRUCT<title: STRING>, ingested_at TIMESTAMP",
    )


def land(spark, rows, folder):
    # Pad the envelope to the declared raw schema so the stream reads it as landed data.
    df = envelopes(spark, rows)
    full = spark.createDataFrame([], schemas.MOVIE_DETAILS_RAW)
    padded = df.select("movie_id", F.when(F.col("payload_json").isNotNull(),
                                          F.struct(F.col("payload_json.title").alias("title")))
                       .alias("payload_json"), "ingested_at")
    full.unionByName(padded, allowMissingColumns=True).coalesce(1).write.mode("append").parquet(folder)


def counts(df):
    return sorted((r["day"], r["rows"], r["failed"], r["movies"]) for r in df.collect())


def test_restart_and_late_rows(spark):
    source = tempfile.mkdtemp(prefix="stream-src-")
    state = tempfile.mkdtemp(prefix="stream-state-")
    day1, day2 = dt.datetime(2024, 5, 1, 10), dt.datetime(2024, 5, 2, 23, 59)
    land(spark, [(1, False, day1), (1, True, day1), (2, False, day2)], source)
    first = counts(ingest_counts.run_ingest_counts(spark, source, state, files_per_batch=1))
    assert first == [(dt.date(2024, 5, 1), 2, 1, 1), (dt.date(2024, 5, 2), 1, 0, 1)]
    # Rerun over the same files: nothing new, nothing counted twice.
    assert counts(ingest_counts.run_ingest_counts(spark, source, state)) == first
    # A late row for the first day arrives in a new file.
    land(spark, [(3, True, day1)], source)
    assert counts(ingest_counts.run_ingest_counts(spark, source, state)) == [
        (dt.date(2024, 5, 1), 3, 2, 2), (dt.date(2024, 5, 2), 1, 0, 1)]


def test_partial_counts_merge_like_one_batch(spark):
    day = dt.datetime(2024, 1, 1)

    def flagged(rows):
        return envelopes(spark, rows).select(
            "movie_id", "ingested_at", F.col("payload_json").isNull().alias("failed"))

    first, second = [(1, False, day)], [(2, True, day), (1, False, day)]
    halves = ingest_counts.per_movie_day(flagged(first)).unionByName(
        ingest_counts.per_movie_day(flagged(second)))
    whole = ingest_counts.per_movie_day(flagged(first + second))
    assert counts(ingest_counts.daily_counts(halves)) == counts(ingest_counts.daily_counts(whole)) == [
        (dt.date(2024, 1, 1), 3, 1, 2)]


def test_days_are_utc_whatever_the_session_zone(spark):
    late_evening_utc = dt.datetime(2024, 3, 1, 23, 30)
    rows = envelopes(spark, [(1, False, late_evening_utc)]).select(
        "movie_id", "ingested_at", F.col("payload_json").isNull().alias("failed"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        day = ingest_counts.per_movie_day(rows).first()["day"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert day == dt.date(2024, 3, 1)
