"""Landing: discovered titles from result pages, and detail envelopes for them.

The discovery step flattens landed result pages into one row per title,
keeps titles passing the discovery filter, and lets a newer run replace a
year. The details step looks every discovered id up in the landed payloads
and wraps each result in an envelope with its ingestion time; ids never
reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas

MAX_PAGES = 500
RESULT_FIELDS = [
    "id", "title", "original_title", "original_language", "overview", "release_date", "genre_ids",
    "adult", "popularity", "vote_average", "vote_count",
]


def flatten_pages(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """One row per result of every valid page: (run_id, release_year, result fields).

    A (run, year) counts only when a page-1 row has a non-empty result list;
    its page limit is page 1's ``total_pages`` (null meaning 1), capped at
    ``max_pages``. Identical repeated page rows count once; pages with null
    results add nothing; a title on two pages stays twice.
    """
    distinct_pages = pages.dropDuplicates()
    first_pages = (
        distinct_pages.where((F.col("page") == 1) & (F.size("results") > 0))
        .groupBy("run_id", "release_year")
        .agg(F.max(F.least(F.coalesce("total_pages", F.lit(1)), F.lit(max_pages))).alias("page_limit"))
    )
    valid = distinct_pages.join(first_pages, ["run_id", "release_year"]).where(
        (F.col("page") >= 1) & (F.col("page") <= F.col("page_limit"))
    )
    return valid.select("run_id", "release_year", F.explode("results").alias("r")).select(
        "release_year", "run_id", *[F.col(f"r.{f}").alias(f) for f in RESULT_FIELDS]
    )


def discovery_filter(start_year: int = 2000, end_year: int = 2025, min_votes: int = 100) -> Column:
    """Non-adult titles released in [start_year, end_year] with at least ``min_votes``; null fails."""
    released = F.try_to_date(F.col("release_date"), "yyyy-MM-dd")
    lo = F.make_date(F.lit(start_year), F.lit(1), F.lit(1))
    hi = F.make_date(F.lit(end_year), F.lit(12), F.lit(31))
    cond = (F.col("adult") == F.lit(False)) & released.between(lo, hi) & (F.col("vote_count") >= min_votes)
    return F.coalesce(cond, F.lit(False))


def newest_run_per_year(titles: DataFrame) -> DataFrame:
    """Keep per release year only the rows of its largest run id, as runs replace years in order.

    The (year, newest run) table has one row per release year, a bound set by
    the calendar, so it is broadcast to the semi join.
    """
    newest = titles.groupBy("release_year").agg(F.max("run_id").alias("run_id"))
    return titles.join(F.broadcast(newest), ["release_year", "run_id"], "left_semi")


def discover_titles(pages: DataFrame, start_year: int = 2000, end_year: int = 2025, min_votes: int = 100,
                    max_pages: int = MAX_PAGES) -> DataFrame:
    """Landed discovered titles: valid pages flattened, filtered, newest run per year."""
    kept = flatten_pages(pages, max_pages).where(discovery_filter(start_year, end_year, min_votes))
    return newest_run_per_year(kept).select(
        "release_year", "run_id", *RESULT_FIELDS
    )


def landed_counts(titles: DataFrame) -> DataFrame:
    """Rows per release year plus one total row whose release_year is null."""
    return titles.rollup("release_year").agg(F.count(F.lit(1)).alias("rows")).select(
        F.col("release_year").cast("int").alias("release_year"), "rows"
    )


def write_by_year(titles: DataFrame, path: str, max_records_per_file: int = 1_000_000) -> None:
    """Write one folder per release_year, replacing only the years that have rows.

    Each task sorts its own rows by year and writes them without a shuffle,
    so a year holding most titles is still written by many tasks.
    """
    (titles.sortWithinPartitions("release_year").write
     .mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", max_records_per_file)
     .partitionBy("release_year")
     .parquet(path))


def read_landed_titles(spark: SparkSession, path: str) -> DataFrame:
    """Landed titles back from their year folders, in landing column order."""
    schema = "release_year INT, run_id BIGINT, " + ", ".join(
        f"{f} {t}" for f, t in [
            ("id", "BIGINT"), ("title", "STRING"), ("original_title", "STRING"),
            ("original_language", "STRING"), ("overview", "STRING"), ("release_date", "STRING"),
            ("genre_ids", "ARRAY<BIGINT>"), ("adult", "BOOLEAN"), ("popularity", "DOUBLE"),
            ("vote_average", "DOUBLE"), ("vote_count", "BIGINT"),
        ]
    )
    return spark.read.schema(schema).parquet(path).select("release_year", "run_id", *RESULT_FIELDS)


def attach_details(ids: DataFrame, payloads: DataFrame) -> DataFrame:
    """Look every discovered id up among payloads (one per id); a miss leaves a null payload.

    Repeated ids stay repeated, as each is a lookup of its own.
    """
    return ids.select(F.col("id").alias("movie_id")).join(payloads, "movie_id", "left")


def next_fetches(ids: DataFrame, raw: DataFrame, as_of: Column, max_age_days: int) -> DataFrame:
    """The distinct ``ids`` whose details must be fetched: movie_id, reason and last_success_at.

    'new' has no fetch up to ``as_of``; the newest fetch of 'failed' found nothing; that of
    'stale' is more than ``max_age_days`` days of 24 hours old. Others are up to date and give no row.
    """
    fetched = raw.where(F.col("ingested_at") <= as_of).groupBy("movie_id").agg(
        F.max("ingested_at").alias("last"), F.max(F.when(F.col("payload_json").isNotNull(), F.col("ingested_at"))).alias("last_success_at"))
    age = F.unix_micros(as_of) - F.unix_micros("last")
    reason = (F.when(F.col("last").isNull(), "new").when(F.col("last_success_at").isNull() | (F.col("last_success_at") < F.col("last")), "failed")
              .when(age > max_age_days * 86_400_000_000, "stale"))
    wanted = ids.select(F.col("id").alias("movie_id")).where("movie_id IS NOT NULL").distinct()
    return wanted.join(fetched, "movie_id", "left").select("movie_id", reason.alias("reason"), "last_success_at").where("reason IS NOT NULL")


def wrap_envelope(details: DataFrame, ingested_at) -> DataFrame:
    """(movie_id, payload_json, ingested_at) with the run's ingestion time passed in, so reruns agree."""
    return details.select(
        "movie_id", "payload_json", F.lit(ingested_at).cast("timestamp").alias("ingested_at")
    )


def write_raw_details(envelopes: DataFrame, path: str, max_records_per_file: int = 500_000) -> None:
    """Replace the raw details table as Snappy Parquet."""
    (envelopes.write.mode("overwrite")
     .option("maxRecordsPerFile", max_records_per_file)
     .option("compression", "snappy")
     .parquet(path))
