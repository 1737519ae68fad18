"""Results do not depend on partitioning, and the newest-record step is idempotent."""

import pytest

from marquee import jobs
from marquee.plans import staging
from marquee.sources.tables import Tables

JOBS = ["genre_roi", "dim_people", "dim_companies", "failed_fetches", "describe_numeric", "int_movie_companies",
        "top_grossing_actors", "budget_trend", "repeat_occurrences"]


@pytest.mark.parametrize("name", JOBS)
def test_same_result_with_any_shuffle_partition_count(spark, sf001, name):
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(sorted(map(str, getattr(jobs, name)(spark, sf001).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", setting)
    assert results[0] == results[1]


def test_newest_record_step_is_idempotent(spark, sf001):
    raw = Tables(spark, sf001).movie_details_raw
    once = staging.latest_movie_records(raw)
    twice = staging.latest_movie_records(once)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
