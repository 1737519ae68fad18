"""Jobs without reference SQL, checked by brute force, round trips or accuracy bounds."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee import jobs, schemas
from marquee.plans import reference_sql as ref
from tests.compare import assert_same_rows, duckdb_rows


@pytest.fixture(scope="module")
def movies_pdf(spark, sf001):
    return jobs.stg_movies(spark, sf001).toPandas()


def test_build_star_schema_writes_what_the_mart_jobs_compute(spark, sf001):
    counts = {r["mart"]: r["row_count"] for r in jobs.build_star_schema(spark, sf001).collect()}
    assert len(counts) == 11
    for mart, n in counts.items():
        assert getattr(jobs, mart)(spark, sf001).count() == n, mart
    folder = jobs.output_folder(spark, sf001, "star")
    written = spark.read.parquet(f"{folder}/dim_people").collect()
    assert_same_rows(written, duckdb_rows(sf001, ref.DIM_PEOPLE_SQL))
    # A rerun replaces the marts with identical ones.
    again = {r["mart"]: r["row_count"] for r in jobs.build_star_schema(spark, sf001).collect()}
    assert again == counts
    assert_same_rows(spark.read.parquet(f"{folder}/dim_people").collect(), written)


def test_quality_suite_counts_match_brute_force(spark, sf001):
    report = {(r["table_name"], r["check_name"], r["column_name"]): r for r in
              jobs.run_quality_suite(spark, sf001).collect()}
    assert len(report) == 103
    assert report[("stg_cast", "unique", "credit_id")]["failures"] == len(
        duckdb_rows(sf001, ref.DUPLICATE_CREDIT_IDS_SQL))
    assert report[("stg_movies", "not_null", "title")]["failures"] == len(duckdb_rows(sf001, ref.MOVIE_TITLE_NULLS_SQL))
    runtime = duckdb_rows(sf001, ref.RUNTIME_OUT_OF_RANGE_SQL)[0]
    assert (report[("fct_movies", "expect_column_values_to_be_between", "runtime")]["failures"],
            report[("fct_movies", "expect_column_values_to_be_between", "runtime")]["status"]) == runtime
    assert report[("int_movie_countries", "relationships", "origin_country_code")]["failures"] == len(
        duckdb_rows(sf001, ref.ORPHAN_ORIGIN_COUNTRIES_SQL))
    assert report[("int_movie_genres", "unique_combination_of_columns", "movie_id,genre_id")]["failures"] == len(
        duckdb_rows(sf001, ref.DUPLICATE_MOVIE_GENRE_PAIRS_SQL))
    cast_nulls = dict(duckdb_rows(sf001, ref.CAST_ROLE_GAPS_SQL))
    assert report[("fct_credits", "not_null", "character")]["failures"] == cast_nulls["character"]
    for row in report.values():
        expected = "pass" if row["failures"] == 0 else row["severity"]
        assert row["status"] == expected


def test_export_payload_json_parses_back_to_the_newest_record(spark, sf001):
    exported = jobs.export_payload_json(spark, sf001)
    parsed = exported.select(
        "movie_id",
        F.from_json("genres", schemas.PAYLOAD_FIELDS["genres"]).alias("genres"),
        F.from_json("production_companies", schemas.PAYLOAD_FIELDS["production_companies"]).alias("companies"),
        F.from_json("belongs_to_collection", schemas.PAYLOAD_FIELDS["belongs_to_collection"]).alias("collection"),
    )
    movies = jobs.stg_movies(spark, sf001).select(
        "movie_id", "genres", F.col("production_companies").alias("companies"),
        F.col("belongs_to_collection").alias("collection"))
    assert sorted(map(str, parsed.collect())) == sorted(map(str, movies.collect()))
    written_nulls = exported.where(F.col("production_companies").contains('"logo_path":null')).count()
    null_logos = jobs.stg_movies(spark, sf001).where(
        F.exists("production_companies", lambda c: c["logo_path"].isNull())).count()
    assert written_nulls == null_logos > 0


def test_profiles_match_pandas(spark, sf001, movies_pdf):
    profile = {r["column_name"]: r for r in jobs.profile_columns(spark, sf001).collect()}
    nulls = {r["column_name"]: r for r in jobs.null_profile(spark, sf001).collect()}
    assert list(profile) == list(movies_pdf.columns) and len(profile) == 27
    rows = len(movies_pdf)
    for column in movies_pdf.columns:
        missing = int(movies_pdf[column].isna().sum())
        assert profile[column]["non_null"] == rows - missing, column
        assert nulls[column]["null_count"] == missing, column
        assert math.isclose(nulls[column]["null_fraction"], missing / rows), column
    assert profile["genres"]["data_type"] == "array<struct<id:bigint,name:string>>"
    assert profile["release_date"]["data_type"] == "date"


def test_approximate_summaries_stay_within_their_bounds(spark, sf001, movies_pdf):
    exact = {r["column_name"]: r for r in jobs.describe_numeric(spark, sf001).collect()}
    for row in jobs.describe_numeric_approx(spark, sf001).collect():
        name = row["column_name"]
        values = np.sort(movies_pdf[name].dropna().to_numpy(dtype=float))
        n = len(values)
        for key in ("count", "mean", "std", "min", "max"):
            assert row[key] == pytest.approx(exact[name][key], nan_ok=True), (name, key)
        for q, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert row[q] in set(values), (name, q)
            lo, hi = np.searchsorted(values, row[q], "left"), np.searchsorted(values, row[q], "right")
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1, (name, q)
    people = jobs.count_distinct_people(spark, sf001).first()["people"]
    approx = jobs.count_distinct_people_approx(spark, sf001).first()["people"]
    assert abs(approx - people) <= 0.05 * people


def test_legacy_star_build_counts_each_model(spark, sf001):
    counts = {r["model"]: r["row_count"] for r in jobs.legacy_star_build(spark, sf001).collect()}
    assert len(counts) == 12
    for model, n in counts.items():
        assert getattr(jobs, model)(spark, sf001).count() == n, model


def test_catalog_refresh_is_consistent(spark, sf001):
    row = jobs.catalog_refresh(spark, sf001).first()
    titles = jobs.discover_titles(spark, sf001).count()
    assert row["landed_titles"] == titles and row["fetched_records"] == titles
    assert row["marts"] == 11 and row["checks"] == 103
    assert row["passed"] + row["warned"] + row["errored"] == 103
    assert row["status"] == ("error" if row["errored"] else "warn" if row["warned"] else "pass")


def test_entry_data_dirs_are_arguments(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    assert jobs.genre_roi(spark, small).columns == ["genre_id", "name", "movies", "revenue", "budget", "roi"]


def test_reliable_build_checkpoints_and_writes_the_same_marts(spark, sf001):
    import tempfile

    from marquee.plans import build
    from marquee.sources.tables import Tables

    t = Tables(spark, sf001)
    plain = build.write_star(t.movie_details_raw, t.code_lists(), tempfile.mkdtemp(prefix="star-"))
    reliable = build.write_star(t.movie_details_raw, t.code_lists(), tempfile.mkdtemp(prefix="star-"),
                                reliable=True)
    assert plain == reliable


def test_profiles_match_pandas_on_odd_tables(spark, data_root):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    movies = jobs.stg_movies(spark, odd).toPandas()
    profile = {r["column_name"]: r["non_null"] for r in jobs.profile_columns(spark, odd).collect()}
    nulls = {r["column_name"]: r["null_count"] for r in jobs.null_profile(spark, odd).collect()}
    for column in movies.columns:
        missing = int(movies[column].isna().sum())
        assert profile[column] == len(movies) - missing and nulls[column] == missing, column
