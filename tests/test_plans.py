"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io

from marquee import jobs


def explained(df, mode: str) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode)
    return buffer.getvalue()


def plan(df) -> str:
    return explained(df, "simple")


def formatted(df) -> str:
    return explained(df, "formatted")


def read_schemas(df) -> list[str]:
    return [line for line in formatted(df).splitlines() if line.startswith("ReadSchema:")]


JOBS = ["stg_movies", "int_credits", "dim_people", "dim_companies", "genre_roi", "top_grossing_actors",
        "top_grossing_studios", "most_popular_actors", "actor_career_earnings", "budget_trend",
        "films_by_country", "describe_numeric", "failed_fetches", "repeat_occurrences", "multi_role_actors"]


def test_no_python_evaluation_and_no_cartesian_products(spark, sf0001):
    for name in JOBS:
        text = formatted(getattr(jobs, name)(spark, sf0001))
        for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert banned not in text, (name, banned)


def test_every_window_has_a_partition_key(spark, sf0001):
    names = JOBS + ["most_popular_movies", "describe_numeric", "budget_trend", "preview_movies"]
    for name in names:
        for line in plan(getattr(jobs, name)(spark, sf0001)).splitlines():
            if line.strip().startswith(("+- Window ", "Window ")) or " Window [" in line:
                assert ", [], [" not in line, (name, line)


def test_newest_record_step_combines_before_the_shuffle(spark, sf0001):
    text = formatted(jobs.stg_movies(spark, sf0001))
    assert "partial_max(" in text and "partial_max_by" in text
    people = formatted(jobs.dim_people(spark, sf0001))
    assert "partial_min(" in people and "partial_avg" in people


def test_narrowed_jobs_read_only_needed_payload_fields(spark, sf0001):
    assert read_schemas(jobs.failed_fetches(spark, sf0001)) == [
        "ReadSchema: struct<movie_id:bigint,payload_json:struct<adult:boolean>,ingested_at:timestamp>"]
    genres = read_schemas(jobs.int_movie_genres(spark, sf0001))
    assert sum("genres" in x for x in genres) == 1 and not any("credits" in x for x in genres)
    for schema in read_schemas(jobs.genre_roi(spark, sf0001)):
        assert "credits" not in schema and "overview" not in schema


def test_point_lookup_reaches_the_scan(spark, sf0001):
    text = formatted(jobs.credits_for_movie(spark, sf0001, movie_id=83019))
    assert "PushedFilters: [IsNotNull(movie_id), EqualTo(movie_id,83019)]" in text


def test_wide_payloads_are_scanned_once(spark, sf0001):
    for job, wide in ((jobs.stg_cast, "credits"), (jobs.stg_movies, "overview"), (jobs.export_payload_json, "credits")):
        schemas = read_schemas(job(spark, sf0001))
        assert len(schemas) == 2 and sum(wide in x for x in schemas) == 1, schemas
