"""The declared quality suite of the catalog and the single checks built on it.

The suite holds 103 checks over the code lists, the staging and intermediate
models and the marts. Five are warn-only; every other failure is an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.checks import (
    ACCEPTED_VALUES, BETWEEN, NOT_NULL, RELATIONSHIP, UNIQUE, UNIQUE_COMBINATION, Check,
    accepted_values_violations, grade, grade_by_thresholds, relationship_failures,
    relationship_violations, run_checks, unique_combination_violations, unique_violations,
)

GENDER_LABELS = ("Female", "Male", "Non-binary", "Not specified")
CREDIT_TYPES = ("Cast", "Crew")
PLACEHOLDER_COUNTRIES = "origin_country_code not in ('IK', 'UR')"


def _nn(table, column, **kw):
    return Check(table, NOT_NULL, (column,), **kw)


def _uq(table, column, **kw):
    return Check(table, UNIQUE, (column,), **kw)


def _pk(table, column):
    return [_nn(table, column), _uq(table, column)]


def _combo(table, *columns):
    return Check(table, UNIQUE_COMBINATION, tuple(columns))


def _rel(table, column, to, field, **kw):
    return Check(table, RELATIONSHIP, (column,), to=to, field=field, **kw)


def _range(table, column, lo=0, hi=None, **kw):
    return Check(table, BETWEEN, (column,), min_value=lo, max_value=hi, **kw)


def _accepted(table, column, values):
    return Check(table, ACCEPTED_VALUES, (column,), values=tuple(values))


SUITE: list[Check] = [
    # Code lists.
    *_pk("genre_codes", "id"),
    *_pk("country_codes", "iso_3166_1"),
    *_pk("language_codes", "iso_639_1"),
    # Typed movies.
    *_pk("stg_movies", "movie_id"),
    _nn("stg_movies", "title"),
    *[_range("stg_movies", c) for c in ("revenue", "budget", "runtime", "popularity")],
    _range("stg_movies", "vote_average", 0, 10),
    _range("stg_movies", "vote_count"),
    # Cast credits.
    *_pk("stg_cast", "credit_id"),
    _nn("stg_cast", "movie_id"),
    _rel("stg_cast", "movie_id", "stg_movies", "movie_id"),
    _nn("stg_cast", "person_id"),
    _nn("stg_cast", "name"),
    _accepted("stg_cast", "gender", GENDER_LABELS),
    _range("stg_cast", "popularity"),
    _range("stg_cast", "cast_order"),
    # Crew credits.
    *_pk("stg_crew", "credit_id"),
    _nn("stg_crew", "movie_id"),
    _rel("stg_crew", "movie_id", "stg_movies", "movie_id"),
    _nn("stg_crew", "person_id"),
    _nn("stg_crew", "name"),
    _accepted("stg_crew", "gender", GENDER_LABELS),
    _range("stg_crew", "popularity"),
    # All credits.
    *_pk("int_credits", "credit_id"),
    _nn("int_credits", "credit_type"),
    _accepted("int_credits", "credit_type", CREDIT_TYPES),
    # Movie genres, countries and companies.
    _combo("int_movie_genres", "movie_id", "genre_id"),
    _nn("int_movie_genres", "movie_id"),
    _nn("int_movie_genres", "genre_id"),
    _rel("int_movie_genres", "genre_id", "genre_codes", "id"),
    _nn("int_movie_genres", "genre_name", severity="warn"),
    _combo("int_movie_countries", "movie_id", "origin_country_code"),
    _nn("int_movie_countries", "movie_id"),
    _nn("int_movie_countries", "origin_country_code"),
    _rel("int_movie_countries", "origin_country_code", "country_codes", "iso_3166_1", where=PLACEHOLDER_COUNTRIES),
    _combo("int_movie_companies", "movie_id", "company_id"),
    _nn("int_movie_companies", "movie_id"),
    _nn("int_movie_companies", "company_id"),
    _nn("int_movie_companies", "company_name"),
    _rel("int_movie_companies", "origin_country", "country_codes", "iso_3166_1"),
    # Dimensions.
    *_pk("dim_movies", "movie_id"),
    _uq("dim_movies", "imdb_id", severity="warn", where="imdb_id is not null"),
    _nn("dim_movies", "title"),
    _rel("dim_movies", "original_language", "dim_languages", "language_code", where="original_language is not null"),
    *_pk("dim_people", "person_id"),
    _accepted("dim_people", "gender", ("Male", "Female", "Non-binary", "Not specified")),
    *_pk("dim_companies", "company_id"),
    _nn("dim_companies", "company_name", severity="warn"),
    _rel("dim_companies", "origin_country", "country_codes", "iso_3166_1"),
    *_pk("dim_genres", "genre_id"),
    *_pk("dim_countries", "country_code"),
    *_pk("dim_languages", "language_code"),
    # Movie facts.
    *_pk("fct_movies", "movie_id"),
    _rel("fct_movies", "movie_id", "dim_movies", "movie_id"),
    _range("fct_movies", "revenue"),
    _range("fct_movies", "budget"),
    _range("fct_movies", "runtime", 0, 1000, severity="warn"),
    _range("fct_movies", "popularity"),
    _range("fct_movies", "vote_average", 0, 10),
    _range("fct_movies", "vote_count"),
    # Credit facts.
    *_pk("fct_credits", "credit_id"),
    _nn("fct_credits", "movie_id"),
    _rel("fct_credits", "movie_id", "dim_movies", "movie_id"),
    _nn("fct_credits", "person_id"),
    _rel("fct_credits", "person_id", "dim_people", "person_id"),
    _nn("fct_credits", "credit_type"),
    _accepted("fct_credits", "credit_type", CREDIT_TYPES),
    _nn("fct_credits", "character", where="credit_type = 'Cast'"),
    _nn("fct_credits", "cast_order", where="credit_type = 'Cast'"),
    _range("fct_credits", "cast_order"),
    _nn("fct_credits", "job", where="credit_type = 'Crew'"),
    _nn("fct_credits", "department", where="credit_type = 'Crew'", severity="warn"),
    # Bridges.
    _combo("bridge_movies_genres", "movie_id", "genre_id"),
    _nn("bridge_movies_genres", "movie_id"),
    _rel("bridge_movies_genres", "movie_id", "dim_movies", "movie_id"),
    _nn("bridge_movies_genres", "genre_id"),
    _rel("bridge_movies_genres", "genre_id", "dim_genres", "genre_id"),
    _nn("bridge_movies_origin_countries", "movie_id"),
    _rel("bridge_movies_origin_countries", "movie_id", "dim_movies", "movie_id"),
    _nn("bridge_movies_origin_countries", "origin_country_code"),
    _rel("bridge_movies_origin_countries", "origin_country_code", "dim_countries", "country_code",
         where=PLACEHOLDER_COUNTRIES),
    _nn("bridge_movies_prod_companies", "movie_id"),
    _rel("bridge_movies_prod_companies", "movie_id", "dim_movies", "movie_id"),
    _nn("bridge_movies_prod_companies", "company_id"),
    _rel("bridge_movies_prod_companies", "company_id", "dim_companies", "company_id"),
]


def seed_key_checks(code_lists: dict[str, DataFrame]) -> DataFrame:
    """Primary-key checks (not null, unique) on each code list's code column."""
    checks = [c for c in SUITE if c.table in ("genre_codes", "country_codes", "language_codes")]
    tables = {"genre_codes": code_lists["genres"], "country_codes": code_lists["countries"],
              "language_codes": code_lists["languages"]}
    return run_checks(checks, tables).select(
        "table_name", "column_name", "check_name", "failures", "status"
    )


def movie_title_nulls(movies: DataFrame) -> DataFrame:
    return movies.where(F.col("title").isNull()).select("movie_id", "ingested_at")


def duplicate_credit_ids(cast: DataFrame) -> DataFrame:
    return unique_violations(cast, "credit_id")


def duplicate_movie_genre_pairs(movie_genres: DataFrame) -> DataFrame:
    return unique_combination_violations(movie_genres, ["movie_id", "genre_id"])


def unexpected_gender_labels(people: DataFrame) -> DataFrame:
    return accepted_values_violations(people, "gender", GENDER_LABELS)


def orphan_movie_languages(movies: DataFrame, languages: DataFrame) -> DataFrame:
    return relationship_violations(
        movies.select("movie_id", "original_language"), "original_language", languages, "iso_639_1"
    ).select("movie_id", "original_language")


def orphan_origin_countries(movie_countries: DataFrame, countries: DataFrame) -> DataFrame:
    return relationship_violations(
        movie_countries, "origin_country_code", countries, "iso_3166_1", where=PLACEHOLDER_COUNTRIES
    ).select("movie_id", "origin_country_code")


def vote_average_out_of_range(movies: DataFrame) -> DataFrame:
    c = F.col("vote_average")
    return movies.where(c.isNotNull() & ((c < 0) | (c > 10))).select("movie_id", "vote_average")


def runtime_out_of_range(movies: DataFrame) -> DataFrame:
    """Warn-only runtime range check as (failures, status)."""
    c = F.col("runtime")
    counted = movies.agg(F.count_if(c.isNotNull() & ((c < 0) | (c > 1000))).alias("failures"))
    return counted.select("failures", grade(F.col("failures"), F.lit("warn")).alias("status"))


def cast_role_gaps(credits: DataFrame) -> DataFrame:
    """Scoped not-null counts on cast rows: character and cast order."""
    cast = credits.where(F.col("credit_type") == "Cast")
    counted = cast.agg(
        F.count_if(F.col("character").isNull()).alias("character"),
        F.count_if(F.col("cast_order").isNull()).alias("cast_order"),
    )
    return counted.select(F.inline(F.array(
        F.struct(F.lit("character").alias("check_column"), F.col("character").cast("bigint").alias("failures")),
        F.struct(F.lit("cast_order").alias("check_column"), F.col("cast_order").cast("bigint").alias("failures")),
    )))


def threshold_graded_orphans(child: DataFrame, column: str, parent: DataFrame, field: str,
                             warn_at: int = 10, error_at: int = 100) -> DataFrame:
    """Relationship check graded by failure count: pass, warn or error."""
    failures = relationship_failures(child, column, parent, field)
    return failures.select(
        F.col("failures").cast("bigint").alias("failures"),
        grade_by_thresholds(F.col("failures"), warn_at, error_at).alias("status"),
    )


def report_by_table(report: DataFrame) -> DataFrame:
    """Per checked table: how many checks ran, passed, warned and errored."""
    graded = [F.count_if(F.col("status") == status).alias(name)
              for status, name in (("pass", "passed"), ("warn", "warned"), ("error", "errored"))]
    return report.groupBy("table_name").agg(F.count(F.lit(1)).alias("checks"), *graded)


def suite_outcome(report: DataFrame) -> DataFrame:
    """One summary row: checks run, passed, warned and errored, and the overall status."""
    return report.agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("status") == "pass").alias("passed"),
        F.count_if(F.col("status") == "warn").alias("warned"),
        F.count_if(F.col("status") == "error").alias("errored"),
    ).withColumn(
        "status",
        F.when(F.col("errored") > 0, "error").when(F.col("warned") > 0, "warn").otherwise("pass"),
    )
