"""The quality checks declared for the older star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import LEGACY_GENDER_LABELS, LEGACY_GENDER_UNKNOWN
from marquee.operators.checks import (
    ACCEPTED_VALUES, BETWEEN, NOT_NULL, RELATIONSHIP, UNIQUE, UNIQUE_COMBINATION, Check, grade_by_thresholds, run_checks_concurrently,
)

KEYS = {
    "people_typed": "person_id", "credits_typed": "credit_id", "dim_companies": "company_id", "genres": "code", "countries": "code",
    "languages": "code", "movie_details_typed": "movie_id", "dim_movies": "movie_id", "fact_movies": "movie_id",
}
REQUIRED = {
    "people_typed": ["name"], "credits_typed": ["movie_id", "person_id", "cast_id"], "movie_companies": ["movie_id", "company_id"],
    "bridge_cast": ["person_id", "movie_id"], "bridge_genres": ["movie_id", "genre_id"], "bridge_companies": ["movie_id", "company_id"],
}
COMBINATIONS = {
    "bridge_cast": ("person_id", "character", "cast_order", "movie_id"), "bridge_genres": ("movie_id", "genre_id"),
    "bridge_companies": ("movie_id", "company_id"), "movie_companies": ("movie_id", "company_id"),
}
MEASURES = ["revenue", "budget", "runtime", "popularity", "vote_average", "vote_count"]
#: Measures that must not be negative; ratings end at 10.
RANGES = {
    "movie_details_typed": MEASURES, "fact_movies": MEASURES, "credits_typed": ["popularity", "cast_order"],
    "people_typed": ["popularity"], "bridge_cast": ["cast_order"],
}
PARENTS = [
    ("bridge_cast", "person_id", "people_typed", "person_id"), ("bridge_cast", "movie_id", "dim_movies", "movie_id"),
    ("bridge_genres", "movie_id", "dim_movies", "movie_id"), ("bridge_genres", "genre_id", "genres", "code"),
    ("bridge_companies", "movie_id", "dim_movies", "movie_id"), ("bridge_companies", "company_id", "dim_companies", "company_id"),
    ("fact_movies", "movie_id", "dim_movies", "movie_id"), ("dim_companies", "country_code", "countries", "code"),
]
GENDERS = (*LEGACY_GENDER_LABELS.values(), LEGACY_GENDER_UNKNOWN)

SUITE = [
    *[Check(table, kind, (key,)) for table, key in KEYS.items() for kind in (NOT_NULL, UNIQUE)],
    *[Check(table, NOT_NULL, (column,)) for table, columns in REQUIRED.items() for column in columns],
    *[Check(table, UNIQUE_COMBINATION, columns) for table, columns in COMBINATIONS.items()],
    *[Check(table, ACCEPTED_VALUES, ("gender",), values=GENDERS) for table in ("credits_typed", "people_typed")],
    *[Check(table, BETWEEN, (column,), min_value=0, max_value=10 if column == "vote_average" else None)
      for table, columns in RANGES.items() for column in columns],
    *[Check(table, RELATIONSHIP, (column,), to=to, field=field) for table, column, to, field in PARENTS],
]
#: What the report calls the kinds of checks, where that is shorter.
NAMES = {UNIQUE_COMBINATION: "unique_combination", BETWEEN: "between"}


def checked_tables(models: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The models under the names that the checks use; each code list is a table of its own."""
    tables = {name.removeprefix("legacy_"): frame for name, frame in models.items()}
    lists = tables.pop("code_lists")
    tables |= {name: lists.where(F.col("list_name") == name) for name in ("genres", "countries", "languages")}
    # Codes are text, and a genre id is compared with one.
    return tables | {"bridge_genres": tables["bridge_genres"].withColumn("genre_id", F.col("genre_id").cast("string"))}


def report(spark: SparkSession, models: dict[str, DataFrame]) -> DataFrame:
    """One row per check: table_name, column_name, check_name, failures and status.

    Any failure is an error, except for cast members missing from the people table: the export of people is known
    to lag behind, so a few of them pass and some only warn.
    """
    found = run_checks_concurrently(spark, SUITE, checked_tables(models))
    lagging = (F.col("table_name") == "bridge_cast") & (F.col("column_name") == "person_id") & (F.col("check_name") == RELATIONSHIP)
    shorter = F.create_map(*[F.lit(x) for item in NAMES.items() for x in item])
    return found.select(
        "table_name", "column_name", F.coalesce(shorter[F.col("check_name")], "check_name").alias("check_name"), "failures",
        F.when(lagging, grade_by_thresholds(F.col("failures"))).otherwise(F.col("status")).alias("status"))
