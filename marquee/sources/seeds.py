"""Code lists: flatten fetched responses into seed CSV files and read them back typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators.dedup import latest_per_key

# Column layout of each seed file and the JSON shape of its fetched response.
SEED_COLUMNS = {
    "genres": ["id", "name"],
    "countries": ["iso_3166_1", "english_name", "native_name"],
    "languages": ["iso_639_1", "english_name", "name"],
}
SEED_SCHEMAS = {
    "genres": schemas.GENRE_CODES,
    "countries": schemas.COUNTRY_CODES,
    "languages": schemas.LANGUAGE_CODES,
}
RESPONSE_SHAPES = {
    "genres": "STRUCT<genres: ARRAY<STRUCT<id: BIGINT, name: STRING>>>",
    "countries": "ARRAY<STRUCT<iso_3166_1: STRING, english_name: STRING, native_name: STRING>>",
    "languages": "ARRAY<STRUCT<iso_639_1: STRING, english_name: STRING, name: STRING>>",
}

# Fully quoted, quotes doubled, UTF-8, with a header, blanks kept: the seed file format.
CSV_OPTIONS = {
    "header": "true", "quoteAll": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def latest_responses(responses: DataFrame) -> DataFrame:
    """Only the newest fetched body per list name."""
    return latest_per_key(responses, "list_name", "fetched_at", "body")


def code_list_entries(responses: DataFrame) -> DataFrame:
    """One row per code-list entry of the newest responses: (list_name, code, english_name, native_name).

    Genre codes are the id as decimal text; other codes are kept exactly as
    given ('NA' is a code). Text is not trimmed or case-folded.
    """
    latest = latest_responses(responses)
    body = F.col("body")
    genres = latest.where(F.col("list_name") == "genres").select(
        F.explode(F.from_json(body, RESPONSE_SHAPES["genres"], {"mode": "FAILFAST"})["genres"]).alias("e")
    ).select(F.lit("genres").alias("list_name"), F.col("e.id").cast("string").alias("code"),
             F.col("e.name").alias("english_name"), F.lit(None).cast("string").alias("native_name"))
    countries = latest.where(F.col("list_name") == "countries").select(
        F.explode(F.from_json(body, RESPONSE_SHAPES["countries"], {"mode": "FAILFAST"})).alias("e")
    ).select(F.lit("countries").alias("list_name"), F.col("e.iso_3166_1").alias("code"),
             F.col("e.english_name").alias("english_name"), F.col("e.native_name").alias("native_name"))
    languages = latest.where(F.col("list_name") == "languages").select(
        F.explode(F.from_json(body, RESPONSE_SHAPES["languages"], {"mode": "FAILFAST"})).alias("e")
    ).select(F.lit("languages").alias("list_name"), F.col("e.iso_639_1").alias("code"),
             F.col("e.english_name").alias("english_name"), F.col("e.name").alias("native_name"))
    return genres.unionByName(countries).unionByName(languages)


def seed_frames(entries: DataFrame) -> dict[str, DataFrame]:
    """Entries in each seed file's own column layout."""
    pick = {
        "genres": [F.col("code").alias("id"), F.col("english_name").alias("name")],
        "countries": [F.col("code").alias("iso_3166_1"), "english_name", "native_name"],
        "languages": [F.col("code").alias("iso_639_1"), "english_name", F.col("native_name").alias("name")],
    }
    return {name: entries.where(F.col("list_name") == name).select(*cols) for name, cols in pick.items()}


def write_seeds(entries: DataFrame, folder: str) -> dict[str, str]:
    """Write the three seed CSV files (one file each; code lists are small by nature)."""
    paths = {}
    for name, frame in seed_frames(entries).items():
        path = f"{folder.rstrip('/')}/{name}"
        frame.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
        paths[name] = path
    return paths


def read_seed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A seed CSV file with its declared types."""
    return spark.read.schema(SEED_SCHEMAS[name]).options(**CSV_OPTIONS).csv(path)


def refresh_code_lists(responses: DataFrame, folder: str) -> DataFrame:
    """Write the seed files from the newest responses; return the entries written."""
    entries = code_list_entries(responses)
    write_seeds(entries, folder)
    return entries


def current_entries(genres: DataFrame, countries: DataFrame, languages: DataFrame) -> DataFrame:
    """The code lists in use, in the form of ``code_list_entries``."""
    null = F.lit(None).cast("string").alias("native_name")
    parts = [
        genres.select(F.lit("genres").alias("list_name"), F.col("id").cast("string").alias("code"), F.col("name").alias("english_name"), null),
        countries.select(F.lit("countries").alias("list_name"), F.col("iso_3166_1").alias("code"), "english_name", "native_name"),
        languages.select(F.lit("languages").alias("list_name"), F.col("iso_639_1").alias("code"), "english_name", F.col("name").alias("native_name")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def code_list_changes(fetched: DataFrame, current: DataFrame, fetched_lists: DataFrame) -> DataFrame:
    """One row per code that fetched lists would add, remove or rename.

    Codes and names are compared exactly; null names equal each other but not ''. Entries that agree give
    no row. A list missing from ``fetched_lists`` (list_name) was not fetched, so nothing of it is removed.
    """
    names = ["english_name", "native_name"]
    side = lambda frame, name: frame.select(
        "list_name", "code", F.lit(True).alias(f"in_{name}"), *[F.col(c).alias(f"{name}_{c}") for c in names]).distinct()
    known = current.join(fetched_lists.select("list_name").distinct(), "list_name", "left_semi")
    both = side(known, "old").join(side(fetched, "new"), ["list_name", "code"], "full")
    differs = F.lit(False)
    for c in names:
        differs = differs | ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = F.when(F.col("in_old").isNull(), "added").when(F.col("in_new").isNull(), "removed").when(differs, "renamed")
    return both.withColumn("change", change).where("change IS NOT NULL").select(
        "list_name", "code", "change", *[f"{side_}_{c}" for c in names for side_ in ("old", "new")])
