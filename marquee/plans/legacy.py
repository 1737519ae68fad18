"""The older star schema, built from all-text exports.

Every text column arrives as a string with '' meaning missing. Models turn
'' into null, cast strictly (a value that cannot be converted fails the job)
and parse JSON text into the same nested shapes as the raw payload. There is
no newest-record step: repeated rows stay repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.columns import (
    blank_to_null, decode_legacy_gender, strict_boolean, strict_cast, strict_date,
)
from marquee.functions.json import parse_json
from marquee.operators.sets import union_padded

POPULARITY = "decimal(12,6)"
RATING = "decimal(4,2)"


def _t(name: str) -> Column:
    """A text column with '' read as null."""
    return blank_to_null(F.col(f"`{name}`"))


def legacy_movie_details(text: DataFrame) -> DataFrame:
    """Typed movie details (26 columns), repeats kept."""
    typed = {
        "movie_id": strict_cast(_t("id"), "bigint", "id"),
        "imdb_id": _t("imdb_id"), "title": _t("title"), "original_title": _t("original_title"),
        "status": _t("status"),
        "release_date": strict_date(_t("release_date"), "release_date"),
        "original_language": F.lower(_t("original_language")),
        "adult": strict_boolean(_t("adult"), "adult"),
        "revenue": strict_cast(_t("revenue"), "bigint", "revenue"),
        "budget": strict_cast(_t("budget"), "int", "budget"),
        "runtime": strict_cast(_t("runtime"), "int", "runtime"),
        "popularity": strict_cast(_t("popularity"), POPULARITY, "popularity"),
        "vote_average": strict_cast(_t("vote_average"), RATING, "vote_average"),
        "vote_count": strict_cast(_t("vote_count"), "bigint", "vote_count"),
        "overview": _t("overview"), "tagline": _t("tagline"), "homepage": _t("homepage"),
        **{name: parse_json(_t(name), shape) for name, shape in schemas.LEGACY_JSON_COLUMNS.items()},
        "video": strict_boolean(_t("video"), "video"),
        "backdrop_path": _t("backdrop_path"), "poster_path": _t("poster_path"),
    }
    order = [
        "movie_id", "imdb_id", "title", "original_title", "status", "release_date", "original_language",
        "adult", "revenue", "budget", "runtime", "popularity", "vote_average", "vote_count", "overview",
        "tagline", "homepage", "belongs_to_collection", "genres", "origin_country", "production_companies",
        "production_countries", "spoken_languages", "video", "backdrop_path", "poster_path",
    ]
    return text.select(*[typed[c].alias(c) for c in order])


def legacy_credits(text: DataFrame) -> DataFrame:
    """Typed cast credits with lower-case gender labels; blank gender is 'unknown'."""
    return text.select(
        _t("credit_id").alias("credit_id"),
        strict_cast(_t("movie_id"), "bigint", "movie_id").alias("movie_id"),
        strict_cast(_t("id"), "bigint", "id").alias("person_id"),
        _t("name").alias("name"), _t("original_name").alias("original_name"),
        decode_legacy_gender(F.col("gender")).alias("gender"),
        _t("known_for_department").alias("known_for_department"),
        _t("character").alias("character"),
        strict_cast(_t("cast_id"), "int", "cast_id").alias("cast_id"),
        strict_cast(_t("order"), "int", "order").alias("cast_order"),
        strict_cast(_t("popularity"), POPULARITY, "popularity").alias("popularity"),
        strict_boolean(_t("adult"), "adult").alias("adult"),
        _t("profile_path").alias("profile_path"),
    )


def legacy_people(text: DataFrame) -> DataFrame:
    """Typed people with biography and life dates; ``also_known_as`` stays JSON text."""
    return text.select(
        strict_cast(_t("id"), "bigint", "id").alias("person_id"),
        _t("imdb_id").alias("imdb_id"), _t("name").alias("name"),
        _t("also_known_as").alias("also_known_as"),
        decode_legacy_gender(F.col("gender")).alias("gender"),
        _t("known_for_department").alias("known_for_department"),
        _t("place_of_birth").alias("place_of_birth"), _t("biography").alias("biography"),
        strict_date(_t("birthday"), "birthday").alias("birthday"),
        strict_date(_t("deathday"), "deathday").alias("deathday"),
        strict_cast(_t("popularity"), POPULARITY, "popularity").alias("popularity"),
        strict_boolean(_t("adult"), "adult").alias("adult"),
        _t("profile_path").alias("profile_path"), _t("homepage").alias("homepage"),
    )


def legacy_code_lists(genres: DataFrame, countries: DataFrame, languages: DataFrame) -> DataFrame:
    """The three code lists read as text, with normalised two-letter codes and '' as null."""
    def text(c):
        return blank_to_null(F.col(c).cast("string"))

    g = genres.select(F.lit("genres").alias("list_name"), text("id").alias("code"),
                      text("name").alias("english_name"), F.lit(None).cast("string").alias("native_name"))
    c = countries.select(F.lit("countries").alias("list_name"),
                         F.substring(F.upper(text("iso_3166_1")), 1, 2).alias("code"),
                         text("english_name").alias("english_name"), text("native_name").alias("native_name"))
    lang = languages.select(F.lit("languages").alias("list_name"),
                            F.substring(F.lower(text("iso_639_1")), 1, 2).alias("code"),
                            text("english_name").alias("english_name"), text("name").alias("native_name"))
    return union_padded(g, c, lang)


def _company_fields(e: Column) -> list[Column]:
    code = F.substring(blank_to_null(F.upper(e["origin_country"])), 1, 2)
    return [
        e["id"].cast("bigint").alias("company_id"), e["logo_path"].alias("logo_path"),
        e["name"].alias("company_name"), code.alias("country_code"),
    ]


def legacy_companies(text: DataFrame) -> DataFrame:
    """Distinct company variants with an id, from the movie export's company JSON."""
    parsed = parse_json(_t("production_companies"), schemas.LEGACY_JSON_COLUMNS["production_companies"])
    return (
        text.select(F.explode(parsed).alias("e"))
        .select(*_company_fields(F.col("e")))
        .where(F.col("company_id").isNotNull())
        .distinct()
    )


def legacy_movie_companies(details: DataFrame) -> DataFrame:
    """Distinct (movie, company, name, country, logo) variants; null company ids stay."""
    return (
        details.select("movie_id", F.explode("production_companies").alias("e"))
        .select("movie_id", *_company_fields(F.col("e")))
        .select("movie_id", "company_id", "company_name", "country_code", "logo_path")
        .distinct()
    )


def legacy_dim_companies(movie_companies: DataFrame) -> DataFrame:
    """Greatest logo per (company, name, country); an id under two names gives two rows."""
    return movie_companies.groupBy("company_id", "company_name", "country_code").agg(
        F.max("logo_path").alias("logo_path")
    )


def legacy_dim_movies(details: DataFrame) -> DataFrame:
    return details.select(
        "movie_id", "imdb_id", "title", "original_title", "original_language", "overview", "tagline",
        "release_date", "status", "adult", "video", "backdrop_path", "poster_path", "homepage",
        "belongs_to_collection", "genres", "production_countries", "spoken_languages", "origin_country",
    )


def legacy_fact_movies(details: DataFrame) -> DataFrame:
    return details.select("movie_id", "budget", "revenue", "popularity", "runtime", "vote_average", "vote_count")


def legacy_bridge_cast(credits: DataFrame) -> DataFrame:
    return credits.select("person_id", "character", "cast_order", "movie_id")


def legacy_bridge_genres(details: DataFrame) -> DataFrame:
    return details.select("movie_id", F.explode("genres").alias("g")).select(
        "movie_id", F.col("g.id").cast("int").alias("genre_id")
    )


def legacy_bridge_companies(movie_companies: DataFrame) -> DataFrame:
    return movie_companies.select("movie_id", "company_id")


LEGACY_MODEL_NAMES = [
    "legacy_movie_details_typed", "legacy_credits_typed", "legacy_people_typed", "legacy_code_lists",
    "legacy_companies", "legacy_movie_companies", "legacy_dim_companies", "legacy_dim_movies",
    "legacy_fact_movies", "legacy_bridge_cast", "legacy_bridge_genres", "legacy_bridge_companies",
]


def build_legacy_star(movie_text: DataFrame, credit_text: DataFrame, people_text: DataFrame,
                      genres: DataFrame, countries: DataFrame, languages: DataFrame,
                      details: DataFrame | None = None) -> dict[str, DataFrame]:
    """All older models, lazily, by name."""
    details = details if details is not None else legacy_movie_details(movie_text)
    credits = legacy_credits(credit_text)
    movie_companies = legacy_movie_companies(details)
    return {
        "legacy_movie_details_typed": details,
        "legacy_credits_typed": credits,
        "legacy_people_typed": legacy_people(people_text),
        "legacy_code_lists": legacy_code_lists(genres, countries, languages),
        "legacy_companies": legacy_companies(movie_text),
        "legacy_movie_companies": movie_companies,
        "legacy_dim_companies": legacy_dim_companies(movie_companies),
        "legacy_dim_movies": legacy_dim_movies(details),
        "legacy_fact_movies": legacy_fact_movies(details),
        "legacy_bridge_cast": legacy_bridge_cast(credits),
        "legacy_bridge_genres": legacy_bridge_genres(details),
        "legacy_bridge_companies": legacy_bridge_companies(movie_companies),
    }
