"""The star schema: six dimensions, two facts and three bridges.

Each mart is a pure function of staging models or code lists. ``build_star``
wires them from one shared newest-record step so a full rebuild scans and
shuffles the raw envelope once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import blank_to_null, gender_rank, nulls_last_key, round_half_away
from marquee.plans import staging


def dim_movies(movies: DataFrame) -> DataFrame:
    """Descriptive attributes of each movie."""
    return movies.select(
        "movie_id", "imdb_id", "title", "original_title", "status", "release_date",
        "original_language", "overview", "tagline", "homepage", "belongs_to_collection",
        "backdrop_path", "poster_path",
    )


DIM_MOVIE_FIELDS = [
    "imdb_id", "title", "original_title", "status", "release_date", "original_language",
    "overview", "tagline", "homepage", "belongs_to_collection", "backdrop_path", "poster_path",
]

FACT_MOVIE_FIELDS = ["revenue", "budget", "runtime", "popularity", "vote_average", "vote_count"]


def fct_movies(movies: DataFrame) -> DataFrame:
    """The six measures of each movie; zeros and nulls stay."""
    return movies.select("movie_id", *FACT_MOVIE_FIELDS)


# Fixed-point type for exact popularity means (ten decimals, twenty integer digits).
EXACT_POPULARITY = "decimal(30,10)"


def person_survivor_key() -> Column:
    """Sort key of a person's credits: the smallest key is the surviving credit.

    Gender (Male, Female, Non-binary, other), then popularity descending,
    then name, original name and department ascending, nulls last
    throughout; the attributes close the key, so ``min`` of it picks one
    whole credit and is associative (it can be taken in stages).
    """
    return F.struct(
        F.struct(
            gender_rank("gender"),
            *nulls_last_key("popularity", descending=True),
            *nulls_last_key("name"),
            *nulls_last_key("original_name"),
            *nulls_last_key("known_for_department"),
        ).alias("order"),
        F.struct("name", "original_name", "gender", "known_for_department").alias("attrs"),
    )


def people(credits: DataFrame, **extra: Column) -> DataFrame:
    """``dim_people`` plus any extra per-person aggregates, in one aggregation."""
    grouped = credits.groupBy("person_id").agg(
        F.min(person_survivor_key()).alias("s"),
        F.avg(F.col("popularity").cast(EXACT_POPULARITY)).alias("mean_popularity"),
        *[agg.alias(name) for name, agg in extra.items()],
    )
    return grouped.select(
        "person_id", "s.attrs.name", "s.attrs.original_name", "s.attrs.gender", "s.attrs.known_for_department",
        round_half_away("mean_popularity", 3).cast("double").alias("popularity"), *extra,
    )


def dim_people(credits: DataFrame) -> DataFrame:
    """One row per person (null id included): a surviving credit's attributes and mean popularity.

    The survivor is the credit first by gender (Male, Female, Non-binary,
    other), then popularity descending, then name, original name and
    department ascending, nulls last throughout. Popularity is the mean over
    all the person's credits, taken before choosing, rounded half away from
    zero to 3 decimals. The mean is summed in decimal, so it is exact and does
    not depend on how rows are split across partitions (a floating-point sum
    can land 1770.5 on either side of the rounding boundary). Both are
    mergeable aggregates, so a prolific person is combined map-side.
    """
    return people(credits)


def dim_companies(movie_companies: DataFrame) -> DataFrame:
    """One row per company (null id included), all columns from one entry.

    The entry with the greatest logo path wins (nulls last); ties go to the
    smallest name, then country, nulls last. Logo order is descending and
    name order ascending, so the pick runs in two mergeable steps: the best
    name and country per (company, logo), then the greatest logo per company.
    """
    per_logo = movie_companies.groupBy("company_id", "logo_path").agg(
        F.min(F.struct(*nulls_last_key("company_name"), *nulls_last_key("origin_country"))).alias("k")
    )
    best = per_logo.groupBy("company_id").agg(
        F.max_by(
            F.struct(F.col("k.company_name").alias("company_name"),
                     F.col("k.origin_country").alias("origin_country"), "logo_path"),
            F.struct(F.col("logo_path").isNotNull(), "logo_path"),
        ).alias("c")
    )
    return best.select("company_id", "c.company_name", "c.origin_country", "c.logo_path")


def dim_genres(genre_codes: DataFrame) -> DataFrame:
    return genre_codes.select(F.col("id").cast("int").alias("genre_id"), "name")


def dim_countries(country_codes: DataFrame) -> DataFrame:
    """Country codes exactly as given ('NA' is a code); empty native names become null."""
    return country_codes.select(
        F.col("iso_3166_1").alias("country_code"), "english_name",
        blank_to_null("native_name").alias("native_name"),
    )


def dim_languages(language_codes: DataFrame) -> DataFrame:
    return language_codes.select(
        F.col("iso_639_1").alias("language_code"), "english_name",
        blank_to_null("name").alias("native_name"),
    )


def fct_credits(credits: DataFrame) -> DataFrame:
    """One row per credit; a person can hold several credits in one movie."""
    return credits.select(
        "credit_id", "movie_id", "person_id", "credit_type", "character", "cast_order", "job", "department"
    )


def bridge_movies_genres(movie_genres: DataFrame) -> DataFrame:
    return movie_genres.select("movie_id", "genre_id")


def bridge_movies_origin_countries(movie_countries: DataFrame) -> DataFrame:
    return movie_countries.select("movie_id", "origin_country_code")


def bridge_movies_prod_companies(movie_companies: DataFrame) -> DataFrame:
    return movie_companies.select("movie_id", "company_id")


MART_NAMES = [
    "dim_movies", "dim_people", "dim_companies", "dim_genres", "dim_countries", "dim_languages",
    "fct_movies", "fct_credits", "bridge_movies_genres", "bridge_movies_origin_countries",
    "bridge_movies_prod_companies",
]


STAGING_MODEL_NAMES = [
    "stg_movies", "stg_cast", "stg_crew", "int_credits", "int_movie_genres", "int_movie_countries",
    "int_movie_companies",
]


def staging_models(raw: DataFrame, latest: DataFrame | None = None) -> dict[str, DataFrame]:
    """Staging and intermediate models from one shared newest-record step."""
    latest = latest if latest is not None else staging.latest_movie_records(raw)
    movies = staging.stg_movies(raw, latest)
    companies = staging.int_movie_companies(movies)
    return {
        "stg_movies": movies,
        "stg_cast": staging.stg_cast(raw, latest),
        "stg_crew": staging.stg_crew(raw, latest),
        "int_credits": staging.int_credits(raw, latest),
        "int_movie_genres": staging.int_movie_genres(movies),
        "int_movie_countries": staging.int_movie_countries(movies),
        "int_movie_companies": companies,
    }


def model_marts(models: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The eight marts that come from staging models alone."""
    movies = models["stg_movies"]
    return {
        "dim_movies": dim_movies(movies),
        "dim_people": dim_people(models["int_credits"]),
        "dim_companies": dim_companies(models["int_movie_companies"]),
        "fct_movies": fct_movies(movies),
        "fct_credits": fct_credits(models["int_credits"]),
        "bridge_movies_genres": bridge_movies_genres(models["int_movie_genres"]),
        "bridge_movies_origin_countries": bridge_movies_origin_countries(models["int_movie_countries"]),
        "bridge_movies_prod_companies": bridge_movies_prod_companies(models["int_movie_companies"]),
    }


def marts_from_models(models: dict[str, DataFrame], code_lists: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The eleven marts from staging models and the three code lists."""
    return {
        **model_marts(models),
        "dim_genres": dim_genres(code_lists["genres"]),
        "dim_countries": dim_countries(code_lists["countries"]),
        "dim_languages": dim_languages(code_lists["languages"]),
    }


def build_star(raw: DataFrame, code_lists: dict[str, DataFrame], latest: DataFrame | None = None) -> dict[str, DataFrame]:
    """All eleven marts, lazily, by name."""
    return marts_from_models(staging_models(raw, latest), code_lists)
