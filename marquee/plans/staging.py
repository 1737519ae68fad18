"""Staging and intermediate models over the raw detail envelope.

Every model starts from ``latest_movie_records``: the newest whole record of
each movie, chosen before any unnesting. That step is one aggregate keyed by
``movie_id`` whose output stays hash-partitioned by ``movie_id``; the unnest
steps after it are row-local, and groupings keyed by ``movie_id`` plus another
column reuse that partitioning instead of shuffling again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import clean_country_code, decode_gender, strict_cast, strict_date
from marquee.operators.dedup import first_per_key_in_array, latest_per_key

PAYLOAD = "payload_json"

# Payload fields of the typed movie table, in output order (credits excluded).
MOVIE_FIELDS = [
    "imdb_id", "title", "original_title", "status", "release_date", "original_language",
    "adult", "revenue", "budget", "runtime", "popularity", "vote_average", "vote_count",
    "overview", "tagline", "homepage", "belongs_to_collection", "genres", "origin_country",
    "production_companies", "production_countries", "spoken_languages", "video",
    "backdrop_path", "poster_path",
]

CREDIT_FIELDS = ["credits"]


# Small payload fields that decide between two successful lookups of the same instant.
TIE_FIELDS = ["popularity", "vote_average", "vote_count"]


def latest_movie_records(raw: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Newest record per movie: (movie_id, payload_json, ingested_at).

    A failed lookup (null payload) that is newer than a success wins, so the
    movie shows up with null attributes; at the same instant a success wins, and
    of several the one chosen by ``TIE_FIELDS``, whatever else a job reads.
    ``fields`` narrows the carried payload to what the caller reads.
    """
    payload = F.col(PAYLOAD)
    projected = None
    if fields is not None:
        projected = F.when(payload.isNotNull(), F.struct(*[payload[f].alias(f) for f in fields]))
    small = [payload[f] for f in TIE_FIELDS if f in raw.schema[PAYLOAD].dataType.names]
    return latest_per_key(raw, "movie_id", "ingested_at", PAYLOAD, projected, F.xxhash64(*small) if small else None)


def movie_columns(fields: Iterable[str]) -> dict[str, Column]:
    """The typed column of each payload field, by name."""
    p = F.col(PAYLOAD)
    # The declared read schema already fixes revenue and vote_count as bigint,
    # popularity and vote_average as double and the flags as boolean; only the
    # narrowing casts and the date parse can fail.
    typed = {
        "release_date": strict_date(p["release_date"], "release_date"),
        "original_language": F.lower(p["original_language"]),
        "budget": strict_cast(p["budget"], "int", "budget"),
        "runtime": strict_cast(p["runtime"], "int", "runtime"),
    }
    return {f: typed.get(f, p[f]) for f in fields}


def stg_movies(raw: DataFrame, latest: DataFrame | None = None, fields: list[str] | None = None) -> DataFrame:
    """One typed row of 27 movie attributes per movie, null payloads included.

    Dates parse as yyyy-MM-dd and numbers are cast strictly: a value that does
    not fit fails the job rather than becoming null. ``fields`` narrows the
    attributes to those a caller reads, so only they cross the shuffle (the
    aggregate that picks the newest record cannot prune nested fields itself).
    """
    fields = fields or MOVIE_FIELDS
    latest = latest if latest is not None else latest_movie_records(raw, fields)
    return latest.select("movie_id", *[c.alias(f) for f, c in movie_columns(fields).items()], "ingested_at")


def _credit_columns(e: Column, kind: str) -> list[Column]:
    head = [
        e["credit_id"].alias("credit_id"),
        F.col("movie_id"),
        e["id"].alias("person_id"),
        e["name"].alias("name"),
        e["original_name"].alias("original_name"),
        decode_gender(e["gender"]).alias("gender"),
        e["known_for_department"].alias("known_for_department"),
        e["popularity"].alias("popularity"),
        F.lit(kind).alias("credit_type"),
    ]
    if kind == "Cast":
        return head + [e["character"].alias("character"), e["order"].alias("cast_order")]
    return head + [e["job"].alias("job"), e["department"].alias("department")]


def _credits_latest(raw: DataFrame, latest: DataFrame | None) -> DataFrame:
    return latest if latest is not None else latest_movie_records(raw, CREDIT_FIELDS)


def stg_cast(raw: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """One row per cast credit of each movie's newest record, tagged 'Cast'."""
    rows = _credits_latest(raw, latest).select(
        "movie_id", "ingested_at", F.explode(F.col(f"{PAYLOAD}.credits.cast")).alias("e")
    )
    return rows.select(*_credit_columns(F.col("e"), "Cast"), "ingested_at")


def stg_crew(raw: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """One row per crew credit of each movie's newest record, tagged 'Crew'."""
    rows = _credits_latest(raw, latest).select(
        "movie_id", "ingested_at", F.explode(F.col(f"{PAYLOAD}.credits.crew")).alias("e")
    )
    return rows.select(*_credit_columns(F.col("e"), "Crew"), "ingested_at")


CREDIT_COLUMNS = [
    "credit_id", "movie_id", "person_id", "name", "original_name", "gender",
    "known_for_department", "popularity", "credit_type", "character", "cast_order",
    "job", "department",
]


def int_credits(raw: DataFrame, latest: DataFrame | None = None, carried: dict[str, Column] | None = None) -> DataFrame:
    """Cast and crew credits in one table (13 columns), repeats kept.

    ``carried`` adds columns computed from the movie's record to each of its credits,
    which spares a join of the credits to their movies.

    Equivalent to the padded union of ``stg_cast`` and ``stg_crew`` without
    ``ingested_at``, but built from one scan: both lists are mapped to a
    common element shape and exploded together.
    """
    latest = _credits_latest(raw, latest)
    credits = F.col(f"{PAYLOAD}.credits")
    null_str = F.lit(None).cast("string")
    null_long = F.lit(None).cast("bigint")

    def element(e: Column, kind: str) -> Column:
        cast = kind == "Cast"
        return F.struct(
            e["credit_id"].alias("credit_id"), e["id"].alias("person_id"), e["name"].alias("name"),
            e["original_name"].alias("original_name"), e["gender"].alias("gender"),
            e["known_for_department"].alias("known_for_department"),
            e["popularity"].alias("popularity"), F.lit(kind).alias("credit_type"),
            (e["character"] if cast else null_str).alias("character"),
            (e["order"] if cast else null_long).alias("cast_order"),
            (null_str if cast else e["job"]).alias("job"),
            (null_str if cast else e["department"]).alias("department"),
        )

    both = F.concat(
        F.coalesce(F.transform(credits["cast"], lambda e: element(e, "Cast")), F.array()),
        F.coalesce(F.transform(credits["crew"], lambda e: element(e, "Crew")), F.array()),
    )
    carried = carried or {}
    rows = latest.select("movie_id", *[c.alias(name) for name, c in carried.items()], F.explode(both).alias("e"))
    e = F.col("e")
    out = {c: e[c] for c in CREDIT_COLUMNS if c != "movie_id"}
    out["movie_id"] = F.col("movie_id")
    out["gender"] = decode_gender(e["gender"])
    return rows.select(*[out[c].alias(c) for c in CREDIT_COLUMNS], *carried)


def int_movie_genres(movies: DataFrame) -> DataFrame:
    """One row per genre entry of each movie; repeats and unknown ids stay."""
    return movies.select("movie_id", F.explode("genres").alias("g")).select(
        "movie_id", F.col("g.id").alias("genre_id"), F.col("g.name").alias("genre_name")
    )


def int_movie_countries(movies: DataFrame) -> DataFrame:
    """One row per origin-country entry of each movie, exactly as given."""
    return movies.select("movie_id", F.explode("origin_country").alias("origin_country_code"))


def int_movie_companies(movies: DataFrame, carried: list[str] | None = None) -> DataFrame:
    """One row per (movie, company) from the company's first entry in the movie.

    ``carried`` names further columns of ``movies`` to keep on each row.

    The first-entry pick is done inside each row's array, so it needs no
    shuffle; the company country is cleaned.
    """
    firsts = first_per_key_in_array(F.col("production_companies"), "id")
    carried = carried or []
    return movies.select("movie_id", *carried, F.explode(firsts).alias("c")).select(
        "movie_id",
        F.col("c.id").alias("company_id"),
        F.col("c.name").alias("company_name"),
        clean_country_code(F.col("c.origin_country")).alias("origin_country"),
        F.col("c.logo_path").alias("logo_path"),
        *carried,
    )
