"""Declared schemas of every input table, as Spark DDL strings.

Inputs are always read with a declared schema: the reader never infers
types, nested-field pruning works from the first scan, and a file whose
types drift fails loudly instead of silently changing the models.
"""

GENRE = "STRUCT<id: BIGINT, name: STRING>"
COMPANY = "STRUCT<id: BIGINT, name: STRING, origin_country: STRING, logo_path: STRING>"
COLLECTION = "STRUCT<id: BIGINT, name: STRING>"
PRODUCTION_COUNTRY = "STRUCT<iso_3166_1: STRING, name: STRING>"
SPOKEN_LANGUAGE = "STRUCT<iso_639_1: STRING, name: STRING>"

CAST_MEMBER = (
    "STRUCT<credit_id: STRING, id: BIGINT, name: STRING, original_name: STRING, "
    "gender: BIGINT, known_for_department: STRING, popularity: DOUBLE, "
    "`character`: STRING, `order`: BIGINT>"
)
CREW_MEMBER = (
    "STRUCT<credit_id: STRING, id: BIGINT, name: STRING, original_name: STRING, "
    "gender: BIGINT, known_for_department: STRING, popularity: DOUBLE, "
    "job: STRING, department: STRING>"
)

# Fields of a fetched movie payload, in stored order, with their types.
PAYLOAD_FIELDS = {
    "imdb_id": "STRING", "title": "STRING", "original_title": "STRING", "status": "STRING",
    "release_date": "STRING", "original_language": "STRING", "adult": "BOOLEAN", "video": "BOOLEAN",
    "revenue": "BIGINT", "budget": "BIGINT", "runtime": "BIGINT", "popularity": "DOUBLE",
    "vote_average": "DOUBLE", "vote_count": "BIGINT", "overview": "STRING", "tagline": "STRING",
    "homepage": "STRING", "backdrop_path": "STRING", "poster_path": "STRING",
    "genres": f"ARRAY<{GENRE}>", "origin_country": "ARRAY<STRING>",
    "production_companies": f"ARRAY<{COMPANY}>", "belongs_to_collection": COLLECTION,
    "production_countries": f"ARRAY<{PRODUCTION_COUNTRY}>",
    "spoken_languages": f"ARRAY<{SPOKEN_LANGUAGE}>",
    "credits": f"STRUCT<`cast`: ARRAY<{CAST_MEMBER}>, crew: ARRAY<{CREW_MEMBER}>>",
}


def payload_type(fields=None) -> str:
    """The payload struct type, narrowed to ``fields`` (in stored order) when given."""
    names = [f for f in PAYLOAD_FIELDS if fields is None or f in fields]
    unknown = set(fields or []) - set(PAYLOAD_FIELDS)
    if unknown:
        raise ValueError(f"unknown payload fields: {sorted(unknown)}")
    return "STRUCT<" + ", ".join(f"{n}: {PAYLOAD_FIELDS[n]}" for n in names) + ">"


def raw_details(fields=None) -> str:
    """Schema of the raw envelope, its payload narrowed to ``fields`` when given.

    Reading with a narrowed schema is how nested pruning reaches the scan: the
    reader skips every other payload column, and a null payload still reads
    as null because Parquet records struct nullness in each leaf column.
    """
    return f"movie_id BIGINT, payload_json {payload_type(fields)}, ingested_at TIMESTAMP"


PAYLOAD = payload_type()

# One row per fetch of one movie: the raw envelope.
MOVIE_DETAILS_RAW = f"movie_id BIGINT, payload_json {PAYLOAD}, ingested_at TIMESTAMP"

DISCOVER_RESULT = (
    "STRUCT<id: BIGINT, title: STRING, original_title: STRING, original_language: STRING, "
    "overview: STRING, release_date: STRING, genre_ids: ARRAY<BIGINT>, adult: BOOLEAN, "
    "popularity: DOUBLE, vote_average: DOUBLE, vote_count: BIGINT>"
)

# One row per landed result page of a discovery run.
DISCOVER_PAGES = (
    "run_id BIGINT, release_year INT, page INT, total_pages INT, fetched_at TIMESTAMP, "
    f"results ARRAY<{DISCOVER_RESULT}>"
)

GENRE_CODES = "id INT, name STRING"
COUNTRY_CODES = "iso_3166_1 STRING, english_name STRING, native_name STRING"
LANGUAGE_CODES = "iso_639_1 STRING, english_name STRING, name STRING"

CODE_LIST_RESPONSES = "list_name STRING, fetched_at TIMESTAMP, body STRING"

LEGACY_MOVIE_DETAILS_COLUMNS = [
    "id", "imdb_id", "title", "original_title", "status", "release_date",
    "original_language", "adult", "video", "revenue", "budget", "runtime",
    "popularity", "vote_average", "vote_count", "overview", "tagline", "homepage",
    "backdrop_path", "poster_path", "belongs_to_collection", "genres",
    "origin_country", "production_companies", "production_countries",
    "spoken_languages",
]
LEGACY_CREDITS_COLUMNS = [
    "credit_id", "movie_id", "id", "name", "original_name", "gender",
    "known_for_department", "character", "cast_id", "order", "popularity",
    "adult", "profile_path",
]
LEGACY_PEOPLE_COLUMNS = [
    "id", "imdb_id", "name", "also_known_as", "gender", "known_for_department",
    "place_of_birth", "biography", "birthday", "deathday", "popularity", "adult",
    "profile_path", "homepage",
]


def all_text(columns):
    """DDL for a text export: every column a string."""
    return ", ".join(f"`{c}` STRING" for c in columns)


LEGACY_MOVIE_DETAILS = all_text(LEGACY_MOVIE_DETAILS_COLUMNS)
LEGACY_CREDITS = all_text(LEGACY_CREDITS_COLUMNS)
LEGACY_PEOPLE = all_text(LEGACY_PEOPLE_COLUMNS)

# Shapes of the JSON text columns of the legacy movie export.
LEGACY_JSON_COLUMNS = {
    "belongs_to_collection": COLLECTION,
    "genres": f"ARRAY<{GENRE}>",
    "origin_country": "ARRAY<STRING>",
    "production_companies": f"ARRAY<{COMPANY}>",
    "production_countries": f"ARRAY<{PRODUCTION_COUNTRY}>",
    "spoken_languages": f"ARRAY<{SPOKEN_LANGUAGE}>",
}

TABLE_SCHEMAS = {
    "movie_details_raw": MOVIE_DETAILS_RAW,
    "discover_pages": DISCOVER_PAGES,
    "genre_codes": GENRE_CODES,
    "country_codes": COUNTRY_CODES,
    "language_codes": LANGUAGE_CODES,
    "code_list_responses": CODE_LIST_RESPONSES,
    "legacy_movie_details": LEGACY_MOVIE_DETAILS,
    "legacy_credits": LEGACY_CREDITS,
    "legacy_people": LEGACY_PEOPLE,
}
