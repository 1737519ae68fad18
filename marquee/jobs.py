"""Runnable jobs: each takes a session and the folder of landed tables.

Every job reads the landed tables with declared schemas and returns a
DataFrame. Jobs that write (landing, seeds, marts, exports, stream state)
write under the shared folder named by ``spark.checkpoint.dir``, in a
sub-folder per input folder, so a rerun on the same input replaces its own
earlier output and nothing else.

Model-level jobs pass the payload fields they read to the newest-record
step, so only those fields cross its shuffle.
"""

from __future__ import annotations

import datetime
import hashlib
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from marquee.operators import dedup, profiling
from marquee.plans import (
    analyses, build, catalog, history, incremental, legacy, legacy_quality, marts, migration, publish, quality, refresh, salvage,
    separation, spans, staging, title_index,
)
from marquee.session import shared_folder
from marquee.sources import landing, seeds, sinks
from marquee.sources.tables import Tables, table_path
from marquee.streaming import ingest_counts
from marquee.functions.json import serialize_nested
from marquee import schemas

log = logging.getLogger(__name__)


def output_folder(spark: SparkSession, data_dir: str, job: str) -> str:
    """``<shared folder>/marquee/<input key>/<job>`` for a job's written output."""
    key = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_folder(spark)}/marquee/{key}/{job}"


# A payload leaf that is cheap to read; enough to tell a failed lookup (null payload).
PAYLOAD_PRESENCE = ["adult"]


def _newest(t: Tables, fields: list[str]) -> tuple[DataFrame, DataFrame]:
    """The raw envelope narrowed to ``fields`` and what settles ties, and its newest record per movie."""
    raw = t.raw_details(list(dict.fromkeys([*fields, *staging.TIE_FIELDS])))
    return raw, staging.latest_movie_records(raw, fields)


def _movies(t: Tables, fields: list[str]) -> DataFrame:
    """Typed movies carrying only ``fields``, read from storage with a narrowed schema."""
    return staging.stg_movies(*_newest(t, fields), fields=fields)


def _credit_records(t: Tables) -> tuple[DataFrame, DataFrame]:
    """The raw envelope narrowed to credits, and its newest record per movie."""
    return _newest(t, staging.CREDIT_FIELDS)


def _credits(t: Tables, *movie_fields: str) -> DataFrame:
    """All credits; each carries the typed ``movie_fields`` of its movie, read in the same pass."""
    records = _newest(t, [*staging.CREDIT_FIELDS, *movie_fields])
    return staging.int_credits(*records, carried=staging.movie_columns(movie_fields))


# Staging and intermediate models.

def stg_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _movies(Tables(spark, data_dir), staging.MOVIE_FIELDS)


def stg_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_cast(*_credit_records(Tables(spark, data_dir)))


def stg_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_crew(*_credit_records(Tables(spark, data_dir)))


def int_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return _credits(Tables(spark, data_dir))


def int_movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.int_movie_genres(_movies(Tables(spark, data_dir), ["genres"]))


def int_movie_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.int_movie_countries(_movies(Tables(spark, data_dir), ["origin_country"]))


def int_movie_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.int_movie_companies(_movies(Tables(spark, data_dir), ["production_companies"]))


# Marts.

def dim_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.dim_movies(_movies(Tables(spark, data_dir), marts.DIM_MOVIE_FIELDS))


def fct_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.fct_movies(_movies(Tables(spark, data_dir), marts.FACT_MOVIE_FIELDS))


def dim_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.dim_people(int_credits(spark, data_dir))


def dim_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.dim_companies(int_movie_companies(spark, data_dir))


def dim_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.dim_genres(Tables(spark, data_dir).genre_codes)


def dim_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.dim_countries(Tables(spark, data_dir).country_codes)


def dim_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.dim_languages(Tables(spark, data_dir).language_codes)


def fct_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.fct_credits(int_credits(spark, data_dir))


def bridge_movies_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.bridge_movies_genres(int_movie_genres(spark, data_dir))


def bridge_movies_origin_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.bridge_movies_origin_countries(int_movie_countries(spark, data_dir))


def bridge_movies_prod_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.bridge_movies_prod_companies(int_movie_companies(spark, data_dir))


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all eleven marts, each replacing its previous version; (mart, row_count)."""
    t = Tables(spark, data_dir)
    counts = build.write_star(t.movie_details_raw, t.code_lists(), output_folder(spark, data_dir, "star"))
    return sinks.row_counts(spark, {name: counts[name] for name in marts.MART_NAMES}, "mart")


# Quality checks.

def run_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 103 declared checks; one report row per check with failures, severity and status.

    The models are written first and checked as written tables.
    """
    t = Tables(spark, data_dir)
    folder = output_folder(spark, data_dir, "quality")
    _, report = build.build_and_check(spark, t.movie_details_raw, t.code_lists(),
                                      f"{folder}/marts", f"{folder}/models")
    return report


def quality_report_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality suite summed up per checked table."""
    return quality.report_by_table(run_quality_suite(spark, data_dir))


def legacy_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every check declared for the older star schema, with its failures and status."""
    t = Tables(spark, data_dir)
    models = legacy.build_legacy_star(t.legacy_movie_details, t.legacy_credits, t.legacy_people,
                                      t.genre_codes, t.country_codes, t.language_codes)
    folder = output_folder(spark, data_dir, "legacy_quality")
    sinks.write_tables(models, folder)
    return legacy_quality.report(spark, sinks.read_tables(spark, folder, list(models)))


def seed_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.seed_key_checks(Tables(spark, data_dir).code_lists())


def movie_title_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.movie_title_nulls(_movies(Tables(spark, data_dir), ["title"]))


def duplicate_credit_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_credit_ids(stg_cast(spark, data_dir))


def duplicate_movie_genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_movie_genre_pairs(int_movie_genres(spark, data_dir))


def unexpected_gender_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unexpected_gender_labels(dim_people(spark, data_dir))


def orphan_movie_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.orphan_movie_languages(_movies(t, ["original_language"]), t.language_codes)


def orphan_origin_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_origin_countries(int_movie_countries(spark, data_dir),
                                           Tables(spark, data_dir).country_codes)


def vote_average_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.vote_average_out_of_range(_movies(Tables(spark, data_dir), ["vote_average"]))


def runtime_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.runtime_out_of_range(_movies(Tables(spark, data_dir), ["runtime"]))


def cast_role_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.cast_role_gaps(fct_credits(spark, data_dir))


def legacy_cast_orphans_graded(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    cast = legacy.legacy_bridge_cast(legacy.legacy_credits(t.legacy_credits))
    people = legacy.legacy_people(t.legacy_people)
    return quality.threshold_graded_orphans(cast, "person_id", people, "person_id")


# Profiles and duplicate reports.

def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_columns(stg_movies(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_profile(stg_movies(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_numeric(fct_movies(spark, data_dir), marts.FACT_MOVIE_FIELDS)


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_numeric_approx(fct_movies(spark, data_dir), marts.FACT_MOVIE_FIELDS)


def _raw_rows(t: Tables) -> DataFrame:
    raw = t.raw_details(PAYLOAD_PRESENCE)
    return raw.select("movie_id", "ingested_at", F.col("payload_json").isNull().alias("failed"))


def repeat_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.repeat_occurrences(_raw_rows(Tables(spark, data_dir)), "movie_id", "ingested_at", ["failed"])


def duplicate_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = dedup.duplicate_key_rows(_raw_rows(Tables(spark, data_dir)), ["movie_id"], ["ingested_at"])
    return rows.select("movie_id", "ingested_at", "failed", "copies")


def duplicate_full_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Tables(spark, data_dir).movie_details_raw
    return dedup.surplus_copies(raw, ["movie_id", "ingested_at"]).select("movie_id", "ingested_at")


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.category_share(int_credits(spark, data_dir), "known_for_department", "Acting")


def multi_role_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast rows of (person, movie) pairs holding two or more roles, most popular first.

    The pair count is a window keyed by movie and person: one movie's cast is
    bounded, so no window partition grows with the data, and when the credits
    are still partitioned by movie the window needs no further shuffle.
    """
    cast = stg_cast(spark, data_dir)
    pair = Window.partitionBy("movie_id", "person_id")
    return (
        cast.withColumn("roles", F.count(F.lit(1)).over(pair))
        .where(F.col("roles") >= 2)
        .select("credit_id", "movie_id", "person_id", "name", "character", "popularity", "roles")
        .orderBy(F.col("popularity").desc_nulls_last(), "movie_id", "person_id", "credit_id")
    )


def count_distinct_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return int_credits(spark, data_dir).agg(F.count_distinct("person_id").alias("people"))


def count_distinct_people_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    return int_credits(spark, data_dir).agg(
        F.approx_count_distinct("person_id", rsd).cast("double").alias("people")
    )


def distinct_status_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return _movies(Tables(spark, data_dir), ["status"]).select("status").distinct()


CORE_ATTRIBUTES = ["imdb_id", "title", "status", "release_date", "original_language"]


def rows_missing_any(spark: SparkSession, data_dir: str) -> DataFrame:
    movies = _movies(Tables(spark, data_dir), CORE_ATTRIBUTES)
    return profiling.rows_missing_any(movies, CORE_ATTRIBUTES).select("movie_id", *CORE_ATTRIBUTES)


def search_titles(spark: SparkSession, data_dir: str, pattern: str = "dor") -> DataFrame:
    """Titles matching a regular expression anywhere, ignoring case with Unicode folding."""
    movies = _movies(Tables(spark, data_dir), ["title"])
    return movies.where(F.col("title").rlike("(?iu)" + pattern)).select("movie_id", "title")


def preview_movies(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n movies with the smallest ids.

    The ids are found from the id column alone, and only those movies' rows
    go through the newest-record step.
    """
    raw = Tables(spark, data_dir).raw_details(["title", "release_date"])
    first_ids = raw.select("movie_id").distinct().orderBy("movie_id").limit(n)
    picked = raw.join(first_ids, "movie_id", "left_semi")
    movies = staging.stg_movies(picked, fields=["title", "release_date"])
    return movies.orderBy("movie_id").limit(n).select("movie_id", "title", "release_date")


def credits_for_movie(spark: SparkSession, data_dir: str, movie_id: int | None = None) -> DataFrame:
    """All credits of one movie; by default the movie with the most raw records (ties: smallest id).

    With a literal id the filter reaches the Parquet scan, so only that
    movie's rows are read past the row-group statistics.
    """
    raw = Tables(spark, data_dir).raw_details(staging.CREDIT_FIELDS)
    if movie_id is None:
        busiest = (raw.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
                   .orderBy(F.col("n").desc(), "movie_id").limit(1).collect())
        if not busiest:
            return marts.fct_credits(staging.int_credits(raw.limit(0))).drop("movie_id")
        movie_id = busiest[0]["movie_id"]
    one = raw.where(F.col("movie_id") == F.lit(movie_id))
    return marts.fct_credits(staging.int_credits(one)).select(
        "credit_id", "person_id", "credit_type", "character", "cast_order", "job", "department"
    )


def export_payload_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's newest record with its nested payload fields as JSON text (nulls written)."""
    nested = ["genres", "origin_country", "production_companies", "belongs_to_collection",
              "production_countries", "spoken_languages", "credits"]
    _, latest = _newest(Tables(spark, data_dir), nested)
    flat = latest.select("movie_id", *[F.col(f"payload_json.{c}").alias(c) for c in nested])
    return serialize_nested(flat, nested)


# Analyses.

def genre_roi(spark: SparkSession, data_dir: str, since: int = 2000) -> DataFrame:
    t = Tables(spark, data_dir)
    movies = _movies(t, ["release_date", "revenue", "budget", "genres"])
    bridge = marts.bridge_movies_genres(staging.int_movie_genres(movies))
    return analyses.genre_roi(movies, bridge, marts.dim_genres(t.genre_codes), since)


def top_grossing_actors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return analyses.top_grossing_actors(_credits(Tables(spark, data_dir), "revenue"), k)


def top_grossing_studios(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    movies = _movies(Tables(spark, data_dir), ["revenue", "production_companies"])
    companies = staging.int_movie_companies(movies, carried=["revenue"])
    return analyses.top_grossing_studios(companies, marts.dim_companies(companies), k)


def most_popular_actors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return analyses.most_popular_actors(int_credits(spark, data_dir), k)


def most_popular_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return analyses.most_popular_movies(_movies(Tables(spark, data_dir), ["title", "popularity"]), k)


def actor_career_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.actor_career_earnings(_credits(Tables(spark, data_dir), "release_date", "revenue"))


def budget_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.budget_trend(_movies(Tables(spark, data_dir), ["release_date", "budget"]))


def genre_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    movies = _movies(t, ["revenue", "vote_average", "genres"])
    bridge = marts.bridge_movies_genres(staging.int_movie_genres(movies))
    return analyses.genre_performance(movies, bridge, marts.dim_genres(t.genre_codes))


def films_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    bridge = marts.bridge_movies_origin_countries(staging.int_movie_countries(_movies(t, ["origin_country"])))
    return analyses.films_by_country(bridge, marts.dim_countries(t.country_codes))


def collection_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = ["belongs_to_collection", "revenue", "vote_average", "release_date"]
    return analyses.collection_performance(_movies(Tables(spark, data_dir), fields))


def films_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return analyses.films_by_language(_movies(t, ["original_language", "revenue"]),
                                      marts.dim_languages(t.language_codes))


def person_career_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.person_career_span(_credits(Tables(spark, data_dir), "release_date"))


def repeat_collaborators(spark: SparkSession, data_dir: str, min_movies: int = 2) -> DataFrame:
    credits = int_credits(spark, data_dir)
    return analyses.repeat_collaborators(credits, marts.dim_people(credits), min_movies)


def degrees_of_separation(spark: SparkSession, data_dir: str, person_id: int | None = None) -> DataFrame:
    """Everyone connected to one person through shared movies; by default to the person in the most movies."""
    credits = int_credits(spark, data_dir)
    folder = output_folder(spark, data_dir, f"separation/{uuid.uuid4().hex}")
    return separation.degrees_of_separation(credits, marts.dim_people(credits), folder, person_id)


def fct_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Tables(spark, data_dir).raw_details([*staging.TIE_FIELDS, *staging.CREDIT_FIELDS])
    return history.popularity_history(raw)


def drop_minor_cast(spark: SparkSession, data_dir: str, min_popularity: float = 0.5) -> DataFrame:
    return analyses.drop_minor_cast(stg_cast(spark, data_dir), min_popularity)


# Landing and code lists.

def discover_titles(spark: SparkSession, data_dir: str, start_year: int = 2000, end_year: int = 2025,
                    min_votes: int = 100) -> DataFrame:
    """Land discovered titles by release year (replacing only years with rows) and return those of this call.

    The rows landed per year and in total are logged.
    """
    pages = Tables(spark, data_dir).discover_pages
    titles = landing.discover_titles(pages, start_year, end_year, min_votes)
    path = output_folder(spark, data_dir, "discovered")
    landing.write_by_year(titles, path)
    counts = {row.release_year: row.rows for row in landing.landed_counts(titles).collect()}  # a row per year and the total
    log.info("landed titles: %s in total, per year %s", counts.pop(None, 0), dict(sorted(counts.items())))
    return landing.read_landed_titles(spark, path).where(F.col("release_year").isin(*counts))


def landed_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.landed_counts(landing.discover_titles(Tables(spark, data_dir).discover_pages))


def failed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies whose newest record is a failed lookup, with last success and attempts.

    One mergeable aggregate per movie; a much-refetched movie is combined map-side.
    """
    raw = Tables(spark, data_dir).raw_details(PAYLOAD_PRESENCE)
    ok = F.col("payload_json").isNotNull()
    per_movie = raw.groupBy("movie_id").agg(
        F.max(F.struct(F.col("ingested_at"), ok.alias("ok"))).alias("newest"),
        F.max(F.when(ok, F.col("ingested_at"))).alias("last_success_at"),
        F.count(F.lit(1)).alias("attempts"),
    )
    return per_movie.where(~F.col("newest.ok")).select(
        "movie_id", F.col("newest.ingested_at").alias("failed_at"), "last_success_at", "attempts"
    )


def refresh_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three seed CSV files from the newest code-list responses; return their entries."""
    responses = Tables(spark, data_dir).code_list_responses
    return seeds.refresh_code_lists(responses, output_folder(spark, data_dir, "seeds"))


def code_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the newest fetched code lists would add, remove or rename, before they are loaded."""
    t = Tables(spark, data_dir)
    current = seeds.current_entries(t.genre_codes, t.country_codes, t.language_codes)
    return seeds.code_list_changes(seeds.code_list_entries(t.code_list_responses), current, t.code_list_responses)


# Older text exports.

def legacy_movie_details_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return legacy.legacy_movie_details(Tables(spark, data_dir).legacy_movie_details)


def legacy_credits_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return legacy.legacy_credits(Tables(spark, data_dir).legacy_credits)


def legacy_people_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return legacy.legacy_people(Tables(spark, data_dir).legacy_people)


def legacy_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return legacy.legacy_code_lists(t.genre_codes, t.country_codes, t.language_codes)


def legacy_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return legacy.legacy_companies(Tables(spark, data_dir).legacy_movie_details)


def legacy_movie_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return legacy.legacy_movie_companies(legacy_movie_details_typed(spark, data_dir))


def legacy_dim_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return legacy.legacy_dim_companies(legacy_movie_companies(spark, data_dir))


def legacy_dim_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return legacy.legacy_dim_movies(legacy_movie_details_typed(spark, data_dir))


def legacy_fact_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return legacy.legacy_fact_movies(legacy_movie_details_typed(spark, data_dir))


def legacy_bridge_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    return legacy.legacy_bridge_cast(legacy_credits_typed(spark, data_dir))


def legacy_bridge_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return legacy.legacy_bridge_genres(legacy_movie_details_typed(spark, data_dir))


def legacy_bridge_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return legacy.legacy_bridge_companies(legacy_movie_companies(spark, data_dir))


def star_migration_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the current star covers the older one; the keys that differ are written beside the other outputs."""
    t = Tables(spark, data_dir)
    older = legacy.build_legacy_star(
        t.legacy_movie_details, t.legacy_credits, t.legacy_people, t.genre_codes, t.country_codes, t.language_codes)
    credits = int_credits(spark, data_dir)
    current = {
        "stg_movies": _movies(t, ["title", "release_date", "budget", "revenue"]),
        "dim_people": marts.dim_people(credits),
        "dim_companies": dim_companies(spark, data_dir),
        "fct_cast": marts.fct_credits(credits).where("credit_type = 'Cast'"),
        "bridge_movies_genres": bridge_movies_genres(spark, data_dir),
        "bridge_movies_prod_companies": bridge_movies_prod_companies(spark, data_dir),
    }
    return migration.migration_check(spark, older | current, output_folder(spark, data_dir, "star_migration"))


def legacy_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the older star from the text exports; (model, row_count) per written model."""
    t = Tables(spark, data_dir)
    details = sinks.materialize(legacy.legacy_movie_details(t.legacy_movie_details))
    try:
        models = legacy.build_legacy_star(
            t.legacy_movie_details, t.legacy_credits, t.legacy_people,
            t.genre_codes, t.country_codes, t.language_codes, details,
        )
        counts = sinks.write_tables(models, output_folder(spark, data_dir, "legacy_star"))
    finally:
        details.unpersist()
    return sinks.row_counts(spark, {name: counts[name] for name in legacy.LEGACY_MODEL_NAMES}, "model")


def read_legacy_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the movie-details text export as multi-line quoted CSV and read it back unchanged."""
    path = output_folder(spark, data_dir, "legacy_csv")
    sinks.write_text_csv(Tables(spark, data_dir).legacy_movie_details, path)
    return sinks.read_text_csv(spark, path, schemas.LEGACY_MOVIE_DETAILS)


def salvage_legacy_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sound rows of the text exports, set the damaged ones aside, and count values per converted column."""
    t = Tables(spark, data_dir)
    exports = {name: getattr(t, name) for name in salvage.TYPES}
    return salvage.salvage(exports, output_folder(spark, data_dir, "salvaged_export"))


# Stored summaries and indexes.

def people_by_year_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one summary of people per release year and answer every span of years from them."""
    path = output_folder(spark, data_dir, "people_by_year")
    spans.write_year_summaries(_credits(Tables(spark, data_dir), "release_date"), path)
    return spans.people_by_span(spark, path)


def title_search_index(spark: SparkSession, data_dir: str, searches: tuple[str, ...] = ("dor", "KA LO", "ka", "ΔΟΡ", "ロミ", "a.b")) -> DataFrame:
    """Store an index of all titles and answer plain-text searches from it."""
    folder = output_folder(spark, data_dir, "title_index")
    title_index.write_index(_movies(Tables(spark, data_dir), ["title", "original_title"]), folder)
    return title_index.search(spark, folder, list(searches))


def dim_movies_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.description_history(Tables(spark, data_dir).raw_details(history.DESCRIPTION))


def box_office_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = ["release_date", "revenue", "budget", "genres", "origin_country"]
    return analyses.box_office_cube(_movies(Tables(spark, data_dir), fields))


def next_fetches(spark: SparkSession, data_dir: str, as_of: str = "2026-01-01 00:00:00", max_age_days: int = 180) -> DataFrame:
    """Which discovered titles need their details fetched as of a UTC time, and why."""
    t = Tables(spark, data_dir)
    moment = F.lit(datetime.datetime.fromisoformat(as_of).replace(tzinfo=datetime.timezone.utc))
    return landing.next_fetches(landing.discover_titles(t.discover_pages), t.raw_details(PAYLOAD_PRESENCE), moment, max_age_days)


# Streaming.

def stream_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day rows, failed lookups and distinct movies of raw envelopes read as a stream."""
    source = f"{data_dir.rstrip('/')}/movie_details_raw*.parquet"
    return ingest_counts.run_ingest_counts(spark, source, output_folder(spark, data_dir, "ingest_counts"))


# Publishing.

def gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, check them, and publish only when no error-severity check fails."""
    t = Tables(spark, data_dir)
    return publish.gated_publish(spark, t.movie_details_raw, t.code_lists(),
                                 output_folder(spark, data_dir, "published"))


def query_published_models(spark: SparkSession, data_dir: str, question: str = catalog.DIRECTOR_BOX_OFFICE) -> DataFrame:
    """Publish all models under catalog names and answer a SQL question over them."""
    catalog.register_table(spark, catalog.RAW_TABLE, table_path(data_dir, "movie_details_raw"))
    catalog.publish_models(spark, Tables(spark, data_dir).code_lists(), output_folder(spark, data_dir, "catalog_models"))
    return catalog.ask(spark, question)


def incremental_star_refresh(spark: SparkSession, data_dir: str, since: str = "2025-07-01 00:00:00") -> DataFrame:
    """Publish the star as of ``since`` (UTC), then apply the records landed from then on; what changed, per mart."""
    t = Tables(spark, data_dir)
    raw, folder = t.movie_details_raw, output_folder(spark, data_dir, "incremental")
    late = F.col("ingested_at") >= F.lit(datetime.datetime.fromisoformat(since).replace(tzinfo=datetime.timezone.utc))
    incremental.publish_star(spark, raw.where(~late), t.code_lists(), folder)
    return incremental.refresh_star(spark, raw, raw.where(late), folder)


def catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land titles, fetch their details, load code lists, build the star and check it."""
    t = Tables(spark, data_dir)
    return refresh.catalog_refresh(spark, t.discover_pages, t.movie_details_raw, t.code_list_responses,
                                   output_folder(spark, data_dir, "catalog"))
