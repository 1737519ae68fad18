"""Each job against its reference SQL, on the landed test tables and on the odd copy.

The odd copy holds nulls, repeated rows and repeated keys.
"""

import os

import pytest

from marquee import jobs
from marquee.plans import reference_sql as ref
from tests.compare import assert_same_rows, duckdb_rows

CASES = {
    "title_search_index": (jobs.title_search_index, ref.TITLE_SEARCHES_SQL),
    "box_office_cube": (jobs.box_office_cube, ref.BOX_OFFICE_CUBE_SQL),
    "next_fetches": (jobs.next_fetches, ref.NEXT_FETCHES_SQL),
    "stg_movies": (jobs.stg_movies, ref.STG_MOVIES_SQL),
    "stg_cast": (jobs.stg_cast, ref.STG_CAST_SQL),
    "stg_crew": (jobs.stg_crew, ref.STG_CREW_SQL),
    "int_credits": (jobs.int_credits, ref.INT_CREDITS_SQL),
    "int_movie_genres": (jobs.int_movie_genres, ref.INT_MOVIE_GENRES_SQL),
    "int_movie_countries": (jobs.int_movie_countries, ref.INT_MOVIE_COUNTRIES_SQL),
    "int_movie_companies": (jobs.int_movie_companies, ref.INT_MOVIE_COMPANIES_SQL),
    "dim_movies": (jobs.dim_movies, ref.DIM_MOVIES_SQL),
    "fct_movies": (jobs.fct_movies, ref.FCT_MOVIES_SQL),
    "dim_people": (jobs.dim_people, ref.DIM_PEOPLE_SQL),
    "dim_companies": (jobs.dim_companies, ref.DIM_COMPANIES_SQL),
    "dim_genres": (jobs.dim_genres, ref.DIM_GENRES_SQL),
    "dim_countries": (jobs.dim_countries, ref.DIM_COUNTRIES_SQL),
    "dim_languages": (jobs.dim_languages, ref.DIM_LANGUAGES_SQL),
    "fct_credits": (jobs.fct_credits, ref.FCT_CREDITS_SQL),
    "bridge_movies_genres": (jobs.bridge_movies_genres, ref.BRIDGE_MOVIES_GENRES_SQL),
    "bridge_movies_origin_countries": (jobs.bridge_movies_origin_countries, ref.BRIDGE_MOVIES_ORIGIN_COUNTRIES_SQL),
    "bridge_movies_prod_companies": (jobs.bridge_movies_prod_companies, ref.BRIDGE_MOVIES_PROD_COMPANIES_SQL),
    "drop_minor_cast": (jobs.drop_minor_cast, ref.DROP_MINOR_CAST_SQL),
    "seed_key_checks": (jobs.seed_key_checks, ref.SEED_KEY_CHECKS_SQL),
    "movie_title_nulls": (jobs.movie_title_nulls, ref.MOVIE_TITLE_NULLS_SQL),
    "duplicate_credit_ids": (jobs.duplicate_credit_ids, ref.DUPLICATE_CREDIT_IDS_SQL),
    "duplicate_movie_genre_pairs": (jobs.duplicate_movie_genre_pairs, ref.DUPLICATE_MOVIE_GENRE_PAIRS_SQL),
    "unexpected_gender_labels": (jobs.unexpected_gender_labels, ref.UNEXPECTED_GENDER_LABELS_SQL),
    "orphan_movie_languages": (jobs.orphan_movie_languages, ref.ORPHAN_MOVIE_LANGUAGES_SQL),
    "orphan_origin_countries": (jobs.orphan_origin_countries, ref.ORPHAN_ORIGIN_COUNTRIES_SQL),
    "vote_average_out_of_range": (jobs.vote_average_out_of_range, ref.VOTE_AVERAGE_OUT_OF_RANGE_SQL),
    "runtime_out_of_range": (jobs.runtime_out_of_range, ref.RUNTIME_OUT_OF_RANGE_SQL),
    "cast_role_gaps": (jobs.cast_role_gaps, ref.CAST_ROLE_GAPS_SQL),
    "legacy_cast_orphans_graded": (jobs.legacy_cast_orphans_graded, ref.LEGACY_CAST_ORPHANS_GRADED_SQL),
    "describe_numeric": (jobs.describe_numeric, ref.DESCRIBE_NUMERIC_SQL),
    "repeat_occurrences": (jobs.repeat_occurrences, ref.REPEAT_OCCURRENCES_SQL),
    "duplicate_key_rows": (jobs.duplicate_key_rows, ref.DUPLICATE_KEY_ROWS_SQL),
    "duplicate_full_rows": (jobs.duplicate_full_rows, ref.DUPLICATE_FULL_ROWS_SQL),
    "category_share": (jobs.category_share, ref.CATEGORY_SHARE_SQL),
    "multi_role_actors": (jobs.multi_role_actors, ref.MULTI_ROLE_ACTORS_SQL),
    "count_distinct_people": (jobs.count_distinct_people, ref.COUNT_DISTINCT_PEOPLE_SQL),
    "distinct_status_values": (jobs.distinct_status_values, ref.DISTINCT_STATUS_VALUES_SQL),
    "rows_missing_any": (jobs.rows_missing_any, ref.ROWS_MISSING_ANY_SQL),
    "search_titles": (jobs.search_titles, ref.SEARCH_TITLES_SQL),
    "preview_movies": (jobs.preview_movies, ref.PREVIEW_MOVIES_SQL),
    "credits_for_movie": (jobs.credits_for_movie, ref.CREDITS_FOR_MOVIE_SQL),
    "genre_roi": (jobs.genre_roi, ref.GENRE_ROI_SQL),
    "top_grossing_actors": (jobs.top_grossing_actors, ref.TOP_GROSSING_ACTORS_SQL),
    "top_grossing_studios": (jobs.top_grossing_studios, ref.TOP_GROSSING_STUDIOS_SQL),
    "most_popular_actors": (jobs.most_popular_actors, ref.MOST_POPULAR_ACTORS_SQL),
    "most_popular_movies": (jobs.most_popular_movies, ref.MOST_POPULAR_MOVIES_SQL),
    "actor_career_earnings": (jobs.actor_career_earnings, ref.ACTOR_CAREER_EARNINGS_SQL),
    "budget_trend": (jobs.budget_trend, ref.BUDGET_TREND_SQL),
    "genre_performance": (jobs.genre_performance, ref.GENRE_PERFORMANCE_SQL),
    "films_by_country": (jobs.films_by_country, ref.FILMS_BY_COUNTRY_SQL),
    "failed_fetches": (jobs.failed_fetches, ref.FAILED_FETCHES_SQL),
    "discover_titles": (jobs.discover_titles, ref.DISCOVER_TITLES_SQL),
    "landed_counts_by_year": (jobs.landed_counts_by_year, ref.LANDED_COUNTS_BY_YEAR_SQL),
    "stream_ingest_counts": (jobs.stream_ingest_counts, ref.STREAM_INGEST_COUNTS_SQL),
    "refresh_code_lists": (jobs.refresh_code_lists, ref.REFRESH_CODE_LISTS_SQL),
    "read_legacy_csv_export": (jobs.read_legacy_csv_export, ref.READ_LEGACY_CSV_EXPORT_SQL),
    "legacy_movie_details_typed": (jobs.legacy_movie_details_typed, ref.LEGACY_MOVIE_DETAILS_TYPED_SQL),
    "legacy_credits_typed": (jobs.legacy_credits_typed, ref.LEGACY_CREDITS_TYPED_SQL),
    "legacy_people_typed": (jobs.legacy_people_typed, ref.LEGACY_PEOPLE_TYPED_SQL),
    "legacy_companies": (jobs.legacy_companies, ref.LEGACY_COMPANIES_SQL),
    "legacy_movie_companies": (jobs.legacy_movie_companies, ref.LEGACY_MOVIE_COMPANIES_SQL),
    "legacy_dim_companies": (jobs.legacy_dim_companies, ref.LEGACY_DIM_COMPANIES_SQL),
    "legacy_bridge_genres": (jobs.legacy_bridge_genres, ref.LEGACY_BRIDGE_GENRES_SQL),
    "legacy_bridge_cast": (jobs.legacy_bridge_cast, ref.LEGACY_BRIDGE_CAST_SQL),
    "legacy_fact_movies": (jobs.legacy_fact_movies, ref.LEGACY_FACT_MOVIES_SQL),
    "legacy_dim_movies": (jobs.legacy_dim_movies, ref.LEGACY_DIM_MOVIES_SQL),
    "legacy_bridge_companies": (jobs.legacy_bridge_companies, ref.LEGACY_BRIDGE_COMPANIES_SQL),
    "legacy_code_lists": (jobs.legacy_code_lists, ref.LEGACY_CODE_LISTS_SQL),
    "collection_performance": (jobs.collection_performance, ref.COLLECTION_PERFORMANCE_SQL),
    "films_by_language": (jobs.films_by_language, ref.FILMS_BY_LANGUAGE_SQL),
    "person_career_span": (jobs.person_career_span, ref.PERSON_CAREER_SPAN_SQL),
    "repeat_collaborators": (jobs.repeat_collaborators, ref.REPEAT_COLLABORATORS_SQL),
    "query_published_models": (jobs.query_published_models, ref.DIRECTOR_BOX_OFFICE_SQL),
    "fct_popularity": (jobs.fct_popularity, ref.POPULARITY_HISTORY_SQL),
    "code_list_changes": (jobs.code_list_changes, ref.CODE_LIST_CHANGES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    job, sql = CASES[name]
    got = job(spark, data_dir).collect()
    assert_same_rows(got, duckdb_rows(data_dir, sql))
