"""Reference SQL (DuckDB dialect) stating what the catalog jobs return.

Each constant is a query over the landed tables, registered as views under
their own names (movie_details_raw, genre_codes, ...). They are plain
row-by-row restatements of the job definitions, used to test the Spark jobs
on small inputs; they are not how the jobs run.
"""

# The newest record per movie: latest time first, then a success over a failure.
_LATEST = """
latest AS (
    SELECT movie_id, payload_json AS p, ingested_at
    FROM movie_details_raw
    QUALIFY row_number() OVER (
        PARTITION BY movie_id ORDER BY ingested_at DESC, (payload_json IS NULL) ASC) = 1
)"""

_GENDER = """CASE {g} WHEN 1 THEN 'Female' WHEN 2 THEN 'Male' WHEN 3 THEN 'Non-binary'
    ELSE 'Not specified' END"""

_STG_MOVIES = """
stg_movies AS (
    SELECT movie_id, p.imdb_id, p.title, p.original_title, p.status,
        CAST(strptime(p.release_date, '%Y-%m-%d') AS DATE) AS release_date,
        lower(p.original_language) AS original_language, p.adult,
        CAST(p.revenue AS BIGINT) AS revenue, CAST(p.budget AS INTEGER) AS budget,
        CAST(p.runtime AS INTEGER) AS runtime, p.popularity, p.vote_average,
        CAST(p.vote_count AS BIGINT) AS vote_count, p.overview, p.tagline, p.homepage,
        p.belongs_to_collection, p.genres, p.origin_country, p.production_companies,
        p.production_countries, p.spoken_languages, p.video, p.backdrop_path, p.poster_path,
        ingested_at
    FROM latest
)"""

_STG_CAST = f"""
stg_cast AS (
    SELECT c.credit_id, movie_id, c.id AS person_id, c.name, c.original_name,
        {_GENDER.format(g='c.gender')} AS gender, c.known_for_department, c.popularity,
        'Cast' AS credit_type, c."character" AS "character", c."order" AS cast_order, ingested_at
    FROM (SELECT movie_id, ingested_at, unnest(p.credits."cast") AS c FROM latest)
)"""

_STG_CREW = f"""
stg_crew AS (
    SELECT c.credit_id, movie_id, c.id AS person_id, c.name, c.original_name,
        {_GENDER.format(g='c.gender')} AS gender, c.known_for_department, c.popularity,
        'Crew' AS credit_type, c.job, c.department, ingested_at
    FROM (SELECT movie_id, ingested_at, unnest(p.credits.crew) AS c FROM latest)
)"""

_INT_CREDITS = """
int_credits AS (
    SELECT credit_id, movie_id, person_id, name, original_name, gender, known_for_department,
        popularity, credit_type, "character", cast_order, NULL::VARCHAR AS job, NULL::VARCHAR AS department
    FROM stg_cast
    UNION ALL
    SELECT credit_id, movie_id, person_id, name, original_name, gender, known_for_department,
        popularity, credit_type, NULL::VARCHAR, NULL::BIGINT, job, department
    FROM stg_crew
)"""

_INT_GENRES = """
int_movie_genres AS (
    SELECT movie_id, g.id AS genre_id, g.name AS genre_name
    FROM (SELECT movie_id, unnest(genres) AS g FROM stg_movies)
)"""

_INT_COUNTRIES = """
int_movie_countries AS (
    SELECT movie_id, unnest(origin_country) AS origin_country_code FROM stg_movies
)"""

_INT_COMPANIES = """
int_movie_companies AS (
    SELECT movie_id, c.id AS company_id, c.name AS company_name,
        CASE WHEN c.origin_country IS NULL OR c.origin_country IN ('', ' ') THEN NULL
             ELSE upper(substr(c.origin_country, 1, 2)) END AS origin_country,
        c.logo_path
    FROM (
        SELECT movie_id, unnest(production_companies) AS c,
            unnest(generate_series(1, len(production_companies))) AS pos
        FROM stg_movies
    )
    QUALIFY row_number() OVER (PARTITION BY movie_id, c.id ORDER BY pos) = 1
)"""

_DIM_PEOPLE = """
dim_people AS (
    SELECT person_id, name, original_name, gender, known_for_department,
        round(popularity_sum * 1000 / popularity_count) / 1000 AS popularity
    FROM (
        SELECT *,
            sum(CAST(popularity AS DECIMAL(30, 10))) OVER (PARTITION BY person_id) AS popularity_sum,
            count(popularity) OVER (PARTITION BY person_id) AS popularity_count,
            row_number() OVER (PARTITION BY person_id ORDER BY
                CASE gender WHEN 'Male' THEN 0 WHEN 'Female' THEN 1 WHEN 'Non-binary' THEN 2 ELSE 3 END,
                popularity DESC NULLS LAST, name ASC NULLS LAST, original_name ASC NULLS LAST,
                known_for_department ASC NULLS LAST) AS rn
        FROM int_credits
    )
    WHERE rn = 1
)"""

_DIM_COMPANIES = """
dim_companies AS (
    SELECT company_id, company_name, origin_country, logo_path
    FROM int_movie_companies
    QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY logo_path DESC NULLS LAST,
        company_name ASC NULLS LAST, origin_country ASC NULLS LAST) = 1
)"""

_DIM_GENRES = "dim_genres AS (SELECT CAST(id AS INTEGER) AS genre_id, name FROM genre_codes)"
_DIM_COUNTRIES = """dim_countries AS (
    SELECT iso_3166_1 AS country_code, english_name, NULLIF(native_name, '') AS native_name FROM country_codes)"""

_MODELS = ",".join([
    _LATEST, _STG_MOVIES, _STG_CAST, _STG_CREW, _INT_CREDITS, _INT_GENRES, _INT_COUNTRIES,
    _INT_COMPANIES, _DIM_PEOPLE, _DIM_COMPANIES, _DIM_GENRES, _DIM_COUNTRIES,
])


def _over_models(select: str) -> str:
    return f"WITH {_MODELS}\n{select}"


STG_MOVIES_SQL = _over_models("SELECT * FROM stg_movies")
STG_CAST_SQL = _over_models("SELECT * FROM stg_cast")
STG_CREW_SQL = _over_models("SELECT * FROM stg_crew")
INT_CREDITS_SQL = _over_models("SELECT * FROM int_credits")
INT_MOVIE_GENRES_SQL = _over_models("SELECT * FROM int_movie_genres")
INT_MOVIE_COUNTRIES_SQL = _over_models("SELECT * FROM int_movie_countries")
INT_MOVIE_COMPANIES_SQL = _over_models("SELECT * FROM int_movie_companies")

DIM_MOVIES_SQL = _over_models("""
SELECT movie_id, imdb_id, title, original_title, status, release_date, original_language, overview,
    tagline, homepage, belongs_to_collection, backdrop_path, poster_path
FROM stg_movies""")
FCT_MOVIES_SQL = _over_models(
    "SELECT movie_id, revenue, budget, runtime, popularity, vote_average, vote_count FROM stg_movies")
DIM_PEOPLE_SQL = _over_models("SELECT * FROM dim_people")
DIM_COMPANIES_SQL = _over_models("SELECT * FROM dim_companies")
DIM_GENRES_SQL = f"WITH {_DIM_GENRES} SELECT * FROM dim_genres"
DIM_COUNTRIES_SQL = f"WITH {_DIM_COUNTRIES} SELECT * FROM dim_countries"
DIM_LANGUAGES_SQL = """
SELECT iso_639_1 AS language_code, english_name, NULLIF(name, '') AS native_name FROM language_codes"""
FCT_CREDITS_SQL = _over_models("""
SELECT credit_id, movie_id, person_id, credit_type, "character", cast_order, job, department
FROM int_credits""")
BRIDGE_MOVIES_GENRES_SQL = _over_models("SELECT movie_id, genre_id FROM int_movie_genres")
BRIDGE_MOVIES_ORIGIN_COUNTRIES_SQL = _over_models(
    "SELECT movie_id, origin_country_code FROM int_movie_countries")
BRIDGE_MOVIES_PROD_COMPANIES_SQL = _over_models("SELECT movie_id, company_id FROM int_movie_companies")

DROP_MINOR_CAST_SQL = _over_models("""
SELECT credit_id, movie_id, person_id, name, "character", cast_order, popularity
FROM stg_cast WHERE popularity >= 0.5""")

MOVIE_TITLE_NULLS_SQL = _over_models("SELECT movie_id, ingested_at FROM stg_movies WHERE title IS NULL")
DUPLICATE_CREDIT_IDS_SQL = _over_models("""
SELECT credit_id, count(*) AS occurrences FROM stg_cast
WHERE credit_id IS NOT NULL GROUP BY credit_id HAVING count(*) > 1""")
DUPLICATE_MOVIE_GENRE_PAIRS_SQL = _over_models("""
SELECT movie_id, genre_id, count(*) AS occurrences FROM int_movie_genres
GROUP BY movie_id, genre_id HAVING count(*) > 1""")
UNEXPECTED_GENDER_LABELS_SQL = _over_models("""
SELECT gender, count(*) AS occurrences FROM dim_people
WHERE gender IS NOT NULL AND gender NOT IN ('Male', 'Female', 'Non-binary', 'Not specified')
GROUP BY gender""")
ORPHAN_MOVIE_LANGUAGES_SQL = _over_models("""
SELECT movie_id, original_language FROM stg_movies
WHERE original_language IS NOT NULL
  AND original_language NOT IN (SELECT iso_639_1 FROM language_codes WHERE iso_639_1 IS NOT NULL)""")
ORPHAN_ORIGIN_COUNTRIES_SQL = _over_models("""
SELECT movie_id, origin_country_code FROM int_movie_countries
WHERE origin_country_code IS NOT NULL AND origin_country_code NOT IN ('IK', 'UR')
  AND origin_country_code NOT IN (SELECT iso_3166_1 FROM country_codes WHERE iso_3166_1 IS NOT NULL)""")
VOTE_AVERAGE_OUT_OF_RANGE_SQL = _over_models("""
SELECT movie_id, vote_average FROM stg_movies WHERE vote_average < 0 OR vote_average > 10""")
RUNTIME_OUT_OF_RANGE_SQL = _over_models("""
SELECT count(*) FILTER (WHERE runtime < 0 OR runtime > 1000) AS failures,
    CASE WHEN count(*) FILTER (WHERE runtime < 0 OR runtime > 1000) = 0 THEN 'pass' ELSE 'warn' END AS status
FROM stg_movies""")
CAST_ROLE_GAPS_SQL = _over_models("""
SELECT 'character' AS check_column, count(*) FILTER (WHERE "character" IS NULL) AS failures
FROM int_credits WHERE credit_type = 'Cast'
UNION ALL
SELECT 'cast_order', count(*) FILTER (WHERE cast_order IS NULL) FROM int_credits WHERE credit_type = 'Cast'""")

SEED_KEY_CHECKS_SQL = """
WITH counts AS (
    SELECT 'genre_codes' AS table_name, 'id' AS column_name, 'not_null' AS check_name,
        (SELECT count(*) FROM genre_codes WHERE id IS NULL) AS failures
    UNION ALL SELECT 'genre_codes', 'id', 'unique',
        (SELECT count(*) FROM (SELECT id FROM genre_codes WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
    UNION ALL SELECT 'country_codes', 'iso_3166_1', 'not_null',
        (SELECT count(*) FROM country_codes WHERE iso_3166_1 IS NULL)
    UNION ALL SELECT 'country_codes', 'iso_3166_1', 'unique',
        (SELECT count(*) FROM (SELECT iso_3166_1 FROM country_codes WHERE iso_3166_1 IS NOT NULL
                               GROUP BY iso_3166_1 HAVING count(*) > 1))
    UNION ALL SELECT 'language_codes', 'iso_639_1', 'not_null',
        (SELECT count(*) FROM language_codes WHERE iso_639_1 IS NULL)
    UNION ALL SELECT 'language_codes', 'iso_639_1', 'unique',
        (SELECT count(*) FROM (SELECT iso_639_1 FROM language_codes WHERE iso_639_1 IS NOT NULL
                               GROUP BY iso_639_1 HAVING count(*) > 1))
)
SELECT table_name, column_name, check_name, failures,
    CASE WHEN failures = 0 THEN 'pass' ELSE 'error' END AS status
FROM counts"""

_LEGACY_PEOPLE_IDS = "SELECT CAST(NULLIF(id, '') AS BIGINT) AS person_id FROM legacy_people"
LEGACY_CAST_ORPHANS_GRADED_SQL = f"""
WITH orphans AS (
    SELECT count(*) AS failures FROM legacy_credits
    WHERE NULLIF(id, '') IS NOT NULL
      AND CAST(NULLIF(id, '') AS BIGINT) NOT IN ({_LEGACY_PEOPLE_IDS} WHERE NULLIF(id, '') IS NOT NULL)
)
SELECT failures, CASE WHEN failures >= 100 THEN 'error' WHEN failures >= 10 THEN 'warn' ELSE 'pass' END AS status
FROM orphans"""

DESCRIBE_NUMERIC_SQL = _over_models("""
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (
    UNPIVOT (SELECT CAST(revenue AS DOUBLE) AS revenue, CAST(budget AS DOUBLE) AS budget,
                    CAST(runtime AS DOUBLE) AS runtime, popularity, vote_average,
                    CAST(vote_count AS DOUBLE) AS vote_count FROM stg_movies)
    ON revenue, budget, runtime, popularity, vote_average, vote_count
    INTO NAME column_name VALUE v
)
GROUP BY column_name""")

REPEAT_OCCURRENCES_SQL = """
SELECT movie_id, ingested_at, failed FROM (
    SELECT movie_id, ingested_at, payload_json IS NULL AS failed,
        row_number() OVER (PARTITION BY movie_id ORDER BY ingested_at, payload_json IS NULL) AS rn
    FROM movie_details_raw)
WHERE rn > 1"""
DUPLICATE_KEY_ROWS_SQL = """
SELECT movie_id, ingested_at, payload_json IS NULL AS failed, count(*) OVER (PARTITION BY movie_id) AS copies
FROM movie_details_raw
QUALIFY count(*) OVER (PARTITION BY movie_id) >= 2"""
DUPLICATE_FULL_ROWS_SQL = """
SELECT movie_id, ingested_at FROM (
    SELECT movie_id, ingested_at,
        row_number() OVER (PARTITION BY movie_id, ingested_at, payload_json) AS rn
    FROM movie_details_raw)
WHERE rn > 1"""
CATEGORY_SHARE_SQL = _over_models("""
SELECT avg(CASE WHEN known_for_department IS NOT DISTINCT FROM 'Acting' THEN 0.0 ELSE 1.0 END) AS share
FROM int_credits""")
MULTI_ROLE_ACTORS_SQL = _over_models("""
SELECT credit_id, movie_id, person_id, name, "character", popularity,
    count(*) OVER (PARTITION BY person_id, movie_id) AS roles
FROM stg_cast
QUALIFY count(*) OVER (PARTITION BY person_id, movie_id) >= 2""")
COUNT_DISTINCT_PEOPLE_SQL = _over_models("SELECT count(DISTINCT person_id) AS people FROM int_credits")
DISTINCT_STATUS_VALUES_SQL = _over_models("SELECT DISTINCT status FROM stg_movies")
ROWS_MISSING_ANY_SQL = _over_models("""
SELECT movie_id, imdb_id, title, status, release_date, original_language FROM stg_movies
WHERE imdb_id IS NULL OR title IS NULL OR status IS NULL OR release_date IS NULL OR original_language IS NULL""")
SEARCH_TITLES_SQL = _over_models(
    "SELECT movie_id, title FROM stg_movies WHERE regexp_matches(title, 'dor', 'i')")
PREVIEW_MOVIES_SQL = _over_models(
    "SELECT movie_id, title, release_date FROM stg_movies ORDER BY movie_id LIMIT 5")
CREDITS_FOR_MOVIE_SQL = _over_models("""
SELECT credit_id, person_id, credit_type, "character", cast_order, job, department FROM int_credits
WHERE movie_id = (SELECT movie_id FROM movie_details_raw GROUP BY movie_id
                  ORDER BY count(*) DESC, movie_id LIMIT 1)""")

GENRE_ROI_SQL = _over_models("""
SELECT g.genre_id, g.name, count(*) AS movies, sum(m.revenue) AS revenue,
    sum(CAST(m.budget AS BIGINT)) AS budget, sum(m.revenue) / sum(CAST(m.budget AS BIGINT)) AS roi
FROM (SELECT DISTINCT movie_id, genre_id FROM int_movie_genres) b
JOIN dim_genres g ON g.genre_id = b.genre_id
JOIN stg_movies m ON m.movie_id = b.movie_id
WHERE m.release_date >= DATE '2000-01-01' AND m.revenue > 0 AND m.budget > 0
GROUP BY g.genre_id, g.name""")

_CAST_PAIRS = """(SELECT DISTINCT person_id, movie_id FROM int_credits
    WHERE credit_type = 'Cast' AND person_id IS NOT NULL)"""

TOP_GROSSING_ACTORS_SQL = _over_models(f"""
SELECT CAST(row_number() OVER (ORDER BY a.revenue DESC NULLS LAST, a.person_id) AS INTEGER) AS rank,
    a.person_id, p.name, a.movies, a.revenue
FROM (SELECT c.person_id, count(*) AS movies, sum(m.revenue) AS revenue
      FROM {_CAST_PAIRS} c LEFT JOIN stg_movies m ON m.movie_id = c.movie_id
      GROUP BY c.person_id) a
LEFT JOIN dim_people p ON p.person_id = a.person_id
ORDER BY a.revenue DESC NULLS LAST, a.person_id LIMIT 10""")

TOP_GROSSING_STUDIOS_SQL = _over_models("""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, s.company_id) AS INTEGER) AS rank,
    s.company_id, d.company_name, s.movies, s.revenue
FROM (SELECT b.company_id, count(*) AS movies, sum(m.revenue) AS revenue
      FROM (SELECT DISTINCT company_id, movie_id FROM int_movie_companies WHERE company_id IS NOT NULL) b
      LEFT JOIN stg_movies m ON m.movie_id = b.movie_id
      GROUP BY b.company_id) s
LEFT JOIN dim_companies d ON d.company_id = s.company_id
ORDER BY revenue DESC NULLS LAST, s.company_id LIMIT 10""")

MOST_POPULAR_ACTORS_SQL = _over_models("""
SELECT CAST(row_number() OVER (ORDER BY popularity DESC NULLS LAST, person_id) AS INTEGER) AS rank,
    person_id, name, popularity
FROM dim_people
WHERE person_id IN (SELECT person_id FROM int_credits WHERE credit_type = 'Cast')
ORDER BY popularity DESC NULLS LAST, person_id LIMIT 10""")

MOST_POPULAR_MOVIES_SQL = _over_models("""
SELECT CAST(row_number() OVER (ORDER BY popularity DESC NULLS LAST, movie_id) AS INTEGER) AS rank,
    movie_id, title, popularity
FROM stg_movies ORDER BY popularity DESC NULLS LAST, movie_id LIMIT 10""")

ACTOR_CAREER_EARNINGS_SQL = _over_models(f"""
SELECT person_id, release_year, movies, year_revenue,
    sum(year_revenue) OVER (PARTITION BY person_id ORDER BY release_year
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue
FROM (SELECT c.person_id, CAST(year(m.release_date) AS INTEGER) AS release_year, count(*) AS movies,
          sum(m.revenue) AS year_revenue
      FROM {_CAST_PAIRS} c JOIN stg_movies m ON m.movie_id = c.movie_id
      WHERE m.release_date IS NOT NULL
      GROUP BY 1, 2)""")

BUDGET_TREND_SQL = _over_models("""
SELECT CAST(year(release_date) AS INTEGER) AS release_year, count(*) AS movies,
    sum(CAST(budget AS BIGINT)) AS total_budget, avg(budget) AS mean_budget,
    quantile_cont(budget, 0.5) AS median_budget
FROM stg_movies WHERE release_date IS NOT NULL AND budget > 0
GROUP BY 1""")

GENRE_PERFORMANCE_SQL = _over_models("""
SELECT g.genre_id, g.name, count(*) AS movies, sum(m.revenue) AS revenue, avg(m.vote_average) AS mean_rating
FROM (SELECT DISTINCT movie_id, genre_id FROM int_movie_genres) b
JOIN dim_genres g ON g.genre_id = b.genre_id
LEFT JOIN stg_movies m ON m.movie_id = b.movie_id
GROUP BY g.genre_id, g.name""")

FILMS_BY_COUNTRY_SQL = _over_models("""
SELECT b.origin_country_code AS country_code, d.english_name, count(DISTINCT b.movie_id) AS movies
FROM int_movie_countries b LEFT JOIN dim_countries d ON d.country_code = b.origin_country_code
WHERE b.origin_country_code IS NOT NULL
GROUP BY 1, 2""")

COLLECTION_PERFORMANCE_SQL = _over_models("""
SELECT belongs_to_collection.id AS collection_id,
    arg_max(belongs_to_collection.name, (ingested_at, movie_id)) AS name, count(*) AS movies,
    sum(revenue) AS revenue, avg(vote_average) AS mean_rating, min(release_date) AS first_release,
    max(release_date) AS last_release
FROM stg_movies WHERE belongs_to_collection.id IS NOT NULL
GROUP BY 1""")

FILMS_BY_LANGUAGE_SQL = _over_models("""
SELECT m.original_language AS language_code, l.english_name, count(*) AS movies, sum(m.revenue) AS revenue
FROM stg_movies m LEFT JOIN language_codes l ON l.iso_639_1 = m.original_language
WHERE m.original_language IS NOT NULL
GROUP BY 1, 2""")

PERSON_CAREER_SPAN_SQL = _over_models("""
SELECT person_id, min(release_year) AS first_year, max(release_year) AS last_year, count(*) AS movies,
    count(*) FILTER (WHERE is_cast) AS cast_movies, count(*) FILTER (WHERE is_crew) AS crew_movies
FROM (
    SELECT c.person_id, c.movie_id, max(CAST(year(m.release_date) AS INTEGER)) AS release_year,
        bool_or(c.credit_type = 'Cast') AS is_cast, bool_or(c.credit_type = 'Crew') AS is_crew
    FROM int_credits c JOIN stg_movies m ON m.movie_id = c.movie_id
    WHERE c.person_id IS NOT NULL AND m.release_date IS NOT NULL
    GROUP BY 1, 2)
GROUP BY person_id""")

FAILED_FETCHES_SQL = """
WITH r AS (SELECT *, max(ingested_at) OVER (PARTITION BY movie_id) AS newest FROM movie_details_raw)
SELECT movie_id, max(ingested_at) AS failed_at,
    max(ingested_at) FILTER (WHERE payload_json IS NOT NULL) AS last_success_at, count(*) AS attempts
FROM r
GROUP BY movie_id
HAVING NOT bool_or(payload_json IS NOT NULL AND ingested_at = newest)"""

_DISCOVERED = """
pages AS (SELECT DISTINCT * FROM discover_pages),
firsts AS (
    SELECT run_id, release_year, max(least(coalesce(total_pages, 1), 500)) AS page_limit
    FROM pages WHERE page = 1 AND len(results) > 0 GROUP BY run_id, release_year
),
kept AS (
    SELECT p.release_year, p.run_id, r.*
    FROM (SELECT p.release_year, p.run_id, unnest(p.results) AS r
          FROM pages p JOIN firsts f USING (run_id, release_year)
          WHERE p.page BETWEEN 1 AND f.page_limit) p
    WHERE r.adult = false
      AND try_strptime(r.release_date, '%Y-%m-%d') BETWEEN DATE '2000-01-01' AND DATE '2025-12-31'
      AND r.vote_count >= 100
),
discovered AS (
    SELECT * FROM kept
    WHERE (release_year, run_id) IN (SELECT release_year, max(run_id) FROM kept GROUP BY release_year)
)"""

DISCOVER_TITLES_SQL = f"""WITH {_DISCOVERED}
SELECT release_year, run_id, id, title, original_title, original_language, overview,
    release_date, genre_ids, adult, popularity, vote_average, vote_count FROM discovered"""

LANDED_COUNTS_BY_YEAR_SQL = f"""WITH {_DISCOVERED}
SELECT release_year, count(*) AS rows FROM discovered GROUP BY ROLLUP (release_year)"""

STREAM_INGEST_COUNTS_SQL = """
SELECT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows,
    count(*) FILTER (WHERE payload_json IS NULL) AS failed, count(DISTINCT movie_id) AS movies
FROM movie_details_raw GROUP BY 1"""

REFRESH_CODE_LISTS_SQL = """
WITH latest AS (
    SELECT list_name, body FROM code_list_responses
    QUALIFY row_number() OVER (PARTITION BY list_name ORDER BY fetched_at DESC) = 1
)
SELECT 'genres' AS list_name, CAST(g.id AS VARCHAR) AS code, g.name AS english_name, NULL::VARCHAR AS native_name
FROM (SELECT unnest(from_json(body, '{"genres": [{"id": "BIGINT", "name": "VARCHAR"}]}').genres) AS g
      FROM latest WHERE list_name = 'genres')
UNION ALL
SELECT 'countries', c.iso_3166_1, c.english_name, c.native_name
FROM (SELECT unnest(from_json(body, '[{"iso_3166_1": "VARCHAR", "english_name": "VARCHAR",
                                       "native_name": "VARCHAR"}]')) AS c
      FROM latest WHERE list_name = 'countries')
UNION ALL
SELECT 'languages', l.iso_639_1, l.english_name, l.name
FROM (SELECT unnest(from_json(body, '[{"iso_639_1": "VARCHAR", "english_name": "VARCHAR",
                                       "name": "VARCHAR"}]')) AS l
      FROM latest WHERE list_name = 'languages')"""

READ_LEGACY_CSV_EXPORT_SQL = "SELECT * FROM legacy_movie_details"

_LEGACY_DETAILS = """
details AS (
    SELECT CAST(NULLIF(id, '') AS BIGINT) AS movie_id, NULLIF(imdb_id, '') AS imdb_id,
        NULLIF(title, '') AS title, NULLIF(original_title, '') AS original_title,
        NULLIF(status, '') AS status,
        CAST(strptime(NULLIF(release_date, ''), '%Y-%m-%d') AS DATE) AS release_date,
        lower(NULLIF(original_language, '')) AS original_language,
        CAST(NULLIF(adult, '') AS BOOLEAN) AS adult, CAST(NULLIF(revenue, '') AS BIGINT) AS revenue,
        CAST(NULLIF(budget, '') AS INTEGER) AS budget, CAST(NULLIF(runtime, '') AS INTEGER) AS runtime,
        CAST(NULLIF(popularity, '') AS DECIMAL(12, 6)) AS popularity,
        CAST(NULLIF(vote_average, '') AS DECIMAL(4, 2)) AS vote_average,
        CAST(NULLIF(vote_count, '') AS BIGINT) AS vote_count,
        NULLIF(overview, '') AS overview, NULLIF(tagline, '') AS tagline, NULLIF(homepage, '') AS homepage,
        from_json(NULLIF(belongs_to_collection, ''), '{"id": "BIGINT", "name": "VARCHAR"}') AS belongs_to_collection,
        from_json(NULLIF(genres, ''), '[{"id": "BIGINT", "name": "VARCHAR"}]') AS genres,
        from_json(NULLIF(origin_country, ''), '["VARCHAR"]') AS origin_country,
        from_json(NULLIF(production_companies, ''),
            '[{"id": "BIGINT", "name": "VARCHAR", "origin_country": "VARCHAR", "logo_path": "VARCHAR"}]')
            AS production_companies,
        from_json(NULLIF(production_countries, ''), '[{"iso_3166_1": "VARCHAR", "name": "VARCHAR"}]')
            AS production_countries,
        from_json(NULLIF(spoken_languages, ''), '[{"iso_639_1": "VARCHAR", "name": "VARCHAR"}]')
            AS spoken_languages,
        CAST(NULLIF(video, '') AS BOOLEAN) AS video, NULLIF(backdrop_path, '') AS backdrop_path,
        NULLIF(poster_path, '') AS poster_path
    FROM legacy_movie_details
),
movie_companies AS (
    SELECT DISTINCT movie_id, CAST(c.id AS BIGINT) AS company_id, c.name AS company_name,
        substr(NULLIF(upper(c.origin_country), ''), 1, 2) AS country_code, c.logo_path
    FROM (SELECT movie_id, unnest(production_companies) AS c FROM details)
)"""

_LEGACY_GENDER = """CASE gender WHEN '1' THEN 'female' WHEN '2' THEN 'male' WHEN '3' THEN 'non_binary'
    ELSE 'unknown' END"""

LEGACY_MOVIE_DETAILS_TYPED_SQL = f"WITH {_LEGACY_DETAILS} SELECT * FROM details"
LEGACY_MOVIE_COMPANIES_SQL = f"WITH {_LEGACY_DETAILS} SELECT * FROM movie_companies"
LEGACY_DIM_COMPANIES_SQL = f"""WITH {_LEGACY_DETAILS}
SELECT company_id, company_name, country_code, max(logo_path) AS logo_path
FROM movie_companies GROUP BY company_id, company_name, country_code"""
LEGACY_BRIDGE_COMPANIES_SQL = f"WITH {_LEGACY_DETAILS} SELECT movie_id, company_id FROM movie_companies"
LEGACY_BRIDGE_GENRES_SQL = f"""WITH {_LEGACY_DETAILS}
SELECT movie_id, CAST(g.id AS INTEGER) AS genre_id FROM (SELECT movie_id, unnest(genres) AS g FROM details)"""
LEGACY_FACT_MOVIES_SQL = f"""WITH {_LEGACY_DETAILS}
SELECT movie_id, budget, revenue, popularity, runtime, vote_average, vote_count FROM details"""
LEGACY_DIM_MOVIES_SQL = f"""WITH {_LEGACY_DETAILS}
SELECT movie_id, imdb_id, title, original_title, original_language, overview, tagline, release_date, status,
    adult, video, backdrop_path, poster_path, homepage, belongs_to_collection, genres, production_countries,
    spoken_languages, origin_country FROM details"""
LEGACY_COMPANIES_SQL = """
SELECT DISTINCT CAST(c.id AS BIGINT) AS company_id, c.logo_path, c.name AS company_name,
    substr(NULLIF(upper(c.origin_country), ''), 1, 2) AS country_code
FROM (SELECT unnest(from_json(NULLIF(production_companies, ''),
        '[{"id": "BIGINT", "name": "VARCHAR", "origin_country": "VARCHAR", "logo_path": "VARCHAR"}]')) AS c
      FROM legacy_movie_details)
WHERE c.id IS NOT NULL"""

LEGACY_CREDITS_TYPED_SQL = f"""
SELECT NULLIF(credit_id, '') AS credit_id, CAST(NULLIF(movie_id, '') AS BIGINT) AS movie_id,
    CAST(NULLIF(id, '') AS BIGINT) AS person_id, NULLIF(name, '') AS name,
    NULLIF(original_name, '') AS original_name, {_LEGACY_GENDER} AS gender,
    NULLIF(known_for_department, '') AS known_for_department, NULLIF("character", '') AS "character",
    CAST(NULLIF(cast_id, '') AS INTEGER) AS cast_id, CAST(NULLIF("order", '') AS INTEGER) AS cast_order,
    CAST(NULLIF(popularity, '') AS DECIMAL(12, 6)) AS popularity, CAST(NULLIF(adult, '') AS BOOLEAN) AS adult,
    NULLIF(profile_path, '') AS profile_path
FROM legacy_credits"""
LEGACY_BRIDGE_CAST_SQL = f"""
SELECT person_id, "character", cast_order, movie_id FROM ({LEGACY_CREDITS_TYPED_SQL})"""
LEGACY_PEOPLE_TYPED_SQL = f"""
SELECT CAST(NULLIF(id, '') AS BIGINT) AS person_id, NULLIF(imdb_id, '') AS imdb_id, NULLIF(name, '') AS name,
    NULLIF(also_known_as, '') AS also_known_as, {_LEGACY_GENDER} AS gender,
    NULLIF(known_for_department, '') AS known_for_department, NULLIF(place_of_birth, '') AS place_of_birth,
    NULLIF(biography, '') AS biography,
    CAST(strptime(NULLIF(birthday, ''), '%Y-%m-%d') AS DATE) AS birthday,
    CAST(strptime(NULLIF(deathday, ''), '%Y-%m-%d') AS DATE) AS deathday,
    CAST(NULLIF(popularity, '') AS DECIMAL(12, 6)) AS popularity, CAST(NULLIF(adult, '') AS BOOLEAN) AS adult,
    NULLIF(profile_path, '') AS profile_path, NULLIF(homepage, '') AS homepage
FROM legacy_people"""
LEGACY_CODE_LISTS_SQL = """
SELECT 'genres' AS list_name, NULLIF(CAST(id AS VARCHAR), '') AS code, NULLIF(name, '') AS english_name,
    NULL::VARCHAR AS native_name FROM genre_codes
UNION ALL
SELECT 'countries', substr(upper(NULLIF(iso_3166_1, '')), 1, 2), NULLIF(english_name, ''),
    NULLIF(native_name, '') FROM country_codes
UNION ALL
SELECT 'languages', substr(lower(NULLIF(iso_639_1, '')), 1, 2), NULLIF(english_name, ''),
    NULLIF(name, '') FROM language_codes"""

_PEOPLE_OF_MOVIES = "(SELECT DISTINCT movie_id, person_id FROM int_credits WHERE person_id IS NOT NULL)"
REPEAT_COLLABORATORS_SQL = _over_models(f"""
SELECT person_a, person_b, a.name AS name_a, b.name AS name_b, movies
FROM (SELECT x.person_id AS person_a, y.person_id AS person_b, count(*) AS movies
      FROM {_PEOPLE_OF_MOVIES} x JOIN {_PEOPLE_OF_MOVIES} y ON x.movie_id = y.movie_id AND x.person_id < y.person_id
      GROUP BY ALL HAVING count(*) >= 2)
LEFT JOIN dim_people a ON a.person_id = person_a LEFT JOIN dim_people b ON b.person_id = person_b""")

DIRECTOR_BOX_OFFICE_SQL = _over_models("""
SELECT person_id, (SELECT name FROM dim_people p WHERE p.person_id = d.person_id) AS name, count(*) AS movies,
    CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue
FROM (SELECT DISTINCT person_id, movie_id FROM int_credits WHERE job = 'Director' AND person_id IS NOT NULL) d
LEFT JOIN stg_movies USING (movie_id) GROUP BY person_id""")

POPULARITY_HISTORY_SQL = """
WITH records AS (
    SELECT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS day, movie_id, payload_json AS p
    FROM movie_details_raw WHERE payload_json IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id, day ORDER BY ingested_at DESC) = 1
), people AS (
    SELECT day, unnest(p.credits."cast").id AS id, unnest(p.credits."cast").popularity AS popularity FROM records
    UNION ALL
    SELECT day, unnest(p.credits.crew).id, unnest(p.credits.crew).popularity FROM records
)
SELECT day, 'movie' AS entity, movie_id AS entity_id, p.popularity, p.vote_average, CAST(p.vote_count AS BIGINT) AS vote_count FROM records
UNION ALL
SELECT day, 'person', id, avg(popularity), NULL, NULL FROM people WHERE id IS NOT NULL GROUP BY day, id"""

CODE_LIST_CHANGES_SQL = f"""
WITH new AS ({REFRESH_CODE_LISTS_SQL}), old AS (
    SELECT 'genres' AS list_name, CAST(id AS VARCHAR) AS code, name AS english_name, NULL::VARCHAR AS native_name FROM genre_codes
    UNION ALL SELECT 'countries', iso_3166_1, english_name, native_name FROM country_codes
    UNION ALL SELECT 'languages', iso_639_1, english_name, name FROM language_codes
)
SELECT list_name, code, CASE WHEN old.english_name IS NULL THEN 'added' WHEN new.english_name IS NULL THEN 'removed' ELSE 'renamed' END AS change,
    old.english_name, new.english_name, old.native_name, new.native_name
FROM old FULL JOIN new USING (list_name, code)
WHERE (old.english_name, old.native_name) IS DISTINCT FROM (new.english_name, new.native_name)
    AND list_name IN (SELECT list_name FROM code_list_responses)"""

BOX_OFFICE_CUBE_SQL = _over_models("""
SELECT y.release_year, g.genre_id, c.country_code, count(*) AS movies,
    CAST(coalesce(sum(m.revenue), 0) AS BIGINT) AS revenue, CAST(coalesce(sum(m.budget), 0) AS BIGINT) AS budget,
    sum(m.revenue) FILTER (WHERE m.revenue > 0 AND m.budget > 0) / sum(m.budget) FILTER (WHERE m.revenue > 0 AND m.budget > 0) AS roi
FROM stg_movies m
JOIN (SELECT movie_id, CAST(year(release_date) AS INT) AS release_year FROM stg_movies WHERE release_date IS NOT NULL
      UNION ALL SELECT movie_id, NULL FROM stg_movies WHERE release_date IS NOT NULL) y USING (movie_id)
JOIN (SELECT DISTINCT movie_id, genre_id FROM int_movie_genres WHERE genre_id IS NOT NULL
      UNION ALL SELECT movie_id, NULL FROM stg_movies) g USING (movie_id)
JOIN (SELECT DISTINCT movie_id, origin_country_code AS country_code FROM int_movie_countries WHERE origin_country_code IS NOT NULL
      UNION ALL SELECT movie_id, NULL FROM stg_movies) c USING (movie_id)
GROUP BY 1, 2, 3""")

NEXT_FETCHES_SQL = f"""WITH {_DISCOVERED},
fetches AS (
    SELECT movie_id, max(ingested_at) AS newest, max(ingested_at) FILTER (WHERE payload_json IS NOT NULL) AS last_success_at
    FROM movie_details_raw WHERE ingested_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00' GROUP BY movie_id
),
judged AS (
    SELECT d.movie_id, f.last_success_at, CASE
        WHEN f.newest IS NULL THEN 'new'
        WHEN f.last_success_at IS DISTINCT FROM f.newest THEN 'failed'
        WHEN f.newest < TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 4320 HOUR THEN 'stale' END AS reason
    FROM (SELECT DISTINCT id AS movie_id FROM discovered WHERE id IS NOT NULL) d LEFT JOIN fetches f USING (movie_id)
)
SELECT movie_id, reason, last_success_at FROM judged WHERE reason IS NOT NULL"""

TITLE_SEARCHES_SQL = _over_models("""
SELECT s.search, m.movie_id, m.title, m.original_title
FROM stg_movies m JOIN (SELECT unnest(['dor', 'KA LO', 'ka', 'ΔΟΡ', 'ロミ', 'a.b']) AS search) s
    ON contains(lower(m.title), lower(s.search)) OR contains(lower(m.original_title), lower(s.search))""")
