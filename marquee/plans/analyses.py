"""Questions answered over the star schema.

Shared rules: a movie counts in full toward each of its genres, studios,
countries and actors; a zero budget or revenue means "unreported" where a
ratio or average would be distorted by it; every ranking breaks ties on the
id. ``movies`` is any movie-level frame with the needed columns: the
``dim_movies``/``fct_movies`` join of a built star, or a typed staging table.

Joins to the small code lists are left to the planner, whose broadcast
threshold is the size check (and adaptive execution re-checks it at run
time); rankings cut to k rows before any name lookup, so the lookups touch
k keys only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from marquee.operators.quantiles import exact_quantiles, quantile_columns
from marquee.plans.marts import people, person_survivor_key


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first k rows by ``order`` with a 1-based ``rank`` as the first column.

    ``orderBy().limit()`` runs as a per-partition top-k merged in one small
    step; the k winning rows (a bound set by the caller) are then numbered in
    order and returned as a small frame, so no window ever spans the data.
    """
    top = df.orderBy(*order).limit(k)
    rows = top.collect()
    schema = StructType([StructField("rank", IntegerType(), False), *top.schema.fields])
    return df.sparkSession.createDataFrame([(i + 1, *row) for i, row in enumerate(rows)], schema)


def genre_roi(movies: DataFrame, bridge_genres: DataFrame, genres: DataFrame, since: int = 2000) -> DataFrame:
    """Summed revenue over summed budget per genre, for movies since ``since`` reporting both."""
    picked = movies.where(
        (F.col("release_date") >= F.make_date(F.lit(since), F.lit(1), F.lit(1)))
        & (F.col("revenue") > 0) & (F.col("budget") > 0)
    ).select("movie_id", "revenue", "budget")
    pairs = bridge_genres.join(genres.select("genre_id", "name"), "genre_id").select(
        "movie_id", "genre_id", "name"
    ).distinct()
    return (
        pairs.join(picked, "movie_id")
        .groupBy("genre_id", "name")
        .agg(
            F.count(F.lit(1)).alias("movies"),
            F.sum("revenue").alias("revenue"),
            F.sum(F.col("budget").cast("bigint")).alias("budget"),
        )
        .withColumn("roi", F.try_divide(F.col("revenue").cast("double"), F.col("budget").cast("double")))
        .select(F.col("genre_id").cast("int").alias("genre_id"), "name", "movies", "revenue", "budget", "roi")
    )


def actor_revenue(credits: DataFrame) -> DataFrame:
    """Per actor: name (the person's surviving credit), distinct movies cast in and their revenue.

    ``credits`` carry the ``revenue`` of their movie. One pass over the credits: first per (person, movie), which the credits'
    movie partitioning already serves, so several roles in a movie count
    once; then per person, carrying the survivor key so the name comes from
    all of the person's credits, cast and crew.
    """
    per_pair = (
        credits.groupBy("person_id", "movie_id")
        .agg(
            F.max(F.col("credit_type") == "Cast").alias("cast"),
            F.max("revenue").alias("revenue"),
            F.min(person_survivor_key()).alias("s"),
        )
    )
    return (
        per_pair.groupBy("person_id")
        .agg(
            F.count_if("cast").alias("movies"),
            F.sum(F.when(F.col("cast"), F.col("revenue"))).alias("revenue"),
            F.min("s").alias("s"),
        )
        .where(F.col("person_id").isNotNull() & (F.col("movies") > 0))
        .select("person_id", F.col("s.attrs.name").alias("name"), "movies", "revenue")
    )


def top_grossing_actors(credits: DataFrame, k: int = 10) -> DataFrame:
    """The k actors whose movies grossed most, each movie once per actor."""
    order = [F.col("revenue").desc_nulls_last(), F.col("person_id").asc()]
    return _ranked(actor_revenue(credits), order, k).select(
        "rank", "person_id", "name", "movies", "revenue"
    )


def top_grossing_studios(movie_companies: DataFrame, companies: DataFrame, k: int = 10) -> DataFrame:
    """The k production companies whose movies grossed most.

    ``movie_companies`` holds one row per movie and company with the movie's ``revenue``.
    """
    per_company = (
        movie_companies.where(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(F.count(F.lit(1)).alias("movies"), F.sum("revenue").alias("revenue"))
    )
    order = [F.col("revenue").desc_nulls_last(), F.col("company_id").asc()]
    top = _ranked(per_company, order, k)
    names = companies.join(top.select("company_id"), "company_id", "left_semi")
    return top.join(names.select("company_id", "company_name"), "company_id", "left").select(
        "rank", "company_id", "company_name", "movies", "revenue"
    )


def most_popular_actors(credits: DataFrame, k: int = 10) -> DataFrame:
    """The k people with a cast credit ranked by their mean credit popularity.

    The person dimension and the has-a-cast-credit test are one aggregation.
    """
    candidates = people(credits, acts=F.max(F.col("credit_type") == "Cast")).where("acts AND person_id IS NOT NULL")
    order = [F.col("popularity").desc_nulls_last(), F.col("person_id").asc()]
    return _ranked(candidates, order, k).select("rank", "person_id", "name", "popularity")


def most_popular_movies(movies: DataFrame, k: int = 10) -> DataFrame:
    """The k most popular movies with their titles."""
    order = [F.col("popularity").desc_nulls_last(), F.col("movie_id").asc()]
    return _ranked(movies.select("movie_id", "title", "popularity"), order, k).select(
        "rank", "movie_id", "title", "popularity"
    )


def actor_career_earnings(credits: DataFrame) -> DataFrame:
    """Per actor and release year: movies, that year's revenue and the running total.

    ``credits`` carry the ``release_date`` and ``revenue`` of their movie.
    """
    per_movie = (
        credits.where((F.col("credit_type") == "Cast") & F.col("person_id").isNotNull() & F.col("release_date").isNotNull())
        .groupBy("person_id", "movie_id")
        .agg(F.max(F.year("release_date")).cast("int").alias("release_year"), F.max("revenue").alias("revenue"))
    )
    per_year = per_movie.groupBy("person_id", "release_year").agg(
        F.count(F.lit(1)).alias("movies"), F.sum("revenue").alias("year_revenue"))
    career = Window.partitionBy("person_id").orderBy("release_year").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_year.withColumn("cumulative_revenue", F.sum("year_revenue").over(career)).select(
        "person_id", "release_year", "movies", "year_revenue", "cumulative_revenue"
    )


def budget_trend(movies: DataFrame) -> DataFrame:
    """Count, total, mean and exact median of reported (positive) budgets per release year."""
    reported = movies.where(F.col("release_date").isNotNull() & (F.col("budget") > 0)).select(
        F.year("release_date").cast("int").alias("release_year"), "budget"
    )
    stats = reported.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("movies"),
        F.sum(F.col("budget").cast("bigint")).alias("total_budget"),
        F.avg("budget").alias("mean_budget"),
    )
    median = quantile_columns(exact_quantiles(reported, ["release_year"], "budget", [0.5]),
                              ["release_year"], {0.5: "median_budget"})
    return stats.join(median, "release_year").select(
        "release_year", "movies", "total_budget", "mean_budget", "median_budget"
    )


def genre_performance(movies: DataFrame, bridge_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Movie count, total revenue and mean rating per genre."""
    pairs = bridge_genres.join(genres.select("genre_id", "name"), "genre_id").select(
        "movie_id", "genre_id", "name"
    ).distinct()
    return (
        pairs.join(movies.select("movie_id", "revenue", "vote_average"), "movie_id", "left")
        .groupBy("genre_id", "name")
        .agg(
            F.count(F.lit(1)).alias("movies"),
            F.sum("revenue").alias("revenue"),
            F.avg("vote_average").alias("mean_rating"),
        )
        .select(F.col("genre_id").cast("int").alias("genre_id"), "name", "movies", "revenue", "mean_rating")
    )


def films_by_country(bridge_countries: DataFrame, countries: DataFrame) -> DataFrame:
    """Movies per origin country code; the name when the code is in the country list."""
    per_code = (
        bridge_countries.where(F.col("origin_country_code").isNotNull())
        .groupBy(F.col("origin_country_code").alias("country_code"))
        .agg(F.count_distinct("movie_id").alias("movies"))
    )
    return per_code.join(countries.select("country_code", "english_name"), "country_code", "left").select(
        "country_code", "english_name", "movies"
    )


def drop_minor_cast(cast: DataFrame, min_popularity: float = 0.5) -> DataFrame:
    """Cast credits at or above a popularity threshold; null popularity is dropped."""
    return cast.where(F.col("popularity") >= min_popularity).select(
        "credit_id", "movie_id", "person_id", "name", "character", "cast_order", "popularity"
    )


def collection_performance(movies: DataFrame) -> DataFrame:
    """Box office per film collection (franchise): movies, revenue, mean rating and release span.

    A collection's name is the one carried by its most recently ingested
    movie record (ties: the greater movie id); revenue sums reported values.
    """
    member = movies.where(F.col("belongs_to_collection.id").isNotNull()).select(
        F.col("belongs_to_collection.id").alias("collection_id"),
        F.col("belongs_to_collection.name").alias("name"),
        "movie_id", "ingested_at", "revenue", "vote_average", "release_date",
    )
    return member.groupBy("collection_id").agg(
        F.max_by("name", F.struct("ingested_at", "movie_id")).alias("name"),
        F.count(F.lit(1)).alias("movies"),
        F.sum("revenue").alias("revenue"),
        F.avg("vote_average").alias("mean_rating"),
        F.min("release_date").alias("first_release"),
        F.max("release_date").alias("last_release"),
    )


def films_by_language(movies: DataFrame, languages: DataFrame) -> DataFrame:
    """Movies and summed revenue per original language, with the language's name when known."""
    per_language = (
        movies.where(F.col("original_language").isNotNull())
        .groupBy(F.col("original_language").alias("language_code"))
        .agg(F.count(F.lit(1)).alias("movies"), F.sum("revenue").alias("revenue"))
    )
    return per_language.join(languages.select("language_code", "english_name"), "language_code", "left").select(
        "language_code", "english_name", "movies", "revenue"
    )


def person_career_span(credits: DataFrame) -> DataFrame:
    """Per person: first and last release year and movie counts over cast and crew credits.

    ``credits`` carry the ``release_date`` of their movie; movies without one are left out. Several credits in one movie
    count once. Aggregated first per (person, movie), then per person, so a
    prolific person is combined map-side.
    """
    per_pair = (
        credits.where(F.col("person_id").isNotNull() & F.col("release_date").isNotNull())
        .groupBy("person_id", "movie_id")
        .agg(
            F.max(F.year("release_date")).cast("int").alias("release_year"),
            F.max(F.col("credit_type") == "Cast").alias("cast"),
            F.max(F.col("credit_type") == "Crew").alias("crew"),
        )
    )
    return per_pair.groupBy("person_id").agg(
        F.min("release_year").alias("first_year"),
        F.max("release_year").alias("last_year"),
        F.count(F.lit(1)).alias("movies"),
        F.count_if("cast").alias("cast_movies"),
        F.count_if("crew").alias("crew_movies"),
    )


#: People of one movie that a task pairs with the rest of its people at a time.
BLOCK_PEOPLE = 256


def repeat_collaborators(credits: DataFrame, people: DataFrame, min_movies: int = 2) -> DataFrame:
    """Every pair of people credited in at least ``min_movies`` of the same movies, whatever their roles.

    Only people with that many movies can be in a pair, so the others go first. A movie's people are
    dealt into blocks, and each block is paired with all people of the movie under a key
    of its own; a movie with a huge cast is thus spread over many tasks. Pairs are counted
    map-side before they are shuffled.
    """
    cast = credits.where(F.col("person_id").isNotNull()).select("movie_id", "person_id").distinct()
    busy = cast.groupBy("person_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_movies).select("person_id")
    chosen = cast.join(busy, "person_id", "left_semi")
    blocks = chosen.groupBy("movie_id").agg(F.ceil(F.count(F.lit(1)) / BLOCK_PEOPLE).cast("int").alias("blocks"))
    sized = chosen.join(blocks, "movie_id")
    first = sized.select("movie_id", F.pmod(F.xxhash64("person_id"), "blocks").cast("int").alias("block"), F.col("person_id").alias("person_a"))
    others = sized.select("movie_id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("person_id").alias("person_b"))
    pairs = (first.join(others, ["movie_id", "block"]).where("person_a < person_b")
             .groupBy("person_a", "person_b").agg(F.count(F.lit(1)).alias("movies")).where(F.col("movies") >= min_movies))
    name = lambda side: people.select(F.col("person_id").alias(f"person_{side}"), F.col("name").alias(f"name_{side}"))
    return pairs.join(name("a"), "person_a", "left").join(name("b"), "person_b", "left").select(
        "person_a", "person_b", "name_a", "name_b", "movies")


def box_office_cube(movies: DataFrame) -> DataFrame:
    """Movies, revenue, budget and return for every release year, genre and origin country, with all totals.

    Null stands for 'all'. Each movie lists the combinations it fits, every one once however often
    a genre or country is linked, so one aggregate over its own rows gives all totals without a join.
    """
    options = lambda values: F.array_append(F.array_distinct(F.array_compact(F.coalesce(values, F.array()))), F.lit(None))
    year = F.year("release_date")
    rows = (movies.where("release_date IS NOT NULL")
            .select("revenue", "budget", F.array(year, F.lit(None)).alias("years"), options(F.col("genres.id")).alias("genre_ids"),
                    options(F.col("origin_country")).alias("codes"))
            .withColumn("release_year", F.explode("years")).withColumn("genre_id", F.explode("genre_ids"))
            .withColumn("country_code", F.explode("codes")))
    both = (F.col("revenue") > 0) & (F.col("budget") > 0)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
    return rows.groupBy("release_year", "genre_id", "country_code").agg(
        F.count("*").alias("movies"), total("revenue"), total("budget"),
        (F.sum(F.when(both, F.col("revenue"))) / F.sum(F.when(both, F.col("budget")))).alias("roi"))
