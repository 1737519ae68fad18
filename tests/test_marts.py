"""Survivor rules, cleaning and decoding of the star's models on small built rows."""

from pyspark.sql import functions as F

from marquee.functions.columns import clean_country_code, decode_gender
from marquee.plans import marts, staging

CREDITS = (
    "person_id BIGINT, name STRING, original_name STRING, gender STRING, "
    "known_for_department STRING, popularity DOUBLE"
)


def people(spark, rows):
    return {r["person_id"]: r for r in marts.dim_people(spark.createDataFrame(rows, CREDITS)).collect()}


def test_survivor_prefers_gender_then_popularity_then_name(spark):
    got = people(spark, [
        (1, "Female high", "F", "Female", "Acting", 9.0),
        (1, "Male low", "M", "Male", "Acting", 1.0),
        (1, "Male high", "M", "Male", "Acting", 5.0),
        (2, "b", "b", "Not specified", "Sound", None),
        (2, "a", "a", "Not specified", "Sound", None),
        (2, None, "z", "Not specified", "Sound", None),
        (3, "x", "x", "Non-binary", "Art", 2.0),
        (3, "y", "y", "Female", "Art", None),
    ])
    assert got[1]["name"] == "Male high"
    assert got[2]["name"] == "a" and got[2]["popularity"] is None
    assert got[3]["name"] == "y" and got[3]["popularity"] == 2.0


def test_mean_popularity_is_exact_and_rounds_half_away_from_zero(spark):
    values = [2.693, 1.894, 1.164, 2.145, 0.8, 2.176, 1.418, 2.049, 1.486, 1.88]  # mean 1.7705
    rows = [(5, "p", "p", "Male", "Acting", v) for v in values]
    df = spark.createDataFrame(rows, CREDITS)
    for parts in (1, 3, 7):
        got = marts.dim_people(df.repartition(parts)).first()
        assert got["popularity"] == 1.771


def test_null_person_forms_its_own_row(spark):
    got = people(spark, [(None, "a", "a", "Male", "Acting", 1.0), (None, "b", "b", "Male", "Acting", 3.0)])
    assert got[None]["name"] == "b" and got[None]["popularity"] == 2.0


def test_dim_companies_takes_whole_entry_with_greatest_logo(spark):
    rows = [
        (1, "Zeta", "US", "/b.png"),
        (1, "Alpha", "FR", "/a.png"),
        (1, "Beta", None, "/b.png"),
        (2, "Only null logos", "GB", None),
        (2, "Another", None, None),
        (None, "No id", "DE", "/z.png"),
    ]
    df = spark.createDataFrame(rows, "company_id BIGINT, company_name STRING, origin_country STRING, logo_path STRING")
    got = {r["company_id"]: tuple(r) for r in marts.dim_companies(df).collect()}
    assert got[1] == (1, "Beta", None, "/b.png")
    assert got[2] == (2, "Another", None, None)
    assert got[None] == (None, "No id", "DE", "/z.png")


def test_clean_country_code_does_not_trim(spark):
    df = spark.createDataFrame([(v,) for v in [None, "", " ", "  ", "usx", "gb", "ABC"]], "c STRING")
    got = [r[0] for r in df.select(clean_country_code("c")).collect()]
    assert got == [None, None, None, "  ", "US", "GB", "AB"]


def test_decode_gender(spark):
    df = spark.createDataFrame([(v,) for v in [0, 1, 2, 3, 4, None]], "g BIGINT")
    got = [r[0] for r in df.select(decode_gender("g")).collect()]
    assert got == ["Not specified", "Female", "Male", "Non-binary", "Not specified", "Not specified"]


def test_credits_equal_cast_plus_crew(spark, sf001):
    from marquee.sources.tables import Tables

    raw = Tables(spark, sf001).movie_details_raw
    cast, crew = staging.stg_cast(raw).count(), staging.stg_crew(raw).count()
    credits = staging.int_credits(raw)
    assert credits.count() == cast + crew
    assert credits.where(F.col("credit_type") == "Cast").count() == cast


def test_company_firsts_follow_array_order(spark):
    movies = spark.createDataFrame(
        [(1, [(7, "First", "us", "/1.png"), (7, "Second", "fr", "/2.png"), (8, "Other", "", None)]),
         (2, None), (3, [])],
        "movie_id BIGINT, production_companies ARRAY<STRUCT<id: BIGINT, name: STRING, "
        "origin_country: STRING, logo_path: STRING>>",
    )
    got = sorted(tuple(r) for r in staging.int_movie_companies(movies).collect())
    assert got == [(1, 7, "First", "US", "/1.png"), (1, 8, "Other", None, None)]
