"""Typing of the all-text exports: blanks, strict conversions, labels and JSON."""

import pytest

from marquee import schemas
from marquee.plans import legacy


def text_frame(spark, columns, rows):
    return spark.createDataFrame(rows, schemas.all_text(columns))


def movie_row(**values):
    row = {c: "" for c in schemas.LEGACY_MOVIE_DETAILS_COLUMNS}
    row.update(values)
    return tuple(row[c] for c in schemas.LEGACY_MOVIE_DETAILS_COLUMNS)


def test_blank_text_becomes_null_and_values_are_typed(spark):
    df = text_frame(spark, schemas.LEGACY_MOVIE_DETAILS_COLUMNS, [
        movie_row(id="7", title="", adult="false", video="true", budget="100", popularity="1.2345678",
                  vote_average="7.25", release_date="2001-02-03", original_language="EN",
                  genres='[{"id": 1, "name": "Drama"}, {"id": 1, "name": "Drama"}]', origin_country="[]"),
    ])
    row = legacy.legacy_movie_details(df).first()
    assert row["movie_id"] == 7 and row["title"] is None and row["adult"] is False and row["video"] is True
    assert str(row["popularity"]) == "1.234568" and str(row["vote_average"]) == "7.25"
    assert str(row["release_date"]) == "2001-02-03" and row["original_language"] == "en"
    assert [g["id"] for g in row["genres"]] == [1, 1] and row["origin_country"] == []
    assert row["production_companies"] is None


@pytest.mark.parametrize("field,value", [("budget", "12abc"), ("budget", "3000000000"), ("adult", "yes"),
                                         ("release_date", "2001-13-45"), ("genres", "[{oops")])
def test_values_that_cannot_convert_fail_the_job(spark, field, value):
    df = text_frame(spark, schemas.LEGACY_MOVIE_DETAILS_COLUMNS, [movie_row(id="1", **{field: value})])
    with pytest.raises(Exception):
        legacy.legacy_movie_details(df).collect()


def test_credit_gender_labels_keep_blank_as_unknown(spark):
    rows = [("c1", "1", str(p), "n", "n", g, "", "", "1", "0", "0.5", "false", "")
            for p, g in enumerate(["1", "2", "3", "0", ""])]
    got = [r["gender"] for r in legacy.legacy_credits(text_frame(spark, schemas.LEGACY_CREDITS_COLUMNS, rows))
           .orderBy("person_id").collect()]
    assert got == ["female", "male", "non_binary", "unknown", "unknown"]


def test_companies_keep_variants_and_clean_codes(spark):
    companies = ('[{"id": 5, "name": "A", "origin_country": "us", "logo_path": "/1.png"},'
                 ' {"id": 5, "name": "A", "origin_country": "", "logo_path": null},'
                 ' {"id": 5, "name": "A2", "origin_country": "usa", "logo_path": "/2.png"},'
                 ' {"id": null, "name": "No id", "origin_country": " ", "logo_path": null}]')
    df = text_frame(spark, schemas.LEGACY_MOVIE_DETAILS_COLUMNS, [
        movie_row(id="1", production_companies=companies), movie_row(id="2", production_companies=companies),
        movie_row(id="3"),
    ])
    variants = sorted(map(tuple, legacy.legacy_companies(df).collect()), key=repr)
    assert variants == sorted([(5, "/1.png", "A", "US"), (5, None, "A", None), (5, "/2.png", "A2", "US")], key=repr)
    movie_companies = legacy.legacy_movie_companies(legacy.legacy_movie_details(df))
    assert movie_companies.count() == 8
    dims = {(r["company_id"], r["company_name"], r["country_code"]): r["logo_path"]
            for r in legacy.legacy_dim_companies(movie_companies).collect()}
    assert dims[(5, "A", "US")] == "/1.png" and dims[(5, "A", None)] is None and dims[(None, "No id", " ")] is None


def test_code_lists_normalise_codes(spark):
    genres = spark.createDataFrame([(28, "Action")], schemas.GENRE_CODES)
    countries = spark.createDataFrame([("na", "Namibia", ""), ("GBR", "UK", "Britain")], schemas.COUNTRY_CODES)
    languages = spark.createDataFrame([("EN", "English", "")], schemas.LANGUAGE_CODES)
    got = sorted(map(tuple, legacy.legacy_code_lists(genres, countries, languages).collect()), key=repr)
    assert got == sorted([("genres", "28", "Action", None), ("countries", "NA", "Namibia", None),
                          ("countries", "GB", "UK", "Britain"), ("languages", "en", "English", None)], key=repr)
