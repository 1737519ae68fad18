"""Salvaged exports, people per span of years and the title index, on hand-written rows and against plain answers."""

from pyspark.sql import functions as F

from marquee import jobs, schemas
from marquee.plans import salvage, title_index


def export(spark, schema, *rows):
    """Text rows of an export; columns that a row leaves out are ''."""
    names = spark.createDataFrame([], schema).columns
    return spark.createDataFrame([tuple(row.get(n, "") for n in names) for row in rows], schema)


def test_damaged_rows_are_set_aside_unchanged(spark, tmp_path):
    # Values made up for this test, most of them damaged on purpose.
    good = {"id": "1", "release_date": "2020-02-29", "adult": "false", "budget": "5", "genres": '[{"id": 1, "other": 2}]', "origin_country": '["US"]'}
    bad = [{"id": "x"}, {"budget": "3000000000"}, {"release_date": "2021-02-29"}, {"adult": "yes", "genres": '[{"id": 1}'},
           {"genres": '{"id": 1}'}, {"genres": '[{"id": "a"}]'}, {"genres": "[] ]"}]
    details = export(spark, schemas.LEGACY_MOVIE_DETAILS, good, good, {}, *[good | b for b in bad])
    people = export(spark, schemas.LEGACY_PEOPLE, {"id": "?"}, {"birthday": "1990"})
    credits = export(spark, schemas.LEGACY_CREDITS, {"id": "7", "gender": "what"})
    counts = {(r.table_name, r.column_name): (r.converted, r.missing, r.damaged) for r in salvage.salvage(
        {"legacy_movie_details": details, "legacy_credits": credits, "legacy_people": people}, str(tmp_path)).collect()}
    assert len(counts) == 27
    assert counts["legacy_movie_details", "genres"] == (5, 1, 4) and counts["legacy_movie_details", "id"] == (8, 1, 1)
    assert all(sum(n) == {"legacy_movie_details": 10, "legacy_credits": 1, "legacy_people": 2}[t] for (t, _), n in counts.items())
    read = lambda part, name: spark.read.parquet(f"{tmp_path}/{part}/{name}")
    assert read("loaded", "legacy_movie_details").count() == 3 and read("loaded", "legacy_people").count() == 0
    aside = read("set_aside", "legacy_movie_details")
    assert sorted(r.damaged_columns for r in aside.collect()) == sorted(sorted(b, key=list(salvage.TYPES["legacy_movie_details"]).index) for b in bad)
    assert aside.drop("damaged_columns").exceptAll(details).count() == 0


def test_sound_exports_load_like_the_typed_models(spark, sf0001):
    counts = jobs.salvage_legacy_export(spark, sf0001)
    assert counts.count() == 27 and counts.where("damaged > 0").count() == 0
    loaded = spark.read.parquet(f"{jobs.output_folder(spark, sf0001, 'salvaged_export')}/loaded/legacy_movie_details")
    assert loaded.exceptAll(jobs.legacy_movie_details_typed(spark, sf0001)).count() == 0


def test_people_of_every_span_are_close_to_the_exact_number(spark, sf001):
    found = {(r.from_year, r.to_year): r.people for r in jobs.people_by_year_span(spark, sf001).collect()}
    people = jobs.int_credits(spark, sf001).join(jobs.stg_movies(spark, sf001).select("movie_id", F.year("release_date").alias("year")), "movie_id")
    by_year = {r.year: set(r.ids) for r in people.where("year IS NOT NULL AND person_id IS NOT NULL").groupBy("year").agg(
        F.collect_set("person_id").alias("ids")).collect()}
    assert set(found) == {(a, b) for a in by_year for b in by_year if a <= b}
    for (a, b), estimate in found.items():
        exact = len(set().union(*[ids for year, ids in by_year.items() if a <= year <= b]))
        assert abs(estimate - exact) <= 0.05 * exact


def test_title_index_answers_any_plain_text(spark, tmp_path):
    rows = [(1, "Kador a.b", None), (2, "KADOR axb", "Kador"), (3, None, "ΛΟΓΟΣ"), (4, "İstanbul", "x"), (5, r"a\Eb (c", ""), (6, None, None)]
    title_index.write_index(spark.createDataFrame(rows, "movie_id long, title string, original_title string"), str(tmp_path))
    asked = ["kador", "KADOR", "a.b", "b", "λογος", "ς", "is", r"\Eb (", "", None, "zzz", "b"]
    found = {(r.search, r.movie_id) for r in title_index.search(spark, str(tmp_path), asked).collect()}
    assert found == {("kador", 1), ("kador", 2), ("KADOR", 1), ("KADOR", 2), ("a.b", 1), ("b", 1), ("b", 2), ("b", 4), ("b", 5),
                     ("λογος", 3), ("ς", 3), ("is", 4), (r"\Eb (", 5)}
    assert title_index.search(spark, str(tmp_path), []).count() == 0
