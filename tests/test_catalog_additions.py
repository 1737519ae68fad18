"""Published models, popularity history, code-list changes, repeat collaborators and the older checks on hand-written rows."""

import datetime

from pyspark.sql import functions as F

from marquee import jobs, schemas
from marquee.plans import analyses, catalog, history, legacy, legacy_quality, quality
from marquee.plans.marts import MART_NAMES, STAGING_MODEL_NAMES
from marquee.sources import seeds


def test_models_are_published_under_their_names(spark, sf0001):
    assert jobs.query_published_models(spark, sf0001).count() > 0
    kinds = {f"{s}.{t.name}": t.tableType for s in ("stg", "int", "marts", "seed_data") for t in spark.catalog.listTables(s) if not t.isTemporary}
    assert {n for n, kind in kinds.items() if kind == "VIEW"} == {f"{catalog.schema_of(n)}.{n}" for n in STAGING_MODEL_NAMES}
    assert {n for n, kind in kinds.items() if kind != "VIEW"} == {f"marts.{n}" for n in MART_NAMES} | {
        f"seed_data.{n}" for n in ("genre_codes", "country_codes", "language_codes")}
    other = "SELECT g.name, count(*) AS movies FROM marts.bridge_movies_genres JOIN marts.dim_genres g USING (genre_id) GROUP BY g.name"
    want = jobs.bridge_movies_genres(spark, sf0001).join(jobs.dim_genres(spark, sf0001), "genre_id").groupBy("name").count()
    assert sorted(jobs.query_published_models(spark, sf0001, other).collect()) == sorted(want.collect())


def test_a_movie_has_one_record_a_day_and_failed_fetches_none(spark):
    day = lambda d, h: datetime.datetime(2025, 3, d, h, tzinfo=datetime.timezone.utc)
    cast = lambda *people: {"cast": [{"id": i, "popularity": p} for i, p in people], "crew": None}
    payload = lambda popularity, credits: {"popularity": popularity, "vote_average": 5.0, "vote_count": 9, "credits": credits}
    first, second = payload(1.0, cast((7, 2.0))), payload(3.0, cast((7, 2.0), (7, 3.0), (None, 9.0), (8, None)))
    rows = [(1, first, day(1, 0)), (1, second, day(1, 23)), (1, second, day(1, 23)), (1, None, day(1, 23)), (1, None, day(2, 5)),
            (1, first, day(3, 1)), (2, payload(4.0, None), day(1, 2))]
    raw = spark.createDataFrame(rows, schemas.raw_details(["popularity", "vote_average", "vote_count", "credits"]))
    found = {(r.day.day, r.entity, r.entity_id): (r.popularity, r.vote_count) for r in history.popularity_history(raw).collect()}
    assert found == {(1, "movie", 1): (3.0, 9), (1, "person", 7): (2.5, None), (1, "person", 8): (None, None),
                     (3, "movie", 1): (1.0, 9), (3, "person", 7): (2.0, None), (1, "movie", 2): (4.0, 9)}


def test_every_change_of_a_description_starts_a_version(spark):
    day = lambda d: datetime.datetime(2025, 3, d, tzinfo=datetime.timezone.utc)
    payload = lambda title, tagline=None, date="2001-02-03": {"title": title, "tagline": tagline, "release_date": date, "original_language": "EN"}
    rows = [(1, payload("A"), day(1)), (1, payload("A"), day(1)), (1, payload("A"), day(2)), (1, None, day(3)), (1, payload("A", ""), day(4)),
            (1, payload("A"), day(5)), (1, payload(None, "A"), day(6)), (2, None, day(1)), (3, payload("C", date=None), day(9))]
    full = [(i, p and {f: p.get(f) for f in history.DESCRIPTION}, t) for i, p, t in rows]
    raw = spark.createDataFrame(full, schemas.raw_details(history.DESCRIPTION))
    found = history.description_history(raw).orderBy("movie_id", "valid_from").selectExpr(
        "movie_id", "title", "tagline", "day(valid_from)", "day(valid_to)", "original_language")
    assert [tuple(r) for r in found.collect()] == [
        (1, "A", None, 1, 4, "en"), (1, "A", "", 4, 5, "en"), (1, "A", None, 5, 6, "en"), (1, None, "A", 6, None, "en"), (3, "C", None, 9, None, "en")]


def test_code_list_changes(spark):
    schema = "list_name string, code string, english_name string, native_name string"
    old = [("genres", "1", "Drama", None), ("genres", "2", "War", None), ("countries", "NA", "Namibia", None), ("countries", "XA", "Same", ""),
           ("languages", "en", "English", "English")]
    new = [("genres", "1", "Drama", None), ("genres", "3", "Music", None), ("countries", "NA", "Namibia", ""), ("countries", "XA", "Same", ""),
           ("countries", "na", "Namibia", None)]
    fetched = spark.createDataFrame([("genres",), ("countries",)], "list_name string")
    found = seeds.code_list_changes(spark.createDataFrame(new, schema), spark.createDataFrame(old, schema), fetched)
    assert {tuple(r) for r in found.collect()} == {
        ("genres", "2", "removed", "War", None, None, None), ("genres", "3", "added", None, "Music", None, None),
        ("countries", "NA", "renamed", "Namibia", "Namibia", None, ""), ("countries", "na", "added", None, "Namibia", None, None)}


def test_a_huge_cast_is_paired_by_several_tasks(spark):
    size = 3 * analyses.BLOCK_PEOPLE
    credits = spark.range(size).select((F.col("id") % 3).alias("unused"), F.col("id").alias("person_id"), F.explode(F.array(F.lit(1), F.lit(2), F.lit(2))).alias("movie_id"))
    alone = spark.createDataFrame([(0, 9000, 1), (0, None, 1), (0, None, 2), (0, 5, 3), (0, 9000, 3)], "unused long, person_id long, movie_id int")
    people = credits.select("person_id", F.lit("n").alias("name")).distinct()
    found = analyses.repeat_collaborators(credits.unionByName(alone), people)
    assert found.count() == size * (size - 1) // 2 + 1  # all pairs of the cast, and 5 with 9000
    assert found.where("person_b = 9000").collect() == [(5, 9000, "n", None, 2)]
    assert analyses.repeat_collaborators(credits.unionByName(alone), people, min_movies=3).count() == 0


def test_each_kind_of_older_check_fails_on_dirty_rows(spark):
    """Rows made up for this test: every check of the suite has something to find, most on the same few rows."""
    def table(name, rows):
        return spark.createDataFrame([[row.get(c.split()[0], "") for c in schema_names(name)] for row in rows], ", ".join(f"`{c}` string" for c in schema_names(name)))

    def schema_names(name):
        return [f.name for f in spark.createDataFrame([], schemas.TABLE_SCHEMAS[name]).schema.fields]

    company = '[{"id": 5, "name": "S", "origin_country": "QQ", "logo_path": null}, {"id": 5, "name": "T", "origin_country": "US", "logo_path": null}]'
    movie = {"id": "1", "revenue": "-1", "budget": "-1", "runtime": "-1", "popularity": "-1", "vote_average": "11", "vote_count": "-1",
             "genres": '[{"id": 77, "name": "X"}, {"id": 77, "name": "X"}]', "production_companies": company}
    models = legacy.build_legacy_star(
        table("legacy_movie_details", [movie, movie, {}]),
        table("legacy_credits", [{"credit_id": "c", "movie_id": "9", "id": str(i // 2), "order": "-1", "popularity": "-1"} for i in range(24)] + [{}]),
        table("legacy_people", [{"id": "900", "popularity": "-2"}] * 2 + [{}]),
        spark.createDataFrame([(1, "G")], "id int, name string"), spark.createDataFrame([("US", "U", "")], "iso_3166_1 string, english_name string, native_name string"),
        spark.createDataFrame([("en", "E", ""), ("en", "E", "")], "iso_639_1 string, english_name string, name string"))
    found = {(r.table_name, r.column_name, r.check_name): (r.failures, r.status) for r in legacy_quality.report(spark, models).collect()}
    assert len(found) == 60
    assert found["bridge_cast", "person_id", "relationships"] == (24, "warn")
    assert found["bridge_cast", "movie_id", "relationships"] == (24, "error")
    assert found["bridge_genres", "genre_id", "relationships"] == (4, "error")
    assert found["dim_companies", "country_code", "relationships"] == (1, "error")
    assert found["fact_movies", "vote_average", "between"] == (2, "error")
    assert found["movie_details_typed", "movie_id", "unique"] == (1, "error") == found["movie_details_typed", "movie_id", "not_null"]
    assert found["movie_companies", "movie_id,company_id", "unique_combination"] == (1, "error")
    assert found["languages", "code", "unique"] == (1, "error") and found["countries", "code", "unique"] == (0, "pass")
    assert found["people_typed", "gender", "accepted_values"] == (0, "pass")
    odd = models | {"legacy_people_typed": models["legacy_people_typed"].withColumn("gender", F.lit("other"))}
    changed = {(r.table_name, r.check_name): r.failures for r in legacy_quality.report(spark, odd).where("column_name = 'gender'").collect()}
    assert changed == {("people_typed", "accepted_values"): 1, ("credits_typed", "accepted_values"): 0}


def test_report_by_table_adds_up(spark):
    report = spark.createDataFrame([("a", "pass"), ("a", "warn"), ("a", "pass"), ("b", "error")], "table_name string, status string")
    assert {tuple(r) for r in quality.report_by_table(report).collect()} == {("a", 3, 2, 1, 0), ("b", 1, 0, 0, 1)}
