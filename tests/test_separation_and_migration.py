"""Links between people, and the comparison of the older star schema with the current one."""

from collections import defaultdict

from marquee import jobs
from marquee.plans import migration, separation


def brute_force(pairs, start):
    casts, movies = defaultdict(set), defaultdict(set)
    for movie, person in pairs:
        casts[movie].add(person)
        movies[person].add(movie)
    found, last = ({start: 0}, {start}) if start in movies else ({}, set())
    while last:
        last = {q for p in last for m in movies[p] for q in casts[m]} - set(found)
        found |= dict.fromkeys(last, max(found.values()) + 1) if last else {}
    return found


def test_degrees_equal_a_search_by_hand(spark, tmp_path):
    pairs = [(1, 10), (1, 11), (1, 11), (2, 11), (2, 12), (3, 12), (3, 13), (4, 20), (4, 21), (5, 10)]
    rows = pairs + [(None, 13), (6, None), (None, 20), (4, None)]
    credits = spark.createDataFrame(rows, "movie_id long, person_id long")
    names = spark.createDataFrame([(10, "Ann"), (13, None), (None, "nobody")], "person_id long, name string")
    for start in (None, 13, 20, 99):
        found = separation.degrees_of_separation(credits, names, f"{tmp_path}/{start}", start).collect()
        # Persons 10, 11 and 12 have two movies each; the smallest id is the start.
        assert {r.person_id: r.degrees for r in found} == brute_force(pairs, 10 if start is None else start)
        assert len(found) == len({r.person_id for r in found})
        assert all(r.name == "Ann" for r in found if r.person_id == 10)
    assert separation.degrees_of_separation(credits.limit(0), names, f"{tmp_path}/none").count() == 0


def test_degrees_over_landed_tables(spark, sf0001):
    found = {r.person_id: r.degrees for r in jobs.degrees_of_separation(spark, sf0001).collect()}
    pairs = [tuple(r) for r in jobs.int_credits(spark, sf0001).select("movie_id", "person_id").dropna().collect()]
    start = next(p for p, degrees in found.items() if degrees == 0)
    assert found == brute_force(pairs, start)


def test_each_outcome_of_a_comparison(spark):
    older = [(1, "a", 5), (1, "a", 5), (2, "b", 5), (3, "", None), (4, "x", 1), (4, "y", 1), (5, "o", 1), (None, "n", 1), (7, "A", 1)]
    current = [(1, "a", 5), (2, "b", 6), (3, None, None), (4, "x", 1), (6, "c", 1), (None, "m", 1), (7, "a", 1)]
    frames = [spark.createDataFrame(rows, f"k long, name string, n {kind}") for rows, kind in ((older, "int"), (current, "long"))]
    found = {r.k: r.outcome for r in migration.compare_keys(*frames, ["k"], ["name", "n"]).collect()}
    assert found == {1: "same", 2: "changed", 3: "same", 4: "changed", 5: "only_older", 6: "only_current", 7: "changed"}
    without = {r.k: r.outcome for r in migration.compare_keys(*frames, ["k"], []).collect()}
    assert without == {k: "same" for k in (1, 2, 3, 4, 7)} | {5: "only_older", 6: "only_current"}


def test_migration_check_writes_the_keys_that_differ(spark, sf0001):
    counts = {r.entity: r for r in jobs.star_migration_check(spark, sf0001).collect()}
    assert list(counts) == list(migration.COMPARISONS)
    folder = jobs.output_folder(spark, sf0001, "star_migration")
    for entity, row in counts.items():
        written = {r.outcome: r["count"] for r in spark.read.parquet(f"{folder}/{entity}").groupBy("outcome").count().collect()}
        assert written == {o: row[o] for o in migration.OUTCOMES[1:] if row[o]}
    older = jobs.legacy_movie_details_typed(spark, sf0001).select("movie_id").distinct().dropna().count()
    assert counts["movies"].same + counts["movies"].changed + counts["movies"].only_older == older
