"""Analyses on hand-written rows."""

from marquee.plans import analyses


def test_a_credit_without_a_person_is_not_ranked(spark):
    rows = [(1, None, 99.0), (1, 7, 2.0), (2, 8, 5.0)]
    schema = "movie_id long, person_id long, popularity double"
    credits = spark.createDataFrame(rows, schema).selectExpr(
        "*", "'Cast' AS credit_type", "'n' AS name", "'n' AS original_name", "'Male' AS gender", "'Acting' AS known_for_department")
    found = [(r.rank, r.person_id) for r in analyses.most_popular_actors(credits).collect()]
    assert found == [(1, 8), (2, 7)]
