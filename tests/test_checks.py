"""Every check kind fires on dirty built rows, with the declared null handling."""

from marquee.operators import checks as C
from marquee.plans import quality


def test_suite_declares_103_checks_with_five_warnings():
    assert len(quality.SUITE) == 103
    assert sum(c.severity == "warn" for c in quality.SUITE) == 5
    kinds = {}
    for c in quality.SUITE:
        kinds[c.kind] = kinds.get(c.kind, 0) + 1
    assert kinds == {C.NOT_NULL: 46, C.UNIQUE: 16, C.RELATIONSHIP: 16, C.BETWEEN: 16,
                     C.ACCEPTED_VALUES: 5, C.UNIQUE_COMBINATION: 4}


def report(spark, checks, tables):
    return {(r["table_name"], r["check_name"], r["column_name"]): (r["failures"], r["status"])
            for r in C.run_checks(checks, tables).collect()}


def test_each_kind_counts_failures(spark):
    child = spark.createDataFrame(
        [(1, "a", "Cast", 5), (2, "a", "Cast", -1), (3, None, "Crew", None), (4, "b", "Bogus", 1),
         (5, "b", "Other", 2), (None, "c", None, 3), (9, "c", "Crew", 1), (9, "c", "Crew", 1)],
        "k BIGINT, code STRING, kind STRING, amount BIGINT",
    )
    parent = spark.createDataFrame([(1,), (2,), (3,), (None,)], "id BIGINT")
    checks = [
        C.Check("child", C.NOT_NULL, ("code",)),
        C.Check("child", C.NOT_NULL, ("amount",), where="kind = 'Cast'", severity="warn"),
        C.Check("child", C.UNIQUE, ("code",)),
        C.Check("child", C.UNIQUE_COMBINATION, ("k", "code")),
        C.Check("child", C.ACCEPTED_VALUES, ("kind",), values=("Cast", "Crew")),
        C.Check("child", C.RELATIONSHIP, ("k",), to="parent", field="id"),
        C.Check("child", C.BETWEEN, ("amount",), min_value=0, max_value=4),
    ]
    got = report(spark, checks, {"child": child, "parent": parent})
    assert got[("child", C.NOT_NULL, "code")] == (1, "error")
    assert got[("child", C.NOT_NULL, "amount")] == (0, "pass")
    assert got[("child", C.UNIQUE, "code")] == (3, "error")           # a, b, c repeat; null ignored
    assert got[("child", C.UNIQUE_COMBINATION, "k,code")] == (1, "error")  # (9, c) twice
    assert got[("child", C.ACCEPTED_VALUES, "kind")] == (2, "error")   # Bogus, Other; null passes
    assert got[("child", C.RELATIONSHIP, "k")] == (4, "error")         # 4, 5, 9, 9; null passes
    assert got[("child", C.BETWEEN, "amount")] == (2, "error")         # -1 and 5


def test_warn_severity_and_thresholds(spark):
    df = spark.createDataFrame([(None,)] * 3, "x STRING")
    got = report(spark, [C.Check("t", C.NOT_NULL, ("x",), severity="warn")], {"t": df})
    assert got[("t", C.NOT_NULL, "x")] == (3, "warn")
    grades = spark.createDataFrame([(0,), (9,), (10,), (99,), (100,)], "n BIGINT")
    assert [r[0] for r in grades.select(C.grade_by_thresholds(grades["n"])).collect()] == [
        "pass", "pass", "warn", "warn", "error"]


def test_relationship_counts_hot_key_rows(spark):
    child = spark.createDataFrame([(42,)] * 500 + [(1,)] * 3, "k BIGINT").repartition(7)
    parent = spark.createDataFrame([(1,)], "id BIGINT")
    row = C.relationship_failures(child, "k", parent, "id").first()
    assert row["failures"] == 500


def test_concurrent_runner_matches_single_plan(spark):
    df = spark.createDataFrame([(1, None), (1, "x"), (2, "y")], "a BIGINT, b STRING")
    checks = [C.Check("t", C.UNIQUE, ("a",)), C.Check("t", C.NOT_NULL, ("b",)),
              C.Check("u", C.NOT_NULL, ("a",))]
    tables = {"t": df, "u": df}
    one = sorted(map(tuple, C.run_checks(checks, tables).collect()))
    many = sorted(map(tuple, C.run_checks_concurrently(spark, checks, tables).collect()))
    assert one == many


def test_cast_role_gaps_always_reports_both_columns(spark):
    credits = spark.createDataFrame(
        [("Crew", None, None)], "credit_type STRING, character STRING, cast_order BIGINT"
    )
    got = sorted(tuple(r) for r in quality.cast_role_gaps(credits).collect())
    assert got == [("cast_order", 0), ("character", 0)]
