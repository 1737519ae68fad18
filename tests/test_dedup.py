"""Newest-record picks, first-entry picks and duplicate reports on small built rows."""

import datetime as dt

from pyspark.sql import functions as F

from marquee.operators import dedup
from marquee.plans import staging

RAW = (
    "movie_id BIGINT, payload_json STRUCT<title: STRING, budget: BIGINT>, ingested_at TIMESTAMP"
)


def ts(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def test_newer_failure_beats_older_success(spark):
    rows = [
        (1, ("Old", 10), ts(1)),
        (1, None, ts(2)),          # newest fetch failed
        (2, None, ts(3)),
        (2, ("Same time", 5), ts(3)),  # success at the same instant wins
        (3, ("Copy", 1), ts(4)),
        (3, ("Copy", 1), ts(4)),   # exact repeat
    ]
    raw = spark.createDataFrame(rows, RAW)
    got = {r["movie_id"]: r for r in staging.latest_movie_records(raw).collect()}
    assert got[1]["payload_json"] is None and got[1]["ingested_at"] == ts(2)
    assert got[2]["payload_json"]["title"] == "Same time"
    assert got[3]["payload_json"]["title"] == "Copy"
    assert len(got) == 3


def test_latest_does_not_depend_on_partitioning(spark):
    rows = [(7, (f"v{i}", i), ts(1 + i % 20, i % 24)) for i in range(200)] + [(8, None, ts(1))]
    raw = spark.createDataFrame(rows, RAW)
    one = staging.latest_movie_records(raw.coalesce(1)).collect()
    many = staging.latest_movie_records(raw.repartition(13)).collect()
    assert sorted(map(str, one)) == sorted(map(str, many))


def test_narrowed_payload_keeps_failures_null(spark):
    raw = spark.createDataFrame([(1, None, ts(2)), (1, ("A", 1), ts(1))], RAW)
    row = staging.latest_movie_records(raw, ["title"]).first()
    assert row["payload_json"] is None


def test_first_per_key_in_array_keeps_first_and_treats_null_keys_alike(spark):
    df = spark.createDataFrame(
        [([(1, "a"), (2, "b"), (1, "c"), (None, "d"), (None, "e")],)],
        "arr ARRAY<STRUCT<id: BIGINT, name: STRING>>",
    )
    got = df.select(dedup.first_per_key_in_array(F.col("arr"), "id").alias("x")).first()["x"]
    assert [(e["id"], e["name"]) for e in got] == [(1, "a"), (2, "b"), (None, "d")]


def test_repeat_occurrences_gives_k_minus_one_rows(spark):
    rows = spark.createDataFrame(
        [(1, ts(3), False), (1, ts(1), True), (1, ts(2), False), (2, ts(1), False), (3, ts(1), False),
         (3, ts(1), False)],
        "movie_id BIGINT, ingested_at TIMESTAMP, failed BOOLEAN",
    )
    got = sorted((r["movie_id"], r["ingested_at"]) for r in
                 dedup.repeat_occurrences(rows, "movie_id", "ingested_at", ["failed"]).collect())
    assert got == [(1, ts(2)), (1, ts(3)), (3, ts(1))]


def test_duplicate_key_rows_spreads_a_hot_key(spark):
    rows = spark.range(2000).select(F.lit(1).alias("k"), F.col("id").alias("v"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = dedup.duplicate_key_rows(rows, ["k"], ["v"]).withColumn("task", F.spark_partition_id())
        per_task = [r["count"] for r in got.groupBy("task").count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(per_task) == 2000
    assert len(per_task) > 2 and max(per_task) < 1500


def test_duplicate_key_rows_counts_copies(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k BIGINT, v STRING")
    got = sorted((r["k"], r["v"], r["copies"]) for r in dedup.duplicate_key_rows(rows, ["k"], ["v"]).collect())
    assert got == [(1, "a", 2), (1, "b", 2)]


def test_surplus_copies_with_nested_values_and_nulls(spark):
    raw = spark.createDataFrame(
        [(1, ("A", 1), ts(1))] * 3 + [(1, None, ts(1))] * 2 + [(2, ("B", 2), ts(1))], RAW
    )
    got = dedup.surplus_copies(raw, ["movie_id", "ingested_at"]).select("movie_id", "payload_json").collect()
    assert sorted((r["movie_id"], r["payload_json"] is None) for r in got) == [(1, False), (1, False), (1, True)]


def test_much_refetched_movie_gives_its_newest_record(spark):
    rows = [(7, (f"v{i}", i), ts(1 + i % 27, i % 24)) for i in range(400)]
    rows += [(7, None, ts(28, 23)), (8, ("x", 1), ts(2)), (8, ("y", 2), ts(3)), (None, ("z", 3), ts(1)), (9, ("w", 4), None)]
    raw = spark.createDataFrame(rows, RAW).repartition(11)
    got = {r["movie_id"]: (r["payload_json"] and r["payload_json"]["title"], r["ingested_at"])
           for r in staging.latest_movie_records(raw).collect()}
    assert got == {7: (None, ts(28, 23)), 8: ("y", ts(3)), None: ("z", ts(1)), 9: ("w", None)}


def test_jobs_with_other_fields_settle_a_tie_alike(spark):
    schema = "movie_id BIGINT, payload_json STRUCT<title: STRING, budget: BIGINT, vote_count: BIGINT>, ingested_at TIMESTAMP"
    rows = [(m, (f"{m}-{v}", v, v), ts(1)) for m in range(40) for v in range(3)]
    raw = spark.createDataFrame(rows, schema)
    titles = {r["movie_id"]: r["payload_json"]["title"] for r in staging.latest_movie_records(raw, ["title"]).collect()}
    budgets = {r["movie_id"]: r["payload_json"]["budget"] for r in staging.latest_movie_records(raw, ["budget"]).collect()}
    assert titles == {m: f"{m}-{v}" for m, v in budgets.items()} and len(titles) == 40


def test_surplus_copies_of_rows_that_share_narrow_columns(spark):
    rows = [(1, ("A", 1), ts(1))] * 50 + [(1, ("B", 2), ts(1))] * 2 + [(1, ("D", 2), ts(1)), (None, None, None)] + [(None, None, None)]
    raw = spark.createDataFrame(rows, RAW).repartition(9)
    got = [r["payload_json"] and r["payload_json"]["title"] for r in dedup.surplus_copies(raw, ["movie_id", "ingested_at"]).collect()]
    assert sorted(map(str, got)) == ["A"] * 49 + ["B", "None"]
