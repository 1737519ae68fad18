"""Exact distributed quantiles against a brute-force computation."""

import random

import numpy as np
from pyspark.sql import functions as F

from marquee.operators.profiling import describe_numeric, describe_numeric_approx
from marquee.operators.quantiles import exact_quantiles, quantile_columns


def test_documented_example(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "v BIGINT")
    row = describe_numeric(df, ["v"]).first()
    assert row["q25"] == 1.75 and row["count"] == 4
    assert abs(row["std"] - 4.0825) < 1e-4


def test_matches_linear_interpolation_per_group(spark):
    rng = random.Random(7)
    rows = []
    for g in range(5):
        n = rng.randint(1, 400)
        for _ in range(n):
            # many repeats plus a wide spread, and a hot value in group 0
            v = 3.0 if g == 0 and rng.random() < 0.6 else float(rng.choice([rng.randint(0, 20), rng.random() * 1e6]))
            rows.append((g, v))
    rows += [(9, None)]
    df = spark.createDataFrame(rows, "g INT, v DOUBLE").repartition(6)
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {(r["g"], r["p"]): r["value"] for r in exact_quantiles(df, ["g"], "v", probs, buckets=8).collect()}
    for g in range(5):
        values = [v for gg, v in rows if gg == g and v is not None]
        for p in probs:
            assert np.isclose(got[(g, p)], np.percentile(values, p * 100)), (g, p)
    assert not any(key[0] == 9 for key in got)


def test_quantile_columns_shape(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 3.0)], "g INT, v DOUBLE")
    wide = quantile_columns(exact_quantiles(df, ["g"], "v", [0.5]), ["g"], {0.5: "median"})
    assert wide.first()["median"] == 2.0


def test_approximate_quartiles_are_close_in_rank(spark):
    values = list(range(1000))
    df = spark.createDataFrame([(float(v),) for v in values], "v DOUBLE")
    row = describe_numeric_approx(df, ["v"]).first()
    for name, p in [("q25", 0.25), ("q50", 0.5), ("q75", 0.75)]:
        assert abs(row[name] - p * 1000) <= 0.01 * 1000 + 1
    assert row["count"] == 1000 and row["min"] == 0 and row["max"] == 999


def test_empty_column_gives_null_statistics(spark):
    df = spark.createDataFrame([(None,), (None,)], "v DOUBLE")
    row = describe_numeric(df, ["v"]).first()
    assert row["count"] == 0 and row["mean"] is None and row["q50"] is None and row["std"] is None
    assert df.where(F.col("v").isNotNull()).count() == 0


def test_exact_on_more_values_than_the_sketch_keeps(spark):
    rows = spark.range(30_000).selectExpr("id % 2 AS g", "double((id * 7919) % 30000) AS v").repartition(9)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = {(r["g"], r["p"]): r["value"] for r in exact_quantiles(rows, ["g"], "v", [0.25, 0.5], accuracy=50).collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for g in (0, 1):
        values = sorted((i * 7919) % 30000 for i in range(g, 30_000, 2))
        assert got[g, 0.5] == (values[7499] + values[7500]) / 2
        assert got[g, 0.25] == values[3749] + (values[3750] - values[3749]) * 0.75
