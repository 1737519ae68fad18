"""Exact quantiles per group without gathering a whole group in one task.

Spark's exact ``percentile`` merges every distinct value of a group into one
buffer, so a large group (one column of a huge table, a busy year) lands
whole in one task. This operator stays exact but distributed:

1. A sketch (``percentile_approx``) gives bucket split points per group. It is
   stored, since a sketch made again may differ and put a value in another bucket.
2. Distinct values are counted (map-side combined) and tagged with a bucket.
3. Bucket totals and running starts need only one row per bucket.
4. Only the few buckets that hold a wanted rank are ordered, each on its own.

Quantile q at probability p interpolates linearly between the sorted values
at 0-based positions floor((n - 1) * p) and ceil((n - 1) * p).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import shared_folder


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str, probs: list[float],
                    buckets: int = 128, accuracy: int = 10000) -> DataFrame:
    """Long-format exact quantiles: (*group_cols, p, value) for each group and probability.

    Null values are ignored; groups without values or with a null key give no
    rows. A rank that is not found fails the job.
    """
    shared_folder(df.sparkSession)
    v = df.dropna(subset=group_cols).where(F.col(value_col).isNotNull()).select(*group_cols, F.col(value_col).cast("double").alias("v"))
    split_probs = [i / buckets for i in range(1, buckets)]
    groups = v.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", split_probs, accuracy).alias("splits"),
    ).checkpoint()
    counts = v.groupBy(*group_cols, "v").agg(F.count(F.lit(1)).alias("c"))
    tagged = counts.join(groups.select(*group_cols, "splits"), group_cols).select(
        *group_cols, "v", "c", F.size(F.filter("splits", lambda s: s < F.col("v"))).alias("b")
    )
    by_group = Window.partitionBy(*group_cols).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    bucket_starts = tagged.groupBy(*group_cols, "b").agg(F.sum("c").alias("bc")).withColumn(
        "bstart", F.coalesce(F.sum("bc").over(by_group), F.lit(0))
    )
    targets = groups.select(
        *group_cols,
        F.explode(F.array(*[
            F.struct(F.lit(p).alias("p"), ((F.col("n") - 1) * F.lit(p)).alias("pos")) for p in probs
        ])).alias("t"),
    ).select(*group_cols, "t.p", "t.pos")
    ranks = targets.select(
        *group_cols, F.explode(F.array_distinct(F.array(F.floor("pos"), F.ceil("pos")))).alias("r")
    ).distinct()
    wanted = (
        bucket_starts.join(ranks, group_cols)
        .where((F.col("r") >= F.col("bstart")) & (F.col("r") < F.col("bstart") + F.col("bc")))
        .select(*group_cols, "b", "bstart")
        .distinct()
    )
    in_bucket = Window.partitionBy(*group_cols, "b").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    located = (
        tagged.join(wanted, [*group_cols, "b"])
        .withColumn("start", F.col("bstart") + F.coalesce(F.sum("c").over(in_bucket), F.lit(0)))
        .select(*group_cols, "v", "start", "c")
    )
    at_rank = located.join(ranks, group_cols).where(
        (F.col("r") >= F.col("start")) & (F.col("r") < F.col("start") + F.col("c"))
    ).select(*group_cols, "r", "v")
    lo = at_rank.select(*group_cols, F.col("r").alias("lo"), F.col("v").alias("v_lo"))
    hi = at_rank.select(*group_cols, F.col("r").alias("hi"), F.col("v").alias("v_hi"))
    value = F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * (F.col("pos") - F.col("lo"))
    return (
        targets.withColumn("lo", F.floor("pos")).withColumn("hi", F.ceil("pos"))
        .join(lo, [*group_cols, "lo"], "left")
        .join(hi, [*group_cols, "hi"], "left")
        .select(*group_cols, "p", F.coalesce(value, F.raise_error(F.lit("a quantile's rank was not found"))).alias("value"))
    )


def quantile_columns(long: DataFrame, group_cols: list[str], names: dict[float, str]) -> DataFrame:
    """Turn the long output into one column per probability."""
    return long.groupBy(*group_cols).agg(
        *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(name) for p, name in names.items()]
    )
