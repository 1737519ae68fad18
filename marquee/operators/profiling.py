"""Table profiling: column inventory, null rates and numeric summaries.

Each profile is one aggregate over the table (one scan, partial aggregation
on every partition) followed by a row-local reshape of the single result row
into one row per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from marquee.operators.quantiles import exact_quantiles, quantile_columns


def _is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN in a floating-point column."""
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _unpivot_row(agg_row: DataFrame, rows: list[list[Column]]) -> DataFrame:
    return agg_row.select(F.inline(F.array(*[F.struct(*r) for r in rows])))


def profile_columns(df: DataFrame) -> DataFrame:
    """(column_name, data_type, non_null) per column; NaN counts as null, empty values do not."""
    names = df.columns
    counted = df.agg(*[F.count_if(~_is_missing(df, n)).alias(f"c{i}") for i, n in enumerate(names)])
    return _unpivot_row(counted, [
        [F.lit(n).alias("column_name"), F.lit(df.schema[n].dataType.simpleString()).alias("data_type"),
         F.col(f"c{i}").cast("bigint").alias("non_null")]
        for i, n in enumerate(names)
    ])


def null_profile(df: DataFrame) -> DataFrame:
    """(column_name, null_count, null_fraction) per column; the fraction is null for an empty table."""
    names = df.columns
    counted = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(_is_missing(df, n)).alias(f"c{i}") for i, n in enumerate(names)])
    return _unpivot_row(counted, [
        [F.lit(n).alias("column_name"), F.col(f"c{i}").cast("bigint").alias("null_count"),
         F.try_divide(F.col(f"c{i}").cast("double"), F.col("_rows").cast("double")).alias("null_fraction")]
        for i, n in enumerate(names)
    ])


SUMMARY_COLUMNS = ["column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max"]
QUARTILES = {0.25: "q25", 0.5: "q50", 0.75: "q75"}


def _numeric(df: DataFrame, columns: list[str] | None) -> list[str]:
    return columns or [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def _moments(df: DataFrame, columns: list[str], approx_accuracy: int | None) -> DataFrame:
    """count, mean, sample std, min, max (and approximate quartiles when asked) per column."""
    aggs = []
    for i, n in enumerate(columns):
        c = F.col(n).cast("double")
        aggs += [
            F.count(c).alias(f"n{i}"), F.avg(c).alias(f"mean{i}"), F.stddev_samp(c).alias(f"std{i}"),
            F.min(c).alias(f"min{i}"), F.max(c).alias(f"max{i}"),
        ]
        if approx_accuracy:
            aggs.append(F.percentile_approx(c, list(QUARTILES), approx_accuracy).alias(f"q{i}"))
    counted = df.agg(*aggs)
    rows = []
    for i, n in enumerate(columns):
        row = [
            F.lit(n).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("count"),
            F.col(f"mean{i}").alias("mean"), F.col(f"std{i}").alias("std"),
            F.col(f"min{i}").alias("min"), F.col(f"max{i}").alias("max"),
        ]
        if approx_accuracy:
            row += [F.col(f"q{i}")[j].alias(name) for j, name in enumerate(QUARTILES.values())]
        rows.append(row)
    return _unpivot_row(counted, rows)


def describe_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact summary per numeric column: count, mean, sample std, min, interpolated quartiles, max.

    Quartiles interpolate between sorted values at (count - 1) * p and are
    computed by the distributed exact-quantile operator, so no task holds a
    whole column.
    """
    columns = _numeric(df, columns)
    moments = _moments(df, columns, None)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(n).cast("double").alias("value")) for n in columns
    ])).alias("m")).select("m.column_name", "m.value")
    quartiles = quantile_columns(exact_quantiles(long, ["column_name"], "value", list(QUARTILES)),
                                 ["column_name"], QUARTILES)
    return moments.join(quartiles, "column_name", "left").select(*SUMMARY_COLUMNS)


def describe_numeric_approx(df: DataFrame, columns: list[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """As ``describe_numeric`` but with sketch quartiles: one pass, bounded memory.

    Each quartile is an actual value whose rank is within count / accuracy of
    the exact rank.
    """
    columns = _numeric(df, columns)
    return _moments(df, columns, accuracy).select(*SUMMARY_COLUMNS)


def category_share(df: DataFrame, column: str, value: str) -> DataFrame:
    """Share of rows whose value is not exactly ``value`` (null counts as not); null when empty."""
    return df.agg(F.avg(F.when(F.col(column).eqNullSafe(value), 0.0).otherwise(1.0)).alias("share"))


def rows_missing_any(df: DataFrame, columns: list[str]) -> DataFrame:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return df.where(cond)
