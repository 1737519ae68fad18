"""Declarative data-quality checks.

Each check kind has a violations function returning the offending rows or
values as a DataFrame, and a counting form used by the suite runner:

* not null: one failure per null row;
* unique: one failure per repeated non-null value;
* unique combination: one failure per repeated tuple, nulls grouping together;
* accepted values: one failure per distinct unexpected non-null value;
* relationship: one failure per child row whose non-null key has no parent;
* between: one failure per row outside inclusive bounds, nulls passing.

Row-level kinds (not null, between) of one table are fused into a single
aggregate, so a table is scanned once for all of them; its unscoped key
checks share one grouping-sets aggregate. Relationship counts aggregate the
child keys before the anti join, so a hot key crosses the shuffle as one row
with its count.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NOT_NULL = "not_null"
UNIQUE = "unique"
UNIQUE_COMBINATION = "unique_combination_of_columns"
ACCEPTED_VALUES = "accepted_values"
RELATIONSHIP = "relationships"
BETWEEN = "expect_column_values_to_be_between"


@dataclass(frozen=True)
class Check:
    """One declared check on one table."""

    table: str
    kind: str
    columns: tuple[str, ...]
    severity: str = "error"
    where: str | None = None
    values: tuple[str, ...] = ()
    to: str | None = None
    field: str | None = None
    min_value: float | None = None
    max_value: float | None = None

    @property
    def column(self) -> str:
        return self.columns[0]

    @property
    def row_level(self) -> bool:
        return self.kind in (NOT_NULL, BETWEEN)


def scoped(df: DataFrame, where: str | None) -> DataFrame:
    """Filter the checked table first when the check has a scope."""
    return df.where(where) if where else df


def out_of_range(c: Column, min_value=None, max_value=None) -> Column:
    cond = F.lit(False)
    if min_value is not None:
        cond = cond | (c < F.lit(min_value))
    if max_value is not None:
        cond = cond | (c > F.lit(max_value))
    return c.isNotNull() & cond


def unique_violations(df: DataFrame, column: str, where: str | None = None) -> DataFrame:
    """(value, occurrences) per non-null value occurring more than once."""
    return (
        scoped(df, where).where(F.col(column).isNotNull())
        .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def unique_combination_violations(df: DataFrame, columns: list[str], where: str | None = None) -> DataFrame:
    """(tuple, occurrences) per tuple occurring more than once; nulls group together."""
    return (
        scoped(df, where).groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def accepted_values_violations(df: DataFrame, column: str, values, where: str | None = None) -> DataFrame:
    """(value, occurrences) per distinct non-null value outside the accepted list."""
    return (
        scoped(df, where).where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
    )


def relationship_violations(child: DataFrame, column: str, parent: DataFrame, field: str,
                            where: str | None = None) -> DataFrame:
    """Child rows whose non-null key equals no parent key (orphans), repeats kept."""
    keys = parent.select(F.col(field).alias(column)).where(F.col(column).isNotNull())
    return scoped(child, where).where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def relationship_failures(child: DataFrame, column: str, parent: DataFrame, field: str,
                          where: str | None = None) -> DataFrame:
    """One row: the number of orphan child rows, counted per key before the anti join."""
    per_key = (
        scoped(child, where).where(F.col(column).isNotNull())
        .groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    )
    keys = parent.select(F.col(field).alias(column)).where(F.col(column).isNotNull())
    return per_key.join(keys, column, "left_anti").agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("failures"))


def row_failure_expr(check: Check) -> Column:
    """Failure count of a row-level check as an aggregate expression."""
    if check.kind == NOT_NULL:
        cond = F.col(check.column).isNull()
    else:
        cond = out_of_range(F.col(check.column), check.min_value, check.max_value)
    if check.where:
        cond = F.expr(check.where) & cond
    return F.count_if(F.coalesce(cond, F.lit(False)))


def key_failures(check: Check, df: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row with the failure count of a key-based check."""
    if check.kind == UNIQUE:
        groups = unique_violations(df, check.column, check.where)
    elif check.kind == UNIQUE_COMBINATION:
        groups = unique_combination_violations(df, list(check.columns), check.where)
    elif check.kind == ACCEPTED_VALUES:
        groups = accepted_values_violations(df, check.column, check.values, check.where)
    elif check.kind == RELATIONSHIP:
        return relationship_failures(df, check.column, tables[check.to], check.field, check.where)
    else:
        raise ValueError(f"not a key check: {check.kind}")
    return groups.agg(F.count(F.lit(1)).alias("failures"))


def fused_key_failures(df: DataFrame, checks: list[Check], tables: dict[str, DataFrame]) -> list[DataFrame]:
    """Failure counts of a table's unscoped key checks from one grouping-sets aggregate.

    Unique, unique-combination, accepted-values and relationship checks all
    count rows per key; one aggregate with a grouping set per checked key
    scans and shuffles the table once for all of them (combined map-side),
    and each check then reads its own grouping set.
    """
    columns: list[str] = []
    for check in checks:
        columns += [c for c in check.columns if c not in columns]
    sets: list[tuple[str, ...]] = []
    for check in checks:
        if check.columns not in sets:
            sets.append(check.columns)
    grouped = df.groupingSets([list(s) for s in sets], *columns).agg(
        F.count(F.lit(1)).alias("_n"), F.grouping_id(*columns).alias("_set")
    )

    def set_id(key: tuple[str, ...]) -> int:
        return sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in key)

    parts = []
    for check in checks:
        rows = grouped.where(F.col("_set") == set_id(check.columns))
        value = F.col(check.column)
        if check.kind == UNIQUE:
            failures = rows.where(value.isNotNull() & (F.col("_n") > 1)).agg(F.count(F.lit(1)).alias("failures"))
        elif check.kind == UNIQUE_COMBINATION:
            failures = rows.where(F.col("_n") > 1).agg(F.count(F.lit(1)).alias("failures"))
        elif check.kind == ACCEPTED_VALUES:
            failures = rows.where(value.isNotNull() & ~value.isin(list(check.values))).agg(
                F.count(F.lit(1)).alias("failures"))
        else:
            keys = tables[check.to].select(F.col(check.field).alias(check.column)).where(value.isNotNull())
            failures = (rows.where(value.isNotNull()).select(check.column, "_n")
                        .join(keys, check.column, "left_anti")
                        .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("failures")))
        parts.append(failures.select(*_labelled(check, F.col("failures"))))
    return parts


def grade(failures: Column, severity: Column) -> Column:
    """'pass' without failures, else the check's severity ('error' or 'warn')."""
    return F.when(failures == 0, F.lit("pass")).otherwise(severity)


def grade_by_thresholds(failures: Column, warn_at: int = 10, error_at: int = 100) -> Column:
    """Graded outcome: pass below ``warn_at`` failures, warn below ``error_at``, else error."""
    return (
        F.when(failures >= error_at, F.lit("error"))
        .when(failures >= warn_at, F.lit("warn"))
        .otherwise(F.lit("pass"))
    )


REPORT_COLUMNS = ["table_name", "check_name", "column_name", "failures", "severity", "status"]
REPORT_SCHEMA = (
    "table_name STRING, check_name STRING, column_name STRING, failures BIGINT, severity STRING, status STRING"
)


def _labelled(check: Check, failures: Column) -> list[Column]:
    return [
        F.lit(check.table).alias("table_name"),
        F.lit(check.kind).alias("check_name"),
        F.lit(",".join(check.columns)).alias("column_name"),
        failures.cast("bigint").alias("failures"),
        F.lit(check.severity).alias("severity"),
    ]


def run_checks(checks: list[Check], tables: dict[str, DataFrame]) -> DataFrame:
    """Run a suite; one report row per check (table, check, columns, failures, severity, status)."""
    parts: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    for check in checks:
        by_table.setdefault(check.table, []).append(check)
    for table, table_checks in by_table.items():
        df = tables[table]
        row_checks = [c for c in table_checks if c.row_level]
        if row_checks:
            fused = df.agg(*[row_failure_expr(c).alias(f"f{i}") for i, c in enumerate(row_checks)])
            rows = F.array(*[F.struct(*_labelled(c, F.col(f"f{i}"))) for i, c in enumerate(row_checks)])
            parts.append(fused.select(F.inline(rows)))
        fusable = [c for c in table_checks if not c.row_level and c.where is None]
        if fusable:
            parts += fused_key_failures(df, fusable, tables)
        for check in table_checks:
            if not check.row_level and check.where is not None:
                parts.append(key_failures(check, df, tables).select(*_labelled(check, F.col("failures"))))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.withColumn("status", grade(F.col("failures"), F.col("severity"))).select(*REPORT_COLUMNS)


def run_checks_concurrently(spark: SparkSession, checks: list[Check], tables: dict[str, DataFrame],
                            parallel: int = 8) -> DataFrame:
    """Run a suite as one small job per checked table, several at a time; return the report.

    One union of every check would be a single plan with hundreds of stages,
    which adaptive execution re-plans after each one; per-table jobs keep
    each plan small and let independent tables share the cluster. The report
    is bounded (one row per check), so it is gathered and returned as a
    small frame.
    """
    by_table: dict[str, list[Check]] = {}
    for check in checks:
        by_table.setdefault(check.table, []).append(check)
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        parts = list(pool.map(lambda group: run_checks(group, tables).collect(), by_table.values()))
    return spark.createDataFrame([row for part in parts for row in part], REPORT_SCHEMA)
