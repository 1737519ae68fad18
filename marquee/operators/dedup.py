"""Pick-one-row-per-key operators and duplicate reports.

A key may hold a large share of all rows (one movie refetched again and
again, one prolific performer), so every "one row per key" pick is written
as a mergeable aggregate (a maximum or minimum of a struct sort key), not
as ``row_number`` over a window. The aggregate is combined map-side before the
shuffle, so a hot key sends at most one row per input partition across the
network and never lands whole in one task. Wide columns stay out of it: they are
read only for the rows that narrow columns have picked.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of one key are spread over so many join keys.
SALTS = 32


def matching(df: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows of ``df`` whose values in all columns of ``chosen`` are a row there, nulls being equal."""
    renamed = chosen.toDF(*[f"_chosen_{c}" for c in chosen.columns])
    same = [F.col(c).eqNullSafe(F.col(f"_chosen_{c}")) for c in chosen.columns]
    return df.join(renamed, reduce(and_, same), "left_semi")


def latest_per_key(df: DataFrame, key: str, ts: str, value: str, value_expr: Column | None = None,
                   tie: Column | None = None) -> DataFrame:
    """The newest ``value`` per ``key``, with the newest ``ts``.

    Order: greatest ``ts``; at equal times a non-null value beats a null one
    (a failed lookup at the same instant does not hide a success); then the
    greatest ``tie``, by default a hash of the value; then the greatest hash of
    what is returned. The pick is repeatable and does not depend on row order or
    partitioning.

    The winning (ts, presence, tie) comes from an aggregate without the value, so
    with a ``tie`` over a few small fields that scan is narrow. The value is then read and
    shuffled once, for the winners only. That shuffle is on the time too, which spreads the rows of
    a key that was fetched again and again. All that names a row is one struct: its
    nulls equal each other, and the join and the last aggregate share its partitioning.

    ``value_expr`` may project the value down to the fields a caller needs;
    it must be null exactly when the value is null.
    """
    raw = F.col(value)
    rows = df.select(
        F.struct(key, ts, raw.isNotNull().alias("_present"), (F.xxhash64(raw) if tie is None else tie).alias("_tie")).alias("_row"),
        (raw if value_expr is None else value_expr).alias("_value"),
    )
    newest = rows.groupBy(F.col(f"_row.{key}").alias("_key")).agg(F.max("_row").alias("_row")).select("_row")
    picked = rows.join(newest, "_row", "left_semi").groupBy("_row").agg(F.max_by("_value", F.xxhash64("_value")).alias(value))
    return picked.select(f"_row.{key}", value, f"_row.{ts}")


def first_per_key_in_array(array: Column, key_field: str) -> Column:
    """Keep only the first element of each ``key_field`` value in an array, in array order.

    Row-local (no shuffle): an element survives when no earlier element has
    the same key, null keys comparing equal.
    """
    return F.filter(
        array,
        lambda x, i: ~F.exists(F.slice(array, 1, i), lambda y: y[key_field].eqNullSafe(x[key_field])),
    )


def repeat_occurrences(df: DataFrame, key: str, ts: str, columns: list[str]) -> DataFrame:
    """Every row of a key after its first by ``ts``: a key with k rows gives k - 1.

    The first row per key is found by a mergeable ``min`` over (ts, columns),
    and one copy of it is removed with ``exceptAll``, which itself counts
    copies per distinct row with a map-side combined aggregate.
    """
    rows = df.select(key, ts, *columns)
    first = (
        rows.groupBy(key)
        .agg(F.min(F.struct(ts, *columns)).alias("_first"))
        .select(key, *[F.col(f"_first.{c}").alias(c) for c in [ts, *columns]])
    )
    return rows.exceptAll(first)


def duplicate_key_rows(df: DataFrame, keys: list[str], spread_by: list[str], copies: str = "copies") -> DataFrame:
    """All rows whose key occurs at least twice, with the number of rows of that key.

    Counts come from a map-side combined aggregate. Rows are joined to them on the
    key and a salt made from ``spread_by``, columns that differ between the rows of
    a key, so those of a hot key go to many tasks; each count is repeated per salt.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(copies)).where(F.col(copies) >= 2)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(SALTS)))
    per_salt = counts.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    return salted.join(per_salt, on=[*keys, "_salt"], how="inner").drop("_salt")


def surplus_copies(df: DataFrame, narrow: list[str], columns: list[str] | None = None) -> DataFrame:
    """For rows present k times (all columns equal, nulls equal), k - 1 of them.

    Only rows that repeat in the ``narrow`` columns can repeat as a whole, so whole rows
    are compared for those alone. One aggregate counts copies (combined map-side);
    ``explode(sequence)`` re-emits the surplus without another pass.
    """
    columns = columns or df.columns
    count = F.count(F.lit(1)).alias("_n")
    suspects = df.groupBy(*narrow).agg(count).where(F.col("_n") > 1).drop("_n")
    repeated = matching(df, suspects).groupBy(*columns).agg(count).where(F.col("_n") > 1)
    return repeated.select(*columns, F.explode(F.sequence(F.lit(2), F.col("_n"))).alias("_copy")).drop("_copy")
