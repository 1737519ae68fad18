"""Order-free comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = [
    "movie_details_raw", "discover_pages", "genre_codes", "country_codes", "language_codes",
    "code_list_responses", "legacy_movie_details", "legacy_credits", "legacy_people",
]


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def norm(value, digits: int = 9):
    """A comparable, hashable form: nested values as tuples, floats rounded, times as naive UTC."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.{digits}g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.{digits}g}")
    if isinstance(value, int):
        return float(value) if abs(value) < 2**53 else value
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(norm(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v, digits) for v in value)
    return value


def as_multiset(rows, digits: int = 9) -> list:
    return sorted((norm(tuple(r), digits) for r in rows), key=repr)


def assert_same_rows(spark_rows, duck_rows, digits: int = 9):
    got, want = as_multiset(spark_rows, digits), as_multiset(duck_rows, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    missing = [r for r in want if r not in got][:3]
    extra = [r for r in got if r not in want][:3]
    assert got == want, f"missing {missing} extra {extra}"
