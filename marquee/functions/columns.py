"""Column expressions shared by the models.

All are built from native Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gender codes of the movie payload and the labels the star schema uses.
GENDER_LABELS = {1: "Female", 2: "Male", 3: "Non-binary"}
GENDER_UNKNOWN = "Not specified"

# Labels of the older text export; anything else, blank included, is 'unknown'.
LEGACY_GENDER_LABELS = {"1": "female", "2": "male", "3": "non_binary"}
LEGACY_GENDER_UNKNOWN = "unknown"

# Survivor order of a person's credits: Male, Female, Non-binary, anything else.
GENDER_SURVIVOR_RANK = ["Male", "Female", "Non-binary"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_gender(code) -> Column:
    """Numeric gender code to its label; anything else, null included, is 'Not specified'."""
    code = _col(code)
    expr = None
    for value, label in GENDER_LABELS.items():
        expr = (F.when(code == value, label) if expr is None else expr.when(code == value, label))
    return expr.otherwise(GENDER_UNKNOWN)


def decode_legacy_gender(code) -> Column:
    """Text gender code of the older export to its lower-case label."""
    code = _col(code)
    expr = None
    for value, label in LEGACY_GENDER_LABELS.items():
        expr = (F.when(code == value, label) if expr is None else expr.when(code == value, label))
    return expr.otherwise(LEGACY_GENDER_UNKNOWN)


def gender_rank(label) -> Column:
    """Position of a gender label in the survivor order (smaller wins)."""
    label = _col(label)
    expr = None
    for rank, value in enumerate(GENDER_SURVIVOR_RANK):
        expr = (F.when(label == value, rank) if expr is None else expr.when(label == value, rank))
    return expr.otherwise(len(GENDER_SURVIVOR_RANK))


def clean_country_code(code) -> Column:
    """Company country: null for null, '' or one blank; else the first two characters upper-cased.

    There is no trimming, so two blanks stay two blanks and 'usx' becomes 'US'.
    """
    code = _col(code)
    return F.when(code.isNull() | code.isin("", " "), F.lit(None).cast("string")).otherwise(
        F.upper(F.substring(code, 1, 2))
    )


def blank_to_null(c) -> Column:
    """Empty text becomes null."""
    c = _col(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def strict_cast(c, data_type: str, what: str) -> Column:
    """Cast that fails the job on a value that does not fit, whatever the ANSI setting."""
    c = _col(c)
    converted = c.try_cast(data_type)
    return F.when(c.isNotNull() & converted.isNull(), F.raise_error(F.concat(
        F.lit(f"{what}: cannot convert "), c.cast("string"), F.lit(f" to {data_type}")
    )).cast(data_type)).otherwise(converted)


def strict_date(c, what: str, pattern: str = "yyyy-MM-dd") -> Column:
    """Text to date with an explicit pattern; unparseable text fails the job."""
    c = _col(c)
    parsed = F.try_to_date(c, pattern)
    return F.when(c.isNotNull() & parsed.isNull(), F.raise_error(F.concat(
        F.lit(f"{what}: cannot parse date "), c
    )).cast("date")).otherwise(parsed)


def utc_day(ts) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def strict_boolean(c, what: str) -> Column:
    """'true'/'false' text to boolean; any other non-null text fails the job."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("boolean"))
        .when(c == "true", F.lit(True))
        .when(c == "false", F.lit(False))
        .otherwise(F.raise_error(F.concat(F.lit(f"{what}: not a boolean: "), c)).cast("boolean"))
    )


def round_half_away(c, digits: int = 3) -> Column:
    """Round a double by scaling to a whole number, rounding half away from zero, and scaling back.

    Scaling first matches the usual decimal reading of the value: 0.5005 gives 0.5.
    """
    scale = 10 ** digits
    return F.round(_col(c) * scale, 0) / scale


def nulls_last_key(c, descending: bool = False) -> list[Column]:
    """Sort-key parts that order a column with nulls last inside a struct key.

    Used with ``min_by``/``min`` over a struct, so a 'first row by order' pick
    becomes a mergeable aggregate instead of a window over one hot key.
    Descending order is expressed by negation and is for numbers only; NaN,
    the largest double, comes first.
    """
    c = _col(c)
    if not descending:
        return [c.isNull(), c]
    return [c.isNull(), ~F.isnan(c), -c]
