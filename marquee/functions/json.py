"""JSON text to nested values and back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_json(c, schema: str, strict: bool = True) -> Column:
    """JSON text to a nested value of the declared shape.

    Strict parsing fails the job on malformed text instead of yielding null.
    """
    c = F.col(c) if isinstance(c, str) else c
    options = {"mode": "FAILFAST"} if strict else {}
    return F.from_json(c, schema, options)


def parse_json_columns(df: DataFrame, schemas: dict[str, str], strict: bool = True) -> DataFrame:
    """Replace each named JSON text column with its parsed value."""
    return df.withColumns({name: parse_json(name, schema, strict) for name, schema in schemas.items()})


def to_json_keep_nulls(c) -> Column:
    """Nested value to JSON text, writing null fields as null instead of leaving them out."""
    c = F.col(c) if isinstance(c, str) else c
    return F.to_json(c, {"ignoreNullFields": "false"})


def serialize_nested(df: DataFrame, columns: list[str]) -> DataFrame:
    """Turn each listed nested column into JSON text; a null value stays null."""
    return df.withColumns({name: to_json_keep_nulls(name) for name in columns})


def extract_json_fields(df: DataFrame, column: str, fields: dict[str, str]) -> DataFrame:
    """Add one column per top-level JSON field, extracted as text and then cast.

    ``fields`` maps a field name to its type; the text form is cast, so a
    quoted number still converts.
    """
    return df.withColumns({
        name: F.get_json_object(F.col(column), f"$.{name}").cast(data_type) for name, data_type in fields.items()
    })
