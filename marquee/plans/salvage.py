"""Load a damaged text export: sound rows become typed tables, the others are set aside with the reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.columns import blank_to_null
from marquee.plans import legacy
from marquee.sources import sinks

#: What each converted column of the exports must be; 'json' columns have their shapes in ``schemas``.
TYPES = {
    "legacy_movie_details": {
        "id": "bigint", "release_date": "date", "adult": "boolean", "revenue": "bigint", "budget": "int", "runtime": "int",
        "popularity": legacy.POPULARITY, "vote_average": legacy.RATING, "vote_count": "bigint", "video": "boolean",
        **dict.fromkeys(schemas.LEGACY_JSON_COLUMNS, "json"),
    },
    "legacy_credits": {
        "movie_id": "bigint", "id": "bigint", "cast_id": "int", "order": "int", "popularity": legacy.POPULARITY, "adult": "boolean"},
    "legacy_people": {"id": "bigint", "birthday": "date", "deathday": "date", "popularity": legacy.POPULARITY, "adult": "boolean"},
}
MODELS = {"legacy_movie_details": legacy.legacy_movie_details, "legacy_credits": legacy.legacy_credits, "legacy_people": legacy.legacy_people}


def converts(name: str, kind: str) -> Column:
    """Whether a column's text is what its type needs; null for missing text.

    JSON must be well-formed as a whole and fit its shape, where unknown fields are ignored and missing ones are null.
    """
    text = blank_to_null(F.col(f"`{name}`"))
    if kind == "json":
        # As a field of an object, so that a record that does not fit shows up whatever its shape is.
        shape = f"value {schemas.LEGACY_JSON_COLUMNS[name]}, misfit string"
        parsed = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), shape, {"columnNameOfCorruptRecord": "misfit"})
        fits = F.try_parse_json(text).isNotNull() & parsed["misfit"].isNull()
    elif kind == "date":
        fits = F.try_to_date(text, "yyyy-MM-dd").isNotNull()
    elif kind == "boolean":
        fits = text.isin("true", "false")
    else:
        fits = text.try_cast(kind).isNotNull()
    return F.when(text.isNotNull(), fits)


def damaged_columns(types: dict[str, str]) -> Column:
    """The names of a row's damaged columns, in the order of ``types``."""
    return F.array_compact(F.array(*[F.when(~converts(name, kind), F.lit(name)) for name, kind in types.items()]))


def count_values(text: DataFrame, table: str) -> DataFrame:
    """table_name, column_name, converted, missing, damaged: one row per converted column, from one pass."""
    types = TYPES[table]
    count = lambda name, kind: F.struct(
        F.lit(table).alias("table_name"), F.lit(name).alias("column_name"), F.count_if(converts(name, kind)).alias("converted"),
        F.count_if(converts(name, kind).isNull()).alias("missing"), F.count_if(~converts(name, kind)).alias("damaged"))
    return text.agg(F.array(*[count(*item) for item in types.items()]).alias("counts")).select(F.inline("counts"))


def salvage(exports: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write the typed sound rows of each export to ``folder``/loaded and the others to ``folder``/set_aside.

    Set-aside rows keep their text unchanged and name their ``damaged_columns``. Returns
    how many values of each converted column were converted, missing or damaged.
    """
    loaded, aside = {}, {}
    for table, text in exports.items():
        damaged = damaged_columns(TYPES[table])
        loaded[table] = MODELS[table](text.where(F.size(damaged) == 0))
        aside[table] = text.withColumn("damaged_columns", damaged).where(F.size("damaged_columns") > 0)
    sinks.write_tables(loaded, f"{folder}/loaded")
    sinks.write_tables(aside, f"{folder}/set_aside")
    first, *others = [count_values(text, table) for table, text in exports.items()]
    for other in others:
        first = first.unionByName(other)
    return first
