"""All models under catalog names, for analysts who ask in SQL.

The raw records are a table of the catalog (``raw.movie_details_raw``). From them, staging models are
published as views in schema ``stg``, intermediate models as views in ``int``, marts as tables in
``marts`` and code lists as tables in ``seed_data``. Everything published together
comes from one run: the files are written first, then the names are pointed at them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import build, marts
from marquee.sources import sinks
from marquee.sources.tables import read_catalog_table

RAW_TABLE = "raw.movie_details_raw"

DIRECTOR_BOX_OFFICE = """
SELECT directed.person_id, people.name, count(*) AS movies, coalesce(sum(facts.revenue), 0) AS revenue
FROM (SELECT DISTINCT person_id, movie_id FROM marts.fct_credits WHERE job = 'Director' AND person_id IS NOT NULL) directed
LEFT JOIN marts.dim_people people ON people.person_id = directed.person_id
LEFT JOIN marts.fct_movies facts ON facts.movie_id = directed.movie_id
GROUP BY directed.person_id, people.name
"""


def schema_of(name: str) -> str:
    """The schema that a model, mart or code list is published in."""
    for prefix, schema in (("stg_", "stg"), ("int_", "int")):
        if name.startswith(prefix):
            return schema
    return "marts" if name in marts.MART_NAMES else "seed_data"


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Point a catalog table at the Parquet files in ``path``, which stay where they are."""
    schema, table = name.split(".")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    if spark.catalog.tableExists(f"`{schema}`.`{table}`"):
        spark.sql(f"ALTER TABLE `{schema}`.`{table}` SET LOCATION '{path}'")
        spark.catalog.refreshTable(f"`{schema}`.`{table}`")
    else:
        spark.sql(f"CREATE TABLE `{schema}`.`{table}` USING parquet LOCATION '{path}'")


def register_view(spark: SparkSession, name: str, path: str) -> None:
    """A lasting view of the Parquet files in ``path``."""
    schema, view = name.split(".")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    spark.sql(f"CREATE OR REPLACE VIEW `{schema}`.`{view}` AS SELECT * FROM parquet.`{path}`")


def publish_models(spark: SparkSession, code_lists: dict[str, DataFrame], folder: str, raw_table: str = RAW_TABLE) -> list[str]:
    """Build every model from a raw catalog table and publish it; the names now to be used in SQL.

    Each run writes to a folder of its own below ``folder``, so queries that read the
    models published before still find their files.
    """
    run = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    lists = build.code_list_tables(code_lists)
    build.write_star(read_catalog_table(spark, raw_table), code_lists, run, run)
    sinks.write_tables(lists, run)
    names = []
    for table in [*marts.STAGING_MODEL_NAMES, *marts.MART_NAMES, *lists]:
        names.append(f"{schema_of(table)}.{table}")
        register = register_view if schema_of(table) in ("stg", "int") else register_table
        register(spark, names[-1], f"{run}/{table}")
    return names


def ask(spark: SparkSession, question: str = DIRECTOR_BOX_OFFICE) -> DataFrame:
    """The result of a SQL query over the published names; by default each director's box office."""
    return spark.sql(question)
