"""Full builds: write the star (and the models behind it) and check what was written.

The newest-record step is computed once and kept for the duration of a
build; every model is then a cheap projection or aggregate of it. Marts are
written in parallel, each as a full replacement. Checks run over the written
tables, whose plans are plain Parquet scans, rather than over the lineage
that produced them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.checks import run_checks_concurrently
from marquee.plans import marts, quality, staging
from marquee.session import shared_folder
from marquee.sources import sinks


def code_list_tables(code_lists: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {"genre_codes": code_lists["genres"], "country_codes": code_lists["countries"],
            "language_codes": code_lists["languages"]}


def write_star(raw: DataFrame, code_lists: dict[str, DataFrame], mart_folder: str,
               model_folder: str | None = None, reliable: bool = False) -> dict[str, int]:
    """Write the eleven marts to ``mart_folder`` (and staging models to ``model_folder`` if given).

    The newest-record step carries whole payloads. It is computed once: kept in memory and on local
    disk by default (lost blocks are recomputed from the raw scan), or with
    ``reliable=True`` checkpointed to the shared checkpoint folder, which cuts
    the lineage so a lost executor costs no recomputation of the aggregate.
    Returns rows written per table.
    """
    newest = staging.latest_movie_records(raw)
    if reliable:
        shared_folder(raw.sparkSession)
        latest = newest.checkpoint(eager=True)
    else:
        latest = sinks.materialize(newest)
    try:
        models = marts.staging_models(raw, latest)
        built = marts.marts_from_models(models, code_lists)
        counts = sinks.write_tables(built, mart_folder)
        if model_folder:
            counts.update(sinks.write_tables({m: models[m] for m in marts.STAGING_MODEL_NAMES}, model_folder))
    finally:
        if not reliable:
            latest.unpersist()
    return counts


def check_written(spark: SparkSession, code_lists: dict[str, DataFrame], mart_folder: str,
                  model_folder: str) -> DataFrame:
    """The 103-check report over written marts, written staging models and the code lists."""
    models = sinks.read_tables(spark, model_folder, marts.STAGING_MODEL_NAMES)
    tables = {
        **code_list_tables(code_lists),
        **models,
        **sinks.read_tables(spark, mart_folder, marts.MART_NAMES),
    }
    return run_checks_concurrently(spark, quality.SUITE, tables)


def build_and_check(spark: SparkSession, raw: DataFrame, code_lists: dict[str, DataFrame], mart_folder: str,
                    model_folder: str) -> tuple[dict[str, int], DataFrame]:
    """Write marts and models, then check them; (rows written per table, report)."""
    counts = write_star(raw, code_lists, mart_folder, model_folder)
    return counts, check_written(spark, code_lists, mart_folder, model_folder)
