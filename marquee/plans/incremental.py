"""Keep a published star schema up to date without rebuilding it.

Newly landed records touch some movies. Only their newest records are read again, and
only their rows are replaced in the marts keyed by movie. People and companies depend
on all their entries, so those that a touched movie names, before or after, are derived again from the
stored credits and company entries; nothing else is recomputed. Each table that changed is
written as a new version, and one small record then names the new versions together,
so readers never see a half-updated star and a stopped run is simply repeated.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans import marts, staging
from marquee.sources import sinks

CODE_LIST_MARTS = ["dim_genres", "dim_countries", "dim_languages"]
#: Models that people and companies are derived from; published beside the marts.
SOURCES = {"dim_people": ("int_credits", "person_id"), "dim_companies": ("int_movie_companies", "company_id")}
MOVIE_TABLES = [name for name in marts.MART_NAMES if name not in CODE_LIST_MARTS and name not in SOURCES]
MOVIE_TABLES += [model for model, _ in SOURCES.values()]
#: A mean that may be rounded either way at exact halves is no change of a person.
NOT_COMPARED = {"dim_people": ["popularity"]}
RECORD = "published_at TIMESTAMP, name STRING, path STRING"


def publish(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> dict[str, int]:
    """Write new versions of some tables, then make them current together; rows written per table."""
    folder, now = folder.rstrip("/"), datetime.datetime.now(datetime.timezone.utc)
    version = f"{folder}/versions/{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    counts = sinks.write_tables(tables, version)
    record = spark.createDataFrame([(now, name, f"{version}/{name}") for name in tables], RECORD)
    record.coalesce(1).write.mode("append").json(f"{folder}/published")
    return counts


def current(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The current version of every published table; empty before the first publish."""
    try:
        record = spark.read.schema(RECORD).json(f"{folder.rstrip('/')}/published")
    except AnalysisException:
        return {}
    newest = record.groupBy("name").agg(F.max_by("path", "published_at").alias("path")).collect()  # one row a table
    return {row["name"]: spark.read.parquet(row["path"]) for row in newest}


def publish_star(spark: SparkSession, raw: DataFrame, code_lists: dict[str, DataFrame], folder: str) -> dict[str, int]:
    """Build all marts from ``raw`` and publish them with the models that later refreshes need."""
    latest = sinks.materialize(staging.latest_movie_records(raw))
    try:
        models = marts.staging_models(raw, latest)
        kept = {model: models[model] for model, _ in SOURCES.values()}
        return publish(spark, {**marts.marts_from_models(models, code_lists), **kept}, folder)
    finally:
        latest.unpersist()


def rows_of(table: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``table`` whose value is in the one column of ``keys`` (or isn't: "left_anti"); nulls are equal."""
    name = keys.columns[0]
    marked = table.withColumn("_key", F.struct(name))  # structs are equal where their nulls are
    return marked.join(keys.select(F.struct(name).alias("_key")).distinct(), "_key", how).drop("_key")


def paired(old: DataFrame, new: DataFrame) -> tuple[int, int, int]:
    """How many rows two tables share, each paired once, and how many are left in the old and the new one."""
    sides = old.select("*", F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        new.select("*", F.lit(0).alias("_old"), F.lit(1).alias("_new")))
    counts = sides.groupBy(*old.columns).agg(F.sum("_old").alias("o"), F.sum("_new").alias("n"))
    total = counts.agg(F.sum(F.least("o", "n")), F.sum("o"), F.sum("n")).first()
    both, before, after = (int(x or 0) for x in total)
    return both, before - both, after - both


def refresh_star(spark: SparkSession, raw: DataFrame, later: DataFrame, folder: str) -> DataFrame:
    """Apply the ``later`` rows of ``raw`` to the star published in ``folder``; what changed, per mart.

    ``raw`` holds all landed records, the later ones included. Afterwards every mart equals a full
    rebuild. One row per mart: ``added`` and ``removed`` rows, and those ``unchanged``;
    equal old and new rows are paired once each. Tables without a change keep their
    version, so applying the same records again writes nothing.
    """
    before = current(spark, folder)
    touched = sinks.materialize(later.select("movie_id").distinct())
    latest = sinks.materialize(staging.latest_movie_records(raw.join(touched, "movie_id", "left_semi")))
    kept_frames = [touched, latest]
    try:
        models = marts.staging_models(raw, latest)
        fresh = {name: frame for name, frame in {**marts.model_marts(models), **models}.items() if name in MOVIE_TABLES}
        gone = {name: rows_of(before[name], touched) for name in MOVIE_TABLES}
        whole = {name: rows_of(before[name], touched, "left_anti").unionByName(fresh[name]) for name in MOVIE_TABLES}
        for mart, (model, key) in SOURCES.items():
            named = sinks.materialize(gone[model].select(key).union(fresh[model].select(key)).distinct())
            kept_frames.append(named)
            fresh[mart] = getattr(marts, mart)(rows_of(whole[model], named))
            gone[mart] = rows_of(before[mart], named)
            whole[mart] = rows_of(before[mart], named, "left_anti").unionByName(fresh[mart])

        changes, changed = {}, {}
        for name in whole:
            compared = [c for c in before[name].columns if c not in NOT_COMPARED.get(name, [])]
            changes[name] = paired(gone[name].select(compared), fresh[name].select(compared))[1:]
            if any(changes[name]) or (name in NOT_COMPARED and any(paired(gone[name], fresh[name])[1:])):
                changed[name] = whole[name]
        counts = {name: before[name].count() for name in marts.MART_NAMES}
        if changed:
            publish(spark, changed, folder)
    finally:
        for frame in kept_frames:
            frame.unpersist()
    report = []
    for name in marts.MART_NAMES:
        removed, added = changes.get(name, (0, 0))
        report.append((name, added, removed, counts[name] - removed))
    return spark.createDataFrame(report, "mart STRING, added BIGINT, removed BIGINT, unchanged BIGINT")
