"""Quality-gated publishing of the star schema.

Each run writes its marts to a new version folder, checks the written marts
(and the staging models they came from) with the declared suite, and only
then records the version as current. A run with any error-severity failure
leaves the current version untouched, so readers keep the previous marts.

The record of published versions is append-only: publishing adds one row
(version, published_at) and the current version is the newest row, so a
reader never sees a missing or half-written pointer.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans import build, marts, quality
from marquee.sources import sinks

VERSIONS_SCHEMA = "version STRING, published_at TIMESTAMP"


def current_version(spark: SparkSession, folder: str) -> str | None:
    """The newest published version, or None before the first publish."""
    try:
        record = spark.read.schema(VERSIONS_SCHEMA).json(f"{folder.rstrip('/')}/published")
        newest = record.orderBy(F.col("published_at").desc(), F.col("version").desc()).limit(1).collect()
    except AnalysisException:
        return None
    return newest[0]["version"] if newest else None


def read_published(spark: SparkSession, folder: str) -> dict[str, DataFrame] | None:
    """The current published marts by name, or None before the first publish."""
    version = current_version(spark, folder)
    if version is None:
        return None
    return sinks.read_tables(spark, f"{folder.rstrip('/')}/versions/{version}", marts.MART_NAMES)


def gated_publish(spark: SparkSession, raw: DataFrame, code_lists: dict[str, DataFrame], folder: str,
                  version: str | None = None) -> DataFrame:
    """Build, stage, check and (when clean of errors) publish the marts.

    Returns one row: version, published, checks, errored, warned and the
    version current after the run.
    """
    folder = folder.rstrip("/")
    now = datetime.datetime.now(datetime.timezone.utc)
    version = version or f"{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    _, report = build.build_and_check(
        spark, raw, code_lists, f"{folder}/versions/{version}", f"{folder}/checked/{version}"
    )
    outcome = quality.suite_outcome(report).first()
    published = outcome["errored"] == 0
    if published:
        (spark.createDataFrame([(version, now)], VERSIONS_SCHEMA)
         .coalesce(1).write.mode("append").json(f"{folder}/published"))
    return spark.createDataFrame(
        [(version, published, int(outcome["checks"]), int(outcome["errored"]), int(outcome["warned"]),
          current_version(spark, folder))],
        "version STRING, published BOOLEAN, checks BIGINT, errored BIGINT, warned BIGINT, current_version STRING",
    )
