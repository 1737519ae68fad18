"""Spark session defaults and the shared output folder.

Jobs that write tables (marts, landed titles, code-list CSV files, stream
state) put them under the shared folder the cluster names in
``spark.checkpoint.dir``. That folder must be visible to every executor, so
it is never a machine-local temporary directory on a cluster; only a local
session (tests, a laptop) gets a private temporary folder when none is set.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, adaptive execution with
# runtime broadcast conversion, partition coalescing and skew-join splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "marquee", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    Read from ``spark.checkpoint.dir`` (or a checkpoint directory already set on
    the context). Only a local-mode session without one gets a fresh private
    folder, which is then also registered as its checkpoint directory.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="marquee-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")
