"""Small helpers for joins, stored intermediate results and corpus-wide counts."""

from __future__ import annotations

import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import shared_folder

#: Up to this many ids (8 bytes each) go to every executor; beyond it both sides are shuffled.
MOST_SENT_IDS = 4_000_000


def stored(frame: DataFrame) -> DataFrame:
    """The frame written once to the shared checkpoint folder, so lost executors never cost its work again."""
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(frame.sparkSession))
    return frame.checkpoint()


#: Lets Spark remove the shuffle files of a query once its result is there.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: The folder of each table that ``written`` made and that is still in use.
_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def written(frame: DataFrame) -> DataFrame:
    """The frame written once as a compressed table in the shared folder, and read from there.

    The shuffle files behind it are removed at once, as nothing reads them again.
    """
    spark = frame.sparkSession
    path = f"{shared_folder(spark)}/table-{uuid.uuid4().hex}"
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    table = spark.read.schema(frame.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that ``written`` made, once their successors are written; nothing may read them again."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def flag_members(docs: DataFrame, ids: DataFrame, key: str, name: str) -> DataFrame:
    """``docs`` with a boolean column ``name``: whether its ``key`` is in the one column of ``ids``."""
    ids = ids.toDF(key).where(F.col(key).isNotNull()).distinct().withColumn(name, F.lit(True))
    if ids.count() <= MOST_SENT_IDS:
        ids = F.broadcast(ids)
    return docs.drop(name).join(ids, key, "left").withColumn(name, F.coalesce(name, F.lit(False)))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
