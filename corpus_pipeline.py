"""Prepare a corpus for training: filter, deduplicate, mask secrets, mix sources, tokenize.

Each stage takes a session, the documents its predecessor kept and the folder of the
landed tables, and returns a DataFrame. Between stages the documents are written as
Parquet and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import bpe, mixing, quality, secrets, shingle_join
from marquee.llm.queries import vocabulary
from marquee.llm.tables import read_table, written
from marquee.session import shared_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.apply_rules(docs, read_table(spark, sf_dir, "labels")).where("kept").select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of similar documents the one with the smallest id; any id goes before none.

    Ids may be null or repeated, so rows are told apart by a number of their own. It
    is written with them, as it would not be the same each time it is computed.
    """
    rows = written(docs.withColumn("_row_", F.monotonically_increasing_id()))
    groups = shingle_join.link_similar(rows, "_row_").join(rows.select("_row_", "doc_id"), "_row_")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row_")
    first = groups.groupBy("component_id").agg(F.min(order).alias("first")).select("first._row_")
    return rows.join(first, "_row_", "left_semi").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, those of small sources up to twice, in the order of the mix."""
    # Rows with the same id share a place; their texts put them in order and let them go to several tasks.
    return mixing.mix_sources(docs, most_passes=2.0).orderBy("place", F.xxhash64("text")).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    found = bpe.encode(docs, vocabulary(spark), keep_text=False)
    return found.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality_rules", keep_good),
    ("similar_documents", keep_one_of_similar),
    ("secrets", mask_secrets),
    ("source_mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is a new folder under the shared one."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
