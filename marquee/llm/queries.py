"""The operators applied to whole tables: each query takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    bpe, clusters, language, mixing, nearest, passages, periodic, perplexity, quality, repeats, secrets, shingle_join, token_counts,
)
from marquee.llm.tables import read_table

BASE_KINDS = ("assign", "access", "hex")
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"
#: Texts with more tokens do not fit the model's context.
CONTEXT_TOKENS = 512


def vocabulary(spark: SparkSession, folder: str | None = None) -> dict[bytes, int]:
    """The multilingual byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return bpe.read_ranks(spark, os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the secrets of the three base kinds, counted and as a digest, and all spans found."""
    found = secrets.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"), keep_text=False)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(secrets.spans_text(base), 256).alias("base_sha256"),
        secrets.spans_text(F.col("secrets")).alias("spans"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of tokens, and digests of the ids and of the text decoded from them."""
    return bpe.token_digests(read_table(spark, folder, "documents"), vocabulary(spark))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    return nearest.most_similar(read_table(spark, folder, "embeddings"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a mix in which no source is read more than four times as often as another."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs, most_passes=4.0, keep_text=False)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language as predicted by a network that never saw a fourth of the documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language.identify(docs.select("doc_id", "text"), docs.where(~held_out), keep_text=False)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document what 200-byte strings that occur elsewhere leave of it, as a digest."""
    cut = repeats.drop_repeated_bytes(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return passages.drop_repeated_passages(read_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its number of shingles and the smallest document it is linked with."""
    return shingle_join.link_similar(read_table(spark, folder, "documents"))


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its perplexity under a model of the trusted documents, and whether its language's limit keeps it."""
    return perplexity.score_texts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its text measures, its resemblance to trusted documents and the verdict of the rules."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = quality.apply_rules(docs, read_table(spark, folder, "labels"), keep_text=False)
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document its periodic runs, the one repeated most often, and the text without repetitions, as digests."""
    found = periodic.collapse_runs(docs.select("doc_id", "text"), keep_text=False)
    # Runs come by start, then period, so only a greater exponent replaces the best so far; both sides are whole numbers.
    top = F.reduce(F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))), F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    best = found.withColumn("top", top)
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def token_lengths(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per document its bytes and tokens, and whether it is too long for the context.

    ``tokenizers`` is the folder with the tokenizer's definition, by default the one that TOKENIZER_DIR names.
    """
    definition = token_counts.read_definition(spark, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER))
    found = token_counts.count_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), definition, keep_text=False)
    return found.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's cluster and distance, with what describes the cluster."""
    found = clusters.cluster_vectors(read_table(spark, folder, "embeddings"))
    described = [(c, apart, sum(found.inertia), ",".join(map(str, centroid)))
                 for c, (apart, centroid) in enumerate(zip(found.inertia, found.centroids))]
    summary = spark.createDataFrame(described, "cluster int, cluster_inertia long, inertia long, centroid string")
    return found.members.join(summary, "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))
