"""Runnable jobs over a folder of tables: each applies one operator to all documents."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perpwatch.llm import (
    decontaminate, exact_dedup, pii, quality, repeats, resharding, simhash, token_counts, toxicity, whitening)
from perpwatch.llm.text import id_fold, read_documents

TOKEN_LIMIT = 4096
LIKELY = 0.3


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")


def with_decision(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LIKELY).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_documents(spark, tables_dir), words_in_shingle=3, reach=3)


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of all with an equal text."""
    return exact_dedup.mark_copies(read_documents(spark, tables_dir))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind and all positions."""
    found = pii.find_personal_data(read_documents(spark, tables_dir))
    return found.select("doc_id", *(pii.count_kind("base", k).alias(f"n_{k.name}") for k in pii.BASE), F.sha2(pii.span_text("base"), 256).alias("base_sha256"),
                        pii.span_text("spans").alias("spans"))


def token_counts_by_document(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed the context of 4,096."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts.count_tokens(
        read_documents(spark, tables_dir), os.path.join(folder, "piece_bpe_32k.model")
    ).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain passages of benchmark items."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return decontaminate.find_leaks(read_documents(spark, tables_dir), benchmark)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    held_out = id_fold("doc_id", 5) == 0
    return with_decision(quality.score_quality(
        read_documents(spark, tables_dir), read_labels(spark, tables_dir), "quality", ~held_out), held_out)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    held_out = id_fold("doc_id", 4) == 2
    return with_decision(toxicity.score_toxicity(
        read_documents(spark, tables_dir), read_labels(spark, tables_dir), "toxic", ~held_out), held_out)


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    left = repeats.remove_repeats(read_documents(spark, tables_dir), length=100)
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal size."""
    return resharding.balance_shards(read_documents(spark, tables_dir), shards=24)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the 32 leading principal components, scaled to variance 1."""
    return whitening.whiten(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"), components=32)
