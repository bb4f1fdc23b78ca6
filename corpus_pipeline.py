"""Prepares documents for training: filters, deduplicates, decontaminates and mixes them.

Each stage is ``(name, function)``; the function takes the session, the documents that the stage before
it kept, and the folder of tables, and returns what it keeps. ``run`` writes every stage to the
shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perpwatch.llm import decontaminate, exact_dedup, mixing, simhash, toxicity
from perpwatch.llm.queries import LIKELY, read_labels
from perpwatch.llm.text import id_fold, read_documents
from perpwatch.session import materialize


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is not among ``ids`` (column ``doc_id``)."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that are likely toxic."""
    scored = toxicity.score_toxicity(docs, read_labels(spark, tables_dir), "toxic", id_fold("doc_id", 4) != 2)
    return without(docs, scored.where(F.col("score") >= LIKELY))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each text, and one row of each document."""
    return without(docs, exact_dedup.mark_copies(docs).where(~F.col("kept"))).dropDuplicates(["doc_id", "text"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    groups = simhash.near_duplicates(docs, words_in_shingle=3, reach=3)
    return without(docs, groups.where(F.col("doc_id") != F.col("component_id")))


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that contain benchmark passages."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return without(docs, decontaminate.find_leaks(docs, benchmark))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents in training order, repeated as their source's weight asks, with their ``position``."""
    return mixing.in_training_order(docs, mixing.schedule_documents(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact deduplication", drop_copies),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder of tables."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
