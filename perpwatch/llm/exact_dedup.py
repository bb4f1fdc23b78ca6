"""Exact deduplication of whole texts.

Copies are combined in three stages, each comparing the full normalised text, not only its
digest: within every input split (Spark's partial aggregation), then within salted digest
groups, then over the few salt winners of each digest. No task ever sees more than one row
per split, or one row per salt, of a text that fills a third of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perpwatch.llm.text import SPACE, whole_text


def normalised_text(column: str = "text") -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(whole_text(column), SPACE, " ")


def group_copies(docs: DataFrame, salts: int = 16) -> DataFrame:
    """One row per distinct text: ``digest`` (SHA-256), ``keep_id``, ``group_size``."""
    rows = docs.select(F.col("doc_id"), normalised_text().alias("content")).select(
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"),
        F.unhex(F.sha2("content", 256)).alias("digest"), "content", "doc_id")
    salted = rows.groupBy("digest", "salt", "content").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("copies"))
    return (salted.groupBy("digest", "content")
            .agg(F.min("keep_id").alias("keep_id"), F.sum("copies").alias("group_size"))
            .select("digest", "keep_id", "group_size"))


def mark_copies(docs: DataFrame, salts: int = 16) -> DataFrame:
    """Every document with the one that stands for its text.

    Columns: ``doc_id``, ``keep_id`` (smallest id with an equal text), ``group_size``, ``kept``,
    ``text_sha256`` (hex, of the normalised text). Texts are equal when they are identical after
    each run of ASCII white space becomes one space; a null text equals an empty one. Repeated
    rows each count and each get a row. A row without an id never stands for others: it is kept
    only if no equal text has an id. An empty table gives no rows.
    """
    digests = docs.select("doc_id", F.unhex(F.sha2(normalised_text(), 256)).alias("digest"))
    return digests.join(group_copies(docs, salts), "digest").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
