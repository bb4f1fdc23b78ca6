"""Documents that contain benchmark passages, found by spaced seeds.

A seed is the hash of the words that a fixed mask lets through, so a changed word under a gap of
the mask does not hide a copied passage. Documents and benchmark items that share a seed are
aligned there, and the aligned words are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perpwatch.llm.text import whole_text
from perpwatch.session import materialize

# 1: the word counts, 0: it may differ. Wherever two of 10 to 13 words, or one of 8 or 9, are changed,
# one of these masks fits between the changes.
MASKS = ("11111", "110111", "11001011")
SHORTEST = min(map(len, MASKS))
# Items below this length must be contained word for word.
TOLERANT_FROM = 8


def words_of(column: str = "text") -> Column:
    """Lower-case runs of letters and digits."""
    return F.regexp_extract_all(F.lower(whole_text(column)), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def seeds_of(rows: DataFrame, *keep: str) -> DataFrame:
    """The seeds of all ``words``: ``keep``, ``at`` (where the mask lies) and ``seed``.

    Texts too short for any mask have one seed, of all their words.
    """
    size = F.size("words")
    starts = F.when(size >= SHORTEST, F.sequence(F.lit(0), size - SHORTEST)).when(size > 0, F.array(F.lit(0)))
    hashes = [F.when(F.col("at") + len(mask) <= size, F.xxhash64(
        F.lit(m), *(F.get("words", F.col("at") + i) for i, c in enumerate(mask) if c == "1"))) for m, mask in enumerate(MASKS)]
    whole = F.when(size < SHORTEST, F.xxhash64(F.lit(len(MASKS)), "words"))
    return rows.select(*keep, "words", F.explode(starts).alias("at")).select(
        *keep, "at", F.explode(F.array(*hashes, whole)).alias("seed")).where("seed is not null")


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 13, least_share: float = 0.8) -> DataFrame:
    """Pairs of documents and benchmark items with a passage in common.

    A shared seed aligns a document with an item. Then all aligned words are compared: ``least_share`` of
    some ``window`` neighbouring words (of all words, in a shorter item) must be equal. Columns:
    ``doc_id``, ``item_id``, ``equal_words`` (the most in one alignment), ``position`` (first such word of the document).

    Case, punctuation and white space do not matter. Items of 5 to 7 words must be contained
    unchanged; shorter ones are everyday phrases, so they only match a document that says nothing
    else. Null texts and texts without words match nothing. Repeated rows give one pair; empty tables give none.
    """
    texts = docs.select("doc_id", whole_text().alias("text"))
    items = benchmark.select("item_id", words_of().alias("item_words")).distinct()
    seeds = seeds_of(items.select("item_id", F.col("item_words").alias("words"), F.size("item_words").alias("length")), "item_id", "length")
    aligned = seeds_of(texts.select("doc_id", words_of().alias("words")), "doc_id").join(seeds.withColumnRenamed("at", "item_at"), "seed").select(
        "doc_id", "item_id", "length", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    # Once written, its size is known, and Spark need not shuffle the texts if it is small.
    aligned = materialize(aligned, "aligned-passages")

    # Only the part of the document that lies beside the item travels on.
    beside = F.slice("words", F.greatest("shift", F.lit(0)) + 1, F.col("length"))
    matched = texts.join(aligned, "doc_id", "left_semi").select("doc_id", words_of().alias("words"))
    parts = matched.join(aligned, "doc_id").select("doc_id", "item_id", "length", "shift", beside.alias("beside"))
    length = F.size("item_words")
    needed = F.when(length < TOLERANT_FROM, length).otherwise(F.ceil(F.least(F.lit(window), length) * least_share)).cast("int")
    same = F.filter(F.sequence(F.lit(0), length - 1), lambda i: F.get("item_words", i) == F.get(
        "beside", i + F.least("shift", F.lit(0))))
    compared = parts.join(items.withColumn("needed", needed), "item_id").where(F.col("length") == length).withColumn("same", same)
    close = F.exists(F.transform("same", lambda at, i: F.get("same", i + F.col("needed") - 1) - at), lambda width: width < window)
    alone = (length >= SHORTEST) | (F.size("beside") == length)
    return compared.where(close & alone).groupBy("doc_id", "item_id").agg(
        F.max(F.size("same")).cast("int").alias("equal_words"), F.min(F.col("shift") + F.get("same", F.lit(0))).alias("position"))
