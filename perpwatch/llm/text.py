"""Shared text conventions: a word is a run of characters other than ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, with null counted as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def id_fold(column: str, folds: int) -> Column:
    """A stable fold number from an id: the CRC-32 of its decimal text, modulo ``folds``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % F.lit(folds)
