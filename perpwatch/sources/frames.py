"""Landed venue frames, read in batch or as a stream with their explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perpwatch.schemas import FRAMES


def read_frames(spark: SparkSession, path: str, streaming: bool = False,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Frames landed as parquet under ``path`` (seq, venue, received_at, payload).

    As a stream, files are taken in landing order, ``max_files_per_trigger`` at a time.
    """
    if not streaming:
        return spark.read.schema(FRAMES).parquet(path)
    reader = spark.readStream.schema(FRAMES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
