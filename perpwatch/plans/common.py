"""Shared pieces of the jobs: table access and default report times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perpwatch.sources.tables import read_table
from perpwatch.session import new_location

# Default evaluation times of the jobs (UTC) when the caller gives none.
REPORT_AS_OF = "2026-03-02 18:00:00"
RULE_PASS_AS_OF = "2026-03-02 12:00:30"
RANGE_START = "2026-03-02 06:00:00"
RANGE_END = "2026-03-02 07:00:00"
SLICE_START = "2026-03-02 05:00:00"
SLICE_END = "2026-03-02 11:00:00"


class Tables:
    """Lazy access to the stored tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.dir, name)


def output_path(spark: SparkSession, name: str) -> str:
    return new_location(spark, name)
