"""Stored tables, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perpwatch.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table of ``tables_dir`` (``<name>.parquet``) with its explicit schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> list[str]:
    """Expose DataFrames under plain view names for SQL and BI users."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)
