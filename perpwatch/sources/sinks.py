"""Writers for the raw tables, the feature table and the event log.

Parquet has no MERGE, so keyed writes replace whole time partitions: the feature
table is partitioned by date and hour, and an upsert rewrites only the partitions its
updates touch. The event log is append-only; an append first drops events already
present, so a retried append adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from perpwatch.functions.time import MICROS_PER_HOUR, micros
from perpwatch.session import materialize

PARTITION_COLUMNS = ["dt", "hr"]


def with_time_partitions(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Adds ``dt`` (UTC date text) and ``hr`` (UTC hour) partition columns, in any session time zone."""
    hours = F.floor(micros(ts) / F.lit(MICROS_PER_HOUR))
    return (df.withColumn("dt", F.date_from_unix_date(F.floor(hours / 24).cast("int")).cast("string"))
              .withColumn("hr", F.pmod(hours, F.lit(24)).cast("int")))


def without_partitions(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in PARTITION_COLUMNS if c in df.columns])


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table that a job writes under time partitions, with ``dt`` and ``hr``; no rows if nothing was written yet."""
    if not exists(spark, path):
        return spark.createDataFrame([], partitioned_schema(schema))
    return spark.read.schema(partitioned_schema(schema)).parquet(path)


def read_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table that a job writes under time partitions; no rows if nothing was written yet."""
    return without_partitions(read_partitioned(spark, path, schema))


def partitioned_schema(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("dt", StringType()), StructField("hr", IntegerType())])


def in_touched_partitions(df: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of the time-partitioned ``df`` in the date and hour partitions that ``rows`` has rows in.

    The dates, few in any batch, reach the scan as literals, so other days are not listed or read.
    """
    touched = rows.select(*PARTITION_COLUMNS).distinct()
    dates = [r.dt for r in touched.select("dt").distinct().collect() if r.dt is not None]
    return df.where(F.col("dt").isin(dates)).join(touched, PARTITION_COLUMNS, "left_semi")


def scan_hours(df: DataFrame, start_us: int, end_us: int) -> DataFrame:
    """Rows of a time-partitioned table from the hours that [start, end] touches; others aren't listed or read."""
    hours = range(start_us // MICROS_PER_HOUR, end_us // MICROS_PER_HOUR + 1)
    wanted = F.lit(False)
    for hour in hours:
        day = (dt.date(1970, 1, 1) + dt.timedelta(days=hour // 24)).isoformat()
        wanted = wanted | ((F.col("dt") == day) & (F.col("hr") == hour % 24))
    return df.where(wanted)


def append_partitioned(df: DataFrame, path: str, ts: str = "ts") -> None:
    """Appends rows to a table partitioned by UTC date and hour, without dedup.

    Rows are brought together by hour first, so a write makes few files; a large hour is split.
    """
    (with_time_partitions(df, ts).hint("rebalance", *PARTITION_COLUMNS).sortWithinPartitions("venue", "symbol", ts)
     .write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(path))


def overwrite_partitions(df: DataFrame, path: str, ts: str = "ts") -> None:
    """Replaces exactly the date/hour partitions that ``df`` has rows in.

    For minute-grained tables (one row per market-minute) an hour partition is small,
    so rows are clustered by partition first and each partition is written as one file.
    """
    (with_time_partitions(df, ts).repartition(*PARTITION_COLUMNS).sortWithinPartitions("venue", "symbol", ts)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITION_COLUMNS).parquet(path))


def merge_by_key(existing: DataFrame, updates: DataFrame, key: list[str]) -> DataFrame:
    """Existing rows whose key is not updated, plus every update row (NULLs included)."""
    kept = existing.join(updates.select(*key), key, "left_anti")
    return kept.unionByName(updates.select(*existing.columns))


def upsert_partitions(spark: SparkSession, updates: DataFrame, path: str,
                      key: tuple[str, ...] = ("ts", "venue", "symbol")) -> None:
    """Upserts ``updates`` into the partitioned table at ``path``; they are computed once.

    Only the partitions the updates touch are read, merged and rewritten; others are
    untouched. The merged partitions are checkpointed before the overwrite, since the
    write replaces the very files they are read from.
    """
    updates = materialize(with_time_partitions(updates), "updates")
    if not exists(spark, path):
        (updates.repartition(*PARTITION_COLUMNS).sortWithinPartitions("venue", "symbol", "ts")
         .write.mode("overwrite").partitionBy(*PARTITION_COLUMNS).parquet(path))
        return
    stored = spark.read.schema(updates.schema).parquet(path)
    in_touched = in_touched_partitions(stored, updates)
    merged = materialize(merge_by_key(in_touched, updates.select(*in_touched.columns), list(key)), "merged")
    (merged.repartition(*PARTITION_COLUMNS).sortWithinPartitions("venue", "symbol", "ts")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITION_COLUMNS).parquet(path))


def append_new_events(spark: SparkSession, events: DataFrame, path: str,
                      key: tuple[str, ...] = ("ts", "rule_id", "venue", "symbol")) -> int:
    """Appends events whose key is not yet in the log at ``path``; returns how many.

    Only log partitions of the events' own hours are scanned for the check.
    """
    fresh = materialize(events, "new_events")
    if exists(spark, path):
        stored = spark.read.schema(partitioned_schema(events.schema)).parquet(path)
        logged = in_touched_partitions(stored, with_time_partitions(fresh))
        fresh = materialize(fresh.join(logged.select(*key).distinct(), list(key), "left_anti"), "new_events")
    appended = fresh.count()
    if appended:
        append_partitioned(fresh, path)
    return appended
