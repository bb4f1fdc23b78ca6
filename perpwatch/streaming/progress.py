"""State that foreachBatch jobs keep between batches, stored so a re-run batch is idempotent.

A state is a small table that each batch replaces. The newest few are kept in a ring of folders, so a batch
that runs again still finds the state before it, readers aren't disturbed, and the files don't pile up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from perpwatch.sources.sinks import PARTITION_COLUMNS, exists, with_time_partitions

RING = 8
HIGHEST_TIME = StructType([StructField("max_us", LongType())])


def save_state(df: DataFrame, path: str, batch_id: int, one_file: bool = True) -> None:
    """Stores a table as the state after ``batch_id``.

    In one file, other readers see all of a state or none; a large state that only its stream reads needs no such care.
    """
    rows = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    (rows.coalesce(1) if one_file else rows).write.mode("overwrite").parquet(f"{path}/ring={batch_id % RING}")


def load_state(spark: SparkSession, path: str, schema: StructType, before: int | None = None) -> DataFrame:
    """The newest state, or the one before a batch; no rows if there is none."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(StructType([*schema.fields, StructField("batch_id", LongType())])).parquet(path)
    if before is not None:
        stored = stored.where(F.col("batch_id") < before)
    newest = stored.agg(F.max("batch_id")).first()[0]
    return stored.where(F.col("batch_id") == newest).select(*schema.names)


def carry_before(spark: SparkSession, path: str, batch_id: int) -> int | None:
    """Highest event time (epoch micros) met by batches before ``batch_id``."""
    row = load_state(spark, path, HIGHEST_TIME, before=batch_id).first()
    return None if row is None else row[0]


def record(spark: SparkSession, path: str, batch_id: int, max_us: int | None) -> None:
    """Stores the highest event time met up to this batch."""
    save_state(spark.createDataFrame([(max_us,)], HIGHEST_TIME), path, batch_id)


def last_finished(spark: SparkSession, path: str) -> int | None:
    """The highest batch that has recorded its state, which it does last; all earlier ones are complete too."""
    if not exists(spark, path):
        return None
    return spark.read.schema("batch_id long").parquet(path).agg(F.max("batch_id")).first()[0]


def batch_max_us(rows: DataFrame, ts: str = "ts") -> int | None:
    return rows.agg(F.max(F.unix_micros(F.col(ts)))).first()[0]


def write_batch_partition(df: DataFrame, path: str, batch_id: int, ts: str | None = None) -> None:
    """Writes a batch's rows under ``batch_id=<id>``, replacing an earlier run of it.

    With ``ts`` the rows are also partitioned by UTC date and hour first
    (``dt=/hr=/batch_id=``), so readers can prune by time; a re-run still replaces
    exactly the partitions of its own batch. Rows of an hour are brought together, so a batch leaves few files.
    """
    cols = ["batch_id"]
    out = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    if ts is not None:
        out = with_time_partitions(out, ts).hint("rebalance", *PARTITION_COLUMNS)
        cols = [*PARTITION_COLUMNS, "batch_id"]
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path))
