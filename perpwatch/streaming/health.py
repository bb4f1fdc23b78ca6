"""Hourly ingestion counts over the raw streams with bounded lateness, and scheduled
freshness checks that raise dead feeds even when nothing arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from perpwatch.functions.time import MICROS_PER_MINUTE, micros
from perpwatch.operators import reports as R
from perpwatch.sources.sinks import exists, read_written
from perpwatch.streaming import progress
from perpwatch.streaming.lateness import is_late, with_prior_max
from perpwatch.streaming.latest import read_latest
from perpwatch.streaming.timer import Timer, every
from perpwatch.session import materialize


def count_batch(root: str, feed: str, lateness_minutes: int = 10, bucket_minutes: int = 60):
    """foreachBatch function: counts on-time rows per venue and bucket for one feed."""
    lateness_us = lateness_minutes * MICROS_PER_MINUTE
    bucket_us = bucket_minutes * MICROS_PER_MINUTE

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prog = f"{root}/progress/feed={feed}"
        carry = progress.carry_before(spark, prog, batch_id)
        batch = materialize(batch, path=f"{root}/_stage/{feed}")
        bucket_start = micros("ts") - F.pmod(micros("ts"), F.lit(bucket_us))
        on_time = with_prior_max(batch, carry).where(~is_late(bucket_start + F.lit(bucket_us), lateness_us))
        counts = on_time.groupBy("venue", F.timestamp_micros(bucket_start).alias("bucket_start")).agg(
            F.count(F.lit(1)).alias("rows"))
        progress.write_batch_partition(counts, f"{root}/counts/feed={feed}", batch_id)
        batch_max = progress.batch_max_us(batch)
        high = max([v for v in (carry, batch_max) if v is not None], default=None)
        progress.record(spark, prog, batch_id, high)

    return run


def start_count_stream(rows: DataFrame, root: str, feed: str, trigger: dict | None = None,
                       lateness_minutes: int = 10) -> StreamingQuery:
    writer = (rows.writeStream.foreachBatch(count_batch(root, feed, lateness_minutes))
              .option("checkpointLocation", f"{root}/_checkpoint/{feed}"))
    return writer.trigger(**(trigger or {"processingTime": "60 seconds"})).start()


COUNTS = "venue string, bucket_start timestamp, rows long, feed string, batch_id long"


def read_ingestion_health(spark: SparkSession, root: str) -> DataFrame:
    """Trades and quotes per venue and bucket, summed over all batches of both feeds."""
    path = f"{root}/counts"
    counts = spark.read.schema(COUNTS).parquet(path) if exists(spark, path) else spark.createDataFrame([], COUNTS)
    return counts.groupBy("venue", "bucket_start").agg(
        F.sum(F.when(F.col("feed") == "trades", F.col("rows")).otherwise(0)).cast("long").alias("trades"),
        F.sum(F.when(F.col("feed") == "quotes", F.col("rows")).otherwise(0)).cast("long").alias("quotes"))


DEAD_FEEDS = StructType([
    StructField("checked_at", TimestampType()), StructField("venue", StringType()), StructField("symbol", StringType()),
    StructField("feed", StringType()), StructField("last_ts", TimestampType()), StructField("age_ms", LongType())])


def read_dead_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Dead feeds raised by all checks so far (an empty table before any was raised)."""
    return read_written(spark, f"{root}/dead_feeds", DEAD_FEEDS).select(*DEAD_FEEDS.names)


def start_freshness_checks(spark: SparkSession, latest_trades: str, latest_quotes: str, root: str, seconds: int = 60,
                           silence_minutes: int = 5, **schedule) -> Timer:
    """Checks feed ages every ``seconds`` and writes those silent for over ``silence_minutes``.

    Reads only the newest row of each market and feed (``latest.start_latest_stream``), never the history. See
    ``timer.every`` for ``schedule``.
    """
    def check(session: SparkSession, as_of, run: int) -> None:
        ages = R.data_freshness(read_latest(session, latest_trades), read_latest(session, latest_quotes), as_of)
        dead = ages.where(F.col("age_ms") > silence_minutes * 60_000).withColumn("checked_at", as_of)
        progress.write_batch_partition(dead.select(*DEAD_FEEDS.names), f"{root}/dead_feeds", run, ts="checked_at")

    return every(spark, seconds, check, f"{root}/_checkpoint", **schedule)
