"""Minute features from a quote stream: each minute is revised while quotes of it
arrive on time, and frozen once a quote three minutes past its end has been seen.

Every micro-batch (foreachBatch):
  1. drops late quotes (arrival-order lateness, see ``lateness``);
  2. reduces the rest to each market-minute's last quote and merges them with the
     stored last quotes of the same hours;
  3. rewrites those hours, and only those, in the tables of last quotes and of features;
  4. records the batch's highest quote time, which the next batch starts from.
Each step is idempotent, so a batch re-run after a restart changes nothing, and the
stream checkpoint keeps the source position.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType, TimestampType

from perpwatch.functions.metrics import freshness_at_close, quote_metric_columns
from perpwatch.functions.time import MICROS_PER_MINUTE, micros
from perpwatch.operators.features import QUOTE_VALUES, last_quote_per_minute
from perpwatch.schemas import FEATURE_COLUMNS, FEATURES_1M, RAW_BOOK_L1
from perpwatch.sources.sinks import (
    in_touched_partitions, overwrite_partitions, read_partitioned, with_time_partitions, without_partitions)
from perpwatch.streaming import progress
from perpwatch.streaming.lateness import is_late, with_prior_max
from perpwatch.session import materialize, temporary_tables


@dataclass
class FeatureStreamPaths:
    root: str

    @property
    def features(self) -> str:
        return f"{self.root}/features_1m"

    @property
    def last_quotes(self) -> str:
        return f"{self.root}/minute_last_quotes"

    @property
    def progress(self) -> str:
        return f"{self.root}/progress"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


WINNER = ["quote_ts", "seq", *QUOTE_VALUES]
LAST_QUOTES = StructType([StructField("ts", TimestampType()), RAW_BOOK_L1["venue"], RAW_BOOK_L1["symbol"],
                          StructField("quote_ts", TimestampType()), *[RAW_BOOK_L1[c] for c in WINNER[1:]]])


def merged_hours(spark: SparkSession, fresh: DataFrame, path: str) -> DataFrame:
    """The last quotes of all minutes of the hours that ``fresh`` touches, stored and new ones merged."""
    stored = in_touched_partitions(read_partitioned(spark, path, LAST_QUOTES), with_time_partitions(fresh))
    both = fresh.unionByName(without_partitions(stored))
    reduced = both.groupBy("ts", "venue", "symbol").agg(F.max(F.struct(*WINNER)).alias("w"))
    return reduced.select("ts", "venue", "symbol", *[F.col(f"w.{c}").alias(c) for c in WINNER])


def features_of_last_quotes(last: DataFrame) -> DataFrame:
    return last.select("ts", "venue", "symbol", *quote_metric_columns(),
                       freshness_at_close("ts", "quote_ts").alias("freshness_ms")).select(*FEATURE_COLUMNS)


def feature_batch(paths: FeatureStreamPaths, lateness_minutes: int = 3,
                  after: Callable[[SparkSession, int, int | None], None] | None = None):
    """The foreachBatch function of the feature stream; ``after`` runs once features are stored."""
    lateness_us = lateness_minutes * MICROS_PER_MINUTE

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carry = progress.carry_before(spark, paths.progress, batch_id)
        batch = materialize(batch, path=f"{paths.root}/_stage/batch")
        scanned = with_prior_max(batch, carry)
        minute_end = micros("ts") - F.pmod(micros("ts"), F.lit(MICROS_PER_MINUTE)) + F.lit(MICROS_PER_MINUTE)
        on_time = scanned.where(~is_late(minute_end, lateness_us))
        last = last_quote_per_minute(on_time).select(
            F.col("minute").alias("ts"), "venue", "symbol", F.col("ts").alias("quote_ts"), "seq", *QUOTE_VALUES)
        last = materialize(last, path=f"{paths.root}/_stage/last")
        if last.take(1):
            merged = materialize(merged_hours(spark, last, paths.last_quotes), path=f"{paths.root}/_stage/merged")
            overwrite_partitions(merged, paths.last_quotes)
            overwrite_partitions(features_of_last_quotes(merged), paths.features)
        batch_max = progress.batch_max_us(batch)
        high = max([v for v in (carry, batch_max) if v is not None], default=None)
        progress.record(spark, paths.progress, batch_id, high)
        if after is not None:
            with temporary_tables(spark):
                after(spark, batch_id, high)

    return run


def start_feature_stream(quotes: DataFrame, paths: FeatureStreamPaths, trigger: dict | None = None,
                         lateness_minutes: int = 3, after=None) -> StreamingQuery:
    """Starts the stream; ``trigger`` defaults to a 10-second processing-time trigger."""
    writer = (quotes.writeStream.foreachBatch(feature_batch(paths, lateness_minutes, after))
              .option("checkpointLocation", paths.checkpoint))
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def stream_features(spark: SparkSession, paths: FeatureStreamPaths) -> DataFrame:
    """The features written so far with their time partitions; none before the first quote."""
    return read_partitioned(spark, paths.features, StructType([FEATURES_1M[c] for c in FEATURE_COLUMNS]))


def read_stream_features(spark: SparkSession, paths: FeatureStreamPaths) -> DataFrame:
    return without_partitions(stream_features(spark, paths))
