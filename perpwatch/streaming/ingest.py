"""Continuous normalisation of landed frames into raw trades, quotes and a quarantine.

Copies of a landed frame are identical rows (same seq and landing time). A table under the
landing hour keeps the seq values of earlier batches; a batch reads only the hours it has frames
of, so a frame may land however late and copies are still dropped. Each micro-batch is decoded
once and written under its time partitions and batch id, so a batch re-run after a restart
replaces its own output instead of adding to it, and readers can prune by time. ``compact_tables`` merges the
many small files that this leaves.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from perpwatch.operators import normalize as N
from perpwatch.sources.sinks import exists, in_touched_partitions, with_time_partitions
from perpwatch.streaming import compaction, progress
from perpwatch.streaming.progress import write_batch_partition
from perpwatch.session import materialize, temporary_tables

SEEN = "seq bigint, received_at timestamp, dt string, hr int, batch_id bigint"


def ingest_paths(root: str) -> dict[str, str]:
    return {"trades": f"{root}/raw_trades", "quotes": f"{root}/raw_book_l1", "rejects": f"{root}/rejected_frames", "seen": f"{root}/_seen",
            "checkpoint": f"{root}/_checkpoint", "finished": f"{root}/_finished"}


def ingest_batch(paths: dict[str, str], after: Callable[[DataFrame, int | None, int], None] | None = None):
    """The foreachBatch function of the ingest stream.

    ``after`` gets the batch's new records, the latest landing time of its frames (epoch micros) and the batch id.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        records = materialize(N.distinct_records(N.decode_records(batch)), path=f"{paths['checkpoint']}_stage")
        landed = records.select("seq", "received_at").distinct()
        if exists(spark, paths["seen"]):
            earlier = in_touched_partitions(spark.read.schema(SEEN).parquet(paths["seen"]).where(F.col("batch_id") != batch_id),
                                            with_time_partitions(landed, "received_at"))
            records = records.join(earlier.select("seq"), "seq", "left_anti")
        write_batch_partition(N.trades_of(records), paths["trades"], batch_id, ts="ts")
        write_batch_partition(N.quotes_of(records), paths["quotes"], batch_id, ts="ts")
        write_batch_partition(records.where(F.col("record") == "reject")
                              .select(*N.REJECT_COLUMNS, "received_at"), paths["rejects"], batch_id,
                              ts="received_at")
        write_batch_partition(landed, paths["seen"], batch_id, ts="received_at")
        if after is not None:
            after(records, progress.batch_max_us(batch, "received_at"), batch_id)
        progress.record(spark, paths["finished"], batch_id, None)

    return run


def start_ingest_stream(frames: DataFrame, root: str, trigger: dict | None = None, after=None) -> StreamingQuery:
    """Starts the ingest stream; ``after`` is run at the end of each batch, see ``ingest_batch``."""
    paths = ingest_paths(root)
    writer = frames.writeStream.foreachBatch(ingest_batch(paths, after)).option("checkpointLocation", paths["checkpoint"])
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


KINDS = {"trades": ("raw_trades", N.TRADE_COLUMNS), "quotes": ("raw_book_l1", N.QUOTE_COLUMNS)}


def raw_table(kind: str) -> tuple[str, StructType]:
    """Folder and schema of the raw ``trades`` or ``quotes``."""
    name, columns = KINDS[kind]
    return name, N.schema_of(columns)


def read_raw(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """The raw ``trades`` or ``quotes`` that the stream has written, compacted or not."""
    name, schema = raw_table(kind)
    return compaction.read_parts(spark, root, name, schema).select(*schema.names)


def compact_tables(spark: SparkSession, root: str, keep_replaced_s: float = 3600.0) -> list[str]:
    """Merges the small files of both raw tables; safe while the stream and readers run.

    Replaced files older than ``keep_replaced_s`` seconds are removed if this process wrote them; returns the others.
    """
    finished = progress.last_finished(spark, ingest_paths(root)["finished"])
    left = []
    for name, schema in map(raw_table, KINDS):
        with temporary_tables(spark):
            compaction.compact(spark, root, name, schema, finished)
        left += compaction.remove_replaced(spark, root, name, keep_replaced_s)
    return left


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    """Trades and quotes written by the stream, as one table with a ``kind`` column."""
    trades = read_raw(spark, root, "trades").select(F.lit("trade").alias("kind"), *N.TRADE_COLUMNS)
    quotes = read_raw(spark, root, "quotes").select(F.lit("quote").alias("kind"), *N.QUOTE_COLUMNS)
    return trades.unionByName(quotes, allowMissingColumns=True).select(
        "kind", "seq", F.col("element").cast("int").alias("element"), "ts", "venue", "symbol", "price", "size",
        "side", "bid_price", "bid_size", "ask_price", "ask_size")
