"""Checks live trades against the quote standing at their time, while both feeds run.

Frames land within minutes of the times they carry. So a trade is decided once the landing clock has passed it by
that limit: by then every quote that may stand at its time has landed, whatever the batches. Until then the
trade waits. Quotes are kept for twice the limit, which is all that waiting and coming trades can need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from perpwatch.functions.metrics import valid_prices
from perpwatch.functions.time import MICROS_PER_MINUTE, micros
from perpwatch.operators.trade_quality import outside_quote, with_standing_quote
from perpwatch.schemas import RAW_BOOK_L1, RAW_TRADES
from perpwatch.session import temporary_tables
from perpwatch.sources.sinks import read_written
from perpwatch.streaming import progress
from perpwatch.streaming.ingest import start_ingest_stream

LIMIT_MINUTES = 5
WAITING = StructType([RAW_TRADES["seq"], StructField("element", IntegerType()), *[RAW_TRADES[c] for c in ["ts", "venue", "symbol", "price"]]])
FINDINGS = StructType([*WAITING.fields, StructField("finding", StringType()), StructField("quote_ts", TimestampType()),
                       RAW_BOOK_L1["bid_price"], RAW_BOOK_L1["ask_price"]])


def judged(trades: DataFrame, quotes: DataFrame, limit_minutes: int = LIMIT_MINUTES) -> DataFrame:
    """Trades with a finding: ``no_quote`` without a usable quote at most ``limit_minutes`` old, else ``outside`` the quote."""
    joined = with_standing_quote(trades, quotes)
    fresh = micros("quote.ts") >= micros("ts") - F.lit(limit_minutes * MICROS_PER_MINUTE)
    quote = F.when(fresh, F.col("quote"))
    found = joined.withColumn("quote", quote).select(
        *WAITING.names, F.col("quote.ts").alias("quote_ts"), "quote.bid_price", "quote.ask_price")
    usable = F.coalesce(valid_prices("bid_price", "ask_price"), F.lit(False))
    finding = F.when(~usable, F.lit("no_quote")).when(outside_quote(F.col("price"), F.col("bid_price"), F.col("ask_price")), F.lit("outside"))
    return found.withColumn("finding", finding).where(F.col("finding").isNotNull()).select(*FINDINGS.names)


def check_batch(root: str, limit_minutes: int = LIMIT_MINUTES):
    """The step after each ingested batch: decides the trades whose time has come and keeps the rest.

    Every batch starts from the state that the one before it left, so running it again changes nothing.
    """
    limit_us = limit_minutes * MICROS_PER_MINUTE

    def after(records: DataFrame, landed_us: int | None, batch_id: int) -> None:
        spark = records.sparkSession
        clock = max((v for v in (progress.carry_before(spark, f"{root}/clock", batch_id), landed_us) if v is not None), default=None)
        near = records.where(F.abs(micros("received_at") - micros("ts")) <= limit_us)
        trades = near.where((F.col("record") == "trade") & (F.col("price") > 0)).select(*WAITING.names)
        quotes = near.where(F.col("record") == "quote").select(*RAW_BOOK_L1.names)
        trades = trades.unionByName(progress.load_state(spark, f"{root}/waiting", WAITING, before=batch_id))
        quotes = quotes.unionByName(progress.load_state(spark, f"{root}/quotes", RAW_BOOK_L1, before=batch_id))
        if clock is None:
            return
        due = micros("ts") + F.lit(limit_us) < F.lit(clock)
        with temporary_tables(spark):
            progress.write_batch_partition(judged(trades.where(due), quotes, limit_minutes), f"{root}/findings", batch_id, ts="ts")
        progress.save_state(trades.where(~due), f"{root}/waiting", batch_id, one_file=False)
        progress.save_state(quotes.where(micros("ts") >= clock - 2 * limit_us), f"{root}/quotes", batch_id, one_file=False)
        progress.record(spark, f"{root}/clock", batch_id, clock)

    return after


def start_trade_check(frames: DataFrame, ingest_root: str, root: str, trigger: dict | None = None,
                      limit_minutes: int = LIMIT_MINUTES) -> StreamingQuery:
    """Ingests frames into ``ingest_root`` and checks their trades as they come; findings are appended under ``root``."""
    return start_ingest_stream(frames, ingest_root, trigger, after=check_batch(root, limit_minutes))


def read_findings(spark: SparkSession, root: str) -> DataFrame:
    return read_written(spark, f"{root}/findings", FINDINGS).select(*FINDINGS.names)
