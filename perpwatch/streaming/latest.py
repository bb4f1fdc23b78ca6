"""The newest row of every market, kept up to date from a feed.

One row per market, however long the history: what timed snapshots and feed checks read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from perpwatch.operators.features import QUOTE_VALUES, newest_quote
from perpwatch.schemas import RAW_BOOK_L1
from perpwatch.streaming import progress

MOST_MINUTES_AHEAD = 5


def as_quotes(rows: DataFrame) -> DataFrame:
    """Rows of any feed with the columns of quotes; missing ones are NULL."""
    held = [c if c in rows.columns else F.lit(None).cast(RAW_BOOK_L1[c].dataType).alias(c) for c in QUOTE_VALUES]
    return rows.select("ts", "venue", "symbol", *held, "seq")


def newest_per_market(rows: DataFrame) -> DataFrame:
    newest = rows.groupBy("venue", "symbol").agg(newest_quote().alias("q"))
    return newest.select("venue", "symbol", "q.*").select(*RAW_BOOK_L1.names)


def latest_batch(path: str):
    """foreachBatch function that merges a batch into the newest rows at ``path``.

    Rows dated over ``MOST_MINUTES_AHEAD`` minutes ahead of the clock are ignored, since they would hide all later ones.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        ahead = F.current_timestamp() + F.expr(f"INTERVAL {MOST_MINUTES_AHEAD} MINUTES")
        known = progress.load_state(batch.sparkSession, path, RAW_BOOK_L1, before=batch_id)
        fresh = newest_per_market(as_quotes(batch.where(F.col("ts") <= ahead)))
        progress.save_state(newest_per_market(fresh.unionByName(known)), path, batch_id)

    return run


def start_latest_stream(rows: DataFrame, path: str, trigger: dict | None = None) -> StreamingQuery:
    """Starts keeping the newest row of every market of a feed at ``path``."""
    writer = rows.writeStream.foreachBatch(latest_batch(path)).option("checkpointLocation", f"{path}_checkpoint")
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    return progress.load_state(spark, path, RAW_BOOK_L1)
