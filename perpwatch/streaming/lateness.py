"""Arrival-order lateness for streams read in sequence order.

A row is late when its bucket's end plus the allowed lateness is at or before the
highest event time among rows with a lower sequence number. The running maximum over
sequence order is a prefix scan, computed in parallel: sequence numbers are cut into
blocks, block maxima are scanned (a table of one row per block), and the scan inside
a block runs per block. The carry from earlier micro-batches enters as a constant,
so the result does not depend on how the stream was cut into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perpwatch.functions.time import micros

LOWEST_SEQ = -(2**63)
BLOCK_ROWS = 1 << 16


def with_prior_max(rows: DataFrame, carry_us: int | None, seq: str = "seq", ts: str = "ts",
                   block: int = BLOCK_ROWS) -> DataFrame:
    """Adds ``_prior_us``: the highest ``ts`` (epoch micros) among rows of lower ``seq``.

    ``carry_us`` is the highest time of earlier batches. A NULL seq ranks lowest.
    The scan runs over one row per seq (a partial aggregate), so copies of one seq,
    however many, never pile up in one window partition; the result joins back by seq.
    """
    s = F.coalesce(F.col(seq), F.lit(LOWEST_SEQ))
    keyed = rows.withColumn("_s", s)
    per_seq = (keyed.groupBy("_s").agg(F.max(micros(ts)).alias("_tu"))
               .withColumn("_b", F.floor(F.col("_s") / F.lit(block)).cast("long")))
    blocks = per_seq.groupBy("_b").agg(F.max("_tu").alias("_bmax"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = blocks.select("_b", F.max("_bmax").over(before).alias("_before"))
    inside = Window.partitionBy("_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    carry = F.lit(carry_us).cast("long") if carry_us is not None else F.lit(None).cast("long")
    scanned = (per_seq.withColumn("_inside", F.max("_tu").over(inside)).join(prefix, "_b")
               .select("_s", F.greatest(carry, F.col("_before"), F.col("_inside")).alias("_prior_us")))
    return keyed.join(scanned, "_s").drop("_s")


def is_late(bucket_end_us: Column, lateness_us: int) -> Column:
    """Late when bucket end + lateness <= the prior maximum (never late without one)."""
    return F.coalesce(bucket_end_us + F.lit(lateness_us) <= F.col("_prior_us"), F.lit(False))
