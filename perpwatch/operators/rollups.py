"""Mergeable summaries of market health: hours are summarised once, longer periods come from the summaries.

Sums, counts and extremes merge exactly. Quantiles and distinct counts are kept as sketches, which merge
within their error bounds: about 0.7% in rank for ``QUANTILE_K``, about 1% for ``DISTINCT_LG_K`` (small sets exact).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perpwatch.functions.time import MICROS_PER_HOUR, floor_to

MARKET = ["venue", "symbol"]
AVERAGED = {"spread": "spread_bps", "imbalance": "imbalance", "depth_bid": "depth_10bps_bid", "depth_ask": "depth_10bps_ask"}
QUANTILE_K = 400
DISTINCT_LG_K = 14
HOURLY_SCHEMA = (
    "hour timestamp, venue string, symbol string, minutes bigint, "
    + ", ".join(f"{n}_sum double, {n}_n bigint" for n in AVERAGED)
    + ", max_spread_bps double, min_depth_bid double, min_depth_ask double, spread_sketch binary, mid_sketch binary"
)


def hourly_summaries(features: DataFrame) -> DataFrame:
    """One mergeable row per market and hour. ``features`` holds one row per market and minute."""
    totals = [c for name, column in AVERAGED.items()
              for c in (F.sum(column).alias(f"{name}_sum"), F.count(column).alias(f"{name}_n"))]
    return features.groupBy(floor_to("ts", MICROS_PER_HOUR).alias("hour"), *MARKET).agg(
        F.count(F.lit(1)).alias("minutes"), *totals, F.max("spread_bps").alias("max_spread_bps"),
        F.min("depth_10bps_bid").alias("min_depth_bid"), F.min("depth_10bps_ask").alias("min_depth_ask"),
        F.kll_sketch_agg_double("spread_bps", F.lit(QUANTILE_K)).alias("spread_sketch"),
        F.hll_sketch_agg(F.col("mid").cast("string"), DISTINCT_LG_K).alias("mid_sketch"))


def rolled_up(summaries: DataFrame, period: Column) -> DataFrame:
    """Market health per market and ``period``, from hourly summaries alone.

    ``period`` must not cut an hour. NULL values count nowhere; a measure without values is NULL.
    """
    merged = summaries.groupBy(period, *MARKET).agg(
        F.sum("minutes").alias("minutes"),
        *[F.try_divide(F.sum(f"{n}_sum"), F.sum(f"{n}_n")).alias(f"avg_{n}") for n in AVERAGED],
        F.max("max_spread_bps").alias("max_spread_bps"), F.min("min_depth_bid").alias("min_depth_bid"),
        F.min("min_depth_ask").alias("min_depth_ask"), F.sum("spread_n").alias("spreads"),
        F.kll_merge_agg_double("spread_sketch", F.lit(QUANTILE_K)).alias("spread_sketch"),
        F.hll_sketch_estimate(F.hll_union_agg("mid_sketch")).alias("distinct_mids"))

    def quantile(share: float) -> Column:
        return F.when(F.col("spreads") > 0, F.kll_sketch_get_quantile_double("spread_sketch", F.lit(share)))

    name = merged.columns[0]
    return merged.select(
        name, *MARKET, "minutes", F.col("avg_spread").alias("avg_spread_bps"), "max_spread_bps",
        quantile(0.5).alias("p50_spread_bps"), quantile(0.95).alias("p95_spread_bps"), "avg_imbalance", "avg_depth_bid",
        "min_depth_bid", "avg_depth_ask", "min_depth_ask", "distinct_mids")


def utc_day(ts: str) -> Column:
    """The UTC date of a time, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(24 * MICROS_PER_HOUR)).cast("int"))


def market_health_daily(summaries: DataFrame) -> DataFrame:
    """Daily market health from hourly summaries."""
    return rolled_up(summaries, utc_day("hour").alias("day"))
