"""Trades against the quote standing at their time (an as-of join).

Trades and quotes are laid on one time line per market and cut into minutes, so a busy market is spread
over many tasks. The newest quote before a minute enters it as one extra row at its start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perpwatch.functions.metrics import valid_prices
from perpwatch.functions.time import MICROS_PER_MINUTE, floor_to, micros, minute_start
from perpwatch.operators.features import QUOTE_VALUES, newest_quote

MARKET = ["venue", "symbol"]
QUOTE = ["ts", "seq", *QUOTE_VALUES]


def quotes_before_minutes(quotes: DataFrame, minutes: DataFrame) -> DataFrame:
    """For each market-minute (``minute``), the market's newest ``quote`` before it; none gives no row.

    The window runs over one row per market and minute, so its size follows the time span.
    """
    last = quotes.groupBy(*MARKET, minute_start("ts").alias("minute")).agg(newest_quote().alias("quote"))
    line = last.withColumn("wanted", F.lit(False)).unionByName(
        minutes.select(*MARKET, "minute").distinct().withColumn("wanted", F.lit(True)), allowMissingColumns=True)
    number = (micros("minute") / F.lit(MICROS_PER_MINUTE)).cast("long")
    earlier = Window.partitionBy(*MARKET).orderBy(number).rangeBetween(Window.unboundedPreceding, -1)
    carried = line.withColumn("quote", F.max("quote").over(earlier))
    return carried.where(F.col("wanted") & F.col("quote").isNotNull()).select(*MARKET, "minute", "quote")


def with_standing_quote(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Every trade row with ``quote``: its market's newest quote at or before the trade, NULL if there is none.

    Newest as in ``newest_quote``; a bad quote counts too, there is no fallback to an older one.
    """
    trade, quote = F.struct(*trades.columns), F.struct(*QUOTE)
    carried = quotes_before_minutes(quotes, trades.select(*MARKET, minute_start("ts").alias("minute")))
    line = (quotes.select(*MARKET, "ts", quote.alias("quote"))
            .unionByName(carried.select(*MARKET, F.col("minute").alias("ts"), "quote"))
            .unionByName(trades.select(*MARKET, "ts", trade.alias("trade")), allowMissingColumns=True))
    # The default frame ends with all rows of the same time, so a quote at the trade's very time counts.
    until_now = Window.partitionBy(*MARKET, minute_start("ts")).orderBy("ts")
    return line.withColumn("quote", F.max("quote").over(until_now)).where(F.col("trade").isNotNull()).select("trade.*", "quote")


def outside_quote(price: Column, bid: Column, ask: Column) -> Column:
    return (price < bid) | (price > ask)


def trade_quote_quality(trades: DataFrame, quotes: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Per market and time bucket: trades, those outside their quote, mean effective spread and quote age.

    Trades compare when their price and both prices of their quote are positive. The effective spread is twice
    the distance from the quote's middle, in basis points of it. Repeated trade rows count.
    """
    bid, ask, price = F.col("quote.bid_price"), F.col("quote.ask_price"), F.col("price")
    compared = F.coalesce(valid_prices(bid, ask) & (price > 0), F.lit(False))
    off_middle = F.abs((price - bid) + (price - ask)).cast("double") / (bid + ask).cast("double")
    age_ms = (micros("ts") - micros("quote.ts")) / F.lit(1000.0)
    joined = with_standing_quote(trades.select(*MARKET, "ts", "price"), quotes)
    return joined.groupBy(*MARKET, floor_to("ts", bucket_minutes * MICROS_PER_MINUTE).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("trades"), F.count_if(compared).alias("compared"),
        F.count_if(compared & outside_quote(price, bid, ask)).alias("outside"),
        F.avg(F.when(compared, off_middle * F.lit(20000.0))).alias("avg_effective_spread_bps"),
        F.avg(F.when(compared, age_ms)).alias("avg_quote_age_ms"))
