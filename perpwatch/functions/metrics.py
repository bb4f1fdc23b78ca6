"""Market-health metrics of one top-of-book quote.

Differences and sums are taken exactly in decimal and only then converted to double,
so small spreads keep their digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from perpwatch.functions.time import MICROS_PER_MINUTE, micros, ms_between_rounded, ms_between_truncated


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def valid_prices(bid: Column | str, ask: Column | str) -> Column:
    bid, ask = _c(bid), _c(ask)
    return bid.isNotNull() & ask.isNotNull() & (bid > 0) & (ask > 0)


def spread_bps(bid: Column | str = "bid_price", ask: Column | str = "ask_price") -> Column:
    """(ask - bid) / mid * 10000, NULL unless both prices are positive; negative when crossed."""
    bid, ask = _c(bid), _c(ask)
    diff = (ask - bid).cast("double")
    total = (ask + bid).cast("double")
    return F.when(valid_prices(bid, ask), diff / (total / F.lit(2.0)) * F.lit(10000.0))


def mid_price(bid: Column | str = "bid_price", ask: Column | str = "ask_price") -> Column:
    bid, ask = _c(bid), _c(ask)
    return F.when(valid_prices(bid, ask), (ask + bid).cast("double") / F.lit(2.0))


def depth(size: Column | str) -> Column:
    """Top-of-book size as a double (the stored depth columns are these sizes)."""
    return _c(size).cast("double")


def imbalance(bid_size: Column | str = "bid_size", ask_size: Column | str = "ask_size",
              on_empty: float | None = None) -> Column:
    """(bid_size - ask_size) / (bid_size + ask_size).

    When the sum is not positive the result is ``on_empty`` (NULL for minute features,
    0 for snapshots). A NULL size always gives NULL.
    """
    bs, a_s = _c(bid_size), _c(ask_size)
    total = bs + a_s
    value = (bs - a_s).cast("double") / total.cast("double")
    both = bs.isNotNull() & a_s.isNotNull()
    empty = F.lit(None).cast("double") if on_empty is None else F.lit(float(on_empty))
    return F.when(both & (total > 0), value).when(both, empty)


def freshness_at_close(minute: Column | str, quote_ts: Column | str) -> Column:
    """Age of the quote at the end of its minute, in milliseconds rounded half up."""
    return ms_between_rounded(micros(minute) + F.lit(MICROS_PER_MINUTE), micros(quote_ts))


def freshness_at(as_of: Column, quote_ts: Column | str, rounding: str = "round") -> Column:
    """Age of the quote at ``as_of`` in milliseconds, rounded half up or truncated."""
    if rounding == "round":
        return ms_between_rounded(micros(as_of), micros(quote_ts))
    return ms_between_truncated(micros(as_of), micros(quote_ts))


def quote_metric_columns(on_empty: float | None = None) -> list[Column]:
    """spread_bps, depth_10bps_bid, depth_10bps_ask, imbalance and mid of a quote row."""
    return [
        spread_bps().alias("spread_bps"),
        depth("bid_size").alias("depth_10bps_bid"),
        depth("ask_size").alias("depth_10bps_ask"),
        imbalance(on_empty=on_empty).alias("imbalance"),
        mid_price().alias("mid"),
    ]
