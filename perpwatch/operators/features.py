"""Quote reduction and market-health features.

The last quote of a group is a ``max`` over ``(ts, seq, values)``: an aggregate with a
map-side partial step, so a busy market is reduced before the shuffle and never lands
whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perpwatch.functions.metrics import (
    freshness_at,
    freshness_at_close,
    quote_metric_columns,
    valid_prices,
)
from perpwatch.functions.time import MICROS_PER_MINUTE, micros, minute_start, ts_lit
from perpwatch.schemas import FEATURE_COLUMNS

QUOTE_VALUES = ["bid_price", "bid_size", "ask_price", "ask_size"]


def newest_quote() -> Column:
    """The newest quote of a group: highest ts, then highest seq (NULL lowest).

    Rows equal in ts and seq should be copies; when they are not, the quote values
    decide (NULL lowest), so the winner never depends on input order.
    """
    return F.max(F.struct("ts", "seq", *QUOTE_VALUES))


def _as_ts(value) -> Column:
    return value if isinstance(value, Column) else ts_lit(value)


def scan_range(df: DataFrame, start=None, end=None, ts: str = "ts") -> DataFrame:
    """Rows with ``start <= ts < end``; a missing bound leaves that side open."""
    if start is not None:
        df = df.where(F.col(ts) >= _as_ts(start))
    if end is not None:
        df = df.where(F.col(ts) < _as_ts(end))
    return df


def last_quote_per_minute(quotes: DataFrame) -> DataFrame:
    """The last quote of each market-minute (see ``newest_quote``)."""
    reduced = (quotes.groupBy("venue", "symbol", minute_start("ts").alias("minute"))
               .agg(newest_quote().alias("q")))
    return reduced.select("minute", "venue", "symbol", "q.ts", "q.seq", *[f"q.{c}" for c in QUOTE_VALUES])


def latest_quote(quotes: DataFrame, as_of) -> DataFrame:
    """The newest quote at or before ``as_of`` of every market ever quoted."""
    reduced = (quotes.where(F.col("ts") <= _as_ts(as_of)).groupBy("venue", "symbol")
               .agg(newest_quote().alias("q")))
    return reduced.select("venue", "symbol", "q.ts", "q.seq", *[f"q.{c}" for c in QUOTE_VALUES])


def quote_metrics(quotes: DataFrame) -> DataFrame:
    """Spread, depth, imbalance and mid of every quote row, repeated rows included."""
    return quotes.select("seq", "ts", "venue", "symbol", *quote_metric_columns()) \
        .select("seq", "ts", "venue", "symbol", "spread_bps", "depth_10bps_bid", "depth_10bps_ask",
                "imbalance", "mid")


def features_1m(quotes: DataFrame, as_of=None) -> DataFrame:
    """One feature row per market-minute with a quote, from that minute's last quote.

    ``ts`` is the minute's start. Freshness is the quote's age at the minute's close,
    or at ``as_of`` when given (the rebuild of recent minutes measures at run time).
    """
    last = last_quote_per_minute(quotes)
    fresh = freshness_at_close("minute", "ts") if as_of is None else freshness_at(_as_ts(as_of), "ts")
    return last.select(
        F.col("minute").alias("ts"), "venue", "symbol", *quote_metric_columns(),
        fresh.alias("freshness_ms"),
    ).select(*FEATURE_COLUMNS)


def recent_window(as_of, lookback_minutes: int = 3) -> tuple[Column, Column]:
    """[floor_to_minute(as_of) - lookback, floor_to_minute(as_of)): the last closed minutes."""
    end_us = micros(_as_ts(as_of)) - F.pmod(micros(_as_ts(as_of)), F.lit(MICROS_PER_MINUTE))
    return (F.timestamp_micros(end_us - F.lit(lookback_minutes * MICROS_PER_MINUTE)),
            F.timestamp_micros(end_us))


def rebuild_recent(quotes: DataFrame, as_of, lookback_minutes: int = 3) -> DataFrame:
    """Features of the last ``lookback_minutes`` closed minutes, freshness measured at ``as_of``."""
    start, end = recent_window(as_of, lookback_minutes)
    return features_1m(scan_range(quotes, start, end), as_of=as_of)


def snapshot_features(quotes: DataFrame, as_of) -> DataFrame:
    """Current health of every market from its newest quote at ``as_of``.

    A market whose newest quote has a NULL, zero or negative price is dropped, with no
    fallback to an older quote. Imbalance of an empty book is 0; freshness is truncated.
    """
    latest = latest_quote(quotes, as_of).where(valid_prices("bid_price", "ask_price"))
    return latest.select(
        _as_ts(as_of).alias("ts"), "venue", "symbol", *quote_metric_columns(on_empty=0.0),
        freshness_at(_as_ts(as_of), "ts", rounding="truncate").alias("freshness_ms"),
    ).select(*FEATURE_COLUMNS)


def dedupe_features(features: DataFrame, order_col: str = "id",
                    key: tuple[str, ...] = ("ts", "venue", "symbol")) -> DataFrame:
    """Keeps the row with the highest ``order_col`` of each key, columns unchanged.

    A ``max_by`` aggregate rather than a window, so the reduction is partial on the map
    side and a key's rows are never sorted together.
    """
    others = [c for c in features.columns if c not in key]
    kept = features.groupBy(*key).agg(F.max_by(F.struct(*others), F.col(order_col)).alias("r"))
    return kept.select(*key, *[F.col(f"r.{c}").alias(c) for c in others]).select(*features.columns)
