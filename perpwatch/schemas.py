"""Explicit schemas of the stored tables; jobs never infer types."""

from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE = DecimalType(28, 10)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


FRAMES = _struct(
    ("seq", LongType()), ("venue", StringType()), ("received_at", TimestampType()), ("payload", StringType())
)

RAW_BOOK_L1 = _struct(
    ("ts", TimestampType()), ("venue", StringType()), ("symbol", StringType()),
    ("bid_price", PRICE), ("bid_size", PRICE), ("ask_price", PRICE), ("ask_size", PRICE),
    ("seq", LongType()),
)

RAW_TRADES = _struct(
    ("ts", TimestampType()), ("venue", StringType()), ("symbol", StringType()),
    ("price", PRICE), ("size", PRICE), ("side", StringType()), ("seq", LongType()),
)

METRIC_FIELDS = (
    ("spread_bps", DoubleType()), ("depth_10bps_bid", DoubleType()), ("depth_10bps_ask", DoubleType()),
    ("imbalance", DoubleType()), ("freshness_ms", LongType()), ("mid", DoubleType()),
)

FEATURES_1M = _struct(
    ("id", LongType()), ("ts", TimestampType()), ("venue", StringType()), ("symbol", StringType()), *METRIC_FIELDS
)

RISK_EVENTS = _struct(
    ("ts", TimestampType()), ("venue", StringType()), ("symbol", StringType()), ("rule_id", StringType()),
    ("severity", StringType()), ("metric", StringType()), ("value", DoubleType()), ("threshold", DoubleType()),
    ("message", StringType()), ("actions", StringType()), ("feature_ts", TimestampType()),
)

RISK_RULES = _struct(
    ("rule_id", StringType()), ("metric", StringType()), ("op", StringType()), ("threshold", DoubleType()),
    ("description", StringType()), ("severity", StringType()), ("actions", ArrayType(StringType())),
    ("scope_venue", StringType()), ("scope_symbol", StringType()),
)

RULE_FILES = _struct(("file_name", StringType()), ("content", StringType()))

SUBSCRIPTIONS = _struct(("venue", StringType()), ("symbols", StringType()))

TABLES = {
    "frames": FRAMES,
    "raw_book_l1": RAW_BOOK_L1,
    "raw_trades": RAW_TRADES,
    "features_1m": FEATURES_1M,
    "risk_events": RISK_EVENTS,
    "risk_rules": RISK_RULES,
    "rule_files": RULE_FILES,
    "subscriptions": SUBSCRIPTIONS,
}

# Column lists of derived tables, in output order.
FEATURE_COLUMNS = ["ts", "venue", "symbol", "spread_bps", "depth_10bps_bid", "depth_10bps_ask",
                   "imbalance", "freshness_ms", "mid"]
METRICS = ["spread_bps", "depth_10bps_bid", "depth_10bps_ask", "imbalance", "freshness_ms"]
QUOTE_COLUMNS = ["ts", "venue", "symbol", "bid_price", "bid_size", "ask_price", "ask_size", "seq"]
EVENT_COLUMNS = [f.name for f in RISK_EVENTS.fields]
