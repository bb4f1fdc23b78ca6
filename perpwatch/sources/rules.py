"""The rule table: settings, validation, defaults and the shipped rule pack."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perpwatch.schemas import RISK_RULES


@dataclass(frozen=True)
class RuleSettings:
    """Evaluation settings shared by all rules."""

    lookback_minutes: int = 5
    min_rows: int = 2
    cooloff_minutes: int = 3


# The shipped rule pack: id, metric, operator, threshold, description, severity, actions.
SHIPPED_RULES = [
    ("wide_spread", "spread_bps", ">", 25.0, "Bid-ask spread unusually wide", "warn",
     ["reduce_position_size", "widen_slippage"]),
    ("thin_bid_liquidity", "depth_10bps_bid", "<", 5.0, "Weak bid-side depth near mid", "warn",
     ["limit_long_entries"]),
    ("thin_ask_liquidity", "depth_10bps_ask", "<", 5.0, "Weak ask-side depth near mid", "warn",
     ["limit_short_entries"]),
    ("orderbook_imbalance", "imbalance", "abs>", 0.7, "Strong order book imbalance detected", "info",
     ["monitor_only"]),
    ("stale_market_data", "freshness_ms", ">", 5000.0, "Market data feed appears stale", "critical",
     ["halt_trading", "alert_oncall"]),
]


def shipped_rule(spark: SparkSession, rule_id: str) -> DataFrame:
    """A one-row rule table holding the named shipped rule, unscoped."""
    rows = [r + (None, None) for r in SHIPPED_RULES if r[0] == rule_id]
    if not rows:
        raise KeyError(rule_id)
    return spark.createDataFrame(rows, RISK_RULES)


def shipped_rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([r + (None, None) for r in SHIPPED_RULES], RISK_RULES)


def load_rules(rules: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Validates the rule table and applies defaults; adds ``status``.

    ``per`` names columns that tell rule sets apart (say, the file a rule comes from); they are kept,
    and ids are compared within one set only.

    ``missing_field`` when rule_id, metric or op is NULL or empty or threshold is NULL;
    otherwise ``duplicate_id`` when a rule_id occurs in more than one row (all such rows
    are rejected, so two rules never share a cool-off); otherwise ``ok``. A NULL
    description becomes the rule_id, a NULL severity ``warn`` and NULL actions ``[]``.
    Unknown metrics and operators are kept: they simply never fire.
    """
    def blank(c: str):
        return F.col(c).isNull() | (F.col(c) == "")

    uses = F.count(F.lit(1)).over(Window.partitionBy(*per, "rule_id"))
    status = (F.when(blank("rule_id") | blank("metric") | blank("op") | F.col("threshold").isNull(),
                     F.lit("missing_field"))
              .when(uses > 1, F.lit("duplicate_id"))
              .otherwise(F.lit("ok")))
    return rules.select(
        *per, "rule_id", "metric", "op", "threshold",
        F.coalesce("description", "rule_id").alias("description"),
        F.coalesce("severity", F.lit("warn")).alias("severity"),
        F.coalesce("actions", F.array().cast("array<string>")).alias("actions"),
        "scope_venue", "scope_symbol",
        status.alias("status"),
    )


def valid_rules(rules: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """The rules evaluation uses: loaded rows with status ``ok``."""
    return load_rules(rules, per).where(F.col("status") == "ok").drop("status")
