"""Expected-result SQL by query name, for comparing the jobs with an independent engine."""

from perpwatch.plans import features_sql as FS
from perpwatch.plans import ingest_sql as IS
from perpwatch.plans import reports_sql as RS
from perpwatch.plans import rules_sql as US
from perpwatch.plans.board_sql import MARKET_BOARD_SQL

ORACLE_SQL = {
    "ingestion_health": RS.INGESTION_HEALTH_SQL,
    "market_coverage": RS.MARKET_COVERAGE_SQL,
    "data_freshness": RS.FEED_AGE_SQL,
    "dead_feeds": RS.SILENT_QUOTE_FEEDS_SQL,
    "market_health_trend": RS.HOURLY_HEALTH_TREND_SQL,
    "volume_trend": RS.HOURLY_VOLUME_SQL,
    "top_traded_markets": RS.TOP_NOTIONAL_MARKETS_SQL,
    "risk_scores": RS.TRAILING_RISK_SCORES_SQL,
    "feature_gaps": RS.MISSING_MINUTE_RUNS_SQL,
    "reconcile_features": RS.STORED_VERSUS_REBUILT_SQL,
    "duplicate_trades": RS.REPEATED_TRADES_SQL,
    "book_quality": RS.HOURLY_BOOK_QUALITY_SQL,
    "subscription_coverage": RS.SUBSCRIBED_VERSUS_DELIVERING_SQL,
    "load_rules": US.LOADED_RULES_SQL,
    "recent_features": US.NEWEST_RECENT_ROWS_SQL,
    "head_and_prev": US.HEAD_AND_PREVIOUS_SQL,
    "scope_rules": US.SCOPED_PAIRS_SQL,
    "rule_breaches": US.BREACHING_ROWS_SQL,
    "evaluate_rules": US.PASS_EVENTS_SQL,
    "cooloff_filter": US.COOLED_BREACHES_SQL,
    "replay_rules": US.REPLAYED_EVENTS_SQL,
    "replay_from_quotes": US.QUOTE_REPLAY_SQL,
    "rule_firing_counts": US.FIRINGS_PER_RULE_SQL,
    "cooloff_suppression": US.SUPPRESSION_SQL,
    "wide_spread_events": US.shipped_rule_replay_sql("wide_spread"),
    "thin_bid_liquidity_events": US.shipped_rule_replay_sql("thin_bid_liquidity"),
    "thin_ask_liquidity_events": US.shipped_rule_replay_sql("thin_ask_liquidity"),
    "orderbook_imbalance_events": US.shipped_rule_replay_sql("orderbook_imbalance"),
    "stale_market_data_events": US.shipped_rule_replay_sql("stale_market_data"),
    "evaluation_summary": US.PASS_SUMMARY_SQL,
    "append_risk_events": US.LOG_AFTER_APPEND_SQL,
    "dedupe_risk_events": US.DISTINCT_EVENTS_SQL,
    "risk_monitor": US.EVENTS_PER_RULE_SQL,
    "top_alerting_markets": US.TOP_ALERTING_SQL,
    "trade_quote_quality": RS.STANDING_QUOTES_SQL,
    "cross_venue_divergence": RS.COIN_PRICES_SQL,
    "breach_episodes": US.EPISODES_SQL,
    "risk_event_totals": US.EVENT_TOTALS_SQL,
    "replay_slice": US.SLICE_EVENTS_SQL,
    "venue_incidents": US.INCIDENTS_SQL,
    "calibrate_thresholds": US.FITTED_THRESHOLDS_SQL,
}
