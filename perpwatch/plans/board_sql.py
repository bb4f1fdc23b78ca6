"""Expected market board stated as SQL (DuckDB dialect), from the landed frames on."""

from perpwatch.plans.features_sql import DEDUPED_FEATURES_CTE, decoded_minute_features_sql
from perpwatch.plans.ingest_sql import ALL_QUOTES_SQL, ALL_TRADES_SQL
from perpwatch.plans.reports_sql import TRAILING_RISK_SCORES_SQL
from perpwatch.plans.rules_sql import replayed_features_sql

_FEATURES = decoded_minute_features_sql(ALL_QUOTES_SQL)
_SCORES = TRAILING_RISK_SCORES_SQL.replace(DEDUPED_FEATURES_CTE, f"deduped AS ({_FEATURES})")
_AS_OF = "TIMESTAMPTZ '2026-03-02 18:00:00+00'"
_DAY = f"ts <= {_AS_OF} AND ts > {_AS_OF} - INTERVAL 24 HOUR"

MARKET_BOARD_SQL = f"""
WITH t AS MATERIALIZED ({ALL_TRADES_SQL}), q AS MATERIALIZED ({ALL_QUOTES_SQL}),
f AS (SELECT DISTINCT ON (venue, symbol) * FROM ({_FEATURES}) WHERE ts + INTERVAL 1 MINUTE <= {_AS_OF} ORDER BY venue, symbol, ts DESC),
s AS ({_SCORES}),
e AS (SELECT venue, symbol, count(*) AS events, count(*) FILTER (WHERE severity = 'critical') AS critical_events
      FROM ({replayed_features_sql(_FEATURES)}) WHERE {_DAY} GROUP BY ALL),
lt AS (SELECT venue, symbol, max(ts) AS last_trade_ts, count(*) FILTER (WHERE {_DAY}) AS trades,
         sum(CAST(price AS DECIMAL(19,10)) * CAST(size AS DECIMAL(19,10))) FILTER (WHERE {_DAY}) AS notional
       FROM t WHERE ts <= {_AS_OF} GROUP BY ALL),
lq AS (SELECT venue, symbol, max(ts) AS last_quote_ts FROM q WHERE ts <= {_AS_OF} GROUP BY ALL)
SELECT venue, symbol, last_trade_ts, last_quote_ts, coalesce(trades, 0) AS trades, CAST(coalesce(notional, 0) AS DECIMAL(38,10)) AS notional,
  f.ts AS feature_ts, f.spread_bps, f.imbalance, s.composite, coalesce(events, 0) AS events, coalesce(critical_events, 0) AS critical_events
FROM lt FULL JOIN lq USING (venue, symbol) LEFT JOIN f USING (venue, symbol) LEFT JOIN e USING (venue, symbol)
LEFT JOIN s USING (venue, symbol, ts)"""
