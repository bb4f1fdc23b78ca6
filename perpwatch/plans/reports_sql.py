"""Expected results of the report jobs stated as SQL (DuckDB dialect); tables are views under their names."""

from perpwatch.plans.features_sql import DEDUPED_FEATURES_CTE, MINUTE_FEATURES_SQL, NEWEST_FIRST, SUBSCRIBED_MARKETS_CTE


def _hour(col: str = "ts") -> str:
    return f"to_timestamp((epoch_us({col}) // 3600000000) * 3600)"


_AS_OF = "TIMESTAMPTZ '2026-03-02 18:00:00+00'"

INGESTION_HEALTH_SQL = f"""
WITH r AS (
  SELECT venue, {_hour()} AS bucket_start, 1 AS t, 0 AS q FROM raw_trades
  UNION ALL
  SELECT venue, {_hour()} AS bucket_start, 0 AS t, 1 AS q FROM raw_book_l1)
SELECT venue, bucket_start, CAST(sum(t) AS BIGINT) AS trades, CAST(sum(q) AS BIGINT) AS quotes
FROM r GROUP BY venue, bucket_start"""

MARKET_COVERAGE_SQL = """
WITH m AS (SELECT DISTINCT venue, symbol, ts FROM features_1m)
SELECT venue, symbol, min(ts) AS first_minute, max(ts) AS last_minute, count(*) AS minutes_present,
  CAST((epoch_us(max(ts)) - epoch_us(min(ts))) // 60000000 + 1 AS BIGINT) AS span_minutes,
  count(*) / ((epoch_us(max(ts)) - epoch_us(min(ts))) // 60000000 + 1) AS coverage
FROM m GROUP BY venue, symbol"""

FEED_AGE_SQL = f"""
SELECT venue, symbol, 'trades' AS feed, max(ts) AS last_ts,
  CAST((epoch_us({_AS_OF}) - epoch_us(max(ts))) // 1000 AS BIGINT) AS age_ms
FROM raw_trades WHERE ts <= {_AS_OF} GROUP BY venue, symbol
UNION ALL
SELECT venue, symbol, 'quotes' AS feed, max(ts) AS last_ts,
  CAST((epoch_us({_AS_OF}) - epoch_us(max(ts))) // 1000 AS BIGINT) AS age_ms
FROM raw_book_l1 WHERE ts <= {_AS_OF} GROUP BY venue, symbol"""

SILENT_QUOTE_FEEDS_SQL = f"""
SELECT venue, symbol, last_ts, age_ms FROM ({FEED_AGE_SQL}) WHERE feed = 'quotes' AND age_ms > 300000"""

HOURLY_HEALTH_TREND_SQL = f"""
WITH {DEDUPED_FEATURES_CTE}
SELECT venue, symbol, {_hour()} AS bucket_start, count(*) AS minutes,
  avg(spread_bps) AS avg_spread_bps, max(spread_bps) AS max_spread_bps, avg(imbalance) AS avg_imbalance,
  avg(depth_10bps_bid) AS avg_depth_bid, min(depth_10bps_bid) AS min_depth_bid,
  avg(depth_10bps_ask) AS avg_depth_ask, min(depth_10bps_ask) AS min_depth_ask
FROM deduped GROUP BY venue, symbol, bucket_start"""

_NOTIONAL = ("CASE WHEN price IS NOT NULL AND size IS NOT NULL "
             "THEN CAST(price AS DECIMAL(19,10)) * CAST(size AS DECIMAL(19,10)) END")

HOURLY_VOLUME_SQL = f"""
SELECT venue, symbol, side, {_hour()} AS bucket_start, count(*) AS trades,
  CAST(sum(size) AS DECIMAL(38,10)) AS size_sum, CAST(sum({_NOTIONAL}) AS DECIMAL(38,10)) AS notional
FROM raw_trades GROUP BY venue, symbol, side, bucket_start"""

TOP_NOTIONAL_MARKETS_SQL = f"""
WITH m AS (
  SELECT venue, symbol, CAST(coalesce(sum({_NOTIONAL}), 0) AS DECIMAL(38,10)) AS notional, count(*) AS trades
  FROM raw_trades GROUP BY venue, symbol)
SELECT CAST(row_number() OVER (ORDER BY notional DESC, venue, symbol) AS INTEGER) AS rank,
  venue, symbol, notional, trades
FROM m ORDER BY notional DESC, venue, symbol LIMIT 10"""

TRAILING_RISK_SCORES_SQL = f"""
WITH {DEDUPED_FEATURES_CTE},
flags AS (
  SELECT venue, symbol, ts,
    CAST(coalesce(spread_bps > 25 OR depth_10bps_bid < 5 OR depth_10bps_ask < 5, false) AS INTEGER) AS liq,
    CAST(coalesce(abs(mid / nullif(lag(mid) OVER w, 0) - 1) * 10000 > 10, false) AS INTEGER) AS vol,
    CAST(coalesce(freshness_ms > 5000, false) AS INTEGER) AS stale
  FROM deduped WINDOW w AS (PARTITION BY venue, symbol ORDER BY ts)),
counts AS (
  SELECT venue, symbol, ts,
    sum(liq) OVER t AS n_liq, sum(vol) OVER t AS n_vol, sum(stale) OVER t AS n_stale, count(*) OVER t AS n_rows
  FROM flags
  WINDOW t AS (PARTITION BY venue, symbol ORDER BY epoch(ts) RANGE BETWEEN 840 PRECEDING AND CURRENT ROW)),
scored AS (
  SELECT ts, venue, symbol,
    CAST((n_liq * 200 + 15) // 30 AS INTEGER) AS liq_score,
    CAST((n_vol * 200 + 15) // 30 AS INTEGER) AS vol_score,
    CAST(((n_stale + 15 - n_rows) * 200 + 15) // 30 AS INTEGER) AS infra_score
  FROM counts)
SELECT *, CAST(((liq_score + vol_score + infra_score) * 2 + 3) // 6 AS INTEGER) AS composite FROM scored"""

MISSING_MINUTE_RUNS_SQL = """
WITH m AS (SELECT DISTINCT venue, symbol, ts FROM features_1m),
n AS (SELECT *, lead(ts) OVER (PARTITION BY venue, symbol ORDER BY ts) AS next_ts FROM m)
SELECT venue, symbol, ts + INTERVAL 1 MINUTE AS gap_start, next_ts - INTERVAL 1 MINUTE AS gap_end,
  CAST((epoch_us(next_ts) - epoch_us(ts)) // 60000000 - 1 AS BIGINT) AS missing_minutes
FROM n WHERE epoch_us(next_ts) - epoch_us(ts) > 60000000"""


def _differs(c: str) -> str:
    return (f"((s.{c} IS NULL) <> (b.{c} IS NULL) OR "
            f"abs(s.{c} - b.{c}) > 1e-9 * greatest(abs(s.{c}), abs(b.{c})))")


STORED_VERSUS_REBUILT_SQL = f"""
WITH {DEDUPED_FEATURES_CTE},
built AS ({MINUTE_FEATURES_SQL})
SELECT coalesce(s.ts, b.ts) AS ts, coalesce(s.venue, b.venue) AS venue, coalesce(s.symbol, b.symbol) AS symbol,
  CASE WHEN b.ts IS NULL THEN 'only_stored' WHEN s.ts IS NULL THEN 'only_built' ELSE 'differs' END AS status
FROM deduped s FULL OUTER JOIN built b ON s.ts = b.ts AND s.venue = b.venue AND s.symbol = b.symbol
WHERE b.ts IS NULL OR s.ts IS NULL OR {_differs('spread_bps')} OR {_differs('depth_10bps_bid')}
   OR {_differs('depth_10bps_ask')} OR {_differs('imbalance')}"""

REPEATED_TRADES_SQL = """
SELECT ts, venue, symbol, price, size, side, count(*) AS copies, count(DISTINCT seq) AS distinct_seqs
FROM raw_trades GROUP BY ts, venue, symbol, price, size, side HAVING count(*) > 1"""

HOURLY_BOOK_QUALITY_SQL = f"""
WITH q AS (
  SELECT *, (bid_price IS NULL OR ask_price IS NULL OR bid_price <= 0 OR ask_price <= 0) AS bad FROM raw_book_l1)
SELECT venue, symbol, {_hour()} AS bucket_start, count(*) AS quotes,
  count(*) FILTER (WHERE bad) AS bad_price,
  count(*) FILTER (WHERE NOT bad AND ask_price < bid_price) AS crossed,
  count(*) FILTER (WHERE NOT bad AND ask_price = bid_price) AS locked,
  count(*) FILTER (WHERE bid_size IS NULL OR ask_size IS NULL OR bid_size = 0 OR ask_size = 0) AS empty_side
FROM q GROUP BY venue, symbol, bucket_start"""

SUBSCRIBED_VERSUS_DELIVERING_SQL = f"""
WITH {SUBSCRIBED_MARKETS_CTE},
t AS (SELECT venue, symbol, count(*) AS trades FROM raw_trades GROUP BY ALL),
q AS (SELECT venue, symbol, count(*) AS quotes FROM raw_book_l1 GROUP BY ALL),
k AS (SELECT venue, symbol FROM subs UNION SELECT venue, symbol FROM t UNION SELECT venue, symbol FROM q)
SELECT k.venue, k.symbol, s.symbol IS NOT NULL AS subscribed,
  CAST(coalesce(t.trades, 0) AS BIGINT) AS trades, CAST(coalesce(q.quotes, 0) AS BIGINT) AS quotes
FROM k LEFT JOIN subs s USING (venue, symbol) LEFT JOIN t USING (venue, symbol) LEFT JOIN q USING (venue, symbol)"""

STANDING_QUOTES_SQL = f"""
WITH q AS (SELECT DISTINCT ON (venue, symbol, ts) * FROM raw_book_l1 ORDER BY venue, symbol, {NEWEST_FIRST}),
j AS (
  SELECT t.*, q.ts AS quote_ts, bid_price, ask_price,
    coalesce(t.price > 0 AND q.bid_price > 0 AND q.ask_price > 0, false) AS ok,
    CAST(bid_price AS DOUBLE) / 2 + CAST(ask_price AS DOUBLE) / 2 AS mid
  FROM raw_trades t ASOF LEFT JOIN q ON t.venue = q.venue AND t.symbol = q.symbol AND t.ts >= q.ts)
SELECT venue, symbol, {_hour()} AS bucket_start, count(*) AS trades, count(*) FILTER (WHERE ok) AS compared,
  count(*) FILTER (WHERE ok AND (price < bid_price OR price > ask_price)) AS outside,
  avg(2 * abs(CAST(price AS DOUBLE) - mid) / mid * 10000) FILTER (WHERE ok) AS avg_effective_spread_bps,
  avg((epoch_us(ts) - epoch_us(quote_ts)) / 1000) FILTER (WHERE ok) AS avg_quote_age_ms
FROM j GROUP BY venue, symbol, bucket_start"""

COIN_PRICES_SQL = f"""
WITH f AS ({MINUTE_FEATURES_SQL}),
a AS (SELECT ts, symbol[:-5] AS coin, mid FROM f WHERE venue = 'binance_perps' AND symbol LIKE '_%usdt' AND mid IS NOT NULL),
b AS (SELECT ts, symbol AS coin, mid FROM f WHERE venue = 'hyperliquid_perps' AND mid IS NOT NULL)
SELECT ts, coin, a.mid AS binance_mid, b.mid AS hyperliquid_mid, (a.mid - b.mid) / ((a.mid + b.mid) / 2) * 10000 AS diff_bps
FROM a JOIN b USING (ts, coin)"""
