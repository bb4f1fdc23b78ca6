"""Expected results of the feature jobs stated as SQL (DuckDB dialect); tables are views under their names."""

NEWEST_FIRST = ("ts DESC, seq DESC NULLS LAST, bid_price DESC NULLS LAST, bid_size DESC NULLS LAST, "
                "ask_price DESC NULLS LAST, ask_size DESC NULLS LAST")

DEDUPED_FEATURES_CTE = """
deduped AS (
  SELECT * FROM features_1m
  QUALIFY row_number() OVER (PARTITION BY ts, venue, symbol ORDER BY id DESC) = 1)"""


def _metrics(as_of_us: str | None = None, snapshot: bool = False) -> str:
    if as_of_us is None:
        fresh = "CAST((epoch_us(minute) + 60000000 - epoch_us(q_ts) + 500) // 1000 AS BIGINT)"
    elif snapshot:
        fresh = f"CAST(({as_of_us} - epoch_us(q_ts)) // 1000 AS BIGINT)"
    else:
        fresh = f"CAST(({as_of_us} - epoch_us(q_ts) + 500) // 1000 AS BIGINT)"
    empty = "0.0" if snapshot else "NULL"
    return f"""
  CASE WHEN bid_price > 0 AND ask_price > 0
       THEN CAST(ask_price - bid_price AS DOUBLE) / (CAST(ask_price + bid_price AS DOUBLE) / 2) * 10000 END
    AS spread_bps,
  CAST(bid_size AS DOUBLE) AS depth_10bps_bid,
  CAST(ask_size AS DOUBLE) AS depth_10bps_ask,
  CASE WHEN bid_size IS NULL OR ask_size IS NULL THEN NULL
       WHEN bid_size + ask_size > 0 THEN CAST(bid_size - ask_size AS DOUBLE) / CAST(bid_size + ask_size AS DOUBLE)
       ELSE {empty} END AS imbalance,
  {fresh} AS freshness_ms,
  CASE WHEN bid_price > 0 AND ask_price > 0 THEN CAST(ask_price + bid_price AS DOUBLE) / 2 END AS mid"""


def minute_features_sql(source: str = "raw_book_l1", where: str = "TRUE", as_of_us: str | None = None,
                        ctes: str = "") -> str:
    prefix = f"{ctes}," if ctes else ""
    return f"""
WITH {prefix}
q AS (
  SELECT *, ts AS q_ts, to_timestamp((epoch_us(ts) // 60000000) * 60) AS minute FROM {source} WHERE {where}),
last AS (
  SELECT DISTINCT ON (venue, symbol, minute) * FROM q
  ORDER BY venue, symbol, minute, {NEWEST_FIRST})
SELECT minute AS ts, venue, symbol, {_metrics(as_of_us)}
FROM last"""


MINUTE_FEATURES_SQL = minute_features_sql()

LAST_QUOTE_PER_MINUTE_SQL = f"""
SELECT DISTINCT ON (venue, symbol, minute) minute, venue, symbol, ts, seq,
  bid_price, bid_size, ask_price, ask_size
FROM (SELECT *, to_timestamp((epoch_us(ts) // 60000000) * 60) AS minute FROM raw_book_l1)
ORDER BY venue, symbol, minute, {NEWEST_FIRST}"""

LATEST_QUOTE_SQL = f"""
SELECT DISTINCT ON (venue, symbol) venue, symbol, ts, seq, bid_price, bid_size, ask_price, ask_size
FROM raw_book_l1 WHERE ts <= TIMESTAMPTZ '2026-03-02 18:00:00+00'
ORDER BY venue, symbol, {NEWEST_FIRST}"""

QUOTE_METRICS_SQL = """
SELECT seq, ts, venue, symbol,
  CASE WHEN bid_price > 0 AND ask_price > 0
       THEN CAST(ask_price - bid_price AS DOUBLE) / (CAST(ask_price + bid_price AS DOUBLE) / 2) * 10000 END
    AS spread_bps,
  CAST(bid_size AS DOUBLE) AS depth_10bps_bid, CAST(ask_size AS DOUBLE) AS depth_10bps_ask,
  CASE WHEN bid_size + ask_size > 0 THEN CAST(bid_size - ask_size AS DOUBLE) / CAST(bid_size + ask_size AS DOUBLE) END
    AS imbalance,
  CASE WHEN bid_price > 0 AND ask_price > 0 THEN CAST(ask_price + bid_price AS DOUBLE) / 2 END AS mid
FROM raw_book_l1"""

QUOTES_IN_RANGE_SQL = """
SELECT * FROM raw_book_l1
WHERE ts >= TIMESTAMPTZ '2026-03-02 06:00:00+00' AND ts < TIMESTAMPTZ '2026-03-02 07:00:00+00'"""

_SNAPSHOT_AS_OF_US = "epoch_us(TIMESTAMPTZ '2026-03-02 18:00:00+00')"

SNAPSHOT_FEATURES_SQL = f"""
WITH latest AS (
  SELECT DISTINCT ON (venue, symbol) *, ts AS q_ts FROM raw_book_l1
  WHERE ts <= TIMESTAMPTZ '2026-03-02 18:00:00+00'
  ORDER BY venue, symbol, {NEWEST_FIRST})
SELECT TIMESTAMPTZ '2026-03-02 18:00:00+00' AS ts, venue, symbol, {_metrics(_SNAPSHOT_AS_OF_US, snapshot=True)}
FROM latest WHERE bid_price > 0 AND ask_price > 0"""

LATEST_WRITE_PER_KEY_SQL = f"""
WITH {DEDUPED_FEATURES_CTE}
SELECT * FROM deduped"""

UPSERTED_FEATURES_SQL = f"""
WITH {DEDUPED_FEATURES_CTE},
built AS ({MINUTE_FEATURES_SQL})
SELECT ts, venue, symbol, spread_bps, depth_10bps_bid, depth_10bps_ask, imbalance, freshness_ms, mid
FROM deduped d WHERE NOT EXISTS (
  SELECT 1 FROM built b WHERE b.ts = d.ts AND b.venue = d.venue AND b.symbol = d.symbol)
UNION ALL SELECT * FROM built"""

_REBUILD_AS_OF = "TIMESTAMPTZ '2026-03-02 12:00:30+00'"
_REBUILT = minute_features_sql(
    where="ts >= TIMESTAMPTZ '2026-03-02 11:57:00+00' AND ts < TIMESTAMPTZ '2026-03-02 12:00:00+00'",
    as_of_us=f"epoch_us({_REBUILD_AS_OF})")

REBUILT_RECENT_FEATURES_SQL = f"""
WITH {DEDUPED_FEATURES_CTE},
built AS ({_REBUILT})
SELECT ts, venue, symbol, spread_bps, depth_10bps_bid, depth_10bps_ask, imbalance, freshness_ms, mid
FROM deduped d WHERE NOT EXISTS (
  SELECT 1 FROM built b WHERE b.ts = d.ts AND b.venue = d.venue AND b.symbol = d.symbol)
UNION ALL SELECT * FROM built"""

SUBSCRIBED_MARKETS_CTE = """
subs AS (
  SELECT DISTINCT venue, lower(regexp_replace(item, '^\\s+|\\s+$', '', 'g')) AS symbol
  FROM (SELECT venue, unnest(string_split(symbols, ',')) AS item FROM subscriptions)
  WHERE lower(regexp_replace(item, '^\\s+|\\s+$', '', 'g')) <> '')"""

SUBSCRIBED_QUOTES_SQL = f"""
WITH {SUBSCRIBED_MARKETS_CTE}
SELECT q.* FROM raw_book_l1 q WHERE EXISTS (
  SELECT 1 FROM subs s WHERE s.venue = q.venue AND s.symbol = q.symbol)"""

ON_TIME_QUOTES_CTE = """
on_time AS (
  SELECT * FROM (
    SELECT *, max(epoch_us(ts)) OVER (ORDER BY coalesce(seq, -9223372036854775807)
                                      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_us
    FROM raw_book_l1)
  WHERE prior_us IS NULL OR (epoch_us(ts) // 60000000) * 60000000 + 60000000 + 180000000 > prior_us)"""

STREAMED_FEATURES_SQL = minute_features_sql(source="on_time", ctes=ON_TIME_QUOTES_CTE)

HOURLY_ON_TIME_COUNTS_SQL = """
WITH marked AS (
  SELECT 'trades' AS feed, venue, ts, max(epoch_us(ts)) OVER (ORDER BY coalesce(seq, -9223372036854775807)
         RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_us FROM raw_trades
  UNION ALL
  SELECT 'quotes' AS feed, venue, ts, max(epoch_us(ts)) OVER (ORDER BY coalesce(seq, -9223372036854775807)
         RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_us FROM raw_book_l1),
on_time AS (
  SELECT * FROM marked
  WHERE prior_us IS NULL OR (epoch_us(ts) // 3600000000) * 3600000000 + 3600000000 + 600000000 > prior_us)
SELECT venue, to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS bucket_start,
  CAST(count(*) FILTER (WHERE feed = 'trades') AS BIGINT) AS trades,
  CAST(count(*) FILTER (WHERE feed = 'quotes') AS BIGINT) AS quotes
FROM on_time GROUP BY ALL"""


def decoded_minute_features_sql(quotes_sql: str) -> str:
    """Minute features over the quotes a SQL statement decodes from the landed frames."""
    return minute_features_sql(source=f"({quotes_sql})")
