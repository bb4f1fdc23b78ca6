"""Expected results of the frame-routing and first-venue decoding jobs stated as SQL
(DuckDB dialect, JSON functions); tables are views under their names."""

# ``j`` is the payload when it is valid JSON, else NULL: JSON functions only ever see valid text.
_VALID = "SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM frames"
_IS_OBJECT = "(json_type(j) = 'OBJECT')"
_STREAM = "CASE WHEN json_type(j, '$.stream') = 'VARCHAR' THEN json_extract_string(j, '$.stream') END"
_CHANNEL = "CASE WHEN json_type(j, '$.channel') = 'VARCHAR' THEN json_extract_string(j, '$.channel') END"

FRAME_KINDS_SQL = f"""
SELECT DISTINCT seq, venue,
  CASE WHEN NOT coalesce({_IS_OBJECT}, false) THEN 'bad_json'
       WHEN venue = 'binance_perps' AND ends_with({_STREAM}, '@trade') THEN 'trade'
       WHEN venue = 'binance_perps' AND ends_with({_STREAM}, '@bookTicker') THEN 'quote'
       WHEN venue = 'hyperliquid_perps' AND {_CHANNEL} = 'trades' AND json_type(j, '$.data') = 'ARRAY'
         THEN 'trade'
       WHEN venue = 'hyperliquid_perps' AND {_CHANNEL} = 'l2Book' AND json_type(j, '$.data') = 'OBJECT'
         THEN 'quote'
       ELSE 'ignored' END AS kind
FROM ({_VALID})"""


def _text(key: str) -> str:
    return f"json_extract_string(j, '$.data.{key}')"


def _time(key: str) -> str:
    return f"TRY_CAST({_text(key)} AS BIGINT)"


def _bad(*keys: str) -> str:
    return " OR ".join(f"({_text(k)} IS NOT NULL AND TRY_CAST({_text(k)} AS DECIMAL(28,10)) IS NULL)" for k in keys)


def _kind_frames(kind: str) -> str:
    return (f"SELECT * FROM (SELECT DISTINCT seq, venue, j FROM ({_VALID}) WHERE venue = 'binance_perps') "
            f"WHERE seq IN (SELECT seq FROM ({FRAME_KINDS_SQL}) WHERE kind = '{kind}')")


FIRST_VENUE_TRADES_SQL = f"""
SELECT seq, to_timestamp(0) + to_milliseconds(coalesce({_time('T')}, {_time('E')})) AS ts, venue,
  lower({_text('s')}) AS symbol, TRY_CAST({_text('p')} AS DECIMAL(28,10)) AS price,
  TRY_CAST({_text('q')} AS DECIMAL(28,10)) AS size,
  CASE WHEN json_extract(j, '$.data.m') = 'true'::JSON THEN 'sell' ELSE 'buy' END AS side
FROM ({_kind_frames('trade')})
WHERE coalesce({_text('s')}, '') <> '' AND coalesce({_time('T')}, {_time('E')}) IS NOT NULL
  AND NOT ({_bad('p', 'q')})"""

FIRST_VENUE_QUOTES_SQL = f"""
SELECT seq, to_timestamp(0) + to_milliseconds({_time('E')}) AS ts, venue, lower({_text('s')}) AS symbol,
  TRY_CAST({_text('b')} AS DECIMAL(28,10)) AS bid_price, TRY_CAST({_text('B')} AS DECIMAL(28,10)) AS bid_size,
  TRY_CAST({_text('a')} AS DECIMAL(28,10)) AS ask_price, TRY_CAST({_text('A')} AS DECIMAL(28,10)) AS ask_size
FROM ({_kind_frames('quote')})
WHERE coalesce({_text('s')}, '') <> '' AND {_time('E')} IS NOT NULL AND NOT ({_bad('b', 'B', 'a', 'A')})"""


def _second_venue(kind: str) -> str:
    return (f"SELECT * FROM (SELECT DISTINCT seq, venue, j FROM ({_VALID}) WHERE venue = 'hyperliquid_perps') "
            f"WHERE seq IN (SELECT seq FROM ({FRAME_KINDS_SQL}) WHERE kind = '{kind}')")


def _el(key: str) -> str:
    return f"json_extract_string(el, '$.{key}')"


SECOND_VENUE_TRADES_SQL = f"""
WITH e AS (
  SELECT seq, venue, unnest(CAST(json_extract(j, '$.data') AS JSON[])) AS el,
         unnest(range(CAST(json_array_length(j, '$.data') AS BIGINT))) AS i
  FROM ({_second_venue('trade')})),
usable AS (
  SELECT * FROM e
  WHERE coalesce({_el('coin')}, '') <> '' AND coalesce({_el('px')}, '') <> '' AND coalesce({_el('sz')}, '') <> ''
    AND coalesce({_el('side')}, '') <> '')
SELECT seq, CAST(i AS INTEGER) AS element, to_timestamp(0) + to_milliseconds(TRY_CAST({_el('time')} AS BIGINT)) AS ts,
  venue, lower({_el('coin')}) AS symbol, TRY_CAST({_el('px')} AS DECIMAL(28,10)) AS price,
  TRY_CAST({_el('sz')} AS DECIMAL(28,10)) AS size, lower({_el('side')}) AS side
FROM usable
WHERE TRY_CAST({_el('time')} AS BIGINT) IS NOT NULL AND TRY_CAST({_el('px')} AS DECIMAL(28,10)) IS NOT NULL
  AND TRY_CAST({_el('sz')} AS DECIMAL(28,10)) IS NOT NULL"""


def _side(index: int, order: str) -> str:
    return f"""
  SELECT DISTINCT ON (seq) seq, px, sz FROM (
    SELECT seq, TRY_CAST(json_extract_string(l, '$.px') AS DECIMAL(38,18)) AS px,
           TRY_CAST(json_extract_string(l, '$.sz') AS DECIMAL(38,18)) AS sz, i
    FROM (SELECT seq, unnest(CAST(json_extract(levels, '$[{index}]') AS JSON[])) AS l,
                 unnest(range(CAST(json_array_length(levels, '$[{index}]') AS BIGINT))) AS i FROM two_sided))
  WHERE px IS NOT NULL AND sz IS NOT NULL
  ORDER BY seq, px {order}, i"""


BOOK_TOP_CTES = f"""
books AS ({_second_venue('quote')}),
two_sided AS (
  SELECT seq, json_extract(j, '$.data.levels') AS levels FROM books
  WHERE json_type(j, '$.data.levels') = 'ARRAY' AND json_array_length(j, '$.data.levels') = 2
    AND json_type(j, '$.data.levels[0]') = 'ARRAY' AND json_type(j, '$.data.levels[1]') = 'ARRAY'),
bids AS ({_side(0, 'DESC')}),
asks AS ({_side(1, 'ASC')}),
top AS (
  SELECT b.seq, CAST(b.px AS DECIMAL(28,10)) AS bid_price, CAST(b.sz AS DECIMAL(28,10)) AS bid_size,
         CAST(a.px AS DECIMAL(28,10)) AS ask_price, CAST(a.sz AS DECIMAL(28,10)) AS ask_size
  FROM bids b JOIN asks a USING (seq))"""

BOOK_TOPS_SQL = f"""
WITH {BOOK_TOP_CTES}
SELECT books.seq, top.bid_price, top.bid_size, top.ask_price, top.ask_size
FROM books LEFT JOIN top USING (seq)"""

SECOND_VENUE_QUOTES_SQL = f"""
WITH {BOOK_TOP_CTES}
SELECT books.seq, to_timestamp(0) + to_milliseconds(TRY_CAST(json_extract_string(j, '$.data.time') AS BIGINT)) AS ts,
  venue, lower(json_extract_string(j, '$.data.coin')) AS symbol,
  top.bid_price, top.bid_size, top.ask_price, top.ask_size
FROM books JOIN top USING (seq)
WHERE coalesce(json_extract_string(j, '$.data.coin'), '') <> ''
  AND coalesce(TRY_CAST(json_extract_string(j, '$.data.time') AS BIGINT), 0) <> 0"""

ALL_TRADES_SQL = f"""
SELECT seq, CAST(0 AS INTEGER) AS element, ts, venue, symbol, price, size, side FROM ({FIRST_VENUE_TRADES_SQL})
UNION ALL
SELECT * FROM ({SECOND_VENUE_TRADES_SQL})"""

ALL_QUOTES_SQL = f"""
SELECT * FROM ({FIRST_VENUE_QUOTES_SQL})
UNION ALL
SELECT * FROM ({SECOND_VENUE_QUOTES_SQL})"""

_FRAME_REASON = f"""
CASE
  WHEN kind = 'bad_json' THEN 'bad_json'
  WHEN venue = 'binance_perps' AND kind = 'trade' THEN CASE
    WHEN coalesce({_text('s')}, '') = '' THEN 'no_symbol'
    WHEN coalesce({_time('T')}, {_time('E')}) IS NULL THEN 'no_time'
    WHEN {_bad('p', 'q')} THEN 'bad_number' END
  WHEN venue = 'binance_perps' AND kind = 'quote' THEN CASE
    WHEN coalesce({_text('s')}, '') = '' THEN 'no_symbol'
    WHEN {_time('E')} IS NULL THEN 'no_time'
    WHEN {_bad('b', 'B', 'a', 'A')} THEN 'bad_number' END
  WHEN venue = 'hyperliquid_perps' AND kind = 'quote' THEN CASE
    WHEN coalesce({_text('coin')}, '') = '' THEN 'no_symbol'
    WHEN coalesce({_time('time')}, 0) = 0 THEN 'no_time' END
END"""

REJECTED_RECORDS_SQL = f"""
WITH base AS (
  SELECT f.seq, f.venue, f.payload, f.j, k.kind
  FROM (SELECT DISTINCT seq, venue, payload, j FROM ({_VALID})) f JOIN ({FRAME_KINDS_SQL}) k USING (seq, venue)),
frame_level AS (
  SELECT seq, CAST(NULL AS INTEGER) AS element, venue, {_FRAME_REASON} AS reason, payload FROM base),
e AS (
  SELECT seq, venue, payload, unnest(CAST(json_extract(j, '$.data') AS JSON[])) AS el,
         unnest(range(CAST(json_array_length(j, '$.data') AS BIGINT))) AS i
  FROM base WHERE venue = 'hyperliquid_perps' AND kind = 'trade'),
element_level AS (
  SELECT seq, CAST(i AS INTEGER) AS element, venue,
    CASE WHEN TRY_CAST({_el('time')} AS BIGINT) IS NULL THEN 'no_time'
         WHEN TRY_CAST({_el('px')} AS DECIMAL(28,10)) IS NULL OR TRY_CAST({_el('sz')} AS DECIMAL(28,10)) IS NULL
           THEN 'bad_number' END AS reason, payload
  FROM e
  WHERE coalesce({_el('coin')}, '') <> '' AND coalesce({_el('px')}, '') <> '' AND coalesce({_el('sz')}, '') <> ''
    AND coalesce({_el('side')}, '') <> '')
SELECT * FROM frame_level WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM element_level WHERE reason IS NOT NULL"""

HOURLY_REJECTS_SQL = f"""
WITH r AS ({REJECTED_RECORDS_SQL}),
landed AS (SELECT DISTINCT seq, received_at FROM frames)
SELECT venue, reason, to_timestamp((epoch_us(received_at) // 3600000000) * 3600) AS bucket_start,
  count(*) AS rejects, count(DISTINCT seq) AS frames
FROM r JOIN landed USING (seq) GROUP BY ALL"""

HOURLY_LANDING_LAG_SQL = f"""
WITH q AS ({ALL_QUOTES_SQL}),
landed AS (SELECT DISTINCT seq, received_at FROM frames),
l AS (
  SELECT q.venue, landed.received_at,
         CAST(trunc((epoch_us(landed.received_at) - epoch_us(q.ts)) / 1000) AS BIGINT) AS lag_ms
  FROM q JOIN landed USING (seq))
SELECT venue, to_timestamp((epoch_us(received_at) // 3600000000) * 3600) AS bucket_start, count(*) AS quotes,
  avg(lag_ms) AS avg_lag_ms, max(lag_ms) AS max_lag_ms, count(*) FILTER (WHERE lag_ms > 60000) AS late_quotes
FROM l GROUP BY ALL"""

STREAMED_RECORDS_SQL = f"""
SELECT 'trade' AS kind, seq, element, ts, venue, symbol, price, size, side,
  CAST(NULL AS DECIMAL(28,10)) AS bid_price, CAST(NULL AS DECIMAL(28,10)) AS bid_size,
  CAST(NULL AS DECIMAL(28,10)) AS ask_price, CAST(NULL AS DECIMAL(28,10)) AS ask_size
FROM ({ALL_TRADES_SQL})
UNION ALL
SELECT 'quote' AS kind, seq, CAST(NULL AS INTEGER) AS element, ts, venue, symbol, CAST(NULL AS DECIMAL(28,10)) AS price,
  CAST(NULL AS DECIMAL(28,10)) AS size, CAST(NULL AS VARCHAR) AS side, bid_price, bid_size, ask_price, ask_size
FROM ({ALL_QUOTES_SQL})"""

CHECKED_TRADES_SQL = f"""
WITH landed AS (SELECT DISTINCT seq, received_at FROM frames),
t AS (SELECT * FROM ({ALL_TRADES_SQL}) JOIN landed USING (seq)
      WHERE price > 0 AND abs(epoch_us(received_at) - epoch_us(ts)) <= 300000000
        AND ts + INTERVAL 5 MINUTE < (SELECT max(received_at) FROM frames)),
q AS (SELECT DISTINCT ON (venue, symbol, ts) * FROM ({ALL_QUOTES_SQL}) JOIN landed USING (seq)
      WHERE abs(epoch_us(received_at) - epoch_us(ts)) <= 300000000 ORDER BY venue, symbol, ts, seq DESC),
j AS (SELECT t.seq, t.element, t.ts, t.venue, t.symbol, t.price, CASE WHEN q.ts >= t.ts - INTERVAL 5 MINUTE THEN q END AS quote
      FROM t ASOF LEFT JOIN q ON t.venue = q.venue AND t.symbol = q.symbol AND t.ts >= q.ts),
f AS (SELECT * EXCLUDE quote, quote.ts AS quote_ts, quote.bid_price AS bid_price, quote.ask_price AS ask_price FROM j)
SELECT seq, element, ts, venue, symbol, price,
  CASE WHEN bid_price > 0 AND ask_price > 0 THEN 'outside' ELSE 'no_quote' END AS finding, quote_ts, bid_price, ask_price
FROM f WHERE NOT coalesce(bid_price > 0 AND ask_price > 0 AND price BETWEEN bid_price AND ask_price, false)"""
