"""Expected results of the rule jobs stated as SQL (DuckDB dialect); tables are views under their names."""

from perpwatch.plans.features_sql import DEDUPED_FEATURES_CTE, MINUTE_FEATURES_SQL
from perpwatch.sources.rules import SHIPPED_RULES

_AS_OF = "TIMESTAMPTZ '2026-03-02 12:00:30+00'"

LOADED_RULES_SQL = """
SELECT rule_id, metric, op, threshold, coalesce(description, rule_id) AS description,
  coalesce(severity, 'warn') AS severity, coalesce(actions, []::VARCHAR[]) AS actions, scope_venue, scope_symbol,
  CASE WHEN rule_id IS NULL OR rule_id = '' OR metric IS NULL OR metric = '' OR op IS NULL OR op = ''
            OR threshold IS NULL THEN 'missing_field'
       WHEN count(*) OVER (PARTITION BY rule_id) > 1 THEN 'duplicate_id'
       ELSE 'ok' END AS status
FROM risk_rules"""

_OK_RULES_CTE = f"ok_rules AS (SELECT * FROM ({LOADED_RULES_SQL}) WHERE status = 'ok')"

NEWEST_RECENT_ROWS_SQL = f"""
WITH {DEDUPED_FEATURES_CTE}
SELECT venue, symbol, CAST(rank AS INTEGER) AS rank, ts, spread_bps, depth_10bps_bid, depth_10bps_ask,
  imbalance, freshness_ms
FROM (SELECT *, row_number() OVER (PARTITION BY venue, symbol ORDER BY ts DESC) AS rank FROM deduped
      WHERE ts >= {_AS_OF} - INTERVAL 5 MINUTE AND ts <= {_AS_OF})
WHERE rank <= 2"""

HEAD_AND_PREVIOUS_SQL = f"""
WITH r AS ({NEWEST_RECENT_ROWS_SQL})
SELECT h.venue, h.symbol, h.ts, h.spread_bps, h.depth_10bps_bid, h.depth_10bps_ask, h.imbalance, h.freshness_ms,
  p.ts AS prev_ts, p.spread_bps AS prev_spread_bps, p.depth_10bps_bid AS prev_depth_10bps_bid,
  p.depth_10bps_ask AS prev_depth_10bps_ask, p.imbalance AS prev_imbalance, p.freshness_ms AS prev_freshness_ms
FROM r h LEFT JOIN r p ON p.venue = h.venue AND p.symbol = h.symbol AND p.rank = 2
WHERE h.rank = 1"""

_SCOPE = ("(r.scope_venue IS NULL OR r.scope_venue = m.venue) AND "
          "(r.scope_symbol IS NULL OR r.scope_symbol = m.symbol)")

SCOPED_PAIRS_SQL = f"""
WITH {_OK_RULES_CTE}, m AS ({HEAD_AND_PREVIOUS_SQL})
SELECT m.venue, m.symbol, r.rule_id FROM m JOIN ok_rules r ON {_SCOPE}"""


def _pick(prefix: str = "") -> str:
    return ("CASE r.metric "
            + " ".join(f"WHEN '{c}' THEN CAST(m.{prefix}{c} AS DOUBLE)"
                       for c in ["spread_bps", "depth_10bps_bid", "depth_10bps_ask", "imbalance", "freshness_ms"])
            + " END")


_BREACH = """coalesce(CASE op
  WHEN '>' THEN value > threshold WHEN '>=' THEN value >= threshold
  WHEN '<' THEN value < threshold WHEN '<=' THEN value <= threshold
  WHEN 'abs>' THEN abs(value) > threshold
  WHEN 'pct_change>' THEN CASE WHEN prev_value IS NULL OR prev_value = 0 THEN false
                               ELSE abs((value - prev_value) / prev_value) * 100 > threshold END
  END, false)"""

BREACHING_ROWS_SQL = f"""
WITH {DEDUPED_FEATURES_CTE}, {_OK_RULES_CTE},
m AS (
  SELECT *, lag(ts) OVER w AS p_ts,
    lag(spread_bps) OVER w AS p_spread_bps, lag(depth_10bps_bid) OVER w AS p_depth_10bps_bid,
    lag(depth_10bps_ask) OVER w AS p_depth_10bps_ask, lag(imbalance) OVER w AS p_imbalance,
    lag(freshness_ms) OVER w AS p_freshness_ms
  FROM deduped WINDOW w AS (PARTITION BY venue, symbol ORDER BY ts)),
t AS (
  SELECT m.ts, m.venue, m.symbol, r.rule_id, r.metric, r.op, {_pick()} AS value,
    CASE WHEN m.p_ts >= m.ts - INTERVAL 5 MINUTE THEN {_pick('p_')} END AS prev_value, r.threshold
  FROM m JOIN ok_rules r ON {_SCOPE})
SELECT * FROM t WHERE value IS NOT NULL AND {_BREACH}"""

_ACTIONS = "'[' || array_to_string(list_transform(actions, lambda x: '\"' || x || '\"'), ', ') || ']'"
_MESSAGE = ("description || ' | ' || metric || '=' || printf('%.6f', value) || ' thr=' "
            "|| CAST(threshold AS VARCHAR) || ' | ' || venue || ':' || symbol")

PASS_EVENTS_SQL = f"""
WITH {_OK_RULES_CTE}, m AS ({HEAD_AND_PREVIOUS_SQL}),
t AS (
  SELECT m.venue, m.symbol, m.ts AS feature_ts, r.rule_id, r.severity, r.metric, r.op, r.description, r.actions,
    r.threshold, {_pick()} AS value, {_pick('prev_')} AS prev_value
  FROM m JOIN ok_rules r ON {_SCOPE}),
b AS (
  SELECT * FROM t WHERE value IS NOT NULL AND {_BREACH}
    AND NOT EXISTS (SELECT 1 FROM risk_events e WHERE e.rule_id = t.rule_id AND e.venue = t.venue
                    AND e.symbol = t.symbol AND e.ts > {_AS_OF} - INTERVAL 3 MINUTE AND e.ts <= {_AS_OF}))
SELECT {_AS_OF} AS ts, venue, symbol, rule_id, severity, metric, value, threshold, {_MESSAGE} AS message,
  {_ACTIONS} AS actions, feature_ts
FROM b"""

PASS_SUMMARY_SQL = f"""
SELECT {_AS_OF} AS as_of,
  (SELECT count(*) FROM ({HEAD_AND_PREVIOUS_SQL})) AS markets_checked,
  (SELECT count(*) FROM ({LOADED_RULES_SQL}) WHERE status = 'ok') AS rules_loaded,
  (SELECT count(*) FROM ({PASS_EVENTS_SQL})) AS events_fired"""

LOG_AFTER_APPEND_SQL = f"""
WITH n AS ({PASS_EVENTS_SQL})
SELECT * FROM risk_events
UNION ALL
SELECT * FROM n WHERE NOT EXISTS (
  SELECT 1 FROM risk_events e WHERE e.ts = n.ts AND e.rule_id = n.rule_id AND e.venue = n.venue
  AND e.symbol = n.symbol)"""

DISTINCT_EVENTS_SQL = "SELECT DISTINCT * FROM risk_events"

EVENTS_PER_RULE_SQL = """
WITH e AS (SELECT DISTINCT * FROM risk_events),
g AS (SELECT venue, symbol, rule_id, severity, count(*) AS events, max(ts) AS latest_ts FROM e GROUP BY ALL)
SELECT g.venue, g.symbol, g.rule_id, g.severity, g.events, g.latest_ts, max(e.value) AS latest_value
FROM g JOIN e ON e.venue = g.venue AND e.symbol = g.symbol AND e.rule_id = g.rule_id
  AND e.severity = g.severity AND e.ts = g.latest_ts
GROUP BY ALL"""

TOP_ALERTING_SQL = """
WITH e AS (SELECT DISTINCT * FROM risk_events WHERE rule_id <> 'manual_test_event'),
m AS (SELECT venue, symbol, count(*) AS events, count(*) FILTER (WHERE severity = 'critical') AS critical,
        max(ts) AS last_ts FROM e GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY events DESC, venue, symbol) AS INTEGER) AS rank, venue, symbol, events,
  critical, last_ts
FROM m ORDER BY events DESC, venue, symbol LIMIT 10"""


def _cooloff_sql(breaches_sql: str, time_col: str, columns: str, order_col: str | None = None) -> str:
    """Rows of ``breaches_sql`` that fire after a 3-minute cool-off per rule and market,
    as a recursive fold over each key's breaches in time order (or ``order_col`` order)."""
    return f"""
WITH RECURSIVE o AS (
  SELECT *, row_number() OVER (PARTITION BY rule_id, venue, symbol ORDER BY {order_col or time_col}) AS rn
  FROM ({breaches_sql})),
r AS (
  SELECT rule_id, venue, symbol, rn, {time_col} AS last_fire, true AS fired FROM o WHERE rn = 1
  UNION ALL
  SELECT o.rule_id, o.venue, o.symbol, o.rn,
    CASE WHEN o.{time_col} >= r.last_fire + INTERVAL 3 MINUTE THEN o.{time_col} ELSE r.last_fire END,
    coalesce(o.{time_col} >= r.last_fire + INTERVAL 3 MINUTE, false)
  FROM r JOIN o ON o.rule_id = r.rule_id AND o.venue = r.venue AND o.symbol = r.symbol AND o.rn = r.rn + 1)
SELECT {columns} FROM o JOIN r USING (rule_id, venue, symbol, rn) WHERE r.fired"""


COOLED_BREACHES_SQL = _cooloff_sql(
    BREACHING_ROWS_SQL, "ts", "ts, venue, symbol, rule_id, metric, op, value, prev_value, threshold")


def _replay_sql(rules_cte: str, features_cte: str = DEDUPED_FEATURES_CTE, between: tuple[str, str] | None = None) -> str:
    """Every tick t (a multiple of 30 s) at which a row of minute m is visible
    (m + 1 min <= t <= m + 5 min); head = newest visible row, prev = next newest.
    ``between`` keeps a slice of the ticks; the events logged before it have fired already."""
    ticks = f"""
WITH {features_cte}, {rules_cte},
visible AS (
  SELECT d.*, to_timestamp(t) AS tick
  FROM deduped d, generate_series(CAST(epoch(d.ts) AS BIGINT) + 60, CAST(epoch(d.ts) AS BIGINT) + 300, 30) AS g(t)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY venue, symbol, tick ORDER BY ts DESC) AS k FROM visible),
m AS (
  SELECT h.*, p.spread_bps AS prev_spread_bps, p.depth_10bps_bid AS prev_depth_10bps_bid,
    p.depth_10bps_ask AS prev_depth_10bps_ask, p.imbalance AS prev_imbalance, p.freshness_ms AS prev_freshness_ms
  FROM ranked h LEFT JOIN ranked p ON p.venue = h.venue AND p.symbol = h.symbol AND p.tick = h.tick AND p.k = 2
  WHERE h.k = 1),
t AS (
  SELECT m.tick, m.venue, m.symbol, m.ts AS feature_ts, r.rule_id, r.severity, r.metric, r.op, r.description,
    r.actions, r.threshold, {_pick()} AS value, {_pick('prev_')} AS prev_value
  FROM m JOIN ok_rules r ON {_SCOPE})
SELECT * FROM t WHERE value IS NOT NULL AND {_BREACH}"""
    columns = (f"tick AS ts, venue, symbol, rule_id, severity, metric, value, threshold, {_MESSAGE} AS message, "
               f"{_ACTIONS} AS actions, feature_ts")
    if between is None:
        return _cooloff_sql(ticks, "tick", columns)
    start, end = between
    seeded = f"""SELECT * FROM ({ticks}) WHERE tick >= {start} AND tick < {end} UNION ALL BY NAME
      SELECT rule_id, venue, symbol, max(ts) AS tick FROM risk_events WHERE ts < {start} GROUP BY ALL"""
    return f"SELECT * FROM ({_cooloff_sql(seeded, 'tick', columns)}) WHERE ts >= {start}"


REPLAYED_EVENTS_SQL = _replay_sql(_OK_RULES_CTE)
SLICE_EVENTS_SQL = _replay_sql(_OK_RULES_CTE, between=(
    "TIMESTAMPTZ '2026-03-02 05:00:00+00'", "TIMESTAMPTZ '2026-03-02 11:00:00+00'"))


def _literal(value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    if isinstance(value, list):
        return "[" + ", ".join(_literal(v) for v in value) + "]::VARCHAR[]"
    return f"CAST({float(value)!r} AS DOUBLE)"


def shipped_rule_replay_sql(rule_id: str) -> str:
    """Replay of one shipped rule on its own, every market in scope."""
    rule = next(r for r in SHIPPED_RULES if r[0] == rule_id)
    names = ["rule_id", "metric", "op", "threshold", "description", "severity", "actions"]
    row = ", ".join(f"{_literal(v)} AS {n}" for n, v in zip(names, rule))
    cte = f"ok_rules AS (SELECT {row}, CAST(NULL AS VARCHAR) AS scope_venue, CAST(NULL AS VARCHAR) AS scope_symbol)"
    return _replay_sql(cte)


FIRINGS_PER_RULE_SQL = f"""
SELECT rule_id, venue, symbol, count(*) AS firings, min(ts) AS first_ts, max(ts) AS last_ts,
  count(DISTINCT feature_ts) AS breach_minutes
FROM ({REPLAYED_EVENTS_SQL}) GROUP BY ALL"""

QUOTE_REPLAY_SQL = _replay_sql(_OK_RULES_CTE, f"deduped AS ({MINUTE_FEATURES_SQL})")

SUPPRESSION_SQL = f"""
WITH b AS (SELECT rule_id, venue, symbol, count(*) AS breaches FROM ({BREACHING_ROWS_SQL}) GROUP BY ALL),
f AS (SELECT rule_id, venue, symbol, count(*) AS firings FROM ({COOLED_BREACHES_SQL}) GROUP BY ALL)
SELECT rule_id, venue, symbol, breaches, firings, breaches - firings AS suppressed,
  (breaches - firings) / breaches AS suppressed_share
FROM b JOIN f USING (rule_id, venue, symbol)"""


def _shipped_rules_cte() -> str:
    rows = " UNION ALL ".join(
        f"SELECT {_literal(r[0])} AS rule_id, {_literal(r[1])} AS metric, {_literal(r[2])} AS op, "
        f"{_literal(r[3])} AS threshold" for r in SHIPPED_RULES)
    return f"shipped AS ({rows})"


ARRIVAL_ORDER_FIRINGS_SQL = _cooloff_sql(f"""
WITH {_shipped_rules_cte()},
t AS (
  SELECT m.id, m.ts, m.venue, m.symbol, r.rule_id, r.op, r.threshold, {_pick()} AS value,
    CAST(NULL AS DOUBLE) AS prev_value
  FROM features_1m m, shipped r)
SELECT id, ts, venue, symbol, rule_id, value FROM t WHERE value IS NOT NULL AND {_BREACH}""",
    "ts", "id, ts, venue, symbol, rule_id, value", order_col="id")

EPISODES_SQL = f"""
WITH {DEDUPED_FEATURES_CTE},
f AS (SELECT ts, venue, symbol, lag(ts) OVER w AS before, lead(ts) OVER w AS after FROM deduped
      WINDOW w AS (PARTITION BY venue, symbol ORDER BY ts)),
b AS (SELECT rule_id, venue, symbol, ts, value, before, after FROM ({BREACHING_ROWS_SQL}) JOIN f USING (ts, venue, symbol)),
s AS (SELECT *, CASE WHEN before >= ts - INTERVAL 5 MINUTE AND lag(ts) OVER k = before THEN 0 ELSE 1 END AS new
      FROM b WINDOW k AS (PARTITION BY rule_id, venue, symbol ORDER BY ts)),
n AS (SELECT *, sum(new) OVER (PARTITION BY rule_id, venue, symbol ORDER BY ts) AS episode FROM s)
SELECT rule_id, venue, symbol, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS breaches, min(value) AS min_value,
  max(value) AS max_value, CASE WHEN max(after) <= max(ts) + INTERVAL 5 MINUTE AND count(after) = count(*) THEN max(after) END AS recovered_ts
FROM n GROUP BY rule_id, venue, symbol, episode"""

_LEVELS = {"all": "", "venue": "venue", "market": "venue, symbol", "rule": "rule_id", "venue_rule": "venue, rule_id",
           "market_rule": "venue, symbol, rule_id"}
EVENT_TOTALS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{name}' AS level, {", ".join(c if c in group else f"NULL AS {c}" for c in ["venue", "symbol", "rule_id"])},
  count(*) AS events, count(*) FILTER (WHERE severity = 'critical') AS critical_events,
  count(DISTINCT (venue, symbol)) AS markets, max(ts) AS latest_ts
FROM (SELECT DISTINCT * FROM risk_events) {"GROUP BY " + group if group else "HAVING count(*) > 0"}"""
                                       for name, group in _LEVELS.items())

INCIDENTS_SQL = f"""
WITH e AS ({EPISODES_SQL}),
n AS (SELECT *, CASE WHEN start_ts <= max(end_ts) OVER (PARTITION BY rule_id, venue ORDER BY start_ts, symbol
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 1 MINUTE THEN 0 ELSE 1 END AS new FROM e),
i AS (SELECT *, sum(new) OVER (PARTITION BY rule_id, venue ORDER BY start_ts, symbol) AS incident,
        (SELECT count(*) FROM e o WHERE o.rule_id = n.rule_id AND o.venue = n.venue AND n.start_ts BETWEEN o.start_ts AND o.end_ts) AS covering
      FROM n)
SELECT rule_id, venue, min(start_ts) AS start_ts, max(end_ts) AS end_ts, count(*) AS episodes, count(DISTINCT symbol) AS markets,
  max(covering) AS peak_markets, arg_max(start_ts, (covering, -epoch_us(start_ts))) AS peak_ts
FROM i GROUP BY rule_id, venue, incident"""


def _fitted_sql(rule_id: str, metric: str, op: str) -> str:
    value = f"abs({metric})" if op == "abs>" else f"CAST({metric} AS DOUBLE)"
    beyond, tightest = ("<", "max") if op == "<" else (">", "min")
    return f"""
SELECT '{rule_id}' AS rule_id, venue, symbol, '{metric}' AS metric, '{op}' AS op, {tightest}(v) AS threshold, n AS minutes,
  arg_{tightest}(beyond, v) AS breaches
FROM (SELECT venue, symbol, v, n, (SELECT count(*) FROM deduped d WHERE d.venue = c.venue AND d.symbol = c.symbol AND {value} {beyond} c.v) AS beyond
      FROM (SELECT venue, symbol, {value} AS v, count(*) OVER (PARTITION BY venue, symbol) AS n FROM deduped WHERE {metric} IS NOT NULL) c)
WHERE beyond * 20 <= n GROUP BY venue, symbol, n"""


FITTED_THRESHOLDS_SQL = f"WITH {DEDUPED_FEATURES_CTE}" + "\nUNION ALL\n".join(_fitted_sql(*r[:3]) for r in SHIPPED_RULES)


def replayed_features_sql(features_sql: str) -> str:
    """Replay of the rule table over the features that a SQL statement builds."""
    return _replay_sql(_OK_RULES_CTE, f"deduped AS ({features_sql})")
