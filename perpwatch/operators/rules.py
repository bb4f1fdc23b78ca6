"""Rule evaluation over minute features: single passes at a given time and replays of
repeated passes over stored history.

Rules are a small table joined to markets by scope. Scope matching is an equi-join:
each market offers its four scope patterns ((venue, symbol), (venue, any),
(any, symbol), (any, any)) and every rule matches exactly one, so there is no
nested-loop join. The rule table is broadcast only after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perpwatch.functions.rules import breach, event_message, json_string_array, metric_value
from perpwatch.functions.time import MICROS_PER_MINUTE, MICROS_PER_SECOND, micros, ts_lit
from perpwatch.operators.cooloff import cooloff
from perpwatch.operators.features import dedupe_features
from perpwatch.schemas import EVENT_COLUMNS, METRICS
from perpwatch.sources.rules import RuleSettings, valid_rules

DEFAULT_SETTINGS = RuleSettings()


def _as_ts(value) -> Column:
    return value if isinstance(value, Column) else ts_lit(value)


def scope_join(markets: DataFrame, rules: DataFrame) -> DataFrame:
    """Pairs each market row with every valid rule whose scope admits it.

    ``rules`` are loaded rules with status ``ok``. Scope values compare exactly.
    """
    patterns = F.array(
        F.struct(F.col("venue").alias("sv"), F.col("symbol").alias("ss")),
        F.struct(F.col("venue").alias("sv"), F.lit(None).cast("string").alias("ss")),
        F.struct(F.lit(None).cast("string").alias("sv"), F.col("symbol").alias("ss")),
        F.struct(F.lit(None).cast("string").alias("sv"), F.lit(None).cast("string").alias("ss")),
    )
    offered = markets.withColumn("_p", F.explode(patterns))
    cond = (F.col("_p.sv").eqNullSafe(F.col("scope_venue")) & F.col("_p.ss").eqNullSafe(F.col("scope_symbol")))
    return offered.join(rules, cond, "inner").drop("_p")


def recent_features(features: DataFrame, as_of, lookback_minutes: int = 5, n: int = 2) -> DataFrame:
    """The ``n`` newest rows per market with ``as_of - lookback <= ts <= as_of``; rank 1 newest.

    ``features`` must already hold one row per key.
    """
    as_of = _as_ts(as_of)
    start = F.timestamp_micros(micros(as_of) - F.lit(lookback_minutes * MICROS_PER_MINUTE))
    candidates = features.where((F.col("ts") >= start) & (F.col("ts") <= as_of))
    rank = F.row_number().over(Window.partitionBy("venue", "symbol").orderBy(F.col("ts").desc()))
    return (candidates.withColumn("rank", rank).where(F.col("rank") <= n)
            .select("venue", "symbol", F.col("rank").cast("int").alias("rank"), "ts", *METRICS))


def head_and_prev(recent: DataFrame) -> DataFrame:
    """Each market's rank-1 row with its rank-2 row as ``prev_`` columns (NULL if none)."""
    fields = ["ts", *METRICS]
    pair = recent.groupBy("venue", "symbol").agg(
        F.max(F.when(F.col("rank") == 1, F.struct(*fields))).alias("h"),
        F.max(F.when(F.col("rank") == 2, F.struct(*fields))).alias("p"),
    ).where(F.col("h").isNotNull())
    return pair.select("venue", "symbol", *[F.col(f"h.{c}").alias(c) for c in fields],
                       *[F.col(f"p.{c}").alias(f"prev_{c}") for c in fields])


def tested(pairs: DataFrame) -> DataFrame:
    """Adds the tested ``value`` and ``prev_value`` and whether the rule breaches."""
    value = metric_value(F.col("metric"))
    prev = metric_value(F.col("metric"), prefix="prev_")
    return (pairs.withColumn("value", value).withColumn("prev_value", prev)
            .withColumn("breach", breach(F.col("op"), F.col("value"), F.col("prev_value"), F.col("threshold"))))


def format_events(fired: DataFrame, ts: Column, feature_ts: Column) -> DataFrame:
    """The event row of each firing."""
    return fired.select(
        ts.alias("ts"), "venue", "symbol", "rule_id", "severity", "metric",
        F.col("value").cast("double").alias("value"), F.col("threshold").cast("double").alias("threshold"),
        event_message(F.col("description"), F.col("metric"), F.col("value"), F.col("threshold"),
                      F.col("venue"), F.col("symbol")).alias("message"),
        json_string_array(F.col("actions")).alias("actions"),
        feature_ts.alias("feature_ts"),
    ).select(*EVENT_COLUMNS)


def with_prev_row(features: DataFrame, within_minutes: int | None = None) -> DataFrame:
    """Adds ``prev_ts`` and ``prev_<metric>`` from the market's preceding row.

    With ``within_minutes`` the preceding row counts only when at most that far back.
    The window is per market over minute rows, so its size is bounded by the time span.
    """
    w = Window.partitionBy("venue", "symbol").orderBy("ts")
    out = features.withColumn("prev_ts", F.lag("ts").over(w))
    near = F.lit(True)
    if within_minutes is not None:
        near = micros("prev_ts") >= micros("ts") - F.lit(within_minutes * MICROS_PER_MINUTE)
    for m in METRICS:
        out = out.withColumn(f"prev_{m}", F.when(near, F.lag(m).over(w)))
    return out


def rule_breaches(features: DataFrame, rules: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every deduplicated feature row that breaches a valid, scoped rule."""
    rows = with_prev_row(dedupe_features(features), within_minutes=settings.lookback_minutes)
    hits = tested(scope_join(rows, valid_rules(rules))).where("breach")
    return hits.select("ts", "venue", "symbol", "rule_id", "metric", "op", "value", "prev_value",
                       F.col("threshold").cast("double").alias("threshold"))


def cooloff_filter(breaches: DataFrame, minutes: int = 3) -> DataFrame:
    """Breaches that fire after cool-off per (rule_id, venue, symbol)."""
    return cooloff(breaches, ["rule_id", "venue", "symbol"], "ts", minutes)


def evaluate_rules(features: DataFrame, rules: DataFrame, as_of, prior_events: DataFrame | None = None,
                   settings: RuleSettings = DEFAULT_SETTINGS, deduplicated: bool = False) -> DataFrame:
    """One rule pass at ``as_of``: the events it fires.

    Each market's newest recent row is tested, with the row before it as ``prev``.
    A breach is suppressed when ``prior_events`` has the same rule and market with
    ``as_of - cool-off < ts <= as_of``.
    """
    as_of = _as_ts(as_of)
    rows = features if deduplicated else dedupe_features(features)
    heads = head_and_prev(recent_features(rows, as_of, settings.lookback_minutes, settings.min_rows))
    hits = tested(scope_join(heads, valid_rules(rules))).where("breach")
    if prior_events is not None:
        since = F.timestamp_micros(micros(as_of) - F.lit(settings.cooloff_minutes * MICROS_PER_MINUTE))
        recent_log = (prior_events.where((F.col("ts") > since) & (F.col("ts") <= as_of))
                      .select("rule_id", "venue", "symbol").distinct())
        hits = hits.join(recent_log, ["rule_id", "venue", "symbol"], "left_anti")
    return format_events(hits, as_of, F.col("ts"))


def markets_checked(features: DataFrame, as_of, settings: RuleSettings = DEFAULT_SETTINGS,
                    deduplicated: bool = False) -> DataFrame:
    rows = features if deduplicated else dedupe_features(features)
    return head_and_prev(recent_features(rows, as_of, settings.lookback_minutes, settings.min_rows))


def _tick_ceil(us: Column, tick_us: int) -> Column:
    return us + F.pmod(-us, F.lit(tick_us))


def _tick_floor(us: Column, tick_us: int) -> Column:
    return us - F.pmod(us, F.lit(tick_us))


def with_neighbours(features: DataFrame) -> DataFrame:
    """Adds the times of the market's rows before and after, and the metrics of the one before."""
    w = Window.partitionBy("venue", "symbol").orderBy("ts")
    return features.select("venue", "symbol", "ts", *METRICS, F.lag("ts").over(w).alias("prev_ts"),
                           F.lead("ts").over(w).alias("next_ts"), *[F.lag(m).over(w).alias(f"prev_{m}") for m in METRICS])


def breaching_segments(pairs: DataFrame, tick_seconds: int = 30) -> DataFrame:
    """For each feature row and rule, the ticks at which the row is its market's head and breaches.

    A row of minute m is visible at tick t when m + 1 min <= t <= m + lookback; the head
    is the newest visible row and prev the next-newest. A row heads from its first
    visible tick until the next row becomes visible or it expires, and its prev (the
    preceding row) is visible for the first part of that span only. So each row yields
    at most two segments, tick ranges [``lo_us``, ``hi_us``], and the rule is tested once in each.
    The rule's own ``lookback_minutes`` and ``min_rows`` apply.
    """
    tick_us = tick_seconds * MICROS_PER_SECOND
    look_us = F.col("lookback_minutes").cast("long") * F.lit(MICROS_PER_MINUTE)
    m_us = micros("ts")
    prev_us = F.when(F.col("min_rows") > 1, micros("prev_ts"))
    lo = _tick_ceil(m_us + F.lit(MICROS_PER_MINUTE), tick_us)
    last_own = _tick_floor(m_us + look_us, tick_us)
    before_next = _tick_ceil(micros("next_ts") + F.lit(MICROS_PER_MINUTE), tick_us) - F.lit(tick_us)
    hi = F.least(last_own, before_next)
    prev_until = _tick_floor(prev_us + look_us, tick_us)
    value = metric_value(F.col("metric"))

    def segment(first: Column, last: Column, prev: Column) -> Column:
        return F.struct(first.alias("lo"), last.alias("hi"),
                        breach(F.col("op"), F.col("value"), prev, F.col("threshold")).alias("breach"))

    segments = F.array(
        segment(lo, F.when(prev_us.isNotNull(), F.least(hi, prev_until)), F.col("prev_value")),
        segment(F.greatest(lo, prev_until + F.lit(tick_us)), hi, F.lit(None).cast("double")),
    )
    tested_once = pairs.withColumn("value", value).withColumn("prev_value", metric_value(F.col("metric"), prefix="prev_"))
    held = F.filter(segments, lambda s: s["breach"] & s["hi"].isNotNull() & (s["lo"] <= s["hi"]))
    return (tested_once.withColumn("seg", F.explode(held))
            .withColumn("lo_us", F.col("seg.lo")).withColumn("hi_us", F.col("seg.hi")).drop("seg"))


def replay_breaches(features: DataFrame, rules: DataFrame, tick_seconds: int = 30) -> DataFrame:
    """Every rule breach that repeated passes would see, one row per ``tick``, before cool-off.

    ``features`` holds one row per key. ``rules`` are valid rules, each with its settings as columns
    (``lookback_minutes``, ``min_rows``), so rules of different settings are replayed in one pass.
    """
    hits = breaching_segments(scope_join(with_neighbours(features), rules), tick_seconds)
    step = F.lit(tick_seconds * MICROS_PER_SECOND)
    return hits.withColumn("tick_us", F.explode(F.sequence("lo_us", "hi_us", step))).withColumn("tick", F.timestamp_micros("tick_us"))


def replay_rules(features: DataFrame, rules: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS,
                 tick_seconds: int = 30, deduplicated: bool = False, prior_events: DataFrame | None = None,
                 start=None, end=None) -> DataFrame:
    """Every event repeated passes every ``tick_seconds`` would fire over the history.

    The predicate is tested once per head segment; only breaching segments are expanded
    into ticks (at most lookback / tick + 1 each). Cool-off then runs on tick times per
    rule and market.

    A slice of a longer history runs the ticks with ``start <= t < end``. ``prior_events`` (events
    fired before it) seed each rule and market's cool-off; those at or after ``start`` are ignored, so a
    slice can be replayed again. Only the rows visible within the slice are read.
    """
    if start is not None:
        first = F.timestamp_micros(micros(_as_ts(start)) - F.lit(settings.lookback_minutes * MICROS_PER_MINUTE))
        features = features.where(F.col("ts") >= first)
    if end is not None:
        features = features.where(F.col("ts") < _as_ts(end))
    rows = features if deduplicated else dedupe_features(features)
    ticks = replay_breaches(rows, with_settings(valid_rules(rules), settings), tick_seconds)
    prior = None
    if start is not None:
        ticks = ticks.where(F.col("tick") >= _as_ts(start))
    if end is not None:
        ticks = ticks.where(F.col("tick") < _as_ts(end))
    if prior_events is not None:
        prior = prior_events.select("rule_id", "venue", "symbol", F.col("ts").alias("tick"))
        if start is not None:
            prior = prior.where(F.col("tick") < _as_ts(start))
    fired = cooloff(ticks, ["rule_id", "venue", "symbol"], "tick", settings.cooloff_minutes, prior=prior)
    return format_events(fired, F.col("tick"), F.col("ts"))


def with_settings(rules: DataFrame, settings: RuleSettings) -> DataFrame:
    """The rules with the same evaluation settings as columns on every row."""
    return rules.withColumns({name: F.lit(value) for name, value in vars(settings).items()})


def backtest_rule_sets(features: DataFrame, rules: DataFrame, rule_set: str = "file_name",
                       tick_seconds: int = 30) -> DataFrame:
    """How often each rule of several rule sets would have fired, all replayed in one pass.

    ``features`` holds one row per key. ``rules`` are valid rules with ``rule_set`` and the set's settings
    as columns. Cool-off runs per set, so sets never affect each other. One row per set and rule, also if
    it never fired: ``firings``, distinct ``markets``, first and last event time (NULL without events).
    """
    key = [rule_set, "rule_id"]
    ticks = replay_breaches(features, rules, tick_seconds).select(*key, "venue", "symbol", "cooloff_minutes", "tick")
    fired = cooloff(ticks, [*key, "venue", "symbol", "cooloff_minutes"], "tick", "cooloff_minutes")
    per_market = fired.groupBy(*key, "venue", "symbol").agg(
        F.count(F.lit(1)).alias("n"), F.min("tick").alias("first_ts"), F.max("tick").alias("last_ts"))
    per_rule = per_market.groupBy(*key).agg(F.sum("n").alias("firings"), F.count(F.lit(1)).alias("markets"),
                                            F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    return rules.select(*key).join(per_rule, key, "left").select(
        *key, F.coalesce("firings", F.lit(0)).cast("long").alias("firings"),
        F.coalesce("markets", F.lit(0)).cast("long").alias("markets"), "first_ts", "last_ts")


def rule_firing_counts(events: DataFrame) -> DataFrame:
    """Per rule and market: firings, first and last event time, distinct feature minutes."""
    return events.groupBy("rule_id", "venue", "symbol").agg(
        F.count(F.lit(1)).alias("firings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.countDistinct("feature_ts").alias("breach_minutes"),
    )


def cooloff_suppression(breaches: DataFrame, fired: DataFrame) -> DataFrame:
    """Per rule and market: breaches, firings after cool-off and the suppressed share."""
    key = ["rule_id", "venue", "symbol"]
    counts = (breaches.select(*key, F.lit(1).alias("b"), F.lit(0).alias("f"))
              .unionByName(fired.select(*key, F.lit(0).alias("b"), F.lit(1).alias("f"))))
    agg = counts.groupBy(*key).agg(F.sum("b").cast("long").alias("breaches"), F.sum("f").cast("long").alias("firings"))
    return agg.select(*key, "breaches", "firings", (F.col("breaches") - F.col("firings")).alias("suppressed"),
                      ((F.col("breaches") - F.col("firings")) / F.col("breaches")).alias("suppressed_share"))


def evaluation_summary(heads: DataFrame, rules_ok: DataFrame, events: DataFrame, as_of) -> DataFrame:
    """One row: as_of, markets checked, rules loaded and events fired by a pass."""
    labelled = (heads.select(F.lit("m").alias("k"))
                .unionByName(rules_ok.select(F.lit("r").alias("k")))
                .unionByName(events.select(F.lit("e").alias("k"))))
    return labelled.agg(
        F.count_if(F.col("k") == "m").alias("markets_checked"),
        F.count_if(F.col("k") == "r").alias("rules_loaded"),
        F.count_if(F.col("k") == "e").alias("events_fired"),
    ).select(_as_ts(as_of).alias("as_of"), "markets_checked", "rules_loaded", "events_fired")
