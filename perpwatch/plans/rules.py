"""Rule jobs: validation, single passes, replays, backtests and the event log.

Jobs that test rules use the stored rule table with the default settings, or, given ``rule_file``, the
rules and settings of that YAML file.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perpwatch.operators import calibration as CA
from perpwatch.operators import episodes as EP
from perpwatch.operators import features as FE
from perpwatch.operators import reports as R
from perpwatch.operators import rules as RU
from perpwatch.plans.common import RULE_PASS_AS_OF, SLICE_END, SLICE_START, Tables, output_path
from perpwatch.plans.features import write_features
from perpwatch.schemas import EVENT_COLUMNS, RISK_EVENTS
from perpwatch.sources import rule_files as RF
from perpwatch.sources.rules import RuleSettings, load_rules as load_rule_table, shipped_rule, valid_rules
from perpwatch.sources.sinks import append_new_events, append_partitioned, exists, read_written
from perpwatch.session import materialize

SETTINGS = RuleSettings()
log = logging.getLogger(__name__)


def _features(spark, tables_dir) -> DataFrame:
    return FE.dedupe_features(Tables(spark, tables_dir).features_1m)


def _rules(spark, tables_dir, rule_file: str | None) -> tuple[RuleSettings, DataFrame]:
    """The settings and rules that a job runs under."""
    if rule_file is not None:
        return RF.read_rule_file(spark, rule_file)
    return SETTINGS, Tables(spark, tables_dir).risk_rules


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """The event log at ``path`` without its partition columns."""
    return read_written(spark, path, RISK_EVENTS).select(*EVENT_COLUMNS)


def load_rules(spark, tables_dir, rule_file: str | None = None):
    """The rule table validated, with defaults applied and a status per row."""
    return load_rule_table(_rules(spark, tables_dir, rule_file)[1])


def _recent(spark, tables_dir, as_of, settings: RuleSettings) -> DataFrame:
    return RU.recent_features(_features(spark, tables_dir), as_of, settings.lookback_minutes, settings.min_rows)


def recent_features(spark, tables_dir, as_of: str = RULE_PASS_AS_OF):
    """The two newest feature rows per market in the five minutes before ``as_of``."""
    return _recent(spark, tables_dir, as_of, SETTINGS)


def head_and_prev(spark, tables_dir, as_of: str = RULE_PASS_AS_OF):
    """Each market's newest recent row paired with the row before it."""
    return RU.head_and_prev(recent_features(spark, tables_dir, as_of))


def scope_rules(spark, tables_dir, as_of: str = RULE_PASS_AS_OF, rule_file: str | None = None):
    """Every checked market paired with every valid rule whose scope admits it."""
    settings, rules = _rules(spark, tables_dir, rule_file)
    heads = RU.head_and_prev(_recent(spark, tables_dir, as_of, settings)).select("venue", "symbol")
    return RU.scope_join(heads, valid_rules(rules)).select("venue", "symbol", "rule_id")


def rule_breaches(spark, tables_dir, rule_file: str | None = None):
    """Every stored feature row that breaches a valid rule, with the values tested."""
    settings, rules = _rules(spark, tables_dir, rule_file)
    return RU.rule_breaches(Tables(spark, tables_dir).features_1m, rules, settings)


def cooloff_filter(spark, tables_dir, rule_file: str | None = None):
    """The stored breaches that fire once the cool-off is applied per rule and market."""
    settings, _ = _rules(spark, tables_dir, rule_file)
    return RU.cooloff_filter(rule_breaches(spark, tables_dir, rule_file), settings.cooloff_minutes)


def cooloff_suppression(spark, tables_dir):
    """How many breaches of each rule and market the cool-off held back, over stored history."""
    breaches = rule_breaches(spark, tables_dir)
    fired = RU.cooloff_filter(breaches, SETTINGS.cooloff_minutes)
    return RU.cooloff_suppression(breaches, fired)


def breach_episodes(spark, tables_dir, rule_file: str | None = None):
    """Runs of consecutive breaches of a rule on a market: start, end, extremes and recovery."""
    settings, rules = _rules(spark, tables_dir, rule_file)
    return EP.breach_episodes(_features(spark, tables_dir), valid_rules(rules), settings)


def venue_incidents(spark, tables_dir, rule_file: str | None = None):
    """Episodes that overlap across a venue's markets, merged, to tell an outage from trouble in one market."""
    return EP.venue_incidents(materialize(breach_episodes(spark, tables_dir, rule_file), "episodes"))


def calibrate_thresholds(spark, tables_dir, rule_file_path: str | None = None):
    """The shipped rules' thresholds fitted to each market, also written to ``rule_file_path`` as a rule file."""
    thresholds = materialize(CA.calibrated_thresholds(_features(spark, tables_dir)), "thresholds")
    lines = CA.rule_file_lines(thresholds).repartition(1).sortWithinPartitions("line").select("value")
    lines.write.text(rule_file_path or output_path(spark, "calibrated_rules"))
    return thresholds


def evaluate_pass(spark: SparkSession, features: DataFrame, rules: DataFrame, log_path: str, as_of,
                  prior_events: DataFrame | None = None, settings: RuleSettings = SETTINGS) -> tuple[DataFrame, dict]:
    """One rule pass at ``as_of``: fired events are appended to the log at ``log_path``.

    Cool-off is checked against ``prior_events`` (the log itself when not given). Returns
    the fired events and a summary of markets checked and events fired.
    """
    if prior_events is None and exists(spark, log_path):
        prior_events = read_events(spark, log_path)
    events = materialize(RU.evaluate_rules(features, rules, as_of, prior_events, settings), "pass_events")
    append_new_events(spark, events, log_path)
    heads = RU.markets_checked(features, as_of, settings)
    summary = RU.evaluation_summary(heads, valid_rules(rules), events, as_of).first().asDict()
    return events, summary


def _seed_log(spark: SparkSession, log: DataFrame) -> str:
    path = output_path(spark, "risk_events")
    append_partitioned(log, path)
    return path


def evaluate_rules(spark, tables_dir, as_of: str = RULE_PASS_AS_OF, rule_file: str | None = None):
    """One rule pass at ``as_of`` appended to a copy of the event log; returns its events."""
    t = Tables(spark, tables_dir)
    settings, rules = _rules(spark, tables_dir, rule_file)
    log_path = _seed_log(spark, t.risk_events)
    events, summary = evaluate_pass(spark, t.features_1m, rules, log_path, as_of, t.risk_events, settings)
    log.info("rule pass at %s: %s markets checked, %s rules, %s events fired", summary["as_of"],
             summary["markets_checked"], summary["rules_loaded"], summary["events_fired"])
    return events


def evaluation_summary(spark, tables_dir, as_of: str = RULE_PASS_AS_OF):
    """Markets checked, rules loaded and events fired by the pass at ``as_of``."""
    t = Tables(spark, tables_dir)
    events = RU.evaluate_rules(t.features_1m, t.risk_rules, as_of, t.risk_events, SETTINGS)
    heads = RU.markets_checked(t.features_1m, as_of, SETTINGS)
    return RU.evaluation_summary(heads, valid_rules(t.risk_rules), events, as_of)


def append_risk_events(spark, tables_dir, as_of: str = RULE_PASS_AS_OF):
    """Appends one pass's events to a copy of the log, twice; the retry adds nothing."""
    t = Tables(spark, tables_dir)
    log_path = _seed_log(spark, t.risk_events)
    events = RU.evaluate_rules(t.features_1m, t.risk_rules, as_of, t.risk_events, SETTINGS)
    append_new_events(spark, events, log_path)
    append_new_events(spark, events, log_path)
    return read_events(spark, log_path)


def replay_job(spark: SparkSession, features: DataFrame, rules: DataFrame, events_path: str,
               settings: RuleSettings = SETTINGS, **options) -> DataFrame:
    """Replays 30-second rule passes over ``features`` and appends the events to ``events_path``."""
    events = RU.replay_rules(features, rules, settings, **options)
    append_new_events(spark, events, events_path)
    return read_events(spark, events_path)


def replay_rules(spark, tables_dir, rule_file: str | None = None):
    """Backtest of 30-second rule passes over the stored features, appended to an event table."""
    settings, rules = _rules(spark, tables_dir, rule_file)
    return replay_job(spark, Tables(spark, tables_dir).features_1m, rules, output_path(spark, "replayed_events"), settings)


def replay_slice(spark, tables_dir, start: str | None = SLICE_START, end: str | None = SLICE_END,
                 rule_file: str | None = None, events_path: str | None = None):
    """Replay of the passes in [start, end), cool-off carried over from the events logged before ``start``.

    The events are appended to ``events_path`` (a new table by default); replaying a slice again adds nothing.
    Returns the slice's events.
    """
    t = Tables(spark, tables_dir)
    settings, rules = _rules(spark, tables_dir, rule_file)
    events = replay_job(spark, t.features_1m, rules, events_path or output_path(spark, "replayed_events"), settings,
                        prior_events=t.risk_events, start=start, end=end)
    return FE.scan_range(events, start, end)


def backtest_rule_files(spark, tables_dir):
    """Firings of every rule of every rule file over the stored features, to compare thresholds and settings.

    Files and rules that can't be used are logged with the reason; the others are replayed all the same.
    """
    files = Tables(spark, tables_dir).rule_files
    for found in RF.problems(files).collect():
        log.warning("%s, rule %s: %s", found.file_name, found.rule_id, found.reason)
    rules = RF.rules_of_files(files).where(F.col("status") == "ok")
    return RU.backtest_rule_sets(_features(spark, tables_dir), rules)


def replay_from_quotes(spark, tables_dir):
    """Backtest: minute features built from all raw quotes, then the rule replay."""
    t = Tables(spark, tables_dir)
    features = write_features(FE.features_1m(t.raw_book_l1), output_path(spark, "features_1m"))
    return replay_job(spark, features, t.risk_rules, output_path(spark, "replayed_events"), deduplicated=True)


def _shipped_replay(spark, tables_dir, rule_id: str) -> DataFrame:
    return RU.replay_rules(Tables(spark, tables_dir).features_1m, shipped_rule(spark, rule_id), SETTINGS)


def wide_spread_events(spark, tables_dir):
    """Replay of the shipped wide-spread rule (spread above 25 bps) alone."""
    return _shipped_replay(spark, tables_dir, "wide_spread")


def thin_bid_liquidity_events(spark, tables_dir):
    """Replay of the shipped thin-bid rule (bid depth below 5) alone."""
    return _shipped_replay(spark, tables_dir, "thin_bid_liquidity")


def thin_ask_liquidity_events(spark, tables_dir):
    """Replay of the shipped thin-ask rule (ask depth below 5) alone."""
    return _shipped_replay(spark, tables_dir, "thin_ask_liquidity")


def orderbook_imbalance_events(spark, tables_dir):
    """Replay of the shipped imbalance rule (absolute imbalance above 0.7) alone."""
    return _shipped_replay(spark, tables_dir, "orderbook_imbalance")


def stale_market_data_events(spark, tables_dir):
    """Replay of the shipped stale-data rule (freshness above 5000 ms) alone."""
    return _shipped_replay(spark, tables_dir, "stale_market_data")


def rule_firing_counts(spark, tables_dir):
    """How often each rule fired per market in the replayed history, to tune thresholds."""
    t = Tables(spark, tables_dir)
    return RU.rule_firing_counts(RU.replay_rules(t.features_1m, t.risk_rules, SETTINGS))


def dedupe_risk_events(spark, tables_dir):
    """Rewrites the event log without rows that retries wrote twice."""
    path = output_path(spark, "risk_events_dedup")
    append_partitioned(R.dedupe_events(Tables(spark, tables_dir).risk_events), path)
    return read_events(spark, path)


def risk_monitor(spark, tables_dir):
    """Per market, rule and severity: logged events, the latest time and its value."""
    return R.risk_monitor(R.dedupe_events(Tables(spark, tables_dir).risk_events))


def top_alerting_markets(spark, tables_dir):
    """The ten markets with most logged events, manual test events excluded."""
    return R.top_alerting_markets(R.dedupe_events(Tables(spark, tables_dir).risk_events))


def risk_event_totals(spark, tables_dir):
    """Logged events at every level, from the whole log down to one rule on one market."""
    return R.risk_event_totals(R.dedupe_events(Tables(spark, tables_dir).risk_events))
