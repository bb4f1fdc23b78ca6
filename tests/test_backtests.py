"""Rule files replayed side by side, each against a tick-by-tick replay of that file alone."""

import math
from collections import defaultdict

import pytest
import yaml
from pyspark.sql import functions as F

from perpwatch.operators import rules as RU
from perpwatch.operators.features import dedupe_features
from perpwatch.plans import rules as jobs
from perpwatch.schemas import RISK_RULES
from perpwatch.sources import rule_files as RF
from tests.compare import tables_dir

KNOWN = ["spread_bps", "depth_10bps_bid", "depth_10bps_ask", "imbalance", "freshness_ms"]


def predicate(op, limit):
    return {">": lambda v, p: v > limit, ">=": lambda v, p: v >= limit, "<": lambda v, p: v < limit,
            "<=": lambda v, p: v <= limit, "abs>": lambda v, p: math.fabs(v) > limit,
            "pct_change>": lambda v, p: p not in (None, 0) and math.fabs((v - p) / p) * 100 > limit}[op]


def test_unusable_files_and_rules_are_named(spark):
    # Made-up rule files with typical mistakes.
    files = spark.createDataFrame([
        ("good", "rules:\n  - {id: a, metric: imbalance, op: 'abs>', threshold: ' 0.5 '}"),
        ("broken", "rules:\n  - id: 'a"), ("empty", ""), ("text", "just words"), ("off", "rules: []"),
        ("settings", "defaults: {cooloff_minutes: 0}\nrules:\n  - {id: b, metric: spread_bps, op: '>', threshold: yes}\n  - plain"),
    ], "file_name string, content string")
    found = {(r.file_name, r.rule_id, r.reason) for r in RF.problems(files).collect()}
    assert found == {("broken", None, "unreadable"), ("empty", None, "unreadable"), ("text", None, "unreadable"),
                     ("off", None, "no_rules"), ("settings", "b", "missing_field"), ("settings", None, "missing_field")}
    rules = {r.rule_id: r for r in RF.rules_of_files(files).collect()}
    assert rules["a"].threshold == 0.5 and rules["a"].cooloff_minutes == 3
    assert rules["b"].cooloff_minutes == 0 and rules["b"].threshold is None


def test_rule_jobs_take_a_file_with_its_settings(spark, tmp_path):
    # A made-up rule file: one rule, a long cool-off.
    path = tmp_path / "calm.yaml"
    path.write_text("defaults: {cooloff_minutes: 60}\nrules:\n  - id: thin\n    metric: depth_10bps_bid\n    op: '<'\n    threshold: 5\n")
    folder = tables_dir("sf0.001")
    events = jobs.replay_rules(spark, folder, rule_file=str(path)).collect()
    assert {e.rule_id for e in events} == {"thin"}
    by_market = defaultdict(list)
    for e in events:
        by_market[e.venue, e.symbol].append(e.ts)
    gaps = [(b - a).total_seconds() for ts in by_market.values() for a, b in zip(sorted(ts), sorted(ts)[1:])]
    assert min(gaps) >= 3600
    assert {b.rule_id for b in jobs.rule_breaches(spark, folder, rule_file=str(path)).collect()} == {"thin"}
    broken = tmp_path / "broken.yaml"
    broken.write_text("rules: ['")
    with pytest.raises(ValueError):
        jobs.replay_rules(spark, folder, rule_file=str(broken))


def test_replaying_a_slice_again_adds_nothing(spark, tmp_path):
    folder, path = tables_dir("sf0.01"), str(tmp_path / "events")
    first = jobs.replay_slice(spark, folder, events_path=path).count()
    assert first > 0 and jobs.replay_slice(spark, folder, events_path=path).count() == first


def test_action_labels_stay_valid_json(spark):
    import json
    from perpwatch.functions.rules import json_string_array
    labels = ['say "stop"', "back\\slash", "line\nbreak\ttab", "é", None, ""]
    row = spark.createDataFrame([(labels,)], "a array<string>").select(json_string_array(F.col("a")).alias("j")).first()
    assert json.loads(row.j) == labels


def test_fitted_thresholds_make_a_rule_file(spark, tmp_path):
    """The written file is accepted, and its rules breach exactly as often as was counted."""
    folder, path = tables_dir("sf0.1"), str(tmp_path / "fitted")
    fitted = jobs.calibrate_thresholds(spark, folder, path).collect()
    breaches = jobs.rule_breaches(spark, folder, rule_file=path).groupBy("rule_id").count().collect()
    want = {f"{r.rule_id}:{r.venue}:{r.symbol}": r.breaches for r in fitted if r.breaches}
    assert {b.rule_id: b["count"] for b in breaches} == want and want
    text = spark.read.text(path, wholetext=True).selectExpr("'fitted' AS file_name", "value AS content")
    assert RF.rules_of_files(text).where("status = 'ok'").count() == len(fitted) and RF.problems(text).count() == 0
