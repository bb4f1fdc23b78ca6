"""Idempotent writes, order independence and the shape of the physical plans."""

import uuid

from pyspark.sql import functions as F

from perpwatch.operators import features as FE
from perpwatch.operators import reports as R
from perpwatch.operators import rules as RU
from perpwatch.schemas import FEATURES_1M, RAW_BOOK_L1, RISK_EVENTS, RISK_RULES
from perpwatch.session import shared_dir
from perpwatch.sources.sinks import append_new_events, without_partitions
from tests.compare import normalise, tables_dir


def load(spark, name, schema, sf="sf0.01"):
    return spark.read.schema(schema).parquet(f"{tables_dir(sf)}/{name}.parquet")


def location(spark, name):
    return f"{shared_dir(spark)}/test-{name}-{uuid.uuid4().hex[:8]}"


def test_event_append_retry_adds_nothing(spark):
    log = load(spark, "risk_events", RISK_EVENTS)
    path = location(spark, "events")
    events = RU.evaluate_rules(load(spark, "features_1m", FEATURES_1M, "sf0.1"),
                               load(spark, "risk_rules", RISK_RULES), "2026-03-02 12:00:30")
    assert append_new_events(spark, events, path) > 0
    assert append_new_events(spark, events, path) == 0
    # A manual event (made up for the test) reads back unchanged.
    manual = spark.createDataFrame([(None, "binance_perps", "btcusdt", "manual_test_event", "critical", "manual",
                                     999.0, 100.0, "manual", '[{"type": "note", "text": "check"}]', None)],
                                   RISK_EVENTS).withColumn("ts", F.timestamp_micros(F.lit(1_772_409_600_000_000)))
    append_new_events(spark, manual, path)
    back = without_partitions(spark.read.parquet(path)).where(F.col("rule_id") == "manual_test_event").first()
    assert back.actions == '[{"type": "note", "text": "check"}]' and back.value == 999.0
    assert log.count() > 0


def test_results_ignore_input_order(spark):
    quotes = load(spark, "raw_book_l1", RAW_BOOK_L1)
    shuffled = quotes.repartition(5, F.rand(3))
    assert normalise(FE.features_1m(quotes).collect()) == normalise(FE.features_1m(shuffled).collect())


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_plans_stay_in_the_jvm(spark):
    feats = load(spark, "features_1m", FEATURES_1M)
    rules = load(spark, "risk_rules", RISK_RULES)
    for df in [FE.features_1m(load(spark, "raw_book_l1", RAW_BOOK_L1)), RU.replay_rules(feats, rules),
               R.risk_scores(FE.dedupe_features(feats))]:
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan, plan


def test_time_filter_reaches_the_scan(spark):
    df = FE.scan_range(load(spark, "raw_book_l1", RAW_BOOK_L1), "2026-03-02 06:00:00", "2026-03-02 07:00:00")
    plan = _plan(df.select("venue", "bid_price"))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts" in plan
    assert "ReadSchema: struct<ts:timestamp,venue:string,bid_price:decimal(28,10)>" in plan


def test_rules_are_broadcast(spark):
    feats = load(spark, "features_1m", FEATURES_1M)
    plan = _plan(RU.rule_breaches(feats, load(spark, "risk_rules", RISK_RULES)))
    assert "BroadcastHashJoin" in plan and "BroadcastNestedLoopJoin" not in plan and "Cartesian" not in plan


def test_rule_pass_cooloff_against_its_own_log(spark):
    from perpwatch.plans.rules import evaluate_pass
    feats = load(spark, "features_1m", FEATURES_1M, "sf0.1")
    rules = load(spark, "risk_rules", RISK_RULES, "sf0.1")
    log = location(spark, "log")
    first, _ = evaluate_pass(spark, feats, rules, log, "2026-03-02 12:00:30")
    assert first.count() > 0
    again, summary = evaluate_pass(spark, feats, rules, log, "2026-03-02 12:01:30")
    fired_first = {(r.rule_id, r.venue, r.symbol) for r in first.collect()}
    assert not fired_first & {(r.rule_id, r.venue, r.symbol) for r in again.collect()}
    assert summary["events_fired"] == again.count()
