"""Continuous rule evaluation on top of the minute-feature stream.

After each micro-batch has stored its features, the rule table is read again (so
edits take effect on the next cycle), one rule pass runs at the newest quote time
seen, reading only the hours it needs, with cool-off checked against the event log, and the fired events are appended
to the log. An empty or unreadable rule table skips the cycle.
"""

from __future__ import annotations

import logging
import time

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perpwatch.functions.time import MICROS_PER_MINUTE
from perpwatch.operators.rules import evaluate_rules
from perpwatch.sources.rules import RuleSettings, valid_rules
from perpwatch.schemas import RISK_EVENTS
from perpwatch.sources.sinks import append_new_events, read_partitioned, read_written, scan_hours, without_partitions
from perpwatch.streaming.features import FeatureStreamPaths, stream_features

log = logging.getLogger(__name__)


def risk_cycle(paths: FeatureStreamPaths, read_rules, log_path: str, settings: RuleSettings = RuleSettings()):
    """The step run after each feature batch; ``read_rules(spark)`` loads the rule table."""

    def after(spark: SparkSession, batch_id: int, high_us: int | None) -> None:
        if high_us is None:
            return
        try:
            rules = read_rules(spark)
            usable = valid_rules(rules).take(1)
        except PySparkException as err:
            log.warning("rule table unreadable, cycle %s skipped: %s", batch_id, err)
            return
        if not usable:
            return
        # A quote dated ahead of the clock must not move the check past everyone else's rows.
        as_of_us = min(high_us, time.time_ns() // 1000)
        since = as_of_us - max(settings.lookback_minutes, settings.cooloff_minutes) * MICROS_PER_MINUTE
        features = without_partitions(scan_hours(stream_features(spark, paths), since, as_of_us))
        prior = without_partitions(scan_hours(read_partitioned(spark, log_path, RISK_EVENTS), since, as_of_us))
        events = evaluate_rules(features, rules, F.timestamp_micros(F.lit(as_of_us)), prior, settings, deduplicated=True)
        append_new_events(spark, events, log_path)

    return after


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    return read_written(spark, log_path, RISK_EVENTS)
