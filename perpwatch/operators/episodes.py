"""Breach episodes: runs of neighbouring feature rows of one market that all breach a rule.

Neighbours are at most a few minutes apart, so a market's history is cut into days, each read with a
margin of those minutes on both sides. Runs are found within each day. Only the few that touch a day's
border are then joined, so no task ever holds a market's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perpwatch.functions.time import MICROS_PER_HOUR, MICROS_PER_MINUTE, micros
from perpwatch.operators.rules import scope_join, tested
from perpwatch.schemas import METRICS
from perpwatch.sources.rules import RuleSettings

MARKET = ["venue", "symbol"]
DAY_US = 24 * MICROS_PER_HOUR
MAX_GAP_MINUTES = 5


def with_near_rows(features: DataFrame, minutes: int) -> DataFrame:
    """Adds the market's rows next to each row, if at most ``minutes`` away: ``prev_ts``, ``prev_<metric>``, ``next_ts``.

    ``day`` is the row's day number. ``features`` holds one row per market and time.
    """
    gap = minutes * MICROS_PER_MINUTE
    at = micros("ts")

    def day(us: Column) -> Column:
        return F.floor(us / F.lit(DAY_US)).cast("int")

    seen_by = F.array_distinct(F.array(day(at - F.lit(gap)), day(at), day(at + F.lit(gap))))
    dealt = features.select(*MARKET, "ts", *METRICS, F.explode(seen_by).alias("day"))
    w = Window.partitionBy(*MARKET, "day").orderBy("ts")
    before = F.lag(F.struct("ts", *METRICS)).over(w)
    after = F.lead("ts").over(w)
    near = dealt.withColumn("before", before).withColumn("after", after).where(F.col("day") == day(at))
    close_before = micros("before.ts") >= at - F.lit(gap)
    return near.select(
        *MARKET, "day", "ts", *METRICS, *[F.when(close_before, F.col(f"before.{c}")).alias(f"prev_{c}") for c in ["ts", *METRICS]],
        F.when(micros("after") <= at + F.lit(gap), F.col("after")).alias("next_ts"))


def joined_runs(runs: DataFrame, key: list[str], within: list[str]) -> DataFrame:
    """Merges runs of a key (``within`` narrows it) where one starts right after the other's last row.

    A run continues the one before it when ``prev_ts``, the row before its first, is that run's ``end_ts``.
    """
    w = Window.partitionBy(*key, *within).orderBy("start_ts")
    starts = F.coalesce(F.lag("end_ts").over(w) != F.col("prev_ts"), F.lit(True)).cast("int")
    numbered = runs.withColumn("new", starts).withColumn("run", F.sum("new").over(w))
    return numbered.groupBy(*key, *within, "run").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("breaches").alias("breaches"),
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
        F.min_by("prev_ts", "start_ts").alias("prev_ts"), F.max_by("next_ts", "end_ts").alias("next_ts")).drop("run")


def breach_episodes(features: DataFrame, rules: DataFrame, settings: RuleSettings = RuleSettings(),
                    max_gap_minutes: int = MAX_GAP_MINUTES) -> DataFrame:
    """Every episode in which a market breached a rule without a break.

    A breach continues an episode when the market's row before it breached the rule too and is at most
    ``max_gap_minutes`` older. ``recovered_ts`` is the market's next row after the episode if that close, NULL
    when the feed went silent or history ends. Cool-off plays no part. ``features`` holds one row per market
    and time, ``rules`` are valid rules.
    """
    key = ["rule_id", *MARKET]
    rows = with_near_rows(features, max(max_gap_minutes, settings.lookback_minutes))
    gap = F.lit(max_gap_minutes * MICROS_PER_MINUTE)
    recent = micros("prev_ts") >= micros("ts") - F.lit(settings.lookback_minutes * MICROS_PER_MINUTE)
    tested_rows = rows.withColumns({f"prev_{m}": F.when(recent, F.col(f"prev_{m}")) for m in METRICS})
    breaches = tested(scope_join(tested_rows, rules)).where("breach").select(
        *key, "day", F.col("ts").alias("start_ts"), F.col("ts").alias("end_ts"), F.lit(1).cast("long").alias("breaches"),
        F.col("value").alias("min_value"), F.col("value").alias("max_value"),
        F.when(micros("prev_ts") >= micros("ts") - gap, F.col("prev_ts")).alias("prev_ts"),
        F.when(micros("next_ts") <= micros("ts") + gap, F.col("next_ts")).alias("next_ts"))
    runs = joined_runs(breaches, key, ["day"])
    first, last = F.col("day") * F.lit(DAY_US), (F.col("day") + 1) * F.lit(DAY_US)
    at_border = F.coalesce(micros("prev_ts") < first, F.lit(False)) | F.coalesce(micros("next_ts") >= last, F.lit(False))
    columns = [*key, "start_ts", "end_ts", "breaches", "min_value", "max_value", F.col("next_ts").alias("recovered_ts")]
    return runs.where(~at_border).select(*columns).unionByName(joined_runs(runs.where(at_border), key, []).select(*columns))


def venue_incidents(episodes: DataFrame, max_gap_minutes: int = 1) -> DataFrame:
    """Merges the episodes of a rule that overlap across a venue's markets, or follow within ``max_gap_minutes``.

    Episodes cover both their start and end. They are reduced to the starts and ends at each instant, so the
    time line of a rule and venue grows with time, not with the number of markets. ``peak_markets`` is the
    greatest number of markets in trouble at once, ``peak_ts`` the first such instant.
    """
    key = ["rule_id", "venue"]
    marks = F.array(F.struct(F.col("start_ts").alias("ts"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
                    F.struct(F.col("end_ts").alias("ts"), F.lit(0).alias("starts"), F.lit(1).alias("ends")))
    line = episodes.select(*key, F.inline(marks)).groupBy(*key, "ts").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    in_order = Window.partitionBy(*key).orderBy("ts")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    open_before = F.coalesce(F.sum(F.col("starts") - F.col("ends")).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    gap = micros("ts") - micros(F.lag("ts").over(in_order)) > max_gap_minutes * MICROS_PER_MINUTE
    line = line.withColumn("open", open_before).withColumn("gap", F.coalesce(gap, F.lit(True)))
    first = F.max(F.when((F.col("open") == 0) & F.col("gap"), F.col("ts"))).over(so_far)
    line = line.withColumn("incident", first).withColumn("covering", F.col("open") + F.col("starts"))
    spans = line.groupBy(*key, "incident").agg(
        F.max("ts").alias("end_ts"), F.sum("starts").alias("episodes"),
        F.max(F.struct("covering", (-micros("ts")).alias("earliest"))).alias("peak"))
    starts = episodes.select(*key, "symbol", F.col("start_ts").alias("ts")).join(line.select(*key, "ts", "incident"), [*key, "ts"])
    markets = starts.groupBy(*key, "incident").agg(F.countDistinct("symbol").alias("markets"))
    return spans.join(markets, [*key, "incident"]).select(
        *key, F.col("incident").alias("start_ts"), "end_ts", "episodes", "markets", F.col("peak.covering").alias("peak_markets"),
        F.timestamp_micros(-F.col("peak.earliest")).alias("peak_ts"))
