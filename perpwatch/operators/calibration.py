"""Thresholds fitted to each market's own history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perpwatch.sources.rules import SHIPPED_RULES

MARKET = ["venue", "symbol"]


def calibrated_thresholds(features: DataFrame, rules: list[tuple] = SHIPPED_RULES, most_per_mille: int = 50) -> DataFrame:
    """Per market and rule, the tightest observed value that at most ``most_per_mille`` of its minutes lie beyond.

    ``rules`` start with id, metric and operator (``>``, ``<`` or ``abs>``). ``minutes`` counts the market's values, NULLs left
    out, ``breaches`` those beyond the threshold. ``features`` holds one row per market and minute.
    """
    def tested(metric: str, op: str):
        value = F.col(metric).cast("double")
        return -value if op == "<" else F.abs(value) if op == "abs>" else value

    # A higher strain is nearer to a breach, whatever the operator.
    cells = F.array(*[F.struct(F.lit(r[0]).alias("rule_id"), F.lit(r[1]).alias("metric"), F.lit(r[2]).alias("op"),
                               tested(r[1], r[2]).alias("strain")) for r in rules])
    key = ["rule_id", *MARKET, "metric", "op"]
    counted = features.select(*MARKET, F.inline(cells)).where("strain is not null").groupBy(*key, "strain").agg(F.count("*").alias("n"))
    whole = Window.partitionBy(*key)
    beyond = F.coalesce(F.sum("n").over(whole.orderBy(F.desc("strain")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    held = counted.withColumn("beyond", beyond).withColumn("minutes", F.sum("n").over(whole)).where(
        F.col("beyond") * 1000 <= F.col("minutes") * most_per_mille)
    best = held.groupBy(*key, "minutes").agg(F.min(F.struct("strain", "beyond")).alias("b"))
    return best.select(*key, F.when(F.col("op") == "<", -F.col("b.strain")).otherwise(F.col("b.strain")).alias("threshold"),
                       "minutes", F.col("b.beyond").alias("breaches"))


def rule_file_lines(thresholds: DataFrame) -> DataFrame:
    """The lines (``value``, in order of ``line``) of a rule file with one rule per row, scoped to its market."""
    rule = F.struct(F.concat_ws(":", "rule_id", *MARKET).alias("id"), "metric", "op", "threshold", F.struct(*MARKET).alias("scope"))
    lines = thresholds.select(F.concat_ws(":", "rule_id", *MARKET).alias("line"), F.concat(F.lit("  - "), F.to_json(rule)).alias("value"))
    return thresholds.sparkSession.createDataFrame([("", "rules:")], "line string, value string").unionByName(lines)
