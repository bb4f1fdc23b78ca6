"""Cool-off as keyed streaming state: the last firing time per (rule, market).

Breaches arrive in arrival (id) order. Per key, a breach fires when the key has not
fired yet or its time is at least the cool-off after the key's last firing; the state
holds that one timestamp and lives in the stream checkpoint.
"""

from __future__ import annotations

import sys
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from perpwatch.functions.rules import breach
from perpwatch.functions.time import MICROS_PER_MINUTE
from perpwatch.session import ship_by_value
from perpwatch.sources.rules import SHIPPED_RULES

# The state function runs on executors; it travels with the task.
ship_by_value(sys.modules[__name__])

FIRED_SCHEMA = "id long, ts timestamp, venue string, symbol string, rule_id string, value double"
STATE_SCHEMA = "last_us long"


def shipped_breaches(features: DataFrame) -> DataFrame:
    """Each feature row tested against the shipped rules; one row per breach."""
    rules = F.array(*[F.struct(F.lit(r[0]).alias("rule_id"), F.lit(r[1]).alias("metric"), F.lit(r[2]).alias("op"),
                               F.lit(r[3]).alias("threshold")) for r in SHIPPED_RULES])
    tested = features.withColumn("r", F.explode(rules))
    value = F.when(F.col("r.metric") == "spread_bps", F.col("spread_bps"))
    for name in ["depth_10bps_bid", "depth_10bps_ask", "imbalance", "freshness_ms"]:
        value = value.when(F.col("r.metric") == name, F.col(name).cast("double"))
    tested = tested.withColumn("value", value.cast("double"))
    hit = breach(F.col("r.op"), F.col("value"), F.lit(None).cast("double"), F.col("r.threshold"))
    return tested.where(hit).select("id", "ts", "venue", "symbol", F.col("r.rule_id").alias("rule_id"), "value")


def cooloff_state(minutes: int):
    cooloff_us = minutes * MICROS_PER_MINUTE

    def fold(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True).sort_values("id", kind="stable")
        last = state.get[0] if state.exists else None
        keep = []
        times = rows["ts"].astype("int64") // 1000 if rows["ts"].dtype.kind == "M" else rows["ts"]
        for i, t in zip(rows.index, times):
            t = int(t)
            if last is None or t >= last + cooloff_us:
                keep.append(i)
                last = t
        if last is not None:
            state.update((last,))
        yield rows.loc[keep, ["id", "ts", "venue", "symbol", "rule_id", "value"]]

    return fold


def stream_cooloff(breaches: DataFrame, minutes: int = 3) -> DataFrame:
    """Firings of a breach stream after cool-off, as a stream."""
    return breaches.groupBy("rule_id", "venue", "symbol").applyInPandasWithState(
        cooloff_state(minutes), FIRED_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
