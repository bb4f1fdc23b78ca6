"""Daily health from hourly summaries, within the sketches' error and exact elsewhere."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from perpwatch.operators import rollups as RO
from perpwatch.operators.features import dedupe_features
from perpwatch.plans import reports
from perpwatch.schemas import FEATURES_1M
from tests.compare import tables_dir


def check(rows, got):
    days = defaultdict(list)
    for r in rows:
        days[r.ts.date(), r.venue, r.symbol].append(r)
    assert {(g.day, g.venue, g.symbol) for g in got} == set(days)
    for g in got:
        group = days[g.day, g.venue, g.symbol]
        spreads = [r.spread_bps for r in group if r.spread_bps is not None]
        assert g.minutes == len(group)
        for name, column in [("spread_bps", "spread_bps"), ("imbalance", "imbalance"), ("depth_bid", "depth_10bps_bid"),
                             ("depth_ask", "depth_10bps_ask")]:
            values = [getattr(r, column) for r in group if getattr(r, column) is not None]
            assert g[f"avg_{name}"] == (pytest.approx(sum(values) / len(values)) if values else None)
            extreme = {"spread_bps": ("max_spread_bps", max), "depth_bid": ("min_depth_bid", min), "depth_ask": ("min_depth_ask", min)}
            if name in extreme:
                assert g[extreme[name][0]] == extreme[name][1](values, default=None)
        for share, value in [(0.5, g.p50_spread_bps), (0.95, g.p95_spread_bps)]:
            if not spreads:
                assert value is None
                continue
            assert value in spreads
            assert sum(s < value for s in spreads) <= (share + 0.02) * len(spreads)
            assert sum(s <= value for s in spreads) >= (share - 0.02) * len(spreads)
        mids = len({r.mid for r in group if r.mid is not None})
        assert abs(g.distinct_mids - mids) <= (0.05 * mids if mids >= 20 else 0)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_daily_health_of_stored_features(spark, sf):
    folder = tables_dir(sf)
    rows = dedupe_features(spark.read.schema(FEATURES_1M).parquet(f"{folder}/features_1m.parquet")).collect()
    check(rows, reports.market_health_daily(spark, folder).collect())


def test_busy_days_stay_within_the_error_bounds(spark):
    draw = random.Random(3)
    start = dt.datetime(2024, 1, 1)
    data = [(i, start + dt.timedelta(minutes=i), "v", "m" if i % 3 else "n", draw.choice([None, draw.gauss(5, 40)]), 1.0, 2.0, 0.1, 5,
             draw.choice([None, float(draw.randint(1, 900))])) for i in range(4320)]
    features = spark.createDataFrame(data, FEATURES_1M)
    check(features.collect(), RO.market_health_daily(RO.hourly_summaries(features)).collect())


def test_longer_periods_come_from_the_same_summaries(spark):
    folder = tables_dir("sf0.001")
    features = dedupe_features(spark.read.schema(FEATURES_1M).parquet(f"{folder}/features_1m.parquet"))
    month = RO.rolled_up(RO.hourly_summaries(features), F.date_format("hour", "yyyy-MM").alias("month"))
    assert month.agg(F.sum("minutes")).first()[0] == features.count()
