"""Approximate reports stay within their stated error against exact answers."""

from collections import defaultdict

import pytest

from perpwatch.plans import reports
from tests.compare import tables_dir


def rank_ok(values, got, q, tol=0.01):
    n = len(values)
    below = sum(1 for v in values if v < got)
    at_or_below = sum(1 for v in values if v <= got)
    return got in values and below <= (q + tol) * n and at_or_below >= (q - tol) * n


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_freshness_quantiles(spark, sf):
    folder = tables_dir(sf)
    feats = spark.read.parquet(f"{folder}/features_1m.parquet").collect()
    latest = {}
    for r in feats:
        key = (r.ts, r.venue, r.symbol)
        if key not in latest or r.id > latest[key].id:
            latest[key] = r
    values = defaultdict(list)
    for r in latest.values():
        if r.freshness_ms is not None:
            values[(r.venue, r.symbol)].append(r.freshness_ms)
    out = reports.freshness_quantiles(spark, folder).collect()
    assert {(r.venue, r.symbol) for r in out} == set(values)
    for r in out:
        v = values[(r.venue, r.symbol)]
        assert r.rows == len(v)
        for q, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert rank_ok(v, got, q), (r, q)


def test_spread_percentiles(spark):
    from perpwatch.operators.features import quote_metrics
    folder = tables_dir("sf0.01")
    rows = quote_metrics(spark.read.parquet(f"{folder}/raw_book_l1.parquet")).collect()
    values = defaultdict(list)
    for r in rows:
        if r.spread_bps is not None:
            hour = r.ts.replace(minute=0, second=0, microsecond=0)
            values[(r.venue, r.symbol, hour)].append(r.spread_bps)
    out = reports.spread_percentiles(spark, folder).collect()
    assert len(out) == len(values)
    for r in out:
        v = values[(r.venue, r.symbol, r.bucket_start)]
        assert r.quotes == len(v) and rank_ok(v, r.p50, 0.5) and rank_ok(v, r.p95, 0.95)


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_active_markets(spark, sf):
    folder = tables_dir(sf)
    rows = spark.read.parquet(f"{folder}/raw_book_l1.parquet").select("venue", "symbol", "ts").collect()
    exact, quotes = defaultdict(set), defaultdict(int)
    for r in rows:
        key = (r.venue, r.ts.replace(minute=0, second=0, microsecond=0))
        exact[key].add(r.symbol)
        quotes[key] += 1
    out = reports.active_markets_approx(spark, folder).collect()
    assert len(out) == len(exact)
    for r in out:
        n = len(exact[(r.venue, r.bucket_start)])
        assert r.quotes == quotes[(r.venue, r.bucket_start)]
        assert r.markets == n if n < 20 else abs(r.markets - n) <= 0.05 * n
