"""Report jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from perpwatch.operators import features as FE
from perpwatch.operators import reports as R
from perpwatch.operators import rollups as RO
from perpwatch.operators.trade_quality import trade_quote_quality as compare_with_quotes
from perpwatch.plans.common import REPORT_AS_OF, Tables, output_path
from perpwatch.sources.sinks import overwrite_partitions, read_written


def ingestion_health(spark, tables_dir):
    """Trade and quote counts per venue and hour: is each feed landing data?"""
    t = Tables(spark, tables_dir)
    return R.ingestion_health(t.raw_trades, t.raw_book_l1)


def market_coverage(spark, tables_dir):
    """Per market: first and last feature minute, minutes present and coverage share."""
    return R.market_coverage(Tables(spark, tables_dir).features_1m)


def data_freshness(spark, tables_dir, as_of: str = REPORT_AS_OF):
    """Age of each market's newest trade and quote at ``as_of``, to catch dead feeds."""
    t = Tables(spark, tables_dir)
    return R.data_freshness(t.raw_trades, t.raw_book_l1, as_of)


def dead_feeds(spark, tables_dir, as_of: str = REPORT_AS_OF, silence_minutes: int = 5):
    """Markets whose quotes have been silent longer than ``silence_minutes`` at ``as_of``."""
    t = Tables(spark, tables_dir)
    return R.dead_feeds(R.feed_age(t.raw_book_l1, "quotes", as_of), silence_minutes)


def market_health_trend(spark, tables_dir):
    """Hourly spread, imbalance and depth trend per market."""
    return R.market_health_trend(FE.dedupe_features(Tables(spark, tables_dir).features_1m))


def volume_trend(spark, tables_dir):
    """Hourly trade count, size and notional per market and side."""
    return R.volume_trend(Tables(spark, tables_dir).raw_trades)


def risk_scores(spark, tables_dir):
    """Liquidity, volatility and infrastructure scores over the trailing 15 minutes."""
    return R.risk_scores(FE.dedupe_features(Tables(spark, tables_dir).features_1m))


def feature_gaps(spark, tables_dir):
    """Runs of missing minutes inside each market's feature history."""
    return R.feature_gaps(Tables(spark, tables_dir).features_1m)


def reconcile_features(spark, tables_dir):
    """Market-minutes where stored features disagree with features rebuilt from quotes."""
    t = Tables(spark, tables_dir)
    return R.reconcile_features(FE.dedupe_features(t.features_1m), FE.features_1m(t.raw_book_l1))


def duplicate_trades(spark, tables_dir):
    """Trades stored more than once, with copies and distinct arrival numbers."""
    return R.duplicate_trades(Tables(spark, tables_dir).raw_trades)


def book_quality(spark, tables_dir):
    """Hourly counts of crossed, locked and unusable quotes per market."""
    return R.book_quality(Tables(spark, tables_dir).raw_book_l1)


def subscription_coverage(spark, tables_dir):
    """Configured versus delivering markets, in both directions."""
    t = Tables(spark, tables_dir)
    return R.subscription_coverage(t.subscriptions, t.raw_trades, t.raw_book_l1)


def top_traded_markets(spark, tables_dir):
    """The ten markets with the largest traded notional."""
    return R.top_traded_markets(Tables(spark, tables_dir).raw_trades)


def freshness_quantiles(spark, tables_dir):
    """Approximate p50 / p90 / p99 of stored feature freshness per market."""
    return R.freshness_quantiles(FE.dedupe_features(Tables(spark, tables_dir).features_1m))


def spread_percentiles(spark, tables_dir):
    """Approximate hourly p50 / p95 of quoted spread per market."""
    return R.spread_percentiles(Tables(spark, tables_dir).raw_book_l1)


def active_markets_approx(spark, tables_dir):
    """Approximate distinct markets quoting per venue and hour."""
    return R.active_markets_approx(Tables(spark, tables_dir).raw_book_l1)


def trade_quote_quality(spark, tables_dir):
    """Hourly effective spread per market, and trades outside the quote standing at their time."""
    t = Tables(spark, tables_dir)
    return compare_with_quotes(t.raw_trades, t.raw_book_l1)


def cross_venue_divergence(spark, tables_dir):
    """Price distance of the same coin between the two venues, minute by minute."""
    return R.cross_venue_divergence(FE.features_1m(Tables(spark, tables_dir).raw_book_l1))


def write_hourly_health(features: DataFrame, path: str) -> None:
    """Summarises the hours that ``features`` (one row per market and minute) covers whole, replacing theirs at ``path``."""
    overwrite_partitions(RO.hourly_summaries(features), path, ts="hour")


def read_hourly_health(spark: SparkSession, path: str) -> DataFrame:
    """The hourly summaries at ``path``, from which any longer period can be rolled up."""
    return read_written(spark, path, StructType.fromDDL(RO.HOURLY_SCHEMA))


def market_health_daily(spark, tables_dir, summaries_path: str | None = None):
    """Daily market health per market, rolled up from hourly summaries written to ``summaries_path``."""
    path = summaries_path or output_path(spark, "health_by_hour")
    write_hourly_health(FE.dedupe_features(Tables(spark, tables_dir).features_1m), path)
    return RO.market_health_daily(read_hourly_health(spark, path))
