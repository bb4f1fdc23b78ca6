"""Operational reports over the raw, feature and event tables.

All are grouped aggregations with map-side partial aggregation, so a busy market is
pre-aggregated before any shuffle. Per-market windows appear only over minute
feature rows, whose count per market is bounded by the time span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perpwatch.functions.metrics import spread_bps
from perpwatch.functions.time import (
    MICROS_PER_MINUTE,
    floor_to,
    micros,
    ms_between_truncated,
    ts_lit,
)

MARKET = ["venue", "symbol"]
HOUR_MINUTES = 60


def _as_ts(value) -> Column:
    return value if isinstance(value, Column) else ts_lit(value)


def bucket(ts: str = "ts", minutes: int = HOUR_MINUTES) -> Column:
    return floor_to(ts, minutes * MICROS_PER_MINUTE).alias("bucket_start")


def exact_notional(price: str = "price", size: str = "size") -> Column:
    """The sum of price * size over a group, exact and rounded once, to 10 decimal places.

    A product of two decimal(28,10) has more digits than a decimal holds. So both are split into
    whole and fractional parts, and the partial products are summed apart.
    """
    def whole(c: str) -> Column:
        return F.when(F.col(price).isNotNull() & F.col(size).isNotNull(), F.floor(c)).cast("decimal(18,0)")

    def part(c: str) -> Column:
        return (F.col(c) - F.floor(c)).cast("decimal(10,10)")

    units = F.sum(whole(price) * whole(size)).cast("decimal(26,0)")
    mixed = F.sum(whole(price) * part(size) + part(price) * whole(size)).cast("decimal(36,10)")
    return (units + mixed + F.round(F.sum(part(price) * part(size)), 10).cast("decimal(27,10)")).cast("decimal(38,10)")


def ingestion_health(trades: DataFrame, quotes: DataFrame, bucket_minutes: int = HOUR_MINUTES) -> DataFrame:
    """Trade and quote row counts per venue and time bucket."""
    rows = (trades.select("venue", bucket("ts", bucket_minutes), F.lit(1).alias("t"), F.lit(0).alias("q"))
            .unionByName(quotes.select("venue", bucket("ts", bucket_minutes), F.lit(0).alias("t"),
                                       F.lit(1).alias("q"))))
    return rows.groupBy("venue", "bucket_start").agg(
        F.sum("t").cast("long").alias("trades"), F.sum("q").cast("long").alias("quotes"))


def market_coverage(features: DataFrame) -> DataFrame:
    """Per market: first and last minute, minutes present, span and coverage share."""
    minutes = features.select(*MARKET, "ts").distinct()
    agg = minutes.groupBy(*MARKET).agg(F.min("ts").alias("first_minute"), F.max("ts").alias("last_minute"),
                                       F.count(F.lit(1)).alias("minutes_present"))
    span = ((micros("last_minute") - micros("first_minute")) / F.lit(MICROS_PER_MINUTE)).cast("long") + 1
    return agg.withColumn("span_minutes", span).withColumn(
        "coverage", F.col("minutes_present").cast("double") / F.col("span_minutes").cast("double"))


def feed_age(rows: DataFrame, feed: str, as_of) -> DataFrame:
    """Per market: newest row of one feed at or before ``as_of`` and its age in ms (truncated)."""
    as_of = _as_ts(as_of)
    last = rows.where(F.col("ts") <= as_of).groupBy(*MARKET).agg(F.max("ts").alias("last_ts"))
    return last.select(*MARKET, F.lit(feed).alias("feed"), "last_ts",
                       ms_between_truncated(micros(as_of), micros("last_ts")).alias("age_ms"))


def data_freshness(trades: DataFrame, quotes: DataFrame, as_of) -> DataFrame:
    """Per market and feed ('trades', 'quotes'): newest row at ``as_of`` and its age."""
    return feed_age(trades, "trades", as_of).unionByName(feed_age(quotes, "quotes", as_of))


def dead_feeds(freshness: DataFrame, silence_minutes: int = 5) -> DataFrame:
    """Markets whose quote feed is older than ``silence_minutes``."""
    return (freshness.where((F.col("feed") == "quotes") & (F.col("age_ms") > silence_minutes * 60_000))
            .select(*MARKET, "last_ts", "age_ms"))


def market_health_trend(features: DataFrame, bucket_minutes: int = HOUR_MINUTES) -> DataFrame:
    """Per market and bucket: minutes and mean / extreme spread, imbalance and depth."""
    return features.groupBy(*MARKET, bucket("ts", bucket_minutes)).agg(
        F.count(F.lit(1)).alias("minutes"),
        F.avg("spread_bps").alias("avg_spread_bps"), F.max("spread_bps").alias("max_spread_bps"),
        F.avg("imbalance").alias("avg_imbalance"),
        F.avg("depth_10bps_bid").alias("avg_depth_bid"), F.min("depth_10bps_bid").alias("min_depth_bid"),
        F.avg("depth_10bps_ask").alias("avg_depth_ask"), F.min("depth_10bps_ask").alias("min_depth_ask"),
    )


def volume_trend(trades: DataFrame, bucket_minutes: int = HOUR_MINUTES) -> DataFrame:
    """Per market, side and bucket: trades, exact traded size and notional."""
    return trades.groupBy(*MARKET, "side", bucket("ts", bucket_minutes)).agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("size").cast("decimal(38,10)").alias("size_sum"),
        exact_notional().alias("notional"),
    )


def top_traded_markets(trades: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` markets with the largest exact traded notional."""
    per_market = trades.groupBy(*MARKET).agg(
        F.coalesce(exact_notional(), F.lit(0).cast("decimal(38,10)")).alias("notional"),
        F.count(F.lit(1)).alias("trades"),
    )
    order = [F.col("notional").desc(), F.col("venue").asc(), F.col("symbol").asc()]
    top = per_market.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *MARKET,
                      "notional", "trades")


def risk_monitor(events: DataFrame) -> DataFrame:
    """Per market, rule and severity: events, latest time and the value fired then."""
    agg = events.groupBy(*MARKET, "rule_id", "severity").agg(
        F.count(F.lit(1)).alias("events"), F.max(F.struct("ts", "value")).alias("l"))
    return agg.select(*MARKET, "rule_id", "severity", "events", F.col("l.ts").alias("latest_ts"),
                      F.col("l.value").alias("latest_value"))


def top_alerting_markets(events: DataFrame, n: int = 10, exclude_rule: str = "manual_test_event") -> DataFrame:
    """The ``n`` markets with most logged events (excluding manual test events)."""
    per_market = events.where(F.col("rule_id") != exclude_rule).groupBy(*MARKET).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("severity") == "critical").alias("critical"),
        F.max("ts").alias("last_ts"))
    order = [F.col("events").desc(), F.col("venue").asc(), F.col("symbol").asc()]
    top = per_market.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *MARKET,
                      "events", "critical", "last_ts")


def dedupe_events(events: DataFrame) -> DataFrame:
    """Rows equal in every column (NULLs equal) kept once."""
    return events.distinct()


def risk_scores(features: DataFrame, minutes: int = 15, spread_limit: float = 25.0, depth_limit: float = 5.0,
                move_bps: float = 10.0, stale_ms: int = 5000) -> DataFrame:
    """0-100 shares of the trailing ``minutes`` that breach, per market and minute.

    liquidity: spread above ``spread_limit`` or a depth below ``depth_limit``;
    volatility: mid moved more than ``move_bps`` since the market's preceding row;
    infrastructure: freshness above ``stale_ms``, or no row for the minute.
    """
    order = Window.partitionBy(*MARKET).orderBy("ts")
    prev_mid = F.lag("mid").over(order)
    move = F.abs(F.try_divide(F.col("mid"), prev_mid) - F.lit(1.0)) * F.lit(10000.0)
    flags = features.select(
        *MARKET, "ts",
        F.coalesce((F.col("spread_bps") > spread_limit) | (F.col("depth_10bps_bid") < depth_limit)
                   | (F.col("depth_10bps_ask") < depth_limit), F.lit(False)).cast("int").alias("liq"),
        F.coalesce(move > move_bps, F.lit(False)).cast("int").alias("vol"),
        F.coalesce(F.col("freshness_ms") > stale_ms, F.lit(False)).cast("int").alias("stale"),
    )
    secs = (micros("ts") / F.lit(1_000_000)).cast("long")
    trailing = Window.partitionBy(*MARKET).orderBy(secs).rangeBetween(-(minutes - 1) * 60, 0)
    counted = flags.select(
        *MARKET, "ts",
        F.sum("liq").over(trailing).alias("n_liq"), F.sum("vol").over(trailing).alias("n_vol"),
        F.sum("stale").over(trailing).alias("n_stale"), F.count(F.lit(1)).over(trailing).alias("n_rows"),
    )

    def score(n: Column) -> Column:
        # round half up of 100 * n / minutes, in integers
        return ((n * 200 + minutes) / F.lit(2 * minutes)).cast("long").cast("int")

    scored = counted.select(
        *MARKET, "ts", score(F.col("n_liq")).alias("liq_score"), score(F.col("n_vol")).alias("vol_score"),
        score(F.col("n_stale") + (F.lit(minutes) - F.col("n_rows"))).alias("infra_score"))
    total = F.col("liq_score") + F.col("vol_score") + F.col("infra_score")
    return scored.select("ts", *MARKET, "liq_score", "vol_score", "infra_score",
                         ((total * 2 + 3) / F.lit(6)).cast("long").cast("int").alias("composite"))


def feature_gaps(features: DataFrame) -> DataFrame:
    """Runs of missing minutes between consecutive present minutes of each market."""
    minutes = features.select(*MARKET, "ts").distinct()
    nxt = F.lead("ts").over(Window.partitionBy(*MARKET).orderBy("ts"))
    gaps = minutes.withColumn("next_ts", nxt).where(
        micros("next_ts") - micros("ts") > F.lit(MICROS_PER_MINUTE))
    return gaps.select(
        *MARKET,
        F.timestamp_micros(micros("ts") + F.lit(MICROS_PER_MINUTE)).alias("gap_start"),
        F.timestamp_micros(micros("next_ts") - F.lit(MICROS_PER_MINUTE)).alias("gap_end"),
        ((micros("next_ts") - micros("ts")) / F.lit(MICROS_PER_MINUTE) - 1).cast("long").alias("missing_minutes"),
    )


def _differs(a: Column, b: Column, rel: float) -> Column:
    scale = F.greatest(F.abs(a), F.abs(b))
    return (a.isNull() != b.isNull()) | (a.isNotNull() & b.isNotNull() & (F.abs(a - b) > F.lit(rel) * scale))


def reconcile_features(stored: DataFrame, built: DataFrame, rel: float = 1e-9) -> DataFrame:
    """Market-minutes where stored and rebuilt features disagree, with a status."""
    compared = ["spread_bps", "depth_10bps_bid", "depth_10bps_ask", "imbalance"]
    key = ["ts", *MARKET]
    s = stored.select(*key, *[F.col(c).alias(f"s_{c}") for c in compared], F.lit(True).alias("in_s"))
    b = built.select(*key, *[F.col(c).alias(f"b_{c}") for c in compared], F.lit(True).alias("in_b"))
    joined = s.join(b, key, "full_outer")
    any_diff = None
    for c in compared:
        d = _differs(F.col(f"s_{c}"), F.col(f"b_{c}"), rel)
        any_diff = d if any_diff is None else (any_diff | d)
    status = (F.when(F.col("in_b").isNull(), F.lit("only_stored"))
              .when(F.col("in_s").isNull(), F.lit("only_built"))
              .when(any_diff, F.lit("differs")))
    return joined.select(*key, status.alias("status")).where(F.col("status").isNotNull())


def duplicate_trades(trades: DataFrame) -> DataFrame:
    """Trades stored more than once (seq ignored), with copies and distinct seq count."""
    cols = ["ts", *MARKET, "price", "size", "side"]
    return (trades.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("seq").alias("distinct_seqs"))
            .where(F.col("copies") > 1))


def book_quality(quotes: DataFrame, bucket_minutes: int = HOUR_MINUTES) -> DataFrame:
    """Per market and bucket: quotes and counts of bad, crossed, locked and empty-sided ones."""
    bad = (F.col("bid_price").isNull() | F.col("ask_price").isNull() | (F.col("bid_price") <= 0)
           | (F.col("ask_price") <= 0))
    empty = (F.col("bid_size").isNull() | F.col("ask_size").isNull() | (F.col("bid_size") == 0)
             | (F.col("ask_size") == 0))
    return quotes.groupBy(*MARKET, bucket("ts", bucket_minutes)).agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count_if(bad).alias("bad_price"),
        F.count_if(~bad & (F.col("ask_price") < F.col("bid_price"))).alias("crossed"),
        F.count_if(~bad & (F.col("ask_price") == F.col("bid_price"))).alias("locked"),
        F.count_if(empty).alias("empty_side"),
    )


def subscribed_markets(subscriptions: DataFrame) -> DataFrame:
    """(venue, symbol) of every configured item: comma-split, trimmed, lower-cased, blanks dropped."""
    items = subscriptions.select("venue", F.explode(F.split("symbols", ",")).alias("item"))
    cleaned = items.select("venue", F.lower(F.regexp_replace("item", r"^\s+|\s+$", "")).alias("symbol"))
    return cleaned.where(F.col("symbol") != "").distinct()


def select_markets(quotes: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Quotes of subscribed markets only."""
    return quotes.join(subscribed_markets(subscriptions), MARKET, "left_semi").select(*quotes.columns)


def subscription_coverage(subscriptions: DataFrame, trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Subscribed versus delivering markets, with stored trade and quote counts."""
    subs = subscribed_markets(subscriptions).withColumn("subscribed", F.lit(True))
    t = trades.groupBy(*MARKET).agg(F.count(F.lit(1)).alias("trades"))
    q = quotes.groupBy(*MARKET).agg(F.count(F.lit(1)).alias("quotes"))
    joined = subs.join(t, MARKET, "full_outer").join(q, MARKET, "full_outer")
    return joined.select(*MARKET, F.coalesce("subscribed", F.lit(False)).alias("subscribed"),
                         F.coalesce("trades", F.lit(0)).cast("long").alias("trades"),
                         F.coalesce("quotes", F.lit(0)).cast("long").alias("quotes"))


def freshness_quantiles(features: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per market: rows and approximate p50 / p90 / p99 of freshness_ms."""
    agg = features.where(F.col("freshness_ms").isNotNull()).groupBy(*MARKET).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("freshness_ms", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return agg.select(*MARKET, "rows", *[F.col("q")[i].cast("long").alias(n)
                                         for i, n in enumerate(["p50", "p90", "p99"])])


def spread_percentiles(quotes: DataFrame, bucket_minutes: int = HOUR_MINUTES, accuracy: int = 10_000) -> DataFrame:
    """Per market and bucket: quote count and approximate p50 / p95 of quoted spread."""
    spreads = quotes.select(*MARKET, bucket("ts", bucket_minutes), spread_bps().alias("s")).where(F.col("s").isNotNull())
    agg = spreads.groupBy(*MARKET, "bucket_start").agg(
        F.count(F.lit(1)).alias("quotes"), F.percentile_approx("s", [0.5, 0.95], accuracy).alias("q"))
    return agg.select(*MARKET, "bucket_start", "quotes", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def active_markets_approx(quotes: DataFrame, bucket_minutes: int = HOUR_MINUTES, lg_k: int = 12) -> DataFrame:
    """Per venue and bucket: quotes and an HLL sketch estimate of distinct symbols.

    The sketch counts small sets exactly and stays within about 2% beyond; sketches of
    buckets can be merged for coarser rollups.
    """
    agg = quotes.groupBy("venue", bucket("ts", bucket_minutes)).agg(
        F.count(F.lit(1)).alias("quotes"), F.hll_sketch_agg("symbol", lg_k).alias("sk"))
    return agg.select("venue", "bucket_start", "quotes",
                      F.hll_sketch_estimate("sk").cast("long").alias("markets"))


def ingest_latency(quotes_with_landing: DataFrame, bucket_minutes: int = HOUR_MINUTES,
                   late_ms: int = 60_000) -> DataFrame:
    """Per venue and landing bucket: quotes, mean and max landing lag, late quotes."""
    lag = ((micros("received_at") - micros("ts")) / F.lit(1000)).cast("long")
    rows = quotes_with_landing.select("venue", bucket("received_at", bucket_minutes), lag.alias("lag_ms"))
    return rows.groupBy("venue", "bucket_start").agg(
        F.count(F.lit(1)).alias("quotes"), F.avg("lag_ms").alias("avg_lag_ms"), F.max("lag_ms").alias("max_lag_ms"),
        F.count_if(F.col("lag_ms") > late_ms).alias("late_quotes"))


def reject_summary(rejects_with_landing: DataFrame, bucket_minutes: int = HOUR_MINUTES) -> DataFrame:
    """Per venue, reason and landing bucket: rejected records and distinct frames."""
    return rejects_with_landing.groupBy("venue", "reason", bucket("received_at", bucket_minutes)).agg(
        F.count(F.lit(1)).alias("rejects"), F.countDistinct("seq").alias("frames"))


EVENT_LEVELS = {"all": [], "venue": ["venue"], "market": ["venue", "symbol"], "rule": ["rule_id"],
                "venue_rule": ["venue", "rule_id"], "market_rule": ["venue", "symbol", "rule_id"]}


def risk_event_totals(events: DataFrame) -> DataFrame:
    """Logged events at every level of ``EVENT_LEVELS``, with critical ones, markets and the latest time.

    The log is reduced to one row per market and rule first; all levels come from those rows. Columns that
    a level doesn't group by are NULL. An empty log gives no rows.
    """
    key = ["venue", "symbol", "rule_id"]
    finest = events.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("severity") == "critical").alias("critical"), F.max("ts").alias("ts"))
    level = F.lit(None).cast("string")
    for name, columns in EVENT_LEVELS.items():
        held = [F.grouping(c) == (0 if c in columns else 1) for c in key]
        level = F.when(held[0] & held[1] & held[2], F.lit(name)).otherwise(level)
    market = F.struct(F.col("venue").alias("v"), F.col("symbol").alias("s"))
    sets = [[F.col(c) for c in columns] for columns in EVENT_LEVELS.values()]
    totals = finest.withColumn("market", market).groupingSets(sets, *key).agg(
        level.alias("level"), F.sum("n").alias("events"), F.sum("critical").alias("critical_events"),
        F.countDistinct("market").alias("markets"), F.max("ts").alias("latest_ts"))
    return totals.select("level", *key, "events", "critical_events", "markets", "latest_ts")


def cross_venue_divergence(features: DataFrame, first: str = "binance_perps", second: str = "hyperliquid_perps",
                           quote_currency: str = "usdt") -> DataFrame:
    """Distance of a coin's middle price between two venues in each minute that both have one, in basis points.

    The second venue names a market by its coin, the first by coin and ``quote_currency``; its other markets
    are left out. Positive when the first venue is higher. ``features`` holds one row per market and minute.
    """
    base = F.regexp_extract("symbol", f"(?s)^(.+){quote_currency}$", 1)
    coin = F.when(F.col("venue") == first, F.nullif(base, F.lit(""))).when(F.col("venue") == second, F.col("symbol"))
    prices = features.select("ts", coin.alias("coin"), "venue", "mid").where("coin is not null and mid is not null")
    both = prices.groupBy("ts", "coin").agg(F.max(F.when(F.col("venue") == first, F.col("mid"))).alias("a"),
                                            F.max(F.when(F.col("venue") == second, F.col("mid"))).alias("b"))
    diff = (F.col("a") - F.col("b")) / ((F.col("a") + F.col("b")) / 2) * 10000
    return both.where("a is not null and b is not null").select(
        "ts", "coin", F.col("a").alias("binance_mid"), F.col("b").alias("hyperliquid_mid"), diff.alias("diff_bps"))
