"""Streams equal their batch definitions, whatever the batch cuts and restarts."""

import datetime as dt
import decimal
import random
import uuid

import pytest
from pyspark.sql import functions as F

from perpwatch.operators import normalize as N
from perpwatch.operators.features import dedupe_features, snapshot_features
from perpwatch.operators.reports import risk_scores
from perpwatch.plans.features_sql import STREAMED_FEATURES_SQL
from perpwatch.plans.ingest_sql import CHECKED_TRADES_SQL
from perpwatch.schemas import FEATURES_1M, FRAMES, RAW_BOOK_L1
from perpwatch.session import new_location, remove, shared_dir
from perpwatch.sources.sinks import exists
from perpwatch.streaming import compaction
from perpwatch.streaming import cooloff as SC
from perpwatch.streaming import features as SF
from perpwatch.streaming import ingest as SI
from perpwatch.streaming import latest as SL
from perpwatch.streaming import snapshots as SS
from perpwatch.streaming import trade_check as ST
from tests.compare import assert_same, tables_dir

ONCE = {"availableNow": True}


def fresh_dir(spark, name):
    return f"{shared_dir(spark)}/test-{name}-{uuid.uuid4().hex[:8]}"


def land(df, folder):
    """Lands rows as one more file of a stream's source folder."""
    df.coalesce(1).write.mode("append").parquet(folder)


def test_feature_stream_with_restart_matches_batch(spark):
    """Quotes land in three slices in seq order, with a stop and restart in between."""
    quotes = spark.read.schema(RAW_BOOK_L1).parquet(f"{tables_dir('sf0.001')}/raw_book_l1.parquet")
    landing = fresh_dir(spark, "landing")
    paths = SF.FeatureStreamPaths(fresh_dir(spark, "features"))
    bounds = quotes.agg(F.min("seq"), F.max("seq")).first()
    cuts = [bounds[0], bounds[0] + (bounds[1] - bounds[0]) // 3, bounds[0] + 2 * (bounds[1] - bounds[0]) // 3,
            bounds[1] + 1]
    for i in range(3):
        part = quotes.where((F.col("seq") >= cuts[i]) & (F.col("seq") < cuts[i + 1]))
        if i == 0:
            part = part.unionByName(quotes.where(F.col("seq").isNull()))
        land(part, landing)
        stream = spark.readStream.schema(RAW_BOOK_L1).parquet(landing)
        SF.start_feature_stream(stream, paths, ONCE).awaitTermination()
    got = SF.read_stream_features(spark, paths)
    assert_same(got, STREAMED_FEATURES_SQL, tables_dir("sf0.001"))


def test_ingest_stream_once_per_seq_across_restarts(spark):
    frames = spark.read.schema(FRAMES).parquet(f"{tables_dir('odd')}/frames.parquet")
    landing = fresh_dir(spark, "frames")
    root = fresh_dir(spark, "ingest")
    seqs = frames.agg(F.max("seq")).first()[0]
    first = frames.where(F.col("seq") <= seqs // 2)
    again = frames.where(F.col("seq") == seqs // 2)
    second = frames.where(F.col("seq") > seqs // 2).unionByName(again)
    for part in (first, second):
        land(part, landing)
        stream = spark.readStream.schema(FRAMES).parquet(landing)
        SI.start_ingest_stream(stream, root, ONCE).awaitTermination()
    got = SI.read_ingested(spark, root)
    want_trades = N.ingest_trades(frames).count()
    want_quotes = N.ingest_quotes(frames).count()
    counts = {r.kind: r["count"] for r in got.groupBy("kind").count().collect()}
    assert counts == {"trade": want_trades, "quote": want_quotes}
    assert got.select("kind", "seq", "element").distinct().count() == got.count()


def test_cooloff_state_matches_sequential_fold(spark):
    feats = spark.read.schema(FEATURES_1M).parquet(f"{tables_dir('sf0.01')}/features_1m.parquet")
    landing = fresh_dir(spark, "features")
    land(feats.where(F.col("id") <= 300), landing)
    root = fresh_dir(spark, "cooloff")
    for part in (None, feats.where(F.col("id") > 300)):
        if part is not None:
            land(part, landing)
        stream = SC.shipped_breaches(spark.readStream.schema(FEATURES_1M).parquet(landing))
        (SC.stream_cooloff(stream).writeStream.format("parquet").option("path", f"{root}/out")
         .option("checkpointLocation", f"{root}/_cp").outputMode("append").trigger(**ONCE).start()
         .awaitTermination())
    got = {(r.id, r.rule_id) for r in spark.read.parquet(f"{root}/out").collect()}
    hits = SC.shipped_breaches(feats).collect()
    want = set()
    last = {}
    for r in sorted(hits, key=lambda r: r.id):
        key = (r.rule_id, r.venue, r.symbol)
        if key not in last or r.ts - last[key] >= dt.timedelta(minutes=3):
            want.add((r.id, r.rule_id))
            last[key] = r.ts
    assert got == want and got


def test_dedupe_is_idempotent(spark):
    feats = spark.read.schema(FEATURES_1M).parquet(f"{tables_dir('odd')}/features_1m.parquet")
    once = dedupe_features(feats)
    assert sorted(once.collect()) == sorted(dedupe_features(once).collect())
    assert once.count() == feats.select("ts", "venue", "symbol").distinct().count()


def test_timed_snapshots_equal_batch_snapshots(spark):
    """Quotes land in two parts; snapshots go on without new quotes, silent markets growing staler."""
    quotes = spark.read.schema(RAW_BOOK_L1).parquet(f"{tables_dir('sf0.01')}/raw_book_l1.parquet")
    landing, root = fresh_dir(spark, "quotes"), fresh_dir(spark, "snapshots")
    middle = quotes.agg(F.max("seq")).first()[0] // 2
    for part in (quotes.where(F.coalesce(F.col("seq") > middle, F.lit(True))), quotes.where(F.col("seq") <= middle)):
        land(part, landing)
        SL.start_latest_stream(spark.readStream.schema(RAW_BOOK_L1).parquet(landing), f"{root}/latest", ONCE).awaitTermination()
    newest = quotes.agg(F.max(F.unix_micros("ts"))).first()[0]
    for runs in (2, 3):  # a stop and a restart
        SS.start_snapshots(spark, f"{root}/latest", root, seconds=1, start_us=newest, step_seconds=60, runs=runs).run_to_end()
    got = SS.read_snapshots(spark, root).collect()
    want = [r for n in range(3) for r in snapshot_features(quotes, F.timestamp_micros(F.lit(newest + n * 60_000_000))).collect()]
    assert sorted(got) == sorted(want) and want


def test_future_quotes_do_not_hide_later_ones(spark):
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(now + dt.timedelta(days=1), "v", "m", 1, 1, 2, 1, 1), (now, "v", "m", 3, 1, 4, 1, 2)]
    rows = [(*r[:3], *map(decimal.Decimal, r[3:7]), r[7]) for r in rows]
    path = fresh_dir(spark, "latest")
    SL.latest_batch(path)(spark.createDataFrame(rows, RAW_BOOK_L1), 0)
    assert [r.seq for r in SL.read_latest(spark, path).collect()] == [2]


def table_rows(spark, root):
    return sorted(map(str, SI.read_ingested(spark, root).collect()))


def test_compaction_keeps_every_row_once(spark, monkeypatch):
    """Compacted between batches, stopped midway, repeated, and with a batch written again afterwards."""
    frames = spark.read.schema(FRAMES).parquet(f"{tables_dir('sf0.001')}/frames.parquet")
    batches = [frames.where(F.col("seq") % 5 == i) for i in range(5)]
    root, plain = new_location(spark, "compacted"), fresh_dir(spark, "plain")
    write, reference = SI.ingest_batch(SI.ingest_paths(root)), SI.ingest_batch(SI.ingest_paths(plain))
    for i, batch in enumerate(batches):
        write(batch, i)
        reference(batch, i)
    whole = table_rows(spark, plain)
    assert table_rows(spark, root) == whole

    files = compaction.read_parts(spark, root, *SI.raw_table("trades"))
    before = files.select("file").distinct().count()
    reader = SI.read_ingested(spark, root)
    with monkeypatch.context() as stopped:
        # Stops after the data are written and before the manifest is.
        stopped.setattr(compaction.time, "time_ns", lambda: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            SI.compact_tables(spark, root)
    assert table_rows(spark, root) == whole
    SI.compact_tables(spark, root)
    assert table_rows(spark, root) == whole == sorted(map(str, reader.collect()))
    hours = compaction.files_per_hour(compaction.read_parts(spark, root, *SI.raw_table("trades"))).collect()
    assert all(h.files == 1 for h in hours) and len(hours) < before

    kept = {r.file for r in compaction.read_parts(spark, root, *SI.raw_table("trades")).select("file").distinct().collect()}
    write(batches[4], 4)  # the last batch runs again
    assert table_rows(spark, root) == whole
    assert SI.compact_tables(spark, root, keep_replaced_s=0) == []
    assert table_rows(spark, root) == whole
    assert kept == {r.file for r in compaction.read_parts(spark, root, *SI.raw_table("trades")).select("file").distinct().collect()}
    assert not compaction.replaced_folders(spark, root, "raw_trades", 0) or not any(
        exists(spark, p) for p in compaction.replaced_folders(spark, root, "raw_trades", 0))

    late = frames.where(F.col("seq") % 5 == 0).withColumn("seq", F.col("seq") + 10_000_000)
    write(late, 5)
    reference(late, 5)
    assert table_rows(spark, root) == table_rows(spark, plain) != whole
    SI.compact_tables(spark, root, keep_replaced_s=0)
    assert table_rows(spark, root) == table_rows(spark, plain)


def test_only_folders_of_this_process_are_removed(spark, tmp_path):
    foreign = tmp_path / "table"
    spark.range(3).write.parquet(str(foreign))
    assert not remove(spark, str(foreign)) and foreign.exists()
    own = new_location(spark, "own")
    assert not remove(spark, own + "/../own")
    spark.range(3).write.parquet(own)
    assert remove(spark, own) and not exists(spark, own)


@pytest.mark.parametrize("sf, cuts", [("odd", 4), ("sf0.001", 3)])
def test_trade_check_does_not_depend_on_batches(spark, sf, cuts):
    frames = spark.read.schema(FRAMES).parquet(f"{tables_dir(sf)}/frames.parquet")
    highest = frames.agg(F.max("seq")).first()[0]
    landing, root = fresh_dir(spark, "frames"), fresh_dir(spark, "check")
    for i in range(cuts):
        land(frames.where((F.col("seq") > highest * i // cuts - (i == 0)) & (F.col("seq") <= highest * (i + 1) // cuts)), landing)
        ST.start_trade_check(spark.readStream.schema(FRAMES).parquet(landing), f"{root}/ingest", root, ONCE).awaitTermination()
    assert assert_same(ST.read_findings(spark, root), CHECKED_TRADES_SQL, tables_dir(sf)) > 0
