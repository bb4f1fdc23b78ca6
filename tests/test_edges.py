"""Valid but unusual input: late landings, huge numbers, odd payloads, empty tables, other time zones."""

import datetime as dt
import decimal
from decimal import Decimal

from perpwatch.operators import normalize as N
from perpwatch.operators import reports as R
from perpwatch.plans import  rules
from perpwatch.schemas import FEATURES_1M, FRAMES, RAW_TRADES
from perpwatch.sources.sinks import overwrite_partitions, read_written, upsert_partitions
from perpwatch.streaming.ingest import ingest_batch, ingest_paths, read_ingested

T0 = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)


def frame(seq, hours=0, payload=None):
    trade = '{"stream":"a@trade","data":{"s":"AUSDT","p":"1","q":"2","m":true,"T":1772452800000}}'
    return seq, N.BINANCE, T0 + dt.timedelta(hours=hours), payload or trade


def test_late_frames_are_kept_and_copies_dropped(spark, tmp_path):
    paths = ingest_paths(str(tmp_path))
    run = ingest_batch(paths)
    first, second = [frame(1), frame(2, 5)], [frame(3, -7), frame(2, 5), frame(4, 5), frame(4, 5)]
    run(spark.createDataFrame(first, FRAMES), 0)
    for _ in range(2):  # the second batch is run again, as after a restart
        run(spark.createDataFrame(second, FRAMES), 1)
        assert sorted(r.seq for r in read_ingested(spark, str(tmp_path)).collect()) == [1, 2, 3, 4]


def test_one_bad_frame_stops_nothing(spark):
    good = frame(1)[3]
    frames = spark.createDataFrame([
        frame(1), frame(2, payload=good.replace("1772452800000", "1772452800000000000")), frame(3, payload=good + " junk"),
        frame(4, payload=good + "," + good), frame(5, payload=f" {good} ")], FRAMES)
    assert {(r.seq, r.reason) for r in N.rejected_frames(frames).collect()} == {
        (2, "no_time"), (3, "bad_json"), (4, "bad_json")}
    assert {r.seq for r in N.ingest_trades(frames).collect()} == {1, 5}


def test_notional_is_exact_at_any_size(spark):
    big, small = Decimal("2000000000.1234567891"), Decimal("3000000000.0000000009")
    rows = [(T0, "v", "s", big, small, "buy", 1), (T0, "v", "s", small, big, "buy", 2), (T0, "v", "s", None, big, "buy", 3)]
    with decimal.localcontext(prec=60):
        want = (2 * big * small).quantize(Decimal("1e-10"), decimal.ROUND_HALF_UP)
    assert R.volume_trend(spark.createDataFrame(rows, RAW_TRADES)).first().notional == want
    assert R.top_traded_markets(spark.createDataFrame(rows, RAW_TRADES)).first().notional == want


def test_upsert_from_another_time_zone_keeps_keys_unique(spark, tmp_path):
    rows = [(1, T0 + dt.timedelta(hours=h), "v", "s", 1.0, 1.0, 1.0, 0.0, 5, 1.0) for h in range(30)]
    table = spark.createDataFrame(rows, FEATURES_1M).drop("id")
    overwrite_partitions(table, str(tmp_path / "f"))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        upsert_partitions(spark, table, str(tmp_path / "f"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert read_written(spark, str(tmp_path / "f"), table.schema).count() == 30
