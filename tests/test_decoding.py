"""Frame decoding: the documented message fixtures, and a plain-Python decoder as an
independent check over whole landed tables."""

import datetime as dt
import json
from decimal import Decimal, InvalidOperation

import pytest

from perpwatch.operators import normalize as N
from tests.compare import tables_dir

FRAME_SCHEMA = "seq long, venue string, received_at timestamp, payload string"

# Made-up venue messages in the two venues' layouts, including malformed ones.
FIXTURE_FRAMES = [
    (1, "binance_perps", '{"stream":"btcusdt@trade","data":{"s":"BTCUSDT","p":"42000.10","q":"0.5","m":true,'
                         '"T":1704067200100,"E":1704067200105}}'),
    (2, "binance_perps", '{"stream":"btcusdt@trade","data":{"s":"BTCUSDT","p":"42000.20","E":1704067200205}}'),
    (3, "binance_perps", '{"stream":"btcusdt@bookTicker","data":{"s":"BTCUSDT","b":"42000.0","B":"3","a":"42000.1",'
                         '"A":"7","E":1704067200300}}'),
    (4, "binance_perps", '{"stream":"btcusdt@other","data":{}}'),
    (5, "binance_perps", '{"stream":"btcusdt@trade","data":{"p":"1","T":1704067200400}}'),
    (6, "hyperliquid_perps", '{"channel":"trades","data":[{"coin":"BTC","side":"B","px":"42001","sz":"2",'
                             '"time":1704067200500},{"coin":"BTC","side":"","px":"42002","sz":"1",'
                             '"time":1704067200501}]}'),
    (7, "hyperliquid_perps", '{"channel":"l2Book","data":{"coin":"ETH","time":1704067200600,"levels":[[{"px":"2499",'
                             '"sz":"1"},{"px":"2500","sz":"4"},{"px":"2500","sz":"9"},{"px":"x","sz":"1"},7],'
                             '[{"px":"2502","sz":"8"},{"px":"2501","sz":"6"},{"px":"2500.5"}]]}}'),
    (8, "hyperliquid_perps", '{"channel":"l2Book","data":{"coin":"ETH","time":1704067200700,"levels":'
                             '[[{"px":"2500","sz":"4"}],[]]}}'),
    (9, "binance_perps", "ping"),
    (9, "binance_perps", "ping"),
    (10, "hyperliquid_perps", '{"channel":"trades","data":[{"coin":"BTC","side":"B","px":"x","sz":"2","time":1},'
                              '{"coin":"BTC","side":"B","px":"1","sz":"2"},{"coin":"ETH","side":"A","px":1.5,"sz":0,'
                              '"time":5}]}'),
    (11, "hyperliquid_perps", '{"channel":"trades","data":{"coin":"BTC"}}'),
    (12, "binance_perps", '[1, 2]'),
]


@pytest.fixture(scope="module")
def fixture_frames(spark):
    at = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(s, v, at, p) for s, v, p in FIXTURE_FRAMES], FRAME_SCHEMA)


def test_route(fixture_frames):
    kinds = {r.seq: r.kind for r in N.route_frames(fixture_frames).collect()}
    assert kinds == {1: "trade", 2: "trade", 3: "quote", 4: "ignored", 5: "trade", 6: "trade", 7: "quote",
                     8: "quote", 9: "bad_json", 10: "trade", 11: "ignored", 12: "bad_json"}


def test_trades(fixture_frames):
    rows = {(r.seq, r.element): r for r in N.ingest_trades(fixture_frames).collect()}
    assert set(rows) == {(1, 0), (2, 0), (6, 0), (10, 2)}
    assert rows[(1, 0)].side == "sell" and rows[(1, 0)].price == Decimal("42000.1")
    assert rows[(2, 0)].side == "buy" and rows[(2, 0)].size is None
    assert rows[(6, 0)].symbol == "btc" and rows[(6, 0)].side == "b"
    assert rows[(10, 2)].size == Decimal(0)


def test_quotes(fixture_frames):
    rows = {r.seq: r for r in N.ingest_quotes(fixture_frames).collect()}
    assert set(rows) == {3, 7}
    book = rows[7]
    assert (book.bid_price, book.bid_size, book.ask_price, book.ask_size) == (2500, 4, 2501, 6)


def test_rejects(fixture_frames):
    rows = {(r.seq, r.element): r.reason for r in N.rejected_frames(fixture_frames).collect()}
    assert rows == {(5, None): "no_symbol", (9, None): "bad_json", (10, 0): "bad_number", (10, 1): "no_time",
                    (12, None): "bad_json"}


# --- independent plain-Python decoder -- ---------------------------------------------------------

def _dec(v):
    if v is None:
        return None
    try:
        d = Decimal(str(v).strip())
    except InvalidOperation:
        return "bad"
    if not d.is_finite():
        return "bad"
    return d.quantize(Decimal("1e-10"))


def _int(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        return int(v)
    except (TypeError, ValueError):
        try:
            return int(Decimal(str(v)))
        except (InvalidOperation, ValueError):
            return None


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v)
    return str(v)


def python_decode(seq, venue, payload):
    """(trades, quotes, rejects) of one frame, decoded with the json module."""
    try:
        obj = json.loads(payload)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return [], [], [(seq, None, "bad_json")]
    trades, quotes, rejects = [], [], []
    if venue == "binance_perps":
        stream = obj.get("stream")
        data = obj.get("data") if isinstance(obj.get("data"), dict) else {}
        kind = None
        if isinstance(stream, str) and stream.endswith("@trade"):
            kind = "trade"
        elif isinstance(stream, str) and stream.endswith("@bookTicker"):
            kind = "quote"
        if kind is None:
            return [], [], []
        sym = _text(data.get("s"))
        if not sym:
            return [], [], [(seq, None, "no_symbol")]
        if kind == "trade":
            t = _int(data.get("T"))
            t = t if t is not None else _int(data.get("E"))
            if t is None:
                return [], [], [(seq, None, "no_time")]
            p, q = _dec(data.get("p")), _dec(data.get("q"))
            if "bad" in (p, q):
                return [], [], [(seq, None, "bad_number")]
            side = "sell" if data.get("m") is True else "buy"
            return [(seq, 0, t, sym.lower(), p, q, side)], [], []
        e = _int(data.get("E"))
        if e is None:
            return [], [], [(seq, None, "no_time")]
        vals = [_dec(data.get(k)) for k in "bBaA"]
        if "bad" in vals:
            return [], [], [(seq, None, "bad_number")]
        return [], [(seq, e, sym.lower(), *vals)], []
    if venue == "hyperliquid_perps":
        ch, data = obj.get("channel"), obj.get("data")
        if ch == "trades" and isinstance(data, list):
            for i, el in enumerate(data):
                if not isinstance(el, dict):
                    continue
                vals = {k: _text(el.get(k)) for k in ["coin", "px", "sz", "side"]}
                if any(v is None or v == "" for v in vals.values()):
                    continue
                t = _int(el.get("time"))
                if t is None:
                    rejects.append((seq, i, "no_time"))
                    continue
                p, q = _dec(vals["px"]), _dec(vals["sz"])
                if p in (None, "bad") or q in (None, "bad"):
                    rejects.append((seq, i, "bad_number"))
                    continue
                trades.append((seq, i, t, vals["coin"].lower(), p, q, vals["side"].lower()))
            return trades, quotes, rejects
        if ch == "l2Book" and isinstance(data, dict):
            coin = _text(data.get("coin"))
            if not coin:
                return [], [], [(seq, None, "no_symbol")]
            t = _int(data.get("time"))
            if not t:
                return [], [], [(seq, None, "no_time")]
            levels = data.get("levels")
            if not (isinstance(levels, list) and len(levels) == 2 and all(isinstance(s, list) for s in levels)):
                return [], [], []
            sides = []
            for side in levels:
                usable = []
                for i, lv in enumerate(side):
                    if isinstance(lv, dict):
                        p, s = _dec(lv.get("px")), _dec(lv.get("sz"))
                        if p not in (None, "bad") and s not in (None, "bad"):
                            usable.append((Decimal(str(lv.get("px")).strip()), i, s, p))
                sides.append(usable)
            if not sides[0] or not sides[1]:
                return [], [], []
            bid = max(sides[0], key=lambda x: (x[0], -x[1]))
            ask = min(sides[1], key=lambda x: (x[0], x[1]))
            return [], [(seq, t, coin.lower(), bid[3], bid[2], ask[3], ask[2])], []
    return [], [], []


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_decoding_matches_python_decoder(spark, sf):
    frames = spark.read.parquet(f"{tables_dir(sf)}/frames.parquet")
    want_t, want_q, want_r = set(), set(), set()
    for r in frames.select("seq", "venue", "payload").distinct().collect():
        t, q, j = python_decode(r.seq, r.venue, r.payload)
        want_t |= set(t)
        want_q |= set(q)
        want_r |= set(j)

    def ms(ts):
        return (ts - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)

    got_t = {(r.seq, r.element, ms(r.ts), r.symbol, r.price, r.size, r.side) for r in N.ingest_trades(frames).collect()}
    got_q = {(r.seq, ms(r.ts), r.symbol, r.bid_price, r.bid_size, r.ask_price, r.ask_size)
             for r in N.ingest_quotes(frames).collect()}
    got_r = {(r.seq, r.element, r.reason) for r in N.rejected_frames(frames).collect()}
    assert got_t == want_t
    assert got_q == want_q
    assert got_r == want_r


def test_union_of_venues_equals_all_frames(fixture_frames):
    both = N.union_venues(N.binance_quotes(fixture_frames),
                          N.hyperliquid_quotes(fixture_frames).select(*N.binance_quotes(fixture_frames).columns))
    assert sorted(both.collect()) == sorted(N.ingest_quotes(fixture_frames).collect())
