"""Decoding landed venue frames into trade and quote rows.

Each frame's payload is parsed once into a VARIANT (exact decimals, case-sensitive
keys) and turned into an array of output records: decoded trades, decoded quotes or
rejections with a reason. Exploding that array gives every output from one scan and
one parse; level-2 books are cut to their top of book inside the same projection.
Copies of a frame share its ``seq``; they are collapsed after decoding, so the
shuffle carries narrow decoded rows rather than payload text.

Routing (``kind``):
  * ``bad_json``: the payload is not a JSON object;
  * binance: ``stream`` ends with ``@trade`` (trade) or ``@bookTicker`` (quote);
  * hyperliquid: ``channel`` is ``trades`` with an array ``data`` (trade), or
    ``l2Book`` with an object ``data`` (quote);
  * anything else is ``ignored``.

Rejection reasons, the first that applies: ``bad_json``, ``no_symbol``, ``no_time``,
``bad_number``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BINANCE = "binance_perps"
HYPERLIQUID = "hyperliquid_perps"

DEC = "decimal(28,10)"
# Book levels are compared at a finer scale than they are stored.
LEVEL_DEC = "decimal(38,18)"

RECORD_TYPE = (
    "struct<record:string,element:int,ts:timestamp,symbol:string,price:decimal(28,10),"
    "size:decimal(28,10),side:string,bid_price:decimal(28,10),bid_size:decimal(28,10),"
    "ask_price:decimal(28,10),ask_size:decimal(28,10),reason:string>"
)

TRADE_COLUMNS = ["seq", "element", "ts", "venue", "symbol", "price", "size", "side"]
QUOTE_COLUMNS = ["seq", "ts", "venue", "symbol", "bid_price", "bid_size", "ask_price", "ask_size"]
REJECT_COLUMNS = ["seq", "element", "venue", "reason", "payload"]


def schema_of(columns: list[str]) -> StructType:
    """The types of decoded columns."""
    record = StructType.fromDDL(f"seq bigint, venue string, payload string, received_at timestamp, r {RECORD_TYPE}")
    known = {f.name: f for f in [*record.fields[:-1], *record["r"].dataType.fields]}
    return StructType([known[c] for c in columns])


def _get(path: str, dtype: str = "string", src: str = "v") -> str:
    return f"try_variant_get({src}, '{path}', '{dtype}')"


def _time(path: str, src: str = "v") -> str:
    """Epoch milliseconds; NULL beyond the years 1 to 9999, which a timestamp cannot hold."""
    ms = _get(path, "long", src)
    return f"(CASE WHEN {ms} BETWEEN -62135596800000 AND 253402300799999 THEN {ms} END)"


def _num(text_expr: str, dtype: str = DEC) -> str:
    return f"try_cast({text_expr} AS {dtype})"


def _blank(expr: str) -> str:
    return f"({expr} IS NULL OR {expr} = '')"


def _bad_number(*raw: str) -> str:
    return " OR ".join(f"({r} IS NOT NULL AND {_num(r)} IS NULL)" for r in raw)


def _record(record: str, element: str = "NULL", ts: str = "NULL", symbol: str = "NULL",
            price: str = "NULL", size: str = "NULL", side: str = "NULL", bid_price: str = "NULL",
            bid_size: str = "NULL", ask_price: str = "NULL", ask_size: str = "NULL",
            reason: str = "NULL") -> str:
    return (f"CAST(named_struct('record', {record}, 'element', {element}, 'ts', {ts}, 'symbol', {symbol}, "
            f"'price', {price}, 'size', {size}, 'side', {side}, 'bid_price', {bid_price}, "
            f"'bid_size', {bid_size}, 'ask_price', {ask_price}, 'ask_size', {ask_size}, "
            f"'reason', {reason}) AS {RECORD_TYPE})")


def _reject(reason: str, element: str = "NULL") -> str:
    return _record("'reject'", element=element, reason=reason)


# --- routing ---------------------------------------------------------------------------

KIND_SQL = f"""
CASE
  WHEN v IS NULL OR NOT (payload RLIKE '^\\\\s*\\\\{{') THEN 'bad_json'
  WHEN venue = '{BINANCE}' AND endswith({_get('$.stream')}, '@trade') THEN 'trade'
  WHEN venue = '{BINANCE}' AND endswith({_get('$.stream')}, '@bookTicker') THEN 'quote'
  WHEN venue = '{HYPERLIQUID}' AND {_get('$.channel')} = 'trades'
       AND {_get('$.data', 'array<variant>')} IS NOT NULL THEN 'trade'
  WHEN venue = '{HYPERLIQUID}' AND {_get('$.channel')} = 'l2Book'
       AND {_get('$.data', 'map<string,variant>')} IS NOT NULL THEN 'quote'
  ELSE 'ignored'
END
"""


def parse_frames(frames: DataFrame) -> DataFrame:
    """Adds the parsed payload ``v`` (NULL for invalid JSON) and the routing ``kind``."""
    # The parser stops at the end of a value and ignores what follows. So the payload is parsed as the first of
    # two array elements; the second, its own hash, is only reached if nothing else follows the payload.
    pair = frames.withColumn("v", F.expr(
        "try_variant_get(try_parse_json(concat('[', payload, ',', xxhash64(payload), ']')), '$', 'array<variant>')"))
    parsed = pair.withColumn("v", F.expr(
        "CASE WHEN size(v) = 2 AND try_variant_get(v[1], '$', 'bigint') = xxhash64(payload) THEN v[0] END"))
    return parsed.withColumn("kind", F.expr(KIND_SQL))


def route_frames(frames: DataFrame) -> DataFrame:
    """One row per distinct seq: seq, venue and kind."""
    return parse_frames(frames).select("seq", "venue", "kind").dropDuplicates(["seq"])


# --- binance ---------------------------------------------------------------------------

_B_SYMBOL = _get("$.data.s")
_B_TIME_T = _time("$.data.T")
_B_TIME_E = _time("$.data.E")

BINANCE_TRADE_SQL = f"""
CASE
  WHEN {_blank(_B_SYMBOL)} THEN {_reject("'no_symbol'")}
  WHEN coalesce({_B_TIME_T}, {_B_TIME_E}) IS NULL THEN {_reject("'no_time'")}
  WHEN {_bad_number(_get('$.data.p'), _get('$.data.q'))} THEN {_reject("'bad_number'")}
  ELSE {_record("'trade'", element="0",
                ts=f"timestamp_millis(coalesce({_B_TIME_T}, {_B_TIME_E}))",
                symbol=f"lower({_B_SYMBOL})",
                price=_num(_get('$.data.p')), size=_num(_get('$.data.q')),
                side=f"CASE WHEN {_get('$.data.m', 'boolean')} THEN 'sell' ELSE 'buy' END")}
END
"""

BINANCE_QUOTE_SQL = f"""
CASE
  WHEN {_blank(_B_SYMBOL)} THEN {_reject("'no_symbol'")}
  WHEN {_B_TIME_E} IS NULL THEN {_reject("'no_time'")}
  WHEN {_bad_number(_get('$.data.b'), _get('$.data.B'), _get('$.data.a'), _get('$.data.A'))}
    THEN {_reject("'bad_number'")}
  ELSE {_record("'quote'", ts=f"timestamp_millis({_B_TIME_E})", symbol=f"lower({_B_SYMBOL})",
                bid_price=_num(_get('$.data.b')), bid_size=_num(_get('$.data.B')),
                ask_price=_num(_get('$.data.a')), ask_size=_num(_get('$.data.A')))}
END
"""

# --- hyperliquid trades -------------------------------------------------------------------

_H_ELEMENTS = f"""
transform({_get('$.data', 'array<variant>')}, (e, i) -> named_struct(
  'i', i,
  'coin', {_get('$.coin', 'string', 'e')},
  'px', {_get('$.px', 'string', 'e')},
  'sz', {_get('$.sz', 'string', 'e')},
  'side', {_get('$.side', 'string', 'e')},
  'time', {_time('$.time', 'e')}))
"""

HYPERLIQUID_TRADES_SQL = f"""
transform(
  filter({_H_ELEMENTS}, x -> NOT ({_blank('x.coin')} OR {_blank('x.px')} OR {_blank('x.sz')}
                               OR {_blank('x.side')})),
  x -> CASE
    WHEN x.time IS NULL THEN {_reject("'no_time'", element="x.i")}
    WHEN {_num('x.px')} IS NULL OR {_num('x.sz')} IS NULL THEN {_reject("'bad_number'", element="x.i")}
    ELSE {_record("'trade'", element="x.i", ts="timestamp_millis(x.time)", symbol="lower(x.coin)",
                  price=_num('x.px'), size=_num('x.sz'), side="lower(x.side)")}
  END)
"""

# --- hyperliquid books ----------------------------------------------------------------------


def _side_levels(levels: str, index: int) -> str:
    """Usable levels of one side: objects whose px and sz parse as finite numbers."""
    parsed = (f"transform(get({levels}, {index}), (x, i) -> named_struct("
              f"'px', {_num(_get('$.px', 'string', 'x'), LEVEL_DEC)}, "
              f"'i', i, "
              f"'sz', {_num(_get('$.sz', 'string', 'x'), LEVEL_DEC)}))")
    return f"filter({parsed}, l -> l.px IS NOT NULL AND l.sz IS NOT NULL)"


def book_top_sql(levels: str) -> str:
    """SQL for the best bid and ask of ``levels`` (``array<array<variant>>``).

    Best bid: highest px, earliest level on a tie. Best ask: lowest px, earliest on a
    tie. NULL unless there are exactly two sides, each with a usable level.
    """
    bids, asks = _side_levels(levels, 0), _side_levels(levels, 1)
    best_bid = f"array_max(transform({bids}, l -> named_struct('px', l.px, 'neg_i', -l.i, 'sz', l.sz)))"
    best_ask = f"array_min({asks})"
    return (f"CASE WHEN size({levels}) = 2 THEN "
            f"named_struct('bid', {best_bid}, 'ask', {best_ask}) END")


_H_LEVELS = _get("$.data.levels", "array<array<variant>>")
_H_COIN = _get("$.data.coin")
_H_TIME = _time("$.data.time")


def _book_record() -> str:
    top = "top"
    return f"""
CASE
  WHEN {_blank(_H_COIN)} THEN {_reject("'no_symbol'")}
  WHEN {_H_TIME} IS NULL OR {_H_TIME} = 0 THEN {_reject("'no_time'")}
  WHEN {top}.bid IS NULL OR {top}.ask IS NULL THEN NULL
  ELSE {_record("'quote'", ts=f"timestamp_millis({_H_TIME})", symbol=f"lower({_H_COIN})",
                bid_price=f"CAST({top}.bid.px AS {DEC})", bid_size=f"CAST({top}.bid.sz AS {DEC})",
                ask_price=f"CAST({top}.ask.px AS {DEC})", ask_size=f"CAST({top}.ask.sz AS {DEC})")}
END
"""


RECORDS_SQL = f"""
CASE
  WHEN kind = 'bad_json' THEN array({_reject("'bad_json'")})
  WHEN kind = 'trade' AND venue = '{BINANCE}' THEN array({BINANCE_TRADE_SQL})
  WHEN kind = 'quote' AND venue = '{BINANCE}' THEN array({BINANCE_QUOTE_SQL})
  WHEN kind = 'trade' AND venue = '{HYPERLIQUID}' THEN {HYPERLIQUID_TRADES_SQL}
  WHEN kind = 'quote' AND venue = '{HYPERLIQUID}' THEN filter(array({_book_record()}), r -> r IS NOT NULL)
  ELSE CAST(array() AS array<{RECORD_TYPE}>)
END
"""


def decode_records(frames: DataFrame) -> DataFrame:
    """Every output record of every frame, before copies of a seq are collapsed.

    Columns: record ('trade', 'quote' or 'reject'), seq, element, ts, venue, symbol,
    price, size, side, bid_price, bid_size, ask_price, ask_size, reason, payload
    (payload only on rejections) and received_at.
    """
    parsed = parse_frames(frames)
    with_top = parsed.withColumn(
        "top", F.when((F.col("kind") == "quote") & (F.col("venue") == HYPERLIQUID), F.expr(book_top_sql(_H_LEVELS))))
    exploded = with_top.select("seq", "venue", "payload", "received_at",
                               F.explode(F.expr(RECORDS_SQL)).alias("r"))
    return exploded.select(
        "r.record", "seq", "r.element", "r.ts", "venue", "r.symbol", "r.price", "r.size", "r.side",
        "r.bid_price", "r.bid_size", "r.ask_price", "r.ask_size", "r.reason",
        F.when(F.col("r.record") == "reject", F.col("payload")).alias("payload"), "received_at",
    )


def distinct_records(records: DataFrame) -> DataFrame:
    """One record per (record, seq, element): copies of a frame share its seq.

    A grouped dedup with a map-side partial step, so however many copies of one frame
    landed, each input split sends at most one of them through the shuffle.
    """
    return records.dropDuplicates(["record", "seq", "element"])


def trades_of(records: DataFrame) -> DataFrame:
    """Trade rows of decoded records."""
    return records.where(F.col("record") == "trade").select(*TRADE_COLUMNS)


def quotes_of(records: DataFrame) -> DataFrame:
    """Quote rows of decoded records."""
    return records.where(F.col("record") == "quote").select(*QUOTE_COLUMNS)


def rejects_of(records: DataFrame) -> DataFrame:
    """Rejected records with their reason and frame text."""
    return records.where(F.col("record") == "reject").select(*REJECT_COLUMNS)


def union_venues(*tables: DataFrame) -> DataFrame:
    """Per-venue trade or quote tables as one table (UNION ALL by column name).

    Symbols keep each venue's spelling (``btcusdt`` versus ``btc``).
    """
    first, *rest = tables
    for other in rest:
        first = first.unionByName(other)
    return first


def _venue(frames: DataFrame, venue: str) -> DataFrame:
    return frames.where(F.col("venue") == venue)


def ingest_trades(frames: DataFrame) -> DataFrame:
    """Decoded trades of both venues, one row per (seq, element)."""
    return trades_of(distinct_records(decode_records(frames).where(F.col("record") == "trade")))


def ingest_quotes(frames: DataFrame) -> DataFrame:
    """Decoded top-of-book quotes of both venues, one row per seq."""
    return quotes_of(distinct_records(decode_records(frames).where(F.col("record") == "quote")))


def rejected_frames(frames: DataFrame) -> DataFrame:
    """Every record that cannot be decoded, with its reason and the frame's text."""
    return rejects_of(distinct_records(decode_records(frames).where(F.col("record") == "reject")))


def binance_trades(frames: DataFrame) -> DataFrame:
    """Decoded trades of the first venue's frames."""
    return ingest_trades(_venue(frames, BINANCE)).drop("element")


def binance_quotes(frames: DataFrame) -> DataFrame:
    """Decoded book tickers of the first venue's frames."""
    return ingest_quotes(_venue(frames, BINANCE))


def hyperliquid_trades(frames: DataFrame) -> DataFrame:
    """Decoded trade elements of the second venue's frames."""
    return ingest_trades(_venue(frames, HYPERLIQUID))


def hyperliquid_quotes(frames: DataFrame) -> DataFrame:
    """Decoded top-of-book quotes of the second venue's frames."""
    return ingest_quotes(_venue(frames, HYPERLIQUID))


def hyperliquid_book_top(frames: DataFrame) -> DataFrame:
    """Best bid and ask of every hyperliquid book frame, NULL when it has no usable top."""
    found = f"CASE WHEN kind = 'quote' THEN array(named_struct('top', {book_top_sql(_H_LEVELS)})) ELSE array() END"
    # Exploding the books, rather than filtering frames by kind, parses each payload once.
    top = parse_frames(_venue(frames, HYPERLIQUID)).select("seq", F.explode(F.expr(found)).alias("t")).select("seq", "t.top")
    usable = F.col("top.bid").isNotNull() & F.col("top.ask").isNotNull()

    def pick(side: str, field: str) -> Column:
        return F.when(usable, F.col(f"top.{side}.{field}").cast(DEC))

    return top.select(
        "seq",
        pick("bid", "px").alias("bid_price"), pick("bid", "sz").alias("bid_size"),
        pick("ask", "px").alias("ask_price"), pick("ask", "sz").alias("ask_size"),
    ).dropDuplicates(["seq"])
