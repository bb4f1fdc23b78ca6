"""Balances documents over shards while moving as few bytes as possible.

Every shard is cut into blocks. A minimum-cost flow from the present shard sizes to the new capacities says how
many bytes go from which shard to which; whole blocks carry them out. The flow only knows shards, so it is
solved on the driver whatever the number of documents.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perpwatch.llm.text import whole_text
from perpwatch.session import materialize, new_location

BLOCKS = 4096  # blocks in a shard
LARGEST_BLOCK = 256  # a block above this part of a shard is split by document
ROW_BYTES = 8


def cheapest_flow(edges: list[tuple[int, int, int, int]], nodes: int, source: int, sink: int) -> tuple[int, list[int]]:
    """The cheapest of all largest flows: its size, and the flow over each edge (from, to, capacity, cost).

    Fills one cheapest path after another; paths may take back earlier flow.
    """
    links: list[list[int]] = [[] for _ in range(nodes)]
    ends, room, price = [], [], []
    for start, end, capacity, cost in edges:
        links[start].append(len(ends))
        links[end].append(len(ends) + 1)
        ends += [end, start]
        room += [capacity, 0]
        price += [cost, -cost]
    total = 0
    while True:
        cost, via = [None] * nodes, [-1] * nodes
        cost[source] = 0
        waiting = deque([source])
        while waiting:
            node = waiting.popleft()
            for e in links[node]:
                if room[e] and (cost[ends[e]] is None or cost[node] + price[e] < cost[ends[e]]):
                    cost[ends[e]], via[ends[e]] = cost[node] + price[e], e
                    waiting.append(ends[e])
        if cost[sink] is None:
            return total, [room[2 * i + 1] for i in range(len(edges))]
        path, node = [], sink
        while node != source:
            path.append(via[node])
            node = ends[via[node] ^ 1]
        amount = min(room[e] for e in path)
        for e in path:
            room[e] -= amount
            room[e ^ 1] += amount
        total += amount


def fewest_moves(sizes: list[int], capacities: list[int]) -> list[tuple[int, int, int]]:
    """Transfers (from, to, bytes) that fit shards of the given sizes into the capacities, moving the fewest bytes.

    Both lists go by shard number; a shard without a capacity is emptied. What stays is a transfer to itself.
    """
    if sum(sizes) > sum(capacities):
        raise ValueError("the capacities don't hold all shards")
    old, new = len(sizes), len(capacities)
    source, sink, between = old + new, old + new + 1, old + new + 2
    edges = [(source, i, size, 0) for i, size in enumerate(sizes)]
    edges += [(old + j, sink, capacity, 0) for j, capacity in enumerate(capacities)]
    stays = [(i, old + i, sizes[i], 0) for i in range(min(old, new))]
    leaves = [(i, between, size, 1) for i, size in enumerate(sizes)]
    enters = [(between, old + j, capacity, 0) for j, capacity in enumerate(capacities)]
    _, flow = cheapest_flow(edges + stays + leaves + enters, old + new + 3, source, sink)
    at = len(edges)
    moves = [(i, i, flow[at + i]) for i in range(len(stays))]
    at += len(stays)
    given, taken = flow[at:at + old], flow[at + old:]
    j = 0
    for i, left in enumerate(given):
        while left:
            amount = min(left, taken[j])
            if amount:
                moves.append((i, j, amount))
            left -= amount
            taken[j] -= amount
            j += not taken[j]
    return [m for m in moves if m[2]]


def text_size() -> Column:
    return F.octet_length(whole_text()).cast("long") + ROW_BYTES


def in_blocks(docs: DataFrame, shards: int, current: str | None) -> DataFrame:
    """Adds ``home``, the shard a document is in, and ``block``. Equal texts share both.

    Without a ``current`` column documents are dealt over the shards by their text.
    """
    by_text = F.xxhash64(whole_text())
    home = F.pmod(by_text, F.lit(shards)) if current is None else F.col(current)
    return docs.withColumn("home", home.cast("int")).withColumn("block", F.pmod(F.xxhash64(by_text), F.lit(BLOCKS)).cast("int"))


def plan_blocks(sized: DataFrame, capacities: list[int] | None, shards: int) -> tuple[DataFrame, DataFrame, list[tuple[int, int, int]]]:
    """Splits large blocks, solves the transfers and gives every block its shard.

    ``sized`` has ``home``, ``block``, ``doc_id`` and ``size``. Returns it with ``part`` added, the blocks
    (``home, block, part, shard`` and ``before``, the rows of the shard's earlier blocks) and the transfers.
    """
    per_home = sized.groupBy("home", "block").agg(F.sum("size").alias("bytes"))
    total = sized.agg(F.sum("size")).first()[0] or 0
    limit = max(1, total // (shards * LARGEST_BLOCK))
    # Fewer than shards * LARGEST_BLOCK blocks can be above the limit, so these always fit in memory.
    large = per_home.where(F.col("bytes") > limit).select("home", "block", F.ceil(F.col("bytes") / limit).alias("parts"))
    part = F.coalesce(F.pmod(F.xxhash64("doc_id"), "parts"), F.lit(0)).cast("int")
    parted = materialize(sized.join(F.broadcast(large), ["home", "block"], "left").withColumn("part", part).drop("parts"), "sized-documents")
    blocks = materialize(parted.groupBy("home", "block", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")), "blocks")

    held = {r.home: r.bytes for r in blocks.groupBy("home").agg(F.sum("bytes").alias("bytes")).collect()}
    sizes = [held.get(i, 0) for i in range(max(held, default=-1) + 1)]
    capacities = capacities or [total * (i + 1) // shards - total * i // shards for i in range(shards)]
    moves = fewest_moves(sizes, capacities)
    # A shard's blocks fill its transfers one after the other: first what stays, with the largest blocks, so that
    # small ones lie where one transfer ends and the next begins.
    spans, filled = [], {}
    for home, shard, amount in sorted(moves, key=lambda m: (m[0], m[0] != m[1], m[1])):
        start = filled.get(home, 0)
        filled[home] = start + amount
        spans.append((home, shard, start, start + amount))
    spans = sized.sparkSession.createDataFrame(spans, "home int, shard int, start long, stop long")
    by_size = Window.partitionBy("home").orderBy(F.desc("bytes"), "block", "part")
    middle = F.sum("bytes").over(by_size) - F.ceil(F.col("bytes") / 2)
    dealt = blocks.withColumn("middle", middle).join(F.broadcast(spans), "home").where("middle >= start and middle < stop")
    earlier = Window.partitionBy("shard").orderBy("home", "block", "part").rowsBetween(Window.unboundedPreceding, -1)
    return parted, dealt.select("home", "block", "part", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before")), moves


def balance_shards(docs: DataFrame, shards: int = 24, capacities: list[int] | None = None, current: str | None = None) -> DataFrame:
    """Every document with its new shard.

    Columns: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8; a null text has none), ``text_crc32``, ``law``
    (``bytes``: sizes are what is balanced), ``shard`` (from 0), ``slot`` (place in the shard, gapless from 0) and
    ``grown_shard`` (null; only placement by key has one).

    Documents come from the shard that ``current`` names, or are first dealt by their text. New shards get equal
    shares or the given ``capacities`` in bytes. Equal texts stay together, except where they fill over 1/256 of a shard. Shards
    differ by about one small block; with few documents, or texts longer than a share, by about one document.
    Repeated rows each have a slot. An empty table gives no rows.
    """
    sized = in_blocks(docs, shards, current).select(
        "doc_id", text_size().alias("size"), F.crc32(whole_text().cast("binary")).alias("text_crc32"), "home", "block")
    parted, blocks, _ = plan_blocks(materialize(sized, "sized-documents"), capacities, shards)
    within = Window.partitionBy("home", "block", "part").orderBy("doc_id", "text_crc32", "size")
    return parted.join(blocks, ["home", "block", "part"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("before") + F.row_number().over(within) - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def rewrite_shards(spark: SparkSession, folders: dict[int, str], capacities: list[int]) -> dict[int, str]:
    """Moves documents between the files of a sharded table and returns the folder of each shard.

    ``folders`` holds one Parquet folder per shard. Only shards that give or take blocks are written, each to a new
    folder; the others keep theirs. Old folders stay as they are, so readers aren't disturbed and a
    stopped run can start again; the caller drops them once nobody reads them.
    """
    docs = None
    for shard, folder in sorted(folders.items()):
        part = spark.read.parquet(folder).withColumn("_from", F.lit(shard))
        docs = part if docs is None else docs.unionByName(part)
    keyed = in_blocks(docs, len(capacities), "_from").withColumn("size", text_size())
    parted, blocks, moves = plan_blocks(keyed, capacities, len(capacities))
    changed = sorted({shard for move in moves if move[0] != move[1] for shard in move[:2]})
    target = new_location(spark, "shards")
    moved = parted.join(blocks, ["home", "block", "part"]).where(F.col("shard").isin(changed))
    moved.select(*[c for c in docs.columns if c != "_from"], "shard").repartition("shard", "part").write.partitionBy("shard").parquet(target)
    filled = {r.shard for r in moved.select("shard").distinct().collect()}
    kept = {shard: folder for shard, folder in folders.items() if shard not in changed}
    return kept | {shard: f"{target}/shard={shard}" for shard in changed if shard in filled}
