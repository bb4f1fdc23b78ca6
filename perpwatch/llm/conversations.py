"""Repairs the turn structure of conversations with the fewest, cheapest edits.

A sound conversation is empty or alternates user and assistant, ends with the assistant, and may open with a
system message. Rows can be kept, given another role or deleted, and empty messages inserted. What was
written last is all that later edits depend on, so the search has four states.

The edits are found by divide and conquer (Hirschberg): cost vectors over the four states run forward to the
middle and backward from the end; the state where they meet cheapest splits the problem in two. A long
conversation is cut into chunks that are solved apart: each is first reduced to its costs between all
states, the chunks are then routed like single rows, and each chunk finds its own edits between its two states.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perpwatch.session import materialize, ship_by_value

# The search runs on executors; it travels with the task.
ship_by_value(sys.modules[__name__])

WHITE = " \t\n\v\f\r"
CHUNK_BITS = 12  # rows in a chunk, as a power of two

# States: nothing written yet, then system, user or assistant written last.
AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
INSERTED = ["u", "u", "a", "u"]
ENDING = ["", "ua", "a", ""]
REROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
NEVER = 1 << 60


def row_options(kind: str) -> dict[tuple[int, int], tuple[int, str, str]]:
    """How a row can lead from one state to another: (cost, edits, what each edit writes).

    ``kind`` is ``d`` for a row that must go, or its role's initial (``o`` for others), in upper case if its
    text is cut off. Messages may be inserted before the row. Of equally cheap ways the least edits in ASCII order count.
    """
    found: dict[tuple[int, int], tuple[int, str, str]] = {}
    for before in range(4):
        state, inserted = before, ""
        for extra in range(3):
            last = [(DELETE, "D", "-", state)]
            if kind != "d":
                penalty = UNFINISHED if kind.isupper() else 0
                last += [(penalty, "K", "=", AFTER.get((state, kind.lower()))),
                         *((penalty + REROLE, "R", role, AFTER.get((state, role))) for role in "ua")]
            for cost, edit, written, after in last:
                if after is not None:
                    way = (cost + extra * INSERT, "I" * extra + edit, inserted + written)
                    found[before, after] = min(way, found.get((before, after), way))
            inserted += INSERTED[state]
            state = AFTER[state, INSERTED[state]]
    return found


OPTIONS = {kind: row_options(kind) for kind in "dsuaoSUAO"}
# A step lists, for each state, the states it can lead to: (state, cost, rank of its edits among them).
Step = list[list[tuple[int, int, int]]]


def as_step(options: dict[tuple[int, int], tuple[int, str, str]]) -> Step:
    step: Step = []
    for before in range(4):
        ways = sorted((edits, after, cost) for (start, after), (cost, edits, _) in options.items() if start == before)
        step.append([(after, cost, rank) for rank, (_, after, cost) in enumerate(ways)])
    return step


STEPS = {kind: as_step(options) for kind, options in OPTIONS.items()}


def forward(steps: list[Step], start: int) -> tuple[list[int], list[int]]:
    """For each state after the steps: its least cost from ``start``, and the rank of its edits in ASCII order.

    Edits that lead to different states always differ before one of them ends, so ranks suffice to compare them.
    """
    cost, rank = [NEVER] * 4, [0] * 4
    cost[start] = 0
    for step in steps:
        best: list[tuple[int, int, int] | None] = [None] * 4
        for before in range(4):
            if cost[before] < NEVER:
                for after, extra, order in step[before]:
                    way = (cost[before] + extra, rank[before], order)
                    if best[after] is None or way < best[after]:
                        best[after] = way
        order = sorted(way[1:] for way in best if way)
        cost = [way[0] if way else NEVER for way in best]
        rank = [order.index(way[1:]) if way else 0 for way in best]
    return cost, rank


def backward(steps: list[Step], end: int) -> list[int]:
    """For each state before the steps, the least cost to reach ``end``."""
    cost = [NEVER] * 4
    cost[end] = 0
    for step in reversed(steps):
        cost = [min((extra + cost[after] for after, extra, _ in ways), default=NEVER) for ways in step]
    return cost


def states_after(steps: list[Step], start: int, end: int) -> list[int]:
    """The state after each step on the cheapest way from ``start`` to ``end``, least edits first among equals."""
    if len(steps) < 2:
        return [end] * len(steps)
    middle = len(steps) // 2
    cost, rank = forward(steps[:middle], start)
    rest = backward(steps[middle:], end)
    crossing = min(range(4), key=lambda s: (cost[s] + rest[s], rank[s]))
    return states_after(steps[:middle], start, crossing) + states_after(steps[middle:], crossing, end)


def chunk_table(kinds: str) -> list[int]:
    """A chunk as one step: cost and rank between all pairs of states, -1 where there is no way."""
    steps = [STEPS[k] for k in kinds]
    table = []
    for start in range(4):
        cost, rank = forward(steps, start)
        table += [value for c, r in zip(cost, rank) for value in ((c, r) if c < NEVER else (-1, -1))]
    return table


def route(tables: list[list[int]]) -> dict:
    """Cost of the whole conversation and the state after each chunk."""
    steps = [[[(after, t[8 * before + 2 * after], t[8 * before + 2 * after + 1]) for after in range(4)
               if t[8 * before + 2 * after] >= 0] for before in range(4)] for t in tables]
    cost, rank = forward(steps, 0)
    total = [c + INSERT * len(ENDING[s]) for s, c in enumerate(cost)]
    end = min(range(4), key=lambda s: (total[s], rank[s]))
    return {"cost": total[end], "states": states_after(steps, 0, end)}


def chunk_edits(kinds: str, start: int, end: int) -> list[dict]:
    """Edits of each row of a chunk and what they write."""
    states = [start, *states_after([STEPS[k] for k in kinds], start, end)]
    ways = [OPTIONS[k][before, after] for k, before, after in zip(kinds, states, states[1:])]
    return [{"edits": edits, "written": written} for _, edits, written in ways]


@dataclass
class Repairs:
    """``edits``: what happens to each distinct row. ``summary``: one row per conversation."""

    edits: DataFrame
    summary: DataFrame


def messages(rows: DataFrame) -> DataFrame:
    """The columns that matter, nulls in role and text as one space, with a digest of the text."""
    text = F.coalesce("text", F.lit(" "))
    return rows.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
                       F.unhex(F.sha2(text, 256)).alias("digest"))


def classified(rows: DataFrame) -> DataFrame:
    """Distinct rows in conversation order (``place``) with their copies and first fault."""
    key = ["conv_id", "turn", "role", "digest"]
    said = F.rtrim("text", F.lit(WHITE))
    ended = said.endswith(".") | said.endswith("!") | said.endswith("?")
    seen = messages(rows).select(*key, F.when(said == "", 2).when(ended, 0).otherwise(1).alias("fault"))
    distinct = materialize(seen.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"), F.max("fault").alias("fault")), "messages")
    first = distinct.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn")).alias("first"))
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise(F.lit("o"))
    blank = F.col("fault") == 2
    repeated = ~blank & ~F.col("first.turn").eqNullSafe(F.col("turn"))
    kind = F.when(blank | repeated, F.lit("d")).when(F.col("fault") == 1, F.upper(known)).otherwise(known)
    # Copies of a row stand next to each other and go, whatever becomes of the first.
    marked = distinct.join(first, ["conv_id", "role", "digest"]).select(
        *key, "copies", kind.alias("kind"), known.alias("initial"), F.when(blank, F.col("copies")).otherwise(0).alias("blank"),
        F.when(blank, 0).otherwise(F.col("copies") - (~repeated).cast("int")).alias("duplicate"),
        (~blank & ~repeated & (F.col("fault") == 1)).cast("int").alias("truncated"))
    return materialize(marked.repartitionByRange(*key).sortWithinPartitions(*key)
                       .withColumn("place", F.monotonically_increasing_id()), "ordered-messages")


def joined(rows: Column, field: str) -> Column:
    return F.array_join(F.transform(rows, lambda r: r[field]), "")


def plan_repairs(rows: DataFrame) -> Repairs:
    """The cheapest edits that give every conversation (``conv_id, turn, role, text``) a sound structure.

    Rows count in order of turn, nulls first; rows of one turn by role and text digest. Null roles and texts count
    as one space. Blank rows and rows whose role and text came earlier must be deleted.

    ``edits`` has one row per distinct row: its ``place`` in the conversation, its ``copies`` (all but the first are
    deleted), ``edits`` (K keep, R other role, D delete, I insert before it) and ``written``, the role initial that each
    edit writes. ``summary`` has for each conversation: ``gaps`` in its turn numbers, ``blank``, ``duplicate``,
    ``truncated``, ``illegal`` neighbours, ``cost``, ``audit`` (all edits in order) and ``ending`` (initials of messages
    appended at the end). An empty table gives no rows.
    """
    ordered = classified(rows)
    fields = ["place", "turn", "role", "digest", "copies", "kind", "initial"]
    chunk = F.shiftright("place", CHUNK_BITS)

    @F.pandas_udf("array<long>")
    def table_of(kinds: pd.Series) -> pd.Series:
        return kinds.map(chunk_table)

    @F.pandas_udf("struct<cost:long,states:array<int>>")
    def route_of(tables: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([route(t) for t in tables], columns=["cost", "states"])

    @F.pandas_udf("array<struct<edits:string,written:string>>")
    def edits_of(kinds: pd.Series, start: pd.Series, end: pd.Series) -> pd.Series:
        return pd.Series([chunk_edits(*chunk) for chunk in zip(kinds, start, end)])

    sums = [F.sum(c).cast("long").alias(c) for c in ["blank", "duplicate", "truncated"]]
    inner = "size(filter(sequence(1, size(rows)), i -> i < size(rows) AND concat(rows[i - 1].initial, rows[i].initial) NOT IN ('su', 'ua', 'au')))"
    chunks = ordered.groupBy("conv_id", chunk.alias("chunk")).agg(
        F.array_sort(F.collect_list(F.struct(*fields))).alias("rows"), (F.sum("copies") - F.count("*")).alias("extra"), *sums)
    chunks = materialize(chunks.withColumn("illegal", F.expr(inner) + F.col("extra")).withColumn("kinds", joined(F.col("rows"), "kind"))
                         .withColumn("table", table_of("kinds")), "conversation-chunks")

    ends = F.struct("chunk", "table", F.col("rows")[0]["initial"].alias("first"), F.element_at("rows", -1)["initial"].alias("last"))
    whole = chunks.groupBy("conv_id").agg(F.array_sort(F.collect_list(ends)).alias("chunks"), F.sum("illegal").alias("illegal"),
                                          *[F.sum(c).alias(c) for c in ["extra", "blank", "duplicate", "truncated"]])
    borders = F.expr("size(filter(sequence(1, size(chunks)), i -> i < size(chunks) AND concat(chunks[i - 1].last, chunks[i].first) NOT IN ('su', 'ua', 'au')))")
    routed = materialize(whole.withColumn("illegal", F.col("illegal") + borders)
                         .withColumn("route", route_of(F.transform("chunks", lambda c: c["table"])))
                         .withColumn("chunks", F.transform("chunks", lambda c: c["chunk"])), "conversation-routes")

    stretch = routed.select("conv_id", F.posexplode("chunks").alias("i", "chunk"), "route").select(
        "conv_id", "chunk", F.when(F.col("i") == 0, 0).otherwise(F.get("route.states", F.col("i") - 1)).alias("start"),
        F.get("route.states", F.col("i")).alias("end"))
    solved = materialize(chunks.select("conv_id", "chunk", "rows", "kinds").join(stretch, ["conv_id", "chunk"])
                         .withColumn("edits", edits_of("kinds", "start", "end")), "conversation-edits")
    edits = solved.select("conv_id", F.explode(F.arrays_zip("rows", "edits")).alias("r")).select(
        "conv_id", *[f"r.rows.{f}" for f in fields[:5]], "r.edits.edits", "r.edits.written")

    audit = F.array_join(F.zip_with("rows", "edits", lambda r, e: F.concat(
        e["edits"], F.repeat(F.lit("D"), r["copies"].cast("int") - 1))), "")
    audits = solved.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("chunk", audit.alias("audit")))).alias("audits"))
    turns = ordered.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps"))
    ending = F.get(F.array(*map(F.lit, ENDING)), F.element_at("route.states", -1))
    summary = routed.join(audits, "conv_id").join(turns, "conv_id").withColumn("ending", ending).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", (F.col("route.cost") + F.lit(DELETE) * F.col("extra")).alias("cost"),
        F.concat(joined(F.col("audits"), "audit"), F.repeat(F.lit("I"), F.length("ending"))).alias("audit"), "ending")
    return Repairs(edits, summary)


def repaired_messages(rows: DataFrame, repairs: Repairs) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place`` and ``part`` (their order), ``role`` and ``text``."""
    key = ["conv_id", "turn", "role", "digest"]

    def full(initial: Column) -> Column:
        return F.when(initial == "u", F.lit("user")).otherwise(F.lit("assistant"))

    kept = repairs.edits.where(~F.col("edits").endswith("D")).withColumn("last", F.right("written", F.lit(1)))
    texts = messages(rows).dropDuplicates(key)
    # A null turn must meet a null turn.
    same = [texts[c].eqNullSafe(kept[c]) if c == "turn" else texts[c] == kept[c] for c in key]
    said = texts.join(kept, same).select(
        kept["conv_id"], "place", F.length("edits").alias("part"),
        F.when(F.col("last") == "=", kept["role"]).otherwise(full(F.col("last"))).alias("role"), "text")

    def inserted(source: DataFrame, initials: Column, place: Column) -> DataFrame:
        each = source.select("conv_id", place.alias("place"), F.posexplode(F.split(initials, "")).alias("part", "initial"))
        return each.where("initial <> ''").select("conv_id", "place", F.col("part") + 1, full(F.col("initial")), F.lit(""))

    before = inserted(repairs.edits.where(F.length("edits") > 1), F.expr("left(written, length(written) - 1)"), F.col("place"))
    at_end = inserted(repairs.summary, F.col("ending"), F.lit((1 << 63) - 1))
    return said.union(before).union(at_end)


def digests(lines: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation: ``role:text`` lines joined by line feeds.

    A conversation streams through its task, in order, so its length doesn't matter for memory.
    """
    def hash_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, running = None, None
        for rows in batches:
            done = []
            for conv_id, line in zip(rows["conv_id"].tolist(), rows["line"]):
                if conv_id != current:
                    if running is not None:
                        done.append((current, running.hexdigest()))
                    current, running = conv_id, hashlib.sha256()
                    running.update(line.encode("utf-8", "surrogatepass"))
                else:
                    running.update(b"\n" + line.encode("utf-8", "surrogatepass"))
            yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
        if running is not None:
            yield pd.DataFrame([(current, running.hexdigest())], columns=["conv_id", "repaired_sha256"])

    ordered = lines.select("conv_id", "place", "part", F.concat("role", F.lit(":"), "text").alias("line")).repartition(
        "conv_id").sortWithinPartitions("conv_id", "place", "part")
    return ordered.select("conv_id", "line").mapInPandas(hash_runs, lines.select("conv_id").schema.add("repaired_sha256", "string"))


def repair_report(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with each of ``conversations`` (``conv_id``), the edits that mend it and a digest of the result.

    A conversation without rows has zeros, an empty audit and the digest of an empty text.
    """
    repairs = plan_repairs(rows)
    found = repairs.summary.join(digests(repaired_messages(rows, repairs)), "conv_id", "left")
    every = conversations.select("conv_id").distinct().join(found, "conv_id", "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return every.select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
