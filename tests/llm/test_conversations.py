"""Conversation repair against a search over all edits, on made-up conversations with every fault."""

import collections
import functools
import hashlib
import random

import pytest

from perpwatch.llm import conversations as C

WHITE = " \t\n\v\f\r"
SCHEMA = "conv_id long, turn long, role string, text string, place int, copies int, edits string"


def expected(rows):
    """Counts, cost, audit and digest of one conversation, searched in full."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda r: (
        r[0] is not None, r[0] or 0, r[1].encode(), hashlib.sha256(r[2].encode()).digest()))
    faults, seen = [], set()
    for _, role, text in rows:
        if not text.strip(WHITE):
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append("truncated" if text.rstrip(WHITE)[-1] not in ".!?" else "")
        seen.add((role, text))
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @functools.cache
    def best(i, last, inserts):
        """(cost, edits, lines) of the cheapest end of the conversation, least edits first among equals."""
        ways = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        names = {"u": "user", "a": "assistant"}
        if inserts < 2:
            for c in follows[last]:
                if c != "s":
                    cost, edits, lines = best(i, c, inserts + 1)
                    ways.append((cost + 5, "I" + edits, (names[c] + ":",) + lines))
        if i < len(rows):
            cost, edits, lines = best(i + 1, last, 0)
            ways.append((cost + 2, "D" + edits, lines))
            if faults[i] not in ("blank", "duplicate"):
                _, role, text = rows[i]
                more = 5 if faults[i] == "truncated" else 0
                if role[:1] and role[:1] in follows[last]:
                    cost, edits, lines = best(i + 1, role[0], 0)
                    ways.append((cost + more, "K" + edits, (f"{role}:{text}",) + lines))
                for c in "ua":
                    if c in follows[last]:
                        cost, edits, lines = best(i + 1, c, 0)
                        ways.append((cost + more + 1, "R" + edits, (f"{names[c]}:{text}",) + lines))
        return min(ways) if ways else (10**9, "", ())

    cost, audit, lines = best(0, "", 0)
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (gaps, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(seed, conversations=60, longest=14):
    draw = random.Random(seed)
    out = []
    for conv in range(conversations):
        for turn in range(draw.randint(1, longest)):
            role = draw.choice(["user", "assistant", ["assistant", "user"][turn % 2 == 0], "system", "tool", "User", None])
            text = draw.choice(["One.", "Two!", "Three? \n", "cut off", "", " \t", None, f"Turn {turn}.", f"Turn {turn}."])
            number = None if draw.random() < 0.1 else turn + draw.randint(0, 1) * 2
            out += [(conv, number, role, text, 1, 1, "x")] * draw.choice([1, 1, 1, 2, 3])
    return out


@pytest.mark.parametrize("chunk_bits", [1, 12])
def test_repairs_equal_a_full_search(spark, monkeypatch, chunk_bits):
    """Chunks of two rows test how chunks are joined."""
    monkeypatch.setattr(C, "CHUNK_BITS", chunk_bits)
    rows = made_up(chunk_bits)
    ids = spark.createDataFrame([(i, "clash") for i in range(-1, 60)], "conv_id long, audit string")
    got = {r.conv_id: tuple(r)[1:] for r in C.repair_report(spark.createDataFrame(rows, SCHEMA), ids).collect()}
    by_conv = collections.defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        by_conv[conv].append((turn, role, text))
    assert got == {i: expected(by_conv.get(i, [])) for i in range(-1, 60)}
    assert got[-1] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert C.repair_report(none, none).count() == 0


def test_long_conversations_keep_their_states():
    kinds = "".join(random.Random(5).choice("dsuaoSUAO") for _ in range(3000))
    whole = C.route([C.chunk_table(kinds)])
    parts = [kinds[i:i + 700] for i in range(0, len(kinds), 700)]
    routed = C.route([C.chunk_table(p) for p in parts])
    assert routed["cost"] == whole["cost"]
    together = "".join(e["edits"] for e in C.chunk_edits(kinds, 0, whole["states"][-1]))
    starts = [0, *routed["states"]]
    assert together == "".join(e["edits"] for p, a, b in zip(parts, starts, starts[1:]) for e in C.chunk_edits(p, a, b))
