"""Shards: sizes, gapless slots, fewest moved bytes, and files that hold the same rows after a rewrite."""

import collections
import itertools
import random
import zlib

import pytest

from perpwatch.llm import resharding as R

SCHEMA = "doc_id long, text string, size string, shard string, home int, part int"


def documents(count=3000, seed=2):
    draw = random.Random(seed)
    texts = [None, "", " ", "copy " * 30, *("word " * draw.randint(1, 300) + str(i) for i in range(count - 500))]
    return [(i, texts[i] if i < len(texts) else "copy " * 30, "x", "x", 1, 1) for i in range(count)]


def test_shards_are_level_and_slots_gapless(spark):
    rows = documents()
    rows.append(rows[7])
    got = R.balance_shards(spark.createDataFrame(rows, SCHEMA), shards=7).collect()
    assert len(got) == len(rows)
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    shards, places = collections.defaultdict(list), collections.defaultdict(set)
    for r in got:
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(texts[r.doc_id]) + 8, zlib.crc32(texts[r.doc_id]), "bytes", None)
        shards[r.shard].append(r)
        places[texts[r.doc_id]].add(r.shard)
    assert sorted(shards) == list(range(7))
    for part in shards.values():
        assert sorted(r.slot for r in part) == list(range(len(part)))
    sizes = [sum(r.size for r in part) for part in shards.values()]
    assert max(sizes) - min(sizes) < 2 * 1600
    split = [t for t, where in places.items() if len(where) > 1]
    assert split in ([], [b"copy " * 30])


def test_few_and_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert R.balance_shards(none).count() == 0
    few = R.balance_shards(spark.createDataFrame([(1, "a", "", "", 1, 1), (2, "b" * 5000, "", "", 1, 1)], SCHEMA)).collect()
    assert {r.doc_id for r in few} == {1, 2} and all(0 <= r.shard < 24 for r in few)


def test_flow_moves_the_fewest_bytes():
    draw = random.Random(4)
    for _ in range(50):
        sizes = [draw.randint(0, 90) for _ in range(draw.randint(1, 7))]
        shards = draw.randint(1, 7)
        capacities = [sum(sizes) // shards + draw.randint(0, 3) + sum(sizes) % shards for _ in range(shards)]
        moves = R.fewest_moves(sizes, capacities)
        out, into = collections.Counter(), collections.Counter()
        for a, b, amount in moves:
            out[a] += amount
            into[b] += amount
        assert [out[i] for i in range(len(sizes))] == sizes
        assert all(into[j] <= capacities[j] for j in range(shards))
        least = sum(max(0, s - (capacities[i] if i < shards else 0)) for i, s in enumerate(sizes))
        assert sum(amount for a, b, amount in moves if a != b) == least
    with pytest.raises(ValueError):
        R.fewest_moves([5], [4])


def test_cheapest_flow_against_all_assignments():
    draw = random.Random(6)
    for _ in range(30):
        price = [[draw.randint(0, 9) for _ in range(4)] for _ in range(4)]
        edges = [(8, i, 1, 0) for i in range(4)] + [(4 + j, 9, 1, 0) for j in range(4)]
        edges += [(i, 4 + j, 1, price[i][j]) for i in range(4) for j in range(4)]
        total, flow = R.cheapest_flow(edges, 10, 8, 9)
        cheapest = min(sum(price[i][p[i]] for i in range(4)) for p in itertools.permutations(range(4)))
        assert total == 4 and sum(f * e[3] for f, e in zip(flow, edges)) == cheapest


def test_rewritten_files_hold_the_same_documents(spark, tmp_path):
    rows = documents(600)
    folders = {}
    for shard, part in enumerate([rows[:400], rows[400:500], rows[500:]]):
        folders[shard] = str(tmp_path / f"old-{shard}")
        spark.createDataFrame(part, SCHEMA).select("doc_id", "text").write.parquet(folders[shard])
    sizes = [sum(len((r[1] or "").encode()) + 8 for r in part) for part in (rows[:400], rows[400:500], rows[500:])]
    spread = sum(sizes) - sizes[1]
    after = R.rewrite_shards(spark, folders, [spread // 3 + 1, sizes[1], spread // 3 + 1, spread // 3 + 1])
    assert sorted(after) == [0, 1, 2, 3] and after[1] == folders[1] and after[0] != folders[0]
    kept = [(r.doc_id, r.text) for f in after.values() for r in spark.read.parquet(f).select("doc_id", "text").collect()]
    assert sorted(kept, key=str) == sorted(((r[0], r[1]) for r in rows), key=str)
