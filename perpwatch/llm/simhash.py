"""Near-duplicate texts by SimHash fingerprints, found with vantage-point trees.

A fingerprint has 64 bits, each the majority over the hashes of all word shingles. Fingerprints
that differ in few bits link their documents. With the bits cut into one block more than may differ, a
close pair agrees in at least one whole block. So every fingerprint goes to one group per block, and the work grows
with the input. Within a group, a vantage-point tree splits the fingerprints by Hamming distance from
chosen ones; by the triangle inequality a fingerprint whose distance lies just outside a radius can only
have partners inside it that are close to the border, so border fingerprints visit both shards and every
close pair meets in one.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perpwatch.llm.components import connected_components
from perpwatch.llm.text import whole_text
from perpwatch.session import materialize, ship_by_value

# Functions and the tree run on executors; they travel with the task.
ship_by_value(sys.modules[__name__])

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
SHINGLES_AT_ONCE = 65_536
TREE_LEAF = 256
LEVELS = 3


def fingerprint(text: str, words_in_shingle: int = 3, seed: int = 42) -> int:
    """The SimHash of a text: a bit is 1 if set in over half of the XXH64 hashes of its shingles.

    A-Z count as lower case. A text with fewer words than a shingle is one shingle; one without
    words has fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    width = min(words_in_shingle, len(words))
    count = len(words) - width + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, count, SHINGLES_AT_ONCE):
        part = words[at:at + SHINGLES_AT_ONCE + width - 1]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), seed)
                           for s in zip(*(part[i:] for i in range(width)))], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words_in_shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a signed long) of every whole text."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            prints = np.array([fingerprint(t, words_in_shingle) for t in rows["content"]], np.uint64)
            yield pd.DataFrame({"doc_id": rows["doc_id"], "fingerprint": prints.view(np.int64)})

    return docs.select("doc_id", whole_text().alias("content")).mapInPandas(
        compute, docs.select("doc_id").schema.add("fingerprint", "long"))


@dataclass
class VantageTree:
    """Nodes in one list: (vantage point, radius, inner node, outer node), or None for a shard."""

    nodes: list[tuple[int, int, int, int] | None]

    @classmethod
    def fit(cls, sample: np.ndarray, least: int) -> VantageTree:
        """Halves the sample by distance until a part has under ``least`` rows or cannot be halved."""
        nodes: list = []

        def grow(rows: np.ndarray) -> int:
            at = len(nodes)
            nodes.append(None)
            if len(rows) < max(least, 2):
                return at
            points = rows[:: max(1, len(rows) // 8)]
            distances = [np.bitwise_count(rows ^ p) for p in points]
            best = int(np.argmax([d.std() for d in distances]))
            radius = int(np.median(distances[best]))
            inside = distances[best] <= radius
            if inside.all():
                radius -= 1
                inside = distances[best] <= radius
            if inside.any() and not inside.all():
                nodes[at] = (int(points[best]), radius, grow(rows[inside]), grow(rows[~inside]))
            return at

        grow(sample)
        return cls(nodes)

    def shards(self, prints: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
        """Shards with the positions of their visitors; prints at most ``reach`` bits apart share one.

        If one of a close pair lies inside a radius, the other is at most ``reach`` beyond it and
        visits the inner part too. If both lie outside, they stay together there.
        """
        waiting = [(0, np.arange(len(prints)))]
        while waiting:
            at, rows = waiting.pop()
            node = self.nodes[at]
            if node is None:
                yield at, rows
                continue
            point, radius, inner, outer = node
            distance = np.bitwise_count(prints[rows] ^ np.uint64(point)).astype(np.int64)
            waiting.append((inner, rows[distance <= radius + reach]))
            waiting.append((outer, rows[distance > radius]))


def link_close(prints: np.ndarray, reach: int) -> np.ndarray:
    """For each print, the position of the first one of its group of linked prints.

    Compares all pairs but keeps only group labels, so a dense group needs no list of its pairs.
    """
    label = np.arange(len(prints))
    for i in range(len(prints) - 1):
        near = np.flatnonzero(np.bitwise_count(prints[i + 1:] ^ prints[i]) <= reach) + i + 1
        if len(near):
            joined = np.unique(np.append(label[near], label[i]))
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
    return label


def block_masks(level: int, blocks: int) -> list[int]:
    """The 64 bits cut into ``blocks`` parts, as signed masks; each level cuts them in another way."""
    def part(bit: int) -> int:
        return [bit * blocks // 64, bit % blocks, bit // blocks % blocks][level]

    masks = [sum(1 << bit for bit in range(64) if part(bit) == block) for block in range(blocks)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def group_links(prints: np.ndarray, ids: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links of one group of prints, shard by shard of its tree.

    In a crowd around one point most prints lie near every border; then comparing all at once is less work.
    """
    shards = [rows for _, rows in VantageTree.fit(prints, TREE_LEAF).shards(prints, reach)]
    if sum(len(rows) ** 2 for rows in shards) > len(prints) ** 2:
        shards = [np.arange(len(prints))]
    for rows in shards:
        first = link_close(prints[rows], reach)
        linked = first != np.arange(len(rows))
        yield ids[rows][linked], ids[rows][first[linked]]


def compare_groups(batches: Iterator[pd.DataFrame], reach: int) -> Iterator[pd.DataFrame]:
    """Links within each run of rows with the same ``key``; a run may go on in the next batch."""
    rest = None
    for batch in itertools.chain(batches, [None]):
        rows = rest if batch is None else batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if rows is None or not len(rows):
            continue
        keys = rows["key"].to_numpy()
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        ends = np.append(starts[1:], len(rows))
        if batch is not None:
            rest = rows.iloc[starts[-1]:]
            starts, ends = starts[:-1], ends[:-1]
        prints, ids = rows["fingerprint"].to_numpy(np.int64).view(np.uint64), rows["id"].to_numpy()
        found = [pair for start, end in zip(starts, ends) if end - start > 1
                 for pair in group_links(prints[start:end], ids[start:end], reach)]
        if found:
            yield pd.DataFrame({"a": np.concatenate([a for a, _ in found]), "b": np.concatenate([b for _, b in found])})


def close_links(prints: DataFrame, reach: int, group_rows: int) -> DataFrame:
    """Links (``a``, ``b``) between ids of distinct prints (``fingerprint``, ``id``) at most ``reach`` bits apart.

    Links within a group of close prints are reduced to a star. Groups of over ``group_rows`` prints are divided again,
    by another cut of the bits, so a crowded block doesn't end in one task.
    """
    waiting = prints.select("fingerprint", "id", F.lit(0).cast("long").alias("key"))
    links = None
    for level in range(LEVELS):
        keys = [F.xxhash64("key", F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask)))
                for i, mask in enumerate(block_masks(level, reach + 1))]
        keyed = materialize(waiting.select("fingerprint", "id", F.explode(F.array(*keys)).alias("key")), "print-groups")
        large = materialize(keyed.groupBy("key").count().where(F.col("count") > group_rows).select("key"), "large-groups")
        done = level == LEVELS - 1 or not large.take(1)
        ready = keyed if done else keyed.join(large, "key", "left_anti")
        found = ready.repartition("key").sortWithinPartitions("key", "id").mapInPandas(
            lambda batches: compare_groups(batches, reach), "a long, b long")
        links = found if links is None else links.unionByName(found)
        if done:
            return links
        waiting = keyed.join(large, "key", "left_semi")
    return links


def near_duplicates(docs: DataFrame, words_in_shingle: int = 3, reach: int = 3, group_rows: int = 16_000) -> DataFrame:
    """Every document with its fingerprint and its group of near-duplicates.

    Columns: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` (smallest id reachable over links
    of at most ``reach`` differing bits, itself included). Null and blank texts have fingerprint 0 and
    link like any other. Equal fingerprints are one node, so copies never meet in a task. A row
    without an id gets the group of its fingerprint, null if no row with that fingerprint has an id.
    Repeated rows repeat; an empty table gives no rows.
    """
    marked = materialize(fingerprints(docs, words_in_shingle), "fingerprints")
    prints = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-prints")
    groups = connected_components(close_links(prints.where("id is not null"), reach, group_rows))
    labels = prints.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("fingerprint").alias("print"), F.coalesce("component", "id").alias("component_id"))
    return marked.join(labels, F.col("fingerprint") == F.col("print")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
