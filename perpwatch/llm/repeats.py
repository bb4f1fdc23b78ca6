"""Removes long strings that occur earlier in the corpus, byte by byte.

Equal strings have equal smallest hashes of their 32-byte pieces, so each string of the given
length is filed under that hash; neighbouring strings mostly share it and form one region. Only
regions filed under a hash that occurs more than once travel. They are dealt by hash, and suffix
sorting within each deal shows which strings are equal and which of them starts first.

Regions are several times as long as the texts they come from, so they are worked out anew where
they are needed and never written to a table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perpwatch.llm.suffixes import equal_groups
from perpwatch.llm.text import whole_text

PIECE = 32
AT_ONCE = 1 << 20
FILTER_BITS = 27  # the filter has 2**27 bits, 16 MB, for any input; more hashes only make it less selective
SHARD_BYTES = 1 << 20  # bytes of text for each shard of regions
RANGE_BYTES = 1 << 28  # bytes of text for each range of hashes at most; 16 ranges at least
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def batches_of(texts: pd.Series) -> Iterator[tuple[int, list[bytes]]]:
    """Neighbouring texts as bytes, about a megabyte at a time, with the place of the first."""
    first, held, size = 0, [], 0
    for at, text in enumerate(texts):
        held.append(text.encode("utf-8", "surrogatepass"))
        size += len(held[-1])
        if size >= AT_ONCE:
            yield first, held
            first, held, size = at + 1, [], 0
    if held:
        yield first, held


def piece_hashes(data: np.ndarray) -> np.ndarray:
    padded = np.append(data, np.zeros(PIECE + 8, np.uint8)).tobytes()
    eight = np.empty(len(data) + PIECE, np.uint64)
    for shift in range(8):
        eight[shift::8] = np.frombuffer(padded, np.uint64, len(eight[shift::8]), shift)
    key = np.zeros(len(data), np.uint64)
    for i, factor in enumerate(FACTORS):
        key = (key ^ eight[i * 8:i * 8 + len(data)]) * factor
        key ^= key >> np.uint64(31)
    return key


def sliding(best: np.ufunc, values: np.ndarray, reach: int) -> np.ndarray:
    """The least or greatest of each ``reach`` neighbouring values."""
    width = 1
    while width < reach:
        step = min(width, reach - width)
        values = best(values[:-step], values[step:])
        width += step
    return values


def regions(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with the same smallest hash: text, start in the text, number of strings, hash.

    Last, whether that hash lies in more than one place of the text; only then can a string repeat there.
    """
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64), np.zeros(0, bool))
    hashes, reach = piece_hashes(data), length - PIECE + 1
    least = sliding(np.minimum, hashes, reach)[:len(data) - length + 1]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    begins = np.cumsum(sizes) - sizes
    inside = owner[:len(least)] == owner[length - 1:]
    new = np.append(True, (least[1:] != least[:-1]) | (owner[1:len(least)] != owner[:len(least) - 1])) & inside
    ends = np.append(new[1:] | ~inside[1:], True) & inside
    first, last = np.flatnonzero(new), np.flatnonzero(ends)
    around = np.pad(np.where(inside, least, np.uint64(0)), reach - 1)
    chosen = np.flatnonzero(sliding(np.maximum, around, reach) == hashes[:len(least) + reach - 1])
    named, places = np.unique(hashes[chosen] ^ owner[chosen].astype(np.uint64) * FACTORS[0], return_counts=True)
    twice = np.isin(least[first] ^ owner[first].astype(np.uint64) * FACTORS[0], named[places > 1])
    # Least hashes are small numbers; spread out, they fill the filter and the ranges evenly.
    return owner[first], first - begins[owner[first]], last - first + 1, least[first] * FACTORS[1], twice


def first_copies(rows: pd.DataFrame) -> pd.DataFrame:
    """One row of each text of a batch, the one with the smallest id; its copies are removed whole anyway."""
    return rows.sort_values("doc_id", kind="stable").drop_duplicates("content", ignore_index=True)


def pack(hashes: np.ndarray) -> bytes:
    """Sorted hashes as differences, their highest bytes first together, which are mostly zero and compress well."""
    return np.diff(hashes, prepend=np.uint64(0)).astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    parts = np.frombuffer(packed, np.uint8).reshape(8, -1).T
    return np.cumsum(np.ascontiguousarray(parts).view(">u8").ravel().astype(np.uint64), dtype=np.uint64)


def at_most_twice(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return hashes[np.append([True, True], hashes[2:] != hashes[:-2])[:len(hashes)]]


def repeated_hashes(docs: DataFrame, length: int, size: int) -> np.ndarray:
    """A filter of fixed size with a bit for each hash met in two texts or twice in one.

    Each batch of texts sends its hashes by range, every one twice at most, so a common hash stays small.
    """
    range_bits = min(max(size // RANGE_BYTES, 1).bit_length() + 3, FILTER_BITS - 6)
    words = 1 << (FILTER_BITS - 6 - range_bits)  # of the filter, for each range

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            met = [np.zeros(0, np.uint64)]
            for _, texts in batches_of(first_copies(rows)["content"]):
                owner, _, _, key, twice = regions(texts, length)
                order = np.lexsort((key, owner))
                owner, key, twice = owner[order], key[order], twice[order]
                new = np.append(True, (key[1:] != key[:-1]) | (owner[1:] != owner[:-1]))[:len(key)]
                met += [key[new], key[new & twice]]
            hashes = at_most_twice(np.concatenate(met))
            ranges, starts = np.unique(hashes >> np.uint64(64 - range_bits), return_index=True)
            yield pd.DataFrame({"range": ranges.astype(np.int64), "hashes": [pack(h) for h in np.split(hashes, starts[1:])][:len(ranges)]})

    def find_repeated(rows: pd.DataFrame) -> pd.DataFrame:
        hashes = np.sort(np.concatenate([unpack(h) for h in rows["hashes"]]))
        place = hashes[1:][hashes[1:] == hashes[:-1]] >> np.uint64(64 - FILTER_BITS)
        part = np.zeros(words, np.uint64)
        np.bitwise_or.at(part, (place >> np.uint64(6)).astype(int) % words, np.uint64(1) << (place & np.uint64(63)))
        return pd.DataFrame({"range": rows["range"][:1], "part": [part.tobytes()]})

    found = docs.mapInPandas(file, "range long, hashes binary").groupBy("range").applyInPandas(
        find_repeated, "range long, part binary").collect()
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    for row in found:
        table[row["range"] * words:(row["range"] + 1) * words] = np.frombuffer(row["part"], np.uint64)
    return table


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``begin``, ``end`` of strings (``content``) that start earlier too; spans may overlap."""
    size = docs.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    known = docs.sparkSession.sparkContext.broadcast(repeated_hashes(docs, length, size))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[bytes]]]:
        """The regions under repeated hashes by start and document, and their strings."""
        for rows in batches:
            rows = first_copies(rows)
            ids = rows["doc_id"].to_numpy()
            for first, texts in batches_of(rows["content"]):
                owner, start, count, key, _ = regions(texts, length)
                place = key >> np.uint64(64 - FILTER_BITS)
                hit = np.flatnonzero((known.value[(place >> np.uint64(6)).astype(int)] >> (place & np.uint64(63))) & np.uint64(1))
                hit = hit[np.lexsort((start[hit], ids[owner[hit] + first]))]
                owner, start, count, key = owner[hit], start[hit], count[hit], key[hit]
                strings = [texts[o][s:s + c + length - 1] for o, s, c in zip(owner, start, count)]
                names = np.array([xxhash.xxh64_intdigest(s) for s in strings], np.uint64)
                yield pd.DataFrame({"key": key.view(np.int64), "name": names.view(np.int64), "doc_id": ids[owner + first],
                                    "start": start, "count": count}), strings

    def cut_places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for places, _ in cut(batches):
            yield places

    def cut_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for places, strings in cut(batches):
            # Of copies within a batch, the one that starts first.
            yield places.drop(columns="count").assign(string=strings).drop_duplicates(["key", "name"])

    # Dealt by shard once; what is left of the copies is then combined where it lies.
    different = docs.mapInPandas(cut_strings, "key long, name long, doc_id long, start int, string binary").withColumn(
        "shard", F.pmod(F.xxhash64("key"), F.lit(size // SHARD_BYTES + 1))).repartition(
        "shard").groupBy("shard", "key", "name").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.max("string").alias("string"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        strings = rows["string"].tolist()
        sizes = np.array([len(s) for s in strings])
        begins = np.cumsum(sizes) - sizes
        counts = sizes - length + 1
        owner = np.repeat(np.arange(len(sizes)), counts)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        group = equal_groups(np.frombuffer(b"".join(strings), np.uint8), begins[owner] + inside, length)
        doc, start = rows["first_doc"].to_numpy()[owner], rows["first_start"].to_numpy()[owner] + inside
        order = np.lexsort((start, doc, group))
        later = np.ones(len(order), bool)
        later[order[np.append(True, group[order][1:] != group[order][:-1])]] = False
        new = later & np.append(True, ~later[:-1] | (owner[1:] != owner[:-1]))
        end = later & np.append(~later[1:] | (owner[1:] != owner[:-1]), True)
        spans: list[list[tuple[int, int]]] = [[] for _ in strings]
        for o, b, e in zip(owner[new], inside[new], inside[end]):
            spans[o].append({"begin": int(b), "end": int(e) + length})
        return rows[["key", "name", "first_doc", "first_start"]].assign(spans=spans)

    compared = different.select(
        "shard", "key", "name", F.col("first.doc_id").alias("first_doc"), F.col("first.start").alias("first_start"), "string").groupBy("shard").applyInPandas(
        compare, "key long, name long, first_doc long, first_start int, spans array<struct<begin:int,end:int>>")
    whole = F.array(F.struct(F.lit(0).alias("begin"), (F.col("count") + length - 1).alias("end")))
    is_first = (F.col("doc_id") == F.col("first_doc")) & (F.col("start") == F.col("first_start"))
    places = docs.mapInPandas(cut_places, "key long, name long, doc_id long, start int, count int")
    return places.join(compared, ["key", "name"]).select(
        "doc_id", "start", F.explode(F.when(is_first, F.col("spans")).otherwise(whole)).alias("span")).select(
        "doc_id", (F.col("start") + F.col("span.begin")).alias("begin"), (F.col("start") + F.col("span.end")).alias("end"))


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Every text without the bytes covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one. Strings are judged on the
    given texts, not on what is left of them. Columns: ``doc_id``, ``n_bytes`` (UTF-8), ``spans`` (removed
    runs, ``begin`` and ``end`` in bytes) and ``kept`` (the remaining bytes, which may cut a character).

    Null and short texts stay as they are. Ids must be whole numbers; rows without an id, and repeated
    rows of one, get the same result as each other. An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("content"))
    copies = texts.where(F.octet_length("content") >= length).select(
        "doc_id", F.unhex(F.sha2("content", 256)).alias("digest"), F.octet_length("content").alias("end"))
    firsts = copies.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    again = copies.join(firsts, "digest").where("doc_id > first").select("doc_id", F.lit(0).alias("begin"), "end")
    spans = repeated_spans(texts.where("doc_id is not null"), length).unionByName(again).groupBy("doc_id").agg(
        F.collect_set(F.struct("begin", "end")).alias("found"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            kept, merged = [], []
            for text, found in zip(rows["content"], rows["found"]):
                data, parts, runs, at = text.encode("utf-8", "surrogatepass"), [], [], 0
                for begin, end in sorted((s["begin"], s["end"]) for s in (found if found is not None else ())):
                    if runs and begin <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], end)
                    else:
                        runs.append({"begin": begin, "end": end})
                for run in runs:
                    parts.append(data[at:run["begin"]])
                    at = run["end"]
                kept.append(b"".join([*parts, data[at:]]))
                merged.append(runs)
            yield pd.DataFrame({"doc_id": rows["doc_id"], "n_bytes": rows["n_bytes"], "spans": merged, "kept": kept})

    return texts.withColumn("n_bytes", F.octet_length("content").cast("long")).join(spans, "doc_id", "left").mapInPandas(
        remove, "doc_id long, n_bytes long, spans array<struct<begin:int,end:int>>, kept binary")
