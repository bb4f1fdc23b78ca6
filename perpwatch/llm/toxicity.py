"""Toxic texts, by a support vector machine with a subsequence string kernel on words.

Two words are alike as far as they share subsequences of four characters in close order; letters
put between them cost little. A sentence is as toxic as its worst word, a text as its worst
sentence. Landmark words span the space in which the machine is trained (Nystrom); afterwards
the decision is a sum of weights over subsequences, so scoring a word takes one pass over it.
"""

from __future__ import annotations

import itertools
import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perpwatch.llm.calibration import isotonic_fit
from perpwatch.llm.text import whole_text
from perpwatch.session import materialize

REACH = 7  # four characters may spread over this many
DECAY = 0.6  # for each character in between
SLOTS = 1 << 20
OFFSETS = [(0, *rest) for rest in itertools.combinations(range(1, REACH), 3)]
SPELLED = re.compile(r"(?<!\S)(?:\S[ \t]){3,}\S(?!\S)")
ENDS = string.punctuation
SIGNS = re.compile(r"[\W_]+")
MOST_KEPT = 1_000_000
CURVATURE_WORDS = 10_000


def words_of(text: str) -> set[str]:
    """Distinct words in lower case, without punctuation at their ends.

    A word with signs between its letters also counts without them, and so do letters spelled out
    with spaces between them.
    """
    text = text.lower()
    words = {word.strip(ENDS) for word in set(text.split())}
    words.update([SIGNS.sub("", word) for word in words if not word.isalnum()])
    words.update(re.sub(r"\s", "", spelled) for spelled in SPELLED.findall(text))
    return words


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All subsequences of four characters in close order, word ends included.

    Returns word number, slot and weight of each: its decay over the root of the word's length.
    """
    lengths = np.array([len(w) + 2 for w in words])
    codes = np.frombuffer("".join(f"^{w}$" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), lengths)
    found = []
    for offsets in OFFSETS:
        n = len(codes) - offsets[-1]
        if n <= 0:
            continue
        inside = np.flatnonzero(word[:n] == word[offsets[-1]:])
        key = np.zeros(len(inside), np.uint64)
        for offset in offsets:
            key = (key ^ codes[inside + offset]) * np.uint64(0x9E3779B97F4A7C15)
        weight = DECAY ** (offsets[-1] - 3) / np.sqrt(lengths[word[inside]])
        found.append((word[inside], (key >> np.uint64(44)).astype(np.int64), weight))
    if not found:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    return tuple(map(np.concatenate, zip(*found)))


def decide_from(word: np.ndarray, slot: np.ndarray, weight: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(word, weights[slot] * weight, minlength=n)


def decide(words: list[str], weights: np.ndarray) -> np.ndarray:
    """The decision for each word: its subsequences' weights, summed."""
    return decide_from(*subsequences(words), weights, len(words))


def spread_out(words: list[str], most: int) -> list[str]:
    """At most ``most`` of the words, each the one least explained by those before it (pivoted Cholesky)."""
    word, slot, weight = subsequences(words)
    pairs, at = np.unique(word * SLOTS + slot, return_inverse=True)
    rest = np.bincount(pairs // SLOTS, np.bincount(at, weight) ** 2, minlength=len(words))
    least, chosen, columns = 1e-4 * rest.max(), [], np.zeros((len(words), min(most, len(words))))
    for i in range(columns.shape[1]):
        pivot = int(rest.argmax())
        if rest[pivot] <= least:
            break
        own = word == pivot
        alike = decide_from(word, slot, weight, np.bincount(slot[own], weight[own], SLOTS), len(words))
        columns[:, i] = (alike - columns[:, :i] @ columns[pivot, :i]) / np.sqrt(rest[pivot])
        rest -= columns[:, i] ** 2
        chosen.append(words[pivot])
    return chosen


class Landmarks:
    """Words to Nystrom coordinates: kernel values with the landmarks, made orthogonal."""

    def __init__(self, words: list[str]):
        word, slot, weight = subsequences(words)
        self.slots, at = np.unique(slot, return_inverse=True)
        features = np.zeros((len(words), len(self.slots)), np.float32)
        np.add.at(features, (word, at), weight)
        values, vectors = np.linalg.eigh((features @ features.T).astype(float))
        keep = values > 1e-4 * values.max()
        self.table = (features.T @ (vectors[:, keep] / np.sqrt(values[keep]))).astype(np.float32)

    def __call__(self, words: list[str]) -> np.ndarray:
        parts = []
        for begin in range(0, len(words), 500):
            part = words[begin:begin + 500]
            word, slot, weight = subsequences(part)
            at = np.minimum(np.searchsorted(self.slots, slot), len(self.slots) - 1)
            known = self.slots[at] == slot
            dense = np.bincount(word[known] * len(self.slots) + at[known], weight[known], len(part) * len(self.slots))
            parts.append(dense.reshape(len(part), -1).astype(np.float32) @ self.table)
        return np.concatenate(parts)

    def weights(self, direction: np.ndarray) -> np.ndarray:
        """A direction in these coordinates as weights of subsequences."""
        table = np.zeros(SLOTS)
        table[self.slots] = self.table @ direction
        return table


def train(words: DataFrame, marks: Landmarks, penalty: float = 1e-5) -> np.ndarray:
    """Direction and offset of the machine with squared hinge loss over all ``words``.

    Each has a ``side`` (1 toxic, -1 clean) and a ``cost`` of mistakes. Loss and gradient are summed over all
    words in their splits. Some words suffice for the curvature, which only sets the length of the steps.
    """
    some = words.where("side < 0").orderBy(F.xxhash64("word"), "word").limit(CURVATURE_WORDS).unionByName(
        words.where("side > 0").orderBy(F.xxhash64("word"), "word").limit(CURVATURE_WORDS)).toPandas()
    x = np.column_stack([marks(some["word"].tolist()), np.ones(len(some))])
    y, cost = some["side"].to_numpy(), (some["cost"] / some.groupby("side")["cost"].transform("sum")).to_numpy()
    ridge = penalty * np.array([*np.ones(x.shape[1] - 1), 1e-3])

    def sums_at(direction: np.ndarray) -> tuple[float, np.ndarray]:
        at_known = marks.table @ direction[:-1]

        def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            weights, slots, offset, loss = np.zeros(SLOTS), np.zeros(SLOTS), 0.0, 0.0
            weights[known] = at_known
            for rows in batches:
                word, slot, weight = subsequences(rows["word"].tolist())
                side, cost = rows["side"].to_numpy(), rows["cost"].to_numpy()
                short = np.maximum(0, 1 - side * (decide_from(word, slot, weight, weights, len(rows)) + direction[-1]))
                push = cost * side * short
                slots += np.bincount(slot, weight * push[word], SLOTS)
                offset, loss = offset + float(push.sum()), loss + float(cost @ short ** 2)
            yield pd.DataFrame({"slots": [slots[known].astype(np.float32).tobytes()], "offset": [offset], "loss": [loss]})

        loss, pull = float(ridge @ direction ** 2), -ridge * direction
        for row in words.mapInPandas(add_up, "slots binary, offset double, loss double").collect():
            loss += row.loss
            pull += np.append(np.frombuffer(row.slots, np.float32) @ marks.table, row.offset)
        return loss, pull

    known = marks.slots
    direction = np.zeros(x.shape[1])
    loss, pull = sums_at(direction)
    for _ in range(30):
        near = y * (x @ direction) < 1
        step, length = np.linalg.solve((x[near] * cost[near, None]).T @ x[near] + np.diag(ridge), pull), 1.0
        new, turned = sums_at(direction + step)
        while new > loss and length > 1e-2:
            length /= 2
            new, turned = sums_at(direction + length * step)
        if new > loss:
            break
        direction, gain, loss, pull = direction + length * step, loss - new, new, turned
        if gain < 0.01 * loss:
            break
    return direction


def count_words(docs: DataFrame) -> DataFrame:
    """For each ``word``, the numbers of toxic and clean texts (``label`` 1 or 0) that contain it."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found: dict[str, list[int]] = {}
            for text, label in zip(rows["content"], rows["label"]):
                for word in words_of(text):
                    found.setdefault(word, [0, 0])[label] += 1
            yield pd.DataFrame({"word": list(found), "clean": [c for c, _ in found.values()],
                                "toxic": [t for _, t in found.values()]})

    return docs.mapInPandas(count, "word string, clean long, toxic long").groupBy("word").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def surroundings(text: str, wanted: set[str]) -> dict[str, str]:
    """The wanted words of a text, each with the words beside its first use."""
    text = text.lower()
    tokens, found = text.split(), {}
    for before, token, after in zip(["", *tokens], tokens, [*tokens[1:], ""]):
        for word in {token.strip(ENDS), SIGNS.sub("", token)} & wanted:
            found.setdefault(word, f"{before} {after}")
    for spelled in SPELLED.finditer(text):
        word = re.sub(r"\s", "", spelled[0])
        if word in wanted:
            found.setdefault(word, text[max(0, spelled.start() - 10):spelled.start()] + text[spelled.end():spelled.end() + 10])
    return found


def count_surroundings(docs: DataFrame, words: list[str]) -> DataFrame:
    """Like ``count_words`` for some words, but uses between the same two words count once, as copied passages have them."""
    wanted = docs.sparkSession.sparkContext.broadcast(set(words))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame([(word, beside, label) for text, label in zip(rows["content"], rows["label"])
                                for word, beside in surroundings(text, wanted.value).items()], columns=["word", "beside", "label"])

    return docs.mapInPandas(find, "word string, beside string, label int").distinct().groupBy("word").agg(
        F.sum(1 - F.col("label")).alias("clean"), F.sum("label").alias("toxic"))


def learn_words(docs: DataFrame, landmarks: int) -> tuple[np.ndarray, float] | None:
    """Trains on labelled texts (``content``, ``label``); None if no word marks the toxic ones.

    Which word makes a text toxic is unknown, so all those are taken that occur in toxic texts far more
    often than chance among all words explains, also when a passage that several texts share counts
    once. All other words of clean texts are clean. Mistakes on frequent words cost more.
    """
    totals = docs.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    if not totals[0] or not totals[1]:
        return None
    counts = materialize(count_words(docs), "word-labels")
    share = totals[0] / (totals[0] + totals[1])
    seen = F.col("toxic") + F.col("clean")
    surprise = F.col("toxic") * F.log(F.col("toxic") / seen / share) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / seen / (1 - share))).otherwise(0.0)
    repeated = counts.where(seen > 1).count()
    marked = (F.col("toxic") / seen > share) & (surprise > float(np.log(repeated + 1)) + 1)
    suspects = [r.word for r in counts.where(marked).select("word").collect()]
    toxic = sorted(r.word for r in count_surroundings(docs, suspects).where(marked).select("word").collect())
    if not toxic:
        return None
    names = docs.sparkSession.createDataFrame([(w,) for w in toxic], "word string")
    harmless = counts.where((F.col("clean") > 0) & ~marked)
    sides = harmless.select("word", F.lit(-1.0).alias("side"), F.sqrt("clean").alias("cost")).unionByName(
        counts.join(F.broadcast(names), "word").select("word", F.lit(1.0).alias("side"), F.sqrt("toxic").alias("cost")))
    sums = {r.side: r.cost for r in sides.groupBy("side").agg(F.sum("cost").alias("cost")).collect()}
    rows = materialize(sides.withColumn("cost", F.col("cost") / F.when(F.col("side") > 0, sums[1.0]).otherwise(
        sums.get(-1.0, 1.0))).repartition(counts.count() // 20_000 + 1), "word-sides")
    frequent = [r.word for r in harmless.orderBy(F.desc("clean"), "word").limit(landmarks // 2).collect()]
    marks = Landmarks([*spread_out(toxic, landmarks // 2), *frequent])
    direction = train(rows, marks)
    return marks.weights(direction[:-1]), float(direction[-1])


def score_toxicity(docs: DataFrame, labels: DataFrame, label: str, learn_from: Column, sample: int = 30_000,
                   landmarks: int = 400) -> DataFrame:
    """``doc_id`` and ``score``, the calibrated probability that ``label`` is 1, for every document.

    ``labels`` has ``doc_id`` and the label (0 or 1; null: unlabelled); only rows for which ``learn_from``
    holds are learned from. The machine is trained on all words of at most ``sample`` labelled texts, picked by
    a hash of their ids; all labels calibrate it. Null and empty texts get
    the lowest score. Repeated rows repeat. Without toxic or clean examples all scores are the share
    of toxic labels, 0.5 without any. An empty table gives no rows.
    """
    known = labels.where(learn_from & F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", whole_text().alias("content")).join(F.broadcast(chosen), "doc_id").select("content", "label")
    learned = learn_words(texts, landmarks)
    weights, offset = learned or (np.zeros(SLOTS), 0.0)
    table = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decisions: dict[str, float] = {}
        for rows in batches:
            raw = []
            for begin in range(0, len(rows), 500):
                texts = [words_of(t) for t in rows["content"][begin:begin + 500]]
                if len(decisions) > MOST_KEPT:
                    decisions.clear()
                new = list(set().union(*texts).difference(decisions))
                decisions.update(zip(new, decide(new, table.value).tolist()))
                raw += [max(map(decisions.__getitem__, words), default=-offset - 2.0) + offset for words in texts]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "raw": np.clip(raw, -2.0, 3.0)})

    raw = materialize(docs.select("doc_id", whole_text().alias("content")).mapInPandas(
        score, docs.select("doc_id").schema.add("raw", "double")), "toxicity")
    at, chance = isotonic_fit(raw.join(known, "doc_id"), "raw", "label")

    def calibrate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"doc_id": rows["doc_id"], "score": np.interp(rows["raw"], at, chance)})

    return raw.mapInPandas(calibrate, docs.select("doc_id").schema.add("score", "double"))
