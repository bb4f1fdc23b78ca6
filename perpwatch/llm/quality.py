"""Text quality from document statistics.

Random Fourier features of the statistics stand in for a Gaussian kernel. The normal equations
of a ridge regression are sums over documents, so every input split adds up its own part and
only small matrices travel. They are summed per fold, which also gives the scores of models that
have not seen a document, and these calibrate the final score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from perpwatch.llm.calibration import isotonic_fit
from perpwatch.llm.text import whole_text
from perpwatch.session import materialize

CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789",
    "space": b" \t", "line": b"\n\r", "stop": b".,;:?'\"-", "mark": b"!", "bar": b"|", "sign": b"#$%&*+/<=>@^_~\\(){}[]`",
}
FOLDS = 4


def statistics(text: str) -> list[float]:
    """Shares of character classes, word and line lengths, and repetition in the whole text."""
    data = text.encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines = data.split(), data.split(b"\n")
    size, n = max(len(data), 1), max(len(words), 1)
    again = sum(map(bytes.__eq__, words[1:], words))
    return [*(counts[list(c)].sum() / size for c in CLASSES.values()), np.log1p(len(words)), np.log1p(len(data) / n),
            np.log1p(n / len(lines)), again / n, len(set(words)) / n, len(set(lines)) / len(lines), len(set(words)) / n ** 0.8]


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats`` of every text; a null text counts as empty."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"doc_id": rows["doc_id"], "stats": [statistics(t) for t in rows["content"]]})

    return docs.select("doc_id", whole_text().alias("content")).mapInPandas(
        compute, docs.select("doc_id").schema.add("stats", ArrayType(DoubleType())))


class FourierFeatures:
    """cos(x w + b) with random w and b: inner products approximate a Gaussian kernel of width ``width``."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, size: int, width: float, seed: int):
        random = np.random.default_rng(seed)
        self.mean, self.spread = mean, np.where(spread > 1e-9, spread, 1.0)
        self.weights = random.normal(0, 1 / width, (len(mean), size))
        self.phases = random.uniform(0, 2 * np.pi, size)

    def __call__(self, stats: pd.Series) -> np.ndarray:
        x = np.clip((np.stack(stats.to_numpy()) - self.mean) / self.spread, -8, 8)
        waves = np.cos(x @ self.weights + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, np.ones(len(x))])


def normal_equations(rows: DataFrame, features: FourierFeatures) -> dict[int, np.ndarray]:
    """For each fold, the sums of z z' and z y over its rows (``stats``, ``label``, ``fold``), side by side."""
    size = len(features.phases) + 1

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((FOLDS, size, size + 1))
        for batch in batches:
            z = features(batch["stats"]) if len(batch) else np.zeros((0, size))
            for fold in range(FOLDS):
                of = (batch["fold"] == fold).to_numpy()
                sums[fold] += z[of].T @ np.column_stack([z[of], batch["label"].to_numpy(float)[of]])
        yield pd.DataFrame({"fold": np.repeat(range(FOLDS), size), "line": list(range(size)) * FOLDS,
                            "sums": list(sums.reshape(-1, size + 1))})

    def add(part: pd.DataFrame) -> pd.DataFrame:
        return part.head(1).assign(sums=[np.sum(np.stack(part["sums"].to_numpy()), axis=0)])

    schema = "fold int, line int, sums array<double>"
    totals = rows.mapInPandas(partial, schema).groupBy("fold", "line").applyInPandas(add, schema).toPandas()
    found = {f: np.zeros((size, size + 1)) for f in range(FOLDS)}
    for fold, line, sums in totals.itertuples(index=False):
        found[fold][line] = sums
    return found


def score_quality(docs: DataFrame, labels: DataFrame, label: str, learn_from: Column, features: int = 192,
                  width: float = 3.0, penalty: float = 1e-3) -> DataFrame:
    """``doc_id`` and ``score``, the calibrated probability that ``label`` is 1, for every document.

    ``labels`` has ``doc_id`` and the label (0 or 1; null: unlabelled). Only rows for which ``learn_from``
    holds are learned from. Scores use nothing but the text: null and empty ones get the score of
    an empty text. Repeated rows repeat and repeated labels count again; without labels all scores are
    0.5. An empty table gives no rows.
    """
    stats = materialize(document_statistics(docs), "statistics")
    known = labels.where(learn_from & F.col(label).isNotNull()).select("doc_id", F.col(label).cast("double").alias("label"))
    rows = materialize(stats.join(known, "doc_id").withColumn(
        "fold", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int")), "labelled")
    columns = [F.get("stats", F.lit(i)) for i in range(len(statistics("")))]
    row = rows.agg(F.array(*map(F.avg, columns)), F.array(*map(F.stddev_pop, columns))).first()
    mean, spread = (np.array([v or 0.0 for v in values]) for values in row)
    fourier = FourierFeatures(mean, spread, features, width, seed=0)
    by_fold = normal_equations(rows, fourier)
    total = sum(by_fold.values())

    def solve(sums: np.ndarray) -> np.ndarray:
        ridge = penalty * max(sums[-1, -2], 1.0) / features
        return np.linalg.solve(sums[:, :-1] + ridge * np.eye(features + 1), sums[:, -1])

    unseen = np.stack([solve(total - by_fold[f]) for f in range(FOLDS)])
    final = solve(total)

    def held_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                raw = np.einsum("ij,ij->i", fourier(batch["stats"]), unseen[batch["fold"].to_numpy()])
                yield pd.DataFrame({"raw": raw, "label": batch["label"]})

    at, chance = isotonic_fit(rows.mapInPandas(held_out, "raw double, label double"), "raw", "label")

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"doc_id": batch["doc_id"], "score": np.interp(fourier(batch["stats"]) @ final, at, chance)})

    return stats.mapInPandas(score, docs.select("doc_id").schema.add("score", "double"))
