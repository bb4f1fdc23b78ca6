"""Whitening of embeddings by their leading principal components.

The components come from Chebyshev-filtered subspace iteration. Every step multiplies the covariance with a few
trial vectors, which takes one pass over the centred rows and never forms the covariance itself. A polynomial
of such products damps the directions outside the wanted ones; orthogonalising (QR) and solving the problem within the
subspace (Rayleigh-Ritz) then gives the components, until their residuals certify them.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perpwatch.session import materialize, ship_by_value

# Functions run on executors; they travel with the task.
ship_by_value(sys.modules[__name__])

SCALE, SHIFT = 64, 1_000_000
GUARDS = 24  # trial vectors beyond the wanted ones; they take up the slow directions
DEGREE = 8
MOST_GROWTH = 18.0  # log of the filter's largest growth; beyond it rounding errors swamp the weaker directions
BLOCK_BYTES = 8 << 20
TOLERANCE = 1e-12


def leading_components(product: Callable[[np.ndarray], np.ndarray], dimensions: int, count: int, degree: int = DEGREE,
                       tolerance: float = TOLERANCE, most_rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors (columns) of a covariance.

    ``product`` multiplies it with a matrix. Certified when every residual is at most ``tolerance`` times the largest
    eigenvalue; raises ArithmeticError if that isn't reached.
    """
    width = min(dimensions, count + GUARDS)
    trial = np.linalg.qr(np.random.default_rng(0).standard_normal((dimensions, width)))[0]
    lowest = np.inf
    for _ in range(most_rounds):
        image = product(trial)
        values, turn = np.linalg.eigh((trial.T @ image + image.T @ trial) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        trial, image = trial @ turn, image @ turn
        residual = np.linalg.norm(image - trial * values, axis=0)[:count].max()
        if residual <= tolerance * max(values[0], 0) or values[0] <= 0:
            return values[:count], trial[:, :count]
        # The unwanted spectrum reaches from the lowest value met so far to the lowest in the subspace.
        lowest = max(min(lowest, values[-1]), 0.0)
        top = max(values[-1], lowest + (values[count - 1] - lowest) / 2)
        centre, half = (top + lowest) / 2, max((top - lowest) / 2, 1e-9 * values[0])
        steps = max(2, min(degree, int(MOST_GROWTH / np.arccosh((values[0] - centre) / half))))
        # Scaled by the growth at the largest value, so that high degrees don't overflow.
        sigma = first = half / (values[0] - centre)
        before, current = trial, (image - centre * trial) * (sigma / half)
        for _ in range(steps - 1):
            following = 1 / (2 / first - sigma)
            before, current = current, (product(current) - centre * current) * (2 * following / half) - sigma * following * before
            sigma = following
        trial = np.linalg.qr(current)[0]
    raise ArithmeticError(f"components not certified: residual {residual:.3g} of {values[0]:.3g}")


def as_blocks(rows: DataFrame, dimensions: int) -> DataFrame:
    """Vectors (``vec_id``, ``embedding``) as blocks: many ids with all their whole-number entries in one binary value."""
    most = max(1, BLOCK_BYTES // (8 * dimensions))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), most):
                part = batch.iloc[at:at + most]
                cells = np.floor(np.stack(part["embedding"].to_numpy()).astype(np.float64) * SCALE).astype(np.int64) + SHIFT
                yield pd.DataFrame({"ids": [part["vec_id"].tolist()], "cells": [cells.tobytes()]})

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.select("vec_id", "embedding").mapInPandas(pack, f"ids array<{kind}>, cells binary")


def summed(blocks: DataFrame, dimensions: int, compute: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all blocks of ``compute(entries)``. Each task adds up its blocks, Spark adds up the tasks."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for cells in batch["cells"]:
                part = compute(np.frombuffer(cells, np.int64).reshape(-1, dimensions))
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"cell": np.arange(len(total)), "value": total})

    parts = blocks.select("cells").mapInPandas(add, f"cell int, value {kind}")
    return parts.groupBy("cell").agg(F.sum("value").alias("value")).toPandas().sort_values("cell")["value"].to_numpy()


def usable_vectors(rows: DataFrame) -> tuple[DataFrame, int]:
    """Rows whose vector has only finite entries and the most common length, and that length (0 if there are none)."""
    finite = F.forall("embedding", lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    whole = rows.select("vec_id", "embedding").where(F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0))
    common = whole.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = common.length if common else 0
    return whole.where(F.size("embedding") == length), length


def whiten(rows: DataFrame, components: int = 32) -> DataFrame:
    """Embeddings on their leading principal components, each scaled to variance 1.

    Entries count as whole numbers: ``floor(64 * entry) + 1000000``. Rows (``vec_id``, ``embedding``) whose vector is null,
    empty, of an uncommon length or holds a null or non-finite entry are left out; repeated rows count and repeat.

    One row per vector and component: ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (vectors),
    ``deviation`` (squared distance from the mean, times n squared; null beyond a long), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (how far the covariance of ``whitened`` is from the identity at
    most). Directions without variance have no component, so equal vectors or an empty table give no rows.
    """
    spark = rows.sparkSession
    vec_id = rows.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {vec_id}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    usable, width = usable_vectors(rows)
    if not width:
        return spark.createDataFrame([], schema)
    blocks = materialize(as_blocks(usable, width), "vectors")
    totals = summed(blocks, width, lambda x: np.append(x.sum(axis=0), len(x)), "bigint").astype(np.int64)
    sums, n = totals[:-1], int(totals[-1])

    def centred(entries: np.ndarray) -> np.ndarray:
        # Whole numbers up to the division, so large means cost no digits.
        return (entries * n - sums) / n

    def product(vectors: np.ndarray) -> np.ndarray:
        def compute(entries: np.ndarray) -> np.ndarray:
            x = centred(entries)
            return (x.T @ (x @ vectors)).ravel()
        return summed(blocks, width, compute).reshape(vectors.shape) / n

    values, vectors = leading_components(product, width, min(components, width))
    held = values > 1e-10 * max(values[0], 0)
    if not held.any():
        return spark.createDataFrame([], schema)
    values, scaled = values[held], vectors[:, held] / np.sqrt(values[held])
    variance = float(summed(blocks, width, lambda entries: np.array([(centred(entries) ** 2).sum()]))[0]) / n

    def gram(entries: np.ndarray) -> np.ndarray:
        z = centred(entries) @ scaled
        return (z.T @ z).ravel()

    covariance = summed(blocks, width, gram).reshape(len(values), -1) / n
    error = float(np.abs(covariance - np.eye(len(values))).max())

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, cells in zip(batch["ids"], batch["cells"]):
                entries = np.frombuffer(cells, np.int64).reshape(-1, width)
                far = entries * n - sums
                fits = (far.astype(np.float64) ** 2).sum(axis=1) < 2.0**63
                yield pd.DataFrame({"vec_id": ids, "deviation": (far**2).sum(axis=1),
                                    "fits": fits, "whitened": list(centred(entries) @ scaled)})

    shares = F.array(*[F.lit(float(v / variance)) for v in values])
    projected = blocks.mapInPandas(project, f"vec_id {vec_id}, deviation bigint, fits boolean, whitened array<double>")
    return projected.select("vec_id", F.when(F.col("fits"), F.col("deviation")).alias("deviation"), F.posexplode("whitened").alias("i", "whitened")).select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("i")).alias("explained"), F.lit(error).alias("identity_error"))
