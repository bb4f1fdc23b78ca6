"""Isotonic calibration: raw scores to probabilities that rise with them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 500  # raw scores are counted in steps of 1/STEPS


def isotonic_fit(scored: DataFrame, score: str, label: str) -> tuple[np.ndarray, np.ndarray]:
    """Points of the rising curve that best fits the labels (0 or 1); between its level parts it is linear.

    Only counts per step of the score reach this process. Without any labels the curve is 0.5.
    """
    counts = (scored.where(F.col(label).isNotNull()).groupBy(F.round(F.col(score) * STEPS).alias("step"))
              .agg(F.count("*").alias("rows"), F.sum(label).alias("ones")).orderBy("step").toPandas())
    blocks: list[list[float]] = []  # first step, last step, ones, rows
    for step, rows, ones in counts.itertuples(index=False):
        blocks.append([float(step), float(step), float(ones), float(rows)])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][3] >= blocks[-1][2] * blocks[-2][3]:
            _, last, ones, rows = blocks.pop()
            blocks[-1] = [blocks[-1][0], last, blocks[-1][2] + ones, blocks[-1][3] + rows]
    if not blocks:
        return np.array([0.0]), np.array([0.5])
    points = np.array(blocks)
    return points[:, :2].ravel() / STEPS, np.repeat((points[:, 2] + 0.5) / (points[:, 3] + 1.0), 2)
