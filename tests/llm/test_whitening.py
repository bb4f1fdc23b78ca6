"""Whitened embeddings against a direct eigendecomposition."""

import math
import random

import numpy as np
import pytest

from perpwatch.llm import whitening as W

SCHEMA = "vec_id long, embedding array<float>, n int, deviation string, component double"


def vectors(count, dimensions, seed=1):
    draw = np.random.default_rng(seed)
    mixed = draw.standard_normal((dimensions, dimensions)) * np.linspace(2, 0.3, dimensions)
    return (draw.standard_normal((count, dimensions)) @ mixed.T).astype(np.float32)


@pytest.mark.parametrize("dimensions", [5, 80])
def test_equals_direct_decomposition(spark, dimensions):
    cells = vectors(700, dimensions)
    cells[9] = cells[8]
    odd = [None, [], [1.0] * (dimensions - 1) + [None], [math.nan] * dimensions, [math.inf] * dimensions, [1.0] * (dimensions + 1)]
    rows = [(i, v.tolist(), 1, "x", 1.0) for i, v in enumerate(cells)] + [(900 + i, v, 1, "x", 1.0) for i, v in enumerate(odd)]
    random.Random(1).shuffle(rows)
    got = W.whiten(spark.createDataFrame(rows, SCHEMA)).toPandas()
    x = np.floor(cells.astype(np.float64) * 64).astype(np.int64) + 1_000_000
    n, centred = len(x), x - x.mean(axis=0)
    values, turn = np.linalg.eigh(centred.T @ centred / n)
    values, turn = values[::-1], turn[:, ::-1]
    count = min(32, dimensions)
    assert len(got) == n * count and set(got["n"]) == {n}
    z = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    expected = centred @ turn[:, :count] / np.sqrt(values[:count])
    assert np.abs(z * np.sign((z * expected).sum(axis=0)) - expected).max() < 1e-8
    exact = [sum(int(n * a - s) ** 2 for a, s in zip(row.tolist(), x.sum(axis=0).tolist())) for row in x[:50]]
    assert got[got["component"] == 1].sort_values("vec_id")["deviation"].tolist()[:50] == exact
    explained = got.groupby("component")["explained"].first().to_numpy()
    assert np.allclose(explained, values[:count] / values.sum(), rtol=1e-9)
    assert got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-9


def test_vectors_without_variance(spark):
    assert W.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert W.whiten(spark.createDataFrame([(1, None, 1, "", 1.0)], SCHEMA)).count() == 0
    assert W.whiten(spark.createDataFrame([(i, [0.5, 0.25], 1, "", 1.0) for i in range(9)], SCHEMA)).count() == 0
    line = W.whiten(spark.createDataFrame([(i, [i / 8, i / 4], 1, "", 1.0) for i in range(9)], SCHEMA)).toPandas()
    assert len(line) == 9 and abs(line["explained"][0] - 1) < 1e-9


@pytest.mark.parametrize("spectrum", [1 / np.arange(1, 301), np.exp(-np.arange(300) / 5), np.r_[np.full(40, 5.0), np.ones(260)]])
def test_components_of_many_dimensions(spectrum):
    basis = np.linalg.qr(np.random.default_rng(3).standard_normal((300, 300)))[0]
    covariance = (basis * spectrum) @ basis.T
    values, found = W.leading_components(lambda q: covariance @ q, 300, 32)
    assert np.allclose(values, spectrum[:32], atol=1e-11)
    assert np.abs(covariance @ found - found * values).max() < 1e-11
