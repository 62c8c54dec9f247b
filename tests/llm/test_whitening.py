"""Bidiagonalisation against the eigenvectors of the plain covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest

from epiframe.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


def test_components_equal_those_of_the_covariance_matrix(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.standard_normal((400, 12)) * np.arange(1, 13)).tolist()
    vectors[3] = vectors[4]
    odd = [None, [], [1.0] * 11, [None] * 12, [float("nan")] * 12, [float("inf")] * 12]
    rows = [(i, vector, "own") for i, vector in enumerate(vectors + odd)]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA), components=5).toPandas()
    x = np.floor(64 * np.array(vectors, "f4").astype(float)).astype(int) + whitening.OFFSET
    centred = x - x.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ axes[:, ::-1][:, :5] / np.sqrt(variances[::-1][:5])
    found = got.sort_values(["vec_id", "component"]).whitened.to_numpy().reshape(len(x), 5)
    assert found * np.sign((found * want).sum(axis=0)) == pytest.approx(want, abs=1e-9)
    assert got.identity_error.max() < 1e-9 and set(got.n) == {len(x)}
    assert got[got.vec_id == 7].explained.to_numpy() == pytest.approx(
        variances[::-1][:5] / variances.sum())
    assert got[got.vec_id == 7].deviation.iloc[0] == ((len(x) * x[7] - x.sum(axis=0)) ** 2).sum()


def test_equal_variances_and_flat_directions(spark):
    corners = [[a, b, c, 1.0] for a in (0.0, 1.0) for b in (0.0, 1.0) for c in (0.0, 1.0)]
    rows = [(i, vector, None) for i, vector in enumerate(corners)]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert sorted(set(got.component)) == [1, 2, 3] and got.identity_error.max() < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, [1.0, 2.0], None)] * 3])
def test_nothing_to_whiten(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
