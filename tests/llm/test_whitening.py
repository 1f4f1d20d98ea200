"""Whitening and its eigenpairs against numpy's, on made-up vectors with odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import contour, whitening


@pytest.mark.parametrize("width", [1, 3, 17, 60])
def test_largest_eigenpairs(width):
    rng = np.random.default_rng(width)
    x = rng.standard_normal((5 * width, width)) * np.linspace(1, 4, width)
    for matrix in (x.T @ x / len(x), np.eye(width), np.ones((width, width)), np.diag(np.arange(width) // 4 * 1.0)):
        values, vectors = contour.largest_eigenpairs(matrix, 16)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:16], atol=1e-11)
        assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-10)
        assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-10)


def test_inertia_counts_eigenvalues():
    rng = np.random.default_rng(1)
    for _ in range(200):
        a = rng.integers(-2, 3, (7, 7)).astype(float)
        assert contour.values_above(a + a.T, 0.3) == (np.linalg.eigvalsh(a + a.T) > 0.3).sum()


def test_whitened_rows_match_numpy(spark):
    rng = np.random.default_rng(6)
    plain = rng.standard_normal((80, 5)) @ rng.standard_normal((5, 5))
    rows = [(i, v) for i, v in enumerate(plain.tolist())] + [(100 + i, plain[0].tolist()) for i in range(50)]
    odd = [(200, None), (201, [1.0, None, 1.0, 1.0, 1.0]), (202, [float("nan")] * 5), (203, [float("-inf")] * 5), (204, []), (205, [1.0]), (206, [1e300] * 5)]
    df = spark.createDataFrame([(i, v, "clash") for i, v in rows + odd], "vec_id long, v array<double>, x string")
    done, fit, error = whitening.whitened_vectors(df, whitening.on_grid(F.col("v"), steps=16), components=3)

    grid = {i: np.floor(16 * np.array(v)).astype(int) for i, v in rows}
    x = np.unique(np.array(list(grid.values())), axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    got = {r["row"]["vec_id"]: r for r in done.collect()}
    assert got.keys() == grid.keys() and fit.n == len(x) and error < 1e-9
    for i, v in grid.items():
        want = (v - x.mean(axis=0)) @ vectors[:, :-4:-1] / np.sqrt(values[:-4:-1])
        assert np.allclose(np.abs(got[i]["whitened"]), np.abs(want))
        assert got[i]["deviation"] == int(((len(x) * v - x.sum(axis=0)) ** 2).sum())


def test_without_vectors_or_variance(spark):
    df = spark.createDataFrame([(1, [1, 2]), (2, [1, 2]), (3, None)], "vec_id long, v array<long>")
    same, _, error = whitening.whitened_vectors(df, F.col("v"))
    assert [(r["deviation"], r["whitened"]) for r in same.collect()] == [(0, []), (0, [])] and error == 0
    assert whitening.whitened_vectors(df.where("v is null"), F.col("v"))[0].count() == 0


def test_deviation_beyond_64_bits():
    fit = whitening.Whitening(10**7, np.array([0, 0]), np.zeros(0), np.zeros((0, 2)), 0.0)
    assert fit.deviation(np.array([[300, 1], [400, 0]])) == [9 * 10**18 + 10**14, None]
