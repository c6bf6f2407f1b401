"""Whitening against numpy's own eigenvectors, on made-up vectors."""

import numpy as np
import pytest

from leadroi.llm import whitening


@pytest.mark.parametrize("size", [1, 2, 3, 20, 64])
def test_components_of_matrices(size):
    random = np.random.default_rng(size)
    a = random.standard_normal((size, 3 * size))
    for matrix in (a @ a.T, np.eye(size) * 3, np.diag(np.arange(size) // 3 + 1.0), np.ones((size, size)), np.zeros((size, size))):
        values, vectors = whitening.leading_components(matrix, 16)
        expected = np.linalg.eigvalsh(matrix)[::-1][: len(values)]
        scale = max(np.abs(expected).max(initial=0), 1)
        assert len(values) == min(16, np.linalg.matrix_rank(matrix, hermitian=True))
        assert np.allclose(values, expected, rtol=0, atol=1e-13 * scale)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * scale * size)


def test_whitening_equals_a_plain_one(spark):
    random = np.random.default_rng(3)
    base = (random.standard_normal((300, 6)) * [5, 3, 2, 1, 0.5, 0.3]).astype("f4").tolist()
    rows = list(enumerate(base + [base[0]] * 200))
    odd = [(900, None), (901, [None] + base[0][1:]), (902, [float("nan")] + base[0][1:]), (903, [float("inf")] + base[0][1:]), (904, []), (905, [1.0])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<float>, x int").repartition(7)
    got = whitening.whiten(table, 4).toPandas().sort_values(["vec_id", "component"])

    x = np.floor(np.array([v for _, v in rows], dtype="f4").astype(float) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = fit - fit.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    expected = (x - fit.mean(0)) @ vectors / np.sqrt(values)
    whitened = got["whitened"].to_numpy().reshape(len(rows), 4)
    assert got["vec_id"].unique().tolist() == list(range(len(rows)))
    assert np.allclose(whitened * np.sign(whitened[0] * expected[0]), expected, atol=1e-9)
    assert got["deviation"].to_numpy()[::4].tolist() == ((n * x - sums) ** 2).sum(1).tolist()
    assert set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    assert np.allclose(got["explained"].to_numpy()[:4], values / np.trace(centred.T @ centred / n))


def test_tables_without_variance(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whiten(table).count() == 0
    assert whitening.whiten(table.limit(0)).columns == whitening.whiten(table).columns
