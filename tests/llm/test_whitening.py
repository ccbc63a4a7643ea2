"""Whitening against a dense eigendecomposition of the covariance."""

import numpy as np
import pytest

from ledgerlake.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int, whitened string"


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 1, "own") for i, v in enumerate(vectors)], SCHEMA)


def test_components_equal_a_dense_decomposition(spark):
    rng = np.random.default_rng(5)
    made = (rng.normal(size=(400, 20)) * np.linspace(5, 1, 20) + 1000).astype(np.float32)
    odd = [None, [], [None] * 20, [float("nan")] * 20, [float("inf")] * 20, [1.0, 2.0]]
    rows = table(spark, [*made.tolist(), *odd])
    model = whitening.fit_whitening(rows, n_components=5)
    values, vectors = np.linalg.eigh(np.cov(made.astype(float).T, bias=True))
    assert model.n == 400 and model.total_variance == pytest.approx(values.sum(), rel=1e-12)
    assert model.variances == pytest.approx(values[::-1][:5], rel=1e-12)
    assert np.abs(np.abs(model.components @ vectors[:, ::-1][:, :5]) - np.eye(5)).max() < 1e-10
    got = {row.vec_id: row.whitened for row in whitening.whiten(rows, model, out_col="whitened").collect()}
    white = np.array([got[i] for i in range(400)])
    assert np.abs(np.cov(white.T, bias=True) - np.eye(5)).max() < 1e-10
    assert len(got) == 406 and all(got[i] is None for i in range(400, 406))


def test_few_and_equal_vectors(spark):
    assert whitening.fit_whitening(table(spark, [])) is None
    assert len(whitening.fit_whitening(table(spark, [[1, 2, 3]] * 4)).variances) == 0
    line = whitening.fit_whitening(table(spark, [[i, 2 * i, 0] for i in range(9)]))
    assert line.variances == pytest.approx([5 * 60 / 9]) and np.abs(line.components[0]) == pytest.approx(np.array([1, 2, 0]) / 5 ** 0.5)


@pytest.mark.parametrize("matrix", [np.diag([5.0, 5, 5, 4, 3, 3, 1, 0, 0, 0]), np.diag(np.linspace(1, 2, 150)), np.zeros((9, 9)), np.eye(1)])
def test_repeated_close_and_missing_eigenvalues(matrix):
    wanted = min(6, len(matrix))
    values, vectors = whitening.leading_eigenpairs(lambda block: matrix @ block, len(matrix), wanted)
    assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:wanted], abs=1e-12)
    assert np.abs(matrix @ vectors.T - vectors.T * values).max() < 1e-12 and np.abs(vectors @ vectors.T - np.eye(wanted)).max() < 1e-12
