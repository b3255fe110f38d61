"""Whitening by contour integration against a full eigenvalue decomposition."""

from __future__ import annotations

import numpy as np
import pytest

from harmonia.llm import whitening

VECTORS = "vec_id long, embedding array<float>, deviation string"


def spectra():
    draw = np.random.default_rng(5)
    for rank in (1, 3, 9, 30, 40):
        factors = draw.standard_normal((40, rank)) * 10 ** draw.uniform(-2, 3, rank)
        yield factors @ factors.T
    yield np.diag(np.repeat(draw.uniform(1, 5, 5), 3))
    yield np.diag([4.0])


@pytest.mark.parametrize("v", list(spectra()))
def test_strongest_components_equal_a_full_decomposition(v):
    values = np.linalg.eigvalsh(v)[::-1]
    for bound in np.random.default_rng(1).uniform(values[-1] - 1, values[0] + 1, 20):
        assert whitening.count_above(v, bound) == (values > bound).sum()
    found, directions = whitening.strongest_components(v, 8)
    want = values[:8][values[:8] > 1e-10 * values[0]]
    np.testing.assert_allclose(found, want, rtol=1e-7)
    np.testing.assert_allclose(directions @ v, found[:, None] * directions, atol=1e-11 * values[0])
    np.testing.assert_allclose(directions @ directions.T, np.eye(len(found)), atol=1e-7)


def test_whitened_vectors(spark):
    draw = np.random.default_rng(2)
    own = (draw.standard_normal((500, 6)) * [5, 1, 2, 0.5, 3, 0.1]).astype(np.float32)
    rows = [(i, [float(c) for c in v], "x") for i, v in enumerate(own)]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0], [3e38] * 6]
    vectors = spark.createDataFrame(rows + [(1000 + i, v, "x") for i, v in enumerate(odd)], VECTORS).repartition(4)
    fit = whitening.fit_whitening(vectors, components=3)
    x = np.floor(own.astype(float) * 1024).astype(int) + 100_000
    y = x - x.mean(0)
    values, directions = np.linalg.eigh(y.T @ y / len(y))
    want = y @ directions[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    got = {r.vec_id: r for r in whitening.whiten(vectors, fit).collect()}
    assert sorted(got) == list(range(500)) and fit.n == 500
    on = np.array([got[i].whitened for i in range(500)])
    np.testing.assert_allclose(on * np.sign((on * want).sum(0)), want, atol=1e-9)
    assert [got[i].deviation for i in range(500)] == [sum(int(d) ** 2 for d in 500 * r - x.sum(0)) for r in x]
    np.testing.assert_allclose(fit.explained, values[::-1][:3] / values.sum())
    assert whitening.identity_error(vectors, fit) < 1e-9


def test_whitening_of_vectors_without_variance(spark):
    for rows in ([], [(1, None, "x")], [(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")]):
        vectors = spark.createDataFrame(rows, VECTORS)
        fit = whitening.fit_whitening(vectors)
        assert whitening.whiten(vectors, fit).count() == 0
        assert whitening.identity_error(vectors, fit) == 0


def test_deviations_beyond_64_bits_are_exact():
    x = np.array([[2**40, -5]])
    assert whitening.deviations(x, 2**30, (7, 3)).tolist() == [[2**70 - 7, -5 * 2**30 - 3]]
