"""Whitened vectors against a dense eigendecomposition, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from marquee.llm.stored import stored
from marquee.llm.whitening import OFFSET, STEPS, bidiagonal_form, principal_directions, squared_singular_values, whiten

SCHEMA = "vec_id long, embedding array<float>, size string, whitened string"


def spread(*sizes: float) -> np.ndarray:
    """Rows whose covariance has these variances, up to a common factor, in random directions."""
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(sizes), len(sizes))))[0]
    return np.diag(np.sqrt(sizes)) @ turn


@pytest.mark.parametrize(
    "matrix",
    [
        np.random.default_rng(2).normal(size=(30, 30)),
        spread(*(10.0 ** -np.arange(12))),
        spread(5, 5, 5, 2, 2, 1, 1, 1, 1, 1, 1),
        spread(*(1 + 1e-9 * np.arange(12))),
        np.eye(9),
        np.diag(np.abs(np.arange(21) - 10.0)) + np.eye(21, k=1) + np.eye(21, k=-1),
        np.ones((6, 6)),
        np.zeros((4, 4)),
        np.array([[3.0]]),
    ],
)
def test_directions_solve_the_eigenproblem(matrix):
    values, found = principal_directions(matrix)
    square = matrix.T @ matrix
    largest = max(np.abs(square).max(), 1e-300)
    assert np.allclose(values / largest, np.linalg.eigvalsh(square)[::-1] / largest, atol=1e-12)
    assert np.allclose(found.T @ found, np.eye(found.shape[1]), atol=1e-12)
    assert np.allclose(square @ found / largest, found * values[: found.shape[1]] / largest, atol=1e-12)
    assert found.shape[1] == min(8, np.linalg.matrix_rank(matrix))


def test_small_singular_values_keep_their_digits():
    diagonal, beside = 10.0 ** -np.arange(10), 10.0 ** -np.arange(10)[1:]
    exact = np.linalg.svd(np.diag(diagonal) + np.diag(beside, 1), compute_uv=False)
    assert np.allclose(np.sqrt(squared_singular_values(diagonal, beside))[:6], exact[:6], rtol=1e-10)
    determinant = np.prod(np.sqrt(squared_singular_values(diagonal, beside)))
    assert np.isclose(determinant, np.prod(diagonal), rtol=1e-12)


def test_bidiagonal_form_is_a_turn_of_the_matrix():
    matrix = np.random.default_rng(3).normal(size=(7, 7))
    diagonal, beside, right = bidiagonal_form(matrix)
    form = np.diag(diagonal) + np.diag(beside, 1)
    assert np.allclose(right @ form.T @ form @ right.T, matrix.T @ matrix)


def test_whitened_vectors_have_unit_variance_and_exact_deviations(spark):
    rng = np.random.default_rng(4)
    rows = (rng.normal(size=(300, 12)) * np.arange(1, 13)).astype("float32").tolist()
    rows += [rows[0]] * 150  # a third are copies
    odd = [None, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [], [1.0, 2.0], [3.0, 5.0], [4.0, 4.0], [7.0]]
    table = stored(spark.createDataFrame([(k - 9, v, "x", None) for k, v in enumerate(rows + odd)], SCHEMA).repartition(40), "test")
    found = {r["vec_id"]: r for r in whiten(table).collect()}
    assert sorted(found) == [k - 9 for k in [*range(450), 455, 456, 457, 458]]

    x = np.floor(STEPS * np.array(rows, float)).astype(int) + OFFSET
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums) / n
    variance, directions = np.linalg.eigh(centred.T @ centred / n)
    variance, directions = variance[::-1], directions[:, ::-1][:, :8]
    got = np.array([found[k - 9]["whitened"] for k in range(n)])
    want = centred @ directions / np.sqrt(variance[:8])
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    assert [found[k - 9]["deviation"] for k in range(n)] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose(found[-9]["explained"], variance[:8] / variance.sum(), rtol=1e-9)
    assert found[-9]["n"] == n and found[-9]["identity_error"] < 1e-9
    # The short vectors are a group of their own, and the single one has no component.
    assert found[446]["n"] == 3 and len(found[446]["whitened"]) == 2 and found[449]["whitened"] == []


def test_no_vectors(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    assert whiten(spark.createDataFrame([(1, None, "x", None)], SCHEMA)).collect() == []
