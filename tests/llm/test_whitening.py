"""Whitened vectors against plain linear algebra and whole-number arithmetic."""

from __future__ import annotations

import numpy as np
import pytest

from citygraph.llm import whitening


def made_up_matrix(values: list[float], seed: int) -> np.ndarray:
    turned, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))
    return turned @ np.diag(values) @ turned.T


@pytest.mark.parametrize("values", [[9, 5, 4, 1, 0.5, 0.1], [3, 3, 3, 2, 1], [1e12, 1, 1 - 1e-9, 1e-6, 0], [0, 0, 0], [2, 2], [7],
                                    [1e-9, 5e-10, 1e-10, 0, 0, 0], list(np.linspace(1, 2, 80))])
def test_leading_eigenpairs_equal_a_full_solver(values):
    for seed in range(5):
        matrix = made_up_matrix(values, seed)
        matrix = (matrix + matrix.T) / 2
        got, vectors = whitening.leading_eigenpairs(matrix, 4)
        want, scale = np.linalg.eigvalsh(matrix)[::-1][:4], max(values) or 1
        assert np.abs(got - want).max() <= 1e-12 * scale
        assert np.abs(vectors @ vectors.T - np.eye(len(vectors))).max() < 1e-12
        assert np.abs(matrix @ vectors.T - vectors.T * got).max() <= 1e-11 * scale


def test_counts_above_a_shift_equal_the_eigenvalues():
    matrix = made_up_matrix([5, 4, 3, 3, 1, 0, -2], 3)
    assert [whitening.eigenvalues_above(matrix, s) for s in (-3, -1, 0.5, 2, 3.5, 4.5, 6)] == [7, 6, 5, 4, 2, 1, 0]


def expected(rows: list[tuple[int, np.ndarray]], components: int):
    """Rows by whole-number sums and a full eigenvalue solver."""
    fit = np.array(sorted({tuple(v) for _, v in rows}), np.int64)
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    covariance = centred.T @ centred / n
    values, axes = np.linalg.eigh(covariance)
    for i, v in rows:
        for c in range(min(components, len(v))):
            place = (v - sums / n) @ axes[:, -1 - c] / np.sqrt(values[-1 - c])
            yield i, c + 1, n, sum((n * int(x) - int(s)) ** 2 for x, s in zip(v, sums)), abs(place), values[-1 - c] / np.trace(covariance)


def test_whitened_vectors_equal_plain_algebra(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(400, 7)) * [3, 2, 1.5, 1, .5, .2, .1] + rng.normal(size=7) * 50
    # Made-up odd rows: copies, a repeated id, and vectors that take no part.
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5, vectors[5].tolist())] * 2 + [(9000 + i, vectors[7].tolist()) for i in range(150)]
    odd = [(1, None), (2, [1.0] * 6 + [None]), (3, [float("nan")] * 7), (4, [float("inf")] * 7), (5, [1.0, 2.0]), (6, [])]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>").selectExpr("*", "'x' AS vector", "1 AS n").repartition(5)
    got = sorted((tuple(r) for r in whitening.whitened(frame).collect()), key=lambda r: r[:2])
    want = sorted(expected([(i, np.floor(256 * np.array(v)).astype(np.int64)) for i, v in rows], 4), key=lambda r: r[:2])
    assert [r[:4] for r in got] == [r[:4] for r in want]
    assert np.allclose([abs(r[4]) for r in got], [r[4] for r in want], rtol=1e-9, atol=1e-9)
    assert np.allclose([r[5] for r in got], [r[5] for r in want], rtol=1e-9)
    assert {r[6] for r in got} == {got[0][6]} and got[0][6] < 1e-9


def test_large_entries_are_summed_exactly():
    vectors = np.array([[2 ** 40, -3], [5, 2 ** 33]])
    want = [sum((1000 * int(x) - s) ** 2 for x, s in zip(v, (7, -9))) for v in vectors]
    assert whitening.deviations(vectors, 1000, [7, -9]) == [w if w < 2 ** 63 else None for w in want]
    assert whitening.deviations(np.array([[2 ** 20, 5]]), 3, [1, 1]) == [(3 * 2 ** 20 - 1) ** 2 + 14 ** 2]


@pytest.mark.parametrize("rows,known", [([], []), ([(1, [0.5, 2.0, 1.0])], [None] * 3), ([(1, [0.0, 1.0]), (2, [2.0, 1.0])], [1.0, None, 1.0, None])])
def test_axes_without_variance_have_no_places(spark, rows, known):
    got = whitening.whitened(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).orderBy("vec_id", "component").collect()
    assert [r["whitened"] and abs(r["whitened"]) for r in got] == known
