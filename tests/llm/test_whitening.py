from __future__ import annotations

import numpy as np
import pytest

from cardwatch.llm.whitening import count_above, leading_components, squared_distances, whiten, whole_numbers


@pytest.mark.parametrize("spectrum", [
    np.linspace(1, 90, 40), np.repeat([50.0, 3.0, 1e-3], 12), np.r_[np.full(20, 7.0), np.zeros(20)], np.ones(1),
    np.geomspace(1e6, 1e-2, 50),
])
def test_components_equal_a_full_decomposition(spectrum):
    size = len(spectrum)
    turn, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((size, size)))
    matrix = (turn * spectrum) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = leading_components(matrix, 32)
    wanted = np.linalg.eigvalsh(matrix)[::-1][:32]
    wanted = wanted[wanted > 1e-9 * spectrum.sum()]
    assert np.allclose(values, wanted, rtol=1e-9, atol=1e-12 * spectrum.max())
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-11 * spectrum.max()
    for bound in np.linspace(-1, spectrum.max() * 1.1, 17) + 0.0123:
        assert count_above(matrix, bound) == (np.linalg.eigvalsh(matrix) > bound).sum()


def test_no_component_is_found_without_variance():
    for matrix in (np.zeros((4, 4)), np.zeros((0, 0))):
        values, vectors = leading_components(matrix, 8)
        assert len(values) == 0 and vectors.shape == (len(matrix), 0)


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, n string")


def test_rows_are_whitened(spark):
    rng = np.random.default_rng(5)
    mixed = rng.standard_normal((400, 6)) @ rng.standard_normal((6, 6))
    odd = [None, [], [1.0, None], [float("nan")] * 6, [float("inf")] * 6, [1e30] * 6]
    found = whiten(whole_numbers(table(spark, [*mixed.tolist(), mixed[0].tolist(), *odd])), components=4).collect()
    x = np.floor(64 * np.float64(np.float32([*mixed, mixed[0], np.zeros(6)]))).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    wanted = ((x - sums / n) @ vectors / np.sqrt(values))[:, ::-1]
    assert len(found) == 4 * n and {r.n for r in found} == {n}
    for r in found:
        row = r.vec_id if r.vec_id <= 400 else n - 1
        assert r.deviation == sum(int(g) ** 2 for g in n * x[row] - sums)
        assert abs(r.whitened) == pytest.approx(abs(wanted[row, r.component - 1]), abs=1e-9)
        assert r.explained == pytest.approx(values[-r.component] / values.sum()) and r.identity_error < 1e-9


def test_equal_single_and_no_vectors_give_no_rows(spark):
    for vectors in ([[1.0, 2.0]] * 5, [[3.0]], [[]], []):
        assert whiten(whole_numbers(table(spark, vectors))).count() == 0


def test_sums_beyond_a_long_are_null():
    found = squared_distances(np.array([[3, 4], [1 << 40, 0], [2_200_000_000, 2_000_000_000]]))
    assert found[0] == 25 and found.isna().tolist() == [False, True, False]
    assert found[2] == 2_200_000_000**2 + 2_000_000_000**2
