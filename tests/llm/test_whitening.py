"""Whitened embeddings against a plain numpy version. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from courtlog.llm.polar_split import eigen_by_polar
from courtlog.llm.whitening import fixed_point, whiten

SCHEMA = "vec_id long, embedding array<float>, component string, n string"


def whitened(spark, rows, scale=64, offset=1_000_000, **options):
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    return whiten(table.withColumn("vector", fixed_point(table.embedding, scale, offset)), **options).collect()


@pytest.mark.parametrize("matrix", [
    np.zeros((3, 3)), np.eye(4), np.diag([1.0, 2, 3]), np.diag([1.0, 1, 1, 2, 2, 0]), np.ones((5, 5)),
    np.cov(np.random.default_rng(0).standard_normal((40, 90))),
])
def test_polar_split_finds_eigenvectors(matrix):
    values, vectors = eigen_by_polar(matrix)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(len(matrix)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13)


def test_equals_a_direct_computation(spark):
    random = np.random.default_rng(5)
    vectors = (random.standard_normal((300, 6)) @ random.standard_normal((6, 6))).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, vectors[7].tolist()), (None, vectors[0].tolist())]
    odd = [(900, None), (901, []), (902, [1.0] * 5 + [None]), (903, [1.0] * 5 + [float("nan")]),
           (904, [float("inf")] * 6), (905, [1.0, 2.0]), (906, [1e30] * 6)]
    found = whitened(spark, rows + odd, components=4)

    x = np.floor(np.array([v for _, v in rows], float) * 64).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    centred = (n * x - total) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = centred @ vectors / np.sqrt(values)
    assert len(found) == 4 * n and {r.n for r in found} == {n}
    for c in range(4):
        mine = {r.vec_id: r for r in found if r.component == c + 1}
        sign = np.sign(mine[0].whitened * expected[0, c])
        for i, (key, _) in enumerate(rows):
            assert mine[key].whitened == pytest.approx(sign * expected[i, c], abs=1e-9)
            assert mine[key].deviation == sum(int(v) ** 2 for v in n * x[i] - total)
        assert mine[0].explained == pytest.approx(values[c] / values.sum(), rel=1e-9)
        assert mine[0].identity_error < 1e-9


def test_large_numbers_stay_exact(spark):
    rows = [(0, [2.0**40, 0.0]), (1, [-(2.0**40), 1.0]), (2, [0.0, 5.0])]
    found = {(r.vec_id, r.component): r for r in whitened(spark, rows, scale=1, offset=0)}
    assert found[0, 1].deviation == (3 * 2**40) ** 2 + 6**2
    assert found[0, 1].whitened == pytest.approx(-found[1, 1].whitened)


def test_without_variance_there_are_no_components(spark):
    assert whitened(spark, []) == []
    assert whitened(spark, [(1, None)]) == []
    assert whitened(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]) == []
    assert {r.component for r in whitened(spark, [(1, [1.0, 2.0]), (2, [3.0, 4.0])])} == {1}
