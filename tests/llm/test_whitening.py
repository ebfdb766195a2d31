"""Whitening against the eigenvectors of the full covariance, on small vectors made up for these tests."""

import numpy as np
import pytest

from stayline.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


def whitened(spark, vectors, **options):
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    return whitening.whiten(spark.createDataFrame(rows, SCHEMA), **options)


@pytest.mark.parametrize("d, n", [(3, 40), (24, 300)])
def test_coordinates_equal_a_full_decomposition(spark, d, n):
    random = np.random.default_rng(d)
    vectors = (random.normal(size=(n, d)) * np.linspace(3, 1, d)).astype(np.float32).tolist()
    vectors += vectors[:5] * 4  # copies don't change the components
    odd = [None, [], [None] + vectors[0][1:], [float("nan")] + vectors[0][1:], [float("inf")] + vectors[0][1:], [1.0]]
    got = whitened(spark, vectors + odd).collect()

    x = np.floor(256 * np.array(vectors, np.float64)).astype(np.int64)
    fit = np.unique(x, axis=0)
    sums, count = fit.sum(axis=0), len(fit)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    k = min(4, d)
    values, axes = values[::-1], axes[:, ::-1][:, :k]
    expected = (x - sums / count) @ axes / np.sqrt(values[:k])
    assert len(got) == len(vectors) * k and {r.n for r in got} == {count}
    for r in got:
        assert abs(abs(r.whitened) - abs(expected[r.vec_id, r.component - 1])) < 1e-9
        assert r.deviation == int(((count * x[r.vec_id] - sums) ** 2).sum())
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-12 and r.identity_error < 1e-9


def test_close_variances_are_resolved():
    random = np.random.default_rng(1)
    q, _ = np.linalg.qr(random.normal(size=(80, 80)))
    values = np.concatenate([[10, 9.999, 9.99, 9.98], np.linspace(9.9, 1, 76)])
    matrix, passes = (q * values) @ q.T, []
    found = whitening.leading_components(lambda v: passes.append(1) or matrix @ v, 80, 4, 1e-11)
    assert np.abs(np.abs(found.T @ q[:, :4]) - np.eye(4)).max() < 1e-8 and len(passes) < 80


def test_vectors_without_variance_give_no_rows(spark):
    assert whitened(spark, []).count() == whitened(spark, [[1.0, 2.0]] * 3).count() == 0
    line = whitened(spark, [[float(i), 0.0, 1.0] for i in range(5)]).collect()  # varies along one axis only
    assert len(line) == 5 and {r.component for r in line} == {1}


def test_deviations_beyond_64_bits_are_null(spark):
    got = whitened(spark, [[2.0 ** 40, 1.0], [0.0, 0.0], [1.0, 5.0]]).collect()
    assert {r.deviation for r in got} == {None}
