from __future__ import annotations

import math

import numpy as np
import pytest

from cardpulse.llm.whitening import components, whiten

SCHEMA = "vec_id bigint, embedding array<float>, x string, n string, component string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", "n", "c") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


@pytest.mark.parametrize("values", [
    [5, 4, 3, 2, 1, 0.5], [9, 9, 9, 1, 1, 1], [1, 1, 1, 1, 1, 1], [1e6, 1, 1e-6, 1e-7, 0, 0], [3, 2, 1, 0, -1, -5], [4, 3, 2, 2, 1, 0]])
def test_components_are_eigenvectors(values):
    r = np.random.default_rng(3)
    turn = np.linalg.qr(r.standard_normal((6, 6)))[0]
    a = turn @ np.diag(values) @ turn.T
    a = (a + a.T) / 2
    for most in (1, 4, 6):
        found, vectors = components(a, most)
        size = np.abs(values).max()
        assert np.allclose(found, sorted(values, reverse=True)[:most], atol=1e-13 * size)
        assert np.allclose(a @ vectors, vectors * found, atol=1e-13 * size)
        assert np.allclose(vectors.T @ vectors, np.eye(most), atol=1e-13)


def test_components_of_large_matrices():
    r = np.random.default_rng(4)
    x = r.standard_normal((500, 96)) * np.linspace(1, 3, 96)
    a = np.cov(x.T)
    found, vectors = components(a, 96)
    want, basis = np.linalg.eigh(a)
    assert np.allclose(found, want[::-1], rtol=1e-11)
    assert np.allclose(np.abs(np.sum(vectors * basis[:, ::-1], axis=0)), 1, atol=1e-10)


def test_whitening_matches_plain_computation(spark):
    r = np.random.default_rng(1)
    base = (r.standard_normal((60, 6)) * [1, 2, 3, 4, 0.5, 0.1]).astype(np.float32).tolist()
    bad = [None, [], [None] * 6, [1.0] * 5, [math.nan] * 6, [math.inf] * 6, [-math.inf] * 6]
    vectors = base + [base[0]] * 50 + bad + [[-0.0] * 6]
    steps = {i: [math.floor(256 * np.float64(c)) for c in v] for i, v in enumerate(vectors) if v not in bad}
    fit = np.array(sorted({tuple(v) for v in steps.values()}))
    n, sums = len(fit), fit.sum(axis=0)
    values, basis = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, basis = values[::-1], basis[:, ::-1]

    rows = whiten(table(spark, vectors)).collect()
    assert len(rows) == 4 * len(steps)
    signs = {}
    for x in rows:
        v, k = np.array(steps[x.vec_id]), x.component - 1
        want = (v - sums / n) @ basis[:, k] / math.sqrt(values[k])
        if abs(want) > 0.1:
            signs.setdefault(k, set()).add(want * x.whitened > 0)
        assert abs(abs(x.whitened) - abs(want)) < 1e-9
        assert x.n == n
        assert x.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums, strict=True))
        assert abs(x.explained - values[k] / values.sum()) < 1e-12
        assert x.identity_error < 1e-9
    assert [len(s) for s in signs.values()] == [1] * 4


def test_vectors_without_variance_and_without_rows(spark):
    rows = whiten(table(spark, [[1.0, 2.0]] * 3)).collect()
    assert [(x.n, x.deviation, x.whitened, x.explained, x.identity_error) for x in rows] == [(1, 0, None, None, None)] * 6
    flat = whiten(table(spark, [[1.0, 2.0], [3.0, 2.0], [7.0, 2.0]])).collect()
    assert {x.component for x in flat if x.whitened is None} == {2}
    assert max(x.identity_error for x in flat) < 1e-9
    assert whiten(table(spark, [None, [math.nan]])).count() == 0
    assert whiten(table(spark, [[1.0]]).limit(0)).count() == 0


def test_deviations_beyond_64_bits_are_null(spark):
    rows = whiten(table(spark, [[1e9, 0.0], [0.0, 1.0], [-1e9, 2.0]])).collect()
    assert {x.vec_id: x.deviation is None for x in rows} == {0: True, 1: False, 2: True}
