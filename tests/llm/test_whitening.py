"""Whitened vectors, against numpy's own covariance."""

from __future__ import annotations

import numpy as np
import pytest

from blotter.llm import whitening

SCHEMA = "vec_id long, vector array<long>, component string, v string, id string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "", "", "") for i, v in enumerate(vectors)], SCHEMA)


@pytest.mark.parametrize("spread, offset", [(30, 1_000_000), (2_000_000_000, -5)])
def test_equals_covariance_of_distinct_vectors(spark, spread, offset):
    """The second spread squares to numbers beyond 64 bits."""
    rng = np.random.default_rng(spread)
    mixed = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * spread
    made = (np.floor(mixed).astype(np.int64) + offset).tolist()
    rows = made + made[:80] * 2 + [None, [], [1, None]]
    df = table(spark, rows)
    model = whitening.fit(df, most=4)
    found = whitening.whiten(df, model).collect()

    distinct = np.unique(np.array(made), axis=0)
    n = len(distinct)
    centred = distinct - distinct.mean(axis=0)
    covariance = centred.T @ centred / n
    variances = np.sort(np.linalg.eigvalsh(covariance))[::-1]
    assert np.allclose(model.variances, variances[:4]) and np.allclose(model.explained, variances[:4] / variances.sum())
    assert len(found) == 4 * (len(made) + 160) and {r.n for r in found} == {n}

    whitened = np.array([[r.whitened for r in found if r.vec_id == i] for i in range(len(made))])
    first = {tuple(v): i for i, v in reversed(list(enumerate(made)))}
    own = whitened[list(first.values())]
    assert np.allclose(own.mean(axis=0), 0, atol=1e-9) and np.allclose(own.T @ own / n, np.eye(4), atol=1e-8)
    assert found[0].identity_error < 1e-9
    sums = [sum(int(v[d]) for v in distinct) for d in range(6)]
    for r in found[::97]:
        assert r.deviation == sum((n * x - s) ** 2 for x, s in zip(rows[r.vec_id], sums))


def test_directions_without_variance_have_no_component(spark):
    df = table(spark, [[1, 5, 7], [3, 5, 7], [2, 5, 7], [2, 5]])
    found = whitening.whiten(df.limit(3), whitening.fit(df.limit(3))).collect()
    assert [(r.component, r.explained, r.deviation) for r in found] == [(1, 1.0, 9), (1, 1.0, 9), (1, 1.0, 0)]
    assert whitening.fit(df).centre.tolist() == [2, 5, 5]  # the shorter vector ends in 0


def test_tables_without_vectors(spark):
    for rows in ([], [None, [None]]):
        df = table(spark, rows)
        assert whitening.fit(df) is None and whitening.whiten(df, None).count() == 0
    same = table(spark, [[4, 4], [4, 4]])
    assert whitening.whiten(same, whitening.fit(same)).count() == 0
