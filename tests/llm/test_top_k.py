"""Highest inner products, against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from blotter.llm import top_k

SCHEMA = "vec_id long, vector array<long>, ids string, cell string, score string"


def all_pairs(vectors: dict, queries: list, k: int) -> set:
    out = set()
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])}
    return out


@pytest.mark.parametrize("rows, k", [(400, 20), (3, 20), (1500, 3)])
def test_equals_all_pairs(spark, rows, k, monkeypatch):
    for name, value in {"SAMPLE": 100, "CELLS": 4, "CHUNK": 90, "BLOCK": 70}.items():
        monkeypatch.setattr(top_k, name, value)
    rng = np.random.default_rng(rows)
    centres = rng.integers(-60, 60, (6, 8))
    made = {i: (centres[i % 6] + rng.integers(-9, 9, 8)).tolist() for i in range(rows)}
    made |= {i: [1, 2, 3] for i in range(rows, rows + 60)}  # repeated vectors, shorter than the others
    made[rows + 60] = [0] * 8
    odd = [(9001, None, "", "", ""), (9002, [1, None], "", "", ""), (0, made[0], "", "", "")]
    df = spark.createDataFrame([(i, v, "", "", "") for i, v in made.items()] + odd, SCHEMA)
    got = top_k.top_inner_products(df, df.where("vec_id % 7 = 0"), k=k)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    rows_found = [tuple(r) for r in got.collect()]
    assert len(rows_found) == len(set(rows_found))
    assert set(rows_found) == all_pairs(made, [i for i in made if i % 7 == 0], k)


def test_nodes_cover_their_rows():
    v = np.random.default_rng(1).normal(size=(3000, 5))
    todo = [top_k.cover_tree(v)]
    while todo:
        node = todo.pop()
        assert top_k.distances(v[node.rows], node.centre).max() <= node.radius + 1e-12
        assert not node.children or sorted(np.concatenate([c.rows for c in node.children])) == sorted(node.rows)
        todo += node.children


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert top_k.top_inner_products(none, none).count() == 0
