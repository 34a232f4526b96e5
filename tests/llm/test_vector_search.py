from __future__ import annotations

import math
import random

import numpy as np
import pytest

from cardwatch.llm import vector_search
from cardwatch.llm.vector_search import ImpactIndex, quantised, top_matches


@pytest.mark.parametrize("numbers", [1 << 22, 500])
def test_matches_equal_brute_force(spark, monkeypatch, numbers):
    monkeypatch.setattr(vector_search, "_BLOCK_NUMBERS", numbers)
    rng = random.Random(5)
    table = [(i, [rng.choice([-1, 1]) * rng.random() ** 3 for _ in range(8)]) for i in range(300)]
    table += [(300 + i, table[i][1]) for i in range(40)]  # ties
    odd = [(900, None), (901, [None] * 8), (902, [math.nan] * 8), (903, [math.inf] * 8), (None, [0.5] * 8)]
    vectors = quantised(spark.createDataFrame(table + odd, "vec_id long, embedding array<float>"))
    found = top_matches(vectors.where("vec_id % 20 = 0"), vectors, 5).collect()
    whole = {r.vec_id: r.vector for r in vectors.collect()}
    assert set(whole) == {i for i, _ in table}
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        assert sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q) == [
            (n + 1, i, -s) for n, (s, i) in enumerate(scores)
        ]


def test_few_and_no_partners(spark):
    vectors = quantised(spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5]), (1, [0.5])], "vec_id long, embedding array<float>"))
    assert [(r.query_id, r.vec_id, r.score) for r in top_matches(vectors.where("vec_id = 0"), vectors, 9).collect()] == [(0, 1, 2048)]
    assert top_matches(vectors.where("vec_id = 0"), vectors.where("vec_id = 0"), 9).count() == 0
    assert top_matches(vectors.where("false"), vectors.where("false")).count() == 0


def test_zero_queries_and_equal_vectors_rank_by_id():
    rng = np.random.default_rng(1)
    vectors = np.vstack([np.tile([3, -2, 1, 0], (3_000, 1)), rng.integers(-64, 64, (3_000, 4))])
    ids = rng.permutation(6_000)
    queries = np.array([[0, 0, 0, 0], [30, -20, 10, 0], [1, 1, 1, 1], [-5, 0, 0, 60]])
    asked = np.array([0, 1, 2, 9_999])
    found = ImpactIndex(ids, vectors).search(asked, queries, 7)
    for name, query in zip(asked, queries):
        ranked = sorted((-score, i) for score, i in zip((vectors @ query).tolist(), ids.tolist()) if i != name)[:7]
        assert [(-s, i) for q, i, s in found.tolist() if q == name] == ranked


def test_an_index_of_equal_vectors_gives_the_smallest_ids():
    found = ImpactIndex(np.arange(100)[::-1], np.ones((100, 2), np.int64)).search(np.array([1]), np.array([[2, 3]]), 3)
    assert found.tolist() == [[1, 0, 5], [1, 2, 5], [1, 3, 5]]
