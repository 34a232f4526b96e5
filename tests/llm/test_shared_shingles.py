from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from cardwatch.llm import shared_shingles
from cardwatch.llm.shared_shingles import linked_sets, similar_groups

from .conftest import prose


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(sets, percent):
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


def changed(text, times, seed):
    words, rng = text.split(), random.Random(seed)
    for _ in range(times):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("tile", [400_000, 3_000])
def test_groups_equal_brute_force(make, odd_texts, tile, monkeypatch):
    monkeypatch.setattr(shared_shingles, "_TILE_SHINGLES", tile)
    monkeypatch.setattr(shared_shingles, "_DENSE", 8)
    texts = [
        *odd_texts, *(changed(prose(7, 300), i % 9, i) for i in range(150)),
        *(changed(prose(i // 4, 90), i % 3, i) for i in range(200)), *(prose(i, 6) for i in range(90, 100)),
        "ONE", "a b c d", "A b c D",
    ]
    found = similar_groups(make(texts)).collect()
    sets = {i: plain_set(t) for i, t in enumerate(texts)}
    wanted = plain_groups(sets, 85)
    assert len(found) == len(texts)
    for r in found:
        assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), wanted[r.doc_id])


def test_similarity_bound_is_exact():
    base = np.arange(1, 101, dtype=np.uint64)
    for shift, linked in ((8, True), (9, False)):  # 92 of 108 are 85.2%, 91 of 109 are 83.5%
        found = list(linked_sets(np.array([5, 9]), [base, base + np.uint64(shift)], 85))
        assert found == ([(9, 5)] if linked else [])


def test_repeated_rows_and_missing_ids(spark, make):
    twice = make([prose(1, 50), None, "  "]).union(make([prose(1, 50), prose(2, 50)]))
    found = sorted((r.doc_id, r.n_shingles, r.component_id) for r in similar_groups(twice).collect())
    assert found == [(0, 46, 0), (0, 46, 0), (1, 0, 1), (1, 46, 1), (2, 0, 2)]
    assert similar_groups(make([])).count() == 0
