from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from cardwatch.llm.near_copies import close_pairs, near_copy_groups
from cardwatch.operators.graph import link_components

from .conftest import prose


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(codes, radius):
    group = {c: c for c in codes}
    for a, b in combinations(codes, 2):
        if (a ^ b).bit_count() <= radius and group[a] != group[b]:
            old, new = group[a], group[b]
            group = {c: new if g == old else g for c, g in group.items()}
    return {frozenset(c for c in codes if group[c] == g) for g in set(group.values())}


def test_groups_equal_brute_force(make, odd_texts):
    texts = [*odd_texts, *(prose(3, 400).replace(w, "changed", 1) for w in prose(3, 400).split()[::40])]
    found = near_copy_groups(make(texts)).collect()
    codes = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: int(r.fingerprint, 16) for r in found} == codes
    for group in plain_groups(set(codes.values()), 2):
        members = [i for i, c in codes.items() if c in group]
        assert {r.component_id for r in found if r.doc_id in members} == {min(members)}


@pytest.mark.parametrize("parts", [4, 8, 16])
def test_tiles_lose_no_link(spark, parts):
    rng = random.Random(parts)
    codes = {0, 2**64 - 1} | {rng.getrandbits(64) for _ in range(100)}
    for code in list(codes):
        for _ in range(4):
            code ^= 1 << rng.randrange(64)
            code ^= 1 << rng.randrange(64)
            codes.add(code)
    table = spark.createDataFrame([(c - 2**64 if c >> 63 else c,) for c in codes], "code long")
    linked = link_components(close_pairs(table, 2, parts), "code", "other", "code", "root").collect()
    root = {r.code % 2**64: r.root for r in linked}
    found = {frozenset(c for c in codes if root.get(c, c) == g) for g in {root.get(c, c) for c in codes}}
    assert found == plain_groups(codes, 2)


def test_long_chain_is_one_component(spark):
    links = spark.range(1000).selectExpr("id * 7919 % 1009 as a", "(id + 1) * 7919 % 1009 as b")
    found = link_components(links, "a", "b").collect()
    assert len(found) == 1001 and {r.component for r in found} == {min(r.node for r in found)}


def test_empty_table(make):
    assert near_copy_groups(make([])).count() == 0
