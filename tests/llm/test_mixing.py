from __future__ import annotations

import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardwatch.llm.mixing import block_draws, mix_report, mixed_documents, permuted

from .conftest import prose


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_permuted_is_a_permutation(spark, size):
    place = permuted(F.col("id"), F.lit(size).cast("long"), 3, "x")
    found = [r[0] for r in spark.range(size).select(place).collect()]
    assert sorted(found) == list(range(size))
    assert size < 1000 or sum(a == i for i, a in enumerate(found)) < 10


def plain_targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    fixed = {}
    while True:
        free = [s for s in order if s not in fixed]
        left = sum(sizes.values()) - sum(fixed.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s: 3 * sizes[s] for s in free if share[s] > 3 * sizes[s]}
        if not over:
            return fixed | share
        fixed |= over


def test_mix_meets_targets(make, odd_texts):
    texts = [*odd_texts, *(prose(i, 50 + 37 * i % 400) for i in range(120))]
    docs = make(texts, sources=("é", "a", None, "b", "b", "b", "Z", "b", "b"))
    found = mix_report(docs, block_words=16).collect()
    again = mix_report(docs, block_words=16).collect()
    assert sorted(found) == sorted(again) and len(found) == len(texts)
    source = {r.doc_id: r.source for r in docs.collect()}
    sizes, taken, targets = Counter(), Counter(), {}
    for r in found:
        assert r.size == len((texts[r.doc_id] or "").split()) or r.doc_id < len(odd_texts)
        assert 0 <= r.taken <= 3 * r.size
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        targets[source[r.doc_id]] = r.target
    expected = plain_targets(sizes)
    for s in sizes:
        assert targets[s] == pytest.approx(expected[s])
        assert abs(taken[s] - targets[s]) <= 1
    mixed = mixed_documents(docs, block_words=16)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r.doc_id] += len(r.text.translate({i: " " for i in range(9, 14)}).replace("\xa0", "_").replace(" ", "_").replace("\x1c", "_").split())
        assert (r.size, r.code, r.n_chars) == (7, "x", len(r.text))
    assert words == Counter({r.doc_id: r.taken for r in found if r.taken})


def test_leading_line_breaks_do_not_shift_blocks(make):
    docs = make([f"\n\t{prose(i, 200)}" for i in range(40)])
    taken = {r.doc_id: r.taken for r in mix_report(docs, block_words=16).collect() if r.taken}
    words = Counter()
    for r in mixed_documents(docs, block_words=16).collect():
        words[r.doc_id] += len(r.text.split())
    assert any(n % 200 for n in taken.values()) and words == taken


def test_empty_table(make):
    assert mix_report(make([])).count() == 0
    assert mixed_documents(make([None, ""])).count() == 0


def test_small_sources_meet_their_targets(make):
    docs = make([prose(i, 20 + 20 * (i % 9)) for i in range(18)], sources=tuple("abcdefghi"))
    taken, targets = Counter(), {}
    for r in mix_report(docs).collect():
        taken[r.doc_id % 9] += r.taken
        targets[r.doc_id % 9] = r.target
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items()) and min(targets.values()) > 0


def test_shard_counts_follow_the_draw(spark):
    targets = spark.createDataFrame([("a", 80_000, 96_000.0), ("b", 40_000, 24_000.0)], "source string, source_size long, target double")
    draws = block_draws(targets, block_words=16, shard_blocks=100).collect()
    assert sorted(r.slot for r in draws) == list(range(7500))
    shares = [sum(r.source_key == "=b" for r in draws if r.shard == s) for s in range(75)]
    assert all(r.shard == r.slot // 100 for r in draws) and sum(shares) == 1500
    variance = sum((n - 20) ** 2 for n in shares) / 75  # 100 draws with a chance of a fifth: 16
    assert 8 < variance < 28


def test_a_partly_taken_long_text_takes_seconds(make):
    docs = make([prose(1, 400_000), prose(2, 1000)], sources=("a", "b"))
    start = time.perf_counter()
    found = mixed_documents(docs).collect()
    assert sum(len(r.text.split()) for r in found) == pytest.approx(401_000, abs=2)
    assert time.perf_counter() - start < 60
