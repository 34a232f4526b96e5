from __future__ import annotations

import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwatch.llm import quality_rules
from cardwatch.llm.quality_rules import ngram_evidence, ngram_hashes, ngram_model, quality_verdicts
from cardwatch.llm.site_quality import fit_quality, site_quality
from cardwatch.llm.toxicity import best_runs, fit_toxicity, score_toxicity

from .conftest import prose


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again))


def labelled(spark, n, **kinds):
    return spark.createDataFrame(
        [(i, int(kinds["quality"](i)), int(kinds["toxic"](i))) for i in range(n)], "doc_id long, quality int, toxic int"
    )


def test_counts_equal_plain_ones(spark, make, odd_texts):
    texts = [t if t is None or len(t) < 9000 else t[:9000] for t in odd_texts] + ["b c d e f g h i " * 3 + prose(4, 50), "l\nl\n \n \nm l"]
    found = quality_verdicts(make(texts), labelled(spark, 0)).collect()
    for r in found:
        counts = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (r.kept and r.base_failed)
    assert len(found) == len(texts)


def test_unlike_the_trusted_texts_is_dropped(spark, make):
    common = prose(9, 300).split()
    good = [" ".join(common[(i * 7 + j * (i % 5 + 1)) % 300] for j in range(80)) for i in range(200)]
    texts = [g if i % 10 else " ".join(w + "%%%" for w in g.split()) for i, g in enumerate(good)]
    labels = labelled(spark, 100, quality=lambda i: i % 10, toxic=lambda i: 0)
    labels = labels.withColumn("quality", (labels.quality > 0).cast("int"))
    docs = make(texts)
    rules = {r.doc_id: r for r in quality_verdicts(docs, labels).collect()}
    sites = {r.doc_id: r for r in site_quality(docs, fit_quality(docs, labels), ["source", "lang"]).collect()}
    for i in range(100, 200):
        assert rules[i].kept == (i % 10 > 0) or rules[i].base_failed
        assert sites[i].kept == (i % 10 > 0)


def test_ngram_counts_equal_plain_ones_in_small_and_large_steps(spark, make, odd_texts, monkeypatch):
    rows = make(odd_texts).withColumn("trusted", F.col("doc_id") % 2 == 0)
    raw, target = Counter(), Counter()
    for i, text in enumerate(odd_texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        ngrams = [(w,) for w in words] + list(zip(words, words[1:]))
        raw.update(ngrams)
        target.update(ngrams if i % 2 == 0 else [])
    share = target.total() / raw.total()
    for held in (1 << 22, 9_000):
        monkeypatch.setattr(quality_rules, "_HELD_NGRAMS", held)
        found = {r.ngram: r for r in ngram_evidence(rows, min_count=0).collect()}
        assert len(found) == len(raw) + 1 and found[0].target == found[0].expected == 0
        for ngram, times in raw.items():
            one = found[int(ngram_hashes(list(ngram))[-1])]
            assert one.target == target[ngram]
            assert one.expected == pytest.approx(times * share)


def test_ngram_ratios_do_not_depend_on_the_size_of_the_corpus(spark, make):
    texts = [" ".join(random.Random(i).choices(prose(9 + i % 2, 60).split(), k=80)) for i in range(300)]
    labels = labelled(spark, 100, quality=lambda i: i % 2, toxic=lambda i: 0)
    once = ngram_model(make(texts), labels)
    # The labelled rows stay as they are; all texts come nine times more under ids of their own.
    often = ngram_model(make(texts * 10), labels)
    assert len(once.hashes) > 50 and np.array_equal(once.hashes, often.hashes)
    assert np.allclose(once.ratios, often.ratios, atol=1e-4)


def test_toxic_words_are_learned_and_found(spark, make):
    insults = ["blargh", "zonk", "frump"]  # made up for the test
    texts = []
    for i in range(600):
        words = prose(1000 + i % 250, 90).split()
        if i % 5 == 0:
            for k in range(4):
                words.insert(20 + 3 * k, insults[(i + k) % 3])
        texts.append(" ".join(words))
    docs = make([*texts, None, "", "zonk"])
    labels = labelled(spark, 500, quality=lambda i: 1, toxic=lambda i: i % 5 == 0)
    found = {r.doc_id: r for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert all((found[i].score >= 0.5) == (i % 5 == 0) for i in range(500, 600))
    passage = max(found[500].passages, key=lambda p: p.score)
    assert passage.word == 20 and passage.words == 10
    assert found[600].score == found[601].score < 0.5


def test_toxic_words_of_fixed_phrases_are_learned_but_not_those_of_copies(spark, make):
    phrase, copied = "you utter blargh", prose(5000, 90)  # made up for the test
    texts = [f"{prose(2000 + i, 80)} {phrase if i % 9 == 0 else ''} {prose(4000 + i, 9)}" for i in range(900)]
    texts += [f"{copied} x{i}" for i in range(100)]
    labels = labelled(spark, 1000, quality=lambda i: 1, toxic=lambda i: i % 9 == 0 or i >= 900)
    learned = fit_toxicity(make(texts), labels).odds
    assert {"utter", "blargh"} <= set(learned)
    assert not {w for w in copied.split() if len(w) > 5} & set(learned)


def test_models_without_labels_or_documents(spark, make):
    none = labelled(spark, 0)
    assert score_toxicity(make(["a b"]), fit_toxicity(make(["a b"]), none)).count() == 1
    assert score_toxicity(make([]), fit_toxicity(make([]), none)).count() == 0
    assert site_quality(make([]), fit_quality(make([]), none)).count() == 0
    assert site_quality(make([None, ""]), fit_quality(make([None]), none)).count() == 2
    assert quality_verdicts(make([]), none).count() == 0


def test_best_runs_equal_the_definition():
    scores = [2, -1, 3, -9, 1, -0.5, 1, -5, 4]
    assert best_runs(list(enumerate(scores)), 1) == [(0, 3, 4), (4, 7, 1.5), (8, 9, 4)]
    assert best_runs([(0, 2), (4, 2)], 0.25) == [(0, 5, 3.25)]


def plain_runs(scores):
    """Take the best run, the shortest of equals, then go on with what lies left and right of it."""
    sums = [0.0]
    for x in scores:
        sums.append(sums[-1] + x)
    pairs = [(sums[b] - sums[a], a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(sums))]
    best = max(pairs, default=(0.0,))
    if best[0] <= 0:
        return []
    score, _, a, b = best
    right = [(x + b, y + b, s) for x, y, s in plain_runs(scores[b:])]
    return [*plain_runs(scores[:a]), (a, b, score), *right]


def test_best_runs_equal_brute_force_and_take_linear_time():
    rng = random.Random(3)
    for _ in range(300):
        scores = [rng.choice([-1, 1]) * rng.random() for _ in range(rng.randrange(25))]
        found = best_runs(list(enumerate(scores)), 1.0)
        assert [r[:2] for r in found] == [r[:2] for r in plain_runs(scores)]
        assert [r[2] for r in found] == pytest.approx([r[2] for r in plain_runs(scores)])
    start = time.perf_counter()
    assert len(best_runs([(100 * i, 1.0) for i in range(200_000)], 0.1)) == 200_000
    assert time.perf_counter() - start < 20


def test_repeating_the_unlabelled_texts_leaves_the_lexicon_as_it_is(spark, make):
    common = prose(9, 40).split()
    texts = [" ".join([*random.Random(i).choices(common, k=60), *["zonk"] * (i % 5 == 0)]) for i in range(600)]  # made up
    labels = labelled(spark, 400, quality=lambda i: 1, toxic=lambda i: i % 5 == 0)
    few = fit_toxicity(make(texts), labels).odds
    many = fit_toxicity(make(texts + texts[400:] * 99), labels).odds
    assert set(few) == set(many) == {"zonk"} and abs(few["zonk"] - many["zonk"]) < 0.05
