from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cardwatch.llm.merkle import folded, prove_rows, row_digest

from .conftest import prose


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(leaves):
    """The root, and each leaf's siblings from the bottom up."""
    paths, members, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], list(leaves)
    while len(level) > 1:
        runs = [range(i, min(i + 3, len(level))) for i in range(0, len(level), 3)]
        for run in runs:
            for node in run:
                for leaf in members[node]:
                    paths[leaf] += [level[other] for other in run if other != node]
        members = [[leaf for node in run for leaf in members[node]] for run in runs]
        level = [digest(*(level[i] for i in run)) for run in runs]
    return level[0], paths


@pytest.mark.parametrize("sources", [("a",), (None, "é", "Z", "a", "a", "a", ""), tuple(f"s{i}" for i in range(101))])
def test_proofs_equal_plain_trees(make, odd_texts, sources):
    texts = [*odd_texts, *(prose(i, 30) for i in range(290))]
    docs = make(texts, sources=sources)
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    leaves = docs.withColumn("leaf", row_digest(*map(F.col, columns))).drop("text")
    groups = defaultdict(list)
    for r in docs.collect():
        groups[r.source].append((r.doc_id, digest(*(field(r[c]) for c in columns))))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for _, leaf in sorted(groups[s])]) for s in order}
    root, above = plain_tree([trees[s][0] for s in order])
    wanted = {
        doc_id: (leaf, trees[s][0], root, "".join(trees[s][1][i] + above[order.index(s)]))
        for s in order for i, (doc_id, leaf) in enumerate(sorted(groups[s]))
    }
    found = prove_rows(leaves).withColumn("again", folded(F.col("leaf"), F.col("siblings"))).withColumn(
        "other", folded(F.sha2(F.lit("x"), 256), F.col("siblings"))
    ).collect()
    assert len(found) == len(texts)
    for r in found:
        siblings = "".join(s.before + s.after for s in r.siblings)
        assert (r.leaf, r.subroot, r.root, siblings) == wanted[r.doc_id]
        assert r.again == root != r.other and (r.size, r.code) == (7, "x")


def test_single_empty_and_repeated_rows(make):
    leaf = row_digest(F.col("doc_id"), F.col("text"))
    alone = prove_rows(make(["a"]).withColumn("leaf", leaf)).first()
    assert alone.leaf == alone.subroot == alone.root and not alone.siblings
    assert prove_rows(make([]).withColumn("leaf", leaf)).count() == 0
    twice = make(["a", None]).withColumn("doc_id", F.lit(None).cast("long"))
    found = prove_rows(twice.union(twice).withColumn("leaf", leaf)).collect()
    assert sorted(r.place for r in found if r.source == "a") == [0, 1] and len({r.root for r in found}) == 1
