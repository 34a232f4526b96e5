"""Model operators: roles, holdout, encoding, small fits and the vote.

Fits here use a handful of trees so the suite runs in minutes; the job
presets keep their full tree counts.
"""

from __future__ import annotations

import pytest

from cardwatch import schema as S
from cardwatch.functions.votes import majority_vote
from cardwatch.operators.evaluation import binary_f1


def test_binary_f1_example(spark):
    rows = [(1, 1), (0, 1)] + [(0, 0)] * 8
    df = spark.createDataFrame(rows, "pred int, label int")
    r = binary_f1(df).first()
    assert (r.tp, r.fp, r.fn, r.tn) == (1, 0, 1, 8)
    assert r.f1 == pytest.approx(2 / 3)
    empty = binary_f1(spark.createDataFrame([(0, 0)], "pred int, label int")).first()
    assert empty.f1 == 0.0


def test_majority_vote_examples(spark):
    df = spark.createDataFrame([(1, 1, 0), (0, 1, 0), (1, 0, None), (None, None, None)], "a int, b int, c int")
    got = [r.v for r in df.select(majority_vote("a", "b", "c").alias("v")).collect()]
    assert got == [1, 0, 0, None]


def separable(spark, n=60):
    columns = ", ".join(f"{c} int" for c in S.CATEGORICAL)
    rows = [(f"k{i}", i % 2, *[i % 3] * len(S.CATEGORICAL), float(i % 2)) for i in range(n)]
    return spark.createDataFrame(rows, f"txkey string, label int, {columns}, conam double")
