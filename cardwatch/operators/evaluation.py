"""Keyed predictions: stacking, alignment, voting and class-1 F1."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.votes import majority_vote


def stack_predictions(frames: dict[str, DataFrame], key: str = "txkey", pred: str = "pred",
                      split: str = "split") -> DataFrame:
    """Stack keyed prediction sets, tagging each row with its set's name."""
    parts = [df.select(F.lit(name).alias(split), key, F.col(pred).cast("int").alias(pred))
             for name, df in frames.items()]
    return reduce(DataFrame.unionByName, parts)


def align_predictions(frames: dict[str, DataFrame], key: str = "txkey", pred: str = "pred") -> DataFrame:
    """One row per key present in every set, each set's prediction in a column
    named after the set.  Matched by key with inner joins, never by position."""
    items = list(frames.items())
    name0, df0 = items[0]
    out = df0.select(key, F.col(pred).cast("int").alias(name0))
    for name, df in items[1:]:
        out = out.join(df.select(key, F.col(pred).cast("int").alias(name)), [key], "inner")
    return out


def add_vote(df: DataFrame, votes: Sequence[str], out: str = "pred", empty: int | None = None) -> DataFrame:
    """Add the majority of the vote columns (ties to the lowest)."""
    return df.withColumn(out, majority_vote(*votes, empty=empty))


def binary_f1(df: DataFrame, label: str = "label", pred: str = "pred") -> DataFrame:
    """One row: confusion counts of class 1 and F1 = 2TP / (2TP + FP + FN), 0 when undefined."""
    p, y = F.col(pred), F.col(label)
    counts = df.agg(
        F.count(F.when((p == 1) & (y == 1), 1)).alias("tp"),
        F.count(F.when((p == 1) & (y == 0), 1)).alias("fp"),
        F.count(F.when((p == 0) & (y == 1), 1)).alias("fn"),
        F.count(F.when((p == 0) & (y == 0), 1)).alias("tn"),
    )
    f1 = F.coalesce(F.try_divide(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")), F.lit(0.0))
    return counts.withColumn("f1", f1.cast("double"))
