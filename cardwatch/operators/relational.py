"""Keyed set operations and small aggregates joined back to the fact table.

Aggregates here are plain ``groupBy`` aggregations, so Spark combines partial
results on the map side before the shuffle: a key holding a third of all rows
costs one partial row per task, not one task holding a third of the data.
Joins back to the fact table are left equi-joins; adaptive execution
broadcasts a side only when its measured size is under the broadcast limit and
splits skewed partitions of the other side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(names: Sequence[str] | str) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def distinct_keys(df: DataFrame, key: str = "txkey", count_col: str | None = None) -> DataFrame:
    """Distinct values of ``key``; with ``count_col``, how often each occurs."""
    if count_col is None:
        return df.select(key).distinct()
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))


def keep_keys(df: DataFrame, keys: DataFrame, on: Sequence[str] | str = "txkey") -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys`` (a semi join: no row repeats)."""
    return df.join(keys.select(*_cols(on)), _cols(on), "left_semi")


def drop_keys(df: DataFrame, keys: DataFrame, on: Sequence[str] | str = "txkey") -> DataFrame:
    """Rows of ``df`` whose key occurs nowhere in ``keys`` (an anti join)."""
    return df.join(keys.select(*_cols(on)), _cols(on), "left_anti")


def attach(df: DataFrame, stats: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """Left-join per-key statistics to every row; rows without a match get nulls.

    A null key never matches, as in SQL.
    """
    return df.join(stats, _cols(on), "left")


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of a table of at most one row (such as grand totals) to every row.

    The one-row side is broadcast and matched on a constant key with a left
    join, so an empty side leaves every row with nulls instead of no rows.
    """
    one = totals.select(F.lit(0).alias("_k"), *totals.columns)
    return df.withColumn("_k", F.lit(0)).join(F.broadcast(one), "_k", "left").drop("_k")


def value_counts(df: DataFrame, col: str, count_col: str = "n") -> DataFrame:
    """Frequency of each non-null value of ``col``."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_col))


def mode_table(df: DataFrame, col: str, by: Sequence[str] | str | None = None,
               mode_col: str = "mode", count_col: str = "n") -> DataFrame:
    """Most frequent non-null value of ``col`` per group, ties to the lowest.

    Two aggregations: value counts per (group, value), then the best value per
    group by (count, -value).  Both combine on the map side, so hot groups and
    hot values are reduced before any shuffle.  Rows whose group key is null
    are left out; a group with no non-null value gives no row.
    """
    keys = _cols(by) if by else []
    rows = df.where(F.col(col).isNotNull())
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    counts = rows.groupBy(*keys, col).agg(F.count(F.lit(1)).alias("_n"))
    best = F.max(F.struct(F.col("_n"), (-F.col(col)).alias("_neg"), F.col(col).alias("_v")))
    out = counts.groupBy(*keys).agg(best.alias("_best"))
    return out.select(
        *keys,
        F.col("_best._v").alias(mode_col),
        F.col("_best._n").cast("long").alias(count_col),
    )


def group_endpoints(df: DataFrame, by: Sequence[str], order: Sequence[str], value: str,
                    first_col: str = "first", last_col: str = "last",
                    count_col: str | None = None) -> DataFrame:
    """``value`` on each group's first and last row in ``order``.

    ``min_by``/``max_by`` over a struct of the order columns: an aggregate, so
    no group is ever sorted as a whole.
    """
    key = F.struct(*[F.col(c) for c in order])
    aggs: list[Column] = [
        F.min_by(F.col(value), key).alias(first_col),
        F.max_by(F.col(value), key).alias(last_col),
    ]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return df.groupBy(*by).agg(*aggs)


def group_stats(df: DataFrame, by: Sequence[str], aggs: dict[str, Column]) -> DataFrame:
    """One row per group with the named aggregate columns."""
    return df.groupBy(*by).agg(*[expr.alias(name) for name, expr in aggs.items()])


def attach_group_stats(df: DataFrame, by: Sequence[str], aggs: dict[str, Column]) -> DataFrame:
    """Every row with the aggregates of its group (aggregate, then join back)."""
    return attach(df, group_stats(df, by, aggs), list(by))
