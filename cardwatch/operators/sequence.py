"""Order-dependent row features computed without whole-group windows.

A window over a whole group sorts that group in one task, which fails when a
single card or merchant holds a large share of the rows.  These operators use
a property of the orders they serve: the leading order columns (the
*segment* columns) are constant over contiguous runs of rows, such as one
holder's transactions on one day.  Rows are numbered or differenced inside
each small segment with a window, and each segment's offset comes from a
window over one summary row per segment.  The result equals the
whole-group window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _check(order: Sequence[str], segment: int) -> None:
    if not 0 <= segment < len(order):
        raise ValueError("segment must leave at least one order column inside the segment")


def _segment_summary(df: DataFrame, group: list[str], order: list[str], segment: int,
                     seg_keys: list[str], aggs: list) -> DataFrame:
    """One row per segment: its key columns, group and leading order values, ``aggs``."""
    carried = [c for c in group + order[:segment] if c not in seg_keys]
    return df.groupBy(*seg_keys).agg(*[F.first(c).alias(c) for c in carried], *aggs)


def previous_difference(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str,
                        out: str, segment: int = 0, fill: int | float | None = 0,
                        segment_keys: Sequence[str] | None = None) -> DataFrame:
    """``value`` minus its value on the previous row of the group in ``order``.

    The first row of a group gets ``fill``.  ``segment`` is how many leading
    ``order`` columns define contiguous runs; the group plus those columns
    must be constant on each run (for instance a holder's card on one day).
    ``segment_keys`` may name fewer columns that identify a run on their own;
    the run-level window and join then use exactly those keys, so a frame
    already partitioned by them is not shuffled again.
    """
    _check(order, segment)
    group, order = list(group), list(order)
    if segment == 0:
        w = Window.partitionBy(*group).orderBy(*order)
        diff = F.col(value) - F.lag(value).over(w)
        return df.withColumn(out, F.coalesce(diff, F.lit(fill)) if fill is not None else diff)

    seg_keys = list(segment_keys) if segment_keys else group + order[:segment]
    inner = order[segment:]
    w_row = Window.partitionBy(*seg_keys).orderBy(*inner)
    rows = df.withColumn("_prev_in_seg", F.lag(value).over(w_row))

    last = F.max_by(F.col(value), F.struct(*[F.col(c) for c in inner])).alias("_seg_last")
    summary = _segment_summary(df, group, order, segment, seg_keys, [last])
    w_seg = Window.partitionBy(*group).orderBy(*order[:segment])
    summary = summary.select(*seg_keys, F.lag("_seg_last").over(w_seg).alias("_prev_seg_last"))

    joined = rows.join(summary, seg_keys, "left")
    diff = F.col(value) - F.coalesce(F.col("_prev_in_seg"), F.col("_prev_seg_last"))
    result = F.coalesce(diff, F.lit(fill)) if fill is not None else diff
    return joined.withColumn(out, result).drop("_prev_in_seg", "_prev_seg_last")


def running_index(df: DataFrame, group: Sequence[str], order: Sequence[str], out: str,
                  segment: int = 0, segment_keys: Sequence[str] | None = None) -> DataFrame:
    """1-based position of each row within its group in ``order``.

    Same segment rule as ``previous_difference``: inside a segment rows are
    numbered with ``row_number``; the segment's offset is the running count of
    the segments before it.
    """
    _check(order, segment)
    group, order = list(group), list(order)
    if segment == 0:
        w = Window.partitionBy(*group).orderBy(*order)
        return df.withColumn(out, F.row_number().over(w).cast("long"))

    seg_keys = list(segment_keys) if segment_keys else group + order[:segment]
    inner = order[segment:]
    w_row = Window.partitionBy(*seg_keys).orderBy(*inner)
    rows = df.withColumn("_rn", F.row_number().over(w_row).cast("long"))

    summary = _segment_summary(df, group, order, segment, seg_keys,
                               [F.count(F.lit(1)).alias("_seg_n")])
    w_seg = (
        Window.partitionBy(*group)
        .orderBy(*order[:segment])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summary = summary.select(
        *seg_keys, F.coalesce(F.sum("_seg_n").over(w_seg), F.lit(0)).alias("_offset")
    )
    joined = rows.join(summary, seg_keys, "left")
    return joined.withColumn(out, (F.col("_offset") + F.col("_rn")).cast("long")).drop("_rn", "_offset")


def next_group_start(units: DataFrame, group: Sequence[str], order: Sequence[str],
                     start: str, end: str, out: str) -> DataFrame:
    """On a table of units (one row each), the next unit's ``start`` when it
    is later than this unit's ``end``; else null.  The last unit gets null.

    Used on one row per card-week, so the window holds one holder-week's
    cards, never a holder's transactions.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    nxt = F.lead(start).over(w)
    return units.withColumn(out, F.when(nxt > F.col(end), nxt))
