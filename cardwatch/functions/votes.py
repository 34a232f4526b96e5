"""Row-wise combination of several model votes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def majority_vote(*votes: Column | str, empty: int | None = None) -> Column:
    """Most frequent non-null vote of the row; ties go to the lowest value.

    ``empty`` is returned when every vote is null.  Works for any number of
    integer-coded votes, not only 0/1, with higher-order array functions.
    """
    arr = F.filter(F.array(*[_col(v).cast("int") for v in votes]), lambda x: x.isNotNull())
    scored = F.transform(
        F.array_distinct(arr),
        lambda v: F.struct(
            F.size(F.filter(arr, lambda x: x == v)).alias("n"),
            (-v).alias("neg"),
            v.alias("value"),
        ),
    )
    best = F.array_max(scored).getField("value")
    return best if empty is None else F.coalesce(best, F.lit(empty))
