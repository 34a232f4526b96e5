"""Cleaning and imputation of typed transactions.

Every fill value that depends on the data (rare codes, modes) comes from a
small aggregate that is joined back, never from a window over the fact table
keyed by a low-cardinality column such as a country.  The aggregate and its
use are apart, and the small table is stored first: Spark then knows its
size and broadcasts it instead of shuffling the transactions by country.
Fills never change a non-null value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.hashing import stable_choice
from cardwatch.operators.relational import attach_totals, mode_table, value_counts
from cardwatch.session import written


def rare_values(df: DataFrame, col: str, min_count: int) -> DataFrame:
    """Non-null values of ``col`` seen strictly fewer than ``min_count`` times."""
    return value_counts(df, col, "_n").where(F.col("_n") < min_count).select(col)


def recode_values(df: DataFrame, col: str, rare: DataFrame, other: int = -1) -> DataFrame:
    """Recode the values of ``col`` listed in ``rare`` to ``other``; null stays null."""
    listed = rare.select(F.col(col).alias("_rare_value"), F.lit(True).alias("_rare"))
    out = df.join(listed, df[col] == listed["_rare_value"], "left")
    recoded = F.when(F.col("_rare"), F.lit(other).cast(df.schema[col].dataType)).otherwise(F.col(col))
    return out.select(*[recoded.alias(c) if c == col else F.col(c) for c in df.columns])


def bucket_rare(df: DataFrame, col: str, min_count: int, other: int = -1) -> DataFrame:
    """Recode values of ``col`` seen strictly fewer than ``min_count`` times to ``other``."""
    return recode_values(df, col, written(rare_values(df, col, min_count), "rare_values"), other)


def rare_pairs(df: DataFrame, col: str, by: str, min_share: float) -> DataFrame:
    """Pairs of ``by`` and ``col`` holding under ``min_share`` of the ``by`` group's rows.

    Shares are over rows where both are non-null.  The pair counts are
    aggregated, then group totals are taken over that small table with a
    second aggregation.
    """
    pairs = (
        df.where(F.col(col).isNotNull() & F.col(by).isNotNull())
        .groupBy(by, col)
        .agg(F.count(F.lit(1)).alias("_pair_n"))
    )
    totals = pairs.groupBy(by).agg(F.sum("_pair_n").alias("_group_n"))
    return pairs.join(totals, [by]).where(F.col("_pair_n") / F.col("_group_n") < min_share).select(by, col)


def recode_pairs(df: DataFrame, col: str, by: str, rare: DataFrame) -> DataFrame:
    """Recode ``col`` to its group's 'other' code ``-by - 1`` where ``rare`` lists the pair."""
    listed = rare.select(F.col(by).alias("_r_by"), F.col(col).alias("_r_col"), F.lit(True).alias("_rare"))
    out = df.join(listed, (df[by] == listed["_r_by"]) & (df[col] == listed["_r_col"]), "left")
    recoded = F.when(F.col("_rare"), (-F.col(by) - 1).cast(df.schema[col].dataType)).otherwise(F.col(col))
    return out.select(*[recoded.alias(c) if c == col else F.col(c) for c in df.columns])


def bucket_rare_within(df: DataFrame, col: str, by: str, min_share: float) -> DataFrame:
    """Recode a value of ``col`` holding under ``min_share`` of its group's rows
    to the group's 'other' code ``-by - 1``; other rows are unchanged."""
    return recode_pairs(df, col, by, written(rare_pairs(df, col, by, min_share), "rare_pairs"))


def drop_incomplete(df: DataFrame, cols: Sequence[str], where=None) -> DataFrame:
    """Drop rows matching ``where`` that miss any of ``cols``; keep all others.

    ``where`` is a boolean column (default: every row); rows for which it is
    false or null are always kept.
    """
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    cond = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    return df.where(~cond | complete)


def fill_constant(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace nulls of each named column with its constant."""
    fills = {c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in values.items()}
    return df.select(*[fills[c].alias(c) if c in fills else F.col(c) for c in df.columns])


def fill_mode(df: DataFrame, col: str, modes: DataFrame | None = None) -> DataFrame:
    """Replace nulls of ``col`` with its most frequent non-null value (ties: lowest).

    ``modes`` is that value as a table of at most one row with column ``mode``
    (default: counted over ``df``).  It is broadcast and looked up with a
    left join on a constant key, so an all-null column leaves the rows as
    they are.
    """
    modes = mode_table(df, col) if modes is None else modes
    joined = attach_totals(df, modes.select(F.col("mode").alias("_fill")))
    filled = F.coalesce(F.col(col), F.col("_fill"))
    return joined.select(*[filled.alias(c) if c == col else F.col(c) for c in df.columns])


def fill_group_mode(df: DataFrame, col: str, by: str, modes: DataFrame | None = None) -> DataFrame:
    """Replace nulls of ``col`` with the most frequent non-null value of the
    row's ``by`` group (ties: lowest).

    ``modes`` holds ``by`` and ``mode`` (default: counted over ``df`` and
    stored).  Nulls stay null when the group key is null or the group has no value.
    """
    modes = written(mode_table(df, col, by), "group_modes") if modes is None else modes
    looked_up = modes.select(F.col(by).alias("_g"), F.col("mode").alias("_fill"))
    joined = df.join(looked_up, df[by] == looked_up["_g"], "left")
    filled = F.coalesce(F.col(col), F.col("_fill"))
    return joined.select(*[filled.alias(c) if c == col else F.col(c) for c in df.columns])


def fill_random(df: DataFrame, col: str, choices: Sequence, key: str, seed: int | str) -> DataFrame:
    """Replace nulls of ``col`` with a draw from ``choices`` keyed by ``seed`` and ``key``.

    The same row gets the same draw on every run and under any partitioning.
    """
    draw = stable_choice(key, seed, list(choices)).cast(df.schema[col].dataType)
    filled = F.coalesce(F.col(col), draw)
    return df.select(*[filled.alias(c) if c == col else F.col(c) for c in df.columns])


def fill_sentinel(df: DataFrame, cols: Sequence[str], value: int = -888) -> DataFrame:
    """Replace nulls of the named numeric columns with ``value``."""
    return fill_constant(df, {c: value for c in cols})


def fill_flags(df: DataFrame, cols: Sequence[str], missing: bool = True) -> DataFrame:
    """Give missing yes/no flags the value ``missing``."""
    return fill_constant(df, {c: missing for c in cols})
