"""Cleaning jobs over the three transaction files.

Single-step jobs apply one cleaning operator to the split-tagged union as
given and return (``split``, ``txkey``, the changed columns).
``clean_transactions`` applies all steps in order and writes the cleaned
table; ``load_transactions`` is the typed union with validation labels held
out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schema as S
from cardwatch.operators import cleaning as C
from cardwatch.operators.relational import attach_totals, mode_table, value_counts as count_values
from cardwatch.plans.transactions import (
    clean_inputs,
    load_inputs,
    masked_union,
    union_all,
    write_table,
)
from cardwatch.session import new_run_dir

KEYS = [S.SPLIT, S.KEY]


def value_counts(spark: SparkSession, data_dir: str, min_count: int = S.RARE_MCC_MIN_COUNT) -> DataFrame:
    """Rows per non-null merchant category, their share and whether the code is rare."""
    counts = count_values(union_all(spark, data_dir), "mcc", "n")
    total = counts.groupBy().agg(F.sum("n").alias("_total"))
    return attach_totals(counts, total).select(
        "mcc",
        F.col("n").cast("long").alias("n"),
        (F.col("n") / F.col("_total")).alias("share"),
        (F.col("n") < min_count).alias("rare"),
    )


def global_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent non-null value and its count for each categorical code column.

    The code columns are unpivoted into (column, value) pairs and counted in
    one aggregation; a column with no value at all still gets a row.
    """
    rows = union_all(spark, data_dir).select(*[F.col(c).cast("int") for c in S.CATEGORICAL])
    pairs = rows.unpivot([], S.CATEGORICAL, "column_name", "value")
    modes = mode_table(pairs, "value", "column_name", "mode", "n")
    names = spark.createDataFrame([(c,) for c in S.CATEGORICAL], "column_name string")
    return names.join(F.broadcast(modes), ["column_name"], "left").select(
        "column_name", F.col("mode").cast("int"), F.col("n").cast("long")
    )


def group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per non-null country: the most frequent currency code and city code."""
    rows = union_all(spark, data_dir)
    countries = rows.where(F.col("stocn").isNotNull()).select("stocn").distinct()
    currency = mode_table(rows, "csmcu", "stocn", "csmcu_mode").drop("n")
    city = mode_table(rows, "scity", "stocn", "scity_mode").drop("n")
    return countries.join(currency, ["stocn"], "left").join(city, ["stocn"], "left").select(
        "stocn", "csmcu_mode", "scity_mode"
    )


def bucket_rare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant categories seen fewer than 2000 times recoded to -1."""
    out = C.bucket_rare(union_all(spark, data_dir), "mcc", S.RARE_MCC_MIN_COUNT, S.RARE_MCC)
    return out.select(*KEYS, "mcc")


def bucket_rare_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities with under a fifth of their country's rows recoded to ``-stocn - 1``."""
    out = C.bucket_rare_within(union_all(spark, data_dir), "scity", "stocn", S.RARE_CITY_MIN_SHARE)
    return out.select(*KEYS, "scity")


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows missing category or country dropped; all other rows kept."""
    out = C.drop_incomplete(union_all(spark, data_dir), ["mcc", "stocn"], F.col(S.SPLIT) == "train")
    return out.select(*KEYS, *[c for c in S.SOURCE_NAMES if c != S.KEY])


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing status codes filled with -1."""
    out = C.fill_constant(union_all(spark, data_dir), {"stscd": S.MISSING_STATUS})
    return out.select(*KEYS, "stscd")


def fill_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing payment types filled with the most frequent payment type."""
    return C.fill_mode(union_all(spark, data_dir), "hcefg").select(*KEYS, "hcefg")


def fill_group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing currency codes filled with the country's most frequent one."""
    return C.fill_group_mode(union_all(spark, data_dir), "csmcu", "stocn").select(*KEYS, "csmcu")


def fill_city_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Small cities bucketed, then missing cities filled with the country's mode."""
    out = C.bucket_rare_within(union_all(spark, data_dir), "scity", "stocn", S.RARE_CITY_MIN_SHARE)
    return C.fill_group_mode(out, "scity", "stocn").select(*KEYS, "scity")


def fill_random(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Missing entry modes filled with a seeded draw from 4, 5 and 8."""
    out = C.fill_random(union_all(spark, data_dir), "etymd", S.ENTRY_MODE_CHOICES, S.KEY, seed)
    return out.select(*KEYS, "etymd")


def fill_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing category, country and city replaced with -888."""
    out = C.fill_sentinel(union_all(spark, data_dir), ["mcc", "stocn", "scity"], S.SENTINEL)
    return out.select(*KEYS, "mcc", "stocn", "scity")


def flag_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing yes/no flags set to true."""
    return C.fill_flags(union_all(spark, data_dir), S.FLAGS, True).select(*KEYS, *S.FLAGS)


def clean_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       seed: int = 0) -> DataFrame:
    """All cleaning steps over the three files, validation labels held out and
    restored by key; the cleaned table is written and read back."""
    path = out_dir or new_run_dir(spark, "clean_transactions")
    return write_table(clean_inputs(load_inputs(spark, data_dir), f"{path}/lookups", seed), f"{path}/cleaned")


def load_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The typed union with validation labels moved to ``held_label``.

    The training and validation key sets are written beside it.
    """
    inputs = load_inputs(spark, data_dir)
    path = out_dir or new_run_dir(spark, "load_transactions")
    write_table(inputs.train_keys(), f"{path}/train_keys")
    write_table(inputs.val_keys.select(S.KEY).distinct(), f"{path}/val_keys")
    return masked_union(inputs).select(*S.SOURCE_NAMES, S.LABEL, "held_label", S.SPLIT)
