"""Cleaning jobs against their SQL statements, and hand-made cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import cleaning as C
from cardwatch.plans import cleaning_queries as Q

CLEANING_QUERIES = [
    "value_counts",
    "global_mode",
    "group_mode",
    "bucket_rare",
    "bucket_rare_within",
    "drop_incomplete",
    "fill_constant",
    "fill_mode",
    "fill_group_mode",
    "fill_city_mode",
    "fill_random",
    "fill_sentinel",
    "flag_defaults",
    "clean_transactions",
    "load_transactions",
]


def test_bucket_rare_small_example(spark):
    df = spark.createDataFrame([(1, 7), (2, 7), (3, 8), (4, None)], "id int, mcc int")
    out = {r.id: r.mcc for r in C.bucket_rare(df, "mcc", 2, -1).collect()}
    assert out == {1: 7, 2: 7, 3: -1, 4: None}


def test_bucket_rare_within_examples(spark):
    keep = [(i, 3, 10) for i in range(4)] + [(4, 3, 11), (5, 3, None)]
    out = {r.id: r.scity for r in C.bucket_rare_within(
        spark.createDataFrame(keep, "id int, stocn int, scity int"), "scity", "stocn", 0.2).collect()}
    assert out == {0: 10, 1: 10, 2: 10, 3: 10, 4: 11, 5: None}
    recode = [(i, 3, 10) for i in range(5)] + [(5, 3, 11)]
    out = {r.id: r.scity for r in C.bucket_rare_within(
        spark.createDataFrame(recode, "id int, stocn int, scity int"), "scity", "stocn", 0.2).collect()}
    assert out[5] == -4 and out[0] == 10


def test_city_bucket_then_mode_fills_every_row(spark):
    rows = [(i, 0, 100 + i) for i in range(6)] + [(6, 0, None)]
    df = spark.createDataFrame(rows, "id int, stocn int, scity int")
    out = C.fill_group_mode(C.bucket_rare_within(df, "scity", "stocn", 0.2), "scity", "stocn")
    assert {r.scity for r in out.collect()} == {-1}


def test_fill_mode_ties_to_lowest_and_keeps_values(spark):
    df = spark.createDataFrame([(1, 5), (2, 3), (3, 5), (4, 3), (5, None)], "id int, hcefg int")
    out = {r.id: r.hcefg for r in C.fill_mode(df, "hcefg").collect()}
    assert out == {1: 5, 2: 3, 3: 5, 4: 3, 5: 3}


def test_fill_mode_of_all_null_column_keeps_rows(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id int, hcefg int")
    assert C.fill_mode(df, "hcefg").count() == 2


def test_group_mode_leaves_unknown_country_and_empty_country_null(spark):
    df = spark.createDataFrame(
        [(1, None, None), (2, 4, None), (3, 5, 70), (4, 5, None)], "id int, stocn int, csmcu int")
    out = {r.id: r.csmcu for r in C.fill_group_mode(df, "csmcu", "stocn").collect()}
    assert out == {1: None, 2: None, 3: 70, 4: 70}


def test_fill_random_is_stable_and_spread(spark):
    df = spark.range(3000).select(F.col("id").cast("string").alias("txkey"),
                                  F.lit(None).cast("int").alias("etymd"))
    a = C.fill_random(df, "etymd", [4, 5, 8], "txkey", 7)
    b = C.fill_random(df.repartition(5), "etymd", [4, 5, 8], "txkey", 7)
    ra = {r.txkey: r.etymd for r in a.collect()}
    rb = {r.txkey: r.etymd for r in b.collect()}
    assert ra == rb
    counts = {v: list(ra.values()).count(v) for v in (4, 5, 8)}
    assert set(ra.values()) == {4, 5, 8}
    assert all(800 < n < 1200 for n in counts.values())


def test_drop_incomplete_only_drops_training_rows(spark):
    df = spark.createDataFrame([("train", None), ("val", None), ("test", None), ("train", 1)],
                               "split string, mcc int")
    out = C.drop_incomplete(df, ["mcc"], F.col("split") == "train").collect()
    assert sorted((r.split, r.mcc) for r in out) == [("test", None), ("train", 1), ("val", None)]


def test_unlabelled_training_rows_stay(spark, odd):
    """Only labelled rows may be dropped for a missing category: the others still need a prediction."""
    raw = spark.read.parquet(f"{odd}/txn_train.parquet").where("label is null")
    cleaned = Q.clean_transactions(spark, odd).where("split = 'train' and label is null")
    assert raw.where("mcc is null or stocn is null").count() > 0
    assert cleaned.count() == raw.count()


@pytest.mark.parametrize("name", ["fill_group_mode", "fill_city_mode", "bucket_rare", "bucket_rare_within"])
def test_lookups_never_shuffle_the_transactions(spark, sf001, name):
    """Most transactions are of one country, so a shuffle by country would gather them in one task."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 20_000)
    try:
        plan = getattr(Q, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
