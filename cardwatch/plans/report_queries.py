"""Data-quality, fraud-rate and entity reports over the transaction tables.

All are aggregations with map-side combining; none holds a group in one task.
The connected-components job iterates joins and aggregations on the distinct
holder-card edges and checkpoints each round to the shared checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch import schema as S
from cardwatch.functions.time import day_period, elapsed_seconds, week_end
from cardwatch.operators.features import transaction_features
from cardwatch.operators.graph import connected_components
from cardwatch.operators.relational import attach_totals
from cardwatch.plans.transactions import FEED_TABLE, KEYS_TABLE, SPLIT_TABLES, load_inputs, union_all, write_table
from cardwatch.session import checkpoint_root, new_run_dir
from cardwatch.sources.tables import read_table, union_splits


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and nulls of every column of every input table.

    One aggregation pass per table counts all its columns at once; the
    one-row result is unpivoted into one row per column.
    """
    names = [SPLIT_TABLES["train"], SPLIT_TABLES["val"], SPLIT_TABLES["test"], KEYS_TABLE, FEED_TABLE]
    parts = []
    for name in names:
        df = read_table(spark, data_dir, name)
        aggs = [F.count(F.lit(1)).alias("_rows")] + [
            F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in df.columns
        ]
        counts = df.agg(*aggs)
        long = counts.unpivot(["_rows"], df.columns, "column_name", "nulls")
        parts.append(long.select(
            F.lit(name).alias("table_name"), "column_name",
            F.col("_rows").cast("long").alias("rows"), F.col("nulls").cast("long").alias("nulls"),
        ))
    return reduce(DataFrame.unionByName, parts)


def _labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = load_inputs(spark, data_dir)
    rows = union_splits({"train": inputs.train, "val": inputs.val})
    return rows.where(F.col(S.LABEL).isNotNull())


def _fraud_counts():
    return [
        F.count(F.lit(1)).alias("txns"),
        F.count(F.when(F.col(S.LABEL) == 1, F.lit(1))).alias("frauds"),
    ]


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, frauds, genuine and unlabelled rows and fraud share per labelled file."""
    inputs = load_inputs(spark, data_dir)
    rows = union_splits({"train": inputs.train, "val": inputs.val})
    out = rows.groupBy(S.SPLIT).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col(S.LABEL) == 1, F.lit(1))).alias("positives"),
        F.count(F.when(F.col(S.LABEL) == 0, F.lit(1))).alias("negatives"),
        F.count(F.when(F.col(S.LABEL).isNull(), F.lit(1))).alias("unlabelled"),
    )
    share = F.try_divide(F.col("positives"), F.col("positives") + F.col("negatives"))
    return out.select(S.SPLIT, "rows", "positives", "negatives", "unlabelled",
                      share.cast("double").alias("fraud_share"))


def merchant_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows, frauds and fraud rate per merchant."""
    out = _labelled_rows(spark, data_dir).groupBy("mchno").agg(*_fraud_counts())
    return out.withColumn("fraud_rate", (F.col("frauds") / F.col("txns")).cast("double"))


def country_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows, frauds, fraud rate and fraud amount per country (null as its own row)."""
    out = _labelled_rows(spark, data_dir).groupBy("stocn").agg(
        *_fraud_counts(),
        F.coalesce(F.sum(F.when(F.col(S.LABEL) == 1, F.col("conam"))), F.lit(0.0)).alias("fraud_amount"),
    )
    return out.select("stocn", "txns", "frauds", (F.col("frauds") / F.col("txns")).alias("fraud_rate"),
                      "fraud_amount")


def period_fraud_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows, frauds and fraud rate per split and day-period band."""
    rows = _labelled_rows(spark, data_dir).withColumn("loctm_period", day_period("loctm"))
    out = rows.groupBy(S.SPLIT, "loctm_period").agg(*_fraud_counts())
    return out.withColumn("fraud_rate", (F.col("frauds") / F.col("txns")).cast("double"))


def key_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys in more than one file, repeated in the key list, or in only one of
    the validation file and the validation key list."""
    inputs = load_inputs(spark, data_dir)
    flags = {"n_train": inputs.train, "n_public": inputs.val, "n_private": inputs.test,
             "n_keys": inputs.val_keys}
    cols = list(flags)
    parts = [
        df.select(S.KEY, *[F.lit(1 if c == name else 0).alias(c) for c in cols])
        for name, df in flags.items()
    ]
    keys = reduce(DataFrame.unionByName, parts)
    counts = keys.groupBy(S.KEY).agg(*[F.sum(c).cast("long").alias(c) for c in cols])
    in_files = F.col("n_train") + F.col("n_public") + F.col("n_private")
    one_sided = (F.col("n_public") == 0) != (F.col("n_keys") == 0)
    return counts.where((in_files > 1) | (F.col("n_keys") > 1) | one_sided)


def fraud_burst_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card-weeks with two or more labelled frauds."""
    rows = _labelled_rows(spark, data_dir).withColumn("week", week_end("locdt"))
    fraud = F.col(S.LABEL) == 1
    out = rows.groupBy("cano", "week").agg(
        F.count(F.when(fraud, F.lit(1))).alias("frauds"),
        F.count(F.lit(1)).alias("txns"),
        F.min(F.when(fraud, F.col("locdt"))).alias("first_fraud_locdt"),
        F.max(F.when(fraud, F.col("locdt"))).alias("last_fraud_locdt"),
        F.sum(F.when(fraud, F.col("conam"))).alias("fraud_amount"),
    )
    return out.where(F.col("frauds") >= 2)


def shared_card_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards used under two or more holders, with the sorted holder list.

    Holder lists are built from the distinct (card, holder) pairs of cards
    that have at least two holders, so a list is only as long as the output.
    """
    rows = union_all(spark, data_dir)
    cards = rows.groupBy("cano").agg(
        F.count(F.lit(1)).alias("rows"), F.min("locdt").alias("first_locdt"),
        F.max("locdt").alias("last_locdt"),
    )
    pairs = rows.select("cano", "chid").distinct()
    shared = pairs.groupBy("cano").agg(F.count(F.lit(1)).alias("n_holders")).where(F.col("n_holders") >= 2)
    holders = pairs.join(shared.select("cano"), ["cano"], "left_semi").groupBy("cano").agg(
        F.sort_array(F.collect_list("chid")).alias("holders")
    )
    return shared.join(holders, ["cano"]).join(cards, ["cano"]).select(
        "cano", "n_holders", "holders", "rows", "first_locdt", "last_locdt"
    )


def linked_card_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of holders linked through shared cards."""
    rows = union_all(spark, data_dir)
    edges = rows.select("chid", "cano").distinct()
    checkpoint_root(spark)
    comps = connected_components(edges, "chid", "cano", "component")
    sizes = edges.join(comps, ["chid"]).groupBy("component").agg(
        F.count_distinct("chid").alias("holders"), F.count_distinct("cano").alias("cards")
    )
    return comps.join(sizes, ["component"]).select("chid", "component", "holders", "cards")


def approx_distinct_cards_per_merchant(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Exact rows and an HLL estimate of distinct cards per merchant.

    The HLL sketches are mergeable, so partial sketches are combined on the
    map side; with ``lg_k=14`` the standard error is under 1%, and small
    merchants are counted exactly by the sketch's list mode.
    """
    rows = union_all(spark, data_dir)
    out = rows.groupBy("mchno").agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg("cano", lg_k).alias("_sketch")
    )
    est = F.round(F.hll_sketch_estimate("_sketch")).cast("long")
    return out.select("mchno", "rows", est.alias("approx_cards"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Exact rows and approximate 50th, 90th and 99th amount percentiles per
    merchant category (null category as its own group).

    ``percentile_approx`` keeps a mergeable quantile summary per group with a
    rank error of at most ``rows / accuracy``.
    """
    rows = union_all(spark, data_dir)
    q = F.percentile_approx("conam", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("mcc").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return out.select("mcc", "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def compromise_points(spark: SparkSession, data_dir: str, min_cards: int = 2) -> DataFrame:
    """Merchants where cards were used before their first fraud, the likely places of theft.

    ``lift`` compares the share of a merchant's cards that were exposed there
    with the share of all cards that were compromised.  The transactions are
    reduced to each card's first use per merchant before anything is joined,
    so neither a busy merchant nor a busy card gathers its rows in one task.
    """
    rows = union_all(spark, data_dir).select("cano", "mchno", S.LABEL, elapsed_seconds("locdt", "loctm").alias("at"))
    first_uses = rows.groupBy("cano", "mchno").agg(F.min("at").alias("first_use"))
    cards = rows.groupBy("cano").agg(F.min(F.when(F.col(S.LABEL) == 1, F.col("at"))).alias("first_fraud"))
    overall = cards.agg((F.count("first_fraud") / F.count(F.lit(1))).alias("compromised_share"))
    frauds = cards.where(F.col("first_fraud").isNotNull())
    exposed = F.count(F.when(F.col("first_use") < F.col("first_fraud"), F.lit(1)))
    merchants = first_uses.join(frauds, ["cano"], "left").groupBy("mchno").agg(
        F.count(F.lit(1)).alias("cards"), exposed.alias("exposed_cards")
    ).where(F.col("exposed_cards") >= min_cards)
    share = F.col("exposed_cards") / F.col("cards")
    return attach_totals(merchants, overall).select(
        "mchno", "cards", "exposed_cards", share.alias("exposed_share"),
        (share / F.col("compromised_share")).alias("lift"),
    )


# Ranges into which a feature's values are cut for running totals.
VALUE_RANGES = 128


def split_value_counts(rows: DataFrame, features: list[str], base: str, other: str) -> DataFrame:
    """Per feature and value, its rows in the ``base`` and in the ``other`` split."""
    in_other = (F.col(S.SPLIT) == other).alias("in_other")
    values = rows.where(F.col(S.SPLIT).isin(base, other)).select(
        in_other, *[F.col(f).cast("double").alias(f) for f in features]
    ).unpivot(["in_other"], features, "feature", "value")
    return values.groupBy("feature", "value").agg(
        F.count(F.when(~F.col("in_other"), F.lit(1))).alias("base"),
        F.count(F.when(F.col("in_other"), F.lit(1))).alias("other"),
    )


def distribution_shift(counts: DataFrame, categories: list[str]) -> DataFrame:
    """Per feature: null shares of both splits and how far the other values differ.

    ``shift`` is half the summed difference of the values' shares for
    categories, else the largest difference of the cumulative shares.  A
    feature can have as many values as there are rows, so cumulative counts
    run inside ranges of its values, and offsets between ranges come from a
    small table.  Only one row per feature, with its range limits, is broadcast.
    """
    known = F.col("value").isNotNull()
    limits = [i / VALUE_RANGES for i in range(1, VALUE_RANGES)]
    features = counts.groupBy("feature").agg(
        F.sum("base").alias("base_rows"), F.sum("other").alias("other_rows"),
        F.sum(F.when(known, F.col("base"))).alias("base_n"), F.sum(F.when(known, F.col("other"))).alias("other_n"),
        F.percentile_approx("value", limits).alias("limits"),
    )
    values = counts.where(known).join(F.broadcast(features), ["feature"]).withColumn(
        "range", F.size(F.filter("limits", lambda limit: limit < F.col("value")))
    ).drop("limits")
    before = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = values.groupBy("feature", "range").agg(F.sum("base").alias("b"), F.sum("other").alias("o")).select(
        "feature", "range", F.coalesce(F.sum("b").over(before), F.lit(0)).alias("base_before"),
        F.coalesce(F.sum("o").over(before), F.lit(0)).alias("other_before"),
    )
    upto = Window.partitionBy("feature", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = values.join(offsets, ["feature", "range"]).select(
        "feature", (F.col("base") / F.col("base_n") - F.col("other") / F.col("other_n")).alias("gap"),
        ((F.col("base_before") + F.sum("base").over(upto)) / F.col("base_n")
         - (F.col("other_before") + F.sum("other").over(upto)) / F.col("other_n")).alias("cumulative_gap"),
    )
    shifts = running.groupBy("feature").agg(
        F.when(F.col("feature").isin(categories), F.sum(F.abs("gap")) / 2)
        .otherwise(F.max(F.abs("cumulative_gap"))).alias("shift")
    )
    return features.join(shifts, ["feature"], "left").select(
        "feature", (1 - F.coalesce("base_n", F.lit(0)) / F.col("base_rows")).alias("train_null_share"),
        (1 - F.coalesce("other_n", F.lit(0)) / F.col("other_rows")).alias("test_null_share"), "shift",
    )


def feature_drift_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How far each of the fifty model features has moved from the training weeks to
    the test week, to decide when to refit.  The value counts are stored first, so
    features are computed once."""
    rows = transaction_features(union_all(spark, data_dir))
    counts = split_value_counts(rows, S.MODEL_FEATURES, "train", "test")
    counts = write_table(counts, f"{out_dir or new_run_dir(spark, 'feature_drift_report')}/value_counts")
    return distribution_shift(counts, S.CATEGORICAL + S.FLAGS)
