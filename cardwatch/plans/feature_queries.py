"""Feature jobs over the three transaction files as given.

Each job takes a Spark session and the folder holding the tables, reads
``txn_train``, ``txn_public`` and ``txn_private`` as one split-tagged table and
returns one row per transaction (keyed by ``split``, ``txkey``) with the named
features.  ``transaction_features`` runs on the cleaned table instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schema as S
from cardwatch.operators import features as FE
from cardwatch.operators.relational import attach
from cardwatch.plans.transactions import clean_inputs, featurize, load_inputs, union_all, write_table
from cardwatch.session import new_run_dir

KEYS = [S.SPLIT, S.KEY]


def card_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction: its week, seconds since the card's previous use that
    week, and the card's weekly lowest, highest and mean amount."""
    rows = FE.add_time_columns(union_all(spark, data_dir))
    cw = FE.card_week_table(rows).select("chid", "cano", "week", "cano_last_trans_locdt")
    rows = attach(rows, cw, ["chid", "cano", "week"])
    rows = FE.add_time_since_previous(rows)
    stats = rows.groupBy("cano", "week").agg(
        F.min("conam").alias("same_cano_week_separate_conam_min"),
        F.max("conam").alias("same_cano_week_separate_conam_max"),
        F.avg("conam").alias("same_cano_week_separate_conam_mean"),
    )
    rows = attach(rows, stats, ["cano", "week"])
    return rows.select(
        *KEYS, "week", "global_time", "cano_last_trans_locdt", "same_cano_week_separate_trans_diff",
        "same_cano_week_separate_conam_min", "same_cano_week_separate_conam_max",
        "same_cano_week_separate_conam_mean",
    )


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-period band, week end and absolute seconds of each transaction."""
    rows = FE.add_time_columns(union_all(spark, data_dir))
    return rows.select(*KEYS, "loctm_period", "week", "global_time")


def group_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per holder, merchant and week: first and last day in holder order, and rows."""
    rows = union_all(spark, data_dir)
    return FE.merchant_span_table(rows).select(
        "chid", "mchno", "week", F.col("locdt_head").alias("first_locdt"),
        F.col("locdt_tail").alias("last_locdt"), F.col("rows").cast("long"),
    )


def merchant_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction with its holder-merchant-week first and last day and span."""
    rows = FE.add_merchant_span(union_all(spark, data_dir))
    return rows.select(*KEYS, "locdt_head", "locdt_tail", "same_chid_mchno_separate_trans_locdt_diff")


def card_activity_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction with its card's first and last day in the holder's week."""
    rows = FE.add_card_activity_bounds(union_all(spark, data_dir))
    return rows.select(
        *KEYS, "cano_last_trans_locdt", "same_chid_cano_week_min_locdt",
        "diff_locdt_with_last_trans_cano", "diff_locdt_with_last_trans_week_cano",
    )


def card_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a holder's next card in the week starts after this card's last day."""
    rows = FE.add_card_handover(union_all(spark, data_dir))
    return rows.select(*KEYS, "next_card_min", "same_chid_cano_week_separate_trans_locdt_diff")


def _with_card_last_day(rows: DataFrame) -> DataFrame:
    rows = FE.add_time_columns(rows)
    cw = FE.card_week_table(rows).select("chid", "cano", "week", "cano_last_trans_locdt")
    return attach(rows, cw, ["chid", "cano", "week"])


def time_since_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds since the previous transaction of the same card and week."""
    rows = FE.add_time_since_previous(_with_card_last_day(union_all(spark, data_dir)))
    return rows.select(*KEYS, "same_cano_week_separate_trans_diff")


def merchant_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-based position of each transaction within its card and merchant."""
    rows = FE.add_merchant_sequence(_with_card_last_day(union_all(spark, data_dir)))
    return rows.select(*KEYS, "cano_mchno_index")


def frequency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction counts per card, card-merchant, card-week and holder-week."""
    rows = FE.add_frequency_features(union_all(spark, data_dir))
    return rows.select(
        *KEYS, "mcc_frequency_per_cano", "same_cano_mchno_separate_trade_number",
        "same_cano_week_separate_trade_number", "same_chid_week_separate_trade_number",
    )


def distinct_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cards per holder and distinct merchant categories per card."""
    rows = FE.add_distinct_features(union_all(spark, data_dir))
    return rows.select(*KEYS, "number_of_unique_cards_owned", "number_of_mcc_per_cano")


def amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest, highest and mean amount of the card per day and per week."""
    rows = FE.add_amount_features(union_all(spark, data_dir))
    return rows.select(
        *KEYS, "same_cano_locdt_separate_conam_min", "same_cano_locdt_separate_conam_max",
        "same_cano_locdt_separate_conam_mean", "same_cano_week_separate_conam_min",
        "same_cano_week_separate_conam_max", "same_cano_week_separate_conam_mean",
    )


def geo_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a city and a country per card, and distinct cities and countries."""
    rows = FE.add_geo_features(union_all(spark, data_dir))
    return rows.select(
        *KEYS, "same_cano_separate_city_count", "same_cano_separate_city_nunique",
        "same_cano_separate_country_count", "same_cano_separate_country_nunique",
    )


def described_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the card used the row's merchant category, city and country."""
    rows = FE.add_described_counts(union_all(spark, data_dir))
    return rows.select(*KEYS, "same_cano_mcc_count", "same_cano_city_count", "same_cano_country_count")


def transaction_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaned transactions of all three files with the thirty features.

    The cleaned table is written first, so the feature plan starts from
    stored rows; the feature table is written beside it.
    """
    path = out_dir or new_run_dir(spark, "transaction_features")
    cleaned = write_table(clean_inputs(load_inputs(spark, data_dir), f"{path}/lookups"), f"{path}/cleaned")
    return write_table(featurize(cleaned), f"{path}/features")


def card_velocity_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction: its card's count and amount over the 24 hours before it, for scoring at
    that moment."""
    rows = FE.add_time_columns(union_all(spark, data_dir)).select(*KEYS, "cano", "global_time", "conam")
    return FE.add_card_velocity(rows).select(*KEYS, "txns_24h", "amount_24h")
