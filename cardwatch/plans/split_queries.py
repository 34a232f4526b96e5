"""Jobs on split membership, key sets and labels.

They define which transactions are trained on, validated or scored, always
by key: labels and key lists are matched with joins, never by row position.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schema as S
from cardwatch.operators import relational as R
from cardwatch.operators.cleaning import drop_incomplete
from cardwatch.operators.splits import assign_roles, labelled, restore_labels as put_back
from cardwatch.plans.transactions import SPLIT_TABLES, KEYS_TABLE, load_inputs, masked_union, union_all
from cardwatch.sources.tables import union_splits as stack

KEYS = [S.SPLIT, S.KEY]


def union_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three files stacked by column name with a split tag; every row kept."""
    return union_all(spark, data_dir)


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct keys of each input file with how often each occurs there."""
    inputs = load_inputs(spark, data_dir)
    sources = {
        SPLIT_TABLES["train"]: inputs.train,
        SPLIT_TABLES["val"]: inputs.val,
        SPLIT_TABLES["test"]: inputs.test,
        KEYS_TABLE: inputs.val_keys,
    }
    parts = [
        R.distinct_keys(df.select(S.KEY), S.KEY, "occurrences").select(
            F.lit(name).alias("source"), S.KEY, F.col("occurrences").cast("long")
        )
        for name, df in sources.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def keep_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose key is in the validation key list."""
    inputs = load_inputs(spark, data_dir)
    rows = inputs.union().drop(S.LABEL)
    return R.keep_keys(rows, inputs.val_keys, S.KEY)


def drop_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose key is not in the validation key list."""
    inputs = load_inputs(spark, data_dir)
    rows = inputs.union().drop(S.LABEL)
    return R.drop_keys(rows, inputs.val_keys.where(F.col(S.KEY).isNotNull()), S.KEY)


def mask_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation labels hidden and kept aside as ``held_label``."""
    return masked_union(load_inputs(spark, data_dir)).select(*KEYS, S.LABEL, "held_label")


def split_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each row still has a label once validation labels are hidden."""
    rows = masked_union(load_inputs(spark, data_dir))
    return rows.select(*KEYS, labelled(S.LABEL).alias("labelled"))


def restore_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out validation labels put back by key after the training-row drop."""
    inputs = load_inputs(spark, data_dir)
    rows = drop_incomplete(masked_union(inputs), ["mcc", "stocn"], F.col(S.SPLIT) == "train")
    held = inputs.val.select(S.KEY, S.LABEL).where(F.col(S.LABEL).isNotNull())
    out = put_back(rows.drop("held_label"), held, S.KEY, S.LABEL, where=F.col(S.SPLIT) != "test")
    return out.select(*KEYS, S.LABEL)


def assign_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelling role of each row: train, val, test or unused."""
    inputs = load_inputs(spark, data_dir)
    rows = inputs.union()
    out = assign_roles(rows, inputs.train_keys(), inputs.val_keys, S.KEY, S.LABEL, "role")
    return out.select(F.col(S.SPLIT).alias("source"), S.KEY, "role")


def feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation rows projected to key, split, the 20
    non-identifier source columns and label."""
    inputs = load_inputs(spark, data_dir)
    rows = stack({"train": inputs.train, "val": inputs.val})
    return rows.select(*KEYS, *S.SOURCE_FEATURES, S.LABEL)


def merge_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled training and validation rows as one set for the second fit."""
    inputs = load_inputs(spark, data_dir)
    rows = stack({"train": inputs.train, "val": inputs.val})
    return rows.where(labelled(S.LABEL)).select(*S.SOURCE_NAMES, S.LABEL, S.SPLIT)

