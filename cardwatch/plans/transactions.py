"""The transaction preset: load, clean and featurize the three files together.

``load_inputs`` reads the labelled training file, the labelled validation
file, the unlabelled test file and the validation key list with declared
schemas.  ``clean`` applies the cleaning steps in their fixed order over all
three files at once, with validation labels held out, and ``featurize`` adds
the thirty behavioural features.  Features use later rows of the same card or
holder, so they suit retrospective batch scoring, not point-in-time serving.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schema as S
from cardwatch.operators import cleaning as C
from cardwatch.operators.features import transaction_features
from cardwatch.operators.relational import mode_table
from cardwatch.operators.splits import mask_labels, restore_labels
from cardwatch.sources.tables import read_keys, read_transactions, table_path, union_splits

# File names of the inputs, by split.
SPLIT_TABLES = {"train": "txn_train", "val": "txn_public", "test": "txn_private"}
KEYS_TABLE = "public_keys"
FEED_TABLE = "txn_feed"
OUTCOMES_TABLE = "txn_outcomes"
OUTPUT_COLUMNS = S.SOURCE_NAMES + [S.LABEL, S.SPLIT]


@dataclass
class Inputs:
    """The typed inputs of one run."""

    train: DataFrame
    val: DataFrame
    test: DataFrame
    val_keys: DataFrame

    def union(self) -> DataFrame:
        """All three files stacked by name, tagged 'train', 'val' or 'test'."""
        return union_splits({"train": self.train, "val": self.val, "test": self.test}).select(
            *OUTPUT_COLUMNS
        )

    def train_keys(self) -> DataFrame:
        return self.train.select(S.KEY).distinct()

    def file_val_keys(self) -> DataFrame:
        return self.val.select(S.KEY).distinct()


def load_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Read the three transaction files and the key list with declared schemas."""
    return Inputs(
        train=read_transactions(spark, table_path(data_dir, SPLIT_TABLES["train"])),
        val=read_transactions(spark, table_path(data_dir, SPLIT_TABLES["val"])),
        test=read_transactions(spark, table_path(data_dir, SPLIT_TABLES["test"]), with_label=False),
        val_keys=read_keys(spark, table_path(data_dir, KEYS_TABLE)),
    )


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split-tagged union of the three files, values as given."""
    return load_inputs(spark, data_dir).union()


def masked_union(inputs: Inputs) -> DataFrame:
    """The union with validation labels moved to ``held_label``."""
    return mask_labels(inputs.union(), F.col(S.SPLIT) == "val")


def clean(rows: DataFrame, lookup_dir: str, held: DataFrame | None = None, seed: int = 0) -> DataFrame:
    """Clean the split-tagged union in the fixed order.

    ``rows`` carries masked labels (validation labels null); ``held`` is the
    table of held-out (``txkey``, ``label``) restored after cleaning.

    1. merchant categories seen fewer than 2000 times become -1;
    2. cities with under a fifth of their country's rows become ``-stocn - 1``;
    3. labelled training rows missing category or country are dropped;
    4. missing status codes become -1;
    5. missing payment types take the mode of the remaining rows;
    6. missing currency codes, then cities, take their country's mode;
    7. missing entry modes take a seeded draw from 4, 5 and 8;
    8. missing flags become true.

    Rare codes and modes are aggregated first and stored under ``lookup_dir``.
    The planner sees how small they are and broadcasts them, so the
    transactions themselves are never shuffled by category, city or country.
    Dropping before recoding keeps the same rows, since recoding never turns a
    value null.
    """
    rare_mcc = write_table(C.rare_values(rows, "mcc", S.RARE_MCC_MIN_COUNT), f"{lookup_dir}/rare_mcc")
    rare_city = write_table(C.rare_pairs(rows, "scity", "stocn", S.RARE_CITY_MIN_SHARE), f"{lookup_dir}/rare_city")
    labelled = (F.col(S.SPLIT) == "train") & F.col(S.LABEL).isNotNull()
    kept = C.drop_incomplete(rows, ["mcc", "stocn"], labelled)
    cities = C.recode_pairs(kept.select("stocn", "scity"), "scity", "stocn", rare_city)
    payment = write_table(mode_table(kept, "hcefg"), f"{lookup_dir}/payment_mode")
    currency = write_table(mode_table(kept, "csmcu", "stocn"), f"{lookup_dir}/currency_mode")
    city = write_table(mode_table(cities, "scity", "stocn"), f"{lookup_dir}/city_mode")

    out = C.recode_values(kept, "mcc", rare_mcc, S.RARE_MCC)
    out = C.recode_pairs(out, "scity", "stocn", rare_city)
    out = C.fill_constant(out, {"stscd": S.MISSING_STATUS})
    out = C.fill_mode(out, "hcefg", payment)
    out = C.fill_group_mode(out, "csmcu", "stocn", currency)
    out = C.fill_group_mode(out, "scity", "stocn", city)
    out = C.fill_random(out, "etymd", S.ENTRY_MODE_CHOICES, S.KEY, seed)
    out = C.fill_flags(out, S.FLAGS, True)
    if held is not None:
        # Only validation rows are matched by key; the others keep their place.
        val = restore_labels(out.where(F.col(S.SPLIT) == "val"), held, S.KEY, S.LABEL)
        out = out.where(F.col(S.SPLIT) != "val").unionByName(val)
    return out.select(*OUTPUT_COLUMNS)


def clean_inputs(inputs: Inputs, lookup_dir: str, seed: int = 0) -> DataFrame:
    """Clean all three files together, holding validation labels out."""
    masked = masked_union(inputs)
    held = masked.where(F.col("held_label").isNotNull()).select(
        S.KEY, F.col("held_label").alias(S.LABEL)
    )
    return clean(masked.drop("held_label"), lookup_dir, held, seed)


def featurize(cleaned: DataFrame) -> DataFrame:
    """Add the thirty behavioural features to the cleaned rows."""
    return transaction_features(cleaned).select(*OUTPUT_COLUMNS, *S.DERIVED_FEATURES)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and read it back.

    Reading the written table cuts the lineage, so later steps and retries
    start from stored data.
    """
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
