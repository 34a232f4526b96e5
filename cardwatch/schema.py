"""Column roles and typed schemas of card transactions.

The 25 source columns of a transaction file, in file order, with the types the
typed tables carry.  Only the presets in ``cardwatch.plans`` rely on these
names; the operators take column names as arguments.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 25 transaction columns in file order, with their typed Spark types.
SOURCE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("txkey", T.StringType()),
    ("locdt", T.IntegerType()),
    ("loctm", T.IntegerType()),
    ("chid", T.StringType()),
    ("cano", T.StringType()),
    ("contp", T.IntegerType()),
    ("etymd", T.IntegerType()),
    ("mchno", T.StringType()),
    ("acqic", T.StringType()),
    ("mcc", T.IntegerType()),
    ("conam", T.DoubleType()),
    ("ecfg", T.BooleanType()),
    ("insfg", T.BooleanType()),
    ("iterm", T.DoubleType()),
    ("bnsfg", T.BooleanType()),
    ("flam1", T.DoubleType()),
    ("stocn", T.IntegerType()),
    ("scity", T.IntegerType()),
    ("stscd", T.IntegerType()),
    ("ovrlt", T.BooleanType()),
    ("flbmk", T.BooleanType()),
    ("hcefg", T.IntegerType()),
    ("csmcu", T.IntegerType()),
    ("csmam", T.DoubleType()),
    ("flg_3dsmk", T.BooleanType()),
]

SOURCE_NAMES: list[str] = [name for name, _ in SOURCE_COLUMNS]
SOURCE_TYPES: dict[str, T.DataType] = dict(SOURCE_COLUMNS)

KEY = "txkey"
LABEL = "label"
SPLIT = "split"

# Identifiers: group keys only, never model features.
IDENTIFIERS = ["txkey", "chid", "cano", "mchno", "acqic"]
# Integer-coded categories.
CATEGORICAL = ["contp", "etymd", "mcc", "stocn", "scity", "stscd", "hcefg", "csmcu"]
# Yes/no flags.
FLAGS = ["ecfg", "insfg", "bnsfg", "ovrlt", "flbmk", "flg_3dsmk"]
# Plain numeric source columns.
NUMERIC = ["locdt", "loctm", "conam", "iterm", "flam1", "csmam"]
INTEGER_COLUMNS = [n for n, t in SOURCE_COLUMNS if isinstance(t, T.IntegerType)]
DOUBLE_COLUMNS = [n for n, t in SOURCE_COLUMNS if isinstance(t, T.DoubleType)]

# The 20 source columns that may enter a model, in file order.
SOURCE_FEATURES = [n for n in SOURCE_NAMES if n not in IDENTIFIERS]

# The 30 derived behavioural features, in the order the preset adds them.
DERIVED_FEATURES = [
    "loctm_period",
    "week",
    "locdt_head",
    "locdt_tail",
    "same_chid_mchno_separate_trans_locdt_diff",
    "cano_last_trans_locdt",
    "same_chid_cano_week_min_locdt",
    "next_card_min",
    "same_chid_cano_week_separate_trans_locdt_diff",
    "diff_locdt_with_last_trans_cano",
    "diff_locdt_with_last_trans_week_cano",
    "global_time",
    "same_cano_week_separate_trans_diff",
    "number_of_unique_cards_owned",
    "number_of_mcc_per_cano",
    "mcc_frequency_per_cano",
    "same_cano_mchno_separate_trade_number",
    "same_cano_week_separate_trade_number",
    "same_chid_week_separate_trade_number",
    "same_cano_locdt_separate_conam_min",
    "same_cano_locdt_separate_conam_max",
    "same_cano_locdt_separate_conam_mean",
    "same_cano_week_separate_conam_min",
    "same_cano_week_separate_conam_max",
    "same_cano_week_separate_conam_mean",
    "same_cano_separate_city_count",
    "same_cano_separate_city_nunique",
    "same_cano_separate_country_count",
    "same_cano_separate_country_nunique",
    "cano_mchno_index",
]

MODEL_FEATURES = SOURCE_FEATURES + DERIVED_FEATURES

# Reserved values.
RARE_MCC = -1  # merchant category seen too rarely
MISSING_STATUS = -1  # status code not given
SENTINEL = -888  # numeric feature missing at scoring time
ENTRY_MODE_CHOICES = [4, 5, 8]  # draws for a missing entry mode
RARE_MCC_MIN_COUNT = 2000
RARE_CITY_MIN_SHARE = 0.2

# The feed's extra columns.
FEED_META = [("batch", T.StringType()), ("line_no", T.LongType()), ("ingest_ts", T.TimestampNTZType())]


def transaction_schema(with_label: bool = True) -> T.StructType:
    """Typed schema of a transaction file, optionally with its ``label``."""
    fields = [T.StructField(n, t, True) for n, t in SOURCE_COLUMNS]
    if with_label:
        fields.append(T.StructField(LABEL, T.IntegerType(), True))
    return T.StructType(fields)


def key_schema() -> T.StructType:
    """Schema of a key list such as the validation keys."""
    return T.StructType([T.StructField(KEY, T.StringType(), True)])


def feed_text_schema() -> T.StructType:
    """Schema of the raw feed: file, line, arrival time and 25 text fields."""
    fields = [T.StructField(n, t, True) for n, t in FEED_META]
    fields += [T.StructField(n, T.StringType(), True) for n in SOURCE_NAMES]
    return T.StructType(fields)


def typed_feed_schema() -> T.StructType:
    """Schema of conformed feed rows: file, line, arrival time and 25 typed fields."""
    fields = [T.StructField(n, t, True) for n, t in FEED_META]
    fields += [T.StructField(n, t, True) for n, t in SOURCE_COLUMNS]
    return T.StructType(fields)
