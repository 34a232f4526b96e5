"""The raw text feed of later transactions.

The feed arrives as hourly CSV files whose 25 transaction fields are stored
as text exactly as delivered, next to the file name (``batch``), the line
within the file (``line_no``) and the arrival time (``ingest_ts``).  This
module turns that text into the typed transaction schema and checks each
line.  Everything is column expressions, so the same code serves batch and
streaming reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch import schema as S
from cardwatch.functions.parse import (
    FALSE_TEXT,
    TRUE_TEXT,
    clean_text,
    double_of,
    flag_of,
    int_of,
)

META = [name for name, _ in S.FEED_META]
# Failure reasons, in the order they are checked; a line gets the first.
REASONS = ["missing_key", "bad_day", "bad_time", "bad_value"]
MAX_IDENTIFIER_LENGTH = 64


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read stored feed lines with the declared text schema."""
    return spark.read.schema(S.feed_text_schema()).parquet(path)


def typed_field(name: str, text: Column, missing_flag: bool | None = True) -> Column:
    """Typed value of a feed field from its trimmed text; text that does not parse gives null."""
    dtype = S.SOURCE_TYPES[name]
    if name in S.IDENTIFIERS:
        return F.lower(text)
    if isinstance(dtype, T.IntegerType):
        return int_of(text)
    if isinstance(dtype, T.DoubleType):
        return double_of(text)
    if isinstance(dtype, T.BooleanType):
        return flag_of(text, missing_flag)
    return text


def conform_feed(feed: DataFrame, missing_flag: bool | None = True) -> DataFrame:
    """Cast every text field to its typed column by name, keeping every line."""
    trimmed = feed.select(*META, *[clean_text(n).alias(n) for n in S.SOURCE_NAMES])
    return trimmed.select(*META, *[typed_field(n, F.col(n), missing_flag).alias(n) for n in S.SOURCE_NAMES])


def check_feed(feed: DataFrame, missing_flag: bool | None = True) -> DataFrame:
    """Raw lines with a ``reason`` column and the typed fields side by side.

    Each field is trimmed once, then parsed once from the trimmed text (typed
    fields are prefixed ``t_``); the first failing check is then read from
    those columns:
    ``missing_key`` (no key), ``bad_day``/``bad_time`` (day or clock missing
    or not an integer), ``bad_value`` (any other field with text that does
    not parse as its type, or an identifier longer than 64 characters).
    The raw text stays for the quarantine table.
    """
    trimmed = feed.select(
        *META, *S.SOURCE_NAMES, *[clean_text(n).alias(f"c_{n}") for n in S.SOURCE_NAMES],
    )
    parsed = trimmed.select(
        "*", *[typed_field(n, F.col(f"c_{n}"), missing_flag).alias(f"t_{n}") for n in S.SOURCE_NAMES],
    )
    bad_value = F.lit(False)
    for n in S.SOURCE_NAMES:
        if n in ("locdt", "loctm"):
            continue
        given = F.col(f"c_{n}").isNotNull()
        if n in S.IDENTIFIERS:
            fails = given & (F.length(F.col(f"c_{n}")) > MAX_IDENTIFIER_LENGTH)
        elif n in S.FLAGS:
            fails = given & ~F.lower(F.col(f"c_{n}")).isin(*TRUE_TEXT, *FALSE_TEXT)
        else:
            fails = given & F.col(f"t_{n}").isNull()
        bad_value = bad_value | fails
    reason = (
        F.when(F.col("t_txkey").isNull(), F.lit("missing_key"))
        .when(F.col("t_locdt").isNull(), F.lit("bad_day"))
        .when(F.col("t_loctm").isNull(), F.lit("bad_time"))
        .when(bad_value, F.lit("bad_value"))
    )
    return parsed.select(
        *[F.col(m) for m in META], *[F.col(n) for n in S.SOURCE_NAMES], reason.alias("reason"),
        *[F.col(f"t_{n}") for n in S.SOURCE_NAMES],
    )


def passing_rows(checked: DataFrame) -> DataFrame:
    """Typed rows of checked lines that pass."""
    return checked.where(F.col("reason").isNull()).select(
        *[F.col(m) for m in META], *[F.col(f"t_{n}").alias(n) for n in S.SOURCE_NAMES]
    )


def failing_rows(checked: DataFrame) -> DataFrame:
    """Raw text and reason of checked lines that fail."""
    return checked.where(F.col("reason").isNotNull()).select(
        *[F.col(m) for m in META], F.col("reason"), *[F.col(n) for n in S.SOURCE_NAMES]
    )


def quarantine_schema() -> T.StructType:
    """Schema of ``failing_rows``."""
    text = S.feed_text_schema().fields
    return T.StructType([*text[:len(META)], T.StructField("reason", T.StringType()), *text[len(META):]])


def distinct_lines(feed: DataFrame) -> DataFrame:
    """One row per (batch, line_no); copies of a line are identical rows.

    An aggregation with map-side combining, so a line stored many times is
    reduced before the shuffle.
    """
    return feed.dropDuplicates(["batch", "line_no"])
