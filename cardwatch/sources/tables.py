"""Typed transaction files and the split-tagged union of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch import schema as S
from cardwatch.functions.parse import parse_flag_text, parse_int_text


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def read_transactions(spark: SparkSession, path: str, with_label: bool = True) -> DataFrame:
    """Read a typed transaction table with the declared schema.

    Columns are matched by name, so a file holding extra or reordered columns
    still yields exactly the 25 source columns (and ``label``).
    """
    return spark.read.schema(S.transaction_schema(with_label)).parquet(path)


def read_keys(spark: SparkSession, path: str) -> DataFrame:
    """Read a key list (one ``txkey`` column)."""
    return spark.read.schema(S.key_schema()).parquet(path)


def read_transactions_csv(spark: SparkSession, path: str, missing_flag: bool = True) -> DataFrame:
    """Read headed transaction CSV files and cast each column by name.

    Every field is read as text, so a header in another column order still
    lands in the right column.  Numbers written as ``5.0`` parse as integers,
    amounts may have an exponent, flags are ``1``/``0``/``true``/``false``; a
    missing flag becomes ``missing_flag``.  Text is kept as it is, line breaks
    included; empty text and not-a-number amounts become null.  A ``label``
    column, when present, is kept as integer.
    """
    raw = spark.read.options(header=True, inferSchema=False, multiLine=True, escape='"').csv(path)
    cols = []
    for name, dtype in S.SOURCE_COLUMNS:
        if name not in raw.columns:
            cols.append(F.lit(None).cast(dtype).alias(name))
        elif isinstance(dtype, T.IntegerType):
            cols.append(parse_int_text(name).alias(name))
        elif isinstance(dtype, T.DoubleType):
            amount = F.col(name).try_cast("double")
            cols.append(F.when(~F.isnan(amount), amount).alias(name))
        elif isinstance(dtype, T.BooleanType):
            cols.append(parse_flag_text(name, missing_flag).alias(name))
        else:
            cols.append(F.nullif(F.col(name), F.lit("")).alias(name))
    if S.LABEL in raw.columns:
        cols.append(parse_int_text(S.LABEL).alias(S.LABEL))
    return raw.select(*cols)


def union_splits(frames: dict[str, DataFrame], split_col: str = S.SPLIT) -> DataFrame:
    """Stack inputs by column name and tag each row with its split name.

    A column missing from one input (such as the test file's ``label``) is
    null there.  Nothing is deduplicated.
    """
    tagged = [df.withColumn(split_col, F.lit(name)) for name, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
