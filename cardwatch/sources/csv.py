"""Prediction files: headed CSV folders of ``txkey,pred``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PREDICTION_SCHEMA = T.StructType(
    [T.StructField("txkey", T.StringType(), True), T.StructField("pred", T.IntegerType(), True)]
)


def write_predictions(df: DataFrame, path: str, key: str = "txkey", pred: str = "pred") -> None:
    """Write ``key,pred`` as headed CSV with integer ``pred`` to a new folder.

    Spark writes a folder of part files, one per partition, in parallel.
    Nulls are written as empty fields.
    """
    (
        df.select(df[key].cast("string").alias("txkey"), df[pred].cast("int").alias("pred"))
        .write.option("header", True)
        .csv(path)
    )


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read a prediction folder back with declared types."""
    return spark.read.option("header", True).schema(PREDICTION_SCHEMA).csv(path)
