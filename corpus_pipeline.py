"""From raw documents to training sequences, in stages that are each written as Parquet.

Every stage takes (spark, docs, data_dir), where docs is what the stage before it kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.mixing import mixed_documents
from cardwatch.llm.near_copies import near_copy_groups
from cardwatch.llm.passages import without_repeats
from cardwatch.llm.site_quality import fit_quality, site_quality
from cardwatch.llm.tokens import pack_documents
from cardwatch.session import checkpoint_root, new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts."""
    checkpoint_root(spark)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    rejected = site_quality(docs, fit_quality(docs, labels)).where(~F.col("kept")).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document of smallest id of each group of near copies."""
    checkpoint_root(spark)
    groups = near_copy_groups(docs, shingle=3, radius=2)
    firsts = groups.where("doc_id = component_id").select("doc_id")
    return docs.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with only the first copy of each repeated passage."""
    checkpoint_root(spark)
    return without_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often, and as far, as the weighted mix of sources takes them."""
    checkpoint_root(spark)
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix as power-of-two sequences of token ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", one_of_each),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir`` and return the packed sequences."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
