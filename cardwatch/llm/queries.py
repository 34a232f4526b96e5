"""Jobs (spark, data_dir) that apply the package's operators to whole tables.

``data_dir`` holds documents, labels and embeddings as Parquet. Vocabulary files are read from the
folder in the environment variable TOKENIZER_DIR unless a job is given another one."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .merkle import folded, prove_rows, row_digest
from .mixing import mix_report
from .near_copies import near_copy_groups
from .passages import repeated_passages
from .quality_rules import quality_verdicts
from .shared_shingles import similar_groups
from .site_quality import fit_quality, site_quality
from .text import held_out
from .tokens import pack_documents, token_report
from .toxicity import fit_toxicity, score_toxicity
from .vector_search import quantised, top_matches
from .whitening import whiten, whole_numbers


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    checkpoint_root(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _vocabulary(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, with its toxic passages; learned from ``labels``."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages",
    )


def site_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document from its text and its site, and whether to keep it."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    return site_quality(docs, fit_quality(docs, labels))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near copies that it belongs to."""
    return near_copy_groups(_table(spark, data_dir, "documents"), shingle=3, radius=2)


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all others."""
    vectors = quantised(_table(spark, data_dir, "embeddings"))
    return top_matches(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as power-of-two training sequences, each with a checksum of its ids."""
    pieces = pack_documents(_table(spark, data_dir, "documents"), _vocabulary(tokenizers, "byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"),
    )


def document_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 2048 tokens."""
    return token_report(_table(spark, data_dir, "documents"), _vocabulary(tokenizers, "word_bpe_49k.json"), 2048)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of broken text in each document and whether to keep it."""
    return quality_verdicts(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    return mix_report(_table(spark, data_dir, "documents"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that stand earlier in the same or an earlier document already."""
    return repeated_passages(_table(spark, data_dir, "documents"))


def row_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proof of each document's place in the dataset's Merkle tree, and whether a copy still passes.

    Half of the documents are checked in a copy that has lost its line breaks."""
    docs = _table(spark, data_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    copy = F.when(damaged & F.contains("text", F.lit("\n")), row_digest(*fields, F.translate("text", "\n", "")))
    leaves = docs.select("doc_id", "source", row_digest(*fields, F.col("text")).alias("leaf"), copy.alias("copy"))
    siblings = F.flatten(F.transform("siblings", lambda s: F.array(s.before, s.after)))
    return prove_rows(leaves).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        folded(F.coalesce("copy", "leaf"), F.col("siblings")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the 32 leading components, scaled to variance 1."""
    return whiten(whole_numbers(_table(spark, data_dir, "embeddings")), components=32)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their five-word shingles; the first of each is kept."""
    groups = similar_groups(_table(spark, data_dir, "documents"), width=5, percent=85)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
