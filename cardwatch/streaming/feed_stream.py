"""Structured Streaming over landed feed files.

The feed lands as Parquet files in a folder, one or more hourly batches per
file, in arrival order.  Each job reads that folder with ``readStream`` and
keeps its progress in a checkpoint folder, so a stopped job restarts where it
left off without losing or repeating rows.  A micro-batch takes waiting files up
to a size, not a number, so many small files cost no more than a few large ones.

* ``first_copies`` keeps one row per (batch, line_no), however late a line or its copy arrives. The
  lines stored so far take the place of streaming state, so no watermark drops a late line.
* ``ingest_stream`` validates each line and, per micro-batch, writes passing
  rows and quarantined lines to folders named by the batch id.  A retried
  batch keeps what its first try finished, so no row is written twice.
* ``latest_rows`` reads back the latest version of each transaction, from which
  running totals are taken.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardwatch import schema as S
from cardwatch.plans.feed_queries import latest_versions
from cardwatch.session import attempt, finished, written
from cardwatch.sources import feed as FD

LINE_SCHEMA = T.StructType([T.StructField("batch", T.StringType()), T.StructField("line_no", T.LongType())])
# Size of the files that one micro-batch takes when no number of files is given.
BYTES_PER_TRIGGER = 128 * 1024 * 1024


def read_feed_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The landed feed as a stream of raw text rows; a micro-batch takes ``files_per_trigger`` files,
    or by default as many as make up ``BYTES_PER_TRIGGER``."""
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    return spark.readStream.schema(S.feed_text_schema()).option(*limit).parquet(landing_dir)


def store_once(rows: DataFrame, root: str, batch_id: int) -> None:
    """Write a micro-batch's rows under ``root``, unless an earlier try has finished it."""
    folder = f"{root}/batch_id={batch_id}"
    if not finished(rows.sparkSession, f"{folder}/try-*"):
        rows.write.parquet(attempt(f"{folder}/try"))


def read_stored(spark: SparkSession, root: str, schema: T.StructType, leave_out: int | None = None) -> DataFrame:
    """The rows of all finished micro-batches under ``root``, but for the one to leave out."""
    folders = [f for f in finished(spark, f"{root}/batch_id=*/try-*") if f"/batch_id={leave_out}/" not in f]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def first_copies(batch: DataFrame, batch_id: int, *tables: str) -> DataFrame:
    """The lines of a micro-batch that no earlier one stored, one row per (batch, line_no).

    ``tables`` hold the stored lines in a folder per micro-batch. Only lines between the first and
    last file name in this micro-batch are read, and its own folders are left out, so a retried
    micro-batch gives the same rows. A stream starts with adaptive execution off; here it is
    turned on, so that a small micro-batch runs in few tasks and writes few files."""
    batch.sparkSession.conf.set("spark.sql.adaptive.enabled", True)
    names = batch.agg(F.min("batch").alias("first"), F.max("batch").alias("last")).first()
    stored = reduce(DataFrame.unionByName, [read_stored(batch.sparkSession, t, LINE_SCHEMA, batch_id) for t in tables])
    stored = stored.where(F.col("batch").between(names["first"], names["last"]))
    fresh = batch.dropDuplicates(["batch", "line_no"]).join(stored, ["batch", "line_no"], "left_anti")
    return fresh.select(batch.columns)


def run_to_end(query: StreamingQuery) -> None:
    """Process everything available, then stop; re-raise a failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def dedup_to_files(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                   files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landed feed's first copies into Parquet, a folder per micro-batch, and read it back."""
    def write(batch: DataFrame, batch_id: int) -> None:
        store_once(first_copies(batch, batch_id, out_dir), out_dir, batch_id)

    q = (
        read_feed_stream(spark, landing_dir, files_per_trigger)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return read_stored(spark, out_dir, S.feed_text_schema())


def batch_writer(out_dir: str):
    """The function that stores a micro-batch's first copies as typed rows and quarantined lines.

    The checked lines are stored first, so each line is parsed once. Cached instead, they would stay in
    as many parts as a shuffle has, and each part would add a file to both tables in every micro-batch."""
    rows, quarantine = f"{out_dir}/feed_rows", f"{out_dir}/quarantine"

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = written(FD.check_feed(first_copies(batch, batch_id, rows, quarantine)), "checked_lines")
        store_once(FD.passing_rows(checked), rows, batch_id)
        store_once(FD.failing_rows(checked), quarantine, batch_id)

    return write


def ingest_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                  files_per_trigger: int | None = None) -> None:
    """Stream the landed feed into the typed table and the quarantine table.

    Runs until the files present at start are processed.  Call again after a
    stop, with the same folders, to resume.
    """
    q = (
        read_feed_stream(spark, landing_dir, files_per_trigger)
        .writeStream.foreachBatch(batch_writer(out_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)


def read_ingested(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The typed rows and quarantined lines written by ``ingest_stream``."""
    rows = read_stored(spark, f"{out_dir}/feed_rows", S.typed_feed_schema())
    quarantine = read_stored(spark, f"{out_dir}/quarantine", FD.quarantine_schema())
    return rows, quarantine


def latest_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each transaction's latest version among the rows that ``ingest_stream`` has stored so far.

    An aggregate over the stored table: exact however late or often a version arrives, and no
    version is held in streaming state."""
    return latest_versions(read_ingested(spark, out_dir)[0])
