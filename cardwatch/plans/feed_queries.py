"""Jobs on the raw text feed of later transactions.

The feed is conformed to the typed schema, lines stored twice are counted
once, and failing lines go to a quarantine table with their reason and raw
text.  Passing rows are merged into the store of transactions to be scored,
where a later version of a key replaces the earlier one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schema as S
from cardwatch.functions.time import week_end
from cardwatch.plans.transactions import FEED_TABLE, OUTCOMES_TABLE, SPLIT_TABLES, load_inputs, write_table
from cardwatch.session import new_run_dir
from cardwatch.sources import feed as FD
from cardwatch.sources.tables import read_table, read_transactions, table_path

# Day 0 of the relative day numbers, on the clock of ``ingest_ts``.
DAY_ZERO = "2025-03-01"
VERSION_ORDER = ["ingest_ts", "batch", "line_no"]


def read_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.read_feed(spark, table_path(data_dir, FEED_TABLE))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line cast to the typed schema; unparseable text becomes null."""
    return FD.conform_feed(read_raw_feed(spark, data_dir))


def checked_lines(feed: DataFrame) -> DataFrame:
    """Distinct feed lines with their failure reason and typed fields.

    Copies are dropped after the checks, so a filter on ``reason`` reads a
    finished column instead of repeating the parsing, and jobs that need
    typed fields only do not shuffle the raw text.
    """
    return FD.distinct_lines(FD.check_feed(feed))


def ingest(feed: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the typed table of passing lines and the quarantine table of
    failing ones under ``out_dir``; return both, read back.

    The checked lines are stored first, so each line is parsed once."""
    checked = write_table(checked_lines(feed), f"{out_dir}/checked")
    passing = write_table(FD.passing_rows(checked), f"{out_dir}/feed_rows")
    failing = write_table(FD.failing_rows(checked), f"{out_dir}/quarantine")
    return passing, failing


def ingest_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows of the distinct feed lines that pass validation."""
    path = out_dir or new_run_dir(spark, "ingest_feed")
    passing, _ = ingest(read_raw_feed(spark, data_dir), path)
    return passing


def passing_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passing typed feed rows, computed without writing."""
    return FD.passing_rows(checked_lines(read_raw_feed(spark, data_dir)))


def feed_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing distinct lines per file and first failing reason."""
    failing = FD.failing_rows(checked_lines(read_raw_feed(spark, data_dir)))
    return failing.groupBy("batch", "reason").agg(F.count(F.lit(1)).alias("lines"))


def arrival_day(ts: Column | str = "ingest_ts") -> Column:
    """Whole days from day 0 to the date of the arrival time."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_diff(F.to_date(c), F.lit(DAY_ZERO).cast("date")).cast("int")


def late_feed_rows(spark: SparkSession, data_dir: str, min_days: int = 2) -> DataFrame:
    """Feed rows that arrived ``min_days`` or more days after their transaction day."""
    rows = passing_feed_rows(spark, data_dir).withColumn("arrival_day", arrival_day())
    late = rows.withColumn("days_late", F.col("arrival_day") - F.col("locdt"))
    return late.where(F.col("days_late") >= min_days).select(
        "batch", "line_no", "txkey", "locdt", "arrival_day", "days_late"
    )


def latest_versions(rows: DataFrame, key: str = S.KEY, order: list[str] | None = None) -> DataFrame:
    """One row per key: the version with the greatest ``order`` struct.

    ``max_by`` is an aggregate, so a key delivered many times is reduced on
    the map side before the shuffle.
    """
    order = order or VERSION_ORDER
    cols = [c for c in rows.columns if c != key]
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    out = rows.groupBy(key).agg(best.alias("_v"))
    return out.select(key, *[F.col(f"_v.{c}").alias(c) for c in cols])


def upsert(store: DataFrame, updates: DataFrame, key: str = S.KEY) -> DataFrame:
    """Merge ``updates`` into ``store`` by key: the latest update replaces a
    stored row; keys not in the store are added.

    Store rows rank below every update; updates rank by arrival time, file
    and line.  Applying the same updates again changes nothing.
    """
    base = store.select(
        *S.SOURCE_NAMES, F.lit("private").alias("source"),
        F.lit(None).cast("timestamp_ntz").alias("version_ts"),
        F.lit(0).alias("_rank"), F.lit(None).cast("string").alias("batch"),
        F.lit(None).cast("long").alias("line_no"),
    )
    new = updates.select(
        *S.SOURCE_NAMES, F.lit("feed").alias("source"), F.col("ingest_ts").alias("version_ts"),
        F.lit(1).alias("_rank"), "batch", "line_no",
    )
    both = base.unionByName(new)
    merged = latest_versions(both, key, ["_rank", "version_ts", "batch", "line_no"])
    return merged.select(*S.SOURCE_NAMES, "source", "version_ts")


def upsert_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The scoring store after merging the passing feed rows into the test file."""
    store = read_transactions(spark, table_path(data_dir, SPLIT_TABLES["test"]), with_label=False)
    path = out_dir or new_run_dir(spark, "upsert_feed")
    merged = upsert(store, passing_feed_rows(spark, data_dir))
    return write_table(merged, f"{path}/store")


def daily_totals(latest: DataFrame, late_days: int = 3) -> DataFrame:
    """Per transaction day: rows and amount that are not late, and late rows."""
    late = (arrival_day() - F.col("locdt")) >= late_days
    return latest.groupBy("locdt").agg(
        F.count(F.when(~late, F.lit(1))).alias("txns"),
        F.coalesce(F.sum(F.when(~late, F.col("conam"))), F.lit(0.0)).alias("amount"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
    )


def card_week_velocity(latest: DataFrame) -> DataFrame:
    """Per card and week of the latest versions: transactions, amount and last arrival."""
    rows = latest.withColumn("week", week_end("locdt"))
    return rows.groupBy("cano", "week").agg(
        F.count(F.lit(1)).alias("txns"), F.sum("conam").alias("amount"),
        F.max("ingest_ts").alias("last_ingest_ts"),
    )


def refit_training_set(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The labelled transactions for the next refit, written as a table.

    Each transaction is its latest version: the feed's last one, else the row
    of the test, validation or training file.  Its label is what investigation
    found, else the label it was delivered with; a transaction without either
    is left out.  Versions and labels are both reduced by key before they are
    joined on it, so the join needs no further shuffle.
    """
    inputs = load_inputs(spark, data_dir)
    files = [("train", inputs.train), ("public", inputs.val), ("private", inputs.test)]
    versions = passing_feed_rows(spark, data_dir).select(
        *S.SOURCE_NAMES, *VERSION_ORDER, F.lit("feed").alias("source"), F.lit(len(files)).alias("_rank"))
    labels = read_table(spark, data_dir, OUTCOMES_TABLE).select(
        S.KEY, F.col(S.LABEL).cast("int").alias(S.LABEL), F.col("known_ts").alias("label_ts"),
        F.lit(len(files)).alias("_rank"))
    for rank, (name, rows) in enumerate(files):
        versions = versions.unionByName(rows.select(
            *S.SOURCE_NAMES, F.lit(name).alias("source"), F.lit(rank).alias("_rank")), allowMissingColumns=True)
        if S.LABEL in rows.columns:
            labels = labels.unionByName(
                rows.select(S.KEY, S.LABEL, F.lit(rank).alias("_rank")), allowMissingColumns=True)
    latest = latest_versions(versions, S.KEY, ["_rank", *VERSION_ORDER])
    known = latest_versions(labels.where(F.col(S.LABEL).isNotNull()), S.KEY, ["_rank", "label_ts"])
    refit = latest.join(known.drop("_rank"), [S.KEY]).select(*S.SOURCE_NAMES, S.LABEL, "source", "label_ts")
    return write_table(refit, f"{out_dir or new_run_dir(spark, 'refit_training_set')}/labelled")
