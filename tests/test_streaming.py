"""Streaming deduplication of late and repeated feed lines."""

from __future__ import annotations

from datetime import datetime

from cardwatch import schema as S
from cardwatch.session import finished
from cardwatch.streaming import feed_stream as FS


def test_late_lines_stay_and_late_copies_do_not_double(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))

    def land(*lines):
        rows = [{"batch": b, "line_no": n, "ingest_ts": datetime(2025, 5, day)} for b, n, day in lines]
        rows = [tuple(r.get(c) for c in S.feed_text_schema().names) for r in rows]
        spark.createDataFrame(rows, S.feed_text_schema()).coalesce(1).write.mode("append").parquet(landing)

    def lines():
        found = FS.dedup_to_files(spark, landing, out, checkpoint)
        return sorted((r.batch, r.line_no) for r in found.collect())

    land(("a", 2, 10), ("a", 2, 10), ("a", 3, 10))
    land(("b", 2, 12))
    assert lines() == [("a", 2), ("a", 3), ("b", 2)]
    land(("c", 2, 8), ("a", 3, 10))
    assert lines() == [("a", 2), ("a", 3), ("b", 2), ("c", 2)]


def test_a_retried_micro_batch_is_stored_once(spark, tmp_path):
    rows = spark.createDataFrame([("a", 2), ("a", 3)], FS.LINE_SCHEMA)
    root = str(tmp_path / "lines")
    for batch_id in (0, 0, 1):
        FS.store_once(rows, root, batch_id)
    assert FS.read_stored(spark, root, FS.LINE_SCHEMA).count() == 4
    assert FS.read_stored(spark, root, FS.LINE_SCHEMA, leave_out=1).count() == 2

def test_many_small_files_take_one_micro_batch(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    names = S.feed_text_schema().names
    rows = [tuple({"batch": f"f{i}", "line_no": 2, "ingest_ts": datetime(2025, 5, 1)}.get(c) for c in names) for i in range(6)]
    spark.createDataFrame(rows, S.feed_text_schema()).repartition(6, "batch").write.parquet(landing)
    files = len(spark.read.parquet(landing).inputFiles())
    assert files > 1
    FS.ingest_stream(spark, landing, out, checkpoint)
    # The lines have no key, so all of them are quarantined, in one folder.
    assert len(finished(spark, f"{out}/quarantine/batch_id=*/try-*")) == 1
    assert FS.read_ingested(spark, out)[1].count() == 6


def test_a_small_micro_batch_adds_one_file_to_each_table(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    names = S.feed_text_schema().names
    # Made-up lines: those without a key are quarantined.
    lines = [{"batch": "a", "line_no": n, "ingest_ts": datetime(2025, 5, 1), "txkey": f"k{n}" if n % 2 else None,
              "locdt": "60", "loctm": "91730"} for n in range(80)]
    spark.createDataFrame([tuple(r.get(c) for c in names) for r in lines], S.feed_text_schema()).write.parquet(landing)
    FS.ingest_stream(spark, landing, out, checkpoint)
    for table in FS.read_ingested(spark, out):
        assert table.count() == 40
        assert len(table.inputFiles()) == 1
