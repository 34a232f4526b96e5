"""Feed jobs against their SQL statements, and parser cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardwatch.functions.parse import parse_double_text, parse_flag_text, parse_int_text
from cardwatch.plans import feed_queries as Q

FEED_QUERIES = ["conform_schema", "ingest_feed", "feed_quarantine_report", "late_feed_rows", "upsert_feed",
                "refit_training_set"]


def test_quarantine_and_passing_lines_cover_every_distinct_line(spark, odd):
    failing = Q.feed_quarantine_report(spark, odd).agg(F.sum("lines")).first()[0] or 0
    passing = Q.passing_feed_rows(spark, odd).count()
    distinct = Q.read_raw_feed(spark, odd).select("batch", "line_no").distinct().count()
    assert failing + passing == distinct


def test_upsert_is_idempotent(spark, odd):
    from cardwatch.sources.tables import read_transactions, table_path

    store = read_transactions(spark, table_path(odd, "txn_private"), with_label=False)
    feed = Q.passing_feed_rows(spark, odd)
    once = Q.upsert(store, feed)
    twice = Q.upsert(once.drop("source", "version_ts"), feed)
    a = sorted(map(tuple, once.drop("source", "version_ts").collect()), key=repr)
    b = sorted(map(tuple, twice.drop("source", "version_ts").collect()), key=repr)
    assert a == b


def test_parsers_on_delivered_spellings(spark):
    # Made-up field texts covering the spellings a feed delivers.
    texts = ["5", "5.0", " 5", "", "nan", "NaN", "-3", "+2", "5.5", "M12", "12,50", "abc",
             "５", "1", "0", "1.0", "0.0", "True", "false", "Y", "yes", "2", "-1", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = df.select(
        "t", parse_int_text("t").alias("i"), parse_double_text("t").alias("d"),
        parse_flag_text("t").alias("f"),
    ).collect()
    got = {r.t: (r.i, r.d, r.f) for r in out}
    assert got["5"] == (5, 5.0, None)
    assert got["5.0"] == (5, 5.0, None)
    assert got[" 5"] == (5, 5.0, None)
    assert got[""] == (None, None, True)
    assert got["nan"] == (None, None, True) and got["NaN"] == (None, None, True)
    assert got["-3"][0] == -3 and got["+2"][0] == 2
    assert got["5.5"] == (None, 5.5, None)
    assert got["M12"] == (None, None, None)
    assert got["12,50"] == (None, None, None)
    assert got["５"] == (None, None, None)
    assert got["1"][2] is True and got["0"][2] is False
    assert got["1.0"][2] is True and got["0.0"][2] is False
    assert got["True"][2] is True and got["false"][2] is False
    assert got["Y"][2] is None and got["yes"][2] is None and got["2"][2] is None and got["-1"][2] is None
    assert got[None] == (None, None, True)


def test_csv_amounts_with_exponents_and_odd_text(spark, tmp_path):
    """Made-up rows: header order, exponents, line breaks and quotes in text."""
    from cardwatch.sources.tables import read_transactions_csv

    path = tmp_path / "odd.csv"
    path.write_text('conam,mchno,txkey,csmam,ecfg\n1.0E7," a ""b"",\nc ",k1,NaN,\n12345678.25,,k2,5,false\n')
    rows = {r.txkey: r for r in read_transactions_csv(spark, str(path)).collect()}
    assert (rows["k1"].conam, rows["k1"].mchno, rows["k1"].csmam, rows["k1"].ecfg) == (1e7, ' a "b",\nc ', None, True)
    assert (rows["k2"].conam, rows["k2"].mchno, rows["k2"].csmam, rows["k2"].ecfg) == (12345678.25, None, 5.0, False)
