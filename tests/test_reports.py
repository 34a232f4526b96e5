"""Report, key and split jobs against SQL statements or brute-force pandas."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from cardwatch import schema as S
from cardwatch.plans import query_sql
from cardwatch.plans import report_queries as RQ
from cardwatch.plans import split_queries as SQ
from cardwatch.plans.transactions import union_all
from tests.compare import assert_same_rows

SPLIT_QUERIES = [
    "union_splits", "distinct_keys", "keep_keys", "drop_keys", "mask_labels", "split_labelled",
    "restore_labels", "assign_splits", "feature_frame", "merge_training_sets",
]
REPORT_QUERIES = [
    "label_balance", "merchant_fraud_rate", "country_fraud_rate", "period_fraud_profile",
    "key_overlap_audit", "fraud_burst_cards", "shared_card_holders", "linked_card_components",
    "compromise_points",
]


@pytest.mark.parametrize("name", REPORT_QUERIES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_query_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(RQ, name)(spark, data_dir), query_sql(name), data_dir)


def test_keep_and_drop_keys_partition_the_rows(spark, odd):
    kept = SQ.keep_keys(spark, odd).count()
    dropped = SQ.drop_keys(spark, odd).count()
    assert kept + dropped == SQ.union_splits(spark, odd).count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_null_profile_matches_pandas(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {(r.table_name, r.column_name): (r.rows, r.nulls) for r in RQ.null_profile(spark, data_dir).collect()}
    want = {}
    for name in ["txn_train", "txn_public", "txn_private", "public_keys", "txn_feed"]:
        pdf = pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))
        for c in pdf.columns:
            want[(name, c)] = (len(pdf), int(pdf[c].isna().sum()))
    assert got == want


def _all_rows(data_dir):
    parts = [pd.read_parquet(os.path.join(data_dir, f"{n}.parquet")) for n in ["txn_train", "txn_public", "txn_private"]]
    return pd.concat(parts, ignore_index=True)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_cards_within_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = _all_rows(data_dir).groupby("mchno")["cano"].agg(["size", "nunique"])
    got = RQ.approx_distinct_cards_per_merchant(spark, data_dir).toPandas().set_index("mchno")
    assert len(got) == len(exact)
    for m, row in exact.iterrows():
        est = got.loc[m]
        assert est["rows"] == row["size"]
        if row["nunique"] <= 100:
            assert est["approx_cards"] == row["nunique"]
        else:
            assert abs(est["approx_cards"] - row["nunique"]) <= 0.05 * row["nunique"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_quantiles_rank_within_one_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = _all_rows(data_dir)
    got = RQ.approx_amount_quantiles(spark, data_dir).toPandas()
    assert len(got) == rows["mcc"].nunique(dropna=False)
    for rec in got.itertuples():
        grp = rows[rows["mcc"].isna()] if pd.isna(rec.mcc) else rows[rows["mcc"] == rec.mcc]
        vals = sorted(grp["conam"])
        n = len(vals)
        assert rec.rows == n
        for q, v in [(0.5, rec.p50), (0.9, rec.p90), (0.99, rec.p99)]:
            target = math.ceil(q * n)
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo - 0.01 * n - 1e-9 <= target <= hi + 0.01 * n + 1e-9
        assert rec.p50 <= rec.p90 <= rec.p99


def test_drift_report_covers_every_feature(spark, odd):
    rows = {r.feature: r for r in RQ.feature_drift_report(spark, odd).collect()}
    assert set(rows) == set(S.MODEL_FEATURES)
    assert all(r.shift is None or 0 <= r.shift <= 1 for r in rows.values())
    assert rows["locdt"].shift == pytest.approx(1)  # test days come after all training days


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distribution_shift_matches_pandas(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    columns = ["conam", "loctm", "mcc", "stscd", "ovrlt"]
    counts = RQ.split_value_counts(union_all(spark, data_dir), columns, "train", "test")
    got = {r.feature: r for r in RQ.distribution_shift(counts, ["mcc", "stscd", "ovrlt"]).collect()}
    train, test = (pd.read_parquet(os.path.join(data_dir, f"{n}.parquet")) for n in ("txn_train", "txn_private"))
    for c in columns:
        a, b = (t[c].dropna().astype(float).value_counts(normalize=True) for t in (train, test))
        gap = a.sub(b, fill_value=0).sort_index()
        want = gap.abs().sum() / 2 if c in ("mcc", "stscd", "ovrlt") else gap.cumsum().abs().max()
        assert got[c].shift == pytest.approx(want)
        assert got[c].train_null_share == pytest.approx(train[c].isna().mean())
        assert got[c].test_null_share == pytest.approx(test[c].isna().mean())
