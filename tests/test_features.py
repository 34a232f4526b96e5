"""Feature jobs against their SQL statements, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest
from cardwatch.operators import features
from cardwatch.operators.features import transaction_features
from cardwatch.plans.transactions import union_all

FEATURE_QUERIES = [
    "card_week_profile",
    "time_features",
    "group_endpoints",
    "merchant_span",
    "card_activity_bounds",
    "card_handover",
    "time_since_previous",
    "merchant_sequence",
    "frequency_features",
    "distinct_features",
    "amount_features",
    "geo_features",
    "described_counts",
    "card_velocity_asof",
]


def test_all_features_shuffle_the_transactions_twice(spark, sf001):
    plan = transaction_features(union_all(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan


def test_tasks_grow_with_the_transactions(spark, tiny, monkeypatch):
    """A task that sorts too many rows at a time would spill them to disk."""
    rows = union_all(spark, tiny)
    monkeypatch.setattr(features, "ROWS_PER_TASK", rows.count() // 20)
    found = transaction_features(rows)
    assert found.rdd.getNumPartitions() >= 20
    assert found.count() == rows.count()
