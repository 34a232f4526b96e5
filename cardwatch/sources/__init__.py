"""Sources and sinks: typed transaction files, the raw text feed and CSV output."""

from cardwatch.sources.tables import (
    read_keys,
    read_table,
    read_transactions,
    read_transactions_csv,
    table_path,
    union_splits,
)
from cardwatch.sources.csv import read_predictions, write_predictions
from cardwatch.sources.feed import conform_feed, read_feed

__all__ = [
    "conform_feed",
    "read_feed",
    "read_keys",
    "read_predictions",
    "read_table",
    "read_transactions",
    "read_transactions_csv",
    "table_path",
    "union_splits",
    "write_predictions",
]
