"""Column expressions: each takes and returns a ``pyspark.sql.Column``.

They compile to built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""
from cardwatch.functions.parse import (
    clean_text,
    parse_double_text,
    parse_flag_text,
    parse_identifier_text,
    parse_int_text,
)
from cardwatch.functions.time import day_period, elapsed_seconds, week_end
from cardwatch.functions.votes import majority_vote

__all__ = [
    "clean_text",
    "day_period",
    "elapsed_seconds",
    "majority_vote",
    "parse_double_text",
    "parse_flag_text",
    "parse_identifier_text",
    "parse_int_text",
    "week_end",
]
