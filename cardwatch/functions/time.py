"""Arithmetic on relative day numbers and HHMMSS clock numbers.

Transactions carry no calendar date: ``locdt`` counts days from the start of
the data and ``loctm`` is a clock time written as the number HHMMSS with no
leading zeros (``5`` is 00:00:05).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive HHMMSS bands of the five day periods: night, morning, midday,
# afternoon, evening.  Clock numbers outside every band get no period.
DAY_PERIOD_BANDS = [
    (0, 55959),
    (60000, 95959),
    (100000, 145959),
    (150000, 195959),
    (200000, 235959),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_period(hhmmss: Column | str) -> Column:
    """Index of the inclusive band holding the clock number, else null."""
    t = _col(hhmmss)
    expr = None
    for index, (lo, hi) in enumerate(DAY_PERIOD_BANDS):
        cond = t.between(lo, hi)
        expr = F.when(cond, F.lit(index)) if expr is None else expr.when(cond, F.lit(index))
    return expr.cast("int")


def week_end(day: Column | str) -> Column:
    """Last day number of the day's 7-day bin: days 1-7 give 7, day 0 gives 0.

    Floor division, so day 0 forms a bin of its own.
    """
    d = _col(day).cast("long")
    return ((F.floor((d - 1) / 7) + 1) * 7).cast("int")


def elapsed_seconds(day: Column | str, hhmmss: Column | str) -> Column:
    """Seconds since the start of day 0; clock digits are used as given."""
    d = _col(day).cast("long")
    t = _col(hhmmss).cast("long")
    hours = F.floor(t / 10000)
    minutes = F.floor(t / 100) % 100
    seconds = t % 100
    return (d * 86400 + hours * 3600 + minutes * 60 + seconds).cast("long")
