"""Strict parsers from delivered text to typed values.

Each parser trims surrounding white space, treats blank text and ``nan`` (any
case) as missing, and returns null for text that does not match its format,
so no line is dropped by a parse error.  Matching is done with Java regular
expressions and ``try_cast`` inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: ASCII digits with an optional sign and an optional '.0'.
INT_PATTERN = r"^([+-]?[0-9]+)(\.0)?$"
# Plain ASCII decimal text: optional sign, digits with an optional fraction.
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Flag spellings, compared in lower case.
TRUE_TEXT = ["1", "1.0", "true"]
FALSE_TEXT = ["0", "0.0", "false"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trimmed text, or null when blank or ``nan`` in any case."""
    t = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.when((t == "") | (F.lower(t) == "nan"), F.lit(None).cast("string")).otherwise(t)


def int_of(t: Column) -> Column:
    """Integer from trimmed text such as ``5``, ``-5`` or ``5.0``; null otherwise."""
    return F.regexp_extract(t, INT_PATTERN, 1).try_cast("int")


def double_of(t: Column) -> Column:
    """Double from trimmed plain decimal text; null for ``12,50``, ``abc``, ``1e5``."""
    return F.regexp_extract(t, DOUBLE_PATTERN, 0).try_cast("double")


def flag_of(t: Column, missing: bool | None = True) -> Column:
    """Flag from trimmed ``1``/``1.0``/``true`` or ``0``/``0.0``/``false``, any case.

    Missing text gives ``missing``; any other text gives null.
    """
    return (
        F.when(t.isNull(), F.lit(missing).cast("boolean"))
        .when(F.lower(t).isin(*TRUE_TEXT), F.lit(True))
        .when(F.lower(t).isin(*FALSE_TEXT), F.lit(False))
    )


def parse_int_text(c: Column | str) -> Column:
    """``int_of`` for text as delivered."""
    return int_of(clean_text(c))


def parse_double_text(c: Column | str) -> Column:
    """``double_of`` for text as delivered."""
    return double_of(clean_text(c))


def parse_flag_text(c: Column | str, missing: bool | None = True) -> Column:
    """``flag_of`` for text as delivered."""
    return flag_of(clean_text(c), missing)


def parse_identifier_text(c: Column | str) -> Column:
    """Trimmed, lower-cased identifier; null when blank."""
    return F.lower(clean_text(c))
