"""Words of a text, as every operator of this package counts them, and labelled samples.

A word is a longest run of characters other than the six ASCII white-space characters."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD = re.compile(WORD_PATTERN)
WORD_BYTES = re.compile(WORD_PATTERN.encode())
_SPACE_BYTE = re.compile(rb"[\x20\x09-\x0D]")
_PIECE_BYTES = 1 << 20


def labelled_sample(labels: DataFrame, id_col: str, label_col: str, max_rows: int) -> DataFrame:
    """Up to ``max_rows`` labelled ids in hash order, as (id_col, label_col).

    The bound makes the sample safe to broadcast: 100,000 rows take about 2 MB. Rows without an id
    or a label are left out. An id labelled twice counts once, with its highest label."""
    return (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .groupBy(id_col).agg(F.max(label_col).cast("int").alias(label_col))
        .orderBy(F.xxhash64(F.col(id_col).cast("string")), id_col)
        .limit(max_rows)
    )


def held_out(id_col: str) -> F.Column:
    """True for the fifth of the ids whose labels no model may learn from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def spaced_pieces(data: bytes) -> Iterator[bytes]:
    """The text in pieces of about a megabyte that end before a space, so no word is cut."""
    start = 0
    while start < len(data):
        space = _SPACE_BYTE.search(data, start + _PIECE_BYTES)
        stop = space.start() if space else len(data)
        yield data[start:stop]
        start = stop


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, A-Z in lower case."""
    found = [np.zeros(0, np.uint64)]
    for piece in spaced_pieces(text.encode().lower()):
        words = WORD_BYTES.findall(piece)
        found.append(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)))
    return np.concatenate(found)


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` neighbouring word hashes."""
    count = max(len(words) - width + 1, 0)
    mixed = np.zeros(count, np.uint64)
    for i in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[i:i + count]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))
