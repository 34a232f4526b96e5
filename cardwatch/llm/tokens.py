"""Token counts of whole texts, and packing of documents into power-of-two sequences.

Both read a vocabulary file of the ``tokenizers`` library, whose path must be readable on every
executor.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# The characters that the vocabularies' own split patterns take as white space.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_BATCH_CHARS = 1 << 20
_REMEMBERED = 200_000
# Texts are encoded in segments of about this many characters.
_SEGMENT_CHARS = 100_000
_SEGMENT_EDGE = re.compile(r"(?<=\S)[ \n]")
# How byte-level vocabularies split a text before they join bytes.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


class LengthEncoder:
    """Counts tokens piece by piece.

    A text is cut where white space follows other characters. No token crosses such a place, so the
    pieces' lengths add up to the whole text's. Words repeat, so recent pieces' lengths are
    remembered and only new pieces are encoded, in batches of bounded size."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, int] = {}

    def count(self, text: str) -> int:
        pieces = _PIECE.findall(text)
        if len(self._known) > _REMEMBERED:
            self._known.clear()
        for batch in _batches(set(pieces).difference(self._known)):
            codes = self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            self._known.update(zip(batch, map(len, codes)))
        return sum(map(self._known.__getitem__, pieces))


def _batches(pieces: Iterable[str]) -> Iterator[list[str]]:
    """Lists of pieces holding about as many characters each."""
    batch, size = [], 0
    for piece in pieces:
        batch.append(piece)
        size += len(piece)
        if size >= _BATCH_CHARS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


@lru_cache(maxsize=4)
def _length_encoder(path: str) -> LengthEncoder:
    return LengthEncoder(path)


@lru_cache(maxsize=4)
def byte_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary in ``path`` for ``tiktoken``, which encodes it several times faster.

    The ids are the same because the file numbers its merged tokens in the order of their merges;
    other files are refused."""
    with open(path, encoding="utf-8") as file:
        found = json.load(file)
    vocabulary, merges = found["model"]["vocab"], found["model"]["merges"]
    special = {t["content"]: t["id"] for t in found["added_tokens"]}
    # Byte-level files write printable bytes as themselves and the others as characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(printable))
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    joined = ["".join(m if isinstance(m, list) else m.split(" ")) for m in merges]
    ordered = [vocabulary[t] for t in joined]
    if found["pre_tokenizer"]["type"] != "ByteLevel" or found["normalizer"] or ordered != sorted(ordered):
        raise ValueError(f"{path} is not a byte-level vocabulary numbered by merges")
    ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding(path, pat_str=_BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def segments(text: str) -> Iterator[str]:
    """The text cut where white space follows other characters, which no token crosses."""
    start = 0
    while start < len(text):
        edge = _SEGMENT_EDGE.search(text, start + _SEGMENT_CHARS)
        stop = edge.start() if edge else len(text)
        yield text[start:stop]
        start = stop


@lru_cache(maxsize=4)
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def byte_ids(text: str, vocabulary: str) -> np.ndarray:
    """Ids of the text under a byte-level vocabulary.

    ``tiktoken`` fails on runs of about a million spaces, so segments that a very long run makes long go
    to the ``tokenizers`` library, which gives the same ids but takes several times longer."""
    encoding, found = byte_encoding(vocabulary), [np.zeros(0, np.uint32)]
    for part in segments(text):
        if len(part) < 2 * _SEGMENT_CHARS:
            found.append(encoding.encode_to_numpy(part, allowed_special="all"))
        else:
            found.append(np.array(_tokenizer(vocabulary).encode(part, add_special_tokens=False).ids, np.uint32))
    return np.concatenate(found)


def token_count(text: F.Column, vocabulary: str) -> F.Column:
    """Number of tokens of each text under the vocabulary file, no special tokens added.

    Only the numbers leave the Python workers. A null or empty text has none."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encoder = _length_encoder(vocabulary)
        return pd.Series([encoder.count(t) if t else 0 for t in texts], dtype="int64")

    return count(text)


def token_report(docs: DataFrame, vocabulary: str, limit: int) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs``.

    A null text counts as empty, repeated rows are reported as often as they occur, and an empty
    table gives an empty report."""
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), vocabulary).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def pack_documents(docs: DataFrame, vocabulary: str, max_length: int = 1024, end_id: int = 0) -> DataFrame:
    """Cut each document's ids into power-of-two pieces, each a sequence of its own.

    A document is its text's ids and ``end_id``. It is cut from the left into as many pieces of
    ``max_length`` (a power of two) as it fills, then into the binary digits of what is left, so no
    sequence needs padding or holds two documents. Returns per sequence: doc_id, start (the
    document's ids before it), length, ids (little-endian unsigned 32-bit), doc_tokens and
    sequence_id. The ids of equal-length sequences form one range of ``sequence_id``: the length's
    power of two is in its highest bits, so a training job reads one bucket as a range.

    A null text counts as empty and gives one sequence holding ``end_id``. Repeated rows are packed
    as often as they occur. An empty table gives no sequences."""
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows, held = [], 0
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids = np.append(byte_ids(text or "", vocabulary), end_id).astype("<u4")
                for start, length in binary_pieces(len(ids), max_length):
                    rows.append((doc_id, start, length, ids[start:start + length].tobytes(), len(ids)))
                held += len(ids)
                if held > 1 << 22:
                    yield _packed(rows)
                    rows, held = [], 0
            yield _packed(rows)

    pieces = docs.select("doc_id", "text").mapInPandas(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long"
    )
    bucket = F.log2("length").cast("long")
    return pieces.withColumn("sequence_id", F.shiftleft(bucket, 57) + F.monotonically_increasing_id())


def _packed(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens"])
    return frame.astype({"doc_id": "Int64"})


def binary_pieces(n: int, max_length: int) -> Iterator[tuple[int, int]]:
    """(start, length) of the power-of-two pieces of ``n`` ids, longest first."""
    start, length = 0, max_length
    while start < n:
        while length > n - start:
            length //= 2
        yield start, length
        start += length
