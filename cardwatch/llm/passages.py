"""Passages that repeat across or within documents: found by hashed units, kept where they come first."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .text import spaced_pieces

_LINE_WORDS = 3
_BASE = 0x5851F42D4C957F2D
_UNITS = "digest long, doc_id long, start long, stop long"


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class RunHasher:
    """64-bit hashes of runs of a sequence, from prefix sums: equal runs have equal hashes."""

    _forward = _powers(1 << 16, _BASE)
    _backward = _powers(1 << 16, pow(_BASE, -1, 1 << 64))

    def __init__(self, values: np.ndarray) -> None:
        if len(values) >= len(self._forward):
            size = len(values) + len(values) // 8 + 1
            RunHasher._forward, RunHasher._backward = _powers(size, _BASE), _powers(size, pow(_BASE, -1, 1 << 64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._forward[:len(values)], out=self._sums[1:])

    def runs(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        mixed = (self._sums[stops] - self._sums[starts]) * self._backward[starts]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32))


_SPREAD = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_RUNS_AT_ONCE = 1 << 16


def _placed_words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, start, stop) of each word, A-Z in lower case, with offsets in characters, and the
    number of words before each line break. Only a piece of the text is held as numbers at a time."""
    found, words, characters = [], 0, 0
    for piece in spaced_pieces(text.encode().lower()):
        data = np.frombuffer(piece, np.uint8)
        space = np.concatenate([[True], _IS_SPACE[data], [True]])
        edges = np.flatnonzero(space[1:] != space[:-1])
        first, last = edges[::2], edges[1::2]
        place = np.concatenate([[characters], characters + np.cumsum((data & 0xC0) != 0x80)])
        breaks = words + np.searchsorted(first, np.flatnonzero(data == 10))
        found.append((RunHasher(_SPREAD[data]).runs(first, last), place[first], place[last], breaks))
        words, characters = words + len(first), place[-1]
    return tuple(map(np.concatenate, zip(*found)))


def _chosen_runs(runs: np.ndarray, width: int) -> np.ndarray:
    """Of every ``width`` neighbouring runs the place of the one of lowest hash."""
    if len(runs) <= width:
        return np.array([runs.argmin()]) if len(runs) else np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(runs, width)
    steps = range(0, len(windows), _RUNS_AT_ONCE)
    return np.unique(np.concatenate([
        np.unique(part.argmin(axis=1) + np.arange(i, i + len(part)))
        for i, part in ((i, windows[i:i + _RUNS_AT_ONCE]) for i in steps)
    ]))


def text_units(text: str, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(digest, start, stop) of a text's units, with offsets in characters.

    Units are normalised to their words with A-Z in lower case. They are all lines of three words or
    more, as shorter ones such as a lone brace repeat in any text, and runs of ``width`` words chosen
    by their own hash: of every ``width`` neighbouring runs the one of lowest hash is a unit. So any
    passage of 2 * ``width`` - 1 words that two texts share has a unit in common, wherever it stands
    in a line. An empty text has no units."""
    if not text:
        return (np.zeros(0, np.int64),) * 3
    hashes, first, last, breaks = _placed_words(text)
    words = RunHasher(hashes)
    begins = np.arange(max(len(first) - width + 1, 0))
    runs = words.runs(begins, begins + width)
    begins = _chosen_runs(runs, width)
    line = np.unique(np.concatenate([[0], breaks, [len(first)]]))
    full = np.flatnonzero(np.diff(line) >= _LINE_WORDS)
    starts = np.concatenate([begins, line[full]])
    stops = np.concatenate([begins + width, line[full + 1]])
    digests = np.concatenate([runs[begins], words.runs(line[full], line[full + 1])])
    return digests.view(np.int64), first[starts], last[stops - 1]


def repeated_passages(docs: DataFrame, width: int = 24) -> DataFrame:
    """The passages of each document that stand earlier in it, or in an earlier document, too.

    Returns doc_id, start and length (in characters of the original text) and first_doc_id, the
    smallest doc_id holding a unit of the passage. Of all copies of a unit, the first by doc_id
    and place in the text is kept, and copies that overlap it stay with it. Units that overlap, or that one character of
    white space parts, are joined into one passage. Whole lines of three words or more are found. Inside
    lines, shared passages of at least 2 * ``width`` - 1 words are always found and shorter ones
    than ``width`` words never, and fewer than ``width`` words at either end may stay.

    Null and empty texts have no passages. Rows that share a doc_id count as one document."""

    def units(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [(i, *text_units(t, width)) for i, t in zip(frame["doc_id"], frame["text"]) if t]
            if found:
                ids = np.repeat([f[0] for f in found], [len(f[1]) for f in found])
                digest, start, stop = (np.concatenate([f[i] for f in found]) for i in (1, 2, 3))
                yield pd.DataFrame({"digest": digest, "doc_id": ids, "start": start, "stop": stop})

    found = docs.where("doc_id is not null").select("doc_id", "text").mapInPandas(units, _UNITS).checkpoint()
    place = F.struct("doc_id", "start", "stop")
    firsts = (
        found.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
        .select("digest", F.col("first.doc_id").alias("first_doc_id"), F.col("first.stop").alias("first_stop"))
        .checkpoint()  # lets Spark split a frequent digest's rows
    )
    repeats = found.join(firsts, "digest").where("doc_id > first_doc_id or start >= first_stop")
    order = Window.partitionBy("doc_id").orderBy("start", "stop")
    reached = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") <= reached + 1, 0).otherwise(1)
    passage = F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (
        repeats.withColumn("opens", opens).withColumn("passage", passage)
        .groupBy("doc_id", "passage")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.min("first_doc_id").alias("first_doc_id"))
        .select("doc_id", "start", (F.col("stop") - F.col("start")).alias("length"), "first_doc_id")
    )


def without_repeats(docs: DataFrame, width: int = 24) -> DataFrame:
    """``docs`` with only the first copy of each repeated passage; n_chars follows the text.

    Every row stays, if need be with an empty text."""
    cuts = repeated_passages(docs, width).groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("start", "length"))).alias("_cuts")
    )
    # What is kept lies between the end of one cut and the start of the next.
    begins = F.concat(F.array(F.lit(1).cast("long")), F.transform("_cuts", lambda c: c.start + c.length + 1))
    ends = F.concat(F.transform("_cuts", lambda c: c.start), F.array(F.length("text").cast("long")))
    kept = F.transform(
        F.arrays_zip(begins.alias("begin"), ends.alias("end")),
        lambda s: F.substring(F.col("text"), s.begin.cast("int"), (s.end - s.begin + 1).cast("int")),
    )
    text = F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(F.array_join(kept, ""))
    return docs.join(cuts, "doc_id", "left").withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("long")
    ).select(docs.columns)
