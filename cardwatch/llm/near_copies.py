"""SimHash fingerprints and the groups of documents whose fingerprints are close."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import link_components
from .text import WORD_BYTES

_SEED = 42
_TILE_ROWS = 4096


def simhash(text: str, shingle: int = 3) -> int:
    """64-bit fingerprint of a text: bit i is 1 if it is set in over half the shingles' hashes.

    Shingles are runs of ``shingle`` words, A-Z in lower case, repeats included; a shorter text is
    one shingle and a text without words has fingerprint 0."""
    words = WORD_BYTES.findall(text.encode().lower())
    if not words:
        return 0
    width = min(shingle, len(words))
    joined = map(b" ".join, zip(*(words[i:] for i in range(width))))
    total = len(words) - width + 1
    ones = np.zeros(64, dtype=np.int64)
    while len(part := np.fromiter(map(xxhash.xxh64_intdigest, islice(joined, 1 << 16), repeat(_SEED)), np.uint64)):
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprint(text: F.Column, shingle: int = 3) -> F.Column:
    """``simhash`` of each text as a signed long; a null text counts as empty."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        codes = np.fromiter((simhash(t or "", shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(codes.view(np.int64))

    return of(text)


def near_copy_groups(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``radius`` bits, and
    component_id is the smallest doc_id reachable over links. Equal fingerprints are compared once,
    so a large group of copies costs no more than one document. Texts without words, nulls
    included, share fingerprint 0. Repeated rows are returned as often as they occur."""
    marks = docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("code")).checkpoint()
    codes = marks.groupBy("code").agg(F.min("doc_id").alias("first_id")).checkpoint()
    linked = link_components(close_pairs(codes.select("code"), radius), "code", "other", "code", "root")
    rooted = codes.join(linked, "code", "left").withColumn("root", F.coalesce("root", "code"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("code", "component_id")
    return marks.join(named, "code").select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id"
    )


def close_pairs(codes: DataFrame, radius: int, parts: int | None = None) -> DataFrame:
    """Links (code, other) that join all distinct 64-bit codes within ``radius`` differing bits.

    A code's tile is the list of bit counts of its ``parts`` equal parts. Each differing bit changes
    one count by one, so tile pairs whose counts differ by more than ``radius`` in all are skipped
    and all others are compared exactly. Within a tile pair, a link is left out only if its ends are
    already joined by links that are kept. More parts make smaller tiles: by default 4, and 8 or 16
    for very many codes. The links' components are the same for any number of parts."""
    if parts is None:
        n = codes.count()
        parts = 4 if n < 50_000_000 else 8 if n < 5_000_000_000 else 16
    width = 64 // parts
    counts = [
        F.bit_count(F.shiftrightunsigned("code", i * width).bitwiseAND((1 << width) - 1)).cast("long")
        for i in range(parts)
    ]
    place = [(2 * width) ** i for i in range(parts)]
    tile = sum((c * p for c, p in zip(counts, place)), F.lit(0).cast("long"))
    keyed = codes.select("code", tile.alias("tile"))
    sizes = keyed.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / _TILE_ROWS).alias("blocks"))
    tiles = (
        keyed.join(sizes, "tile")
        .groupBy("tile", F.pmod(F.xxhash64("code"), "blocks").alias("block"))
        .agg(F.collect_list("code").alias("codes"))
    )
    # Of each two opposite steps between tiles, one is enough.
    steps = [sum(s * p for s, p in zip(step, place)) for step in _steps(parts, radius)]
    steps = [s for s in steps if s >= 0]
    near = tiles.select(
        F.col("tile").alias("from"), F.col("block").alias("from_block"), F.col("codes").alias("left"),
        F.explode(F.array(*[F.lit(s).cast("long") for s in steps])).alias("step"),
    ).withColumn("tile", F.col("from") + F.col("step"))
    pairs = near.join(tiles, "tile").where("step > 0 or from_block <= block")
    return pairs.select("left", F.col("codes").alias("right")).mapInPandas(
        lambda frames: _compare(frames, radius), "code long, other long"
    )


def _steps(parts: int, radius: int) -> Iterator[tuple[int, ...]]:
    """All changes of ``parts`` counts by at most ``radius`` in total."""
    if parts == 1:
        yield from ((i,) for i in range(-radius, radius + 1))
        return
    for first in range(-radius, radius + 1):
        for rest in _steps(parts - 1, radius - abs(first)):
            yield first, *rest


def _compare(frames: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        found = [links for a, b in zip(frame["left"], frame["right"]) if len(links := _links(a, b, radius))]
        if found:
            links = np.concatenate(found)
            yield pd.DataFrame({"code": links[:, 0], "other": links[:, 1]})


def _links(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Pairs (left code, right code) within the radius that join new codes, as rows."""
    a, b = np.asarray(left, np.int64).view(np.uint64), np.asarray(right, np.int64).view(np.uint64)
    group, out = np.arange(len(b)), []
    for start in range(0, len(a), 256):
        rows, cols = np.nonzero(np.bitwise_count(a[start:start + 256, None] ^ b) <= radius)
        begins = np.flatnonzero(np.diff(rows, prepend=-1))
        for row, near in zip(rows[begins], np.split(cols, begins[1:])):
            groups, firsts = np.unique(group[near], return_index=True)
            out += [(a[start + row], b[i]) for i in near[firsts] if a[start + row] != b[i]]
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
    return np.array(out, dtype=np.uint64).view(np.int64).reshape(-1, 2)
