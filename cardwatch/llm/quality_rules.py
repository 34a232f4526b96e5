"""Quality rules: counts that fail broken texts, and a language-model verdict on the rest."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import WORD, labelled_sample, run_hashes

_SPACES = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
_HELD_NGRAMS = 1 << 22
_HASH_BITS = 48
_RARE = 0


def ngram_hashes(words: list[str]) -> np.ndarray:
    """A 48-bit hash of each word, then of each pair of neighbouring words; the last bit is 1 for pairs.

    Even among a million million n-grams fewer than one in 200 shares its hash with another."""
    known = {word: xxhash.xxh64_intdigest(word) for word in set(words)}
    one = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    both = np.concatenate([one, run_hashes(one, 2)]) >> np.uint64(64 - _HASH_BITS)
    both[:len(one)] &= ~np.uint64(1)
    both[len(one):] |= np.uint64(1)
    return both.view(np.int64)


def repeated_words(words: list[str], window: int = 8) -> int:
    """Number of words that lie in a ``window``-word run found twice or more in the text.

    ``window`` is a power of two: runs are numbered by joining the numbers of their two halves."""
    number: dict[str, int] = {}
    runs = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    size = 1
    while size < window:
        if len(runs) <= size:
            return 0
        pairs = runs[:-size] * (runs.max() + 1) + runs[size:]
        _, runs, times = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(times) == len(runs):
            return 0
        size *= 2
    change = np.zeros(len(words) + 1, np.int64)
    again = np.flatnonzero(times[runs] > 1)
    np.add.at(change, again, 1)
    np.add.at(change, again + window, -1)
    return int(np.count_nonzero(np.cumsum(change) > 0))


def repeated_lines(text: str) -> int:
    """Number of lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    return len(lines) - len(set(lines))


@dataclass
class NgramModel:
    """Log-ratios of n-grams by ascending hash, and the one that rare words share.

    A pair that is not listed has the mean of its two words."""

    hashes: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ratios: np.ndarray = field(default_factory=lambda: np.zeros(0, np.float32))
    rare: float = 0.0

    def mean_ratio(self, words: list[str]) -> float:
        """The mean log-ratio of a text's n-grams; 0 for a text without words."""
        if not words or not len(self.hashes):
            return 0.0
        found = ngram_hashes(words)
        place = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
        listed, ratios = self.hashes[place] == found, self.ratios[place]
        one = np.where(listed[:len(words)], ratios[:len(words)], self.rare)
        two = np.where(listed[len(words):], ratios[len(words):], (one[:-1] + one[1:]) / 2)
        return float((one.sum(dtype=np.float64) + two.sum(dtype=np.float64)) / len(found))


def packed(ngrams: np.ndarray, raw: np.ndarray, target: np.ndarray) -> bytes:
    """Ascending n-grams with their two counts, in about four bytes each: gaps between
    neighbours are small numbers, and bytes of equal rank lie together."""
    gaps = np.diff(ngrams, prepend=0).astype("<i8")
    planes = [a.view(np.uint8).reshape(len(a), -1).T.tobytes() for a in (gaps, raw.astype("<u4"), target.astype("<u4"))]
    return zlib.compress(b"".join(planes), 1)


def unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The three arrays given to ``packed``."""
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(16, -1)
    gaps, raw, target = (np.ascontiguousarray(p.T) for p in (planes[:8], planes[8:12], planes[12:]))
    return np.cumsum(gaps.view("<i8").ravel()), raw.view("<u4").ravel(), target.view("<u4").ravel()


def ngram_evidence(marked: DataFrame, min_count: float) -> DataFrame:
    """(ngram, target, expected): an n-gram's count in the texts with ``trusted`` set, and the one
    expected there from its share of all texts.

    N-grams whose two counts stay below ``min_count`` together are left out if they are pairs, and
    added up in a row of n-gram 0 if they are words. Each task adds up some four million n-grams
    at a time before the shuffle. Hashes are dealt into ranges, more of them for longer corpora, so
    that a range fits in memory at any size."""

    def lengths(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            size = np.array([max(2 * len(WORD.findall(t or "")) - 1, 0) for t in frame["text"]], np.int64)
            yield pd.DataFrame({"raw": [size.sum()], "target": [size[frame["trusted"].to_numpy(bool)].sum()]})

    texts = marked.select("text", "trusted")
    total = texts.mapInPandas(lengths, "raw long, target long").agg(
        F.coalesce(F.sum("raw"), F.lit(0)).alias("raw"), F.coalesce(F.sum("target"), F.lit(0)).alias("target")
    ).first()
    ranges = total.raw // _HELD_NGRAMS + 1
    borders = np.array([(i << _HASH_BITS) // ranges for i in range(ranges + 1)], np.int64)
    share = total.target / max(total.raw, 1)

    def summed(held: list[np.ndarray], trusted: list[np.ndarray]) -> Iterator[pd.DataFrame]:
        ngrams, raw = np.unique(np.concatenate(held), return_counts=True)
        target = np.zeros(len(ngrams), np.int64)
        if trusted:
            good, times = np.unique(np.concatenate(trusted), return_counts=True)
            target[np.searchsorted(ngrams, good)] = times
        cuts = np.searchsorted(ngrams, borders)
        rows = [(i, packed(ngrams[a:b], raw[a:b], target[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        yield pd.DataFrame(rows, columns=["range", "data"])

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, trusted, size = [], [], 0
        for frame in frames:
            for text, good in zip(frame["text"], frame["trusted"]):
                held.append(ngram_hashes(WORD.findall(text or "")))
                size += len(held[-1])
                if good:
                    trusted.append(held[-1])
                if size >= _HELD_NGRAMS:
                    yield from summed(held, trusted)
                    held, trusted, size = [], [], 0
        if size:
            yield from summed(held, trusted)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        found, raw, target = (np.concatenate(a) for a in zip(*map(unpacked, rows["data"])))
        ngrams, place = np.unique(found, return_inverse=True)
        target, expected = np.bincount(place, target), np.bincount(place, raw) * share
        known = target + expected >= min_count
        rare = ~known & (ngrams & 1 == 0)
        return pd.DataFrame({
            "ngram": np.append(ngrams[known], _RARE), "target": np.append(target[known], target[rare].sum()),
            "expected": np.append(expected[known], expected[rare].sum()),
        })

    merged = texts.mapInPandas(count, "range long, data binary").groupBy("range").applyInPandas(
        merge, "ngram long, target double, expected double"
    )
    return merged.groupBy("ngram").agg(F.sum("target").alias("target"), F.sum("expected").alias("expected"))


def ngram_model(docs: DataFrame, labels: DataFrame, max_trusted: int = 100_000, min_count: int = 5) -> NgramModel:
    """Per n-gram, the log of its count in trusted texts over the count expected from all texts.

    Every n-gram of every document is counted under its own hash. The trusted target is up to
    ``max_trusted`` documents labelled as good. An n-gram counts as evidence once its actual and
    expected count in the target reach ``min_count`` together. The ratio of a rarer one would be
    chance, so all rare words share one ratio, and a rare pair is judged by its words. Both counts
    add up to the target's length, so the model has at most 2 / ``min_count`` entries for each
    n-gram of the target, however large the corpus. Without trusted texts all ratios are 0."""
    trusted = labelled_sample(labels.where("quality = 1"), "doc_id", "quality", max_trusted)
    marked = docs.select("doc_id", "text").join(F.broadcast(trusted), "doc_id", "left")
    evidence = ngram_evidence(marked.select("text", F.col("quality").isNotNull().alias("trusted")), min_count)
    ratio = F.log((F.col("target") + 1) / (F.col("expected") + 1)).cast("float")
    found = evidence.select("ngram", ratio.alias("ratio")).toArrow()
    order = np.argsort(found["ngram"].to_numpy())
    hashes, ratios = found["ngram"].to_numpy()[order], found["ratio"].to_numpy()[order]
    return NgramModel(hashes, ratios, float(ratios[hashes == _RARE].sum()))


def quality_verdicts(docs: DataFrame, labels: DataFrame, threshold: float = -0.15) -> DataFrame:
    """One row per document: its counts, whether the base rules fail it, and whether to keep it.

    A text fails the base rules with fewer than 20 words, or when over 30% of its words lie in
    repeated 8-word runs. Any other text is kept if its words and pairs of neighbouring words are, on
    average, likely enough under the trusted texts compared with the whole corpus:
    ``log_ratio`` of at least ``threshold``. A null text has no words. Repeated rows are judged as
    often as they occur."""
    model = docs.sparkSession.sparkContext.broadcast(ngram_model(docs, labels))
    kind = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "log_ratio double")

    @F.pandas_udf(kind)
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            text = text or ""
            words = WORD.findall(text)
            rows.append((
                len(words), len(text) - sum(map(text.count, _SPACES)), sum(map(text.count, _SYMBOLS)),
                repeated_lines(text), repeated_words(words), model.value.mean_ratio(words),
            ))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in kind.split(", ")])

    judged = docs.select("doc_id", judge("text").alias("found")).select("doc_id", "found.*")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("log_ratio") >= threshold)
    )
