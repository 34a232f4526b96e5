"""Toxic passages: runs of words whose log-odds add up to more than chance allows."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .calibration import fit_logistic
from .near_copies import near_copy_groups
from .text import held_out, labelled_sample

_TOKEN = re.compile(r"[^\W\d_]+")
_FLUSH = 200_000
_COUNTS = "word string, everywhere long, clean long, toxic long, clean_uses long"


@dataclass
class ToxicityModel:
    """Word log-odds, the cost of any other word, and how chance and calibration read a score."""

    odds: dict[str, float]
    gap: float
    scale: float = 1.0
    intercept: float = -2.0
    slope: float = 1.0

    def passages(self, text: str) -> tuple[list[tuple[int, int, float]], float]:
        """The toxic passages, as (first word, end, score), and the text's evidence.

        Under clean text the best passage of n words exceeds a score s with a chance of about n *
        exp(-scale * s), so the evidence is scale * s - log(n): extreme values of long and short
        texts compare. A passage is toxic if that chance is at most one in twenty."""
        words = _TOKEN.findall(text.lower())
        hits = [(i, self.odds[w]) for i, w in enumerate(words) if w in self.odds]
        found, length = best_runs(hits, self.gap), np.log(len(words) + 1)
        best = max((score for _, _, score in found), default=0.0)
        toxic = [run for run in found if self.scale * run[2] - length >= math.log(20)]
        return toxic, self.scale * best - length

    def probability(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.intercept + self.slope * evidence, -500, 500))))


def best_runs(hits: list[tuple[int, float]], gap: float) -> list[tuple[int, int, float]]:
    """All maximal runs (start, stop, score) of a sequence, in time linear in its scored places.

    Places that are not in ``hits`` score ``-gap``. A run joins an earlier one when the stretch
    between them costs less than either brings; no run can be made better by growing or
    shrinking. Each run remembers the last one before it that began at a lower sum, so the runs between
    are never looked at again."""
    total, behind, runs = 0.0, 0, []
    for place, score in hits:
        total -= gap * (place - behind)
        low, high, start = total, total + score, place
        total, behind = high, place + 1
        if score <= 0:
            continue
        lower = len(runs) - 1
        while True:
            while lower >= 0 and runs[lower][0] >= low:
                lower = runs[lower][4]
            if lower < 0 or runs[lower][1] >= high:
                break
            joined, lower = lower, runs[lower][4]
            low, start = runs[joined][0], runs[joined][2]
            del runs[joined:]
        runs.append((low, high, start, place + 1, lower))
    return [(start, stop, high - low) for low, high, start, stop, _ in runs]


def without_copies(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """``sample`` with one document for each group of near copies and label."""
    groups = near_copy_groups(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left_semi"))
    firsts = sample.join(groups.select("doc_id", "component_id"), "doc_id").groupBy("component_id", "toxic")
    return firsts.agg(F.min("doc_id").alias("doc_id")).select("doc_id", "toxic")


def word_counts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Per word: its uses in all texts, the clean and the toxic texts of ``sample`` that hold it,
    and its uses in the clean ones. Workers add up counts before they are shuffled."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        everywhere, clean, toxic, clean_uses = Counter(), Counter(), Counter(), Counter()

        def counts() -> pd.DataFrame:
            rows = [(w, n, clean[w], toxic[w], clean_uses[w]) for w, n in everywhere.items()]
            for counter in (everywhere, clean, toxic, clean_uses):
                counter.clear()
            return pd.DataFrame(rows, columns=["word", "everywhere", "clean", "toxic", "clean_uses"])

        for frame in frames:
            for text, label in zip(frame["text"], frame["toxic"]):
                words = _TOKEN.findall((text or "").lower())
                everywhere.update(words)
                if label == 0:
                    clean.update(set(words))
                    clean_uses.update(words)
                elif label == 1:
                    toxic.update(set(words))
                if len(everywhere) > _FLUSH:
                    yield counts()
        yield counts()

    marked = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left").select("text", "toxic")
    return marked.mapInPandas(count, _COUNTS).groupBy("word").agg(
        *[F.sum(c).alias(c) for c in ("everywhere", "clean", "toxic", "clean_uses")]
    )


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 50_000, min_z: float = 3.0,
                 prior_words: float = 1_000.0) -> ToxicityModel:
    """Learn from up to ``max_labelled`` labelled documents, never from held-out ones.

    Log-odds compare a word's share in toxic and in clean texts. A text counts each of its words
    once, and near copies count as one text, so that neither a text that repeats itself nor one that
    is often copied makes its words look toxic. The Dirichlet prior adds ``prior_words`` words, shared out by
    how common each is in the whole corpus, and half a count for each labelled word to both kinds of text. Its weight is
    the same for any number of unlabelled texts. Words whose log-odds lie at least ``min_z``
    deviations above 0 are kept, with one deviation taken off, if they are then still more than
    twice as common in toxic texts. They are among the words of the labelled texts, so ``max_labelled`` bounds them. A fifth of the sample has no part in that; on it the evidence is
    calibrated to a probability."""
    sample = labelled_sample(labels.where(~held_out("doc_id")), "doc_id", "toxic", max_labelled)
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    counts = word_counts(docs, without_copies(docs, sample.where(fold != 4)).checkpoint()).checkpoint()
    known = F.count_if((F.col("clean") > 0) | (F.col("toxic") > 0)).alias("known")
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("everywhere", "clean", "toxic", "clean_uses")]
    total = counts.agg(known, *sums).first()
    prior = F.lit(0.5) + F.col("everywhere") * (prior_words / max(total.everywhere, 1))
    added = 0.5 * total.known + prior_words
    odds = F.log((F.col("toxic") + prior) / (total.toxic + added)) - F.log((F.col("clean") + prior) / (total.clean + added))
    spread = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    lexicon = (
        counts.where("toxic > 0").select("word", "clean_uses", odds.alias("odds"), spread.alias("spread"))
        .where((F.col("odds") >= min_z * F.col("spread")) & (F.col("odds") - F.col("spread") > math.log(2)))
        .orderBy("word").toPandas()
    )
    scores = (lexicon["odds"] - lexicon["spread"]).to_numpy()
    model = ToxicityModel(dict(zip(lexicon["word"], scores)), gap=0.1)
    rates = (lexicon["clean_uses"].to_numpy() + 0.5) / (total.clean_uses + 1)
    model.scale = chance_scale(scores, rates, model.gap)

    known = docs.select("doc_id", "text").join(F.broadcast(sample.where(fold == 4)), "doc_id").select(
        _evidence(model, F.col("text")).alias("evidence"), "toxic"
    ).toPandas()
    if known["toxic"].nunique() == 2:
        weights = fit_logistic(known[["evidence"]].to_numpy(), known["toxic"].to_numpy())
        model.intercept, model.slope = float(weights[0]), max(float(weights[1]), 0.0)
    return model


def chance_scale(scores: np.ndarray, rates: np.ndarray, gap: float) -> float:
    """The scale at which clean text's scores have a mean exponential of 1, found by bisection."""
    low, high = 1e-3, 10.0
    rest = max(1 - rates.sum(), 0.0)
    for _ in range(60):
        middle = (low + high) / 2
        if (rates * np.exp(np.minimum(middle * scores, 700))).sum() + rest * np.exp(-middle * gap) < 1:
            low = middle
        else:
            high = middle
    return low


def _evidence(model: ToxicityModel, text: F.Column) -> F.Column:
    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([model.passages(t or "")[1] for t in texts], dtype="float64")

    return of(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, passages) for every row of ``docs``, whole texts.

    ``score`` is the probability that the text is toxic. ``passages`` lists the toxic passages as
    first word, number of words and score. A null text counts as empty: it has no passages and the
    score of a text without evidence."""
    kind = "score double, passages array<struct<word:int,words:int,score:double>>"

    @F.pandas_udf(kind)
    def judge(texts: pd.Series) -> pd.DataFrame:
        scores, passages = [], []
        for text in texts:
            found, evidence = model.passages(text or "")
            scores.append(model.probability(evidence))
            passages.append([{"word": a, "words": b - a, "score": s} for a, b, s in found])
        return pd.DataFrame({"score": scores, "passages": passages})

    return docs.select("doc_id", judge("text").alias("found")).select("doc_id", "found.*")
