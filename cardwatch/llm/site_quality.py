"""Document quality from the text itself and from what the rest of its site is like."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .calibration import fit_logistic
from .quality_rules import repeated_lines
from .text import WORD, held_out, labelled_sample


def text_signals(text: str) -> list[float]:
    """Shares that tell prose from broken text, and its length; all 0 for a text without words."""
    words = WORD.findall(text)
    n = len(words)
    if not n:
        return [0.0] * 9
    return [
        min(sum(map(text.count, "#*$%&<>")) / n, 1.0),
        min(text.count("!") / n, 1.0),
        words.count("|") / n,
        sum(map(str.isupper, words)) / n,
        sum(map(eq, words, words[1:])) / n,
        repeated_lines(text) / (text.count("\n") + 1),
        1 - np.log(len(set(words)) + 1) / np.log(n + 1),
        min(sum(map(len, words)) / n, 20.0) / 20,
        np.log(n),
    ]


@dataclass
class QualityModel:
    """Weights of the text signals, and the share of good documents they were fitted on."""

    weights: np.ndarray
    good_share: float

    def evidence(self, text: F.Column) -> F.Column:
        """Log-odds that each text is good; a null text counts as empty."""

        @F.pandas_udf("double")
        def of(texts: pd.Series) -> pd.Series:
            signals = np.array([text_signals(t or "") for t in texts]).reshape(len(texts), -1)
            return pd.Series(self.weights[0] + signals @ self.weights[1:])

        return of(text)


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> QualityModel:
    """Fit the document classifier on up to ``max_labelled`` labelled documents, none held out.

    Without labels of both kinds every text gets even odds."""
    sample = labelled_sample(labels.where(~held_out("doc_id")), "doc_id", "quality", max_labelled)

    @F.pandas_udf("array<double>")
    def signals(texts: pd.Series) -> pd.Series:
        return pd.Series([text_signals(t or "") for t in texts])

    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(signals("text").alias("signals"), "quality").toPandas()
    if known["quality"].nunique() < 2:
        return QualityModel(np.zeros(10), 0.5)
    weights = fit_logistic(np.array(known["signals"].to_list()), known["quality"].to_numpy(), ridge=0.1)
    return QualityModel(weights, float(known["quality"].mean()))


def site_quality(docs: DataFrame, model: QualityModel, levels: Sequence[str] = ("source", "lang"),
                 least: float = 0.5) -> DataFrame:
    """(doc_id, evidence, site_rate, score, kept) for every row of ``docs``.

    ``levels`` name a site's columns from host down to path. Each host's rate of good documents is
    shrunk towards the corpus rate, each path's rate towards its host's, by as many pseudo-documents
    as the rates' own spread suggests; a site with few documents says little. A document's own
    chance is left out of its site's rate. ``score`` joins the text's log-odds with how far the
    site's rate lies from the corpus rate, and documents of at least ``least`` are kept.

    Null levels form a site of their own. Null texts count as empty."""
    levels = list(levels)
    chance = F.lit(1.0) / (1 + F.exp(-F.col("evidence")))
    rows = docs.select("doc_id", *levels, model.evidence(F.col("text")).alias("evidence"))
    rows = rows.withColumn("chance", chance).checkpoint()
    total = rows.agg(F.avg("chance").alias("rate")).first().rate or 0.5
    rows = rows.withColumn("site_rate", F.lit(total))
    for depth in range(1, len(levels) + 1):
        keys = levels[:depth]
        sites = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum("chance").alias("good"))
        strength = _pseudo_documents(sites, total)
        same = [F.col(k).eqNullSafe(F.col(f"site_{k}")) for k in keys]
        rows = rows.join(sites.withColumnsRenamed({k: f"site_{k}" for k in keys}), same).withColumn(
            "site_rate",
            (F.col("site_rate") * strength + F.col("good") - F.col("chance")) / (strength + F.col("n") - 1),
        ).drop("n", "good", *[f"site_{k}" for k in keys])
    rate = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), "site_rate"))
    shift = F.log(rate / (1 - rate)) - float(np.log(max(total, 1e-6) / max(1 - total, 1e-6)))
    score = F.lit(1.0) / (1 + F.exp(-(F.col("evidence") + shift)))
    return rows.select("doc_id", "evidence", "site_rate", score.alias("score")).withColumn(
        "kept", F.col("score") >= least
    )


def _pseudo_documents(sites: DataFrame, rate: float) -> float:
    """How many documents the prior counts as: few if sites differ more than chance explains."""
    chance = rate * (1 - rate)
    spread = F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - rate, 2)) / F.sum("n")
    found = sites.agg(spread.alias("spread"), (F.count(F.lit(1)) * chance / F.sum("n")).alias("noise")).first()
    between = (found.spread or 0.0) - (found.noise or 0.0)
    return float(np.clip(chance / between - 1, 2, 1000)) if between > 0 else 1000.0
