"""Text quality by naive Bayes support vectors.

A text becomes the set of its one- to three-grams of token shapes. Each n-gram's
indicator is scaled by the log ratio of its frequencies in good and bad texts, and a
linear hinge-loss model is fitted to the scaled indicators by dual coordinate descent.

A token's shape keeps its punctuation and reduces runs of letters and digits to one
sign each (``Word,`` is ``Aa,``); a token equal to the one before it also gives ``=``.
Shapes say how a text is written and not what it is about, and carry over between
languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwright.llm.learn import balanced_costs, constant_fit, fit_hinge, fit_sigmoid, labelled_sample, probability

BUCKETS = 1 << 18
MAX_TRAINING_ROWS = 6000


@lru_cache(maxsize=1)
def _signs() -> np.ndarray:
    """By code point: 0 white space, 1 upper case, 2 other letters, 3 digits, else 4 and more."""
    signs = np.arange(4, 0x110004, dtype=np.uint64)
    for c in range(0x10000):
        char = chr(c)
        if char.isspace():
            signs[c] = 0
        elif char.isalpha():
            signs[c] = 1 if char.isupper() else 2
        elif char.isdigit():
            signs[c] = 3
    return signs


def _token_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash per token from each of its values together with the one before it."""
    pairs = values * np.uint64(0x9E3779B97F4A7C15)
    pairs[1:] += values[:-1]
    pairs = (pairs ^ (pairs >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.add.reduceat(pairs ^ (pairs >> np.uint64(32)), starts)


def shape_ngrams(text: str | None) -> np.ndarray:
    """Sorted distinct buckets of the text's shape n-grams; bucket 0 is in every text."""
    points = np.frombuffer(f" {text or ''} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    signs = _signs()[points]
    after_space = np.flatnonzero((signs[1:] > 0) & (signs[:-1] == 0))
    if not len(after_space):
        return np.zeros(1, np.int64)
    spelling = _token_sums(np.where(signs > 0, points, 0).astype(np.uint64), after_space)
    kept = np.append(True, signs[1:] != signs[:-1])
    short = signs[kept]
    shapes = _token_sums(short, np.flatnonzero((short[1:] > 0) & (short[:-1] == 0)))
    shapes[1:] += (spelling[1:] == spelling[:-1]) * np.uint64(0x9E3779B97F4A7C15)
    grams = [shapes * np.uint64(0xC2B2AE3D27D4EB4F)]
    for k in (1, 2):
        if len(shapes) > k:
            grams.append((grams[-1][:-1] ^ (shapes[k:] + np.uint64(k))) * np.uint64(0x9FB21C651E98DF25))
    return np.unique(np.append(np.concatenate(grams) >> np.uint64(46), 0).astype(np.int64))


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    sigmoid: np.ndarray

    def score(self, texts: pd.Series) -> np.ndarray:
        margins = np.array([margin(self.weights, shape_ngrams(t)) for t in texts])
        return probability(margins, self.sigmoid)


def margin(weights: np.ndarray, grams: np.ndarray) -> float:
    return float(weights[grams].sum() / np.sqrt(len(grams)))


def fit_quality(
    documents: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Fit on at most ``max_rows`` labelled documents outside the held-out fold.

    With fewer than two classes among them, every text scores the smoothed share of
    label 1.
    """

    def featurize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"grams": batch["text"].map(shape_ngrams), "label": batch["label"]})

    sample = labelled_sample(documents, labels, label, max_rows)
    found = sample.mapInPandas(featurize, "grams array<int>, label int").toPandas()
    y = (found["label"].to_numpy(dtype=int) > 0).astype(int)
    if len(set(y)) < 2:
        return QualityModel(np.zeros(BUCKETS), constant_fit(y))
    grams = [np.asarray(g) for g in found["grams"]]
    counts = np.ones((2, BUCKETS))
    for g, k in zip(grams, y, strict=True):
        counts[k][g] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    signs = np.where(y > 0, 1.0, -1.0)
    rows = [(g, ratios[g] / np.sqrt(len(g))) for g in grams]
    weights = fit_hinge(rows, signs, BUCKETS, balanced_costs(signs, 1.0)) * ratios
    margins = np.array([margin(weights, g) for g in grams])
    return QualityModel(weights, fit_sigmoid(margins, y))


def score_quality(documents: DataFrame, model: QualityModel, column: str = "quality_score") -> DataFrame:
    """``documents`` with the probability that each whole text is of good quality.

    Null and empty texts are scored as texts without words. A column of the same name
    is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts))

    return documents.withColumn(column, score("text"))
