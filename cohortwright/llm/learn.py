"""Linear classifiers for bounded labelled samples, and the sample itself.

Only a sample of labelled rows reaches the driver, never more than the caller's
``max_rows``; scoring the corpus with the fitted weights runs on the executors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of documents whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """(text, label) of at most ``max_rows`` labelled documents outside the held-out fold.

    The rows are those with the smallest hash of their id: a repeatable random sample.
    Null labels are left out; a null text counts as empty.
    """
    chosen = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .filter(F.col("label").isNotNull() & ~is_held_out(F.col("doc_id")))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_rows)
    )
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label")


def fit_hinge(rows: list[tuple], signs: np.ndarray, n_features: int, costs: np.ndarray, epochs: int = 30) -> np.ndarray:
    """Weights of a linear hinge-loss model, by dual coordinate descent.

    ``rows`` holds (feature indices, values) per example, ``signs`` is +1 or -1 and
    ``costs`` bounds each example's dual variable.
    """
    weights = np.zeros(n_features)
    duals = np.zeros(len(rows))
    lengths = np.array([float(values @ values) for _, values in rows])
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        largest = 0.0
        for i in rng.permutation(len(rows)):
            if lengths[i] == 0:
                continue
            at, values = rows[i]
            gradient = signs[i] * (weights[at] @ values) - 1
            dual = min(max(duals[i] - gradient / lengths[i], 0.0), costs[i])
            if dual != duals[i]:
                weights[at] += (dual - duals[i]) * signs[i] * values
                largest = max(largest, abs(dual - duals[i]))
                duals[i] = dual
        if largest < 1e-4:
            break
    return weights


def balanced_costs(signs: np.ndarray, cost: float) -> np.ndarray:
    """Costs that give both classes the same total weight."""
    share = np.where(signs > 0, (signs > 0).mean(), (signs < 0).mean())
    return cost * 0.5 / np.maximum(share, 1e-9)


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray, steps: int = 100) -> np.ndarray:
    """Coefficients, the offset last, that turn rows of margins into probabilities.

    Smoothed targets keep the coefficients finite where the classes separate.
    """
    n_pos, n_neg = labels.sum(), (1 - labels).sum()
    target = np.where(labels > 0, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    design = np.column_stack([margins, np.ones(len(labels))])
    fit = np.zeros(design.shape[1])
    for _ in range(steps):
        p = probability(margins, fit)
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(len(fit))
        step = np.linalg.solve(hessian, design.T @ (p - target) + 1e-3 * fit)
        fit = fit - step * min(1.0, 2 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return fit


def constant_fit(labels: np.ndarray, n_margins: int = 1) -> np.ndarray:
    """Coefficients that give every row the smoothed share of label 1."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    return np.append(np.zeros(n_margins), np.log(share / (1 - share)))


def probability(margins: np.ndarray, fit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins.reshape(-1, len(fit) - 1) @ fit[:-1] + fit[-1], -30, 30)))
