"""Proportional-hazards (Cox) regression from sums per day of follow-up."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwright.functions.values import is_finite

RATIOS = "feature string, patients bigint, hazard_ratio double, low double, high double"


def standardised(table: DataFrame, features: Sequence[str]) -> tuple[DataFrame, dict[str, tuple[int, float | None]]]:
    """``table`` with each feature as deviations from its mean, and each one's (finite values, deviation).

    Only finite values count, and others become 0. The deviation is None, and the feature
    0 throughout, where its values do not differ.
    """
    finite = {f: F.when(is_finite(F.col(f).cast("double")), F.col(f).cast("double")) for f in features}
    figures = {"n": F.count, "mean": F.avg, "sd": F.stddev_samp}
    found = table.agg(*(figure(value).alias(f"{name}_{f}") for f, value in finite.items() for name, figure in figures.items())).first()
    spread = {f: found[f"sd_{f}"] for f in features}
    spread = {f: sd if sd is not None and 0 < sd < np.inf else None for f, sd in spread.items()}
    scaled = {f: F.coalesce((finite[f] - found[f"mean_{f}"]) / sd, F.lit(0.0)) if sd else F.lit(0.0) for f, sd in spread.items()}
    return table.withColumns(scaled), {f: (found[f"n_{f}"], spread[f]) for f in features}


def fit_hazards(patients: DataFrame, features: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients of ``features`` for the risk of death, and their standard errors.

    ``patients`` holds the features, the ``day`` on which follow-up ended and whether the
    patient ``died`` then. The log partial likelihood, with Breslow's rule for deaths on
    one day, minus half the squared coefficients is maximised by Newton's method. Each
    step is one aggregation by day, so the Spark driver sees a row per day of follow-up
    however many patients there are.
    """
    size = len(features)
    upper = np.triu_indices(size)
    pairs = [F.col(a) * F.col(b) for a, b in combinations_with_replacement(features, 2)]
    terms = [F.lit(1.0), *map(F.col, features), *pairs]
    deaths = [F.count_if("died").cast("double"), *(F.sum(F.when(F.col("died"), F.col(f)).otherwise(0.0)) for f in features)]

    def evaluate(b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The maximised function with its gradient and negated Hessian."""
        risk = F.exp(sum((F.col(f) * float(w) for f, w in zip(features, b, strict=True)), F.lit(0.0)))
        sums = patients.withColumn("_risk", risk).groupBy("day").agg(*(F.sum(F.col("_risk") * t).alias(f"_{i}") for i, t in enumerate(terms)), *(d.alias(f"_died_{i}") for i, d in enumerate(deaths)))
        days = sums.toPandas().sort_values("day", ascending=False).drop(columns="day").to_numpy(float)
        at_risk, died = days[:, : len(terms)].cumsum(axis=0), days[:, len(terms) :]
        at_risk, died = at_risk[died[:, 0] > 0], died[died[:, 0] > 0]
        with np.errstate(all="ignore"):  # too long a step overflows, and is then halved
            n, total = died[:, 0], at_risk[:, 0]
            means = at_risk[:, 1 : size + 1] / total[:, None]
            value = died[:, 1:].sum(axis=0) @ b - n @ np.log(total) - b @ b / 2
            gradient = died[:, 1:].sum(axis=0) - n @ means - b
            half = np.zeros((size, size))
            half[upper] = n @ (at_risk[:, size + 1 :] / total[:, None])
            squares = half + half.T - np.diag(half.diagonal())
            return float(value), gradient, squares - (means * n[:, None]).T @ means + np.eye(size)

    b = np.zeros(size)
    value, gradient, information = evaluate(b)
    while np.abs(step := np.linalg.solve(information, gradient)).max(initial=0) > 1e-9:
        found = evaluate(b + step)
        while not found[0] >= value - 1e-9 * abs(value):
            step = step / 2
            found = evaluate(b + step)
        b, (value, gradient, information) = b + step, found
    return b, np.sqrt(np.linalg.inv(information).diagonal())


def hazard_ratios(patients: DataFrame, spread: dict[str, tuple[int, float | None]]) -> DataFrame:
    """A row per feature: the factor by which one unit more changes the risk of death, with its 95% interval.

    Takes what :func:`standardised` returns, with ``day`` and ``died``. Features whose
    values do not differ have null ratios.
    """
    used = [f for f, (_, sd) in spread.items() if sd]
    b, errors = fit_hazards(patients, used) if used else (np.zeros(0), np.zeros(0))
    ratios = {}
    for feature, centre, error in zip(used, b, errors, strict=True):
        with np.errstate(over="ignore"):
            ratios[feature] = np.exp((centre + np.array([0, -1.96, 1.96]) * error) / spread[feature][1]).tolist()
    rows = [(f, n, *ratios.get(f, (None, None, None))) for f, (n, _) in spread.items()]
    return patients.sparkSession.createDataFrame(rows, RATIOS)
