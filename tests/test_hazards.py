"""Hazard ratios against the likelihood written out patient by patient. All patients are made up."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from cohortwright.operators.hazards import fit_hazards, hazard_ratios, standardised


def likelihood(rows: list[tuple], b: np.ndarray) -> float:
    total = -b @ b / 2
    for day, died, *x in rows:
        if died:
            total += np.dot(x, b) - math.log(sum(math.exp(np.dot(other, b)) for last, _, *other in rows if last >= day))
    return total


def test_coefficients_maximise_the_likelihood(spark):
    rng = random.Random(3)
    people = [(rng.randint(0, 20), rng.random() < 0.5, rng.gauss(0, 1), float(rng.randint(0, 1))) for _ in range(80)]
    b, errors = fit_hazards(spark.createDataFrame(people, "day int, died boolean, x double, y double"), ["x", "y"])
    h = 1e-3
    unit = np.eye(2) * h
    slopes = [(likelihood(people, b + u) - likelihood(people, b - u)) / (2 * h) for u in unit]
    assert slopes == pytest.approx([0, 0], abs=1e-4)
    curved = [
        [(likelihood(people, b + u + v) - likelihood(people, b + u - v) - likelihood(people, b - u + v) + likelihood(people, b - u - v)) / (4 * h * h) for v in unit]
        for u in unit
    ]
    assert errors == pytest.approx(np.sqrt(np.diag(np.linalg.inv(-np.array(curved)))), rel=1e-3)


def test_unknown_and_constant_features(spark):
    people = [(1, True, 1.0, 5, None), (2, True, math.nan, 5, None), (3, False, 3.0, None, None), (4, False, math.inf, 5, None)]
    table = spark.createDataFrame(people, "day int, died boolean, x double, same int, none double")
    found = {r["feature"]: r for r in hazard_ratios(*standardised(table, ["x", "same", "none"])).collect()}
    assert {f: r["patients"] for f, r in found.items()} == {"x": 2, "same": 3, "none": 0}
    assert found["same"]["hazard_ratio"] is None and found["none"]["low"] is None
    assert found["x"]["low"] < found["x"]["hazard_ratio"] < 1 < found["x"]["high"]


@pytest.mark.parametrize("people", [[], [(3, False, 1.0), (4, False, 2.0)]])
def test_without_deaths_nothing_is_known(spark, people):
    table = spark.createDataFrame(people, "day int, died boolean, x double")
    (row,) = hazard_ratios(*standardised(table, ["x"])).collect()
    assert row["hazard_ratio"] == (pytest.approx(1) if people else None)
