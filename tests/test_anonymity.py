"""Groups of patients that cannot be told apart. All patients are made up."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

import pytest

from cohortwright.operators.anonymity import anonymous_groups
from cohortwright.plans import jobs, trajectories


def can_be_cut(rows: list[tuple], least: int) -> bool:
    """Whether a value of any trait leaves ``least`` rows on both sides; null and NaN come first."""
    for values in zip(*rows, strict=True):
        ranks = [(0, 0) if v is None or math.isnan(v) else (1, v) for v in values]
        if any(least <= sum(r <= at for r in ranks) <= len(ranks) - least for at in ranks):
            return True
    return False


def assert_finest(groups: dict[int, list[tuple]], least: int) -> None:
    assert all(len(rows) >= least and not can_be_cut(rows, least) for rows in groups.values())


@pytest.mark.parametrize("few", [0, 100_000])
def test_groups_are_large_enough_and_cannot_be_cut(spark, scratch, monkeypatch, few):
    monkeypatch.setattr("cohortwright.operators.anonymity.FEW_GROUPS", few)
    rng = random.Random(5)
    odd = [None, math.nan, math.inf, -math.inf]
    people = [(i, rng.choice([0, 1, 1, None]), rng.choice([*odd, *[rng.gauss(25, 4)] * 9])) for i in range(150)]
    files = iter(range(1000))

    def written(table):
        path = os.path.join(scratch, str(next(files)))
        table.write.parquet(path)
        return spark.read.parquet(path)

    found = anonymous_groups(spark.createDataFrame(people, "k long, sex int, bmi double"), "k", ["sex", "bmi"], 7, written).collect()
    assert sorted(r["k"] for r in found) == list(range(150))
    groups = defaultdict(list)
    for row in found:
        groups[row["group_id"]].append(people[row["k"]][1:])
    assert len(groups) > 5
    assert_finest(groups, 7)
    assert anonymous_groups(spark.createDataFrame(people[:6], "k long, sex int, bmi double"), "k", ["sex", "bmi"], 7, written).count() == 0


def test_coarsened_cohort_covers_every_patient(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    cohort = {r["pseudo_id"]: r for r in jobs.build_cohort(spark, folder).collect()}
    found = trajectories.anonymous_cohort(spark, folder).collect()
    assert sorted(r["pseudo_id"] for r in found) == sorted(cohort)
    groups = defaultdict(list)
    for row in found:
        patient = cohort[row["pseudo_id"]]
        assert (row["systolic"], row["creatinine"], row["survival_s"]) == (patient["systolic"], patient["creatinine"], patient["survival_s"])
        for trait in ("sex", "age", "bmi"):
            value, low, high = patient[trait], row[f"{trait}_from"], row[f"{trait}_to"]
            assert low is None if value is None else (low is None or low <= value) and value <= high
        groups[row["group_id"]].append((patient["sex"], patient["age"], patient["bmi"]))
    assert_finest(groups, 10)
