"""Nearest twins equal a brute-force search, including copies, lone profiles and unknown ages."""

from __future__ import annotations

import random

import numpy as np

from cohortwright.plans import matching


def _cohort(spark, n=400, seed=2):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        rows.append((1000 + i, rnd.choice([0, 1]), rnd.choice([None, rnd.randrange(20, 90)]), rnd.choice([0, 1]),
                     round(rnd.uniform(18, 35), 1), rnd.choice([0, 1]), float(rnd.randrange(100, 160)),
                     rnd.choice([0, 1, None]), None, rnd.choice([0, 1]), None))
    rows += [(5000 + i, *rows[i][1:]) for i in range(30)]  # identical feature vectors
    rows.append((9999, None, 200, 1, 90.0, 1, 250.0, 1, None, 1, None))  # alone in its profile
    schema = ("pseudo_id bigint, sex int, age int, smoker int, bmi double, diabetes int, systolic double, "
              "ace int, survival_s bigint, beta int, creatinine double")
    return spark.createDataFrame(rows, schema)


def test_nearest_twins_match_brute_force(spark):
    cohort = _cohort(spark)
    got = {r[0]: (r[1], r[2], r[3]) for r in matching.nearest_twins(cohort).collect()}
    pts = matching._prepare(cohort, "pseudo_id").toPandas()
    x = pts[["__z0", "__z1", "__z2"]].to_numpy()
    ids, groups = pts["__id"].to_numpy(), pts["__g"].to_numpy()
    assert len(got) == len(ids)
    for i in range(len(ids)):
        d2 = ((x - x[i]) ** 2).sum(1)
        d2[i] = np.inf
        same = groups == groups[i]
        same[i] = False
        level = 0 if same.any() else 1
        dd = np.where(same, d2, np.inf) if level == 0 else d2
        best = dd.min()
        twin = ids[dd <= best + 1e-9].min()
        assert got[ids[i]][0] == twin and got[ids[i]][2] == level
        assert abs(got[ids[i]][1] - np.sqrt(best)) < 1e-9
    assert got[9999][2] == 1
    assert got[1000][1] == 0.0 and got[1000][0] == 5000


def test_an_infinite_value_counts_as_unknown(spark):
    rows = [(1, 0, 50, 0, float("inf"), 0, 120.0, 0, 0), (2, 0, 50, 0, 25.0, 0, 120.0, 0, 0), (3, 0, 50, 0, 40.0, 0, 180.0, 0, 0)]
    schema = "pseudo_id bigint, sex int, age int, smoker int, bmi double, diabetes int, systolic double, ace int, beta int"
    found = matching.nearest_twins(spark.createDataFrame(rows, schema), "pseudo_id")
    assert {r[0] for r in found.collect()} == {1, 2, 3}
