"""Synthetic twins keep stratum sizes exactly and follow means and missing rates."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cohortwright.plans import jobs, twins


def _cohort(spark, n=4000, seed=11):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        sex = rnd.choice([0, 1, None])
        smoker = 1 if rnd.random() < 0.3 else 0
        age = int(rnd.gauss(50 + 10 * smoker, 8))
        bmi = rnd.gauss(25 + age / 5, 3)
        rows.append((i, sex, age, smoker, bmi, rnd.choice([0, 1]), rnd.gauss(125, 15), rnd.choice([0, 1, None]),
                     None if rnd.random() < 0.7 else int(rnd.gauss(1e8, 3e7)), rnd.choice([0, 1]),
                     rnd.choice([None, float("inf"), rnd.gauss(80, 10)])))
    schema = ("pseudo_id bigint, sex int, age int, smoker int, bmi double, diabetes int, systolic double, "
              "ace int, survival_s bigint, beta int, creatinine double")
    return spark.createDataFrame(rows, schema)


def test_twins_follow_the_cohort(spark):
    real = _cohort(spark)
    params = twins.fit(real)
    syn = twins.generate(spark, params, seed=5)
    assert syn.count() == real.count()
    key = twins.stratum_key()

    def by(df):
        return dict(df.groupBy(key.alias("s")).count().collect())

    assert by(real) == by(syn)
    r = real.agg(*[F.avg(c).alias(c) for c in ("age", "bmi", "systolic")]).first()
    s = syn.agg(*[F.avg(c).alias(c) for c in ("age", "bmi", "systolic")]).first()
    for c in ("age", "bmi", "systolic"):
        assert abs(r[c] - s[c]) < 0.05 * abs(r[c])
    assert abs(syn.where("survival_s IS NULL").count() / 4000 - 0.7) < 0.05
    assert syn.where("creatinine = double('inf')").count() == 0
    assert abs(syn.stat.corr("age", "bmi") - real.stat.corr("age", "bmi")) < 0.06


def test_twins_do_not_depend_on_layout(spark):
    real = _cohort(spark, n=500)
    params = twins.fit(real.repartition(5))
    a = sorted(tuple(r) for r in twins.generate(spark, params, seed=9).collect())
    b = sorted(tuple(r) for r in twins.generate(spark, twins.fit(real.repartition(1)), seed=9).repartition(7).collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for p, q in zip(x, y):
            assert (p is None and q is None) or (p is not None and q is not None and abs(p - q) <= 1e-6 * max(1.0, abs(p)))


def test_twins_follow_the_quantiles_of_a_skewed_column_and_copy_nobody(spark):
    rnd = random.Random(3)
    values = [round(20 + rnd.expovariate(0.2), 1) for _ in range(3000)]
    rows = [(i % 2 if i else None, 50, 0, v, 0, 120.0 + i % 7, 0, None, 0, None) for i, v in enumerate(values)]
    schema = "sex int, age int, smoker int, bmi double, diabetes int, systolic double, ace int, survival_s bigint, beta int, creatinine double"
    real = spark.createDataFrame(rows, schema)
    synthetic = twins.generate(spark, twins.fit(real), seed=5).select(*real.columns)
    shares = [0.01, 0.25, 0.5, 0.75, 0.99]
    expected, found = (df.select(F.percentile_approx("bmi", shares)).first()[0] for df in (real, synthetic))
    assert found == pytest.approx(expected, rel=0.05)
    assert synthetic.intersect(real).count() == 0


def test_no_patients_give_no_twins(spark):
    assert twins.generate(spark, twins.fit(_cohort(spark, n=1).limit(0)), seed=1).count() == 0


def test_no_twin_of_the_hospital_cohort_equals_a_patient(spark, sf0001):
    synthetic = jobs.synthetic_twin_cohort(spark, sf0001).drop("synthetic_id")
    real = jobs.derive_features(spark, sf0001).select(*synthetic.columns)
    assert synthetic.intersect(real).count() == 0
