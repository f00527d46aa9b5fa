"""Approximate summaries against exact answers, sampling, and source validation."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from cohortwright.operators import approx, validate
from cohortwright.plans import jobs
from cohortwright.sources.parquet import scan_table


def test_distinct_per_group_exact_when_small(spark):
    rnd = random.Random(1)
    rows = [("big", rnd.randrange(50_000)) for _ in range(60_000)] + [("small", i % 37) for i in range(500)]
    rows += [("small", None)]
    df = spark.createDataFrame(rows, "g string, k bigint")
    got = dict(approx.distinct_per_group(df, "g", "k").collect())
    exact = dict(df.groupBy("g").agg(F.count_distinct("k")).collect())
    assert got["small"] == exact["small"] == 37
    assert abs(got["big"] - exact["big"]) <= 0.05 * exact["big"]


def test_quantiles_rank_error(spark, sf001):
    labs = scan_table(spark, sf001, "lab_results", ["lab_code", "lab_value"])
    got = {r["lab_code"]: r for r in approx.quantiles_per_group(labs, "lab_code", "lab_value", [0.5, 0.9, 0.99]).collect()}
    pdf = labs.toPandas()
    for code, grp in pdf.groupby("lab_code"):
        vals = sorted(v for v in grp.lab_value if v == v and v is not None and abs(v) != float("inf"))
        if not vals:
            assert code not in got
            continue
        n = len(vals)
        assert got[code]["n_values"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[code][col]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_top_values_exact(spark):
    df = spark.createDataFrame([("a",)] * 5 + [("b",)] * 3 + [("c",)] * 3 + [(None,)] * 9, "c string")
    assert [tuple(r) for r in approx.top_values(df, "c", 2).collect()] == [("a", 5), ("b", 3)]


def test_sample_is_repeatable_across_layouts(spark):
    df = spark.range(0, 20_000).withColumnRenamed("id", "k")
    a = approx.sample_keys(df.repartition(3), "k", 0.01, 42)
    b = approx.sample_keys(df.repartition(17), "k", 0.01, 42)
    ka = sorted(r[0] for r in a.collect())
    assert ka == sorted(r[0] for r in b.collect())
    assert abs(len(ka) - 200) <= 4 * (20_000 * 0.01 * 0.99) ** 0.5
    assert ka != sorted(r[0] for r in approx.sample_keys(df, "k", 0.01, 43).collect())


def test_validate_counts_each_rule(spark, tmp_path):
    # Made-up rows carrying one or more faults each.
    from tests.builders import write_tables

    rows = {
        "patients": [
            {"pseudo_id": 1, "death_date": ""}, {"pseudo_id": 1, "death_date": ""},
            {"pseudo_id": 2, "death_date": "2019-02-30"}, {"pseudo_id": 3, "death_date": None},
        ],
        "admission_log": [
            {"pseudo_id": 9, "admission_id": 1, "admission_date": "2019-01-01"},
            {"pseudo_id": 1, "admission_id": 2, "admission_date": "bad"},
        ],
        "lab_results": [
            {"pseudo_id": None, "seq": 1, "lab_code": "A", "lab_value": float("nan")},
            {"pseudo_id": 1, "seq": 2, "lab_code": "A", "lab_value": float("-inf")},
            {"pseudo_id": 1, "seq": 3, "lab_code": "A", "lab_value": 1.0},
        ],
    }
    folder = write_tables(spark, str(tmp_path / "t"), rows)
    out = {(r[0], r[1]): r[2] for r in jobs.validate_sources(spark, folder).collect()}
    assert out == {
        ("patients", "repeated_row"): 1,
        ("patients", "empty_date"): 2,
        ("patients", "bad_date"): 1,
        ("admission_log", "unknown_key"): 1,
        ("admission_log", "bad_date"): 1,
        ("lab_results", "null_key"): 1,
        ("lab_results", "not_finite"): 2,
    }


def test_validate_rejects_wrong_types(spark, tmp_path):
    spark.createDataFrame([("x",)], "pseudo_id string").write.parquet(str(tmp_path / "p.parquet"))
    df = spark.read.parquet(str(tmp_path / "p.parquet"))
    from cohortwright.sources.schemas import HOSPITAL_SCHEMAS

    with pytest.raises(validate.SchemaMismatch, match="patients: column pseudo_id"):
        validate.check_schema(df, "patients", HOSPITAL_SCHEMAS["patients"])
    assert os.path.exists(str(tmp_path / "p.parquet"))
