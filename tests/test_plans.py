"""Plan shape: pushed filters, pruned scans, one shuffle per reduction, no Python UDFs."""

from __future__ import annotations

from cohortwright.plans import jobs, presets
from cohortwright.plans.cohort import cohort_frame


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(df) -> int:
    return _plan(df).count("Exchange hashpartitioning")


def test_keep_first_one_shuffle_with_partial_limit(spark, sf001):
    df = jobs.keep_first(spark, sf001)
    df.explain()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2
    assert _exchanges(df) == 1


def test_pivot_one_shuffle_pushed_filter_pruned_scan(spark, sf001):
    df = jobs.pivot_last(spark, sf001)
    plan = _plan(df)
    assert _exchanges(df) == 1
    assert "PushedFilters: [In(lab_code, [RKRE;BL,XYZ;BL]), IsNotNull(pseudo_id)]" in plan
    assert "ReadSchema: struct<pseudo_id:bigint,seq:bigint,lab_code:string,lab_value:double>" in plan


def test_cohort_has_no_python(spark, sf001):
    plan = _plan(cohort_frame(spark, presets.hospital_cohort(sf001)))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"):
        assert node not in plan
