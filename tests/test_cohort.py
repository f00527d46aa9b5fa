"""The cohort job on a hand-worked cohort, its checkpoints and its resume rules."""

from __future__ import annotations

import os

import pytest

from cohortwright.operators.quality import DuplicateKeyError, assert_unique_keys
from cohortwright.plans import jobs, presets
from cohortwright.plans.cohort import build_cohort, checkpointed_reduction, cohort_frame
from cohortwright.session import list_dir
from tests.builders import HAND_WORKED_COHORT, hand_worked_rows, write_tables
from tests.compare import assert_same_rows, rows_of


@pytest.fixture()
def hand_worked(spark, tmp_path):
    return write_tables(spark, str(tmp_path / "tables"), hand_worked_rows())


def test_hand_worked_cohort(spark, hand_worked):
    df = jobs.build_cohort(spark, hand_worked)
    assert df.columns == ["pseudo_id", *presets.COHORT_COLUMNS]
    assert_same_rows(rows_of(df), HAND_WORKED_COHORT)


def test_cohort_schema_types(spark, hand_worked):
    df = jobs.build_cohort(spark, hand_worked)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    assert types == {
        "pseudo_id": "bigint", "sex": "int", "age": "int", "smoker": "int", "bmi": "double",
        "diabetes": "int", "systolic": "double", "ace": "int", "survival_s": "bigint",
        "beta": "int", "creatinine": "double",
    }


def test_lazy_cohort_equals_checkpointed(spark, hand_worked):
    lazy = cohort_frame(spark, presets.hospital_cohort(hand_worked))
    assert_same_rows(rows_of(lazy), HAND_WORKED_COHORT)


def test_derive_keeps_incomplete_patients(spark, hand_worked):
    df = cohort_frame(spark, presets.hospital_cohort(hand_worked), drop_incomplete=False)
    assert sorted(r[0] for r in df.select("pseudo_id").collect()) == [1, 2, 3, 4, 5]


def test_resume_reuses_and_rebuilds(spark, hand_worked, tmp_path):
    spec = presets.hospital_cohort(hand_worked)
    work = str(tmp_path / "work")
    first = build_cohort(spark, spec, work)
    assert not any(r.reused for r in first.checkpoints)
    assert all(r.keys_checked(spark) for r in first.checkpoints)
    again = build_cohort(spark, spec, work)
    assert all(r.reused and r.keys_checked(spark) for r in again.checkpoints)
    assert_same_rows(rows_of(spark.read.parquet(again.output)), HAND_WORKED_COHORT)

    # A partial checkpoint (an attempt with no completion marker) is never loaded.
    smoking = presets.smoking_spec(hand_worked)
    root = f"{work}/checkpoints"
    folder = [n for n in list_dir(spark, root) if n.startswith("smoking_answers-")][0]
    os.makedirs(f"{root}/{folder}/attempt-partial", exist_ok=True)
    df, res = checkpointed_reduction(spark, smoking, root)
    assert res.reused and "attempt-partial" not in res.path

    # A changed input makes the checkpoint stale: the table is reduced again.
    rows = hand_worked_rows()
    rows["smoking_answers"].append({"pseudo_id": 2, "smoker": "Ja"})
    write_tables(spark, hand_worked, {**rows})
    third = build_cohort(spark, spec, work)
    reused = {r.table: r.reused for r in third.checkpoints}
    assert reused["smoking_answers"] is False
    out = {r[0]: r for r in rows_of(spark.read.parquet(third.output))}
    assert out[2][3] == 1


def test_spec_change_rebuilds_only_that_table(spark, hand_worked, tmp_path):
    work = str(tmp_path / "work")
    build_cohort(spark, presets.hospital_cohort(hand_worked), work)
    changed = presets.hospital_cohort(hand_worked, {"RKRE;BL": "creatinine", "HB;BL": "hemoglobin"})
    run = build_cohort(spark, changed, work)
    reused = {r.table: r.reused for r in run.checkpoints}
    assert reused["lab_results"] is False
    assert all(v for k, v in reused.items() if k != "lab_results")
    out = {r[0]: r for r in rows_of(spark.read.parquet(run.output))}
    assert out[3][-1] == 8.5


def test_duplicate_key_stops_the_job(spark):
    good = spark.createDataFrame([(1,), (2,)], "pseudo_id bigint")
    bad = spark.createDataFrame([(1,), (1,)], "pseudo_id bigint")
    assert_unique_keys({"good": good}, "pseudo_id")
    with pytest.raises(DuplicateKeyError, match="bad"):
        assert_unique_keys({"good": good, "bad": bad}, "pseudo_id")


def test_unknown_step_is_an_error(spark, hand_worked):
    from cohortwright.plans.cohort import reduce_table
    from cohortwright.plans.spec import Step, TableSpec

    spec = TableSpec("smoking_answers", f"{hand_worked}/smoking_answers.parquet", "pseudo_id", ("smoker",),
                     (Step("no_such_step"),))
    with pytest.raises(ValueError, match="unknown operation"):
        reduce_table(spark, spec)
    spec = TableSpec("smoking_answers", f"{hand_worked}/smoking_answers.parquet", "pseudo_id", ("smoker",),
                     (Step("flag_smoker", {"answer_col": "nope"}),))
    with pytest.raises(ValueError, match="nope"):
        reduce_table(spark, spec)


def test_spec_round_trips_through_json(spark, hand_worked, tmp_path):
    import json

    from cohortwright.plans.spec import load_cohort_spec

    spec = presets.hospital_cohort(hand_worked)
    path = tmp_path / "cohort.json"
    path.write_text(json.dumps(spec.to_dict()))
    loaded = load_cohort_spec(str(path))
    assert loaded == spec
    assert_same_rows(rows_of(cohort_frame(spark, loaded)), HAND_WORKED_COHORT)


def test_bundled_json_spec_equals_preset(hand_worked):
    from importlib import resources

    from cohortwright.plans.spec import load_cohort_spec

    path = resources.files("cohortwright.plans") / "hospital_cohort.json"
    assert load_cohort_spec(str(path), hand_worked) == presets.hospital_cohort(hand_worked)
