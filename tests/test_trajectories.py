"""Patients followed through time, on small hand-worked tables. All patients are made up."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from cohortwright.operators.history import heavy_slices, running
from cohortwright.plans import trajectories
from tests.builders import write_tables

D = dt.datetime


def patient(key: int, **more) -> dict:
    return {"pseudo_id": key, "birth_year": 1950, "sex": "Man", **more}


def admission(key: int, number: int, date: str | None) -> dict:
    return {"pseudo_id": key, "admission_id": number, "admission_date": date}


def lab(key: int, seq: int, value: float | None, at: D, code: str = "RKRE;BL") -> dict:
    return {"pseudo_id": key, "seq": seq, "lab_code": code, "lab_value": value, "collected_at": at, "received_at": at}


# --- running totals -------------------------------------------------------------


def test_running_totals_of_a_heavy_key_equal_those_of_one_sort(spark):
    rng = random.Random(1)
    rows = [(1 if i % 3 == 0 else 100 + i % 40, D(2020, 1, 1 + rng.randint(0, 27), rng.randint(0, 2)), i) for i in range(3000)]
    table = spark.createDataFrame(rows, "k long, at timestamp_ntz, v long")
    totals = {"n": ("sum", F.lit(1)), "best": ("max", F.when(F.col("v") % 7 == 0, F.struct("v")))}
    slices = heavy_slices(table, "k", "at", 100)
    assert [r["k"] for r in slices.collect()] == [1]
    sliced = running(table, "k", "at", totals, ["v"], slices)
    assert sorted(map(str, sliced.collect())) == sorted(map(str, running(table, "k", "at", totals, ["v"]).collect()))
    largest = sliced.groupBy("k").agg(F.max("n").alias("n"), F.count("*").alias("rows")).collect()
    assert all(r["n"] == r["rows"] for r in largest)


def test_no_key_is_heavy_in_a_small_table(spark):
    table = spark.createDataFrame([(1, D(2020, 1, 1))], "k long, at timestamp_ntz")
    assert heavy_slices(table, "k", "at") is None


# --- timeline ---------------------------------------------------------------------


def test_timeline_numbers_events_with_ties_and_copies(spark, scratch):
    at = D(2020, 1, 1)
    rows = {
        "patients": [patient(1, death_date="2020-01-01"), patient(1, death_date="2020-01-01")],
        "admission_log": [admission(1, 5, "2020-01-01"), admission(1, 6, "2020-01-01"), admission(1, 7, "2020-02-30"), admission(2, 8, "2020-01-01")],
        "lab_results": [lab(1, 1, 2.0, at), lab(1, 2, 2.0, at), lab(1, 2, 2.0, at), lab(1, 3, math.nan, at), lab(1, 4, math.inf, D(2019, 1, 1))],
        "diagnosis_history": [{"pseudo_id": 1, "description": t, "recorded_at": at} for t in ("b", "B ", None, "b")],
    }
    found = trajectories.patient_timeline(spark, write_tables(spark, scratch, rows)).orderBy("position").collect()
    assert [(r["position"], r["kind"], r["code"], r["value"]) for r in found] == [
        (1, "lab", "RKRE;BL", math.inf),
        (2, "admission", None, None),
        (3, "admission", None, None),
        (4, "death", None, None),
        (5, "diagnosis", None, None),
        (6, "diagnosis", "B ", None),
        (7, "diagnosis", "b", None),
        (8, "lab", "RKRE;BL", None),
        (9, "lab", "RKRE;BL", 2.0),
        (10, "lab", "RKRE;BL", 2.0),
    ]


def test_timeline_of_a_patient_with_a_third_of_all_rows_has_no_gaps(spark, scratch, monkeypatch):
    rng = random.Random(2)
    labs = [lab(1 if i % 3 == 0 else i, i, float(i), D(2020, 1, rng.randint(1, 28), rng.randint(0, 23))) for i in range(3000)]
    folder = write_tables(spark, scratch, {"patients": [patient(i) for i in range(3000)], "lab_results": labs})
    plain = {tuple(r) for r in trajectories.patient_timeline(spark, folder).collect()}
    monkeypatch.setattr(trajectories, "heavy_slices", lambda rows, key, time: heavy_slices(rows, key, time, 100))
    assert {tuple(r) for r in trajectories.patient_timeline(spark, folder).collect()} == plain
    assert sorted(r[1] for r in plain if r[0] == 1) == list(range(1, 1002))


# --- features at admission ----------------------------------------------------------


def history() -> dict[str, list[dict]]:
    return {
        "patients": [patient(1), patient(2, sex="Vrouw")],
        "admission_log": [admission(1, 10, "2020-01-10"), admission(1, 11, "2020-01-20"), admission(1, 12, "2020-01-20"), admission(1, 12, "2020-01-20"), admission(2, 20, "2020-01-10"), admission(3, 30, "2020-01-10")],
        "smoking_answers": [{"pseudo_id": 1, "smoker": "Ja", "recorded_at": D(2020, 1, 10)}, {"pseudo_id": 2, "smoker": "Ja", "recorded_at": None}],
        "diagnosis_history": [{"pseudo_id": 1, "description": "DIABETES", "recorded_at": D(2020, 1, 9)}],
        "drug_administrations": [
            {"pseudo_id": 1, "atc_code": None, "administered_at": D(2020, 1, 9)},
            {"pseudo_id": 1, "atc_code": "C09AA05", "administered_at": D(2020, 1, 15)},
        ],
        "lab_results": [lab(1, 9, 80.0, D(2020, 1, 1)), lab(1, 8, 70.0, D(2020, 1, 5)), lab(1, 7, None, D(2020, 1, 6)), lab(1, 12, 95.0, D(2020, 1, 12))],
    }


def test_features_hold_only_what_was_known(spark, scratch):
    found = trajectories.features_at_admission(spark, write_tables(spark, scratch, history())).drop("admitted_at")
    assert sorted(map(tuple, found.collect())) == [
        (10, 1, 0, 70, 0, 0, 1, 0, 0, 80.0),
        (11, 1, 0, 70, 1, 1, 1, 1, 0, 95.0),
        (12, 1, 0, 70, 1, 1, 1, 1, 0, 95.0),
        (20, 2, 1, 70, 0, 0, 0, None, None, None),
    ]


def test_later_rows_change_no_earlier_feature(spark, scratch):
    before = trajectories.features_at_admission(spark, write_tables(spark, f"{scratch}/a", history())).collect()
    rows, late = history(), D(2020, 1, 20)
    rows["admission_log"].append(admission(2, 21, "2020-01-20"))
    rows["smoking_answers"].append({"pseudo_id": 2, "smoker": "Ja", "recorded_at": late})
    rows["diagnosis_history"].append({"pseudo_id": 2, "description": "diabetes", "recorded_at": late})
    rows["drug_administrations"].append({"pseudo_id": 1, "atc_code": "C07AB02", "administered_at": late})
    rows["lab_results"].append(lab(1, 99, 200.0, late))
    after = trajectories.features_at_admission(spark, write_tables(spark, f"{scratch}/b", rows)).collect()
    assert set(before) == {r for r in after if r["admission_id"] != 21}


# --- episodes -------------------------------------------------------------------------


def test_a_gap_of_exactly_thirty_days_stays_in_an_episode(spark, scratch):
    start = D(2020, 1, 1, 12)
    times = [start, start, start + dt.timedelta(30), start + dt.timedelta(60, 1), start + dt.timedelta(61)]
    drugs = [{"pseudo_id": 1, "atc_code": "C09AA05", "administered_at": t, "dose_mg": 5.0} for t in times]
    drugs += [{"pseudo_id": 1, "atc_code": "C09AA01", "administered_at": start, "dose_mg": 5.0}]
    drugs += [{"pseudo_id": 1, "atc_code": "C07AB02", "administered_at": start}, {"atc_code": "C07AB02", "administered_at": start}]
    found = trajectories.treatment_episodes(spark, write_tables(spark, scratch, {"drug_administrations": drugs}))
    assert sorted(map(tuple, found.collect())) == [
        (1, "ace", 1, start, start + dt.timedelta(30), 3),
        (1, "ace", 2, start + dt.timedelta(60, 1), start + dt.timedelta(61), 2),
        (1, "beta", 1, start, start, 1),
    ]


# --- survival and comparison -------------------------------------------------------------


def cohort_rows(n: int) -> dict[str, list[dict]]:
    rng = random.Random(3)
    rows: dict[str, list[dict]] = {name: [] for name in ("patients", "admission_log", "bmi_readings", "bp_readings", "drug_administrations", "lab_results")}
    for i in range(n):
        dead = f"2020-01-{rng.randint(1, 28):02d}" if rng.random() < 0.5 else None
        rows["patients"].append(patient(i, death_date=dead))
        rows["admission_log"].append(admission(i, i, "2020-01-05"))
        rows["bmi_readings"].append({"pseudo_id": i, "contact_id": 1, "bmi": rng.choice([20.0, 25.0, 31.5, math.inf])})
        rows["bp_readings"].append({"pseudo_id": i, "contact_id": 1, "systolic": 120.0})
        rows["lab_results"].append(lab(i, i, 80.0, D(2020, 1, rng.randint(5, 28), 3)))
        if i % 5:
            code = ("C09AA05", "C07AB02")[i % 2]
            rows["drug_administrations"].append({"pseudo_id": i, "atc_code": code, "administered_at": D(2019, 1, 1)})
    return rows


def test_survival_equals_a_plain_estimate(spark, scratch):
    rows = cohort_rows(60)
    found = trajectories.survival_curves(spark, write_tables(spark, scratch, rows)).collect()
    given = {i: (None, None) if not i % 5 else ((1, 0), (0, 1))[i % 2] for i in range(60)}
    followed = {}
    for i, (p, result) in enumerate(zip(rows["patients"], rows["lab_results"], strict=True)):
        day = int(p["death_date"][-2:]) - 5 if p["death_date"] else result["collected_at"].day - 5
        if day >= 0:
            followed[i] = (day, bool(p["death_date"]))
    expected = []
    for k, drug in enumerate(("ace", "beta")):
        for group in (None, 0, 1):
            members = [v for i, v in followed.items() if given[i][k] == group]
            survival = 1.0
            for day in sorted({d for d, died in members if died}):
                at_risk, deaths = sum(d >= day for d, _ in members), sum(m == (day, True) for m in members)
                survival *= 1 - deaths / at_risk
                expected.append((drug, group, day, at_risk, deaths, pytest.approx(survival)))
    found.sort(key=lambda r: (r["drug"], -1 if r["given"] is None else r["given"], r["day"]))
    assert list(map(tuple, found)) == expected


def test_comparison_equals_hand_worked_values(spark, scratch):
    rows = {name: [] for name in ("patients", "bmi_readings", "bp_readings", "drug_administrations")}
    for i, (bmi, code) in enumerate([(20.0, "C09AA05"), (24.0, "C09AA05"), (30.0, "X"), (34.0, "X"), (math.inf, "X"), (50.0, None)]):
        rows["patients"].append(patient(i))
        rows["bmi_readings"].append({"pseudo_id": i, "contact_id": 1, "bmi": bmi})
        rows["bp_readings"].append({"pseudo_id": i, "contact_id": 1, "systolic": 120.0})
        if code:
            rows["drug_administrations"].append({"pseudo_id": i, "atc_code": code, "administered_at": D(2019, 1, 1)})
    found = {(r["drug"], r["feature"]): tuple(r)[2:] for r in trajectories.baseline_comparison(spark, write_tables(spark, scratch, rows)).collect()}
    sd = math.sqrt(8)
    assert found["ace", "bmi"] == (2, 22.0, pytest.approx(sd), 2, 32.0, pytest.approx(sd), pytest.approx(-10 / sd))
    assert found["ace", "systolic"] == (2, 120.0, 0.0, 3, 120.0, 0.0, None)
    assert found["beta", "ace"] == (0, None, None, 5, pytest.approx(0.4), pytest.approx(math.sqrt(0.3)), None)
    assert len(found) == 16


def test_empty_tables(spark, scratch):
    folder = write_tables(spark, scratch, {})
    for job in ("patient_timeline", "features_at_admission", "treatment_episodes", "survival_curves"):
        assert getattr(trajectories, job)(spark, folder).count() == 0
    assert trajectories.baseline_comparison(spark, folder).count() == 16


# --- lab tests around the start of a drug -------------------------------------------


def test_lab_change_takes_the_nearest_results_within_a_year(spark, scratch):
    start, year = D(2020, 6, 1, 12), dt.timedelta(days=365)
    second = dt.timedelta(seconds=1)

    def drug(key: int, at: D, code: str | None = "A") -> dict:
        return {"pseudo_id": key, "atc_code": code, "administered_at": at}

    rows = {
        "drug_administrations": [drug(k, start) for k in (1, 1, 2, 3, 4)] + [drug(1, start + year), drug(1, start + second, "B"), drug(1, start, "NA"), drug(1, start, None)],
        "lab_results": [
            # Equal times: the larger number is the later one. A result at the start is before it.
            lab(1, 1, 9.0, start), lab(1, 2, 10.0, start), lab(1, 2, 10.0, start), lab(1, 3, math.nan, start + second),
            lab(1, 4, 12.0, start + 2 * second), lab(1, 5, 99.0, start + 2 * second), lab(1, 6, 99.0, start + 3 * second),
            # Exactly a year away still counts, a second more does not.
            lab(2, 7, 20.0, start - year), lab(2, 8, 14.0, start + year),
            lab(3, 9, 20.0, start - year - second), lab(3, 10, 14.0, start + year),
            lab(4, 11, 20.0, start), lab(4, 12, 14.0, start + second, "HB;BL"),
        ],
    }
    found = trajectories.lab_change_after_drug(spark, write_tables(spark, scratch, rows)).orderBy("atc_code").collect()
    assert [tuple(r) for r in found] == [("A", "RKRE;BL", 2, 15.0, 13.0, 1, 1), ("B", "RKRE;BL", 1, 10.0, 12.0, 1, 0)]
