"""Streaming reductions: any batch cut, stops and crashes, equal to the batch result."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cohortwright.operators import pivot
from cohortwright.plans import presets
from cohortwright.plans.cohort import cohort_frame
from cohortwright.sources.keyed import KeyedTable
from cohortwright.sources.parquet import nan_to_null
from cohortwright.sources.schemas import HOSPITAL_SCHEMAS
from cohortwright.streaming import reductions as R
from tests.builders import hand_worked_rows, write_tables
from tests.compare import assert_same_rows, rows_of

T0 = dt.datetime(2020, 1, 1)


def _lab_rows(n=240, seed=3):
    rnd = random.Random(seed)
    rows = []
    for seq in range(n):
        c = T0 + dt.timedelta(hours=rnd.randrange(24 * 40))
        rows.append((rnd.choice([1, 2, 3, 4, None]), seq, rnd.choice(["RKRE;BL", "HB;BL", "rkre;bl"]),
                     rnd.choice([1.0, 2.5, None, float("nan"), float("inf")]),
                     c, c + dt.timedelta(hours=rnd.choice([1, 2, 30, 24 * 9]))))
    return rows + rows[:15]


def _land(spark, rows, folder, parts, by):
    rows = sorted(rows, key=by)
    size = -(-len(rows) // parts)
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, HOSPITAL_SCHEMAS["lab_results"]).coalesce(1).write.parquet(f"{folder}/s{i:03d}")


def test_last_value_stream_survives_crash_and_restart(spark, tmp_path):
    rows = _lab_rows()
    src = str(tmp_path / "in")
    _land(spark, rows, src, 6, by=lambda r: r[5])
    store = KeyedTable(spark, str(tmp_path / "out"), ["pseudo_id"])
    ck = str(tmp_path / "ck")
    crashed = {"done": False}

    def crash_once(batch):
        # Write this batch's merge, then fail before the stream commits it.
        if not crashed["done"] and store.latest_path() is not None:
            crashed["done"] = True
            store.upsert(batch, None, tag="pending")
            raise RuntimeError("simulated executor loss")
        return batch, None

    with pytest.raises(Exception):
        R.run_keyed(R.lab_last_value_state(R.read_stream(spark, src, "lab_results", 1)), store, ck, to_rows=crash_once)
    R.run_keyed(R.lab_last_value_state(R.read_stream(spark, src, "lab_results", 1)), store, ck, stop_after_batches=1)
    R.run_keyed(R.lab_last_value_state(R.read_stream(spark, src, "lab_results", 1)), store, ck)
    labs = nan_to_null(spark.createDataFrame(rows, HOSPITAL_SCHEMAS["lab_results"]))
    expected = pivot.pivot(labs, "pseudo_id", "lab_code", "lab_value", {"RKRE;BL": "creatinine"})
    assert_same_rows(rows_of(store.read()), rows_of(expected))


def test_late_counts_stream(spark, tmp_path):
    rows = _lab_rows(seed=5)
    # Made-up rows stamped as collected after they arrived, early in the feed.
    rows += [(1, 10_000 + i, "HB;BL", 3.0, T0 + dt.timedelta(days=30), T0 + dt.timedelta(hours=i)) for i in range(3)]
    src = str(tmp_path / "in")
    _land(spark, rows, src, 5, by=lambda r: r[5])
    store = KeyedTable(spark, str(tmp_path / "out"), R.LATE_COUNT_KEYS)
    R.run_keyed(R.late_lab_daily_counts(R.read_stream(spark, src, "lab_results", 1)), store, str(tmp_path / "ck"))
    counted = [r for r in rows if r[4] is not None and (r[5] - r[4]) <= dt.timedelta(days=7)]
    expected = {}
    for r in counted:
        k = (dt.datetime(r[4].year, r[4].month, r[4].day), r[2])
        n, vals = expected.get(k, (0, []))
        v = r[3]
        ok = v is not None and v == v and abs(v) != float("inf")
        expected[k] = (n + 1, vals + ([v] if ok else []))
    exp_rows = [(k[0], k[1], n, (sum(v) / len(v)) if v else None) for k, (n, v) in expected.items()]
    assert_same_rows(rows_of(R.late_lab_daily_rows(store.read())), exp_rows)


def test_cohort_stream_equals_batch(spark, tmp_path):
    rows = hand_worked_rows()
    tables = write_tables(spark, str(tmp_path / "tables"), rows)
    streams = {name: R.read_stream(spark, f"{tables}/{name}.parquet", name) for name in HOSPITAL_SCHEMAS}
    store = KeyedTable(spark, str(tmp_path / "out"), ["pseudo_id"])
    R.run_keyed(R.cohort_state(streams), store, str(tmp_path / "ck"), to_rows=R.cohort_rows)
    batch = cohort_frame(spark, presets.hospital_cohort(tables))
    assert_same_rows(rows_of(store.read().select(*batch.columns)), rows_of(batch))
