"""Creatinine alerts while results arrive in any order. All results are made up."""

from __future__ import annotations

import datetime as dt
import random

from cohortwright.sources.keyed import KeyedTable
from cohortwright.sources.schemas import HOSPITAL_SCHEMAS
from cohortwright.streaming import reductions as R
from cohortwright.streaming.alerts import alerts_from, creatinine_readings

T0, WEEK = dt.datetime(2020, 1, 1), dt.timedelta(days=7)


def test_alerts_do_not_depend_on_arrival(spark, tmp_path):
    rng = random.Random(2)
    second = dt.timedelta(seconds=1)
    # Exactly a week apart counts, a second more does not, nor does the same moment.
    results = [(9, 10.0, T0), (9, 15.0, T0 + WEEK), (8, 10.0, T0), (8, 15.0, T0 + WEEK + second), (7, 10.0, T0), (7, 90.0, T0)]
    results += [(rng.choice([1, 1, 2]), rng.choice([-1.0, 0.0, float("inf"), None, *[rng.uniform(50, 100)] * 8]), T0 + dt.timedelta(hours=rng.randrange(900))) for _ in range(120)]
    names = HOSPITAL_SCHEMAS["lab_results"].fieldNames()
    rows = [
        {"seq": seq, "pseudo_id": key, "lab_code": "RKRE;BL", "lab_value": value, "collected_at": at, "received_at": at}
        for seq, (key, value, at) in enumerate(results)
    ]
    late = rng.sample(rows, len(rows)) + rows[:9]
    readings, found = (KeyedTable(spark, str(tmp_path / name), ["seq"]) for name in ("readings", "alerts"))
    for i in range(3):
        part = [tuple(r.get(n) for n in names) for r in late[i::3]]
        spark.createDataFrame(part, HOSPITAL_SCHEMAS["lab_results"]).coalesce(1).write.parquet(str(tmp_path / f"in/{i}"))
        stream = creatinine_readings(R.read_stream(spark, str(tmp_path / "in"), "lab_results"))
        R.run_keyed(stream, found, str(tmp_path / "checkpoint"), to_rows=alerts_from(readings))

    used = [(seq, *r) for seq, r in enumerate(results) if r[1] is not None and 0 < r[1] < float("inf")]
    expected = {}
    for seq, key, value, at in used:
        earlier = [v for _, k, v, t in used if k == key and at - WEEK <= t < at]
        if earlier and value >= min(earlier) * 1.5:
            expected[seq] = min(earlier)
    assert {1} <= set(expected) and not {3, 5} & set(expected) and len(expected) > 10
    assert {r["seq"]: r["baseline"] for r in found.read().collect()} == expected
