"""Keyed tables, batch merges in any order, and touched-patient cohort updates."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from cohortwright.plans import presets
from cohortwright.plans.cohort import cohort_frame
from cohortwright.plans.incremental import LAB_KEYS, merge_lab_batch, update_cohort, usable_lab_rows
from cohortwright.session import file_listing
from cohortwright.sources import keyed
from cohortwright.sources.keyed import KeyedTable
from cohortwright.sources.schemas import HOSPITAL_SCHEMAS
from cohortwright.sources.sinks import complete_versions
from tests.builders import HAND_WORKED_COHORT, hand_worked_rows, write_tables
from tests.compare import assert_same_rows, rows_of


def test_keyed_upsert_delete_and_tags(spark, tmp_path):
    store = KeyedTable(spark, str(tmp_path / "kt"), ["k"])
    store.upsert(spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string"), tag="t1")
    store.upsert(
        spark.createDataFrame([(2, "B"), (3, "c")], "k bigint, v string"),
        deletes=spark.createDataFrame([(1,)], "k bigint"),
        tag="t2",
    )
    assert store.upsert(spark.createDataFrame([(9, "z")], "k bigint, v string"), tag="t2") is None
    assert sorted(tuple(r) for r in store.read().collect()) == [(2, "B"), (3, "c")]


def written(spark, path: str) -> int:
    return sum(length for _, length, _ in file_listing(spark, path))


def test_a_small_merge_writes_in_proportion_to_the_batch(spark, tmp_path):
    store = KeyedTable(spark, str(tmp_path / "kt"), ["k"])
    table = spark.range(200_000).selectExpr("id as k", "uuid() as v").coalesce(1)
    whole = store.replace(table)
    path = store.upsert(spark.createDataFrame([(i, "new") for i in range(100)], "k bigint, v string").coalesce(1))
    assert written(spark, path) < written(spark, whole) / 1000
    assert store.read().where("v = 'new'").count() == 100
    assert store.read().count() == 200_000


def test_many_merges_equal_a_dictionary(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "MOST_CHANGES", 3)
    rng = random.Random(5)
    store, expected = KeyedTable(spark, str(tmp_path / "kt"), ["k"]), {i: "first" for i in range(3000)}
    store.replace(spark.createDataFrame(list(expected.items()), "k bigint, v string").selectExpr("k", "v", "uuid() as u"))
    kinds = set()
    for merge in range(8):
        new = {rng.randrange(3100): f"merge {merge}" for _ in range(5000 if merge == 6 else 3)}
        gone = set(rng.sample(range(3000), 2)) - set(new)
        updates = spark.createDataFrame(list(new.items()), "k bigint, v string").selectExpr("k", "v", "uuid() as u").coalesce(1)
        store.upsert(updates, spark.createDataFrame([(k,) for k in gone], "k bigint").coalesce(1))
        expected = {k: v for k, v in expected.items() if k not in gone} | new
        meta = next(complete_versions(spark, store.folder))[1]
        kinds.add((meta["whole"], meta["joined"]))
        assert {r["k"]: r["v"] for r in store.read().collect()} == expected
        assert store.read().count() == len(expected)
    assert kinds == {(False, False), (False, True), (True, False)}


def test_lab_batches_in_any_order_equal_whole_rule(spark, tmp_path):
    rnd = random.Random(7)
    t0 = dt.datetime(2020, 1, 1)
    rows = []
    for seq in range(1, 300):
        rows.append((rnd.choice([1, 2, 3, None]), seq, rnd.choice(["A", "B", "a"]),
                     rnd.choice([1.0, 2.0, None, float("nan"), float("inf")]),
                     t0, t0 + dt.timedelta(days=rnd.randrange(12))))
    rows += rows[:20]  # exact copies
    labs = spark.createDataFrame(rows, HOSPITAL_SCHEMAS["lab_results"]).withColumn("day", F.to_date("received_at"))
    days = [r[0] for r in labs.select("day").distinct().collect()]
    rnd.shuffle(days)
    store = KeyedTable(spark, str(tmp_path / "latest"), LAB_KEYS)
    for d in days:
        merge_lab_batch(store, labs.where(F.col("day") == F.lit(d)).drop("day"), tag=str(d))
    got = store.read()
    assert got.groupBy(*LAB_KEYS).count().where("count > 1").count() == 0
    usable = usable_lab_rows(labs.drop("day"))
    best = usable.groupBy(*LAB_KEYS).agg(F.max("last_seq").alias("last_seq"))
    expected = usable.join(best, [*LAB_KEYS, "last_seq"]).distinct()
    assert_same_rows(rows_of(got.select(*expected.columns)), rows_of(expected))


def test_update_cohort_equals_fresh_build(spark, tmp_path):
    rows = hand_worked_rows()
    src = str(tmp_path / "src")
    write_tables(spark, src, rows)
    spec = presets.hospital_cohort(src)
    store = KeyedTable(spark, str(tmp_path / "cohort"), ["pseudo_id"])
    store.replace(cohort_frame(spark, spec))
    assert_same_rows(rows_of(store.read()), HAND_WORKED_COHORT)
    # New rows: an earlier, empty bmi contact for patient 1 (who then leaves the
    # cohort) and a blood pressure for patient 5 (who then joins it).
    new = {
        "bmi_readings": [{"pseudo_id": 1, "contact_id": 1, "bmi": None}],
        "bp_readings": [{"pseudo_id": 5, "contact_id": 50, "systolic": 118.0}],
    }
    for name, recs in new.items():
        schema = HOSPITAL_SCHEMAS[name]
        df = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in recs], schema)
        df.write.mode("append").parquet(f"{src}/{name}.parquet")
    new_frames = {
        name: spark.createDataFrame(
            [tuple(r.get(f.name) for f in HOSPITAL_SCHEMAS[name].fields) for r in recs], HOSPITAL_SCHEMAS[name]
        )
        for name, recs in new.items()
    }
    update_cohort(spark, spec, store, new_frames)
    fresh = cohort_frame(spark, spec)
    got = rows_of(store.read().select(*fresh.columns))
    assert_same_rows(got, rows_of(fresh))
    assert sorted(r[0] for r in got) == [2, 3, 5]
