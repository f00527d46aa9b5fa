"""Table operators on small built tables, including odd rows."""

from __future__ import annotations

import pytest

from cohortwright.operators import clean, joins, pivot, quality, reduce
from cohortwright.plans.spec import Step, apply_step
from cohortwright.sources.parquet import nan_to_null
from tests.compare import assert_same_rows, rows_of

INF = float("inf")


@pytest.fixture()
def labs(spark):
    rows = [
        (1, 1, "A", 1.0), (1, 2, "A", 2.0), (1, 3, "A", None), (1, 3, "A", None),
        (1, 4, "B", float("nan")), (1, 5, "B", INF), (2, 6, "A", 5.0), (2, 7, "a", 9.0),
        (None, 8, "A", 7.0), (3, 9, "B", None), (4, 10, "C", 1.0),
    ]
    return nan_to_null(spark.createDataFrame(rows, "k bigint, seq bigint, code string, v double"))


def test_pivot_last_first_count_mean(spark, labs):
    al = {"A": "a", "B": "b", "Z": "z"}
    last = rows_of(pivot.pivot(labs, "k", "code", "v", al, "last"))
    assert_same_rows(last, [(1, 2.0, INF, None), (2, 5.0, None, None), (3, None, None, None)])
    first = rows_of(pivot.pivot(labs, "k", "code", "v", al, "first"))
    assert_same_rows(first, [(1, 1.0, INF, None), (2, 5.0, None, None), (3, None, None, None)])
    count = rows_of(pivot.pivot(labs, "k", "code", "v", al, "count"))
    assert_same_rows(count, [(1, 2, 1, 0), (2, 1, 0, 0), (3, 0, 0, 0)])
    mean = rows_of(pivot.pivot(labs, "k", "code", "v", al, "mean", None))
    assert_same_rows(mean, [(1, 1.5, None, None), (2, 5.0, None, None), (3, None, None, None)])


def test_pivot_independent_of_partitioning(spark, labs):
    al = {"A": "a", "B": "b"}
    a = rows_of(pivot.pivot(labs.repartition(1), "k", "code", "v", al))
    b = rows_of(pivot.pivot(labs.repartition(7, "seq"), "k", "code", "v", al))
    assert_same_rows(a, b)


def test_repeat_measure_audit(spark):
    df = spark.createDataFrame(
        [(1, "A", 1.0)] * 3 + [(1, "B", 1.0)] * 2 + [(2, "A", None)] * 4 + [(None, "A", 1.0)] * 3,
        "k bigint, code string, v double",
    )
    assert pivot.repeat_measure_audit(df, "k", "code", "v", ["A", "B"]).first()[0] == 1


def test_first_finite(spark, labs):
    out = rows_of(reduce.first_finite(labs, ["k", "code"], "v", "seq"))
    assert_same_rows(out, [(1, "A", 1, 1.0), (2, "A", 6, 5.0), (2, "a", 7, 9.0), (4, "C", 10, 1.0)])


def test_keep_first_nulls_last_and_ties(spark):
    df = spark.createDataFrame(
        [(1, None, 1.0), (1, 5, None), (1, 5, 3.0), (2, None, 2.0), (2, None, None), (None, 1, 1.0)],
        "k bigint, c bigint, v double",
    )
    out = rows_of(reduce.keep_first(df, "k", "c", ["v"]))
    assert_same_rows(out, [(1, 5, 3.0), (2, None, 2.0)])


def test_keep_first_by_datetime(spark):
    df = spark.createDataFrame(
        [(1, 10, "2020-01-02"), (1, 11, "2020-01-01"), (1, 9, "2020-01-01"), (2, 20, "bad"), (2, 21, None)],
        "k bigint, id bigint, d string",
    )
    out = {r[0]: r[1] for r in reduce.keep_first_by_datetime(df, "k", "d", ["id"]).collect()}
    assert out == {1: 9, 2: 20}


def test_fill_nulls_checks_types(spark):
    df = spark.createDataFrame([(None, None, "")], "m int, s string, t string")
    assert clean.fill_nulls(df, {"m": 0, "s": "x"}).first() == (0, "x", "")
    with pytest.raises(TypeError):
        clean.fill_nulls(df, {"m": "zero"})
    with pytest.raises(TypeError):
        clean.fill_nulls(df, {"m": 0.5})
    with pytest.raises(ValueError):
        clean.fill_nulls(df, {"nope": 1})


def test_select_final_ignores_case(spark):
    df = spark.createDataFrame([(1, "Man", 1950)], "pseudo_id bigint, sex string, birth_year int")
    assert clean.select_final(df, "pseudo_id", ["SEX", "Birth_Year"]).columns == ["pseudo_id", "sex", "birth_year"]
    with pytest.raises(ValueError, match="nope"):
        clean.select_final(df, "pseudo_id", ["nope"])
    with pytest.raises(ValueError, match="several"):
        clean.select_final(spark.createDataFrame([(1, 2, 3)], "pseudo_id int, a int, A int"), "pseudo_id", ["a"])


def test_drop_nulls_treats_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0, 2.0), (float("nan"), 1.0), (None, 1.0), (1.0, None)], "a double, b double")
    assert clean.drop_nulls(df, ["a", "b"]).count() == 1
    assert clean.drop_nulls(df).count() == 1


def test_replace_sentinels(spark):
    df = spark.createDataFrame([(None, "NA"), ("NA", "na"), (" NA", "x")], "code string, other string")
    out = [tuple(r) for r in clean.replace_sentinels(df, "code").collect()]
    assert out == [("missing", "missing"), ("missing", "na"), (" NA", "x")]


def test_recode_values_exact(spark):
    df = spark.createDataFrame([("Man",), ("man",), ("Vrouw ",), (None,), ("Vrouw",)], "sex string")
    out = [r[0] for r in clean.recode_values(df, "sex", {"Man": 0, "Vrouw": 1}).collect()]
    assert out == [0, None, None, None, 1]
    nums = spark.createDataFrame([(7,), (8,)], "code int")
    assert [r[0] for r in clean.recode_values(nums, "code", {"7": "seven"}).collect()] == ["seven", None]


def test_diff_columns_seconds_and_numbers(spark):
    import datetime as dt

    df = spark.createDataFrame(
        [(dt.datetime(2020, 1, 1), dt.datetime(2019, 12, 31, 23, 59, 0), 3, 5)],
        "s timestamp_ntz, e timestamp_ntz, a int, b int",
    )
    out = clean.diff_columns(clean.diff_columns(df, "d", "s", "e"), "n", "a", "b").first()
    assert (out["d"], out["n"]) == (-60, 2)


def test_join_left_natural_null_safe(spark):
    left = spark.createDataFrame([(1, None, 20.0), (2, 5, 21.0), (3, 6, 22.0)], "k bigint, c bigint, bmi double")
    right = spark.createDataFrame([(1, None, 120.0), (2, 7, 130.0), (3, 6, 140.0)], "k bigint, c bigint, s double")
    out = rows_of(joins.join_left_natural(left, right, "k"))
    assert_same_rows(out, [(1, None, 20.0, 120.0), (2, 5, 21.0, None), (3, 6, 22.0, 140.0)])


def test_join_left_key_keeps_spine_and_rejects_clashes(spark):
    spine = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k bigint")
    t = spark.createDataFrame([(1, "x"), (None, "n"), (9, "z")], "k bigint, v string")
    out = joins.join_left_key(spine, [t], "k")
    assert out.count() == 4
    with pytest.raises(ValueError, match="already present"):
        joins.join_left_key(out, [t], "k")


def test_chain_fused_equals_joined(spark):
    df = spark.createDataFrame(
        [(1, "C09AA01"), (1, None), (2, "C07AB02"), (3, "NA"), (None, "C09AA01")], "k bigint, code string"
    )
    fused = apply_step(df, "k", Step("chain", {"branches": [
        Step("flag_ace_inhibitor", {"code_col": "code"}), Step("flag_beta_blocker", {"code_col": "code"})]}))
    joined = joins.chain_outer_join(df, "k", [
        lambda d: reduce.flag_ace_inhibitor(d, "k", "code"), lambda d: reduce.flag_beta_blocker(d, "k", "code")])
    expected = [(1, 1, 0), (2, 0, 1), (3, 0, 0)]
    assert_same_rows(rows_of(fused), expected)
    assert_same_rows(rows_of(joined.select("k", "ace", "beta")), expected)


def test_check_unique_key(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k bigint")
    assert_same_rows(rows_of(quality.check_unique_key(df, "k")), [(1, 2), (None, 2)])


def test_orphans_and_event_counts(spark):
    spine = spark.createDataFrame([(1,), (2,), (2,)], "k bigint")
    ev = spark.createDataFrame([(1,), (1,), (3,), (3,), (4,), (None,)], "k bigint")
    out = rows_of(quality.orphan_rows_audit(spine, {"ev": ev, "empty": ev.where("false")}, "k"))
    assert_same_rows(out, [("ev", 1, 3, 2), ("empty", 0, 0, 0)])
    counts = rows_of(quality.patient_event_counts(spine, {"ev": ev}, "k"))
    assert_same_rows(counts, [(1, 2), (2, 0)])


def test_quarantine_and_late_audit(spark):
    import datetime as dt

    df = spark.createDataFrame([(1, ""), (2, "2019-02-30"), (3, None), (4, "2019-01-01")], "k int, d string")
    passing, failing = quality.quarantine_bad_dates(df, "d")
    assert sorted(tuple(r) for r in failing.collect()) == [(1, "", "empty"), (2, "2019-02-30", "unparseable")]
    assert passing.count() == 2
    t0 = dt.datetime(2020, 1, 1)
    labs = spark.createDataFrame(
        [("A", t0, t0 + dt.timedelta(days=7)), ("A", t0, t0 + dt.timedelta(days=7, microseconds=1)),
         ("A", None, t0)],
        "lab_code string, collected_at timestamp_ntz, received_at timestamp_ntz",
    )
    out = quality.late_arrival_audit(labs).first()
    assert tuple(out) == ("A", 2020, 2, 1, 604800)


def test_missingness(spark):
    df = spark.createDataFrame([(1, None, 2.0), (2, 1, None)], "k bigint, a int, b double")
    out = {r[0]: tuple(r[1:]) for r in quality.missingness(df, "k").collect()}
    assert out == {"a": (1, 2, 0.5), "b": (1, 2, 0.5)}
    empty = quality.missingness(df.where("false"), "k").collect()
    assert all(r["share"] is None for r in empty)
