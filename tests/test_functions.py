"""Column functions: strict date parsing, flags, code lists, recodes, differences."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from cohortwright.functions import ACE_INHIBITOR_ATC, BETA_BLOCKER_ATC, parse_datetime_col
from cohortwright.functions.flags import code_flag, smoker_flag, text_contains_flag
from cohortwright.functions.values import diff_years_col

D = dt.datetime


def _parse(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(parse_datetime_col("s")).collect()]


def test_parse_datetime_strict(spark):
    texts = [
        "2019-02-28", "2019-02-28 13:45:10", "2020-02-29", "2019-02-29", "2019-02-30", "0000-00-00",
        "31-12-2018", "onbekend", "", None, " 2019-01-01", "2019-01-01 ", "2019-1-5", "2019-01-01 24:00:00",
        "2019-01-01 12:00:60", "2019-01-01T12:00:00", "12019-01-01",
    ]
    assert _parse(spark, texts) == [
        D(2019, 2, 28), D(2019, 2, 28, 13, 45, 10), D(2020, 2, 29), None, None, None,
        None, None, None, None, None, None, None, None,
        None, None, None,
    ]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.datetimes(min_value=D(1, 1, 1), max_value=D(9999, 12, 31)),
                          st.text(max_size=20)), min_size=1, max_size=15))
def test_parse_datetime_matches_python(spark, values):
    texts = [v.strftime("%Y-%m-%d %H:%M:%S") if isinstance(v, dt.datetime) else v for v in values]

    def python_rule(t):
        for fmt, n in (("%Y-%m-%d", 10), ("%Y-%m-%d %H:%M:%S", 19)):
            if len(t) == n and t[4] == "-" and t.isascii():
                try:
                    parsed = dt.datetime.strptime(t, fmt)
                except ValueError:
                    continue
                if parsed.strftime(fmt) == t:
                    return parsed
        return None

    assert _parse(spark, texts) == [python_rule(t) for t in texts]


def test_code_lists():
    assert len(ACE_INHIBITOR_ATC) == 47 and len(set(ACE_INHIBITOR_ATC)) == 47
    assert "C09BB01" not in ACE_INHIBITOR_ATC and "C09AA17" not in ACE_INHIBITOR_ATC
    assert {"C09AA01", "C09AA16", "C09BA15", "C09BB02", "C09BB12", "C09BX05"} <= set(ACE_INHIBITOR_ATC)
    assert sorted(BETA_BLOCKER_ATC) == ["C07AA05", "C07AB02", "C07AB03", "C07AB07", "C07AB12", "C07AG02"]


def test_flags(spark):
    # Invented answers, texts and codes for two patients.
    df = spark.createDataFrame(
        [
            (1, "Ja", "PREDIABETES", "C09AA01"),
            (1, "ja", None, "c09aa01"),
            (2, "Soms", "Diabète sucré", "C09AA01 "),
            (2, "Nee ", "", "C07AB04"),
        ],
        "k int, smoker string, text string, code string",
    )
    out = {
        r[0]: tuple(r[1:])
        for r in df.groupBy("k")
        .agg(smoker_flag("smoker"), text_contains_flag("text", "Diabetes"), code_flag("code", ACE_INHIBITOR_ATC))
        .collect()
    }
    assert out == {1: (1, 1, 1), 2: (None, 0, 0)}


def test_smoker_null_counts_as_no(spark):
    df = spark.createDataFrame([(1, None), (2, "N.b."), (3, "missing"), (4, "Gestopt")], "k int, s string")
    out = dict(df.groupBy("k").agg(smoker_flag("s")).collect())
    assert out == {1: 0, 2: 0, 3: 0, 4: None}


def test_diff_years_calendar(spark):
    df = spark.createDataFrame(
        [(D(2019, 12, 31), D(2020, 1, 1), 2005), (D(2020, 1, 1), D(2019, 6, 1), None)],
        "a timestamp_ntz, b timestamp_ntz, y int",
    )
    got = df.select(diff_years_col(df, "a", "b"), diff_years_col(df, "y", "b")).collect()
    assert [tuple(r) for r in got] == [(1, 15), (-1, None)]
