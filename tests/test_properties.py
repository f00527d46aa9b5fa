"""Reductions equal a plain-Python brute force on random tables with odd rows.

Random rows include NULL keys and values, NaN, infinities, exact copies and
shared sort values; results must not depend on row order or partition count.
"""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from cohortwright.operators import pivot, reduce
from cohortwright.sources.parquet import nan_to_null
from tests.compare import assert_same_rows, rows_of

VALUES = st.one_of(st.none(), st.sampled_from([0.0, 1.5, -2.0, 7.25, math.nan, math.inf, -math.inf]))
# As in the lab feed, rows that share a seq are exact copies: seq is the row's index.
ROWS = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(1, 4)), st.sampled_from(["A", "B", "a"]), VALUES),
    min_size=1,
    max_size=40,
).map(lambda rs: [(k, i, code, v) for i, (k, code, v) in enumerate(rs)])


def _frame(spark, rows, parts):
    df = spark.createDataFrame(rows + rows[:3], "k bigint, seq bigint, code string, v double")
    return nan_to_null(df.repartition(parts))


def _is_value(v):
    return v is not None and not (isinstance(v, float) and math.isnan(v))


@settings(max_examples=25, deadline=None)
@given(ROWS, st.integers(1, 5))
def test_pivot_last_first_count_match_brute_force(spark, rows, parts):
    df = _frame(spark, rows, parts)
    every = rows + rows[:3]
    keys = {r[0] for r in every if r[0] is not None and r[2] in ("A", "B")}
    expected = []
    for k in keys:
        out = [k]
        for how in ("last", "first", "count"):
            for code in ("A", "B"):
                vals = [(r[1], r[3]) for r in every if r[0] == k and r[2] == code and _is_value(r[3])]
                if how == "count":
                    out.append(len(vals))
                elif not vals:
                    out.append(None)
                else:
                    out.append((max(vals) if how == "last" else min(vals))[1])
        expected.append(tuple(out))
    got = pivot.pivot_many(df, "k", "code", "v", {"A": "a", "B": "b"}, ["last", "first", "count"])
    got = got.select("k", "a_last", "b_last", "a_first", "b_first", "a_count", "b_count")
    assert_same_rows(rows_of(got), expected)


@settings(max_examples=25, deadline=None)
@given(ROWS, st.integers(1, 5))
def test_keep_first_matches_brute_force(spark, rows, parts):
    # Sort on seq // 3 so several rows share a sort value and the tie-break decides.
    rows = [(k, seq // 3, code, v) for k, seq, code, v in rows]
    df = _frame(spark, rows, parts).select("k", "seq", "v")
    every = [(r[0], r[1], None if (r[3] is not None and math.isnan(r[3])) else r[3]) for r in rows + rows[:3]]

    def order(r):
        return (r[1], r[2] is None, r[2] if r[2] is not None else 0.0)

    expected = []
    for k in {r[0] for r in every if r[0] is not None}:
        expected.append(min((r for r in every if r[0] == k), key=order))
    assert_same_rows(rows_of(reduce.keep_first(df, "k", "seq", ["v"])), expected)
