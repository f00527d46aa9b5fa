"""Every job that has reference SQL returns the same rows as that SQL.

Run on the sf0.01 tables and on the small 'odd' copy, which adds NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from cohortwright.plans import jobs, trajectories
from cohortwright.plans.sql import oracle_queries
from tests.compare import assert_same_rows, duck, rows_of, rows_of_pandas

ORDERED = {"preview"}
SQL = oracle_queries()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, name, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    job = getattr(jobs, name, None) or getattr(trajectories, name)
    df = job(spark, folder)
    expected = duck(folder, SQL[name])
    assert list(df.columns) == list(expected.columns)
    assert_same_rows(rows_of(df), rows_of_pandas(expected), ordered=name in ORDERED)
