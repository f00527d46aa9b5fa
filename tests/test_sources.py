"""Sources and sinks: Parquet, CSV, Arrow IPC, JDBC arguments, versioned outputs."""

from __future__ import annotations

import gzip
import os

import pyarrow as pa
import pytest

from cohortwright.session import write_text
from cohortwright.sources import read_latest, sink_parquet, write_version
from cohortwright.sources.arrow_ipc import scan_arrow_ipc
from cohortwright.sources.csv import scan_csv
from cohortwright.sources.jdbc import scan_sql
from cohortwright.sources.parquet import scan_parquet
from cohortwright.sources.schemas import HOSPITAL_SCHEMAS
from tests.compare import assert_same_rows, rows_of


def test_scan_parquet_nan_and_pruning(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    spark.createDataFrame([(1, float("nan"), "x"), (2, float("inf"), "y")], "k bigint, v double, s string").write.parquet(path)
    df = scan_parquet(spark, path, ["k", "v"])
    assert df.columns == ["k", "v"]
    assert sorted(tuple(r) for r in df.collect()) == [(1, None), (2, float("inf"))]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<k:bigint,v:double>" in plan
    with pytest.raises(ValueError, match="nope"):
        scan_parquet(spark, path, ["k", "nope"])


def test_scan_csv_rules(spark, tmp_path):
    # Made-up patient rows: quoted text with spaces, commas and quotes, NULLs and empty text.
    text = (
        "pseudo_id,birth_year,birth_month,sex,death_date\n"
        '1,1950,,"Vrouw ",""\n'
        "2,,3,,\n"
        '3,1960,1,"a,""b","007"\n'
    )
    (tmp_path / "a.csv").write_text(text)
    with gzip.open(tmp_path / "b.csv.gz", "wt") as f:
        f.write(text)
    df = scan_csv(spark, str(tmp_path), HOSPITAL_SCHEMAS["patients"])
    expected = [(1, 1950, None, "Vrouw ", ""), (2, None, 3, None, None), (3, 1960, 1, 'a,"b', "007")] * 2
    assert_same_rows(rows_of(df), expected)
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "c.csv").write_text("pseudo_id,birth_year,birth_month,sex,death_date\n1,abc,,\"x\",\"\"\n")
    with pytest.raises(Exception):
        scan_csv(spark, str(bad), HOSPITAL_SCHEMAS["patients"]).collect()


def test_scan_arrow_ipc_many_files(spark, tmp_path):
    folder = tmp_path / "ipc"
    folder.mkdir()
    parts = [
        pa.table({"pseudo_id": pa.array([1, 2], pa.int64()), "contact_id": [5, None], "bmi": [20.0, None]}),
        pa.table({"pseudo_id": pa.array([2, 2], pa.int64()), "contact_id": [7, 7], "bmi": [float("nan"), 30.0]}),
        pa.table({"pseudo_id": pa.array([], pa.int64()), "contact_id": pa.array([], pa.int64()), "bmi": pa.array([], pa.float64())}),
    ]
    for i, t in enumerate(parts):
        with pa.OSFile(str(folder / f"p{i}.arrow"), "wb") as sink, pa.ipc.new_file(sink, t.schema) as w:
            w.write_table(t)
    df = scan_arrow_ipc(spark, str(folder), ["pseudo_id", "bmi"])
    assert df.columns == ["pseudo_id", "bmi"]
    assert_same_rows(rows_of(df), [(1, 20.0), (2, None), (2, None), (2, 30.0)])


def test_scan_sql_needs_query_or_table(spark):
    with pytest.raises(ValueError, match="query or a table"):
        scan_sql(spark, "jdbc:none:nowhere")


def test_sink_versions_and_partial_writes(spark, tmp_path):
    folder = str(tmp_path / "out")
    df1 = spark.createDataFrame([(1, " a "), (1, " a "), (2, None), (3, "")], "k bigint, s string")
    p1 = write_version(df1, folder)
    assert_same_rows(rows_of(read_latest(spark, folder)), rows_of(df1))
    p2 = write_version(df1.where("k = 1"), folder)
    assert p2 != p1
    assert read_latest(spark, folder).count() == 2
    # A version without its completion marker (an interrupted write) is skipped.
    os.makedirs(f"{folder}/v00000009")
    spark.createDataFrame([(9, "x")], "k bigint, s string").write.parquet(f"{folder}/v00000009/data")
    assert read_latest(spark, folder).count() == 2
    write_text(spark, f"{tmp_path}/marker.txt", "ok")
    assert (tmp_path / "marker.txt").read_text() == "ok"


def test_sink_replaces_its_own_output_and_nothing_else(spark, tmp_path):
    folder = str(tmp_path / "out")
    notes = spark.createDataFrame([(1, " é "), (1, " é "), (2, None), (3, "")], "k bigint, s string")
    assert sink_parquet(notes, folder) == folder
    assert_same_rows(rows_of(spark.read.parquet(folder)), rows_of(notes))
    # The new output may be made from the earlier one.
    sink_parquet(spark.read.parquet(folder).where("k = 1"), folder)
    assert_same_rows(rows_of(spark.read.parquet(folder)), [(1, " é "), (1, " é ")])
    other = tmp_path / "other"
    other.mkdir()
    (other / "letter.txt").write_text("not an output")
    with pytest.raises(FileExistsError):
        sink_parquet(notes, str(other))
    assert [p.name for p in other.iterdir()] == ["letter.txt"]
