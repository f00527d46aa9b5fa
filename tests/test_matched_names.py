"""Columns and codes are matched by name, and half-written markers count as absent."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import types as T

from cohortwright.functions.dates import parse_datetime_col
from cohortwright.operators.pivot import pivot, pivot_many, rename_codes
from cohortwright.session import read_marker, write_text
from cohortwright.sources.arrow_ipc import scan_arrow_ipc
from cohortwright.sources.csv import scan_csv
from cohortwright.sources.parquet import scan_parquet
from cohortwright.sources.sinks import COMPLETE_MARKER, read_latest, write_version

TWO = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())])


def test_pivot_keeps_aliases_with_their_numeric_codes(spark):
    rows = spark.createDataFrame([(1, 7, 70.0, 1), (1, 8, 80.0, 2)], "id int, code int, value double, seq int")
    aliases = {"n/a": "missing_test", "7": "seven", "8": "eight"}
    found = pivot(rows, "id", "code", "value", aliases).first().asDict()
    assert found == {"id": 1, "missing_test": None, "seven": 70.0, "eight": 80.0}
    counts = pivot_many(rows, "id", "code", "value", aliases, ["count"]).first().asDict()
    assert counts == {"id": 1, "missing_test_count": 0, "seven_count": 1, "eight_count": 1}
    renamed = {(r["test_name"], r["value"]) for r in rename_codes(rows, "code", aliases).collect()}
    assert renamed == {("seven", 70.0), ("eight", 80.0)}


def test_a_declared_column_that_is_not_stored_is_an_error(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(3).selectExpr("int(id) AS year").write.parquet(path)
    with pytest.raises(ValueError, match="month"):
        scan_parquet(spark, path, ["year", "month"], TWO)
    assert scan_parquet(spark, path, ["year"], TWO).count() == 3


def test_csv_columns_follow_the_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("month,extra,year\n6,x,1950\n")
    assert scan_csv(spark, str(tmp_path / "a.csv"), TWO).collect() == [(1950, 6)]
    (tmp_path / "b.csv").write_text("year\n1950\n")
    with pytest.raises(ValueError, match="month"):
        scan_csv(spark, str(tmp_path / "b.csv"), TWO)


def test_arrow_columns_are_matched_by_name_in_every_file(spark, tmp_path):
    for i, names in enumerate((["year", "month"], ["month", "year"])):
        table = pa.table({n: pa.array([1950 if n == "year" else 6], pa.int32()) for n in names})
        with pa.OSFile(str(tmp_path / f"{i}.arrow"), "wb") as f, pa.ipc.new_file(f, table.schema) as writer:
            writer.write_table(table)
    assert scan_arrow_ipc(spark, str(tmp_path)).select("year", "month").distinct().collect() == [(1950, 6)]


def test_half_written_markers_count_as_absent(spark, tmp_path):
    folder = str(tmp_path / "out")
    write_version(spark.range(3), folder)
    newer = write_version(spark.range(5), folder)
    assert read_latest(spark, folder).count() == 5
    write_text(spark, f"{newer}/{COMPLETE_MARKER}", "")  # as a stopped write would leave it
    assert read_marker(spark, f"{newer}/{COMPLETE_MARKER}") is None
    assert read_latest(spark, folder).count() == 3
    write_version(spark.range(7), folder)
    assert read_latest(spark, folder).count() == 7


def test_a_date_text_ends_where_the_text_ends(spark):
    texts = spark.createDataFrame([("2019-01-01",), ("2019-01-01\n",), ("2019-02-30",), ("2019-01-01 24:00:00",)], "t string")
    assert [r[0] is None for r in texts.select(parse_datetime_col("t")).collect()] == [False, True, True, True]
