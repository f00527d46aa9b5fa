"""Tables in declared formats, and jobs from configuration files. All rows are made up."""

from __future__ import annotations

import dataclasses
import json
from pathlib import Path

import pytest

from cohortwright.plans import jobs, presets
from cohortwright.plans.cohort import build_cohort
from cohortwright.plans.config import load_config, spec_from_config
from cohortwright.session import list_dir
from tests.builders import HAND_WORKED_COHORT, hand_worked_rows, write_tables
from tests.compare import assert_same_rows, rows_of

SMOKING_CSV = 'smoker,pseudo_id\n"Nee",1\n"Ja",1\n"Soms",2\n,3\n'


def with_smoking(tmp_path: Path, spark, text: str, **changes):
    """The hand-worked cohort with its smoking answers in a CSV file."""
    spec = presets.hospital_cohort(write_tables(spark, str(tmp_path / "tables"), hand_worked_rows()))
    path = tmp_path / "smoking.csv"
    path.write_text(text)
    given = {"path": str(path), "format": "csv", "schema": "pseudo_id bigint, smoker string", **changes}
    tables = tuple(dataclasses.replace(t, **given) if t.name == "smoking_answers" else t for t in spec.tables)
    return dataclasses.replace(spec, tables=tables)


def test_a_table_in_another_format_gives_the_same_cohort(spark, tmp_path):
    run = build_cohort(spark, with_smoking(tmp_path, spark, SMOKING_CSV), str(tmp_path / "work"))
    assert_same_rows(rows_of(spark.read.parquet(run.output)), HAND_WORKED_COHORT)


@pytest.mark.parametrize(
    ("text", "changes", "message"),
    [
        (SMOKING_CSV, {"format": "xml"}, "unknown format 'xml'"),
        ("pseudo_id,other\n1,2\n", {}, "smoker"),
        ("pseudo_id,smoker\nten,Ja\n", {}, ""),
        (SMOKING_CSV, {"schema": None, "name": "answers"}, "declared schema"),
    ],
)
def test_bad_sources_name_their_table_before_a_cohort_is_written(spark, tmp_path, text, changes, message):
    spec = with_smoking(tmp_path, spark, text, **changes)
    with pytest.raises(ValueError, match=f"table {changes.get('name', 'smoking_answers')}: .*{message}"):
        build_cohort(spark, spec, str(tmp_path / "work"))
    assert list_dir(spark, str(tmp_path / "work" / "output")) == []


def shop(spark, folder: str) -> str:
    spark.createDataFrame(
        [(1, "BUILDING"), (2, "building"), (3, None), (4, "MACHINERY")], "c_custkey bigint, c_mktsegment string"
    ).write.parquet(f"{folder}/customer.parquet")
    orders = [(1, 11, None, 5.0, "1-URGENT"), (1, 12, "2020-01-02", 7.0, None), (1, 13, "2020-01-02", 8.0, None)]
    orders += [(2, 21, "2020-01-01", 9.0, "5-LOW"), (4, 41, "2020-01-01", float("nan"), None), (None, 1, "2020-01-01", 1.0, "URGENT")]
    table = spark.createDataFrame(orders, "o_custkey bigint, o_orderkey bigint, o_orderdate string, o_totalprice double, o_orderpriority string")
    table.selectExpr("* except (o_orderdate)", "cast(o_orderdate as timestamp_ntz) o_orderdate").write.parquet(f"{folder}/orders.parquet")
    events = [(1, "purchase", 3.0, None), (1, "purchase", 1.0, "2020-01-01"), (1, "purchase", 2.0, "2020-01-01"), (1, "purchase", None, "2020-01-02"), (2, "Error", 5.0, None), (2, "error", 4.0, None)]
    table = spark.createDataFrame(events, "user_id bigint, event_type string, value double, ts string")
    table.selectExpr("* except (ts)", "cast(ts as timestamp_ntz) ts").write.parquet(f"{folder}/events.parquet")
    return folder


def test_features_of_a_shop_from_the_bundled_file(spark, tmp_path):
    found = jobs.features_from_config(spark, shop(spark, str(tmp_path)))
    assert found.columns == ["c_custkey", "segment", "first_order", "first_price", "urgent", "last_purchase", "last_error"]
    rows = sorted(map(tuple, found.drop("first_order").collect()))
    assert rows == [(1, 0, 7.0, 1, 2.0, None), (2, None, 9.0, 0, None, 4.0)]


def test_a_changed_file_changes_the_result(spark, tmp_path):
    config = json.loads(Path(jobs.SHOP_FEATURES).read_text())
    config["MergedTransforms"]["c_mktsegment"]["kwargs"]["map"] = {"building": 7}
    config["final_cols"] = [{"c_mktsegment": "kind"}]
    (tmp_path / "job.json").write_text(json.dumps(config))
    found = jobs.features_from_config(spark, shop(spark, str(tmp_path)), str(tmp_path / "job.json"))
    assert sorted(map(tuple, found.collect())) == [(1, None), (2, 7)]


@pytest.mark.parametrize(
    ("path", "value", "message"),
    [
        (["MergedTransforms", "FillNaN", "func"], "guess", "unknown function 'guess'"),
        (["PreTransforms", "nowhere"], {"func": "datetime"}, "no table lists the column nowhere"),
        (["customer.parquet"], ["c_custkey", "c_age"], "customer.parquet: no column named c_age"),
        (["lines.parquet"], ["id"], "lines.parquet: no column types"),
        (["MergedTransforms", "DropNaN", "kwargs", "subset"], ["o_price"], "o_price"),
    ],
)
def test_errors_name_what_is_unknown(spark, tmp_path, path, value, message):
    config = json.loads(Path(jobs.SHOP_FEATURES).read_text())
    at = config
    for name in path[:-1]:
        at = at[name]
    at[path[-1]] = value
    (tmp_path / "job.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match=message):
        jobs.features_from_config(spark, shop(spark, str(tmp_path)), str(tmp_path / "job.json"))


def test_a_missing_file_names_its_table(spark, tmp_path):
    with pytest.raises(ValueError, match="table customer.parquet"):
        jobs.features_from_config(spark, str(tmp_path))


def test_configuration_reads_every_listed_format(tmp_path):
    config = {"a.csv.gz": ["id"], "b.feather": ["id", "x"], "types": {"a.csv.gz": "id bigint", "b.feather": "id bigint, x int"}, "final_cols": ["x"]}
    spec = spec_from_config(config, "/data")
    assert [(t.format, t.path) for t in (spec.spine, *spec.tables)] == [("csv", "/data/a.csv.gz"), ("arrow", "/data/b.feather")]
    (tmp_path / "job.json").write_text(json.dumps(config))
    assert load_config(str(tmp_path / "job.json"), "/data") == spec
