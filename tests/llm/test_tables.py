"""Joins that leave out unwanted rows early, and tables that are removed after use."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortwright.llm import tables
from cohortwright.session import path_exists


@pytest.mark.parametrize("most", [0, 50, 200_000])
def test_joins_with_few_rows_are_whole(spark, monkeypatch, most):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", most)
    wide = spark.range(-2000, 2000).select(F.col("id").alias("k"), F.repeat(F.lit("x"), F.lit(20)).alias("text"))
    few = spark.range(60).select((F.col("id") % 30 - 5).alias("k"), F.col("id").alias("v"))
    found = tables.join_few(wide, few, 60, "k")
    assert sorted(map(tuple, found.select("k", "v").collect())) == sorted((i % 30 - 5, i) for i in range(60))
    kept = tables.without(wide, few, "k")
    assert kept.count() == 3970 and kept.columns == ["k", "text"]


def test_bits_are_set_for_every_value(spark):
    values = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 500)
    bits = tables.bit_table(spark.createDataFrame([(int(v),) for v in values], "v long"), F.col("v"), 500)
    assert tables.has_bit(bits, values).all()
    assert tables.has_bit(bits, values + 1).mean() < 0.2


def test_interim_tables_are_removed(spark):
    with tables.Interim(spark) as interim:
        assert interim.saved(spark.range(5)).count() == 5
        (path,) = interim.paths
        assert path_exists(spark, path)
    assert not path_exists(spark, path)


@pytest.mark.parametrize("given, used", [("10000", tables.SMALL_BATCH), ("7", 7), ("0", tables.SMALL_BATCH)])
def test_small_batches_hold_few_rows_and_leave_the_settings(spark, given, used):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, given)
    try:
        sizes = spark.range(0, 3000, 1, 1).mapInPandas(lambda batches: (b.head(1).assign(id=len(b)) for b in batches), "id long")
        assert tables.saved(sizes, small_batches=True).agg(F.max("id")).first()[0] == used
        assert spark.conf.get(name) == given
    finally:
        spark.conf.set(name, before)
