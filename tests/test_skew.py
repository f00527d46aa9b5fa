"""A patient holding a third of all rows: exact results, reduced before the shuffle."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortwright.operators import pivot, reduce


def _skewed(spark, n=30_000):
    # One made-up patient (id 0) holds every third row; the rest spread over 5,000 patients.
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 5000 + 1).alias("k"),
        F.col("id").alias("seq"),
        F.when(F.col("id") % 2 == 0, F.lit("RKRE;BL")).otherwise(F.lit("C09AA01")).alias("code"),
        (F.col("id") % 97).cast("double").alias("v"),
    )
    return df.repartition(16)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_heavy_patient_pivot_and_flags(spark):
    df = _skewed(spark)
    out = pivot.pivot(df, "k", "code", "v", {"RKRE;BL": "last"})
    row = out.where("k = 0").first()
    last_seq = df.where("k = 0 AND code = 'RKRE;BL'").agg(F.max("seq")).first()[0]
    assert row["last"] == float(last_seq % 97)
    plan = _plan(out)
    assert plan.count("HashAggregate") >= 2 and plan.count("Exchange hashpartitioning") == 1
    flags = reduce.flag_ace_inhibitor(df, "k", "code")
    assert flags.where("k = 0").first()["ace"] == 1
    assert flags.count() == df.select("k").distinct().count()


def test_heavy_patient_keep_first(spark):
    df = _skewed(spark)
    first = reduce.keep_first(df, "k", "seq", ["v"])
    assert first.where("k = 0").first()["seq"] == 0
    assert first.count() == df.select("k").distinct().count()
    assert _plan(first).count("WindowGroupLimit") >= 2
