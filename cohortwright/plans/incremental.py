"""Incremental upkeep of stored tables: merges by key instead of full rebuilds.

* :func:`merge_lab_batch` folds one batch of lab results into a table of
  each patient's latest usable result per test code.  The merge rule keeps
  the row with the largest ``seq``, so merging batches one by one, in any
  order, equals applying the rule to all rows at once.
* :func:`update_cohort` recomputes the cohort only for the patients that new
  rows touch (reading those patients' full history) and merges updates,
  inserts and deletes into the stored cohort, which then equals a fresh build.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwright.functions.values import is_value
from cohortwright.plans.cohort import cohort_frame
from cohortwright.plans.spec import CohortSpec
from cohortwright.session import new_run_dir
from cohortwright.sources.keyed import KeyedTable, keep_largest

LAB_KEYS = ["pseudo_id", "lab_code"]


def usable_lab_rows(labs: DataFrame) -> DataFrame:
    """Lab rows that can enter the latest-value table, in its column names."""
    return labs.where(F.col("pseudo_id").isNotNull() & is_value("lab_value")).select(
        "pseudo_id",
        "lab_code",
        F.col("lab_value").alias("last_value"),
        F.col("seq").alias("last_seq"),
        "collected_at",
    )


def merge_lab_batch(store: KeyedTable, batch: DataFrame, tag: str | None = None) -> str | None:
    """Merge one batch into the latest-value table; a row wins only with a larger seq."""
    latest = keep_largest(usable_lab_rows(batch), LAB_KEYS, ["last_seq"])
    return store.upsert(latest, tag=tag, largest="last_seq")


def replay_batches(labs: DataFrame, store: KeyedTable, batches: Mapping[str, Column]) -> DataFrame:
    """Merge the batches in order; each has a name and the condition that its rows meet."""
    for name, condition in batches.items():
        merge_lab_batch(store, labs.where(condition), tag=name)
    return store.read()


def update_cohort(
    spark: SparkSession, spec: CohortSpec, store: KeyedTable, new_rows: Mapping[str, DataFrame]
) -> str | None:
    """Bring a stored cohort up to date after ``new_rows`` were added to the sources.

    ``spec`` must already read the sources including the new rows.  Touched
    patients are those with a new row in any table; their cohort rows are
    recomputed from their whole history, qualifying ones are upserted, and
    touched patients that no longer qualify are deleted.
    """
    key = spec.key
    touched = None
    for df in new_rows.values():
        k = df.select(key).where(F.col(key).isNotNull())
        touched = k if touched is None else touched.unionByName(k)
    if touched is None:
        return None
    # Both are read several times below, so they are computed once and stored.
    run = new_run_dir(spark, "cohort-update")
    touched.distinct().write.parquet(f"{run}/touched")
    touched = spark.read.parquet(f"{run}/touched")
    cohort_frame(spark, spec, keys=touched).write.parquet(f"{run}/fresh")
    fresh = spark.read.parquet(f"{run}/fresh")
    deletes = touched.join(fresh.select(key), on=key, how="left_anti")
    return store.upsert(fresh, deletes)
