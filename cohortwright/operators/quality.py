"""Audits and data-quality checks over the hospital tables.

All counts are computed by Spark aggregations; the only things brought to the
Spark driver are a handful of aggregate rows (one per table or per check).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortwright.functions.dates import parse_datetime_col


def check_unique_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keys that occur in more than one row, with their row count (``rows``)."""
    keys = [key] if isinstance(key, str) else list(key)
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


class DuplicateKeyError(ValueError):
    """A table that must hold one row per key repeats a key."""


def assert_unique_keys(tables: Mapping[str, DataFrame], key: str) -> None:
    """Stop with an error naming the first table that repeats ``key``.

    All tables are checked in one Spark job (a union of per-table duplicate
    probes, stopped at the first hit).
    """
    probes = [
        check_unique_key(df.select(key), key).select(F.lit(name).alias("table_name"))
        for name, df in tables.items()
    ]
    if not probes:
        return
    hit = reduce(DataFrame.unionAll, probes).limit(1).collect()
    if hit:
        raise DuplicateKeyError(f"table {hit[0]['table_name']} holds key {key} more than once")


def preview(df: DataFrame, order_by: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in a stable order (ascending, nulls last); a top-k, not a full sort."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)


def table_shape(stages: Mapping[str, DataFrame]) -> DataFrame:
    """One row per stage: ``rows`` (exact copies included) and ``columns``."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("stage"), F.col("rows"), F.lit(len(df.columns)).alias("columns")
        )
        for name, df in stages.items()
    ]
    return reduce(DataFrame.unionAll, parts)


def key_counts(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Rows per non-null key in every table: one column per table name, 0 when absent.

    The tables' keys are unioned with a tag and counted in one aggregation,
    so there is a single shuffle, with map-side partial counts that collapse
    a heavy key before it moves.
    """
    names = list(tables)
    tagged = reduce(
        DataFrame.unionAll,
        [
            df.select(F.col(key), F.lit(i).alias("__t")).where(F.col(key).isNotNull())
            for i, df in enumerate(tables.values())
        ],
    )
    return tagged.groupBy(key).agg(
        *[F.count_if(F.col("__t") == i).cast("bigint").alias(n) for i, n in enumerate(names)]
    )


def patient_event_counts(spine: DataFrame, events: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Per distinct spine key, rows in every event table (0 when none).

    Keys unknown to the spine are not counted anywhere.
    """
    counts = key_counts(events, key)
    keys = spine.select(key).where(F.col(key).isNotNull()).distinct()
    joined = keys.join(counts, on=key, how="left")
    return joined.select(key, *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in events])


def orphan_rows_audit(spine: DataFrame, events: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Per event table: rows with a NULL key, rows and distinct keys unknown to the spine.

    All tables' keys are tagged and unioned, counted per (table, key) with
    map-side partial aggregation, and only those per-key counts meet the
    spine keys (a left join), so a heavy key never moves row by row.  Every
    table gets a row, with 0 when nothing is wrong.
    """
    names = list(events)
    tagged = reduce(
        DataFrame.unionAll,
        [df.select(F.lit(i).alias("__t"), F.col(key)) for i, df in enumerate(events.values())],
    )
    per_key = tagged.groupBy("__t", key).agg(F.count(F.lit(1)).alias("__n"))
    known = spine.select(key).where(F.col(key).isNotNull()).distinct().withColumn("__known", F.lit(True))
    marked = per_key.join(known, on=key, how="left")
    unknown = F.col(key).isNotNull() & F.col("__known").isNull()
    stats = marked.groupBy("__t").agg(
        F.sum(F.when(F.col(key).isNull(), F.col("__n")).otherwise(F.lit(0))).alias("null_key_rows"),
        F.sum(F.when(unknown, F.col("__n")).otherwise(F.lit(0))).alias("unknown_key_rows"),
        F.count_if(unknown).alias("unknown_keys"),
    )
    spark = spine.sparkSession
    all_tables = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "__t int, table_name string")
    out = all_tables.join(stats, on="__t", how="left")
    return out.select(
        "table_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("null_key_rows", "unknown_key_rows", "unknown_keys")],
    )


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row (a hash aggregate on all columns)."""
    return df.distinct()


def date_problem(text_col: str) -> F.Column:
    """``empty`` for empty text, ``unparseable`` for other text that is not a date, else NULL."""
    c = F.col(text_col)
    bad = c.isNotNull() & parse_datetime_col(c).isNull()
    return F.when(bad & (c == F.lit("")), F.lit("empty")).when(bad, F.lit("unparseable"))


def quarantine_bad_dates(df: DataFrame, date_col: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into (passing, quarantined) by whether a present date text parses.

    Quarantined rows keep their original text and get a ``reason``.
    NULL dates are not failures and pass.
    """
    if date_col not in df.columns:
        raise ValueError(f"no column named {date_col}")
    tagged = df.withColumn("reason", date_problem(date_col))
    passing = tagged.where(F.col("reason").isNull()).drop("reason")
    failing = tagged.where(F.col("reason").isNotNull())
    return passing, failing


def late_arrival_audit(
    df: DataFrame,
    code_col: str = "lab_code",
    collected: str = "collected_at",
    received: str = "received_at",
    late_after_s: int = 7 * 24 * 3600,
) -> DataFrame:
    """Per code and collection year: results, late results and the largest delay.

    Delays are exact to the microsecond; a result is late when it arrives more
    than ``late_after_s`` seconds after collection, and ``max_delay_s`` is the
    largest delay in whole seconds, rounded down.
    """
    delay_us = F.timestamp_diff("MICROSECOND", F.col(collected), F.col(received))
    return (
        df.where(F.col(collected).isNotNull())
        .withColumn("__delay_us", delay_us)
        .groupBy(F.col(code_col), F.year(collected).alias("collect_year"))
        .agg(
            F.count(F.lit(1)).alias("results"),
            F.count_if(F.col("__delay_us") > F.lit(late_after_s * 1_000_000)).cast("bigint").alias("late_results"),
            F.floor(F.max("__delay_us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_s"),
        )
    )


def missingness(df: DataFrame, key: str) -> DataFrame:
    """Per non-key column: non-NULL rows, total rows and their share, in one pass."""
    cols = [c for c in df.columns if c != key]
    agg = df.agg(
        F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(f"__nn{i}") for i, c in enumerate(cols)]
    )
    stacked = agg.select(
        F.col("__rows").alias("cohort_rows"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"__nn{i}").alias("non_null"))
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("__s"),
    )
    return stacked.select(
        F.col("__s.column_name").alias("column_name"),
        F.col("__s.non_null").cast("bigint").alias("non_null"),
        F.col("cohort_rows").cast("bigint").alias("cohort_rows"),
        F.when(F.col("cohort_rows") > 0, F.col("__s.non_null") / F.col("cohort_rows"))
        .cast(T.DoubleType())
        .alias("share"),
    )
