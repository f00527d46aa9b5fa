"""Relational databases over JDBC.

A query runs inside the database exactly as written and its result becomes a
DataFrame.  A whole table is read in parallel: its numeric partition column's
range is split into ``num_partitions`` strides, one task and one query each;
Spark's first stride also takes rows whose column is NULL, so every row is
read once.  Bounds, when not given, come from one MIN/MAX query pushed to the
database.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def scan_sql(
    spark: SparkSession,
    url: str,
    query: str | None = None,
    table: str | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run ``query`` in the database, or read ``table``; the query wins when both are given."""
    if query is None and table is None:
        raise ValueError("scan_sql needs a query or a table name")
    opts = {"url": url, **(properties or {})}
    if query is not None:
        return spark.read.format("jdbc").options(**opts).option("query", query).load()
    reader = spark.read.format("jdbc").options(**opts).option("dbtable", table)
    if partition_column is None:
        return reader.load()
    if lower_bound is None or upper_bound is None:
        bounds = (
            spark.read.format("jdbc")
            .options(**opts)
            .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}")
            .load()
            .first()
        )
        lo, hi = bounds["lo"], bounds["hi"]
        if lo is None:
            return reader.load()
        lower_bound, upper_bound = int(lo), int(hi) + 1
    return (
        reader.option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .load()
    )
