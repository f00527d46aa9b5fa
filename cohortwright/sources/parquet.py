"""Parquet scans.

Reading is the one place where NaN is turned into SQL NULL: the engine's rule
is that NaN means missing, so every later operator sees one kind of missing
value.  Infinity is a value and is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortwright.sources.schemas import HOSPITAL_SCHEMAS


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every float and double column."""
    fixes: dict[str, Column] = {
        f.name: F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name)
        for f in df.schema.fields
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    }
    if not fixes:
        return df
    return df.select([fixes.get(c, F.col(c)) for c in df.columns])


def _check_columns(available: Sequence[str], wanted: Sequence[str], where: str) -> None:
    missing = [c for c in wanted if c not in available]
    if missing:
        raise ValueError(f"{where}: no column named {', '.join(missing)}")


def scan_parquet(
    spark: SparkSession,
    path: str | Sequence[str],
    columns: Sequence[str] | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read Parquet whole or only ``columns``; NaN becomes NULL.

    With a declared ``schema`` the files are read against it: a type clash is
    an error at read time, and a column that is not stored is one at once.  Only the listed columns reach the scan's
    ReadSchema, and filters applied later are pushed into the scan.
    """
    reader = spark.read
    paths = [path] if isinstance(path, str) else list(path)
    if schema is not None:
        wanted = schema.names if columns is None else [c for c in columns if c in schema.names]
        _check_columns(reader.parquet(*paths).columns, wanted, f"scan of {paths[0]}")
        reader = reader.schema(schema)
    df = reader.parquet(*paths)
    if columns is not None:
        _check_columns(df.columns, columns, f"scan of {paths[0]}")
        df = df.select(*columns)
    return nan_to_null(df)


def scan_table(
    spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read one of the declared hospital tables from ``folder/<name>.parquet``."""
    return scan_parquet(
        spark, f"{folder.rstrip('/')}/{name}.parquet", columns, HOSPITAL_SCHEMAS[name]
    )
