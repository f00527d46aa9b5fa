"""One way to read a source, whatever its file format."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortwright.sources.arrow_ipc import scan_arrow_ipc
from cohortwright.sources.csv import scan_csv
from cohortwright.sources.parquet import scan_parquet


def _csv(spark: SparkSession, path: str, columns: Sequence[str], schema: T.StructType) -> DataFrame:
    return scan_csv(spark, path, T.StructType([schema[c] for c in columns]))


def _arrow(spark: SparkSession, path: str, columns: Sequence[str], schema: T.StructType) -> DataFrame:
    return scan_arrow_ipc(spark, path, schema=T.StructType([schema[c] for c in columns]))


#: Readers by format name; each takes (spark, path, columns, schema).
READERS: dict[str, Callable[..., DataFrame]] = {"parquet": scan_parquet, "csv": _csv, "arrow": _arrow}


def scan_source(
    spark: SparkSession, source_format: str, path: str, columns: Sequence[str], schema: T.StructType | None
) -> DataFrame:
    """``columns`` of the files at ``path``, matched by name and read with their declared types.

    Only Parquet may go without a schema, as its files carry one. Plain and gzip-compressed
    CSV files are the same format.
    """
    if source_format not in READERS:
        raise ValueError(f"unknown format {source_format!r}; known: {', '.join(READERS)}")
    if schema is None and source_format != "parquet":
        raise ValueError(f"{source_format} files need a declared schema")
    missing = [c for c in columns if schema is not None and c not in schema.names]
    if missing:
        raise ValueError(f"the declared schema has no column {', '.join(missing)}")
    return READERS[source_format](spark, path, columns, schema)
