"""Delimited text sources read against a declared schema.

Files are plain or gzip-compressed (``.csv.gz``; each gzip file is one task,
since gzip cannot be split).  The reading rules:

* a quoted field is text exactly as written (spaces kept), ``""`` is empty text;
* an empty *unquoted* field is NULL;
* quotes inside a quoted field are doubled (RFC 4180);
* text is never converted to a number unless the declared type says so, and a
  field that does not fit its declared type stops the read (FAILFAST).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortwright.sources.parquet import _check_columns, nan_to_null

# A token that never occurs in data: Spark's CSV reader then turns only an
# unquoted empty field into NULL and keeps a quoted "" as empty text.
_NEVER = "\u0001"


def scan_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType,
    sep: str = ",",
    header: bool = True,
) -> DataFrame:
    """Read CSV files (plain or gzip) with a declared schema; see module rules.

    With a header, columns are matched by name in whatever order the files hold
    them; a declared column that the header lacks and files whose headers differ
    are errors.  Without one, columns are matched by position.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    stored = schema
    if header:
        names = spark.read.option("header", True).option("sep", sep).csv(paths).columns
        _check_columns(names, schema.names, f"scan of {paths[0]}")
        stored = T.StructType([schema[n] if n in schema.names else T.StructField(n, T.StringType()) for n in names])
    df = (
        spark.read.schema(stored)
        .option("enforceSchema", not header)
        .option("header", header)
        .option("sep", sep)
        .option("mode", "FAILFAST")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _NEVER)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", False)
        .csv(paths)
    )
    return nan_to_null(df.select(*schema.names))
