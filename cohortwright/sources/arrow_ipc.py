"""Arrow IPC (Feather v2) sources spread over many files.

Spark has no built-in reader for Arrow IPC files.  The file list comes from
Spark's ``binaryFile`` source with only the ``path`` column selected (so file
contents are not loaded into rows), files are spread over tasks, and each
task decodes its files with PyArrow and hands Arrow record batches straight to
Spark through ``mapInArrow``; no row passes through Python objects and no
file is held whole in a row.  Only the listed columns are decoded.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from cohortwright.sources.parquet import nan_to_null


def _decoder(target: pa.Schema):
    """The per-task decoder, self-contained so Spark ships it by value to workers."""

    def decode(batches):
        from urllib.parse import urlparse

        import pyarrow as pa
        import pyarrow.fs as pafs

        def open_file(path):
            parsed = urlparse(path)
            if parsed.scheme in ("", "file"):
                return pafs.LocalFileSystem().open_input_file(parsed.path)
            fs, inner = pafs.FileSystem.from_uri(path)
            return fs.open_input_file(inner)

        for paths in batches:
            for p in paths.column("path").to_pylist():
                with open_file(p) as f:
                    stored = pa.ipc.open_file(f).schema
                    missing = [c for c in target.names if c not in stored.names]
                    if missing:
                        raise ValueError(f"{p}: no column named {', '.join(missing)}")
                    wanted = sorted(stored.get_field_index(c) for c in target.names)
                    f.seek(0)
                    reader = pa.ipc.open_file(f, options=pa.ipc.IpcReadOptions(included_fields=wanted))
                    for i in range(reader.num_record_batches):
                        b = reader.get_batch(i).select(target.names)
                        yield pa.RecordBatch.from_arrays(
                            [b.column(j).cast(target.field(j).type) for j in range(b.num_columns)],
                            schema=target,
                        )

    return decode


def _arrow_schema_of(path: str) -> pa.Schema:
    import pyarrow.fs as pafs

    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        f = pafs.LocalFileSystem().open_input_file(parsed.path)
    else:
        fs, inner = pafs.FileSystem.from_uri(path)
        f = fs.open_input_file(inner)
    with f:
        return pa.ipc.open_file(f).schema


def list_files(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """(path, length) of every file under ``path`` matching ``glob``; contents are not read."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "length")
    )


def scan_arrow_ipc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    schema: T.StructType | None = None,
    glob: str = "*",
    tasks: int | None = None,
) -> DataFrame:
    """Read every Arrow IPC file under ``path`` into one DataFrame.

    ``schema`` (the Spark schema of the listed columns) may be declared;
    otherwise it is taken from one file's footer.  Columns are matched by name
    in every file.  NaN becomes NULL.
    """
    files = list_files(spark, path, glob)
    if schema is None:
        first = files.select("path").limit(1).collect()
        if not first:
            raise FileNotFoundError(f"no Arrow IPC file under {path}")
        arrow_schema = _arrow_schema_of(first[0]["path"])
        if columns is not None:
            missing = [c for c in columns if c not in arrow_schema.names]
            if missing:
                raise ValueError(f"no column named {', '.join(missing)}")
            arrow_schema = pa.schema([arrow_schema.field(c) for c in columns])
        schema = from_arrow_schema(arrow_schema, prefer_timestamp_ntz=True)
    target = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])

    decode = _decoder(target)
    n = tasks or spark.sparkContext.defaultParallelism
    spread = files.select("path").repartition(n, F.col("path"))
    return nan_to_null(spread.mapInArrow(decode, schema))


def _arrow_type(t: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(t)
