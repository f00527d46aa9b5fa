"""Parquet outputs that are never seen half-written.

``sink_parquet`` writes beside the output folder and renames the result into its place, so
the folder holds either the earlier output or the whole new one. The earlier output is kept
under another name.

``write_version`` writes each run into a new numbered version inside the output folder and
marks it complete only after Spark has committed every file. Readers take the newest
complete version, and those who still read an older one are not disturbed.

Nothing that was written before is deleted by this code.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortwright.session import list_dir, path_exists, read_marker, rename, write_text

COMPLETE_MARKER = "_COMPLETE"
_PREFIX = "v"


def _versions(spark: SparkSession, folder: str) -> list[int]:
    out = []
    for name in list_dir(spark, folder):
        if name.startswith(_PREFIX) and name[1:].isdigit():
            out.append(int(name[1:]))
    return sorted(out)


def complete_versions(spark: SparkSession, folder: str) -> Iterator[tuple[str, dict]]:
    """(path, metadata) of the complete versions in ``folder``, newest first."""
    folder = folder.rstrip("/")
    for v in reversed(_versions(spark, folder)):
        path = f"{folder}/{_PREFIX}{v:08d}"
        meta = read_marker(spark, f"{path}/{COMPLETE_MARKER}")
        if meta is not None:
            yield path, meta


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest complete version in ``folder``, or None."""
    return next((path for path, _ in complete_versions(spark, folder)), None)


def sink_parquet(df: DataFrame, folder: str, compression: str = "snappy", partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as compressed Parquet to ``folder``, in place of its earlier output; returns ``folder``.

    A folder with files that this function did not write is an error. ``df`` may read the
    earlier output.
    """
    spark, folder = df.sparkSession, folder.rstrip("/")
    if list_dir(spark, folder) and not path_exists(spark, f"{folder}/{COMPLETE_MARKER}"):
        raise FileExistsError(f"{folder} holds files other than an earlier output")
    run = uuid.uuid4().hex[:12]
    written = f"{folder}.writing-{run}"
    df.write.option("compression", compression).partitionBy(*partition_by).parquet(written)
    write_text(spark, f"{written}/{COMPLETE_MARKER}", json.dumps({"written_at": time.time(), "columns": df.columns}))
    if path_exists(spark, folder):
        rename(spark, folder, f"{folder}.replaced-{run}")
    rename(spark, written, folder)
    return folder


def write_version(
    df: DataFrame,
    folder: str,
    compression: str = "snappy",
    partition_by: list[str] | None = None,
    meta: dict | None = None,
) -> str:
    """Write ``df`` as compressed Parquet into a new version of ``folder``.

    Returns the path of the written version; ``read_latest(folder)`` returns
    the same rows.  The completion marker is written after the Spark job
    commits, so an interrupted write leaves an unmarked version that readers
    skip.
    """
    spark = df.sparkSession
    folder = folder.rstrip("/")
    existing = _versions(spark, folder)
    nxt = (existing[-1] + 1) if existing else 1
    path = f"{folder}/{_PREFIX}{nxt:08d}"
    writer = df.write.mode("errorifexists").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    write_text(
        spark,
        f"{path}/{COMPLETE_MARKER}",
        json.dumps({"written_at": time.time(), "columns": df.columns, **(meta or {})}),
    )
    return path


def read_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the newest complete version written by :func:`write_version`."""
    path = latest_version(spark, folder)
    if path is None:
        raise FileNotFoundError(f"no complete output in {folder}")
    return spark.read.parquet(path)
