"""The cohort job: reduce each table, checkpoint, join, derive, select, write.

``build_cohort`` composes the operators from a :class:`CohortSpec` into one
Spark plan per stage:

1. every table (the spine included) is read with its declared schema and only
   its listed columns, reduced to one row per key, and saved as its own
   Parquet checkpoint, named by table and a fingerprint of its specification
   and input files; a later run loads a complete matching checkpoint instead
   of recomputing;
2. one Spark job checks that every newly reduced table holds each key once
   (a reused checkpoint keeps the record of its passed check);
3. the reduced tables are left-joined to the spine in declared order, the
   derivation steps run, the final columns are selected, and the cohort is
   written as a new version of the output folder.

Reductions happen before the joins, so the joins move one row per patient
instead of the raw event rows.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortwright.functions import codes
from cohortwright.operators.clean import select_final
from cohortwright.operators.joins import join_left_key
from cohortwright.operators.quality import assert_unique_keys
from cohortwright.plans.spec import CohortSpec, TableSpec, apply_steps, fingerprint
from cohortwright.session import file_listing, path_exists, read_marker, read_text, write_text
from cohortwright.sources.formats import scan_source
from cohortwright.sources.schemas import HOSPITAL_SCHEMAS
from cohortwright.sources.sinks import write_version

CHECKPOINT_MARKER = "_COMPLETE"


@contextmanager
def _named(table: str) -> Iterator[None]:
    """Errors on the way tell which ``table`` they come from."""
    try:
        yield
    except Exception as e:
        raise ValueError(f"table {table}: {e}") from e


def load_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Read the key, listed and helper columns in the declared format and with the declared types.

    A specification without a schema takes that of the hospital table of its name.
    """
    schema = T.StructType.fromDDL(spec.schema) if spec.schema else HOSPITAL_SCHEMAS.get(spec.name)
    cols = [spec.key, *[c for c in dict.fromkeys((*spec.columns, *spec.helpers)) if c != spec.key]]
    return scan_source(spark, spec.format, spec.path, cols, schema)


def reduce_table(spark: SparkSession, spec: TableSpec, keys: DataFrame | None = None) -> DataFrame:
    """Load one table and apply its steps in order; helper columns are dropped.

    With ``keys`` (one column named like the key) only those keys' rows are
    read and reduced (a semi join, broadcast by AQE when the key set is small).
    """
    with _named(spec.name):
        df = load_table(spark, spec)
        if keys is not None:
            df = df.join(keys, on=spec.key, how="left_semi")
        df = apply_steps(df, spec.key, spec.steps)
    drop = [c for c in spec.helpers if c in df.columns and c not in spec.columns]
    df = df.drop(*drop) if drop else df
    return df.withColumnRenamed(spec.key, spec.join_as) if spec.join_as else df


def table_fingerprint(spark: SparkSession, spec: TableSpec) -> str:
    """Hash of the table's specification, the code lists behind its steps and its input files."""
    lists = {name: value for name, value in vars(codes).items() if name.isupper()}
    return fingerprint(spec.to_dict(), lists, file_listing(spark, spec.path))


UNIQUE_MARKER = "_KEYS_UNIQUE"


@dataclass
class CheckpointResult:
    table: str
    path: str
    reused: bool
    base: str = ""

    def keys_checked(self, spark: SparkSession) -> bool:
        """Whether this checkpoint already passed the one-row-per-key check."""
        marker = f"{self.base}/{UNIQUE_MARKER}"
        return bool(self.base) and path_exists(spark, marker) and read_text(spark, marker).strip() == self.path


def checkpointed_reduction(
    spark: SparkSession, spec: TableSpec, root: str
) -> tuple[DataFrame, CheckpointResult]:
    """Reduce ``spec`` through a Parquet checkpoint under ``root``.

    The checkpoint folder is named by table and fingerprint.  Each attempt
    writes into its own sub-folder; the completion marker, naming that
    attempt, is written only after Spark has committed every file.  Only a
    marked attempt is ever loaded, so a stop in the middle of a write, a
    changed input or a changed specification all lead to a fresh reduction.
    """
    fp = table_fingerprint(spark, spec)
    base = f"{root.rstrip('/')}/{spec.name}-{fp[:20]}"
    marker = f"{base}/{CHECKPOINT_MARKER}"
    info = read_marker(spark, marker)
    if info and info.get("fingerprint") == fp and path_exists(spark, info["path"]):
        return spark.read.parquet(info["path"]), CheckpointResult(spec.name, info["path"], True, base)
    attempt = f"{base}/attempt-{uuid.uuid4().hex[:12]}"
    reduced = reduce_table(spark, spec)
    with _named(spec.name):
        reduced.write.mode("errorifexists").parquet(attempt)
    write_text(spark, marker, json.dumps({"fingerprint": fp, "path": attempt, "table": spec.name}))
    return spark.read.parquet(attempt), CheckpointResult(spec.name, attempt, False, base)


def derive_features(joined: DataFrame, spec: CohortSpec) -> DataFrame:
    """Apply the post-join steps in declared order; later steps see earlier results."""
    return apply_steps(joined, spec.key, spec.derive)


def join_reduced(spine: DataFrame, reduced: list[DataFrame], key: str) -> DataFrame:
    return join_left_key(spine, reduced, key)


@dataclass
class CohortRun:
    output: str
    checkpoints: list[CheckpointResult]


def build_cohort(spark: SparkSession, spec: CohortSpec, workdir: str, parallel_tables: int = 8) -> CohortRun:
    """Run the whole cohort job; write the cohort under ``workdir/output``.

    Checkpoints live in ``workdir/checkpoints``; running again with the same
    ``workdir`` reuses every checkpoint whose specification and input are
    unchanged.  Returns the written output path and what was reused.
    """
    root = f"{workdir.rstrip('/')}/checkpoints"
    specs = (spec.spine, *spec.tables)
    # The reductions are independent Spark jobs; submitting them together lets
    # the scheduler overlap their stages instead of running them one by one.
    with ThreadPoolExecutor(max_workers=min(parallel_tables, len(specs))) as pool:
        done = list(pool.map(lambda t: checkpointed_reduction(spark, t, root), specs))
    reduced = {t.name: df for t, (df, _) in zip(specs, done)}
    results = [res for _, res in done]
    # Only checkpoints that have not passed the key check before are checked
    # (one Spark job for all of them); a pass is recorded beside each one.
    unchecked = [r for r in results if not r.keys_checked(spark)]
    assert_unique_keys({r.table: reduced[r.table] for r in unchecked}, spec.key)
    for r in unchecked:
        write_text(spark, f"{r.base}/{UNIQUE_MARKER}", r.path)
    spine = reduced[spec.spine.name]
    joined = join_reduced(spine, [reduced[t.name] for t in spec.tables], spec.key)
    cohort = select_final(derive_features(joined, spec), spec.key, spec.final_cols)
    out = write_version(cohort, f"{workdir.rstrip('/')}/output")
    return CohortRun(out, results)


def cohort_frame(
    spark: SparkSession, spec: CohortSpec, drop_incomplete: bool = True, keys: DataFrame | None = None
) -> DataFrame:
    """The cohort as one lazy plan, without checkpoints (audits, tests, partial updates).

    ``keys`` limits the work to those patients.
    """
    reduced = {t.name: reduce_table(spark, t, keys) for t in (spec.spine, *spec.tables)}
    joined = join_reduced(reduced[spec.spine.name], [reduced[t.name] for t in spec.tables], spec.key)
    derive = spec.derive if drop_incomplete else tuple(s for s in spec.derive if s.op != "drop_nulls")
    derived = apply_steps(joined, spec.key, derive)
    return select_final(derived, spec.key, spec.final_cols)
