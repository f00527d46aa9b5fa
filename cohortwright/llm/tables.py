"""Small helpers for jobs that pass over a corpus more than once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwright.session import new_run_dir, remove_run_dir

#: Bits that Spark's bitmap functions put into one row.
BITMAP = 1 << 15
#: Tables of at most so many short rows are sent to every executor.
MAX_BROADCAST_ROWS = 200_000
#: Texts that a Python worker takes at a time while a table is saved in small batches.
SMALL_BATCH = 1000

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


class Interim:
    """Saved tables that are removed when the ``with`` block ends.

    What the block returns must not read them any more.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.paths: list[str] = []

    def __enter__(self) -> Interim:
        return self

    def __exit__(self, *_: object) -> None:
        while self.paths:
            remove_run_dir(self.spark, self.paths.pop())

    def saved(self, table: DataFrame) -> DataFrame:
        """``table``, saved until the block ends."""
        return saved(table, self.paths, small_batches=True)


def saved(table: DataFrame, paths: list[str] | None = None, small_batches: bool = False) -> DataFrame:
    """``table``, computed once and kept in the folder of ``spark.checkpoint.dir``; its path joins ``paths``.

    The shuffle files that it took are removed as soon as it is written, so that the next
    step has the disk to itself. With ``small_batches`` Python workers hold fewer texts at
    a time, for functions that gain nothing from many.
    """
    spark = table.sparkSession
    before = {name: spark.conf.get(name) for name in (_CLEANUP, _BATCH)}
    path = new_run_dir(spark, "corpus-tables")
    if paths is not None:
        paths.append(path)
    spark.conf.set(_CLEANUP, "true")
    if small_batches and not 0 < int(before[_BATCH]) < SMALL_BATCH:
        spark.conf.set(_BATCH, SMALL_BATCH)
    try:
        table.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(table.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body refers to it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def small(table: DataFrame, n_rows: int) -> DataFrame:
    """``table`` with a broadcast hint if its ``n_rows`` short rows are few enough."""
    return table.hint("broadcast") if n_rows <= MAX_BROADCAST_ROWS else table


def without(table: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """``table`` without the rows whose ``key`` is among ``ids``.

    Few ids are sent to the rows; only many are worth shuffling the table for.
    """
    ids = saved(ids.select(key).distinct())
    return table.join(small(ids, ids.count()), key, "left_anti").select(*table.columns)


def bit_table(table: DataFrame, value: Column, n_values: int) -> np.ndarray:
    """Bits set at ``value`` modulo their number, for about ``n_values`` values of ``table``.

    There are 16 to 32 bits a value, and 32 MB at most; with more values than that allows,
    more bits are set by chance.
    """
    n_bits = 1 << min(max((16 * n_values).bit_length(), 15), 28)
    place = F.pmod(value, F.lit(n_bits))
    rows = table.groupBy(F.floor(place / BITMAP).alias("part")).agg(F.bitmap_construct_agg(place % BITMAP).alias("bits")).collect()
    bits = np.zeros(n_bits // 8, np.uint8)
    for part, held in rows:
        bits[part * BITMAP // 8 : (part + 1) * BITMAP // 8] = np.frombuffer(held, np.uint8)
    return bits


def has_bit(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value's bit is set."""
    at = values & (8 * len(bits) - 1)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def join_few(table: DataFrame, few: DataFrame, n_few: int, key: str = "doc_id") -> DataFrame:
    """``table`` joined with the ``n_few`` rows of ``few`` on ``key``, where most of a wide ``table`` is not wanted.

    Rows without a match are left out before anything is shuffled: by the ids themselves if
    these can be sent to all rows, else by a table of bits, which lets some of them pass.
    """
    ids = few.select(key).distinct()
    n_ids = n_few if n_few <= MAX_BROADCAST_ROWS else ids.count()
    if n_ids <= MAX_BROADCAST_ROWS:
        return table.join(small(ids, n_ids), key, "left_semi").join(small(few, n_few), key)
    hashed = F.xxhash64(F.col(key).cast("long"))
    bits = table.sparkSession.sparkContext.broadcast(bit_table(ids, hashed, n_ids))

    @F.pandas_udf("boolean")
    def may_match(values: pd.Series) -> pd.Series:
        return pd.Series(has_bit(bits.value, values.to_numpy()))

    return table.filter(may_match(hashed)).join(few, key)


def join_same(left: DataFrame, right: DataFrame, columns: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal ``columns``, where null equals null; they appear once, from ``left``."""
    renamed = right.select(*(F.col(c).alias(f"{c}_right" if c in columns else c) for c in right.columns))
    equal = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"{c}_right")) for c in columns), F.lit(True))
    return left.join(renamed, equal, how).drop(*(f"{c}_right" for c in columns))
