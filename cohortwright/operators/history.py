"""Running totals over each key's rows in time order.

A window function sorts all rows of a key in one task. That fails for a key that holds a
large share of a table, so such a key's rows are cut into slices of time. Each slice is
sorted on its own and starts from the totals of the slices before it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one key that one task may sort, and the most slices that a key is cut into.
SLICE_ROWS = 5_000_000
MOST_SLICES = 1000

_TOTALS = {"sum": F.sum, "max": F.max}


def heavy_slices(rows: DataFrame, key: str, time: str, slice_rows: int = SLICE_ROWS) -> DataFrame | None:
    """(key, cuts) of every key with more than ``slice_rows`` rows; None if there is none.

    There is at most one such key for each ``slice_rows`` rows of the table.
    """
    heavy = rows.groupBy(key).count().where((F.col("count") > slice_rows) & F.col(key).isNotNull()).collect()
    if not heavy:
        return None
    n = min(2 * max(r["count"] for r in heavy) // slice_rows + 1, MOST_SLICES)
    shares = [i / n for i in range(1, n)]
    cuts = rows.where(F.col(key).isin([r[key] for r in heavy])).groupBy(key)
    found = cuts.agg(F.percentile_approx(time, shares, 100 * n).alias("cuts"))
    return rows.sparkSession.createDataFrame(found.collect(), found.schema)


def running(
    rows: DataFrame,
    key: str,
    time: str,
    totals: Mapping[str, tuple[str, Column]],
    ties: Sequence[str | Column] = (),
    slices: DataFrame | None = None,
) -> DataFrame:
    """``rows`` with running totals up to and including each row, by ``time`` and then ``ties``.

    ``totals`` maps a new column to ("sum" or "max", expression). ``slices`` comes from
    :func:`heavy_slices`; without it every key is sorted in one task. ``time`` holds no
    nulls; a null key is a key like any other.
    """

    def over(window) -> list[Column]:
        return [_TOTALS[how](value).over(window).alias(name) for name, (how, value) in totals.items()]

    if slices is None:
        order = Window.partitionBy(key).orderBy(time, *ties).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return rows.select("*", *over(order))

    earlier = F.filter("cuts", lambda cut: cut < F.col(time))
    number = F.when(F.col("cuts").isNull(), 0).otherwise(F.size(earlier)).alias("_slice")
    sliced = rows.join(F.broadcast(slices), key, "left").select(*rows.columns, number)
    order = Window.partitionBy(key, "_slice").orderBy(time, *ties).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = sliced.select("*", *over(order))

    whole = [_TOTALS[how](value).alias(name) for name, (how, value) in totals.items()]
    heavy = sliced.join(F.broadcast(slices.select(key)), key, "left_semi").groupBy(key, "_slice").agg(*whole)
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = [_TOTALS[how](name).over(before).alias(f"_before_{name}") for name, (how, _) in totals.items()]
    found = found.join(F.broadcast(heavy.select(key, "_slice", *carried)), [key, "_slice"], "left")

    def combined(name: str, how: str) -> Column:
        carry, own = F.col(f"_before_{name}"), F.col(name)
        return (F.coalesce(carry + own, own, carry) if how == "sum" else F.greatest(carry, own)).alias(name)

    return found.select(*rows.columns, *(combined(name, how) for name, (how, _) in totals.items()))
