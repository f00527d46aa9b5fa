"""Groups of rows that cannot be told apart by a few numeric traits."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Up to so many groups, their cuts are sent to all rows.
FEW_GROUPS = 100_000
_LEAST = -1.7976931348623157e308


def rank_value(trait: str) -> Column:
    """``trait`` as a double in which null and NaN come before all other values."""
    value = F.col(trait).cast("double")
    return F.when(value.isNull() | F.isnan(value), F.lit(float("-inf"))).otherwise(F.greatest(value, F.lit(_LEAST)))


def anonymous_groups(
    table: DataFrame, key: str, traits: Sequence[str], least: int, written: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """(key, group_id): groups of at least ``least`` rows that no value of a trait can cut further.

    ``key`` is unique, and a group is named by its smallest one. Each pass cuts all groups
    at the median of the trait that gives the most even halves, below or above the rows
    that equal it. If neither leaves ``least`` rows on both sides, no other value of this
    trait does. A table with fewer rows gives no groups. ``written`` saves the table
    of a pass, so that the next one starts from it.
    """
    columns = [f"_{i}" for i in range(len(traits))]
    open_groups = table.select(key, F.lit(0).cast("long").alias("group_id"), *(rank_value(t).alias(c) for t, c in zip(traits, columns, strict=True)))
    open_groups, done, n_groups = written(open_groups), [], 1
    if open_groups.count() < least:
        return open_groups.select(key, "group_id").limit(0)

    def few(groups: DataFrame) -> DataFrame:
        return groups.hint("broadcast") if n_groups <= FEW_GROUPS else groups

    while n_groups:
        # Exact in groups of fewer rows than the accuracy, and near enough to the middle in larger ones.
        medians = [F.percentile_approx(c, 0.5, max(10_000, 4 * least)).alias(f"{c}_median") for c in columns]
        rows = open_groups.join(few(open_groups.groupBy("group_id").agg(*medians)), "group_id")
        cuts = []
        for i, c in enumerate(columns):
            for equal, low in enumerate((F.col(c) < F.col(f"{c}_median"), F.col(c) <= F.col(f"{c}_median"))):
                n_low = F.count_if(low)
                cuts.append(
                    F.struct(
                        F.least(n_low, F.count("*") - n_low).alias("smaller"),
                        F.lit(i).alias("trait"),
                        F.lit(equal).alias("equal"),
                        F.first(f"{c}_median").alias("at"),
                        F.min(F.when(low, F.col(key))).alias("low_id"),
                        F.min(F.when(~low, F.col(key))).alias("high_id"),
                    )
                )
        best = rows.groupBy("group_id").agg(F.array_max(F.array(*cuts)).alias("cut"), F.min(key).alias("name"))
        value = F.get(F.array(*columns), F.col("cut.trait"))
        low = (value < F.col("cut.at")) | ((value == F.col("cut.at")) & (F.col("cut.equal") == 1))
        is_cut = F.col("cut.smaller") >= least
        name = F.when(~is_cut, F.col("name")).when(low, F.col("cut.low_id")).otherwise(F.col("cut.high_id"))
        passed = written(open_groups.join(few(best), "group_id").select(key, name.alias("group_id"), *columns, is_cut.alias("is_cut")))
        done.append(passed.where("not is_cut").select(key, "group_id"))
        open_groups = passed.where("is_cut").drop("is_cut")
        n_groups = open_groups.select("group_id").distinct().count()
    return reduce(DataFrame.unionByName, done)
