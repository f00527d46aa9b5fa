"""Approximate and sampled summaries with stated error bounds.

Each is one distributed aggregation; sketches are merged map-side, so a
large group (a common code, a heavy patient) never lands on one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwright.functions.values import is_finite


def distinct_per_group(
    df: DataFrame, group: str, value: str, rsd: float = 0.01, exact_below: int = 1000
) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per ``group``, exact for small groups.

    A HyperLogLog++ estimate (relative standard deviation ``rsd``) per group;
    groups whose estimate falls under a safety margin above ``exact_below``
    are recounted exactly by a second aggregation restricted to them, so
    small counts are exact and large ones carry the sketch's error.
    """
    rows = df.select(group, value)
    est = rows.groupBy(group).agg(F.approx_count_distinct(value, rsd).alias("__est"))
    margin = int(exact_below * (1 + 10 * rsd)) + 10
    small = est.where(F.col("__est") < margin).select(group)
    exact = (
        rows.join(small, on=group, how="left_semi")
        .groupBy(group)
        .agg(F.count_distinct(F.col(value)).alias("__exact"))
    )
    out = est.join(exact, on=group, how="left")
    return out.select(group, F.coalesce("__exact", "__est").cast("bigint").alias("n_distinct"))


def quantiles_per_group(
    df: DataFrame, group: str, value: str, probs: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """Per group: exact count of finite values and approximate quantiles.

    ``percentile_approx`` with ``accuracy`` A keeps the rank error within
    n / A; the default meets a 1% rank error with a wide margin.
    """
    finite = df.where(is_finite(value))
    q = F.percentile_approx(value, list(probs), accuracy)
    agg = finite.groupBy(group).agg(F.count(F.lit(1)).alias("n_values"), q.alias("__q"))
    return agg.select(
        group,
        "n_values",
        *[F.col("__q")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(probs)],
    )


def top_values(df: DataFrame, column: str, k: int = 10, count_name: str = "rows") -> DataFrame:
    """The ``k`` most frequent non-NULL values with their counts.

    Counts are exact (a partial-aggregated group-by); ties in the count go to
    the smaller value.  The top-k is a TakeOrderedAndProject, not a sort.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    return counts.orderBy(F.col(count_name).desc(), F.col(column).asc()).limit(k)


def sample_keys(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows of distinct keys, each key kept independently with probability ``fraction``.

    The decision is a hash of (seed, key), so the same seed gives the same
    sample on any cluster layout or partition count.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    h = F.xxhash64(F.lit(seed), F.col(key))
    u = (h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double") + F.lit(0.5)) / F.lit(float(2**63))
    return df.where(F.col(key).isNotNull() & (u < F.lit(fraction)))
