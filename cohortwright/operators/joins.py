"""Joins of reduced tables onto a spine, and fan-out of several reductions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Branch = Callable[[DataFrame], DataFrame] | Mapping[str, Column]


def join_left_key(spine: DataFrame, tables: Sequence[DataFrame], key: str) -> DataFrame:
    """Left-join each table to the spine on ``key``, in the given order.

    SQL equality: NULL keys match nothing.  A non-key column name that two
    sides share is an error rather than a silent replacement.  Tables that
    are already one row per key keep the spine's row count; the reductions
    come out hash-partitioned on the key, so Spark reuses that partitioning
    along the chain of sort-merge joins (or broadcasts a side that AQE
    measures as small).
    """
    out = spine
    seen = {c.lower() for c in spine.columns}
    for t in tables:
        if key not in t.columns:
            raise ValueError(f"joined table has no key column {key}")
        clash = [c for c in t.columns if c != key and c.lower() in seen]
        if clash:
            raise ValueError(f"column(s) {', '.join(clash)} already present before the join")
        seen |= {c.lower() for c in t.columns}
        out = out.join(t, on=key, how="left")
    return out


def join_left_natural(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on every shared column; shared non-key columns match NULL to NULL.

    The key itself uses SQL equality.  Output: left columns, then the right
    side's other columns.
    """
    shared = [c for c in left.columns if c in right.columns]
    if key not in shared:
        raise ValueError(f"both sides need the key {key}")
    l, r = left.alias("__l"), right.alias("__r")
    cond = F.col(f"__l.{key}") == F.col(f"__r.{key}")
    for c in shared:
        if c != key:
            cond = cond & F.col(f"__l.{c}").eqNullSafe(F.col(f"__r.{c}"))
    extra = [F.col(f"__r.{c}").alias(c) for c in right.columns if c not in shared]
    return l.join(r, cond, "left").select(*[F.col(f"__l.{c}").alias(c) for c in left.columns], *extra)


def chain_outer_join(df: DataFrame, key: str, branches: Sequence[Branch]) -> DataFrame:
    """Apply several reductions to the same input and combine them per key.

    Each branch sees the same input, never another branch's output.  When
    every branch is a mapping of aggregate columns (flags, pivots), they are
    fused into one ``groupBy(key).agg`` over a single scan; otherwise the
    branch results are full-outer-joined on the key.
    """
    if not branches:
        raise ValueError("chain needs at least one branch")
    if all(isinstance(b, Mapping) for b in branches):
        aggs = [expr.alias(name) for b in branches for name, expr in b.items()]
        return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    results = []
    for b in branches:
        if isinstance(b, Mapping):
            results.append(
                df.where(F.col(key).isNotNull())
                .groupBy(key)
                .agg(*[e.alias(n) for n, e in b.items()])
            )
        else:
            results.append(b(df))
    out = results[0]
    for r in results[1:]:
        out = out.join(r, on=key, how="full")
    return out
