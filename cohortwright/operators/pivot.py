"""Long-to-wide pivots over (key, code, value, order) tables.

Each requested code becomes one conditional aggregate inside a single
``groupBy(key).agg(...)``: one scan, one shuffle, map-side partial
aggregation (so one patient holding a large share of the rows is collapsed
per input partition before the shuffle), and the output columns come from
the code list alone, never from the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwright.functions.values import cast_literal, is_finite, is_value

PIVOT_AGGREGATES = ("last", "first", "count", "mean", "sum", "min", "max")


def _typed_codes(df: DataFrame, code_col: str, codes: Sequence) -> list:
    """Each code in the code column's type, or None where it cannot convert and never matches."""
    if code_col not in df.columns:
        raise ValueError(f"no column named {code_col}")
    dtype = df.schema[code_col].dataType
    out = []
    for c in codes:
        try:
            out.append(cast_literal(c, dtype))
        except (TypeError, ValueError):
            out.append(None)
    return out


def _codes_in_type(df: DataFrame, code_col: str, codes: Sequence) -> list:
    """The codes that convert to the code column's type."""
    return [c for c in _typed_codes(df, code_col, codes) if c is not None]


def filter_codes(df: DataFrame, code_col: str, codes: Sequence) -> DataFrame:
    """Rows whose code equals one of ``codes`` exactly; NULL never matches.

    The list becomes an ``In``/``InSet`` filter that Parquet scans push down.
    """
    return df.where(F.col(code_col).isin(_codes_in_type(df, code_col, codes)))


def rename_codes(
    df: DataFrame,
    code_col: str,
    aliases: Mapping,
    out_col: str = "test_name",
) -> DataFrame:
    """Keep rows of the aliased codes and replace the code by its alias (text)."""
    codes = zip(_typed_codes(df, code_col, list(aliases)), aliases.values(), strict=True)
    typed = {code: alias for code, alias in codes if code is not None}
    pairs: list[Column] = []
    for code, alias in typed.items():
        pairs += [F.lit(code), F.lit(str(alias))]
    mapped = F.try_element_at(F.create_map(*pairs), F.col(code_col)) if pairs else F.lit(None)
    cols = [mapped.alias(out_col) if c == code_col else F.col(c) for c in df.columns]
    return filter_codes(df, code_col, list(typed)).select(*cols)


def _cell(how: str, code_col: str, code, value_col: str, order_col: str | Sequence[str] | None) -> Column:
    is_code = F.lit(False) if code is None else F.col(code_col) == F.lit(code)
    v = F.col(value_col)
    if how in ("last", "first"):
        if order_col is None:
            raise ValueError(f"pivot '{how}' needs an order column")
        # Rows that do not qualify get a NULL ordering, which max_by/min_by skip.
        place = F.col(order_col) if isinstance(order_col, str) else F.struct(*order_col)
        order = F.when(is_code & is_value(v), place)
        return F.max_by(v, order) if how == "last" else F.min_by(v, order)
    if how == "count":
        return F.count(F.when(is_code & is_value(v), F.lit(1)))
    finite = F.when(is_code & is_finite(v), v)
    return {"mean": F.avg, "sum": F.sum, "min": F.min, "max": F.max}[how](finite)


def pivot(
    df: DataFrame,
    key: str,
    code_col: str,
    value_col: str,
    aliases: Mapping,
    how: str = "last",
    order_col: str | Sequence[str] | None = "seq",
) -> DataFrame:
    """One row per key having any row of a requested code; one column per alias.

    ``how``: ``last``/``first`` take the value with the largest/smallest
    ``order_col`` among non-NULL values (infinity counts), where a list of
    columns orders by each in turn and NULL comes first; ``count`` counts
    such values (0, never NULL); ``mean``/``sum``/``min``/``max`` use finite
    values only.  A requested code that never occurs, or cannot be a value of
    the code column, gives an all-NULL (or all-0) column.
    """
    if how not in PIVOT_AGGREGATES:
        raise ValueError(f"unknown pivot aggregate {how!r}; use one of {PIVOT_AGGREGATES}")
    ordered = [order_col] if isinstance(order_col, str) or order_col is None else list(order_col)
    for c in (key, value_col, *(ordered if how in ("last", "first") else ())):
        if c not in df.columns:
            raise ValueError(f"no column named {c}")
    typed = list(zip(_typed_codes(df, code_col, list(aliases)), aliases.values(), strict=True))
    rows = filter_codes(df, code_col, [c for c, _ in typed if c is not None]).where(F.col(key).isNotNull())
    aggs = [_cell(how, code_col, code, value_col, order_col).alias(str(alias)) for code, alias in typed]
    if not aggs:
        raise ValueError("pivot needs at least one code")
    return rows.groupBy(key).agg(*aggs)


def pivot_many(
    df: DataFrame,
    key: str,
    code_col: str,
    value_col: str,
    aliases: Mapping,
    hows: Sequence[str],
    order_col: str | None = "seq",
) -> DataFrame:
    """Several pivots in one aggregation: a column ``<alias>_<how>`` per code and aggregate.

    Same rules per cell as :func:`pivot`; one scan and one shuffle whatever
    the number of codes and aggregates.
    """
    for how in hows:
        if how not in PIVOT_AGGREGATES:
            raise ValueError(f"unknown pivot aggregate {how!r}; use one of {PIVOT_AGGREGATES}")
    typed = list(zip(_typed_codes(df, code_col, list(aliases)), aliases.values(), strict=True))
    rows = filter_codes(df, code_col, [c for c, _ in typed if c is not None]).where(F.col(key).isNotNull())
    aggs = [
        _cell(how, code_col, code, value_col, order_col).alias(f"{alias}_{how}")
        for code, alias in typed
        for how in hows
    ]
    return rows.groupBy(key).agg(*aggs)


def repeat_measure_audit(
    df: DataFrame, key: str, code_col: str, value_col: str, codes: Sequence, more_than: int = 2
) -> DataFrame:
    """Number of (key, code) cells holding more than ``more_than`` values.

    Values are non-NULL, non-NaN rows, exact copies included.  Two partial
    aggregations: per cell, then a global count.
    """
    cells = (
        filter_codes(df, code_col, codes)
        .where(F.col(key).isNotNull() & is_value(value_col))
        .groupBy(key, code_col)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return cells.agg(F.count_if(F.col("n") > more_than).cast("bigint").alias("cells"))
