"""Per-key reductions: first row, flags, first finite value.

All of them drop rows whose key is NULL (an unknown patient is nobody's row)
and return exactly one row per remaining key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortwright.functions.codes import ACE_INHIBITOR_ATC, BETA_BLOCKER_ATC
from cohortwright.functions.dates import parse_datetime_col
from cohortwright.functions.flags import code_flag, smoker_flag, text_contains_flag
from cohortwright.functions.values import is_finite

_UNORDERABLE = (T.MapType, T.ArrayType, T.StructType, T.BinaryType, T.VariantType)


def _require(df: DataFrame, *cols: str) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"no column named {', '.join(missing)}")


def keep_first(
    df: DataFrame, key: str, order_by: str | Sequence[str], ties: Sequence[str] | None = None
) -> DataFrame:
    """The whole first row per key, ordered ascending by ``order_by`` (nulls last).

    Ties are broken by ``ties`` (default: every other orderable column, in
    table order), also ascending with nulls last, so the result does not
    depend on file or partition order.  The first row wins even when its
    measurement is NULL.  Planned as row_number with a partial
    WindowGroupLimit before the shuffle, so a key with very many rows is cut
    down to one row per input partition before it moves.
    """
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    _require(df, key, *order)
    if ties is None:
        ties = [
            f.name
            for f in df.schema.fields
            if f.name != key and f.name not in order and not isinstance(f.dataType, _UNORDERABLE)
        ]
    _require(df, *ties)
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in [*order, *ties]])
    rn = "__row_number"
    return (
        df.where(F.col(key).isNotNull())
        .withColumn(rn, F.row_number().over(w))
        .where(F.col(rn) == 1)
        .drop(rn)
    )


def keep_first_by_datetime(
    df: DataFrame,
    key: str,
    date_col: str,
    ties: Sequence[str] | None = None,
    sort_col: str | None = None,
) -> DataFrame:
    """Parse ``date_col`` as a date text, then keep the first row per key.

    The sort column defaults to the parsed column; dates that do not parse
    are NULL and sort last.
    """
    _require(df, date_col)
    parsed = df.withColumn(date_col, parse_datetime_col(date_col))
    return keep_first(parsed, key, sort_col or date_col, ties)


def reduce_with(df: DataFrame, key: str, aggregates: Mapping[str, Column]) -> DataFrame:
    """One row per non-null key with the given aggregate columns."""
    _require(df, key)
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
    )


def flag_text_contains(df: DataFrame, key: str, text_col: str, term: str) -> DataFrame:
    """Per key, 1 if any text mentions ``term`` (case-insensitive substring); column named ``term``."""
    _require(df, text_col)
    return reduce_with(df, key, {term: text_contains_flag(text_col, term)})


def flag_smoker(df: DataFrame, key: str, answer_col: str) -> DataFrame:
    """Per key, the current-smoker flag under the answer column's name."""
    _require(df, answer_col)
    return reduce_with(df, key, {answer_col: smoker_flag(answer_col)})


def flag_codes(df: DataFrame, key: str, code_col: str, codes: Sequence[str], out_col: str) -> DataFrame:
    """Per key, 1 if any code equals one of ``codes`` exactly, else 0."""
    _require(df, code_col)
    return reduce_with(df, key, {out_col: code_flag(code_col, codes)})


def flag_ace_inhibitor(df: DataFrame, key: str, code_col: str, out_col: str = "ace") -> DataFrame:
    """Per key, 1 if any drug code is one of the 47 ACE-inhibitor ATC codes."""
    return flag_codes(df, key, code_col, ACE_INHIBITOR_ATC, out_col)


def flag_beta_blocker(df: DataFrame, key: str, code_col: str, out_col: str = "beta") -> DataFrame:
    """Per key, 1 if any drug code is one of the six beta-blocker ATC codes."""
    return flag_codes(df, key, code_col, BETA_BLOCKER_ATC, out_col)


def first_finite(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    order_col: str,
    value_name: str = "first_value",
    order_name: str = "first_seq",
) -> DataFrame:
    """Per group, the first value (smallest ``order_col``) that is finite.

    NULL, NaN and infinite values are skipped; groups with no finite value
    have no row.  A hash aggregate with map-side partial aggregation.
    """
    keys = list(keys)
    _require(df, *keys, value_col, order_col)
    finite = df.where(is_finite(value_col))
    for k in keys:
        finite = finite.where(F.col(k).isNotNull())
    return finite.groupBy(*keys).agg(
        F.min(order_col).alias(order_name),
        F.min_by(value_col, order_col).alias(value_name),
    )
