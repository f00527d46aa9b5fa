"""Scalar helpers: finiteness, recoding and differences of columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_value(v: Column | str) -> Column:
    """Not NULL and not NaN (infinity counts as a value)."""
    v = _col(v)
    return v.isNotNull() & ~F.isnan(v)


def is_finite(v: Column | str) -> Column:
    """Not NULL, not NaN and not plus or minus infinity."""
    v = _col(v)
    return is_value(v) & (F.abs(v) != F.lit(float("inf")))


def cast_literal(value, to: T.DataType):
    """A literal in the column's type; keys that cannot convert are an error."""
    if isinstance(to, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        if isinstance(value, bool) or (isinstance(value, float) and not value.is_integer()):
            raise TypeError(f"{value!r} does not fit {to.simpleString()}")
        return int(value)
    if isinstance(to, (T.DoubleType, T.FloatType)):
        return float(value)
    if isinstance(to, T.StringType):
        return str(value)
    return value


def recode_col(c: Column | str, mapping: Mapping, key_type: T.DataType, out_type: T.DataType) -> Column:
    """Map values through ``mapping``; unmapped values (and NULL) become NULL.

    Keys are converted to the column's type first, so ``{"7": ...}`` matches
    an integer 7.
    """
    c = _col(c)
    if not mapping:
        return F.lit(None).cast(out_type)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(cast_literal(k, key_type)), F.lit(v).cast(out_type)]
    return F.try_element_at(F.create_map(*pairs), c)


def _is_time(t: T.DataType) -> bool:
    return isinstance(t, (T.TimestampType, T.TimestampNTZType, T.DateType))


def diff_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``; negative kept, NULL if either is NULL."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def diff_years_col(df: DataFrame, start: str, end: str) -> Column:
    """Calendar-year difference: time operands become their year, numbers stay.

    2019-12-31 to 2020-01-01 is 1 (not completed years).
    """
    types = {f.name: f.dataType for f in df.schema.fields}

    def year_of(name: str) -> Column:
        if name not in types:
            raise ValueError(f"diff: no column named {name}")
        return F.year(F.col(name)) if _is_time(types[name]) else F.col(name)

    return year_of(end) - year_of(start)
