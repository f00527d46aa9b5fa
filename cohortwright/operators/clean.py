"""Column selection, recoding and cleaning operators (row-preserving unless stated)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortwright.functions.codes import MISSING_TEXT, NA_TEXT
from cohortwright.functions.dates import parse_datetime_col
from cohortwright.functions.values import diff_seconds, diff_years_col, recode_col

_FLOATS = (T.DoubleType, T.FloatType)


def _require(df: DataFrame, *cols: str) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"no column named {', '.join(missing)}")


def select_keyed(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """The key followed by ``columns``; no row removed, no deduplication."""
    _require(df, key, *columns)
    return df.select(key, *[c for c in columns if c != key])


def resolve_name(df: DataFrame, name: str) -> str:
    """The stored column matching ``name`` without regard to case (exactly one)."""
    hits = [c for c in df.columns if c.lower() == name.lower()]
    if not hits:
        raise ValueError(f"no column matches {name!r}")
    if len(hits) > 1:
        raise ValueError(f"{name!r} matches several columns: {', '.join(hits)}")
    return hits[0]


def select_final(df: DataFrame, key: str, final_cols: Sequence[str]) -> DataFrame:
    """The key, then ``final_cols`` in order, names resolved ignoring case."""
    k = resolve_name(df, key)
    cols = [resolve_name(df, n) for n in final_cols]
    return df.select(k, *[c for c in cols if c != k])


def rename_columns(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Columns under new names; a name that is not stored is an error."""
    _require(df, *names)
    return df.withColumnsRenamed(dict(names))


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows where any ``subset`` column (all columns if omitted) is NULL or NaN.

    Written as one ``isNotNull`` test per column so the optimizer can infer
    non-null join keys and eliminate outer joins.
    """
    cols = list(subset) if subset is not None else list(df.columns)
    _require(df, *cols)
    cond = F.lit(True)
    for c in cols:
        test = F.col(c).isNotNull()
        if isinstance(df.schema[c].dataType, _FLOATS):
            test = test & ~F.isnan(F.col(c))
        cond = cond & test
    return df.where(cond)


def _fill_literal(value, dtype: T.DataType, column: str):
    ok = False
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        ok = isinstance(value, int) and not isinstance(value, bool)
    elif isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        ok = isinstance(value, (int, float)) and not isinstance(value, bool)
    elif isinstance(dtype, T.StringType):
        ok = isinstance(value, str)
    elif isinstance(dtype, T.BooleanType):
        ok = isinstance(value, bool)
    if not ok:
        raise TypeError(f"fill value {value!r} does not fit column {column} ({dtype.simpleString()})")
    return F.lit(value).cast(dtype)


def fill_nulls(df: DataFrame, values: Mapping[str, object] | object) -> DataFrame:
    """Fill NULLs from ``{column: value}`` (or one scalar for every fitting column).

    Every name and value is checked against the schema before anything runs:
    an unknown column or a value of the wrong type is an error.  Empty text is
    not NULL and stays.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    if isinstance(values, Mapping):
        _require(df, *values)
        fills = {c: _fill_literal(v, types[c], c) for c, v in values.items()}
    else:
        fills = {}
        for c, t in types.items():
            try:
                fills[c] = _fill_literal(values, t, c)
            except TypeError:
                continue
    return df.select(
        [F.coalesce(F.col(c), fills[c]).alias(c) if c in fills else F.col(c) for c in df.columns]
    )


def replace_sentinels(df: DataFrame, code_col: str) -> DataFrame:
    """NULL ``code_col`` becomes ``missing``; text exactly ``NA`` in any text column too."""
    _require(df, code_col)
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == F.lit(NA_TEXT), F.lit(MISSING_TEXT)).otherwise(c)
            if f.name == code_col:
                c = F.coalesce(c, F.lit(MISSING_TEXT))
        elif f.name == code_col:
            raise TypeError(f"{code_col} is not a text column")
        cols.append(c.alias(f.name))
    return df.select(cols)


def recode_values(
    df: DataFrame, column: str, mapping: Mapping, out_type: T.DataType | None = None
) -> DataFrame:
    """Replace ``column`` in place through ``mapping``; unmapped values become NULL.

    The output type is inferred from the mapped values (integers give INT)
    unless given.
    """
    _require(df, column)
    if out_type is None:
        vals = list(mapping.values())
        if all(isinstance(v, int) and not isinstance(v, bool) for v in vals):
            out_type = T.IntegerType()
        elif all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in vals):
            out_type = T.DoubleType()
        else:
            out_type = T.StringType()
    expr = recode_col(column, mapping, df.schema[column].dataType, out_type)
    return df.withColumn(column, expr)


def parse_datetime(df: DataFrame, column: str) -> DataFrame:
    """Replace a date text column by its TIMESTAMP_NTZ; invalid text becomes NULL."""
    _require(df, column)
    return df.withColumn(column, parse_datetime_col(column))


def diff_columns(df: DataFrame, out_col: str, start: str, end: str, level: str | None = None) -> DataFrame:
    """``out_col = end - start``.

    Times give whole seconds (BIGINT) unless ``level="year"``, which subtracts
    calendar years of time operands and leaves numeric operands as they are.
    Numbers subtract as numbers.  NULL if either side is NULL.
    """
    _require(df, start, end)
    if level == "year":
        return df.withColumn(out_col, diff_years_col(df, start, end))
    times = (T.TimestampType, T.TimestampNTZType, T.DateType)
    st, et = df.schema[start].dataType, df.schema[end].dataType
    if isinstance(st, times) and isinstance(et, times):
        return df.withColumn(out_col, diff_seconds(start, end))
    return df.withColumn(out_col, F.col(end) - F.col(start))
