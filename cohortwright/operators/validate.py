"""Source validation: schema checks, row rules, quarantine and clean output.

Rules per row (a row failing several rules counts under each):

* ``null_key``     - the key is NULL;
* ``unknown_key``  - the key is not NULL and absent from the spine (event tables);
* ``repeated_row`` - each exact copy of a row beyond its first occurrence;
* ``empty_date``   - a date text column holds empty text;
* ``bad_date``     - a date text is non-empty and not a valid date;
* ``not_finite``   - a measured value is NaN or infinite.

NULLs in non-key columns are not failures.  The work is one aggregation of
each table into its distinct rows with their multiplicity, so repeated rows
are counted without a window, and everything after that runs on the
(usually much smaller) distinct rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortwright.functions.dates import parse_datetime_col

REASONS = ("null_key", "unknown_key", "repeated_row", "empty_date", "bad_date", "not_finite")


class SchemaMismatch(ValueError):
    """A source lacks a declared column or holds it with another type."""


def check_schema(df: DataFrame, table: str, declared: T.StructType) -> None:
    """Stop with an error naming table and column when the stored schema differs."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    for f in declared.fields:
        if f.name not in stored:
            raise SchemaMismatch(f"{table}: column {f.name} is missing")
        if stored[f.name] != f.dataType:
            raise SchemaMismatch(
                f"{table}: column {f.name} is {stored[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )


@dataclass(frozen=True)
class TableRules:
    name: str
    key: str
    date_cols: Sequence[str] = ()
    finite_cols: Sequence[str] = ()
    check_spine: bool = True


@dataclass
class Validated:
    """Per-table results, all derived from ``tagged`` (store it to share the work)."""

    name: str
    columns: list[str]
    tagged: DataFrame  # distinct rows, their multiplicity and their failed rules

    @property
    def counts(self) -> DataFrame:
        """(table_name, reason, rows) for every rule with at least one failing row."""
        ex = self.tagged.select("__n", F.explode("__reasons").alias("reason")).where(F.col("reason").isNotNull())
        weight = F.when(F.col("reason") == "repeated_row", F.col("__n") - 1).otherwise(F.col("__n"))
        return (
            ex.groupBy("reason")
            .agg(F.sum(weight).cast("bigint").alias("rows"))
            .where(F.col("rows") > 0)
            .select(F.lit(self.name).alias("table_name"), "reason", "rows")
        )

    @property
    def quarantine(self) -> DataFrame:
        """(table_name, reason, copies, row_json): each failing distinct row per rule."""
        row_json = F.to_json(F.struct(*[F.col(c) for c in self.columns]))
        ex = self.tagged.select(row_json.alias("row_json"), "__n", F.explode("__reasons").alias("reason"))
        return ex.where(F.col("reason").isNotNull()).select(
            F.lit(self.name).alias("table_name"),
            "reason",
            F.when(F.col("reason") == "repeated_row", F.col("__n") - 1).otherwise(F.col("__n")).alias("copies"),
            "row_json",
        )

    @property
    def passing(self) -> DataFrame:
        """One copy of every row that fails no rule other than repetition."""
        return self.tagged.where(~F.col("__fails")).select(*self.columns)


def _conditions(g: DataFrame, rules: TableRules) -> dict[str, Column]:
    key = F.col(rules.key)
    conds: dict[str, Column] = {"null_key": key.isNull()}
    if rules.check_spine:
        conds["unknown_key"] = F.col("__unknown")
    conds["repeated_row"] = F.col("__n") > 1
    empty = [F.col(c) == F.lit("") for c in rules.date_cols]
    bad = [(F.col(c) != F.lit("")) & parse_datetime_col(c).isNull() for c in rules.date_cols]
    if empty:
        conds["empty_date"] = reduce(lambda a, b: a | b, empty)
        conds["bad_date"] = reduce(lambda a, b: a | b, bad)
    nf = [F.isnan(F.col(c)) | (F.abs(F.col(c)) == F.lit(float("inf"))) for c in rules.finite_cols]
    if nf:
        conds["not_finite"] = reduce(lambda a, b: a | b, nf)
    return {r: F.coalesce(c, F.lit(False)) for r, c in conds.items()}


def validate_table(df: DataFrame, rules: TableRules, spine_keys: DataFrame | None) -> Validated:
    """Apply the row rules to one raw table (NaN still present).

    One aggregation gives the distinct rows with their multiplicity; the
    spine lookup and every rule then run on distinct rows only.
    """
    cols = list(df.columns)
    g = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    if rules.check_spine and spine_keys is not None:
        # Only the few keys that the spine lacks meet the rows, so a frequent key moves no row.
        unknown = df.select(rules.key).where(F.col(rules.key).isNotNull()).distinct().join(spine_keys, rules.key, "left_anti")
        g = g.join(unknown.withColumn("__unknown", F.lit(True)), on=rules.key, how="left")
    else:
        g = g.withColumn("__unknown", F.lit(False))
    conds = _conditions(g, rules)
    other = [c for r, c in conds.items() if r != "repeated_row"]
    fails = reduce(lambda a, b: a | b, other) if other else F.lit(False)
    tagged = g.select(
        *[F.col(c) for c in cols],
        F.col("__n"),
        F.array(*[F.when(c, F.lit(r)) for r, c in conds.items()]).alias("__reasons"),
        fails.alias("__fails"),
    )
    return Validated(rules.name, cols, tagged)


def validate_tables(
    tables: Mapping[str, DataFrame],
    schemas: Mapping[str, T.StructType],
    rules: Mapping[str, TableRules],
    spine: str,
) -> dict[str, Validated]:
    """Check schemas of all tables first, then build the per-table rule results."""
    for name, df in tables.items():
        check_schema(df, name, schemas[name])
    key = rules[spine].key
    spine_keys = tables[spine].select(key).where(F.col(key).isNotNull()).distinct()
    return {
        name: validate_table(df.select(*[f.name for f in schemas[name].fields]), rules[name],
                             spine_keys if name != spine else None)
        for name, df in tables.items()
    }
