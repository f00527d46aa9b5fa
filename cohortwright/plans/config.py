"""Feature jobs described by a configuration file over a user's own tables.

The file is a JSON object. Every key that ends in ``.csv``, ``.csv.gz``, ``.parquet`` or
``.feather`` is a table: a list of its key column and the columns to read. The first table
has one row for each row of the result; the others are reduced and joined to it. The last
entry of a long table's list may turn codes into columns: after the key and the code column
comes ``{"value": [{"code": "new column"}, ...], "order": ["time", ...]}``, which takes each
code's last value in that order.

* ``types`` declares each table's column types, such as ``"id bigint, paid double"``.
* ``PreTransforms`` maps a column to ``{"func": ..., "kwargs": {...}}``, applied to the table
  that lists the column.
* ``MergedTransforms`` are applied to the joined tables, in order.
* ``final_cols`` lists the result's columns; ``{"stored name": "new name"}`` renames one.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import types as T

from cohortwright.plans.spec import CohortSpec, Step, TableSpec

#: File endings and the formats they stand for.
FORMATS = {".csv": "csv", ".csv.gz": "csv", ".parquet": "parquet", ".feather": "arrow"}


def _renamed(op: str, **names: str) -> Callable[[dict], Step]:
    """Makes the step ``op`` from a function's arguments, whose names are the values of ``names``."""
    return lambda args: Step(op, {ours: args[theirs] for ours, theirs in names.items() if theirs in args})


def _chain(args: dict) -> Step:
    return Step("chain", {"branches": [_step(name, args["kwargs"][name], TABLE_FUNCTIONS) for name in args["funcs"]]})


#: Functions for single tables, by the names that configuration files use.
TABLE_FUNCTIONS: dict[str, Callable[[dict], Step]] = {
    "datetime": _renamed("parse_datetime", column="col_to_date"),
    "datetime_keepfirst": _renamed("keep_first_by_datetime", date_col="col_to_date", sort_col="sort_col", ties="ties"),
    "keepfirst": _renamed("keep_first", order_by="sort_col", ties="ties"),
    "diagnoseprocess_simple": _renamed("flag_text_contains", text_col="search_col", term="disease"),
    "smokerprocess": _renamed("flag_smoker", answer_col="smoking"),
    "ace": _renamed("flag_ace_inhibitor", code_col="meds", out_col="out_col"),
    "beta": _renamed("flag_beta_blocker", code_col="meds", out_col="out_col"),
    "chain": _chain,
}
#: Functions for the joined tables. ``column`` is the name under which one is configured.
JOINED_FUNCTIONS: dict[str, Callable[[dict], Step]] = {
    "diff": _renamed("diff", out_col="column", start="start", end="end", level="level"),
    "map": _renamed("recode_values", column="column", mapping="map"),
    "fillna": _renamed("fill_nulls", values="values"),
    "dropna": _renamed("drop_nulls", subset="subset"),
}


def _step(name: str, args: dict, functions: Mapping[str, Callable[[dict], Step]]) -> Step:
    if name not in functions:
        raise ValueError(f"unknown function {name!r}; known: {', '.join(functions)}")
    return functions[name](args)


def _table(config: Mapping, file: str, folder: str, key: str) -> TableSpec:
    own_key, *listed = config[file]
    if file not in config.get("types", {}):
        raise ValueError(f"table {file}: no column types declared")
    schema = config["types"][file]
    columns = [c for c in listed if isinstance(c, str)]
    steps = []
    for pivoted in (c for c in listed if isinstance(c, Mapping)):
        value = next(iter(pivoted))
        aliases = {code: alias for pair in pivoted[value] for code, alias in pair.items()}
        if "order" not in pivoted:
            raise ValueError(f"table {file}: the last {value} needs an \"order\"")
        columns += [c for c in (value, *pivoted["order"]) if c not in columns]
        steps.append(Step("pivot", {"code_col": listed[0], "value_col": value, "aliases": aliases, "order_col": pivoted["order"]}))
    unknown = [c for c in (own_key, *columns) if c not in T.StructType.fromDDL(schema).names]
    if unknown:
        raise ValueError(f"table {file}: no column named {', '.join(unknown)}")
    for column, transform in config.get("PreTransforms", {}).items():
        if column in columns:
            steps.append(_step(transform["func"], transform.get("kwargs", {}), TABLE_FUNCTIONS))
    ending = next(e for e in sorted(FORMATS, key=len, reverse=True) if file.endswith(e))
    path = f"{config.get('absolute_path', folder).rstrip('/')}/{file}"
    return TableSpec(file, path, own_key, tuple(columns), tuple(steps), (), FORMATS[ending], schema, key if own_key != key else None)


def spec_from_config(config: Mapping, folder: str) -> CohortSpec:
    """The job that ``config`` describes, over the tables in ``folder``.

    Unknown functions, columns without a table and tables without types are errors that
    name them.
    """
    files = [name for name in config if name.endswith(tuple(FORMATS))]
    if not files:
        raise ValueError("the configuration names no table")
    key = config[files[0]][0]
    tables = [_table(config, file, folder, key) for file in files]
    known = {c for t in tables for c in t.columns}
    for column in config.get("PreTransforms", {}):
        if column not in known:
            raise ValueError(f"no table lists the column {column}")
    derive = [
        _step(t["func"], {"column": name, **t.get("kwargs", {})}, JOINED_FUNCTIONS)
        for name, t in config.get("MergedTransforms", {}).items()
    ]
    names = {old: new for c in config["final_cols"] if isinstance(c, Mapping) for old, new in c.items()}
    final = [new for c in config["final_cols"] for new in (c.values() if isinstance(c, Mapping) else [c])]
    derive.append(Step("rename_columns", {"names": names}))
    return CohortSpec(config.get("name", "features"), key, tables[0], tuple(tables[1:]), tuple(derive), tuple(final))


def load_config(path: str, folder: str) -> CohortSpec:
    """The job in a configuration file, over the tables in ``folder``."""
    with open(path, encoding="utf-8") as f:
        return spec_from_config(json.load(f), folder)
