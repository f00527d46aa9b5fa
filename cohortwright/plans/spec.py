"""Declarative specifications for per-table reductions and the cohort job.

A specification is plain data (names, column lists and step arguments), so
it can be written as JSON, compared, and fingerprinted for checkpoints.  Steps
name operations from :data:`STEPS`; an unknown name or a column that does not
exist stops the job with an error.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwright import __version__
from cohortwright.functions.codes import ACE_INHIBITOR_ATC, BETA_BLOCKER_ATC
from cohortwright.functions.flags import code_flag, smoker_flag, text_contains_flag
from cohortwright.operators import clean, joins, pivot, reduce


@dataclass(frozen=True)
class Step:
    """One named operation and its keyword arguments."""

    op: str
    args: Mapping = field(default_factory=dict)

    def to_dict(self) -> dict:
        return {"op": self.op, "args": _plain(self.args)}


def _plain(v):
    if isinstance(v, Step):
        return v.to_dict()
    if isinstance(v, Mapping):
        return {str(k): _plain(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [_plain(x) for x in v]
    return v


@dataclass(frozen=True)
class TableSpec:
    """One source table and how to reduce it.

    ``columns`` are the listed columns kept in the result (besides the key);
    ``helpers`` are loaded only for the steps (sort keys, tie-breaks) and
    dropped afterwards.  ``path`` is a file or folder in ``format`` (parquet,
    csv or arrow), whose column types ``schema`` declares, such as
    ``"id bigint, name string"``.  ``join_as`` names the key in the result,
    for tables that call it otherwise than the spine does.
    """

    name: str
    path: str
    key: str
    columns: tuple[str, ...]
    steps: tuple[Step, ...] = ()
    helpers: tuple[str, ...] = ()
    format: str = "parquet"
    schema: str | None = None
    join_as: str | None = None

    def to_dict(self) -> dict:
        d = asdict(self)
        d["steps"] = [s.to_dict() for s in self.steps]
        d.pop("path")
        return d


@dataclass(frozen=True)
class CohortSpec:
    """The whole job: spine, reduced tables in join order, derivations, final columns."""

    name: str
    key: str
    spine: TableSpec
    tables: tuple[TableSpec, ...]
    derive: tuple[Step, ...] = ()
    final_cols: tuple[str, ...] = ()

    def to_dict(self) -> dict:
        """Plain data (JSON-ready), paths included."""

        def table(t: TableSpec) -> dict:
            return {**t.to_dict(), "path": t.path}

        return {
            "name": self.name,
            "key": self.key,
            "spine": table(self.spine),
            "tables": [table(t) for t in self.tables],
            "derive": [s.to_dict() for s in self.derive],
            "final_cols": list(self.final_cols),
        }


def _step(d: Mapping) -> Step:
    if "op" not in d:
        raise ValueError(f"a step needs an 'op': {d!r}")
    args = {k: ([_step(b) for b in v] if k == "branches" else v) for k, v in dict(d.get("args", {})).items()}
    return Step(d["op"], args)


def table_spec_from_dict(d: Mapping, key: str | None = None) -> TableSpec:
    """A :class:`TableSpec` from plain data: its fields by name, all but name, path and columns optional."""
    missing = [f for f in ("name", "path", "columns") if f not in d]
    if missing:
        raise ValueError(f"table spec lacks {', '.join(missing)}")
    return TableSpec(
        name=d["name"],
        path=d["path"],
        key=d.get("key", key),
        columns=tuple(d["columns"]),
        steps=tuple(_step(s) for s in d.get("steps", ())),
        helpers=tuple(d.get("helpers", ())),
        format=d.get("format", "parquet"),
        schema=d.get("schema"),
        join_as=d.get("join_as"),
    )


def cohort_spec_from_dict(d: Mapping) -> CohortSpec:
    """A :class:`CohortSpec` from plain data, e.g. ``json.load`` of a job file.

    Unknown step names are reported when the step runs, as for specs built
    in code.
    """
    key = d["key"]
    return CohortSpec(
        name=d.get("name", "cohort"),
        key=key,
        spine=table_spec_from_dict(d["spine"], key),
        tables=tuple(table_spec_from_dict(t, key) for t in d.get("tables", ())),
        derive=tuple(_step(s) for s in d.get("derive", ())),
        final_cols=tuple(d.get("final_cols", ())),
    )


def load_cohort_spec(path: str, folder: str | None = None) -> CohortSpec:
    """Read a cohort specification from a JSON file.

    ``{folder}`` in table paths is replaced by ``folder`` when given, so one
    file serves several copies of the same tables.
    """
    with open(path, encoding="utf-8") as f:
        d = json.load(f)
    if folder is not None:
        base = folder.rstrip("/")

        def fix(t: dict) -> dict:
            return {**t, "path": t["path"].replace("{folder}", base)}

        d = {**d, "spine": fix(d["spine"]), "tables": [fix(t) for t in d.get("tables", ())]}
    return cohort_spec_from_dict(d)


def fingerprint(obj: Mapping, *extra: object) -> str:
    """Stable hash of a specification (and optional input identity)."""
    text = json.dumps({"v": __version__, "spec": _plain(obj), "extra": _plain(list(extra))}, sort_keys=True)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


# ---------------------------------------------------------------------------
# Step registry.  Each entry maps (df, key, **args) -> DataFrame.  Flag steps
# also expose their aggregate columns so a chain of flags fuses into one agg.

StepFn = Callable[..., DataFrame]
AggFn = Callable[..., Mapping[str, Column]]


def _flag_aggs(op: str, key: str, args: Mapping) -> Mapping[str, Column]:
    if op == "flag_text_contains":
        return {args["term"]: text_contains_flag(args["text_col"], args["term"])}
    if op == "flag_smoker":
        return {args["answer_col"]: smoker_flag(args["answer_col"])}
    if op == "flag_ace_inhibitor":
        return {args.get("out_col", "ace"): code_flag(args["code_col"], ACE_INHIBITOR_ATC)}
    if op == "flag_beta_blocker":
        return {args.get("out_col", "beta"): code_flag(args["code_col"], BETA_BLOCKER_ATC)}
    if op == "flag_codes":
        return {args["out_col"]: code_flag(args["code_col"], args["codes"])}
    raise KeyError(op)


FLAG_STEPS = ("flag_text_contains", "flag_smoker", "flag_ace_inhibitor", "flag_beta_blocker", "flag_codes")


def _check_cols(df: DataFrame, *cols: str) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"no column named {', '.join(missing)}")


def _flag_step(op: str) -> StepFn:
    def run(df: DataFrame, key: str, **args) -> DataFrame:
        cols = [args[a] for a in ("text_col", "answer_col", "code_col") if a in args]
        _check_cols(df, key, *cols)
        return reduce.reduce_with(df, key, _flag_aggs(op, key, args))

    return run


def _chain(df: DataFrame, key: str, branches: Sequence) -> DataFrame:
    steps = [b if isinstance(b, Step) else Step(b["op"], b.get("args", {})) for b in branches]
    for s in steps:
        if s.op not in STEPS:
            raise ValueError(f"unknown operation {s.op!r}")
    if all(s.op in FLAG_STEPS for s in steps):
        for s in steps:
            cols = [s.args[a] for a in ("text_col", "answer_col", "code_col") if a in s.args]
            _check_cols(df, key, *cols)
        return joins.chain_outer_join(df, key, [_flag_aggs(s.op, key, s.args) for s in steps])
    return joins.chain_outer_join(df, key, [lambda d, s=s: apply_step(d, key, s) for s in steps])


STEPS: dict[str, StepFn] = {
    "keep_first": lambda df, key, order_by, ties=None: reduce.keep_first(df, key, order_by, ties),
    "keep_first_by_datetime": lambda df, key, date_col, ties=None, sort_col=None: reduce.keep_first_by_datetime(
        df, key, date_col, ties, sort_col
    ),
    "parse_datetime": lambda df, key, column: clean.parse_datetime(df, column),
    "recode_values": lambda df, key, column, mapping: clean.recode_values(df, column, mapping),
    "diff": lambda df, key, out_col, start, end, level=None: clean.diff_columns(df, out_col, start, end, level),
    "fill_nulls": lambda df, key, values: clean.fill_nulls(df, values),
    "drop_nulls": lambda df, key, subset=None: clean.drop_nulls(df, subset),
    "replace_sentinels": lambda df, key, code_col: clean.replace_sentinels(df, code_col),
    "rename_columns": lambda df, key, names: clean.rename_columns(df, names),
    "distinct": lambda df, key: df.where(F.col(key).isNotNull()).distinct(),
    "pivot": lambda df, key, code_col, value_col, aliases, how="last", order_col="seq": pivot.pivot(
        df, key, code_col, value_col, aliases, how, order_col
    ),
    "chain": lambda df, key, branches: _chain(df, key, branches),
    **{op: _flag_step(op) for op in FLAG_STEPS},
}


def apply_step(df: DataFrame, key: str, step: Step) -> DataFrame:
    """Run one registered step; unknown operations and bad arguments are errors."""
    fn = STEPS.get(step.op)
    if fn is None:
        raise ValueError(f"unknown operation {step.op!r}; known: {', '.join(sorted(STEPS))}")
    try:
        return fn(df, key, **dict(step.args))
    except TypeError as e:
        raise ValueError(f"bad arguments for {step.op}: {e}") from e


def apply_steps(df: DataFrame, key: str, steps: Sequence[Step]) -> DataFrame:
    """Apply steps in declared order; each sees the previous step's output."""
    for s in steps:
        df = apply_step(df, key, s)
    return df
