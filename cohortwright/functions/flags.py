"""Aggregate flag expressions: 0/1 per group, usable together in one ``agg``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortwright.functions.codes import MISSING_TEXT, SMOKER_ANSWERS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_contains_flag(text: Column | str, term: str) -> Column:
    """1 if any row's lower-cased text contains the lower-cased term, else 0.

    A plain substring test: no word boundaries, no negation handling, accents
    and spaces kept.  NULL text never matches.
    """
    hit = F.lower(_col(text)).contains(term.lower())
    return F.max(F.when(hit, F.lit(1)).otherwise(F.lit(0)))


def mapped_max_flag(c: Column | str, mapping: Mapping[str, int], null_as: str | None) -> Column:
    """Largest mapped value per group; unmapped text is ignored (NULL)."""
    c = _col(c)
    key = F.coalesce(c, F.lit(null_as)) if null_as is not None else c
    expr = None
    for answer, value in mapping.items():
        cond = key == F.lit(answer)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return F.max(expr)


def smoker_flag(answer: Column | str) -> Column:
    """Current-smoker flag: Ja 1; Nee, N.b., missing and NULL 0; other text ignored."""
    return mapped_max_flag(answer, SMOKER_ANSWERS, null_as=MISSING_TEXT)


def code_flag(code: Column | str, codes: Iterable[str]) -> Column:
    """1 if any row's code equals one of ``codes`` exactly, else 0."""
    hit = _col(code).isin(list(codes))
    return F.max(F.when(hit, F.lit(1)).otherwise(F.lit(0)))
