"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file beside this module computes the same rows as the job
of that name in :mod:`cohortwright.plans.jobs`, over the tables registered as
views under their own names.  The tests compare the two.  ``{parse:<expr>}``
placeholders expand to the strict date-text rule, ``{include:<name>}`` to
another file's query as a subquery, ``{ace_codes}`` and
``{beta_codes}`` to the drug code lists.
"""

from __future__ import annotations

import re
from importlib import resources

from cohortwright.functions.codes import ACE_INHIBITOR_ATC, BETA_BLOCKER_ATC

# Strict date text: yyyy-MM-dd or yyyy-MM-dd HH:mm:ss, a real calendar date.
_PARSE = (
    "(CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') AND {x} >= '0001' "
    "THEN try_strptime({x}, '%Y-%m-%d') "
    "WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') AND {x} >= '0001' "
    "THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END)"
)


def _quoted(codes) -> str:
    return ", ".join(f"'{c}'" for c in codes)


def _expand(sql: str) -> str:
    sql = sql.replace("{ace_codes}", _quoted(ACE_INHIBITOR_ATC)).replace("{beta_codes}", _quoted(BETA_BLOCKER_ATC))
    return re.sub(r"\{parse:([^}]*)\}", lambda m: _PARSE.format(x=m.group(1)), sql)


def _texts() -> dict[str, str]:
    return {
        f.name[:-4]: f.read_text(encoding="utf-8")
        for f in resources.files(__package__).iterdir()
        if f.name.endswith(".sql")
    }


def oracle_queries() -> dict[str, str]:
    """Every job's reference SQL, with ``{include:<name>}`` replaced by that file's query."""
    texts = _texts()

    def inline(sql: str, depth: int = 0) -> str:
        if depth > 5:
            raise ValueError("includes nested too deep")
        return re.sub(r"\{include:([a-z_]+)\}", lambda m: "(" + inline(texts[m.group(1)], depth + 1) + ")", sql)

    return {name: _expand(inline(sql)) for name, sql in sorted(texts.items())}
