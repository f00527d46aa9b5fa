"""Column expressions used by the table operators.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so
it stays inside whole-stage code generation; no Python runs per row.
"""

from cohortwright.functions.codes import ACE_INHIBITOR_ATC, BETA_BLOCKER_ATC, SMOKER_ANSWERS
from cohortwright.functions.dates import parse_datetime_col
from cohortwright.functions.flags import code_flag, mapped_max_flag, smoker_flag, text_contains_flag
from cohortwright.functions.values import (
    diff_seconds,
    diff_years_col,
    is_finite,
    is_value,
    recode_col,
)

__all__ = [
    "ACE_INHIBITOR_ATC",
    "BETA_BLOCKER_ATC",
    "SMOKER_ANSWERS",
    "parse_datetime_col",
    "code_flag",
    "mapped_max_flag",
    "smoker_flag",
    "text_contains_flag",
    "diff_seconds",
    "diff_years_col",
    "is_finite",
    "is_value",
    "recode_col",
]
