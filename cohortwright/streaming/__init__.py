"""Structured Streaming versions of the per-patient reductions.

Each reduction is a built-in streaming aggregation: Spark keeps the partial
aggregate per patient in its fault-tolerant state store, emits the updated
patients after every micro-batch (update mode), and :func:`run_keyed` merges
those rows into a :class:`~cohortwright.sources.keyed.KeyedTable`.  The
stream's checkpoint plus the batch-tagged merge make each micro-batch land
exactly once, across stops and restarts.
"""

from cohortwright.streaming.alerts import alerts_from, creatinine_readings, fast_rises
from cohortwright.streaming.reductions import (
    cohort_state,
    first_admission_rows,
    first_admission_state,
    lab_last_value_state,
    late_lab_daily_counts,
    late_lab_daily_rows,
    medication_flag_state,
    read_stream,
    run_append,
    run_keyed,
)

__all__ = [
    "alerts_from",
    "cohort_state",
    "creatinine_readings",
    "fast_rises",
    "first_admission_rows",
    "first_admission_state",
    "lab_last_value_state",
    "late_lab_daily_counts",
    "late_lab_daily_rows",
    "medication_flag_state",
    "read_stream",
    "run_append",
    "run_keyed",
]
