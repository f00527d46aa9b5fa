"""Declared schemas of the hospital export the cohort job reads.

Every source is read with its declared schema, so a file whose column has a
different type fails at read time instead of flowing on with the wrong type.
Timestamps carry no zone (TIMESTAMP_NTZ).
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S, _D, _TS = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SPINE_TABLE = "patients"

HOSPITAL_SCHEMAS: dict[str, T.StructType] = {
    "patients": _schema(
        ("pseudo_id", _L), ("birth_year", _I), ("birth_month", _I), ("sex", _S), ("death_date", _S)
    ),
    "admission_log": _schema(
        ("pseudo_id", _L), ("admission_id", _L), ("admission_date", _S), ("department", _S)
    ),
    "smoking_answers": _schema(("pseudo_id", _L), ("smoker", _S), ("recorded_at", _TS)),
    "bmi_readings": _schema(("pseudo_id", _L), ("contact_id", _L), ("bmi", _D)),
    "bp_readings": _schema(
        ("pseudo_id", _L), ("contact_id", _L), ("systolic", _D), ("diastolic", _D)
    ),
    "diagnosis_history": _schema(("pseudo_id", _L), ("description", _S), ("recorded_at", _TS)),
    "drug_administrations": _schema(
        ("pseudo_id", _L), ("atc_code", _S), ("administered_at", _TS), ("dose_mg", _D)
    ),
    "lab_results": _schema(
        ("pseudo_id", _L),
        ("seq", _L),
        ("lab_code", _S),
        ("lab_value", _D),
        ("collected_at", _TS),
        ("received_at", _TS),
    ),
}

EVENT_TABLES: tuple[str, ...] = tuple(t for t in HOSPITAL_SCHEMAS if t != SPINE_TABLE)
