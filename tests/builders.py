"""Small hospital tables built inside tests and written as Parquet."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from cohortwright.sources.schemas import HOSPITAL_SCHEMAS

D = dt.datetime


def write_tables(spark: SparkSession, folder: str, rows: dict[str, list[dict]]) -> str:
    """Write each table with its declared schema; missing columns are NULL, missing tables empty."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in HOSPITAL_SCHEMAS.items():
        recs = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])]
        spark.createDataFrame(recs, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder


def hand_worked_rows() -> dict[str, list[dict]]:
    """A small cohort worked out by hand (invented patients)."""
    return {
        "patients": [
            {"pseudo_id": 1, "birth_year": 1950, "birth_month": 6, "sex": "Man", "death_date": "2020-03-01"},
            {"pseudo_id": 2, "birth_year": 1960, "birth_month": 1, "sex": "Vrouw"},
            {"pseudo_id": 3, "birth_year": 1970, "birth_month": 1, "sex": "Onbekend"},
            {"pseudo_id": 4, "birth_year": 1980, "birth_month": 1, "sex": "Man"},
            {"pseudo_id": 5, "birth_year": 1990, "birth_month": 1, "sex": "Vrouw"},
        ],
        "admission_log": [
            {"pseudo_id": 1, "admission_id": 11, "admission_date": "2020-01-01"},
            {"pseudo_id": 1, "admission_id": 12, "admission_date": "2019-12-31"},
            {"pseudo_id": 2, "admission_id": 21, "admission_date": None},
            {"pseudo_id": 2, "admission_id": 22, "admission_date": "2021-06-01"},
            {"pseudo_id": 4, "admission_id": 41, "admission_date": "2020-01-01"},
            {"pseudo_id": 9, "admission_id": 91, "admission_date": "2020-01-01"},
        ],
        "smoking_answers": [
            {"pseudo_id": 1, "smoker": "Nee"},
            {"pseudo_id": 1, "smoker": "Ja"},
            {"pseudo_id": 2, "smoker": "Soms"},
            {"pseudo_id": 3, "smoker": None},
        ],
        "bmi_readings": [
            {"pseudo_id": 1, "contact_id": 20, "bmi": 30.0},
            {"pseudo_id": 1, "contact_id": 10, "bmi": 25.0},
            {"pseudo_id": 2, "contact_id": 11, "bmi": 22.5},
            {"pseudo_id": 3, "contact_id": 12, "bmi": 28.0},
            {"pseudo_id": 4, "contact_id": 13, "bmi": None},
            {"pseudo_id": 4, "contact_id": 14, "bmi": 24.0},
            {"pseudo_id": 5, "contact_id": 15, "bmi": 21.0},
        ],
        "bp_readings": [
            {"pseudo_id": 1, "contact_id": 30, "systolic": 140.0},
            {"pseudo_id": 2, "contact_id": 31, "systolic": 120.0},
            {"pseudo_id": 3, "contact_id": 32, "systolic": 130.0},
            {"pseudo_id": 4, "contact_id": 33, "systolic": 125.0},
        ],
        "diagnosis_history": [
            {"pseudo_id": 1, "description": "Diabetes mellitus type 2", "recorded_at": D(2019, 1, 1)},
            {"pseudo_id": 2, "description": "geen diabetes", "recorded_at": D(2019, 1, 1)},
            {"pseudo_id": 3, "description": None, "recorded_at": D(2019, 1, 1)},
        ],
        "drug_administrations": [
            {"pseudo_id": 1, "atc_code": "C09AA05", "administered_at": D(2019, 1, 1)},
            {"pseudo_id": 1, "atc_code": "C07AB02", "administered_at": D(2019, 1, 1)},
            {"pseudo_id": 2, "atc_code": "C09BB01", "administered_at": D(2019, 1, 1)},
            {"pseudo_id": 2, "atc_code": "NA", "administered_at": D(2019, 1, 1)},
            {"pseudo_id": 2, "atc_code": None, "administered_at": D(2019, 1, 1)},
        ],
        "lab_results": [
            {"pseudo_id": 1, "seq": 1, "lab_code": "RKRE;BL", "lab_value": 80.0, "received_at": D(2019, 1, 1)},
            {"pseudo_id": 1, "seq": 2, "lab_code": "RKRE;BL", "lab_value": 90.0, "received_at": D(2019, 1, 1)},
            {"pseudo_id": 1, "seq": 3, "lab_code": "RKRE;BL", "lab_value": 95.0, "received_at": D(2019, 1, 1)},
            {"pseudo_id": 1, "seq": 4, "lab_code": "RKRE;BL", "lab_value": None, "received_at": D(2019, 1, 1)},
            {"pseudo_id": 2, "seq": 5, "lab_code": "RKRE;BL", "lab_value": None, "received_at": D(2019, 1, 1)},
            {"pseudo_id": 3, "seq": 6, "lab_code": "HB;BL", "lab_value": 8.5, "received_at": D(2019, 1, 1)},
        ],
    }


HAND_WORKED_COHORT = [
    (1, 0, 69, 1, 25.0, 1, 140.0, 1, 5270400, 1, 95.0),
    (2, 1, 61, 0, 22.5, 1, 120.0, 0, None, 0, None),
    (3, None, None, 0, 28.0, 0, 130.0, None, None, None, None),
]
