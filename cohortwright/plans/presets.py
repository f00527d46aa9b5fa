"""The hospital cohort: one feature row per patient from eight tables.

Output columns, in order: sex (Man 0, Vrouw 1, else NULL), age (calendar
year of first admission minus birth year), smoker (current-smoker flag, NULL
filled with 0), bmi and systolic (first contact's measurement), diabetes
(history mentions "diabetes", NULL filled with 0), ace and beta (drug flags,
NULL without drug rows), survival_s (seconds from first admission to death)
and creatinine (last usable blood creatinine).  Patients whose first bmi or
systolic is missing are dropped.
"""

from __future__ import annotations

from collections.abc import Mapping

from cohortwright.plans.spec import CohortSpec, Step, TableSpec

KEY = "pseudo_id"

# Lab codes: exact NAME;SPECIMEN text and the column alias used for it.
CREATININE = {"RKRE;BL": "creatinine"}
LAB_PANEL = {
    "HB;BL": "hemoglobin",
    "NA;BL": "sodium",
    "K;BL": "potassium",
    "GLUC;BL": "glucose",
    "HBA1C;BL": "hba1c",
    "CRP;BL": "crp",
    "LEUK;BL": "leukocytes",
    "TROP;BL": "troponin",
    "ALAT;BL": "alat",
    "RKRE;UR": "urine_creatinine",
}

SEX_CODES = {"Man": 0, "Vrouw": 1}

COHORT_COLUMNS = (
    "sex", "age", "smoker", "bmi", "diabetes", "systolic", "ace", "survival_s", "beta", "creatinine",
)

# The columns that describe a patient; survival is what they are held against.
COHORT_FEATURES = ("sex", "age", "smoker", "bmi", "diabetes", "systolic", "ace", "beta", "creatinine")


def _path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def spine_spec(folder: str) -> TableSpec:
    return TableSpec(
        "patients",
        _path(folder, "patients"),
        KEY,
        ("birth_year", "sex", "death_date"),
        (Step("distinct"), Step("parse_datetime", {"column": "death_date"})),
    )


def admission_spec(folder: str) -> TableSpec:
    return TableSpec(
        "admission_log",
        _path(folder, "admission_log"),
        KEY,
        ("admission_date",),
        (Step("keep_first_by_datetime", {"date_col": "admission_date", "ties": ["admission_id"]}),),
        helpers=("admission_id",),
    )


def smoking_spec(folder: str) -> TableSpec:
    return TableSpec(
        "smoking_answers",
        _path(folder, "smoking_answers"),
        KEY,
        ("smoker",),
        (Step("flag_smoker", {"answer_col": "smoker"}),),
    )


def bmi_spec(folder: str) -> TableSpec:
    return TableSpec(
        "bmi_readings",
        _path(folder, "bmi_readings"),
        KEY,
        ("bmi",),
        (Step("keep_first", {"order_by": "contact_id", "ties": ["bmi"]}),),
        helpers=("contact_id",),
    )


def bp_spec(folder: str) -> TableSpec:
    return TableSpec(
        "bp_readings",
        _path(folder, "bp_readings"),
        KEY,
        ("systolic",),
        (Step("keep_first", {"order_by": "contact_id", "ties": ["systolic"]}),),
        helpers=("contact_id",),
    )


def diagnosis_spec(folder: str) -> TableSpec:
    return TableSpec(
        "diagnosis_history",
        _path(folder, "diagnosis_history"),
        KEY,
        ("description",),
        (Step("flag_text_contains", {"text_col": "description", "term": "diabetes"}),),
    )


def drug_spec(folder: str) -> TableSpec:
    return TableSpec(
        "drug_administrations",
        _path(folder, "drug_administrations"),
        KEY,
        ("atc_code",),
        (
            Step("replace_sentinels", {"code_col": "atc_code"}),
            Step(
                "chain",
                {
                    "branches": [
                        Step("flag_ace_inhibitor", {"code_col": "atc_code", "out_col": "ace"}),
                        Step("flag_beta_blocker", {"code_col": "atc_code", "out_col": "beta"}),
                    ]
                },
            ),
        ),
    )


def lab_spec(folder: str, aliases: Mapping[str, str] = CREATININE) -> TableSpec:
    return TableSpec(
        "lab_results",
        _path(folder, "lab_results"),
        KEY,
        ("lab_code", "lab_value", "seq"),
        (
            Step(
                "pivot",
                {"code_col": "lab_code", "value_col": "lab_value", "aliases": dict(aliases), "how": "last", "order_col": "seq"},
            ),
        ),
    )


DERIVE_STEPS = (
    Step("diff", {"out_col": "survival_s", "start": "admission_date", "end": "death_date"}),
    Step("diff", {"out_col": "age", "start": "birth_year", "end": "admission_date", "level": "year"}),
    Step("recode_values", {"column": "sex", "mapping": SEX_CODES}),
    Step("fill_nulls", {"values": {"smoker": 0, "diabetes": 0}}),
    Step("drop_nulls", {"subset": ["bmi", "systolic"]}),
)


def hospital_cohort(folder: str, lab_aliases: Mapping[str, str] = CREATININE) -> CohortSpec:
    """The cohort specification over the eight tables in ``folder``."""
    extra = tuple(a for a in lab_aliases.values() if a not in COHORT_COLUMNS)
    return CohortSpec(
        name="hospital_cohort",
        key=KEY,
        spine=spine_spec(folder),
        tables=(
            admission_spec(folder),
            smoking_spec(folder),
            bmi_spec(folder),
            bp_spec(folder),
            diagnosis_spec(folder),
            drug_spec(folder),
            lab_spec(folder, lab_aliases),
        ),
        derive=DERIVE_STEPS,
        final_cols=COHORT_COLUMNS + extra,
    )
