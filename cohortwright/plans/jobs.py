"""Runnable jobs over a folder of hospital tables.

Each function takes ``(spark, folder)``, where ``folder`` holds one Parquet
file per table (``patients.parquet``, ``lab_results.parquet``, ...), and
returns a DataFrame.  Jobs that write (checkpoints, outputs, quarantine
tables) do so under the shared work folder named by ``spark.checkpoint.dir``
and return what they wrote, read back.
"""

from __future__ import annotations

import dataclasses
import functools
import hashlib
import logging
from concurrent.futures import ThreadPoolExecutor
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortwright.functions.dates import parse_datetime_col
from cohortwright.functions.values import is_finite
from cohortwright.operators import approx, clean, joins, pivot, quality, reduce, validate
from cohortwright.plans import incremental, matching, presets, twins
from cohortwright.plans.cohort import build_cohort as run_cohort
from cohortwright.plans import cohort as cohort_plan
from cohortwright.plans.cohort import checkpointed_reduction, cohort_frame
from cohortwright.plans.config import load_config
from cohortwright.plans.spec import Step, TableSpec
from cohortwright.session import new_run_dir, work_root
from cohortwright.sources.parquet import nan_to_null, scan_table
from cohortwright.sources.schemas import EVENT_TABLES, HOSPITAL_SCHEMAS, SPINE_TABLE
from cohortwright.sources import sinks
from cohortwright.sources.keyed import KeyedTable

KEY = presets.KEY
log = logging.getLogger(__name__)


def _t(spark: SparkSession, folder: str, name: str, cols=None) -> DataFrame:
    return scan_table(spark, folder, name, cols)


def _first_admission(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest parseable admission per patient (a hash aggregate on the key)."""
    adm = _t(spark, folder, "admission_log", [KEY, "admission_date"])
    return adm.groupBy(KEY).agg(F.min(parse_datetime_col("admission_date")).alias("first_admission"))


def _spine(spark: SparkSession, folder: str, cols) -> DataFrame:
    return _t(spark, folder, SPINE_TABLE, [KEY, *cols]).where(F.col(KEY).isNotNull()).dropDuplicates([KEY])


# --- minimum slice and column functions -------------------------------------


def age_at_first_admission(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient: first parseable admission and calendar-year age at it."""
    spine = _spine(spark, folder, ["birth_year"])
    out = spine.join(_first_admission(spark, folder), KEY, "left")
    return out.select(
        KEY,
        "birth_year",
        "first_admission",
        (F.year("first_admission") - F.col("birth_year")).alias("age"),
    )


def parse_datetime(spark: SparkSession, folder: str) -> DataFrame:
    """admission_log with admission_date parsed strictly; invalid text becomes NULL."""
    return clean.parse_datetime(_t(spark, folder, "admission_log"), "admission_date")


def _death_and_first(spark: SparkSession, folder: str) -> DataFrame:
    spine = _spine(spark, folder, ["birth_year", "death_date"])
    out = spine.join(_first_admission(spark, folder), KEY, "left")
    return out.withColumn("death_time", parse_datetime_col("death_date"))


def diff_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Survival in whole seconds from first admission to death."""
    df = clean.diff_columns(_death_and_first(spark, folder), "survival_s", "first_admission", "death_time")
    return df.select(KEY, "first_admission", "death_time", "survival_s")


def diff_years(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar-year differences: admission to death, and birth year to death."""
    df = _death_and_first(spark, folder)
    df = clean.diff_columns(df, "years_to_death", "first_admission", "death_time", level="year")
    df = clean.diff_columns(df, "age_at_death", "birth_year", "death_time", level="year")
    return df.select(KEY, "first_admission", "death_time", "years_to_death", "age_at_death")


def recode_values(spark: SparkSession, folder: str) -> DataFrame:
    """patients with sex recoded Man 0, Vrouw 1, anything else NULL."""
    return clean.recode_values(_t(spark, folder, "patients"), "sex", presets.SEX_CODES)


def fill_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """patients with NULL birth_month filled by 0 and NULL sex by Onbekend."""
    return clean.fill_nulls(_t(spark, folder, "patients"), {"birth_month": 0, "sex": "Onbekend"})


def replace_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    """drug_administrations with NULL codes and the text NA set to missing."""
    return clean.replace_sentinels(_t(spark, folder, "drug_administrations"), "atc_code")


def drop_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """bp_readings rows with both systolic and diastolic present."""
    return clean.drop_nulls(_t(spark, folder, "bp_readings"), ["systolic", "diastolic"])


def select_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """bp_readings: key, contact_id and systolic, every row kept."""
    return clean.select_keyed(_t(spark, folder, "bp_readings"), KEY, ["contact_id", "systolic"])


def select_final(spark: SparkSession, folder: str) -> DataFrame:
    """patients: key then configured names SEX, Birth_Year resolved ignoring case."""
    return clean.select_final(_t(spark, folder, "patients"), KEY, ["SEX", "Birth_Year"])


def scan_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """lab_results read with only three listed columns; NaN becomes NULL."""
    return _t(spark, folder, "lab_results", ["pseudo_id", "lab_code", "lab_value"])


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """First 20 admission rows in a stable order (a top-k, not a full sort)."""
    return quality.preview(_t(spark, folder, "admission_log"), [KEY, "admission_id", "admission_date"], 20)


# --- reductions ---------------------------------------------------------------


def keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """bmi_readings: the row with the smallest contact_id per patient."""
    return reduce.keep_first(_t(spark, folder, "bmi_readings"), KEY, "contact_id", ["bmi"])


def keep_first_by_datetime(spark: SparkSession, folder: str) -> DataFrame:
    """admission_log: the earliest admission row per patient by parsed date."""
    return reduce.keep_first_by_datetime(
        _t(spark, folder, "admission_log"), KEY, "admission_date", ["admission_id", "department"]
    )


def flag_text_contains(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient, whether any history entry mentions diabetes."""
    return reduce.flag_text_contains(_t(spark, folder, "diagnosis_history"), KEY, "description", "diabetes")


def flag_smoker(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient, the current-smoker flag."""
    return reduce.flag_smoker(_t(spark, folder, "smoking_answers"), KEY, "smoker")


def flag_ace_inhibitor(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient, whether any ACE-inhibitor was given."""
    return reduce.flag_ace_inhibitor(_t(spark, folder, "drug_administrations"), KEY, "atc_code")


def flag_beta_blocker(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient, whether any beta blocker was given."""
    return reduce.flag_beta_blocker(_t(spark, folder, "drug_administrations"), KEY, "atc_code")


def chain_outer_join(spark: SparkSession, folder: str) -> DataFrame:
    """ace and beta flags from one scan of drug_administrations."""
    spec = presets.drug_spec(folder)
    return cohort_plan.reduce_table(spark, spec)


def first_finite(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient and test code, the first finite result by seq."""
    return reduce.first_finite(_t(spark, folder, "lab_results"), [KEY, "lab_code"], "lab_value", "seq")


def first_contact_vitals(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient, BMI and systolic pressure of each table's first contact."""
    bmi = reduce.keep_first(_t(spark, folder, "bmi_readings", [KEY, "contact_id", "bmi"]), KEY, "contact_id", ["bmi"])
    bp = reduce.keep_first(
        _t(spark, folder, "bp_readings", [KEY, "contact_id", "systolic"]), KEY, "contact_id", ["systolic"]
    )
    out = bmi.withColumnRenamed("contact_id", "bmi_contact_id").join(
        bp.withColumnRenamed("contact_id", "bp_contact_id"), KEY, "full"
    )
    return out.select(KEY, "bmi_contact_id", "bmi", "bp_contact_id", "systolic")


# --- pivots -------------------------------------------------------------------


def _labs(spark, folder):
    return _t(spark, folder, "lab_results", [KEY, "seq", "lab_code", "lab_value"])


def filter_codes(spark: SparkSession, folder: str) -> DataFrame:
    """lab_results rows of blood creatinine and hemoglobin only."""
    return pivot.filter_codes(_t(spark, folder, "lab_results"), "lab_code", ["RKRE;BL", "HB;BL"])


def rename_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Lab rows of two codes with the code replaced by its alias."""
    df = pivot.rename_codes(_labs(spark, folder), "lab_code", {"RKRE;BL": "creatinine", "HB;BL": "hemoglobin"})
    return df.select(KEY, "seq", "test_name", "lab_value")


def pivot_last(spark: SparkSession, folder: str) -> DataFrame:
    """Last usable creatinine per patient, plus a never-occurring code as a NULL column."""
    return pivot.pivot(_labs(spark, folder), KEY, "lab_code", "lab_value", {"RKRE;BL": "creatinine", "XYZ;BL": "xyz"})


def pivot_first(spark: SparkSession, folder: str) -> DataFrame:
    """First usable creatinine and hemoglobin per patient."""
    return pivot.pivot(
        _labs(spark, folder), KEY, "lab_code", "lab_value", {"RKRE;BL": "creatinine", "HB;BL": "hemoglobin"}, "first"
    )


def pivot_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of usable values per patient for three codes."""
    return pivot.pivot(
        _labs(spark, folder),
        KEY,
        "lab_code",
        "lab_value",
        {"RKRE;BL": "creatinine_n", "HB;BL": "hemoglobin_n", "GLUC;BL": "glucose_n"},
        "count",
    )


def pivot_agg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of finite values per patient for the ten blood tests."""
    aliases = {"RKRE;BL": "creatinine", **{k: v for k, v in presets.LAB_PANEL.items() if k != "RKRE;UR"}}
    return pivot.pivot(_labs(spark, folder), KEY, "lab_code", "lab_value", aliases, "mean", None)


def repeat_measure_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Cells (patient, code) with more than two values for creatinine and hemoglobin."""
    return pivot.repeat_measure_audit(_labs(spark, folder), KEY, "lab_code", "lab_value", ["RKRE;BL", "HB;BL"])


LAB_WIDE_CODES = {
    "RKRE;BL": "creatinine",
    "HB;BL": "hemoglobin",
    "GLUC;BL": "glucose",
    "HBA1C;BL": "hba1c",
    "CRP;BL": "crp",
}


def lab_wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """Last value of five tests per patient, written as Parquet and read back.

    Beside the wide table the job writes (and logs) the repeat-measure report:
    the number of (patient, code) cells holding more than two values, the
    cells where "last value" hides earlier measurements.
    """
    labs = _labs(spark, folder)
    run = new_run_dir(spark, "lab_wide_table")
    wide = pivot.pivot(labs, KEY, "lab_code", "lab_value", LAB_WIDE_CODES)
    report = pivot.repeat_measure_audit(labs, KEY, "lab_code", "lab_value", list(LAB_WIDE_CODES))
    report_path = sinks.sink_parquet(report.coalesce(1), f"{run}/repeat_report")
    cells = spark.read.parquet(report_path).first()["cells"]
    log.info("lab_wide_table: %s (patient, code) cells hold more than two values", cells)
    out = sinks.sink_parquet(wide, f"{run}/wide")
    return spark.read.parquet(out)


# --- joins --------------------------------------------------------------------


def join_left_key(spark: SparkSession, folder: str) -> DataFrame:
    """patients rows left-joined with the first bmi contact and the smoker flag."""
    spine = _t(spark, folder, "patients")
    bmi = reduce.keep_first(
        _t(spark, folder, "bmi_readings"), KEY, "contact_id", ["bmi"]
    ).withColumnRenamed("contact_id", "bmi_contact_id")
    smoke = reduce.flag_smoker(_t(spark, folder, "smoking_answers"), KEY, "smoker")
    return joins.join_left_key(spine, [bmi, smoke], KEY)


def join_left_natural(spark: SparkSession, folder: str) -> DataFrame:
    """First bmi contact joined to first bp contact on key and contact_id (NULL matches NULL)."""
    bmi = reduce.keep_first(_t(spark, folder, "bmi_readings"), KEY, "contact_id", ["bmi"])
    bp = reduce.keep_first(
        _t(spark, folder, "bp_readings", [KEY, "contact_id", "systolic"]), KEY, "contact_id", ["systolic"]
    )
    return joins.join_left_natural(bmi, bp, KEY)


# --- the cohort -------------------------------------------------------------------


def build_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """The full cohort job in a fresh work folder; returns the written cohort."""
    run = run_cohort(spark, presets.hospital_cohort(folder), new_run_dir(spark, "cohort"))
    return spark.read.parquet(run.output)


def _stable_dir(spark: SparkSession, name: str, folder: str) -> str:
    tag = hashlib.sha256(folder.encode("utf-8")).hexdigest()[:16]
    return f"{work_root(spark)}/{name}/{tag}"


def build_cohort_resume(spark: SparkSession, folder: str) -> DataFrame:
    """The cohort job in a work folder fixed per input folder, so a rerun resumes.

    Complete checkpoints whose specification and input files are unchanged
    are loaded; missing, partial or stale ones are rebuilt.
    """
    run = run_cohort(spark, presets.hospital_cohort(folder), _stable_dir(spark, "cohort-resume", folder))
    return spark.read.parquet(run.output)


def cohort_with_lab_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The cohort plus the last value of ten more lab tests, written as Parquet."""
    spec = presets.hospital_cohort(folder, {**presets.CREATININE, **presets.LAB_PANEL})
    run = run_cohort(spark, spec, new_run_dir(spark, "cohort-lab-panel"))
    return spark.read.parquet(run.output)


def derive_features(spark: SparkSession, folder: str) -> DataFrame:
    """The joined, derived cohort before incomplete patients are dropped."""
    return cohort_frame(spark, presets.hospital_cohort(folder), drop_incomplete=False)


def reduce_table(spark: SparkSession, folder: str) -> DataFrame:
    """admission_log reduced by its specification: earliest parsed date per patient."""
    spec = TableSpec(
        "admission_log",
        f"{folder.rstrip('/')}/admission_log.parquet",
        KEY,
        ("admission_date",),
        (Step("keep_first_by_datetime", {"date_col": "admission_date", "ties": ["admission_id"]}),),
        helpers=("admission_id",),
    )
    return cohort_plan.reduce_table(spark, spec)


def checkpoint_resume(spark: SparkSession, folder: str) -> DataFrame:
    """The smoking reduction through its checkpoint (reused when complete and matching)."""
    df, _ = checkpointed_reduction(
        spark, presets.smoking_spec(folder), _stable_dir(spark, "checkpoints", folder)
    )
    return df


SHOP_FEATURES = str(resources.files("cohortwright.plans") / "shop_features.json")


def features_from_config(spark: SparkSession, folder: str, config: str = SHOP_FEATURES) -> DataFrame:
    """The feature table that a configuration file describes, written as Parquet.

    The bundled file asks for one row per customer of a shop. See
    :mod:`cohortwright.plans.config` for the form of such files.
    """
    spec = load_config(config, folder)
    cohort_frame(spark, spec)  # unknown tables and columns stop the job before it writes anything
    return spark.read.parquet(run_cohort(spark, spec, new_run_dir(spark, "features")).output)


def cohort_missingness(spark: SparkSession, folder: str) -> DataFrame:
    """Per cohort column: non-NULL rows, cohort rows and share."""
    cohort = cohort_frame(spark, presets.hospital_cohort(folder))
    return quality.missingness(cohort, KEY)


# --- audits -------------------------------------------------------------------


def check_unique_key(spark: SparkSession, folder: str) -> DataFrame:
    """patients keys that occur in more than one row."""
    return quality.check_unique_key(_t(spark, folder, "patients", [KEY]), KEY)


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of every source and of the cohort."""
    stages = {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in HOSPITAL_SCHEMAS}
    stages["cohort"] = cohort_frame(spark, presets.hospital_cohort(folder))
    return quality.table_shape(stages)


def _events(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: _t(spark, folder, name, [KEY]) for name in EVENT_TABLES}


def patient_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient, row counts in each event table."""
    names = {
        "admission_log": "admissions",
        "smoking_answers": "smoking",
        "bmi_readings": "bmi",
        "bp_readings": "bp",
        "diagnosis_history": "diagnoses",
        "drug_administrations": "drugs",
        "lab_results": "labs",
    }
    events = {names[k]: v for k, v in _events(spark, folder).items()}
    return quality.patient_event_counts(_t(spark, folder, SPINE_TABLE, [KEY]), events, KEY)


def orphan_rows_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per event table, rows with NULL or unknown patient keys."""
    return quality.orphan_rows_audit(_t(spark, folder, SPINE_TABLE, [KEY]), _events(spark, folder), KEY)


def dedupe_lab_results(spark: SparkSession, folder: str) -> DataFrame:
    """lab_results without exact copies, written as Parquet and read back."""
    out = sinks.sink_parquet(quality.dedupe_rows(_t(spark, folder, "lab_results")), new_run_dir(spark, "dedupe_lab"))
    return spark.read.parquet(out)


def quarantine_bad_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions whose date text is present but invalid, with the reason.

    Passing rows and quarantined rows are written to their own tables; the
    quarantined table is returned.
    """
    passing, failing = quality.quarantine_bad_dates(_t(spark, folder, "admission_log"), "admission_date")
    run = new_run_dir(spark, "quarantine_bad_dates")
    sinks.sink_parquet(passing, f"{run}/passing")
    out = sinks.sink_parquet(failing, f"{run}/quarantine")
    return spark.read.parquet(out)


def late_arrival_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per lab code and collection year: results, late results, largest delay."""
    return quality.late_arrival_audit(_t(spark, folder, "lab_results"))


def repartition(spark: SparkSession, folder: str) -> DataFrame:
    """lab_results hash-partitioned into 64 partitions by patient."""
    return _t(spark, folder, "lab_results").repartition(64, KEY)


def sink_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """diagnosis_history written as compressed Parquet, then read back."""
    out = sinks.sink_parquet(_t(spark, folder, "diagnosis_history"), new_run_dir(spark, "sink_parquet"))
    return spark.read.parquet(out)


# --- validation ---------------------------------------------------------------

VALIDATION_RULES = {
    "patients": validate.TableRules("patients", KEY, date_cols=("death_date",), check_spine=False),
    "admission_log": validate.TableRules("admission_log", KEY, date_cols=("admission_date",)),
    "smoking_answers": validate.TableRules("smoking_answers", KEY),
    "bmi_readings": validate.TableRules("bmi_readings", KEY),
    "bp_readings": validate.TableRules("bp_readings", KEY),
    "diagnosis_history": validate.TableRules("diagnosis_history", KEY),
    "drug_administrations": validate.TableRules("drug_administrations", KEY),
    "lab_results": validate.TableRules("lab_results", KEY, finite_cols=("lab_value",)),
}


def validate_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Check every source's schema and row rules; quarantine failing rows.

    Writes, under a fresh run folder: ``quarantine`` (table, reason, copies,
    row as JSON) and ``passing/<table>`` (distinct rows failing no rule).
    Returns the failure counts per (table, reason), read back from the
    written summary.
    """
    raw = {name: spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet") for name in HOSPITAL_SCHEMAS}
    results = validate.validate_tables(raw, HOSPITAL_SCHEMAS, VALIDATION_RULES, SPINE_TABLE)
    run = new_run_dir(spark, "validate_sources")

    def stored(result: validate.Validated) -> validate.Validated:
        path = f"{run}/tagged/{result.name}"
        result.tagged.write.parquet(path)
        return dataclasses.replace(result, tagged=spark.read.parquet(path))

    # The tables are independent, so their Spark jobs run side by side.
    with ThreadPoolExecutor(max_workers=len(results)) as pool:
        results = dict(zip(results, pool.map(stored, results.values())))
        writes = {
            "quarantine": (functools.reduce(DataFrame.unionAll, [r.quarantine for r in results.values()]), f"{run}/quarantine"),
            "counts": (functools.reduce(DataFrame.unionAll, [r.counts for r in results.values()]).coalesce(1), f"{run}/counts"),
            **{name: (nan_to_null(r.passing), f"{run}/passing/{name}") for name, r in results.items()},
        }
        paths = dict(zip(writes, pool.map(lambda w: sinks.sink_parquet(*w), writes.values())))
    return spark.read.parquet(paths["counts"])


# --- approximate summaries and sampling ----------------------------------------


def approx_distinct_patients_per_code(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct patients per lab code (exact below 1,000)."""
    labs = _t(spark, folder, "lab_results", [KEY, "lab_code"])
    out = approx.distinct_per_group(labs, "lab_code", KEY, rsd=0.01, exact_below=1000)
    return out.withColumnRenamed("n_distinct", "patients")


def approx_lab_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of finite results per lab code."""
    labs = _t(spark, folder, "lab_results", ["lab_code", "lab_value"])
    return approx.quantiles_per_group(labs, "lab_code", "lab_value", [0.5, 0.9, 0.99])


def approx_top_atc_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most administered drug codes with their counts."""
    drugs = _t(spark, folder, "drug_administrations", ["atc_code"])
    return approx.top_values(drugs, "atc_code", 10, "rows")


SAMPLE_SEED = 20240101


def sample_cohort(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = SAMPLE_SEED) -> DataFrame:
    """A repeatable ~1% sample of distinct patients with birth_year and sex."""
    patients = _t(spark, folder, SPINE_TABLE, [KEY, "birth_year", "sex"])
    return approx.sample_keys(patients, KEY, fraction, seed).dropDuplicates([KEY])


# --- incremental upkeep -------------------------------------------------------


def upsert_lab_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest usable lab result per (patient, code), merged batch by batch.

    The lab feed arrives in daily batches (calendar date of received_at).
    This replay merges them into a stored keyed table one calendar year of
    daily batches per merge; the merge rule is order-free, so this equals
    merging the days one by one.
    """
    labs = _t(spark, folder, "lab_results", [KEY, "seq", "lab_code", "lab_value", "collected_at", "received_at"])
    first, last = labs.agg(F.min("received_at"), F.max("received_at")).first()
    years = range(first.year, last.year + 1) if first else []

    def start_of(year: int) -> Column:
        return F.lit(f"{year:04d}-01-01").cast("timestamp_ntz")

    batches = {
        f"year-{y}": (F.col("received_at") >= start_of(y)) & (F.col("received_at") < start_of(y + 1)) for y in years
    }
    store = KeyedTable(spark, new_run_dir(spark, "lab_latest"), incremental.LAB_KEYS)
    return incremental.replay_batches(labs, store, batches or {"empty": F.lit(True)})


# --- synthetic twins ------------------------------------------------------------

TWIN_SEED = 1234


def synthetic_twin_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Synthetic patients following the cohort's joint distribution, one per real patient."""
    cohort = cohort_frame(spark, presets.hospital_cohort(folder))
    params = twins.fit(cohort)
    cols = ["synthetic_id", *presets.COHORT_COLUMNS]
    return twins.generate(spark, params, TWIN_SEED).select(*cols)


def nearest_twin_match(spark: SparkSession, folder: str) -> DataFrame:
    """Every cohort patient with the most similar other patient (exact nearest neighbour)."""
    cohort = cohort_frame(spark, presets.hospital_cohort(folder))
    return matching.nearest_twins(cohort, KEY)


LAB_SUMMARY_HOWS = ("count", "mean", "min", "max", "last")


def lab_summary_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient and lab test: count, mean, min, max and last usable value, in one pass.

    Covers blood creatinine and the ten other tests of the lab panel, for
    feature tables wider than last values alone.  Counts and last values use
    every non-missing value (infinity included); mean, min and max use finite
    values only.
    """
    aliases = {**presets.CREATININE, **presets.LAB_PANEL}
    return pivot.pivot_many(_labs(spark, folder), KEY, "lab_code", "lab_value", aliases, LAB_SUMMARY_HOWS)


def readmission_within_30d(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient with a parseable admission: first and next admission, readmitted within 30 days.

    Admissions are ordered by parsed date, then admission_id; the next
    admission is the earliest one after the first in that order (it may fall
    on the same day); exact copies of an admission row are one admission.
    Rows unknown to the patient spine are ignored.  Only each patient's two best
    ranked admissions pass the shuffle.
    """
    adm = _t(spark, folder, "admission_log", [KEY, "admission_id", "admission_date"]).select(
        KEY, "admission_id", parse_datetime_col("admission_date").alias("d")
    )
    rank = F.dense_rank().over(Window.partitionBy(KEY).orderBy("d", "admission_id"))
    out = (
        adm.where(F.col("d").isNotNull())
        .withColumn("__rank", rank)
        .where(F.col("__rank") <= 2)
        .join(_spine(spark, folder, []), KEY, "left_semi")
        .groupBy(KEY)
        .agg(
            F.min(F.when(F.col("__rank") == 1, F.col("d"))).alias("first_admission"),
            F.min(F.when(F.col("__rank") == 2, F.col("d"))).alias("next_admission"),
        )
    )
    within = F.col("next_admission") <= F.col("first_admission") + F.expr("INTERVAL 30 DAYS")
    return out.withColumn("readmitted_30d", F.when(within, 1).otherwise(0).cast("int"))


def lab_trend_slope(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient and lab test: least-squares slope of finite values per day of collection time.

    Uses finite values with a known collection time; exact copies count as
    stored.  The slope is NULL when all values share one collection time.
    One hash aggregation on (patient, code).
    """
    labs = _t(spark, folder, "lab_results", [KEY, "lab_code", "lab_value", "collected_at"])
    epoch = F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    days = F.timestamp_diff("MICROSECOND", epoch, F.col("collected_at")) / F.lit(86_400_000_000.0)
    rows = labs.where(F.col(KEY).isNotNull() & F.col("collected_at").isNotNull() & is_finite("lab_value"))
    return rows.groupBy(KEY, "lab_code").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.regr_slope(F.col("lab_value"), days).alias("slope_per_day"),
    )
