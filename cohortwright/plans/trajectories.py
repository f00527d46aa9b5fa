"""Jobs that follow patients through time: timelines, point-in-time features, survival.

Like the jobs of :mod:`cohortwright.plans.jobs`, each takes ``(spark, folder)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortwright.functions.codes import ACE_INHIBITOR_ATC, BETA_BLOCKER_ATC
from cohortwright.functions.dates import parse_datetime_col
from cohortwright.functions.values import diff_seconds, is_finite, is_value
from cohortwright.operators.anonymity import anonymous_groups
from cohortwright.operators.clean import recode_values
from cohortwright.operators.hazards import hazard_ratios, standardised
from cohortwright.operators.history import heavy_slices, running
from cohortwright.plans import presets
from cohortwright.plans.cohort import cohort_frame
from cohortwright.session import new_run_dir
from cohortwright.sources.parquet import scan_table
from cohortwright.sources.schemas import SPINE_TABLE

KEY = presets.KEY
DAY_S = 86_400
DRUGS = {"ace": ACE_INHIBITOR_ATC, "beta": BETA_BLOCKER_ATC}


def _written(table: DataFrame, name: str) -> DataFrame:
    """``table`` as written to a fresh output folder."""
    spark = table.sparkSession
    path = new_run_dir(spark, name)
    table.write.parquet(path)
    return spark.read.parquet(path)


def _known(spark: SparkSession, folder: str) -> DataFrame:
    return scan_table(spark, folder, SPINE_TABLE, [KEY]).where(F.col(KEY).isNotNull()).distinct()


# --- one sequence of events ---------------------------------------------------


def dated_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every dated record as (pseudo_id, event_time, kind, code, value), repeated rows included.

    The columns named ``_...`` hold what else is stored, so that records that only look
    alike can be told from exact copies.
    """

    def events(table: str, kind: str, time: Column, code: str | None, value: str | None, **stored: Column) -> DataFrame:
        rest = {"_number": "bigint", "_time": "timestamp_ntz", "_text": "string"}
        return (
            scan_table(spark, folder, table)
            .select(
                KEY,
                time.alias("event_time"),
                F.lit(kind).alias("kind"),
                (F.col(code) if code else F.lit(None).cast("string")).alias("code"),
                (F.col(value) if value else F.lit(None).cast("double")).alias("value"),
                *(stored.get(name, F.lit(None)).cast(kept).alias(name) for name, kept in rest.items()),
            )
            .where(F.col(KEY).isNotNull() & F.col("event_time").isNotNull())
        )

    patient = F.to_json(F.struct("birth_year", "birth_month", "sex", "death_date"))
    admission = {"_number": F.col("admission_id"), "_text": F.col("admission_date")}
    lab = {"_number": F.col("seq"), "_time": F.col("received_at")}
    tables = [
        events(SPINE_TABLE, "death", parse_datetime_col("death_date"), None, None, _text=patient),
        events("admission_log", "admission", parse_datetime_col("admission_date"), "department", None, **admission),
        events("smoking_answers", "smoking", F.col("recorded_at"), "smoker", None),
        events("diagnosis_history", "diagnosis", F.col("recorded_at"), "description", None),
        events("drug_administrations", "drug", F.col("administered_at"), "atc_code", "dose_mg"),
        events("lab_results", "lab", F.col("collected_at"), "lab_code", "lab_value", **lab),
    ]
    return reduce(DataFrame.unionByName, tables)


def patient_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """All dated records of each known patient as one numbered sequence, written as Parquet.

    Exact copies of a stored record count once. Records of one time are ordered by kind,
    code and value, nulls first.
    """
    events = dated_events(spark, folder)
    slices = heavy_slices(events, KEY, "event_time")
    events = events.join(_known(spark, folder), KEY, "left_semi").dropDuplicates()
    numbered = running(events, KEY, "event_time", {"position": ("sum", F.lit(1))}, ["kind", "code", "value"], slices)
    return _written(numbered.select(KEY, "position", "event_time", "kind", "code", "value"), "patient-timeline")


# --- features as known at a moment ----------------------------------------------


def features_at_admission(spark: SparkSession, folder: str) -> DataFrame:
    """For every dated admission, the patient's features as known just before it, as Parquet.

    Everything that can change a feature joins one stream per patient, in which admissions
    ask for the state so far. Flags only ever rise, so of smoking answers, diagnoses and
    drugs just the first row that raises a flag takes part.
    """
    admissions = scan_table(spark, folder, "admission_log", ["admission_id", KEY, "admission_date"])
    admissions = admissions.withColumn("at", parse_datetime_col("admission_date")).where("at is not null")
    admissions = admissions.dropDuplicates(["admission_id"])

    def first_times(table: str, time: str, **raises: Column) -> DataFrame:
        """(pseudo_id, at, feature) of the first row that meets each condition."""
        rows = scan_table(spark, folder, table).where(F.col(KEY).isNotNull())
        found = rows.groupBy(KEY).agg(*(F.min(F.when(c, F.col(time))).alias(name) for name, c in raises.items()))
        return found.unpivot([KEY], list(raises), "feature", "at").where("at is not null")

    code = F.col("atc_code")
    signals = [
        first_times("smoking_answers", "recorded_at", smoker=F.col("smoker") == "Ja"),
        first_times("diagnosis_history", "recorded_at", diabetes=F.lower("description").contains("diabetes")),
        first_times("drug_administrations", "administered_at", drug=F.lit(True), **{d: code.isin(*c) for d, c in DRUGS.items()}),
        admissions.select(KEY, F.lit("admission").alias("feature"), "at"),
    ]
    signals = reduce(DataFrame.unionByName, signals)
    results = scan_table(spark, folder, "lab_results", [KEY, "seq", "lab_code", "lab_value", "received_at"])
    results = results.where((F.col("lab_code") == "RKRE;BL") & is_value("lab_value") & F.col(KEY).isNotNull())
    results = results.select(KEY, F.col("received_at").alias("at"), F.struct("seq", "lab_value").alias("result"))
    asked = admissions.select(KEY, "at", "admission_id")
    stream = signals.unionByName(results, True).unionByName(asked, True)

    def has(feature: str) -> tuple[str, Column]:
        return "max", (F.col("feature") == feature).cast("int")

    totals = {name: has(name) for name in ("smoker", "diabetes", "drug", *DRUGS)}
    totals["previous_admissions"] = ("sum", F.when(F.col("feature") == "admission", 1).otherwise(0))
    totals["last_result"] = ("max", F.col("result"))
    slices = heavy_slices(results.select(KEY, "at").unionByName(asked.select(KEY, "at")), KEY, "at")
    # Questions come first among rows of one time, so only what is strictly earlier counts.
    known = running(stream, KEY, "at", totals, [F.col("admission_id").isNull()], slices).where("admission_id is not null")

    patients = scan_table(spark, folder, SPINE_TABLE, [KEY, "birth_year", "sex"]).dropDuplicates([KEY])
    known = known.join(recode_values(patients, "sex", presets.SEX_CODES), KEY)
    flags = [F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("smoker", "diabetes")]
    drugs = [F.when(F.col("drug") == 1, F.coalesce(F.col(c), F.lit(0))).alias(c) for c in DRUGS]
    features = known.select(
        "admission_id",
        KEY,
        F.col("at").alias("admitted_at"),
        "sex",
        (F.year("at") - F.col("birth_year")).alias("age"),
        "previous_admissions",
        *flags,
        *drugs,
        F.col("last_result.lab_value").alias("creatinine"),
    )
    return _written(features, "features-at-admission")


# --- treatment --------------------------------------------------------------------


def treatment_episodes(spark: SparkSession, folder: str, gap_days: int = 30) -> DataFrame:
    """Periods in which a patient's administrations of one kind of drug follow within ``gap_days``.

    Administrations in the same ``gap_days`` of the calendar always belong together. They are
    counted there first, so a patient's number of rows to sort is bounded by time.
    """
    gap_us = gap_days * DAY_S * 1_000_000
    rows = scan_table(spark, folder, "drug_administrations").where(F.col(KEY).isNotNull())
    drug = F.coalesce(*(F.when(F.col("atc_code").isin(*codes), name) for name, codes in DRUGS.items()))
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    block = F.floor(F.timestamp_diff("MICROSECOND", epoch, F.col("administered_at")) / F.lit(gap_us))
    rows = rows.withColumn("drug", drug).where("drug is not null and administered_at is not null").distinct()
    blocks = rows.groupBy(KEY, "drug", block.alias("block")).agg(
        F.min("administered_at").alias("started_at"),
        F.max("administered_at").alias("ended_at"),
        F.count("*").alias("administrations"),
    )
    order = Window.partitionBy(KEY, "drug").orderBy("block")
    pause = F.timestamp_diff("MICROSECOND", F.lag("ended_at").over(order), F.col("started_at"))
    blocks = blocks.withColumn("new", F.when(pause <= gap_us, 0).otherwise(1))
    blocks = blocks.withColumn("episode", F.sum("new").over(order))
    return blocks.groupBy(KEY, "drug", "episode").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("administrations").alias("administrations"),
    )


def lab_change_after_drug(spark: SparkSession, folder: str, within_days: int = 365) -> DataFrame:
    """Lab tests before and after patients start a drug, per drug and test.

    Compares the last result up to the first administration with the next one, both within
    ``within_days`` of it. The times at which a patient starts drugs cut the patient's
    results into stretches, of which only the first and last result can matter. So results
    are reduced to these before they meet the drugs.
    """
    drugs = scan_table(spark, folder, "drug_administrations", [KEY, "atc_code", "administered_at"])
    drugs = drugs.where(F.col(KEY).isNotNull() & (F.col("atc_code") != "NA") & F.col("administered_at").isNotNull())
    starts = drugs.groupBy(KEY, "atc_code").agg(F.min("administered_at").alias("start"))
    starts = starts.groupBy(KEY).agg(F.collect_list(F.struct("start", "atc_code")).alias("starts"))

    results = scan_table(spark, folder, "lab_results", [KEY, "seq", "lab_code", "lab_value", "collected_at"])
    results = results.where(F.col(KEY).isNotNull() & is_finite("lab_value") & F.col("collected_at").isNotNull())
    stretch = F.size(F.filter("starts", lambda s: s["start"] < F.col("collected_at")))
    result = F.struct("collected_at", "seq", "lab_value")
    stretches = (
        results.join(starts, KEY)
        .groupBy(KEY, "lab_code", stretch.alias("stretch"))
        .agg(F.min(result).alias("first"), F.max(result).alias("last"))
        .groupBy(KEY, "lab_code")
        .agg(F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"))
    )
    start, reach = F.col("start"), F.make_dt_interval(F.lit(within_days))
    pairs = (
        stretches.join(starts, KEY)
        .select("lab_code", "firsts", "lasts", F.inline("starts"))
        .select(
            "atc_code",
            "lab_code",
            "start",
            F.array_max(F.filter("lasts", lambda r: r["collected_at"] <= start)).alias("before"),
            F.array_min(F.filter("firsts", lambda r: r["collected_at"] > start)).alias("after"),
        )
        .where((F.col("before.collected_at") >= start - reach) & (F.col("after.collected_at") <= start + reach))
    )
    before, after = F.col("before.lab_value"), F.col("after.lab_value")
    return pairs.groupBy("atc_code", "lab_code").agg(
        F.count("*").alias("patients"),
        F.avg(before).alias("mean_before"),
        F.avg(after).alias("mean_after"),
        F.count_if(after > before).alias("rose"),
        F.count_if(after < before).alias("fell"),
    )


# --- cohort studies -----------------------------------------------------------------


def follow_up(spark: SparkSession, folder: str) -> DataFrame:
    """The cohort with each patient's ``day`` of death or of last contact after first admission.

    Patients without a dated admission, or who died before it, are left out.
    """
    admissions = scan_table(spark, folder, "admission_log", [KEY, "admission_date"])
    first = admissions.groupBy(KEY).agg(F.min(parse_datetime_col("admission_date")).alias("first_admission"))
    last = dated_events(spark, folder).groupBy(KEY).agg(F.max("event_time").alias("last_contact"))
    cohort = cohort_frame(spark, presets.hospital_cohort(folder)).join(first, KEY).join(last, KEY)
    followed_s = F.coalesce(F.col("survival_s"), diff_seconds("first_admission", "last_contact"))
    return cohort.select(
        *(c for c in cohort.columns if c not in ("first_admission", "last_contact")),
        F.floor(followed_s / DAY_S).alias("day"),
        F.col("survival_s").isNotNull().alias("died"),
    ).where((F.col("day") >= 0) & F.col("first_admission").isNotNull())


def survival_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Product-limit estimate of survival by drug group, from counts per day of follow-up."""
    groups = F.explode(F.array(*(F.struct(F.lit(d).alias("drug"), F.col(d).alias("given")) for d in DRUGS)))
    patients = follow_up(spark, folder).select(groups.alias("group"), "day", "died").select("group.*", "day", "died")
    days = patients.groupBy("drug", "given", "day").agg(F.count("*").alias("left"), F.count_if("died").alias("deaths"))
    by_day = Window.partitionBy("drug", "given").orderBy("day")
    later = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    days = days.withColumn("at_risk", F.sum("left").over(later)).where("deaths > 0")
    survival = F.product(1 - F.col("deaths") / F.col("at_risk")).over(by_day)
    return days.select("drug", "given", "day", "at_risk", "deaths", survival.alias("survival"))


COMPARED = ("sex", "age", "smoker", "bmi", "diabetes", "systolic", "creatinine", *DRUGS)


def baseline_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Features of patients given each drug against those not given it, with the standardised difference.

    One pass over the cohort gives all figures; only finite values count.
    """
    cohort = cohort_frame(spark, presets.hospital_cohort(folder))
    rows, figures = [], []
    for drug in DRUGS:
        for feature in (c for c in COMPARED if c != drug):
            value = F.col(feature).cast("double")
            fields = [F.lit(drug).alias("drug"), F.lit(feature).alias("feature")]
            for group, given in (("given", 1), ("not", 0)):
                counted = F.when((F.col(drug) == given) & is_finite(value), value)
                for name, figure in (("n", F.count), ("mean", F.avg), ("sd", F.stddev_samp)):
                    figures.append(figure(counted).alias(f"{drug}_{feature}_{name}_{group}"))
                    fields.append(F.col(f"{drug}_{feature}_{name}_{group}").alias(f"{name}_{group}"))
            rows.append(F.struct(*fields))
    table = cohort.agg(*figures).select(F.explode(F.array(*rows)).alias("row")).select("row.*")
    spread = F.sqrt((F.col("sd_given") * F.col("sd_given") + F.col("sd_not") * F.col("sd_not")) / 2)
    difference = (F.col("mean_given") - F.col("mean_not")) / F.when(spread > 0, spread)
    return table.withColumn("difference", difference)


def death_hazard_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """How each feature of the cohort changes the risk of death after first admission, others held equal.

    The patients are those of :func:`survival_curves`. They are written once, as the fit
    passes over them several times.
    """
    patients = follow_up(spark, folder).select("day", "died", *presets.COHORT_FEATURES)
    return hazard_ratios(*standardised(_written(patients, "follow-up"), presets.COHORT_FEATURES))


def anonymous_cohort(spark: SparkSession, folder: str, least: int = 10) -> DataFrame:
    """The cohort with sex, age and BMI coarsened to ranges that at least ``least`` patients share, as Parquet.

    A range starts at null where the value of any of these patients is unknown.
    """
    traits = ("sex", "age", "bmi")
    cohort = _written(cohort_frame(spark, presets.hospital_cohort(folder)), "cohort")
    cohort = cohort.withColumn("bmi", F.nanvl("bmi", F.lit(None).cast("double")))
    groups = _written(anonymous_groups(cohort, KEY, traits, least, lambda t: _written(t, "anonymous-groups")), "anonymous-groups")
    members = cohort.join(groups, KEY)
    ends = []
    for t in traits:
        ends += [F.when(F.count(t) == F.count("*"), F.min(t)).alias(f"{t}_from"), F.max(t).alias(f"{t}_to")]
    ranges = members.groupBy("group_id").agg(*ends)
    rest = [c for c in presets.COHORT_COLUMNS if c not in traits]
    bounds = [f"{t}_{end}" for t in traits for end in ("from", "to")]
    return _written(members.join(ranges, "group_id").select(KEY, "group_id", *bounds, *rest), "anonymous-cohort")
