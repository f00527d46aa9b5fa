"""Streaming reductions and the runners that sink them.

All aggregates here are order-free (max, max_by on a unique order, min of a
struct), so the final state does not depend on how rows are cut into
micro-batches or in which order they arrive.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortwright.functions.codes import ACE_INHIBITOR_ATC, BETA_BLOCKER_ATC
from cohortwright.functions.dates import parse_datetime_col
from cohortwright.functions.flags import code_flag
from cohortwright.functions.values import is_finite, is_value
from cohortwright.session import new_run_dir
from cohortwright.sources.keyed import KeyedTable
from cohortwright.sources.parquet import nan_to_null
from cohortwright.sources.schemas import HOSPITAL_SCHEMAS

KEY = "pseudo_id"


def read_stream(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream of one hospital table (Parquet files landing in ``path``)."""
    reader = spark.readStream.schema(HOSPITAL_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return nan_to_null(reader.option("recursiveFileLookup", True).parquet(path))


# --- state definitions -------------------------------------------------------


def lab_last_value_state(labs: DataFrame, code: str = "RKRE;BL", alias: str = "creatinine") -> DataFrame:
    """Per patient with a row of ``code``: the usable value with the largest seq."""
    rows = labs.where(F.col(KEY).isNotNull() & (F.col("lab_code") == F.lit(code)))
    order = F.when(is_value("lab_value"), F.col("seq"))
    return rows.groupBy(KEY).agg(F.max_by("lab_value", order).alias(alias))


def medication_flag_state(drugs: DataFrame) -> DataFrame:
    """Per patient: ACE-inhibitor and beta-blocker flags (a 1 stays 1)."""
    return (
        drugs.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            code_flag("atc_code", ACE_INHIBITOR_ATC).alias("ace"),
            code_flag("atc_code", BETA_BLOCKER_ATC).alias("beta"),
        )
    )


def first_admission_state(admissions: DataFrame) -> DataFrame:
    """Per patient: the admission with the earliest parsed date (unparseable last, ties by id).

    The state row holds the winning (missing, date, id) struct; use
    :func:`first_admission_rows` to turn a batch of it into output rows.
    """
    d = parse_datetime_col("admission_date")
    best = F.min(F.struct(d.isNull().alias("n"), d.alias("d"), F.col("admission_id").alias("id")))
    return admissions.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(best.alias("first"))


def first_admission_rows(state: DataFrame) -> tuple[DataFrame, None]:
    """(pseudo_id, admission_id, admission_date) rows from first-admission state rows."""
    rows = state.select(KEY, F.col("first.id").alias("admission_id"), F.col("first.d").alias("admission_date"))
    return rows, None


def _event_time(ntz: Column) -> Column:
    """The wall-clock NTZ value as a TIMESTAMP instant read in UTC (for watermarks)."""
    epoch = F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, ntz))


LATE_COUNT_KEYS = ["collect_date", "lab_code", "event_day"]


def late_lab_daily_counts(labs: DataFrame, max_delay_s: int = 7 * 24 * 3600) -> DataFrame:
    """Daily lab counts per collection date and code; results later than the limit never count.

    State rows are keyed by (collect_date, lab_code, event_day), where the
    event time is the earlier of collection and arrival.  Arriving in
    arrival order, a counted result has an event time no earlier than the
    latest arrival so far minus the limit, which is exactly the watermark, so
    nothing counted is ever dropped; and once the watermark passes an event
    day no counted row can still land in it, so Spark finalises that state.
    This holds even for a result stamped as collected after it arrived.
    Rows carry sums and counts; :func:`late_lab_daily_rows` combines the
    parts of a collection date into results and mean_value.
    """
    delay = F.timestamp_diff("MICROSECOND", F.col("collected_at"), F.col("received_at"))
    counted = labs.where(F.col("collected_at").isNotNull() & (delay <= F.lit(max_delay_s * 1_000_000)))
    ev = counted.withColumn("__ev", _event_time(F.least(F.col("collected_at"), F.col("received_at"))))
    finite = F.when(is_finite("lab_value"), F.col("lab_value"))
    agg = (
        ev.withWatermark("__ev", f"{max_delay_s} seconds")
        .groupBy(F.window("__ev", "1 day"), F.to_date("collected_at").alias("collect_date"), "lab_code")
        .agg(
            F.count(F.lit(1)).alias("results"),
            F.count(finite).alias("finite_n"),
            F.sum(finite).alias("finite_sum"),
        )
    )
    return agg.select(
        "collect_date", "lab_code", F.col("window.start").alias("event_day"), "results", "finite_n", "finite_sum"
    )


def late_lab_daily_rows(parts: DataFrame) -> DataFrame:
    """(collect_date, lab_code, results, mean_value) from the stored state parts."""
    return parts.groupBy("collect_date", "lab_code").agg(
        F.sum("results").alias("results"),
        (F.sum("finite_sum") / F.sum("finite_n")).alias("mean_value"),
    )


# --- the cohort as one streaming aggregation --------------------------------

_COHORT_FIELDS: dict[str, T.DataType] = {
    "src": T.StringType(),
    "birth_year": T.IntegerType(),
    "sex": T.StringType(),
    "death_date": T.StringType(),
    "admission_id": T.LongType(),
    "admission_date": T.StringType(),
    "smoker": T.StringType(),
    "contact_id": T.LongType(),
    "value": T.DoubleType(),
    "description": T.StringType(),
    "atc_code": T.StringType(),
    "lab_code": T.StringType(),
    "seq": T.LongType(),
}


def _tagged(df: DataFrame, src: str, mapping: Mapping[str, str]) -> DataFrame:
    cols = [F.col(KEY)]
    for name, dtype in _COHORT_FIELDS.items():
        if name == "src":
            cols.append(F.lit(src).alias("src"))
        elif name in mapping:
            cols.append(F.col(mapping[name]).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def cohort_state(streams: Mapping[str, DataFrame], lab_code: str = "RKRE;BL") -> DataFrame:
    """Per patient, the reduced state of all eight tables in one streaming aggregation.

    The tables are projected to one tagged shape and unioned, so Spark keeps
    a single state row per patient; :func:`cohort_rows` turns it into the
    cohort columns.
    """
    parts = [
        _tagged(streams["patients"], "patients", {"birth_year": "birth_year", "sex": "sex", "death_date": "death_date"}),
        _tagged(streams["admission_log"], "admission_log", {"admission_id": "admission_id", "admission_date": "admission_date"}),
        _tagged(streams["smoking_answers"], "smoking_answers", {"smoker": "smoker"}),
        _tagged(streams["bmi_readings"], "bmi_readings", {"contact_id": "contact_id", "value": "bmi"}),
        _tagged(streams["bp_readings"], "bp_readings", {"contact_id": "contact_id", "value": "systolic"}),
        _tagged(streams["diagnosis_history"], "diagnosis_history", {"description": "description"}),
        _tagged(streams["drug_administrations"], "drug_administrations", {"atc_code": "atc_code"}),
        _tagged(
            streams["lab_results"].where(F.col("lab_code") == F.lit(lab_code)),
            "lab_results",
            {"lab_code": "lab_code", "value": "lab_value", "seq": "seq"},
        ),
    ]
    rows = reduce(DataFrame.unionByName, parts).where(F.col(KEY).isNotNull())
    src = F.col("src")

    def only(name: str, c: Column) -> Column:
        return F.when(src == F.lit(name), c)

    parsed = parse_datetime_col("admission_date")

    def first_of(name: str) -> Column:
        row = F.struct(
            F.col("contact_id").isNull().alias("cn"),
            F.col("contact_id").alias("c"),
            F.col("value").isNull().alias("vn"),
            F.col("value").alias("v"),
        )
        return F.min(only(name, row))
    return rows.groupBy(KEY).agg(
        F.max(only("patients", F.struct("birth_year", "sex", "death_date"))).alias("spine"),
        F.min(
            only("admission_log", F.struct(parsed.isNull().alias("n"), parsed.alias("d"), F.col("admission_id").alias("id")))
        ).alias("adm"),
        F.max(
            only(
                "smoking_answers",
                F.when(F.coalesce("smoker", F.lit("missing")) == "Ja", 1).when(
                    F.coalesce("smoker", F.lit("missing")).isin("Nee", "N.b.", "missing"), 0
                ),
            )
        ).alias("smoker"),
        first_of("bmi_readings").alias("bmi"),
        first_of("bp_readings").alias("bp"),
        F.max(
            only("diagnosis_history", F.when(F.lower("description").contains("diabetes"), 1).otherwise(0))
        ).alias("diabetes"),
        F.max(only("drug_administrations", F.when(F.col("atc_code").isin(list(ACE_INHIBITOR_ATC)), 1).otherwise(0))).alias("ace"),
        F.max(only("drug_administrations", F.when(F.col("atc_code").isin(list(BETA_BLOCKER_ATC)), 1).otherwise(0))).alias("beta"),
        F.max_by(F.col("value"), only("lab_results", F.when(is_value("value"), F.col("seq")))).alias("creatinine"),
    )


def cohort_rows(state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(qualifying cohort rows, keys that do not qualify) from cohort state rows."""
    death = parse_datetime_col(F.col("spine.death_date"))
    adm = F.col("adm.d")
    sex = F.when(F.col("spine.sex") == "Man", 0).when(F.col("spine.sex") == "Vrouw", 1)
    rows = state.select(
        KEY,
        sex.cast("int").alias("sex"),
        (F.year(adm) - F.col("spine.birth_year")).cast("int").alias("age"),
        F.coalesce("smoker", F.lit(0)).cast("int").alias("smoker"),
        F.col("bmi.v").alias("bmi"),
        F.coalesce("diabetes", F.lit(0)).cast("int").alias("diabetes"),
        F.col("bp.v").alias("systolic"),
        F.col("ace").cast("int").alias("ace"),
        F.timestamp_diff("SECOND", adm, death).alias("survival_s"),
        F.col("beta").cast("int").alias("beta"),
        F.col("creatinine"),
        F.col("spine").isNotNull().alias("__in_spine"),
    )
    ok = F.col("__in_spine") & F.col("bmi").isNotNull() & F.col("systolic").isNotNull()
    return rows.where(ok).drop("__in_spine"), rows.where(~ok).select(KEY)


# --- runners -------------------------------------------------------------------


_STOP_MARK = "cohortwright-stop-requested"


def run_keyed(
    state: DataFrame,
    store: KeyedTable,
    checkpoint: str,
    to_rows: Callable[[DataFrame], tuple[DataFrame, DataFrame | None]] | None = None,
    stop_after_batches: int | None = None,
) -> None:
    """Run ``state`` (update mode) until the available input is consumed, merging into ``store``.

    ``to_rows`` maps each micro-batch of updated state rows to (rows to
    upsert, keys to delete).  Each merge is tagged with the batch id, so a
    batch replayed after a stop is not applied twice.  ``stop_after_batches``
    stops the run right after that many merges, before Spark commits the
    last batch (the hardest place to stop); the next run resumes from the
    checkpoint.
    """
    seen = {"n": 0, "stopped": False}

    def sink(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if store.last_tag() == tag:
            # A replay of a batch whose merge already landed: still run it, so
            # every state partition commits, but do not merge it again.
            batch.write.format("noop").mode("overwrite").save()
        else:
            # The merge reads the batch several times; stored, it updates the state once.
            path = new_run_dir(store.spark, "stream-batches")
            batch.write.parquet(path)
            changed = store.spark.read.schema(batch.schema).parquet(path)
            updates, deletes = (changed, None) if to_rows is None else to_rows(changed)
            store.upsert(updates, deletes, tag=tag)
        seen["n"] += 1
        if stop_after_batches is not None and seen["n"] >= stop_after_batches:
            seen["stopped"] = True
            raise RuntimeError(f"{_STOP_MARK} after {seen['n']} batches")

    query = (
        state.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if not seen["stopped"]:
            raise


def run_append(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Run an append-mode stream into a Parquet folder (Spark's exactly-once file sink)."""
    (
        stream.writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
