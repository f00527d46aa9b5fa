"""Alerts about lab results that climb fast, kept right while results arrive late.

Acute kidney injury shows as blood creatinine at 1.5 times its lowest value of the week
before. A late result can only lower that value, so alerts are added or corrected, and
never withdrawn.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwright.functions.values import is_finite
from cohortwright.sources.keyed import KeyedTable

KEY = "pseudo_id"
RISE = 1.5
WEEK_US = 7 * 86_400 * 1_000_000


def creatinine_readings(labs: DataFrame, code: str = "RKRE;BL") -> DataFrame:
    """The dated, positive and finite results of ``code``."""
    used = (F.col("lab_code") == code) & is_finite("lab_value") & (F.col("lab_value") > 0)
    known = F.col(KEY).isNotNull() & F.col("collected_at").isNotNull()
    return labs.where(used & known).select("seq", KEY, "collected_at", "lab_value")


def _by_week(readings: DataFrame) -> DataFrame:
    """``readings`` with ``week``, twice each: in their own week, and as what is known in the next."""
    time = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("collected_at"))
    week = F.floor(F.col("time") / F.lit(WEEK_US))
    both = F.array(F.struct(week.alias("week"), F.lit(True).alias("own")), F.struct((week + 1).alias("week"), F.lit(False).alias("own")))
    return readings.withColumn("time", time).select("*", F.inline(both))


def fast_rises(readings: DataFrame, changed: DataFrame | None = None) -> DataFrame:
    """``readings`` that are ``RISE`` times the ``baseline``, the patient's lowest of the seven days before.

    With ``changed`` readings, only weeks that these can affect are looked at. Weeks are
    worked on apart, so a patient with very many results is spread over tasks.
    """
    placed = _by_week(readings)
    if changed is not None:
        placed = placed.join(_by_week(changed).select(KEY, "week").distinct(), [KEY, "week"], "left_semi")
    before = Window.partitionBy(KEY, "week").orderBy("time").rangeBetween(-WEEK_US, -1)
    found = placed.withColumn("baseline", F.min("lab_value").over(before))
    return found.where(F.col("own") & (F.col("lab_value") >= F.col("baseline") * RISE)).select(*readings.columns, "baseline")


def alerts_from(readings: KeyedTable) -> Callable[[DataFrame], tuple[DataFrame, None]]:
    """Turns a batch of new readings into the alerts that it adds or corrects.

    The batch joins the stored ``readings`` first. They are kept by ``seq``, so a batch
    that is run again changes nothing.
    """

    def alerts(batch: DataFrame) -> tuple[DataFrame, None]:
        new = batch.dropDuplicates(["seq"])
        readings.upsert(new)
        return fast_rises(readings.read(), new), None

    return alerts
