"""Daily forecasts: what was known of a stay at the end of each day, and what followed.

A landmark is a time of a stay, so many hours after admission, at which it is still in the
unit and free of kidney injury. Only rows recorded by then count: a result that was charted
before a landmark but stored after it was not known, and would make a forecast look better
than it can be. Windows of a day reach back from each landmark, so an event belongs to one of
them, or to two if it lies on their border; the events are read once for all landmarks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions import exact_sum
from wardflow.operators.joins import events_in_window
from wardflow.operators.pivots import pivot_items
from wardflow.plans.cohort import creatinine_rows
from wardflow.presets import AKI, AkiStudy

HOURS = (24, 48, 72, 96, 120)
HORIZON = "INTERVAL 48 HOURS"
KEY = ["stay_id", "hour"]
OUTCOME = "aki_next_48h"


def landmarks(cohort: DataFrame, rule_summary: DataFrame) -> DataFrame:
    """subject_id, stay_id, intime, hour, t and whether kidney injury begins in the 48 hours after t.

    ``rule_summary`` has each stay's onset_time, the first measurement that fires."""
    onset = rule_summary.select("stay_id", "onset_time")
    hours = F.explode(F.array(*[F.lit(h) for h in HOURS]))
    times = cohort.select("subject_id", "stay_id", "intime", "outtime").join(onset, "stay_id", "left").withColumn("hour", hours).withColumn(
        "t", F.col("intime") + F.make_dt_interval(hours=F.col("hour")))
    free = F.col("onset_time").isNull() | (F.col("onset_time") > F.col("t"))
    soon = F.coalesce(F.col("onset_time") <= F.col("t") + F.expr(HORIZON), F.lit(False))
    return times.filter((F.col("outtime") > F.col("t")) & free).select("subject_id", "stay_id", "intime", "hour", "t", soon.cast("int").alias(OUTCOME))


def known_events(at: DataFrame, events: DataFrame, key: str, lo: Column | None = None, hi: Column | None = None) -> DataFrame:
    """Events of the day up to each landmark (or from ``lo`` to ``hi``) that were recorded by then, with the landmark's stay and hour."""
    lo = F.col("ep.t") - F.expr("INTERVAL 24 HOURS") if lo is None else lo
    hi = F.col("ep.t") if hi is None else hi
    joined = events_in_window(at, events, key, "charttime", lambda _: lo, lambda _: hi)
    known = joined.filter(F.coalesce("ev.storetime", "ev.charttime") <= F.col("ep.t"))
    return known.select(F.col("ep.stay_id").alias("stay_id"), F.col("ep.hour").alias("hour"), *[F.col(f"ev.{c}") for c in events.columns if c != "stay_id"])


def landmark_table(at: DataFrame, labevents: DataFrame, chartevents: DataFrame, outputevents: DataFrame, study: AkiStudy = AKI) -> DataFrame:
    """One row per landmark: stay_id, hour, the outcome, the baseline known by then, and the last day's vital signs, urine and lab
    results. Copies of charted and output rows count once; values are NULL where nothing was known."""
    results = labevents.filter(F.col("valuenum").isNotNull()).select("subject_id", "itemid", "charttime", "storetime", "valuenum")
    creatinine = results.filter(F.col("itemid").isin(list(study.creatinine_items)) & (F.col("valuenum") > 0))
    baseline = known_events(at, creatinine, "subject_id", F.col("ep.intime") - F.expr(study.baseline_before), F.col("ep.intime") + F.expr(study.baseline_after))
    vitals = chartevents.filter(F.col("itemid").isin(list(study.vital_items)) & F.col("valuenum").isNotNull())
    labs = results.filter(F.col("itemid").isin(list(study.lab_items)))
    parts = [
        baseline.groupBy(*KEY).agg(F.min("valuenum").alias("baseline_known")),
        pivot_items(known_events(at, vitals, "stay_id").dropDuplicates(), KEY, "itemid", "valuenum", [(name, "avg", (item,)) for name, item in study.vitals]),
        known_events(at, outputevents, "stay_id").dropDuplicates().groupBy(*KEY).agg(exact_sum(F.col("value")).alias(study.urine_column)),
        pivot_items(known_events(at, labs, "subject_id"), KEY, "itemid", "valuenum", study.labs),
    ]
    table = at.select(*KEY, OUTCOME)
    for part in parts:
        table = table.join(part, KEY, "left")
    return table
