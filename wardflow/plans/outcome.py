"""Outcome stage: 7-day acute kidney injury from creatinine (KDIGO rules).

A follow-up measurement fires if it rises at least 0.3 over the lowest value
of the 48 hours up to it (a RANGE window per stay), or reaches 1.5 times the
baseline. Arithmetic stays in double precision, without tolerance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions import hours_between
from wardflow.operators.joins import events_in_window
from wardflow.operators.windows import trailing_min
from wardflow.plans.cohort import COHORT_COLUMNS, creatinine_rows
from wardflow.presets import AKI, AkiStudy

LABELLED_COLUMNS = COHORT_COLUMNS + ["aki_outcome"]


def followup_measurements(cohort: DataFrame, labevents: DataFrame, study: AkiStudy = AKI) -> DataFrame:
    """Creatinine results of each cohort stay's patient (any admission) in
    [intime, intime + 7 days], one row per (stay, labevent_id).

    The rows are hash-partitioned on stay_id once; the copy removal and the
    later per-stay window both reuse that partitioning (one exchange)."""
    ep = cohort.select("subject_id", "stay_id", "intime", "baseline_scr")
    joined = events_in_window(
        ep, creatinine_rows(labevents, study), "subject_id", "charttime",
        lambda e: e("intime"), lambda e: e("intime") + F.expr(study.followup))
    rows = joined.select("ev.labevent_id", "ep.subject_id", "ep.stay_id", "ep.intime",
                         "ev.charttime", "ev.valuenum", "ep.baseline_scr")
    return rows.repartition("stay_id").dropDuplicates(["stay_id", "labevent_id"])


def scored_measurements(measurements: DataFrame, study: AkiStudy = AKI) -> DataFrame:
    """Adds trailing_min, rise, rise_fired, ratio, ratio_fired and fired."""
    m = trailing_min(measurements, "stay_id", "charttime", "valuenum", study.rise_span)
    rise = F.col("valuenum") - F.col("trailing_min")
    ratio = F.col("valuenum") / F.col("baseline_scr")
    return (m.withColumn("rise", rise)
            .withColumn("rise_fired", (rise >= F.lit(study.rise_delta)).cast("int"))
            .withColumn("ratio", ratio)
            .withColumn("ratio_fired", F.coalesce((ratio >= F.lit(study.ratio_factor)).cast("int"),
                                                  F.lit(0)))
            .withColumn("fired", F.greatest("rise_fired", "ratio_fired")))


def stay_rule_summary(cohort: DataFrame, labevents: DataFrame, study: AkiStudy = AKI) -> DataFrame:
    """Per cohort stay with measurements: n_measurements, rise_fired,
    ratio_fired, aki_outcome and onset_time (first firing charttime)."""
    scored = scored_measurements(followup_measurements(cohort, labevents, study), study)
    return scored.groupBy("stay_id").agg(
        F.count(F.lit(1)).alias("n_measurements"),
        F.max("rise_fired").alias("rise_fired"),
        F.max("ratio_fired").alias("ratio_fired"),
        F.max("fired").alias("aki_outcome"),
        F.min(F.when(F.col("fired") == 1, F.col("charttime"))).alias("onset_time"))


def label_outcome(cohort: DataFrame, labevents: DataFrame, study: AkiStudy = AKI,
                  summary: DataFrame | None = None) -> DataFrame:
    """The cohort with aki_outcome (0 for stays without measurements)."""
    summary = summary if summary is not None else stay_rule_summary(cohort, labevents, study)
    out = summary.select("stay_id", F.col("aki_outcome").alias("_aki"))
    return (cohort.join(out, "stay_id", "left")
            .withColumn("aki_outcome", F.coalesce(F.col("_aki"), F.lit(0)).cast("int"))
            .select(*LABELLED_COLUMNS))


def creatinine_trailing_min(cohort, labevents, study: AkiStudy = AKI) -> DataFrame:
    s = scored_measurements(followup_measurements(cohort, labevents, study), study)
    return s.select("labevent_id", "stay_id", "charttime", "valuenum", "trailing_min", "rise",
                    "rise_fired")


def baseline_ratio_flags(cohort, labevents, study: AkiStudy = AKI) -> DataFrame:
    m = followup_measurements(cohort, labevents, study)
    ratio = F.col("valuenum") / F.col("baseline_scr")
    return m.select("labevent_id", "stay_id", "valuenum", "baseline_scr", ratio.alias("ratio"),
                    F.coalesce((ratio >= F.lit(study.ratio_factor)).cast("int"),
                               F.lit(0)).alias("ratio_fired"))


def rule_breakdown(cohort, labevents, study: AkiStudy = AKI, summary=None) -> DataFrame:
    """Per cohort stay: which rule fired, whether the baseline is missing."""
    summary = summary if summary is not None else stay_rule_summary(cohort, labevents, study)
    j = cohort.select("stay_id", "baseline_scr").join(summary, "stay_id", "left")
    z = F.lit(0)
    return j.select(
        "stay_id",
        F.coalesce(F.col("n_measurements"), z).cast("long").alias("n_measurements"),
        F.coalesce(F.col("rise_fired"), z).cast("int").alias("rise_fired"),
        F.coalesce(F.col("ratio_fired"), z).cast("int").alias("ratio_fired"),
        F.col("baseline_scr").isNull().cast("int").alias("baseline_missing"),
        F.coalesce(F.col("aki_outcome"), z).cast("int").alias("aki_outcome"))


def time_to_aki(cohort, labevents, study: AkiStudy = AKI, summary=None) -> DataFrame:
    """Per cohort stay: first firing time and hours from ICU admission."""
    summary = summary if summary is not None else stay_rule_summary(cohort, labevents, study)
    j = cohort.select("stay_id", "intime").join(
        summary.select("stay_id", "aki_outcome", "onset_time"), "stay_id", "left")
    return j.select("stay_id",
                    F.coalesce(F.col("aki_outcome"), F.lit(0)).cast("int").alias("aki_outcome"),
                    "onset_time",
                    hours_between("intime", "onset_time").alias("hours_to_onset"))


def attach_outcome_default(cohort, labevents, study: AkiStudy = AKI, summary=None) -> DataFrame:
    """Left join of per-stay outcomes (stays with measurements only) to the
    cohort; stays without an outcome get 0."""
    summary = summary if summary is not None else stay_rule_summary(cohort, labevents, study)
    out = summary.select("stay_id", F.col("aki_outcome").alias("_aki"), F.lit(1).alias("_has"))
    j = cohort.select("stay_id").join(out, "stay_id", "left")
    return j.select("stay_id",
                    F.coalesce(F.col("_has"), F.lit(0)).cast("int").alias("has_measurements"),
                    F.coalesce(F.col("_aki"), F.lit(0)).cast("int").alias("aki_outcome"))
