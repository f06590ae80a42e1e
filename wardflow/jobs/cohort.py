"""Cohort and outcome jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.jobs.study import study_for
from wardflow.plans import cohort as C
from wardflow.plans import outcome as O


def pancreatitis_admissions(spark: SparkSession, root: str) -> DataFrame:
    """Admissions coded with acute pancreatitis (version-aware rule)."""
    return C.pancreatitis_admissions(study_for(spark, root).t.diagnoses_icd)


def renal_history_patients(spark: SparkSession, root: str) -> DataFrame:
    """Patients with chronic kidney disease on any admission (excluded)."""
    return C.renal_history_patients(study_for(spark, root).t.diagnoses_icd)


def icu_stay_measures(spark: SparkSession, root: str) -> DataFrame:
    """Age at ICU admission and exact length of stay in hours, every stay."""
    t = study_for(spark, root).t
    return C.stay_measures(t.icustays, t.patients)


def eligible_stays(spark: SparkSession, root: str) -> DataFrame:
    """All stays meeting the cohort rules, ranked per patient."""
    t = study_for(spark, root).t
    return C.eligible_stays(t.icustays, t.patients, t.diagnoses_icd)


def first_stay_per_patient(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's first ICU stay, without cohort rules."""
    return C.first_stay_per_patient(study_for(spark, root).t.icustays)


def valid_creatinine_values(spark: SparkSession, root: str) -> DataFrame:
    """Usable serum creatinine results, one row per result."""
    return C.valid_creatinine_values(study_for(spark, root).t.labevents)


def cohort_attrition(spark: SparkSession, root: str) -> DataFrame:
    """Stays and patients remaining after each cohort rule."""
    t = study_for(spark, root).t
    return C.cohort_attrition(t.icustays, t.patients, t.diagnoses_icd)


def build_aki_cohort(spark: SparkSession, root: str) -> DataFrame:
    """First eligible stay per patient with baseline creatinine (stage table
    ``aki_cohort``)."""
    return study_for(spark, root).cohort


def baseline_creatinine(spark: SparkSession, root: str) -> DataFrame:
    """Baseline creatinine and number of values per cohort stay."""
    s = study_for(spark, root)
    return C.baseline_creatinine(s.cohort, s.t.labevents)


def label_aki_outcome(spark: SparkSession, root: str) -> DataFrame:
    """The cohort labelled with 7-day kidney injury (stage table
    ``aki_labelled_cohort``)."""
    return study_for(spark, root).labelled


def creatinine_trailing_min(spark: SparkSession, root: str) -> DataFrame:
    """Each follow-up measurement with its 48-hour trailing minimum and rise."""
    s = study_for(spark, root)
    return O.creatinine_trailing_min(s.cohort, s.t.labevents)


def baseline_ratio_flags(spark: SparkSession, root: str) -> DataFrame:
    """Each follow-up measurement with its ratio to baseline."""
    s = study_for(spark, root)
    return O.baseline_ratio_flags(s.cohort, s.t.labevents)


def aki_rule_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Which kidney-injury rule fired for each cohort stay."""
    s = study_for(spark, root)
    return O.rule_breakdown(s.cohort, s.t.labevents, summary=s.rule_summary)


def time_to_aki(spark: SparkSession, root: str) -> DataFrame:
    """Hours from ICU admission to the first firing measurement."""
    s = study_for(spark, root)
    return O.time_to_aki(s.cohort, s.t.labevents, summary=s.rule_summary)


def attach_outcome_default(spark: SparkSession, root: str) -> DataFrame:
    """Per-stay outcome attached by left join, 0 without measurements."""
    s = study_for(spark, root)
    return O.attach_outcome_default(s.cohort, s.t.labevents, summary=s.rule_summary)
