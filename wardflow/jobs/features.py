"""Feature-table jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.jobs.study import study_for
from wardflow.plans import features as FT


def first_day_vitals(spark: SparkSession, root: str) -> DataFrame:
    """Seven first-24-hour vital-sign means per labelled cohort stay."""
    s = study_for(spark, root)
    return FT.first_day_vitals(s.labelled, s.t.chartevents)


def first_day_labs(spark: SparkSession, root: str) -> DataFrame:
    """Twenty first-24-hour lab extremes per labelled cohort stay."""
    s = study_for(spark, root)
    return FT.first_day_labs(s.labelled, s.t.labevents)


def first_day_urine_output(spark: SparkSession, root: str) -> DataFrame:
    """First-24-hour urine output per labelled cohort stay."""
    s = study_for(spark, root)
    return FT.first_day_urine(s.labelled, s.t.outputevents)


def comorbidity_flags(spark: SparkSession, root: str) -> DataFrame:
    """Fourteen comorbidity flags per cohort patient."""
    s = study_for(spark, root)
    return FT.comorbidity_flags(s.labelled, s.t.diagnoses_icd)


def cohort_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Patient and admission attributes of each labelled cohort stay."""
    s = study_for(spark, root)
    return FT.cohort_demographics(s.labelled, s.t.patients, s.t.admissions)


def build_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The 52-column study table (stage table ``aki_feature_table``), also written as a headed CSV."""
    s = study_for(spark, root)
    s.csv("feature_csv", s.features)
    return s.features
