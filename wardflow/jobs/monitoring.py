"""Jobs on urine output, severity, hourly series, item coverage, and comparisons of features and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.jobs.study import study_for
from wardflow.plans import comparison, coverage, series, urine


def urine_output_rule(spark: SparkSession, root: str) -> DataFrame:
    """The urine-output criterion of kidney injury beside the creatinine label of each cohort stay."""
    s = study_for(spark, root)
    return urine.urine_output_rule(s.labelled, s.t.outputevents, s.t.weightevents)


def kidney_injury_stages(spark: SparkSession, root: str) -> DataFrame:
    """Highest kidney-injury stage of each cohort stay in its first week, by creatinine and by urine output."""
    s = study_for(spark, root)
    return urine.kidney_injury_stages(s.cohort, s.t.labevents, s.t.outputevents, s.t.weightevents)


def hourly_vital_series(spark: SparkSession, root: str) -> DataFrame:
    """Seven vital signs of each cohort stay for every hour, gaps carried forward."""
    s = study_for(spark, root)
    return series.hourly_vital_series(s.cohort, s.t.chartevents)


def item_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of cohort stays in which each dictionary item is measured on the first day."""
    s = study_for(spark, root)
    return coverage.item_coverage(s.cohort, s.t.d_items, {name: s.t.get(name) for name in coverage.EVENT_TABLES})


def cohort_table_one_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Median, quartiles and rank-sum test of every numeric study feature by outcome."""
    return comparison.compare_by_outcome(study_for(spark, root).features)


def auc_difference_tests(spark: SparkSession, root: str) -> DataFrame:
    """Whether the AUCs of two models on the same stays differ by more than chance, for every pair."""
    return comparison.compare_models(study_for(spark, root).t.model_scores)


def roc_auc_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Exact AUC of each model within each gender and admission type."""
    t = study_for(spark, root).t
    return comparison.roc_auc_by_attribute(t.model_scores, t.icustays, t.patients, t.admissions)
