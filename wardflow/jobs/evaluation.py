"""Evaluation jobs over the scored hold-out table ``model_scores``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.jobs.study import study_for
from wardflow.plans import evaluation as E


def confusion_counts(spark: SparkSession, root: str) -> DataFrame:
    """tn, fp, fn, tp of each model's hard predictions."""
    return E.confusion_counts(study_for(spark, root).t.model_scores)


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Sensitivity, specificity, PPV, NPV, accuracy per model (0 for empty
    denominators)."""
    return E.classification_metrics(confusion_counts(spark, root))


def roc_curve_points(spark: SparkSession, root: str) -> DataFrame:
    """ROC points per model, origin first."""
    return E.roc_curve_points(study_for(spark, root).t.model_scores)


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact AUC per model, ties counted one half."""
    return E.roc_auc(study_for(spark, root).t.model_scores)


def leaderboard_from_scores(spark: SparkSession, root: str) -> DataFrame:
    """All metrics per model, best AUC first."""
    return E.leaderboard(study_for(spark, root).t.model_scores)


def best_model(spark: SparkSession, root: str) -> DataFrame:
    """The model with the highest hold-out AUC."""
    return E.best_model(leaderboard_from_scores(spark, root))


def calibration_bins(spark: SparkSession, root: str) -> DataFrame:
    """Observed outcome rate against mean predicted probability per model and
    score decile (the data of a reliability plot)."""
    return E.calibration_bins(study_for(spark, root).t.model_scores)
