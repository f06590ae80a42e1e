"""Descriptive and approximate-statistics jobs over the study tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.jobs.study import study_for
from wardflow.plans import approximate as A
from wardflow.plans import preparation as P
from wardflow.plans import reports as R
from wardflow.sources.csv import read_csv


def aki_incidence_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Kidney-injury incidence by gender and admission type."""
    return R.incidence_by_group(study_for(spark, root).features)


def comorbidity_prevalence(spark: SparkSession, root: str) -> DataFrame:
    """Prevalence of each comorbidity flag, overall and by outcome."""
    return R.comorbidity_prevalence(study_for(spark, root).features)


def feature_summary_by_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Count, missing, mean, sd, min, max of each numeric feature by outcome."""
    return R.feature_summary_by_outcome(study_for(spark, root).features)


def feature_missing_rates(spark: SparkSession, root: str) -> DataFrame:
    """NULL count and share of each of the 48 feature columns."""
    s = study_for(spark, root)
    return R.missing_rates(s.features, s.preset.candidate_features)


def export_feature_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the study table as one headed CSV ordered by patient and read it
    back by header with the table's types."""
    s = study_for(spark, root)
    table = s.features
    return read_csv(spark, s.csv("feature_csv", table), table.schema)


def approx_lab_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate percentiles of every lab item's numeric results."""
    return A.lab_quantiles(study_for(spark, root).t.labevents)


def approx_patients_per_code(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct patients per diagnosis code."""
    return A.patients_per_code(study_for(spark, root).t.diagnoses_icd)


def feature_quantile_bins(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 1/256 quantile cut points of every numeric feature."""
    return A.feature_quantile_bins(study_for(spark, root).features)


def encode_categoricals(spark: SparkSession, root: str) -> DataFrame:
    """Integer codes of the four text attributes, in sorted text order."""
    return P.encode_categoricals(study_for(spark, root).features)


def drop_sparse_features(spark: SparkSession, root: str) -> DataFrame:
    """Missing share of each coded feature and whether it is dropped."""
    return study_for(spark, root).sparse_report


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """z-scores (population deviation) of the 44 numeric features."""
    return P.standardize_features(study_for(spark, root).features)


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded, exact 70/30 split keeping outcome shares."""
    return study_for(spark, root).split


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    """Five stratified folds over the training rows."""
    return study_for(spark, root).folds


def dataset_shape(spark: SparkSession, root: str) -> DataFrame:
    """Rows, classes and kept-feature count overall and per split part."""
    from pyspark.sql import functions as F

    s = study_for(spark, root)
    label = s.preset.label
    n_feat = len(s.kept)
    split = s.split
    parts = split.groupBy("part").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col(label) == 1, 1)).alias("n_positive"),
        F.count(F.when(F.col(label) == 0, 1)).alias("n_negative"))
    every = split.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col(label) == 1, 1)).alias("n_positive"),
        F.count(F.when(F.col(label) == 0, 1)).alias("n_negative")).select(
        F.lit("all").alias("part"), "*")
    return every.unionByName(parts).withColumn("n_features", F.lit(n_feat).cast("int"))


def chained_imputation(spark: SparkSession, root: str) -> DataFrame:
    """The 44 numeric features filled by chained Bayesian-ridge regression
    (long form: stay_id, feature, value, imputed)."""
    s = study_for(spark, root)
    if "numeric_imputer" not in s.fitted:
        from wardflow.plans.imputation import fit_chained_imputer
        s.fitted["numeric_imputer"] = fit_chained_imputer(s.features, s.preset.numeric_features)
    return s.fitted["numeric_imputer"].transform(s.features, keep=["stay_id"], long=True)


def prepare_model_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Coded, sparse-pruned and imputed study table (long form). Along the way
    the dropped features and their missing shares are staged
    (``aki_sparse_report``) and the wide prepared table is written as a headed
    CSV (ids, label, kept features in input order; ``Study.outputs``)."""
    s = study_for(spark, root)
    s.csv("prepared_csv", s.prepared)
    keep = list(s.preset.id_columns) + [s.preset.label]
    return s.imputer.transform(s.coded, keep=keep, long=True)


def cohort_characteristics(spark: SparkSession, root: str) -> DataFrame:
    """Counts and shares of each text attribute's values by outcome."""
    return R.cohort_characteristics(study_for(spark, root).features)
