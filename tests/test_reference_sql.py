"""Every job that has reference SQL must return exactly what DuckDB returns
for that SQL over the same tables (clean and dirty copies)."""

import os

import pytest

from wardflow.jobs import cohort as jc
from wardflow.jobs import evaluation as je
from wardflow.jobs import features as jf
from wardflow.jobs import forecast as jt
from wardflow.jobs import monitoring as jm
from wardflow.jobs import reports as jr
from wardflow.plans import cohort_sql, evaluation_sql, forecast_sql, monitoring_sql, reports_sql
from wardflow.testing import duckdb_views, frames_equal

CASES = [
    (jc.pancreatitis_admissions, cohort_sql.PANCREATITIS_ADMISSIONS_SQL),
    (jc.renal_history_patients, cohort_sql.RENAL_HISTORY_PATIENTS_SQL),
    (jc.icu_stay_measures, cohort_sql.ICU_STAY_MEASURES_SQL),
    (jc.eligible_stays, cohort_sql.ELIGIBLE_STAYS_SQL),
    (jc.first_stay_per_patient, cohort_sql.FIRST_STAY_PER_PATIENT_SQL),
    (jc.valid_creatinine_values, cohort_sql.VALID_CREATININE_VALUES_SQL),
    (jc.build_aki_cohort, cohort_sql.BUILD_AKI_COHORT_SQL),
    (jc.baseline_creatinine, cohort_sql.BASELINE_CREATININE_SQL),
    (jc.cohort_attrition, cohort_sql.COHORT_ATTRITION_SQL),
    (jc.label_aki_outcome, cohort_sql.LABEL_AKI_OUTCOME_SQL),
    (jc.creatinine_trailing_min, cohort_sql.CREATININE_TRAILING_MIN_SQL),
    (jc.baseline_ratio_flags, cohort_sql.BASELINE_RATIO_FLAGS_SQL),
    (jc.aki_rule_breakdown, cohort_sql.AKI_RULE_BREAKDOWN_SQL),
    (jc.time_to_aki, cohort_sql.TIME_TO_AKI_SQL),
    (jc.attach_outcome_default, cohort_sql.ATTACH_OUTCOME_DEFAULT_SQL),
    (jf.first_day_vitals, cohort_sql.FIRST_DAY_VITALS_SQL),
    (jf.first_day_labs, cohort_sql.FIRST_DAY_LABS_SQL),
    (jf.first_day_urine_output, cohort_sql.FIRST_DAY_URINE_OUTPUT_SQL),
    (jf.comorbidity_flags, cohort_sql.COMORBIDITY_FLAGS_SQL),
    (jf.cohort_demographics, cohort_sql.COHORT_DEMOGRAPHICS_SQL),
    (jf.build_feature_table, cohort_sql.BUILD_FEATURE_TABLE_SQL),
    (jr.export_feature_csv, reports_sql.EXPORT_FEATURE_CSV_SQL),
    (jr.aki_incidence_by_group, reports_sql.AKI_INCIDENCE_BY_GROUP_SQL),
    (jr.comorbidity_prevalence, reports_sql.COMORBIDITY_PREVALENCE_SQL),
    (jr.feature_summary_by_outcome, reports_sql.FEATURE_SUMMARY_BY_OUTCOME_SQL),
    (jr.feature_missing_rates, reports_sql.FEATURE_MISSING_RATES_SQL),
    (jr.encode_categoricals, reports_sql.ENCODE_CATEGORICALS_SQL),
    (jr.drop_sparse_features, reports_sql.DROP_SPARSE_FEATURES_SQL),
    (jr.standardize_features, reports_sql.STANDARDIZE_FEATURES_SQL),
    (jr.stratified_split, reports_sql.STRATIFIED_SPLIT_SQL),
    (jr.stratified_folds, reports_sql.STRATIFIED_FOLDS_SQL),
    (jr.dataset_shape, reports_sql.DATASET_SHAPE_SQL),
    (je.confusion_counts, evaluation_sql.CONFUSION_COUNTS_SQL),
    (je.classification_metrics, evaluation_sql.CLASSIFICATION_METRICS_SQL),
    (je.roc_curve_points, evaluation_sql.ROC_CURVE_POINTS_SQL),
    (je.roc_auc, evaluation_sql.ROC_AUC_SQL),
    (je.leaderboard_from_scores, evaluation_sql.LEADERBOARD_FROM_SCORES_SQL),
    (je.calibration_bins, evaluation_sql.CALIBRATION_BINS_SQL),
    (jr.cohort_characteristics, reports_sql.COHORT_CHARACTERISTICS_SQL),
    (jm.urine_output_rule, monitoring_sql.URINE_OUTPUT_RULE_SQL),
    (jm.kidney_injury_stages, monitoring_sql.KIDNEY_INJURY_STAGES_SQL),
    (jm.hourly_vital_series, monitoring_sql.HOURLY_VITAL_SERIES_SQL),
    (jm.item_coverage, monitoring_sql.ITEM_COVERAGE_SQL),
    (jm.cohort_table_one_numeric, monitoring_sql.COHORT_TABLE_ONE_NUMERIC_SQL),
    (jm.auc_difference_tests, monitoring_sql.AUC_DIFFERENCE_TESTS_SQL),
    (jm.roc_auc_by_group, monitoring_sql.ROC_AUC_BY_GROUP_SQL),
    (jt.aki_by_diagnosis, forecast_sql.AKI_BY_DIAGNOSIS_SQL),
    (jt.landmark_risk_table, forecast_sql.LANDMARK_RISK_TABLE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        root = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    con = duckdb_views(root)
    ok, msg = frames_equal(job(spark, root), con.execute(sql).fetchdf())
    assert ok, msg
