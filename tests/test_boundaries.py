"""Boundary cases of the cohort, label and feature rules, with answers
derived by hand from the study definition."""

import pytest
from pyspark.sql import functions as F

from wardflow.plans import cohort as C
from wardflow.plans import features as FT
from wardflow.plans import outcome as O
from wardflow.plans.evaluation import classification_metrics, confusion_counts, roc_auc
from wardflow.plans.preparation import (apply_category_codes, fit_category_codes,
                                        fit_standardizer, standardize_columns)
from wardflow.plans.reports import missing_rates
from tests.fixtures import Builder

CREAT = 50912


@pytest.fixture(scope="module")
def study(spark):
    b = Builder()
    # cohort rules
    b.standard(1, code="5770", version=9)            # ICD-9 577.0: in
    b.standard(2, code="5770", version=10)           # wrong version: out
    b.standard(3, code="k850", version=10)           # lower case: in
    b.standard(4)
    b.admission(4, 41)
    b.dx(4, 41, "N183", 10)                          # renal code on a later admission: out
    b.standard(5, age=17)                            # out
    b.standard(6, age=18)                            # in
    b.standard(7, hours=23 + 59 / 60)                # out
    b.standard(8, hours=24.0)                        # in
    b.standard(9, hours=None)                        # NULL outtime: out
    b.patient(10)
    b.admission(10, 100)
    b.dx(10, 100, "K851", 10)
    b.stay(10, 100, 1000, start=0, hours=10)         # too short
    b.stay(10, 100, 1001, start=100, hours=48)       # the first eligible stay
    # baseline window
    b.standard(11)
    for h, v in [(-169, 0.5), (-168, 0.9), (1, 0.0), (24, 1.0), (25, 0.6)]:
        b.lab(11, CREAT, h, v)
    # rise rules
    b.standard(12)
    b.lab(12, CREAT, 0, 1.0)
    b.lab(12, CREAT, 48, 1.4)                        # at the 48 h edge: 1
    b.standard(13)
    b.lab(13, CREAT, 0, 1.0)
    b.lab(13, CREAT, 49, 1.4)                        # too slow: 0
    b.standard(14)
    b.lab(14, CREAT, -1, 1.0)
    b.lab(14, CREAT, 1, 1.4)                         # low value before the stay: 0
    b.standard(15)
    b.lab(15, CREAT, 5, 1.0)
    b.lab(15, CREAT, 5, 1.4)                         # same timestamp: 1
    b.standard(16)
    b.lab(16, CREAT, 0, 1.1)
    b.lab(16, CREAT, 1, 1.4)                         # 1.4 - 1.1 < 0.3 in doubles: 0
    b.standard(17)
    b.lab(17, CREAT, -100, 1.0)
    b.lab(17, CREAT, 168, 1.5)                       # ratio at the 7-day edge: 1
    b.standard(18)
    b.lab(18, CREAT, -100, 1.0)
    b.lab(18, CREAT, 169, 1.5)                       # after follow-up: 0
    b.standard(19)
    b.lab(19, CREAT, 30, 1.0)
    b.lab(19, CREAT, 40, 1.4)                        # no baseline, rise: 1
    b.standard(20)                                   # no events at all
    # features
    b.standard(21)
    b.lab(21, 50931, 2, 100.0)
    b.lab(21, 50809, 3, 140.0)                       # pooled glucose: 140
    b.dx(21, 210, "5712", 9)
    b.dx(21, 210, "5722", 9)                         # both liver flags
    b.chart(21, 210, 2100, 220045, 1, 80.0)
    b.chart(21, 210, 2100, 220045, 1, 80.0)          # exact copy counts once
    b.chart(21, 210, 2100, 220045, 2, 100.0)
    b.chart(21, 210, 2100, 220045, 25, 500.0)        # outside 24 h
    b.output(21, 210, 2100, 1, 100.0)
    b.output(21, 210, 2100, 1, 100.0)                # copy
    b.output(21, 210, 2100, 2, None)
    t = b.frames(spark)
    cohort = C.build_cohort(t["icustays"], t["patients"], t["diagnoses_icd"], t["labevents"]).persist()
    labelled = O.label_outcome(cohort, t["labevents"]).persist()
    return t, cohort, labelled


def _by_subject(df):
    return {r["subject_id"]: r for r in df.collect()}


def test_cohort_membership(study):
    _, cohort, _ = study
    got = set(_by_subject(cohort))
    assert {1, 3, 6, 8, 10, 11}.issubset(got)
    assert not got & {2, 4, 5, 7, 9}


def test_first_eligible_stay(study):
    _, cohort, _ = study
    assert _by_subject(cohort)[10]["stay_id"] == 1001


def test_baseline_window(study):
    _, cohort, _ = study
    rows = _by_subject(cohort)
    assert rows[11]["baseline_scr"] == 0.9
    assert rows[19]["baseline_scr"] is None


@pytest.mark.parametrize("sid,label", [(12, 1), (13, 0), (14, 0), (15, 1), (16, 0), (17, 1),
                                       (18, 0), (19, 1), (20, 0)])
def test_labels(study, sid, label):
    _, _, labelled = study
    assert _by_subject(labelled)[sid]["aki_outcome"] == label


def test_features(study, spark):
    t, _, labelled = study
    table = FT.build_feature_table(labelled, t["patients"], t["admissions"], t["diagnoses_icd"],
                                   t["labevents"], t["chartevents"], t["outputevents"])
    rows = _by_subject(table)
    r = rows[21]
    assert r["glucose_max"] == 140.0
    assert r["mild_liver_disease"] == 1 and r["severe_liver_disease"] == 1
    assert r["heart_rate_mean"] == 90.0
    assert r["urineoutput_24hr"] == 100.0
    empty = rows[20]
    assert empty["heart_rate_mean"] is None and empty["urineoutput_24hr"] is None
    assert empty["diabetes"] == 0
    assert len(table.columns) == 52


def test_encoding_sparse_and_scaling(spark):
    df = spark.createDataFrame([(1, "M", 1.0), (2, "F", 3.0), (3, None, None)],
                               "stay_id long, gender string, x double")
    coded = apply_category_codes(fit_category_codes(df, ["gender"]), df, ["gender"])
    assert {r["stay_id"]: r["gender_code"] for r in coded.collect()} == {1: 1, 2: 0, 3: 2}
    z = standardize_columns(df, fit_standardizer(df, ["x"]), keep=["stay_id"])
    assert {r["stay_id"]: r["x"] for r in z.collect()} == {1: -1.0, 2: 1.0, 3: None}
    ten = spark.createDataFrame([(i, None if i < 2 else 1.0, None if i < 3 else 1.0) for i in range(10)],
                                "k long, a double, b double")
    rates = {r["feature"]: r["missing_rate"] for r in missing_rates(ten, ["a", "b"]).collect()}
    assert rates == {"a": 0.2, "b": 0.3}


def test_auc_tie_and_empty_denominator(spark):
    s = spark.createDataFrame([("m", 1, 0.1, 0, 0), ("m", 2, 0.5, 0, 0), ("m", 3, 0.5, 0, 1),
                               ("m", 4, 0.9, 0, 1)],
                              "model string, stay_id long, score double, predicted int, outcome int")
    assert roc_auc(s).first()["auc"] == 0.875
    assert classification_metrics(confusion_counts(s)).first()["ppv"] == 0.0
