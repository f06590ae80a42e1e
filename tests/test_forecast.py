"""Edges of the landmark table and the diagnosis cohorts, with answers derived by hand, and what a forecast may see. All rows are made up."""

import os

import pytest
from pyspark.sql import functions as F

from tests.fixtures import Builder, at
from wardflow.jobs import forecast
from wardflow.jobs.study import study_for
from wardflow.plans import cohort as C
from wardflow.plans import diagnosis_groups as D
from wardflow.plans import landmarks as L
from wardflow.plans import outcome as O

CREATININE, HEART_RATE = 50912, 220045


@pytest.fixture(scope="module")
def tables(spark):
    b = Builder()
    b.standard(1, hours=200)  # injured exactly 48 hours after the first landmark
    b.lab(1, CREATININE, -10, 1.0)
    b.lab(1, CREATININE, 72, 1.5)
    b.standard(2, hours=48)  # leaves at the second landmark
    b.standard(3, hours=200)  # injured at the second landmark
    b.lab(3, CREATININE, 1, 1.0)
    b.lab(3, CREATININE, 48, 1.6)
    b.standard(4, hours=60)
    b.lab(4, CREATININE, 20, 0.8)
    for hours, value in [(0, 60.0), (24, 80.0), (24, 80.0), (24.01, 500.0), (48, 90.0)]:
        b.chart(4, 40, 400, HEART_RATE, hours, value)
    late = list(b.rows["labevents"][-1])
    late[6] = at(30)  # stored after the first landmark
    b.rows["labevents"][-1] = tuple(late)
    # A second admission with another code, and one patient with kidney disease.
    b.admission(1, 11)
    b.dx(1, 11, "i21x", 10)
    b.dx(1, 11, "I219", 10)
    b.stay(1, 11, 101, start=1000)
    b.standard(5, code="I21", version=10)
    b.dx(5, 50, "N181", 10)
    return b.frames(spark)


def test_landmarks(tables):
    t = tables
    cohort = C.build_cohort(t["icustays"], t["patients"], t["diagnoses_icd"], t["labevents"])
    at_times = L.landmarks(cohort, O.stay_rule_summary(cohort, t["labevents"]))
    rows = {(r["stay_id"], r["hour"]): r for r in L.landmark_table(at_times, t["labevents"], t["chartevents"], t["outputevents"]).collect()}
    assert {k: r[L.OUTCOME] for k, r in rows.items()} == {(100, 24): 1, (100, 48): 1, (200, 24): 0, (300, 24): 1, (400, 24): 0, (400, 48): 0}
    assert rows[400, 24]["baseline_known"] is None and rows[400, 24]["creatinine_max"] is None  # charted, but not recorded yet
    assert rows[400, 48]["baseline_known"] == 0.8 and rows[400, 48]["creatinine_max"] is None
    assert rows[400, 24]["heart_rate_mean"] == 70.0  # the copy counts once
    assert rows[400, 48]["heart_rate_mean"] == pytest.approx((80 + 500 + 90) / 3)


def test_diagnosis_cohorts(tables):
    t = tables
    members = D.diagnosis_cohorts(t["icustays"], t["patients"], t["diagnoses_icd"])
    assert {(r["category"], r["stay_id"]) for r in members.collect()} == {("K85", 100), ("K85", 200), ("K85", 300), ("K85", 400), ("I21", 101)}
    assert members.limit(0).count() == D.injury_by_diagnosis(members.limit(0), members.withColumn("aki_outcome", F.lit(1))).count() == 0


def test_forecasts_of_test_stays(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    table, rows = forecast.landmark_risk_table(spark, root), forecast.forecast_kidney_injury(spark, root).collect()
    parts = {r["stay_id"]: r["part"] for r in study_for(spark, root).split.collect()}
    assert {(r["stay_id"], r["hour"]) for r in rows} == {(r["stay_id"], r["hour"]) for r in table.collect() if parts.get(r["stay_id"]) == "test"}
    assert all(0 < r["score"] < 1 and r["predicted"] == (r["score"] > 0.5) for r in rows)


def test_units_are_scored_by_models_of_the_others(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = forecast.validate_across_units(spark, root).collect()
    stays = study_for(spark, root).features.count()
    assert {r["n_train"] + r["n_test"] for r in rows} == {stays} and sum(r["n_test"] for r in rows) == stays
    assert all(0 <= r[x] <= 1 for r in rows for x in ("sensitivity", "specificity", "mean_score"))
