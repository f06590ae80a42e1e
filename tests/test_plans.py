"""Physical plans of the stage jobs: no cartesian products or nested-loop
joins, no row-at-a-time Python, and item filters reach the Parquet scan."""

import os

import pytest

from wardflow.jobs.study import Study
from wardflow.plans import cohort as C
from wardflow.plans import features as FT
from wardflow.plans import outcome as O


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def study(spark, data_dir):
    return Study(spark, os.path.join(data_dir, "sf0.01"))


def test_no_cartesian_or_python_rows(study):
    t = study.t
    cohort = C.build_cohort(t.icustays, t.patients, t.diagnoses_icd, t.labevents)
    labelled = O.label_outcome(cohort, t.labevents)
    feats = FT.build_feature_table(study.labelled, t.patients, t.admissions, t.diagnoses_icd,
                                   t.labevents, t.chartevents, t.outputevents)
    for df in (cohort, labelled, feats):
        plan = _plan(df)
        assert "CartesianProduct" not in plan
        assert "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_item_filters_pushed_to_scan(study):
    t = study.t
    labs = FT.first_day_labs(study.labelled, t.labevents)
    vit = FT.first_day_vitals(study.labelled, t.chartevents)
    for df in (labs, vit):
        plan = _plan(df)
        assert "PushedFilters" in plan and "In(itemid" in plan
