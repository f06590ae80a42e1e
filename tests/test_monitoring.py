"""Edges of the urine rule, the stages, the hourly series and the rank statistics, with answers derived by hand. All rows are made up."""

import pytest

from tests.fixtures import Builder, at
from wardflow.plans import cohort as C
from wardflow.plans import comparison, coverage, series, urine
from wardflow.plans import outcome as O

CREATININE, HEART_RATE = 50912, 220045


@pytest.fixture(scope="module")
def tables(spark):
    b = Builder()
    # Urine rates, with a weight of 100 kg: 300 ml in 6 hours are exactly 0.5.
    for sid, outputs in {1: [(6, 300.0)], 2: [(6, 299.0)], 3: [(5.99, 0.0)], 4: [(0, 200.0), (6, 299.0)], 5: [(0.01, 1.0), (6, 150.0), (6, 149.0)], 6: [], 7: [(6, 1.0)],
                         8: [(0, 5000.0), (12, 0.0), (13, 700.0)], 9: [(h, 299.0) for h in range(0, 30, 6)]}.items():
        b.standard(sid)
        for hours, ml in outputs:
            b.output(sid, sid * 10, sid * 100, hours, ml)
        if sid != 7:
            b.weight(sid, sid * 10, sid * 100, -5, 0.0)
            b.weight(sid, sid * 10, sid * 100, -1, 100.0)
            b.weight(sid, sid * 10, sid * 100, -1, 110.0)
            b.weight(sid, sid * 10, sid * 100, 3, 50.0)
    # Creatinine stages.
    for sid, values in {20: [(-100, 1.0), (30, 1.5)], 21: [(-100, 1.0), (30, 2.0)], 22: [(-100, 1.0), (30, 3.0)], 23: [(30, 4.0), (31, 4.4)], 24: [(30, 4.4)]}.items():
        b.standard(sid)
        for hours, value in values:
            b.lab(sid, CREATININE, hours, value)
    # Hours of a stay of exactly one day, and of one a minute longer.
    b.standard(30, hours=24)
    b.standard(31, hours=24 + 1 / 60)
    for hours, value in [(-1, 10.0), (2, 60.0), (2.5, 80.0), (2.5, 80.0), (3, 100.0), (24, 999.0)]:
        b.chart(30, 300, 3000, HEART_RATE, hours, value)
    t = b.frames(spark)
    cohort = C.build_cohort(t["icustays"], t["patients"], t["diagnoses_icd"], t["labevents"]).persist()
    return t, cohort, O.label_outcome(cohort, t["labevents"]).persist()


def test_urine_rule(tables):
    t, _, labelled = tables
    rows = {r["stay_id"] // 100: r for r in urine.urine_output_rule(labelled, t["outputevents"], t["weightevents"]).collect()}
    assert {s: rows[s]["urine_outcome"] for s in range(1, 8)} == {1: 0, 2: 1, 3: 0, 4: 1, 5: 0, 6: 0, 7: 0}
    assert (rows[1]["lowest_rate"], rows[2]["urine_onset_time"], rows[1]["weight_kg"]) == (0.5, at(6), 100.0)
    assert rows[3]["lowest_rate"] is None and rows[7]["lowest_rate"] is None and rows[7]["weight_kg"] is None


def test_stages(tables):
    t, cohort, labelled = tables
    rows = {r["stay_id"] // 100: r for r in urine.kidney_injury_stages(cohort, t["labevents"], t["outputevents"], t["weightevents"]).collect()}
    assert {s: rows[s]["creatinine_stage"] for s in range(20, 25)} == {20: 1, 21: 2, 22: 3, 23: 3, 24: 0}
    assert {s: rows[s]["urine_stage"] for s in (1, 2, 8, 9)} == {1: 0, 2: 1, 8: 3, 9: 2}
    assert all((rows[r["stay_id"] // 100]["creatinine_stage"] == 0) == (r["aki_outcome"] == 0) for r in labelled.collect())


def test_hourly_series(tables):
    t, cohort, _ = tables
    rows = series.hourly_vital_series(cohort, t["chartevents"]).orderBy("stay_id", "hour").collect()
    day = [r for r in rows if r["stay_id"] == 3000]
    assert [r["hour"] for r in day] == list(range(24))
    assert [r["heart_rate"] for r in day[:5]] == [None, None, 70.0, 100.0, 100.0] and day[23]["heart_rate"] == 100.0
    assert [r["n_measured"] for r in day[:5]] == [0, 0, 1, 1, 0] and day[5]["hour_start"] == at(5)
    assert sum(r["stay_id"] == 3100 for r in rows) == 25


def test_coverage_without_stays(spark, tables):
    t, cohort, _ = tables
    items = spark.createDataFrame([(CREATININE, "Creatinine", "labevents"), (HEART_RATE, "Heart rate", "chartevents"), (1, "None", "outputevents")], "itemid long, label string, linksto string")
    events = {name: t[name] for name in coverage.EVENT_TABLES}
    found = {r["itemid"]: r for r in coverage.item_coverage(cohort, items, events).collect()}
    assert found[HEART_RATE]["n_stays"] == 1 and found[1]["n_stays"] == 0 and not found[1]["keep"]
    assert {r["coverage"] for r in coverage.item_coverage(cohort.limit(0), items, events).collect()} == {None}


def test_equal_models_differ_by_nothing(spark):
    scores = [(m, i, x, i % 2) for m, shift in (("a", 0), ("b", 0), ("c", 3)) for i, x in enumerate([0.1, 0.7, 0.3, 0.3, 0.9, (0.4 + shift) / 4])]
    rows = {(r["model_a"], r["model_b"]): r for r in comparison.compare_models(spark.createDataFrame(scores, "model string, stay_id long, score double, outcome int")).collect()}
    assert len(rows) == 3 and (rows["a", "b"]["difference"], rows["a", "b"]["se"], rows["a", "b"]["z"]) == (0.0, 0.0, None)
    assert rows["a", "c"]["z"] is not None
