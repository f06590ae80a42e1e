"""Streaming jobs: equal to the batch results, and restartable without loss
or repeats from their checkpoint."""

import os
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import functions as F

from wardflow.jobs.study import study_for
from wardflow.plans import features as FT
from wardflow.presets import AKI
from wardflow.sources.schemas import LABEVENTS, SCHEMAS
from wardflow.streaming import jobs as SJ


def test_lab_stream_restart_is_exactly_once(spark, data_dir, tmp_dir):
    root = os.path.join(data_dir, "sf0.001")
    out, ckpt = f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    SJ.run_lab_results(spark, root, out, ckpt)
    first = spark.read.schema(LABEVENTS).parquet(out).count()
    SJ.run_lab_results(spark, root, out, ckpt)          # restart: nothing new
    res = spark.read.schema(LABEVENTS).parquet(out)
    assert res.count() == first
    raw = spark.read.parquet(f"{root}/labevents.parquet")
    assert first == raw.select("labevent_id").distinct().count()
    assert res.select("labevent_id").distinct().count() == first


def test_streamed_first_day_aggregates_equal_batch(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    s = study_for(spark, root)
    vit = SJ.stream_first_day_vitals(spark, root)
    batch = FT.first_day_vitals(s.labelled, s.t.chartevents)
    assert vit.exceptAll(batch).count() == 0 and batch.exceptAll(vit).count() == 0
    uri = SJ.stream_first_day_urine(spark, root)
    batch_u = FT.first_day_urine(s.labelled, s.t.outputevents)
    assert uri.exceptAll(batch_u).count() == 0 and batch_u.exceptAll(uri).count() == 0


def test_alerts_are_the_positive_stays(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    s = study_for(spark, root)
    alerts = SJ.stream_creatinine_alerts(spark, root)
    pos = s.labelled.filter(F.col("aki_outcome") == 1).select("stay_id")
    assert sorted(r[0] for r in alerts.select("stay_id").collect()) == \
        sorted(r[0] for r in pos.collect())
    cohort = SJ.stream_cohort_entry(spark, root)
    want = s.cohort.drop("baseline_scr")
    assert cohort.exceptAll(want).count() == 0 and want.exceptAll(cohort).count() == 0


# ---- tables of many small files (rows made up for the tests) ------------------------

DAY = datetime(2150, 1, 1)
STAY = "stay_id long, subject_id long, intime timestamp_ntz, baseline_scr double"


def many_files(spark, root, name, rows, files=12):
    """Write rows given as dicts, dealt to so many part files."""
    fields = SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in fields) for r in rows]
    spark.createDataFrame(full, fields).repartition(files).write.mode("append").parquet(f"{root}/{name}.parquet")


def batches(ckpt):
    return len([x for x in os.listdir(f"{ckpt}/commits") if x.isdigit()])


def test_creatinine_alerts_take_many_files_at_once(spark, tmp_dir):
    many_files(spark, tmp_dir, "labevents", [
        {"labevent_id": i, "subject_id": i % 8, "itemid": 50912, "charttime": DAY + timedelta(hours=1 + i // 8), "valuenum": 1.0 + (i // 8) * (i % 8 == 3)} for i in range(24)])
    stays = spark.createDataFrame([(100 + i, i, DAY, 1.0) for i in range(8)], STAY)
    SJ.run_creatinine_alerts(spark, tmp_dir, stays, f"{tmp_dir}/out", f"{tmp_dir}/ckpt")
    assert [r["stay_id"] for r in spark.read.parquet(f"{tmp_dir}/out").collect()] == [103]
    assert batches(f"{tmp_dir}/ckpt") == 1


def test_urine_stream_takes_many_files_at_once(spark, tmp_dir):
    rows = [{"stay_id": i % 3, "charttime": DAY + timedelta(minutes=i), "itemid": 226559, "value": float(i)} for i in range(24)]
    many_files(spark, tmp_dir, "outputevents", rows + rows[:5])
    stays = spark.createDataFrame([(i, i, DAY, 1.0) for i in range(3)], STAY)
    SJ.run_first_day_urine(spark, tmp_dir, stays, f"{tmp_dir}/out", f"{tmp_dir}/ckpt")
    found = {r["stay_id"]: r["urineoutput_24hr"] for r in spark.read.parquet(f"{tmp_dir}/out").collect()}
    assert found == {i: float(sum(range(i, 24, 3))) for i in range(3)}
    assert batches(f"{tmp_dir}/ckpt") == 1


def test_vitals_stream_takes_many_files_at_once(spark, tmp_dir):
    name, item = AKI.vitals[0]
    many_files(spark, tmp_dir, "chartevents", [{"stay_id": i % 3, "charttime": DAY + timedelta(minutes=i), "itemid": item, "valuenum": float(i)} for i in range(24)])
    stays = spark.createDataFrame([(i, i, DAY, 1.0) for i in range(3)], STAY)
    SJ.run_first_day_vitals(spark, tmp_dir, stays, f"{tmp_dir}/out", f"{tmp_dir}/ckpt")
    assert {r["stay_id"]: r[name] for r in spark.read.parquet(f"{tmp_dir}/out").collect()} == {i: i + 10.5 for i in range(3)}
    assert batches(f"{tmp_dir}/ckpt") == 1


def test_lab_stream_keeps_its_state_in_files(spark, tmp_dir):
    """New files after a restart count once, and the session's own settings stay as they were."""
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider, None)
    rows = [{"labevent_id": i, "subject_id": i % 5, "itemid": 50912, "charttime": DAY, "valuenum": 1.0} for i in range(24)]
    many_files(spark, tmp_dir, "labevents", rows[:20])
    SJ.run_lab_results(spark, tmp_dir, f"{tmp_dir}/out", f"{tmp_dir}/ckpt")
    many_files(spark, tmp_dir, "labevents", rows[10:], 3)
    SJ.run_lab_results(spark, tmp_dir, f"{tmp_dir}/out", f"{tmp_dir}/ckpt")
    assert sorted(r["labevent_id"] for r in spark.read.schema(LABEVENTS).parquet(f"{tmp_dir}/out").collect()) == list(range(24))
    assert batches(f"{tmp_dir}/ckpt") == 2
    assert list(Path(tmp_dir, "ckpt", "state").rglob("*.zip")) or list(Path(tmp_dir, "ckpt", "state").rglob("*.changelog"))
    assert spark.conf.get(provider, None) == before


def test_cohort_entry_takes_many_files_at_once(spark, tmp_dir):
    spark.createDataFrame([(i, "F", 60, 2150, None) for i in range(6)], SCHEMAS["patients"]).write.parquet(f"{tmp_dir}/patients.parquet")
    spark.createDataFrame([(i, i, 1, "5770", 9) for i in range(6)], SCHEMAS["diagnoses_icd"]).write.parquet(f"{tmp_dir}/diagnoses_icd.parquet")
    many_files(spark, tmp_dir, "icustays", [
        {"stay_id": i, "subject_id": i % 6, "hadm_id": i % 6, "intime": DAY + timedelta(days=9 - i // 6), "outtime": DAY + timedelta(days=30)} for i in range(24)])
    SJ.run_cohort_entry(spark, tmp_dir, f"{tmp_dir}/out", f"{tmp_dir}/ckpt")
    assert sorted(r["stay_id"] for r in spark.read.parquet(f"{tmp_dir}/out").collect()) == list(range(18, 24))
    assert batches(f"{tmp_dir}/ckpt") == 1
