"""Streaming jobs. Each ``run_*`` function processes everything available in
the source, keeps progress in ``checkpoint`` and can be called again with the
same folders to resume; each ``stream_*`` job runs once into a fresh folder
below the session's checkpoint root and returns the final result table."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from wardflow.functions import age_at, hours_between
from wardflow.jobs.study import study_for
from wardflow.plans.cohort import pancreatitis_admissions, renal_history_patients
from wardflow.presets import AKI, AkiStudy
from wardflow.session import work_dir
from wardflow.sources.schemas import LABEVENTS
from wardflow.streaming.common import (keyed_update_sink, micros, read_latest, run_available,
                                       table_stream)

HOUR_US = 3_600_000_000


# ---- lab results: exactly-once append with copy removal -------------------------

def run_lab_results(spark: SparkSession, root: str, out: str, checkpoint: str) -> None:
    """Append each labevent_id once to the results table at ``out``. No
    watermark: late rows are kept whatever their delay; the streaming
    de-duplication state remembers every id seen."""
    src = table_stream(spark, root, "labevents").dropDuplicates(["labevent_id"])
    run_available(spark, src.writeStream.format("parquet").option("path", out).outputMode("append"),
                  checkpoint)


def stream_lab_results(spark: SparkSession, root: str) -> DataFrame:
    """Lab results ingested as a stream, one row per labevent_id."""
    base = work_dir(spark, "stream_lab_results")
    run_lab_results(spark, root, f"{base}/out", f"{base}/checkpoint")
    return spark.read.schema(LABEVENTS).parquet(f"{base}/out")


# ---- first-day aggregates over a stream, per cohort stay ---------------------------

def _first_day_stream(spark, root, table, stays, study: AkiStudy, wanted=None):
    """Events of the stays' first day without copies. What is not ``wanted`` goes before
    copies are looked for, so no state is kept for it."""
    ev = table_stream(spark, root, table)
    ev = ev if wanted is None else ev.filter(wanted)
    st = stays.select("stay_id", "intime")
    j = ev.join(st, "stay_id").filter(
        F.col("charttime").between(F.col("intime"), F.col("intime") + F.expr(study.feature_window)))
    return j.drop("intime").dropDuplicates()


def run_first_day_vitals(spark, root, stays: DataFrame, out: str, checkpoint: str,
                         study: AkiStudy = AKI) -> None:
    rows = _first_day_stream(spark, root, "chartevents", stays, study,
                             F.col("itemid").isin(list(study.vital_items)) & F.col("valuenum").isNotNull())
    agg = rows.groupBy("stay_id").agg(*[
        F.avg(F.when(F.col("itemid") == item, F.col("valuenum"))).alias(name)
        for name, item in study.vitals])
    run_available(spark, agg.writeStream.outputMode("update").foreachBatch(keyed_update_sink(out)),
                  checkpoint)


def stream_first_day_vitals(spark: SparkSession, root: str) -> DataFrame:
    """First-24-hour vital means per labelled cohort stay, from a stream."""
    s = study_for(spark, root)
    names = [n for n, _ in s.preset.vitals]
    base = work_dir(spark, "stream_first_day_vitals")
    run_first_day_vitals(spark, root, s.labelled, f"{base}/out", f"{base}/checkpoint", s.preset)
    schema = T.StructType([T.StructField("stay_id", T.LongType())] +
                          [T.StructField(n, T.DoubleType()) for n in names])
    latest = read_latest(spark, f"{base}/out", ["stay_id"], names, schema)
    return s.labelled.select("stay_id").join(latest, "stay_id", "left").select("stay_id", *names)


def run_first_day_urine(spark, root, stays: DataFrame, out: str, checkpoint: str,
                        study: AkiStudy = AKI) -> None:
    rows = _first_day_stream(spark, root, "outputevents", stays, study)
    agg = rows.groupBy("stay_id").agg(F.sum("value").alias(study.urine_column))
    run_available(spark, agg.writeStream.outputMode("update").foreachBatch(keyed_update_sink(out)),
                  checkpoint)


def stream_first_day_urine(spark: SparkSession, root: str) -> DataFrame:
    """First-24-hour urine output per labelled cohort stay, from a stream."""
    s = study_for(spark, root)
    col = s.preset.urine_column
    base = work_dir(spark, "stream_first_day_urine")
    run_first_day_urine(spark, root, s.labelled, f"{base}/out", f"{base}/checkpoint", s.preset)
    schema = T.StructType([T.StructField("stay_id", T.LongType()), T.StructField(col, T.DoubleType())])
    latest = read_latest(spark, f"{base}/out", ["stay_id"], [col], schema)
    return s.labelled.select("stay_id").join(latest, "stay_id", "left").select("stay_id", col)


# ---- cohort entry: first eligible stay per patient from a stay stream ---------------

def run_cohort_entry(spark, root, out: str, checkpoint: str, study: AkiStudy = AKI) -> None:
    s = study_for(spark, root)
    inc = pancreatitis_admissions(s.t.diagnoses_icd, study).select("hadm_id")
    exc = renal_history_patients(s.t.diagnoses_icd, study).select("subject_id")
    pts = s.t.patients.select("subject_id", "anchor_age", "anchor_year")
    stays = (table_stream(spark, root, "icustays")
             .filter(F.col("intime").isNotNull())
             .join(inc, "hadm_id", "left_semi")
             .join(exc, "subject_id", "left_anti")
             .join(pts, "subject_id")
             .withColumn("admission_age", age_at("intime", "anchor_year", "anchor_age"))
             .filter((F.col("admission_age") >= study.min_age)
                     & (hours_between("intime", "outtime") >= study.min_stay_hours)))
    first = stays.groupBy("subject_id").agg(F.min(F.struct(
        "intime", "stay_id", "hadm_id", "outtime", "admission_age")).alias("_f"))
    out_rows = first.select("subject_id", "_f.hadm_id", "_f.stay_id", "_f.intime", "_f.outtime",
                            "_f.admission_age")
    run_available(spark, out_rows.writeStream.outputMode("update").foreachBatch(keyed_update_sink(out)),
                  checkpoint)


def stream_cohort_entry(spark: SparkSession, root: str) -> DataFrame:
    """Per patient, the first stay meeting the cohort rules, from a stay stream."""
    cols = ["hadm_id", "stay_id", "intime", "outtime", "admission_age"]
    base = work_dir(spark, "stream_cohort_entry")
    run_cohort_entry(spark, root, f"{base}/out", f"{base}/checkpoint")
    schema = T.StructType([T.StructField("subject_id", T.LongType()),
                           T.StructField("hadm_id", T.LongType()),
                           T.StructField("stay_id", T.LongType()),
                           T.StructField("intime", T.TimestampNTZType()),
                           T.StructField("outtime", T.TimestampNTZType()),
                           T.StructField("admission_age", T.IntegerType())])
    return read_latest(spark, f"{base}/out", ["subject_id"], cols, schema).select(
        "subject_id", *cols)


# ---- creatinine alerts: per-stay state over a lab stream ---------------------------

ALERT_STATE = ("ids array<long>, ts array<long>, vals array<double>, alert long")
ALERT_OUT = "subject_id long, stay_id long, alert_us long, intime_us long"


def _alert_fn(study: AkiStudy):
    span_us = 48 * HOUR_US
    delta, factor = study.rise_delta, study.ratio_factor

    def first_firing(ts, vals, baseline):
        order = np.lexsort((vals, ts))
        ts, vals = ts[order], vals[order]
        best = None
        for i in range(len(ts)):
            lo = np.searchsorted(ts, ts[i] - span_us, side="left")
            hi = np.searchsorted(ts, ts[i], side="right")
            tmin = vals[lo:hi].min()
            fired = (vals[i] - tmin >= delta) or (baseline is not None and not np.isnan(baseline)
                                                  and vals[i] / baseline >= factor)
            if fired:
                best = int(ts[i]) if best is None else min(best, int(ts[i]))
        return best

    def update(key, batches, state):
        if state.exists:
            ids, ts, vals, alert = state.get
        else:
            ids, ts, vals, alert = [], [], [], None
        parts = [pd.DataFrame({"labevent_id": np.asarray(ids, dtype=np.int64),
                               "ts_us": np.asarray(ts, dtype=np.int64),
                               "valuenum": np.asarray(vals, dtype=float)})]
        subject = intime = baseline = None
        for pdf in batches:
            if len(pdf):
                subject, intime = pdf["subject_id"].iloc[-1], pdf["intime_us"].iloc[-1]
                baseline = pdf["baseline_scr"].iloc[-1]
                parts.append(pdf[["labevent_id", "ts_us", "valuenum"]])
        # re-sent copies share the labevent_id: keep the first seen
        seen = pd.concat(parts, ignore_index=True).drop_duplicates("labevent_id")
        new_alert = first_firing(seen["ts_us"].to_numpy(dtype=np.int64),
                                 seen["valuenum"].to_numpy(dtype=float),
                                 None if baseline is None or pd.isna(baseline) else float(baseline))
        state.update((seen["labevent_id"].tolist(), seen["ts_us"].tolist(),
                      seen["valuenum"].tolist(), new_alert))
        if new_alert is not None and new_alert != alert and subject is not None:
            yield pd.DataFrame({"subject_id": [int(subject)], "stay_id": [int(key[0])],
                                "alert_us": [new_alert], "intime_us": [int(intime)]})
    return update


def run_creatinine_alerts(spark, root, cohort: DataFrame, out: str, checkpoint: str,
                          study: AkiStudy = AKI) -> None:
    """Evaluate every arriving creatinine result against the stay's earlier and
    later measurements (kept as per-stay state, bounded by the 7-day window);
    a late row can create an alert or move it earlier."""
    labs = (table_stream(spark, root, "labevents")
            .filter(F.col("itemid").isin(list(study.creatinine_items))
                    & F.col("valuenum").isNotNull() & (F.col("valuenum") > 0)))
    c = F.broadcast(cohort.select("subject_id", "stay_id", "intime", "baseline_scr"))
    meas = (labs.join(c, "subject_id")
            .filter(F.col("charttime").between(F.col("intime"),
                                               F.col("intime") + F.expr(study.followup)))
            .select("stay_id", "subject_id", "labevent_id", "valuenum", "baseline_scr",
                    micros("charttime").alias("ts_us"), micros("intime").alias("intime_us")))
    alerts = meas.groupBy("stay_id").applyInPandasWithState(
        _alert_fn(study), ALERT_OUT, ALERT_STATE, "update", GroupStateTimeout.NoTimeout)
    run_available(spark, alerts.writeStream.outputMode("update").foreachBatch(keyed_update_sink(out)),
                  checkpoint)


def stream_creatinine_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One kidney-injury alert per cohort stay at its first firing measurement."""
    s = study_for(spark, root)
    base = work_dir(spark, "stream_creatinine_alerts")
    run_creatinine_alerts(spark, root, s.cohort, f"{base}/out", f"{base}/checkpoint", s.preset)
    schema = T.StructType([T.StructField("stay_id", T.LongType()),
                           T.StructField("subject_id", T.LongType()),
                           T.StructField("alert_us", T.LongType()),
                           T.StructField("intime_us", T.LongType())])
    latest = read_latest(spark, f"{base}/out", ["stay_id"], ["subject_id", "alert_us", "intime_us"],
                         schema)
    alert_time = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), F.col("alert_us").cast("decimal(20,0)") / F.lit(1_000_000))
    return latest.select("subject_id", "stay_id", alert_time.alias("alert_time"),
                         ((F.col("alert_us") - F.col("intime_us")) / F.lit(float(HOUR_US)))
                         .alias("hours_after_intime"))
