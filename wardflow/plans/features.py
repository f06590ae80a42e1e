"""Feature stage: one wide row per labelled cohort stay.

Each event table is read once: its item filter reaches the scan, the small
cohort is joined on the stay or patient key with an interval condition, and
one conditional aggregate pivots the long rows to columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions import any_prefix, exact_sum
from wardflow.operators.joins import events_in_window
from wardflow.operators.pivots import pivot_items
from wardflow.presets import AKI, AkiStudy


def _first_day(study: AkiStudy):
    return (lambda e: e("intime"), lambda e: e("intime") + F.expr(study.feature_window))


def _with_all_stays(stays: DataFrame, agg: DataFrame, cols: list) -> DataFrame:
    """Left join so every cohort stay has a row (NULL where nothing qualified)."""
    return stays.select("stay_id").join(agg, "stay_id", "left").select("stay_id", *cols)


def first_day_vitals(stays: DataFrame, chartevents: DataFrame, study: AkiStudy = AKI) -> DataFrame:
    """Mean of each vital sign over [intime, intime + 24 h] per stay. Rows equal
    in every column count once (re-sent copies); entry errors count as is."""
    ev = chartevents.filter(F.col("itemid").isin(list(study.vital_items)) &
                            F.col("valuenum").isNotNull())
    lo, hi = _first_day(study)
    joined = events_in_window(stays.select("stay_id", "intime"), ev, "stay_id", "charttime", lo, hi)
    rows = joined.select("ev.*").dropDuplicates()
    spec = [(name, "avg", (item,)) for name, item in study.vitals]
    agg = pivot_items(rows, "stay_id", "itemid", "valuenum", spec)
    return _with_all_stays(stays, agg, [n for n, _ in study.vitals])


def first_day_labs(stays: DataFrame, labevents: DataFrame, study: AkiStudy = AKI) -> DataFrame:
    """Highest (or lowest) value of each lab test in the patient's results over
    [intime, intime + 24 h]. Copies cannot change a max or min, so none are
    removed."""
    ev = labevents.filter(F.col("itemid").isin(list(study.lab_items)) &
                          F.col("valuenum").isNotNull()).select(
        "subject_id", "itemid", "charttime", "valuenum")
    lo, hi = _first_day(study)
    joined = events_in_window(stays.select("subject_id", "stay_id", "intime"), ev, "subject_id",
                              "charttime", lo, hi)
    rows = joined.select("ep.stay_id", "ev.itemid", "ev.valuenum")
    agg = pivot_items(rows, "stay_id", "itemid", "valuenum", study.labs)
    return _with_all_stays(stays, agg, [n for n, _, _ in study.labs])


def first_day_urine(stays: DataFrame, outputevents: DataFrame, study: AkiStudy = AKI) -> DataFrame:
    """Sum of recorded output over [intime, intime + 24 h] per stay; copies
    count once, NULL values are skipped, NULL when no value qualifies."""
    lo, hi = _first_day(study)
    joined = events_in_window(stays.select("stay_id", "intime"), outputevents, "stay_id",
                              "charttime", lo, hi)
    rows = joined.select("ev.*").dropDuplicates()
    agg = rows.groupBy("stay_id").agg(exact_sum(F.col("value")).alias(study.urine_column))
    return _with_all_stays(stays, agg, [study.urine_column])


def comorbidity_flags(patients: DataFrame, diagnoses: DataFrame, study: AkiStudy = AKI) -> DataFrame:
    """One row per given patient (subject_id) with 14 prefix flags over all of
    the patient's diagnoses; 0 for a patient without diagnoses."""
    who = patients.select("subject_id").distinct()
    names = [n for n, _ in study.comorbidities]
    dx = diagnoses.select("subject_id", "icd_code").join(who, "subject_id", "left_semi")
    agg = dx.groupBy("subject_id").agg(*[
        F.max(any_prefix(prefixes).cast("int")).alias(name) for name, prefixes in study.comorbidities])
    out = who.join(agg, "subject_id", "left")
    return out.select("subject_id", *[F.coalesce(F.col(n), F.lit(0)).cast("int").alias(n)
                                      for n in names])


def cohort_demographics(labelled: DataFrame, patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """Inner joins to patients and admissions; text passes unchanged."""
    p = patients.select("subject_id", "gender")
    a = admissions.select("hadm_id", "race", "insurance", "admission_type")
    return (labelled.join(p, "subject_id", "inner").join(a, "hadm_id", "inner")
            .select("stay_id", "subject_id", "hadm_id", "admission_age", "gender", "race",
                    "insurance", "admission_type"))


def build_feature_table(labelled: DataFrame, patients, admissions, diagnoses, labevents,
                        chartevents, outputevents, study: AkiStudy = AKI) -> DataFrame:
    """The 52-column study table, one row per labelled stay with both a
    patient and an admission record."""
    demo = cohort_demographics(labelled, patients, admissions)
    base = labelled.select("stay_id", "aki_outcome", "baseline_scr")
    stays = labelled.select("subject_id", "stay_id", "intime")
    vitals = first_day_vitals(stays, chartevents, study)
    urine = first_day_urine(stays, outputevents, study)
    labs = first_day_labs(stays, labevents, study)
    flags = comorbidity_flags(labelled, diagnoses, study)
    table = (demo.join(base, "stay_id", "inner")
             .join(vitals, "stay_id", "left")
             .join(urine, "stay_id", "left")
             .join(labs, "stay_id", "left")
             .join(flags, "subject_id", "left"))
    return table.select(*study.feature_columns)
