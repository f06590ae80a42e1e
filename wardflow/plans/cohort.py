"""Cohort stage: qualifying admissions, exclusions, eligible ICU stays, the
first eligible stay per patient and its baseline serum creatinine.

Set logic uses semi / anti joins, the per-patient choice is a min-over-struct
aggregate (skew-tolerant), and the baseline is an equi + interval join of
the small cohort against lab events, aggregated per stay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions import age_at, code_rule_match, hours_between
from wardflow.operators.joins import events_in_window
from wardflow.operators.windows import bucketed_order, first_per_group
from wardflow.presets import AKI, AkiStudy

COHORT_COLUMNS = ["subject_id", "hadm_id", "stay_id", "intime", "outtime", "admission_age",
                  "baseline_scr"]


def pancreatitis_admissions(diagnoses: DataFrame, study: AkiStudy = AKI) -> DataFrame:
    """Admissions with a qualifying inclusion code: hadm_id, subject_id,
    n_codes (qualifying rows, repeats counted)."""
    return (diagnoses.filter(code_rule_match(study.include_codes))
            .groupBy("hadm_id")
            .agg(F.min("subject_id").alias("subject_id"), F.count(F.lit(1)).alias("n_codes")))


def renal_history_patients(diagnoses: DataFrame, study: AkiStudy = AKI) -> DataFrame:
    """Patients with an exclusion code on any admission: subject_id,
    n_admissions (distinct admissions with such a code)."""
    return (diagnoses.filter(code_rule_match(study.exclude_codes))
            .groupBy("subject_id")
            .agg(F.countDistinct("hadm_id").alias("n_admissions")))


def stay_measures(icustays: DataFrame, patients: DataFrame) -> DataFrame:
    """Every ICU stay with admission_age (NULL for an unknown patient) and
    fractional length of stay in hours."""
    p = patients.select("subject_id", "anchor_age", "anchor_year")
    return (icustays.join(p, "subject_id", "left")
            .select("stay_id", "subject_id", "hadm_id",
                    age_at("intime", "anchor_year", "anchor_age").alias("admission_age"),
                    hours_between("intime", "outtime").alias("los_hours")))


def _rule_flags(icustays: DataFrame, patients: DataFrame, diagnoses: DataFrame,
                study: AkiStudy) -> DataFrame:
    """Each stay with one boolean column per cohort rule (NULL-safe)."""
    included = pancreatitis_admissions(diagnoses, study).select("hadm_id", F.lit(True).alias("_inc"))
    excluded = renal_history_patients(diagnoses, study).select("subject_id", F.lit(True).alias("_exc"))
    p = patients.select("subject_id", "anchor_age", "anchor_year", F.lit(True).alias("_known"))
    s = (icustays.select("stay_id", "subject_id", "hadm_id", "intime", "outtime")
         .join(included, "hadm_id", "left")
         .join(p, "subject_id", "left")
         .join(excluded, "subject_id", "left"))
    age = age_at("intime", "anchor_year", "anchor_age")
    los = hours_between("intime", "outtime")
    return s.select(
        "stay_id", "subject_id", "hadm_id", "intime", "outtime",
        age.alias("admission_age"), los.alias("los_hours"),
        F.coalesce(F.col("_inc"), F.lit(False)).alias("r_pancreatitis"),
        F.coalesce(F.col("_known"), F.lit(False)).alias("r_known"),
        F.col("_exc").isNull().alias("r_no_kidney"),
        F.coalesce(age >= study.min_age, F.lit(False)).alias("r_adult"),
        F.coalesce(los >= study.min_stay_hours, F.lit(False)).alias("r_24h"),
    )


def stays_by_rules(icustays, patients, diagnoses, study: AkiStudy = AKI) -> DataFrame:
    """The given stays that meet the rules on patients, age and length, whatever
    the diagnosis: inner join to known patients, anti join to excluded ones."""
    excluded = renal_history_patients(diagnoses, study).select("subject_id")
    p = patients.select("subject_id", "anchor_age", "anchor_year")
    s = (icustays.select("stay_id", "subject_id", "hadm_id", "intime", "outtime")
         .filter(F.col("intime").isNotNull())
         .join(excluded, "subject_id", "left_anti")
         .join(p, "subject_id", "inner")
         .withColumn("admission_age", age_at("intime", "anchor_year", "anchor_age"))
         .withColumn("los_hours", hours_between("intime", "outtime")))
    return s.filter((F.col("admission_age") >= study.min_age) &
                    (F.col("los_hours") >= study.min_stay_hours))


def _eligible(icustays, patients, diagnoses, study: AkiStudy) -> DataFrame:
    """Eligible stays (no ranking): those by the rules, of qualifying admissions."""
    included = pancreatitis_admissions(diagnoses, study).select("hadm_id")
    return stays_by_rules(icustays.join(included, "hadm_id", "left_semi"), patients, diagnoses, study)


def eligible_stays(icustays, patients, diagnoses, study: AkiStudy = AKI) -> DataFrame:
    """All eligible stays, ranked per patient by intime then stay_id. The rank
    is computed inside calendar-month buckets of intime plus each bucket's
    offset, so a patient with very many stays is not sorted in one task."""
    ranked = bucketed_order(_eligible(icustays, patients, diagnoses, study), ["subject_id"],
                            ["intime", "stay_id"], F.date_trunc("month", F.col("intime")))
    return ranked.select("stay_id", "subject_id", "hadm_id", "intime", "admission_age", "los_hours",
                         (F.col("_pos") + 1).cast("int").alias("stay_rank"))


def first_stay_per_patient(icustays: DataFrame) -> DataFrame:
    """Each patient's first ICU stay (earliest intime, then smaller stay_id;
    NULL intime last) and the patient's number of stays."""
    first = first_per_group(icustays, ["subject_id"], ["intime", "stay_id"],
                            ["stay_id", "hadm_id", "intime"])
    counts = icustays.groupBy("subject_id").agg(F.count(F.lit(1)).alias("n_stays"))
    return first.join(counts, "subject_id").select("subject_id", "stay_id", "hadm_id", "intime",
                                                   "n_stays")


def creatinine_rows(labevents: DataFrame, study: AkiStudy = AKI) -> DataFrame:
    """Usable creatinine results, copies not yet removed (filters push down to
    the scan). Aggregates that are insensitive to copies start here."""
    return (labevents
            .filter(F.col("itemid").isin(list(study.creatinine_items)) &
                    F.col("valuenum").isNotNull() & (F.col("valuenum") > 0))
            .select("labevent_id", "subject_id", "hadm_id", "itemid", "charttime", "valuenum"))


def valid_creatinine_values(labevents: DataFrame, study: AkiStudy = AKI) -> DataFrame:
    """Usable creatinine results, one row per labevent_id."""
    return creatinine_rows(labevents, study).dropDuplicates(["labevent_id"])


def cohort_stays(icustays, patients, diagnoses, study: AkiStudy = AKI) -> DataFrame:
    """First eligible stay per patient (no baseline yet)."""
    return first_per_group(_eligible(icustays, patients, diagnoses, study), ["subject_id"],
                           ["intime", "stay_id"],
                           ["hadm_id", "stay_id", "intime", "outtime", "admission_age"])


def baseline_values(cohort: DataFrame, labevents: DataFrame, study: AkiStudy = AKI) -> DataFrame:
    """Per cohort stay with at least one value: baseline_scr (minimum) and
    n_values (distinct results) in [intime - 7 d, intime + 24 h]."""
    ep = cohort.select("subject_id", "stay_id", "intime")
    joined = events_in_window(
        ep, creatinine_rows(labevents, study), "subject_id", "charttime",
        lambda e: e("intime") - F.expr(study.baseline_before),
        lambda e: e("intime") + F.expr(study.baseline_after))
    return (joined.groupBy(F.col("ep.stay_id").alias("stay_id"))
            .agg(F.min("ev.valuenum").alias("baseline_scr"),
                 F.countDistinct("ev.labevent_id").alias("n_values")))


def build_cohort(icustays, patients, diagnoses, labevents, study: AkiStudy = AKI,
                 stays: DataFrame | None = None) -> DataFrame:
    """The study cohort: one row per patient with an eligible stay, with its
    baseline creatinine (NULL when no value lies in the baseline window)."""
    stays = stays if stays is not None else cohort_stays(icustays, patients, diagnoses, study)
    base = baseline_values(stays, labevents, study).select("stay_id", "baseline_scr")
    return stays.join(base, "stay_id", "left").select(*COHORT_COLUMNS)


def baseline_creatinine(cohort: DataFrame, labevents: DataFrame, study: AkiStudy = AKI) -> DataFrame:
    """Per cohort stay: baseline_scr and n_values (0 when none)."""
    base = baseline_values(cohort, labevents, study)
    return (cohort.select("subject_id", "stay_id").join(base, "stay_id", "left")
            .select("subject_id", "stay_id", "baseline_scr",
                    F.coalesce(F.col("n_values"), F.lit(0)).cast("long").alias("n_values")))


ATTRITION_STEPS = [
    (1, "all_stays", None),
    (2, "pancreatitis_admission", "r_pancreatitis"),
    (3, "known_patient", "r_known"),
    (4, "no_kidney_history", "r_no_kidney"),
    (5, "adult", "r_adult"),
    (6, "stay_24h", "r_24h"),
]


def cohort_attrition(icustays, patients, diagnoses, study: AkiStudy = AKI) -> DataFrame:
    """Stays and patients left after each rule, applied in order. One
    aggregate over the (stay-grained) rule flags computes every step."""
    flags = _rule_flags(icustays, patients, diagnoses, study)
    conds, aggs, acc = [], [], F.lit(True)
    for no, _, col in ATTRITION_STEPS:
        acc = acc if col is None else (acc & F.col(col))
        conds.append(acc)
        aggs += [F.count(F.when(acc, 1)).alias(f"s{no}"),
                 F.countDistinct(F.when(acc, F.col("subject_id"))).alias(f"p{no}")]
    # Step 7 keeps one stay per patient among the stays of step 6.
    row = flags.agg(*aggs)
    pieces = [f"{no}, '{name}', s{no}, p{no}" for no, name, _ in ATTRITION_STEPS]
    pieces.append("7, 'first_eligible', p6, p6")
    stacked = row.selectExpr(f"stack({len(pieces)}, {', '.join(pieces)}) AS (step_no, step, n_stays, n_patients)")
    return stacked.select(F.col("step_no").cast("int"), "step", F.col("n_stays").cast("long"),
                          F.col("n_patients").cast("long"))
