"""Kidney injury by diagnosis: the study's cohort and outcome rules for every diagnosis category at once.

A category is a code version with the first three characters of a code. Each category has a
cohort of its own, so a patient can count in many. Stays are chosen per category and patient
first; creatinine is then read once for each different stay, however many categories it is in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.windows import first_per_group
from wardflow.plans.cohort import stays_by_rules
from wardflow.presets import AKI, AkiStudy

CATEGORY = ["icd_version", "category"]
STAY = ["subject_id", "hadm_id", "stay_id", "intime", "outtime", "admission_age"]


def diagnosis_cohorts(icustays: DataFrame, patients: DataFrame, diagnoses: DataFrame, study: AkiStudy = AKI) -> DataFrame:
    """Each category's first eligible stay per patient. Diagnoses without a version or code have no category."""
    categories = diagnoses.select("hadm_id", "icd_version", F.upper(F.substring("icd_code", 1, 3)).alias("category")).dropna().distinct()
    eligible = stays_by_rules(icustays, patients, diagnoses, study).join(categories, "hadm_id")
    return first_per_group(eligible, [*CATEGORY, "subject_id"], ["intime", "stay_id"], STAY)


def injury_by_diagnosis(members: DataFrame, labelled: DataFrame, label: str = AKI.label) -> DataFrame:
    """Per category: n_stays, n_aki and aki_rate, from its cohort and the label of each different stay."""
    counts = members.select("stay_id", *CATEGORY).join(labelled.select("stay_id", label), "stay_id").groupBy(*CATEGORY).agg(
        F.count("*").alias("n_stays"), F.sum(label).cast("long").alias("n_aki"))
    return counts.withColumn("aki_rate", F.col("n_aki") / F.col("n_stays"))
