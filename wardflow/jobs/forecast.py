"""Jobs that look ahead or across: kidney injury by diagnosis, daily forecasts of it, and the model in units it has not seen."""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.jobs.models import BOOSTERS, fit_study_model
from wardflow.jobs.study import Study, study_for
from wardflow.models.risk_model import RiskModel, fit_risk_model
from wardflow.plans import diagnosis_groups as D
from wardflow.plans import landmarks as L
from wardflow.plans.cohort import build_cohort
from wardflow.plans.evaluation import leaderboard, roc_auc
from wardflow.plans.outcome import label_outcome
from wardflow.session import work_dir

#: What is known of a patient at admission; diagnosis codes are not, they come after discharge.
AT_ADMISSION = ["admission_age", "gender", "race", "insurance", "admission_type"]


def aki_by_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """How often kidney injury follows in the patients of every diagnosis category, by the study's rules."""
    s = study_for(spark, root)
    t, p = s.t, s.preset
    members = s.stage("diagnosis_cohorts", lambda: D.diagnosis_cohorts(t.icustays, t.patients, t.diagnoses_icd, p))
    stays = s.stage("diagnosis_stays", lambda: build_cohort(None, None, None, t.labevents, p, stays=members.select(*D.STAY).distinct()))
    return D.injury_by_diagnosis(members, label_outcome(stays, t.labevents, p), p.label)


def _landmark_table(s: Study) -> DataFrame:
    t = s.t
    at = s.stage("aki_landmarks", lambda: L.landmarks(s.cohort, s.rule_summary))
    return s.stage("aki_landmark_table", lambda: L.landmark_table(at, t.labevents, t.chartevents, t.outputevents, s.preset))


def landmark_risk_table(spark: SparkSession, root: str) -> DataFrame:
    """What was known of each cohort stay at the end of each day, and whether kidney injury followed within 48 hours."""
    return _landmark_table(study_for(spark, root))


def forecast_kidney_injury(spark: SparkSession, root: str) -> DataFrame:
    """A daily forecast of kidney injury within 48 hours for each test stay still free of it, by a stored model that training stays alone fitted.

    The view ``injury_forecast_auc_<suffix of the study>`` has the forecast's AUC. If all training rows share one outcome there is
    nothing to learn: scores are NULL and 0 is predicted."""
    s = study_for(spark, root)
    rows = s.stage("injury_forecast_input", lambda: _landmark_table(s).join(s.features.select("stay_id", *AT_ADMISSION), "stay_id").join(s.split.select("stay_id", "part"), "stay_id"))
    train, test = (rows.filter(F.col("part") == part) for part in ("train", "test"))
    keep = [*L.KEY, L.OUTCOME]
    if train.select(L.OUTCOME).distinct().count() < 2:
        return test.select(*keep, F.lit(None).cast("double").alias("score"), F.lit(0).alias("predicted"))

    if "forecast_model" not in s.outputs:
        features = [c for c in rows.columns if c not in ("stay_id", L.OUTCOME, "part")]
        path = work_dir(spark, "forecast_model")
        fit_risk_model(train, s.preset.text_columns, features, L.OUTCOME, BOOSTERS["gbm_shallow"], s.preset.sparse_threshold).save(spark, path)
        s.outputs["forecast_model"] = path
    scores = s.stage("injury_forecast", lambda: RiskModel.load(spark, s.outputs["forecast_model"]).score(test, keep))
    s.stage("injury_forecast_auc", lambda: roc_auc(scores.withColumn("model", F.lit("forecast")), label=L.OUTCOME))
    return scores


#: Units whose models are fitted side by side; a fit is many short jobs that leave most of a cluster idle.
FITS_AT_ONCE = 4


def validate_across_units(spark: SparkSession, root: str) -> DataFrame:
    """How well the published model, preparation included, scores the stays of each care unit when fitted on all other units.

    Per unit: stays fitted on and scored, scored stays with kidney injury, AUC, sensitivity, specificity and mean score. These
    four are NULL where the stays to fit on are none or share one outcome. Stays without a unit form one of their own."""
    s = study_for(spark, root)
    label, unit = s.preset.label, "first_careunit"
    rows = s.stage("features_by_unit", lambda: s.features.join(s.t.icustays.select("stay_id", unit).dropDuplicates(["stay_id"]), "stay_id"))
    counts = {r[unit]: r for r in rows.groupBy(unit).agg(F.count("*").alias("n"), F.sum(label).alias("positive")).collect()}
    n, positive = (sum(r[x] for r in counts.values()) for x in ("n", "positive"))

    def scored(name: str | None) -> DataFrame | None:
        here = F.col(unit).eqNullSafe(F.lit(name))
        if not 0 < positive - counts[name]["positive"] < n - counts[name]["n"]:
            return None
        return fit_study_model(s, rows.filter(~here)).score(rows.filter(here), [unit, "stay_id", label])

    with ThreadPool(FITS_AT_ONCE) as pool:
        parts = [x for x in pool.map(inheritable_thread_target(spark)(scored), counts) if x is not None]
    sizes = spark.createDataFrame([(u, n - r["n"], r["n"], r["positive"]) for u, r in counts.items()], f"{unit} string, n_train long, n_test long, n_positive long")
    measures = ["auc", "sensitivity", "specificity", "mean_score"]
    if not parts:
        return sizes.select("*", *[F.lit(None).cast("double").alias(x) for x in measures])
    name = F.coalesce(F.concat(F.lit("="), unit), F.lit(""))  # stays without a unit are joined by name, too
    scores = s.stage("unit_scores", lambda: reduce(DataFrame.unionAll, parts)).select(name.alias("model"), "score", "predicted", F.col(label).alias("outcome"))
    found = leaderboard(scores).join(scores.groupBy("model").agg(F.avg("score").alias("mean_score")), "model")
    return sizes.join(found, name == F.col("model"), "left").select(*sizes.columns, *measures)
