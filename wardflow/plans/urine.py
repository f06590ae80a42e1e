"""Kidney injury by urine output, and severity stages by both criteria.

A urine rate looks back over a fixed number of hours from each record, so it is a sliding
sum per stay. Records of one moment are added up first: the sum includes equal times, and the
window then runs over distinct moments. Rates over several lengths share one sort of a stay's
first week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions import exact_sum
from wardflow.operators.joins import events_in_window
from wardflow.plans.outcome import followup_measurements, scored_measurements
from wardflow.presets import AKI, AkiStudy

MICROS = 3_600_000_000  # of an hour
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def stay_weights(stays: DataFrame, weightevents: DataFrame) -> DataFrame:
    """stay_id and weight_kg: the earliest charted weight above 0 (the smallest of one moment), NULL if there is none."""
    first = (weightevents.filter("weight_kg > 0").groupBy("stay_id")
             .agg(F.min(F.struct("charttime", "weight_kg"))["weight_kg"].alias("weight_kg")))
    return stays.select("stay_id").join(first, "stay_id", "left")


def urine_rates(stays: DataFrame, outputevents: DataFrame, weightevents: DataFrame, hours=(6,), study: AkiStudy = AKI) -> DataFrame:
    """Per stay and moment of a record in its first week: stay_id, charttime, weight_kg and, for each length in
    ``hours``, the rate in ml per kg and hour (``rate_6`` and so on).

    A rate is NULL without a weight, and for moments earlier than its length into the stay. Rows equal in all columns
    count once."""
    records = outputevents.filter(F.col("value").isNotNull())
    joined = events_in_window(stays.select("stay_id", "intime"), records, "stay_id", "charttime",
                              lambda e: e("intime"), lambda e: e("intime") + F.expr(study.followup))
    moments = joined.select("ep.intime", "ev.*").dropDuplicates().groupBy("stay_id", "intime", "charttime").agg(exact_sum(F.col("value")).alias("ml"))
    timed = (moments.join(stay_weights(stays, weightevents), "stay_id")
             .withColumn("at", F.timestamp_diff("MICROSECOND", F.expr(EPOCH), F.col("charttime"))))
    # The sum starts after t - h hours: times are whole microseconds, so one later is the first that counts.
    ordered = Window.partitionBy("stay_id").orderBy("at")
    since = F.timestamp_diff("MICROSECOND", F.col("intime"), F.col("charttime"))
    rates = [F.when(since >= h * MICROS, F.sum("ml").over(ordered.rangeBetween(1 - h * MICROS, 0)) / (F.col("weight_kg") * h)).alias(f"rate_{h}") for h in hours]
    return timed.select("stay_id", "charttime", "weight_kg", *rates)


def urine_output_rule(labelled: DataFrame, outputevents: DataFrame, weightevents: DataFrame, study: AkiStudy = AKI) -> DataFrame:
    """The urine criterion beside the creatinine label of each stay: weight_kg, lowest_rate, urine_onset_time,
    urine_outcome (1 if any 6-hour rate is below the limit) and aki_outcome."""
    low = F.col("rate_6") < study.low_urine_rate
    found = urine_rates(labelled, outputevents, weightevents, (6,), study).groupBy("stay_id").agg(
        F.min("rate_6").alias("lowest_rate"), F.min(F.when(low, F.col("charttime"))).alias("urine_onset_time"))
    return (labelled.select("stay_id", "aki_outcome").join(stay_weights(labelled, weightevents), "stay_id").join(found, "stay_id", "left")
            .select("stay_id", "weight_kg", "lowest_rate", "urine_onset_time",
                    F.col("urine_onset_time").isNotNull().cast("int").alias("urine_outcome"), "aki_outcome"))


def kidney_injury_stages(cohort: DataFrame, labevents: DataFrame, outputevents: DataFrame, weightevents: DataFrame, study: AkiStudy = AKI) -> DataFrame:
    """Highest stage (0 to 3) of each stay in its first week: creatinine_stage, urine_stage and stage, the larger one."""
    ratio, fired = F.coalesce("ratio", F.lit(0.0)), F.col("fired") == 1
    by_value = (F.when((ratio >= 3) | (fired & (F.col("valuenum") >= 4)), 3).when(ratio >= 2, 2).when(fired, 1).otherwise(0))
    creatinine = scored_measurements(followup_measurements(cohort, labevents, study), study).groupBy("stay_id").agg(F.max(by_value).alias("creatinine_stage"))
    by_rate = (F.when((F.col("rate_24") < study.very_low_urine_rate) | (F.col("rate_12") == 0), 3)
               .when(F.col("rate_12") < study.low_urine_rate, 2).when(F.col("rate_6") < study.low_urine_rate, 1).otherwise(0))
    urine = urine_rates(cohort, outputevents, weightevents, (6, 12, 24), study).groupBy("stay_id").agg(F.max(by_rate).alias("urine_stage"))
    stages = cohort.select("stay_id").join(creatinine, "stay_id", "left").join(urine, "stay_id", "left").fillna(0, ["creatinine_stage", "urine_stage"])
    return stages.select("stay_id", "creatinine_stage", "urine_stage", F.greatest("creatinine_stage", "urine_stage").alias("stage"))
