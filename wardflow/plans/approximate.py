"""Approximate statistics that scale: per-group quantile sketches and
distinct-count sketches, both merged map-side (partial aggregation), so a
group holding a large share of the rows never sits whole in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.plans.reports import long_features
from wardflow.presets import AKI, AkiStudy

# percentile_approx accuracy: relative rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def lab_quantiles(labevents: DataFrame, percents=(5, 25, 50, 75, 95)) -> DataFrame:
    """Per lab item: exact count of distinct results and approximate
    percentiles of valuenum (re-sent copies count once)."""
    rows = (labevents.filter(F.col("valuenum").isNotNull())
            .select("labevent_id", "itemid", "valuenum").dropDuplicates(["labevent_id"]))
    qs = F.percentile_approx("valuenum", [p / 100 for p in percents], QUANTILE_ACCURACY)
    agg = rows.groupBy("itemid").agg(F.count(F.lit(1)).alias("n_values"), qs.alias("_q"))
    return agg.select("itemid", "n_values",
                      *[F.col("_q")[i].alias(f"p{p:02d}") for i, p in enumerate(percents)])


def patients_per_code(diagnoses: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Per (version, upper-cased code): exact rows and an estimate of distinct
    patients from mergeable sketches, which are exact for small groups."""
    return (diagnoses.groupBy("icd_version", F.upper("icd_code").alias("icd_code"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("subject_id", sketch_bits)).cast("double").alias("patients_estimate")))


def feature_quantile_bins(table: DataFrame, study: AkiStudy = AKI, n_bins: int = 256) -> DataFrame:
    """Cut points k / n_bins (k = 1 .. n_bins - 1) of every numeric feature,
    the value ranges a histogram-based booster bins into."""
    long = long_features(table, study.numeric_features, ids=()).filter(F.col("value").isNotNull())
    probs = [k / n_bins for k in range(1, n_bins)]
    agg = long.groupBy("feature").agg(
        F.percentile_approx("value", probs, QUANTILE_ACCURACY).alias("_cuts"))
    return agg.select("feature", F.posexplode("_cuts").alias("_k", "cut")).select(
        "feature", (F.col("_k") + 1).cast("int").alias("k"), "cut")
