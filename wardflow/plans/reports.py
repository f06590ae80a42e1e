"""Descriptive reports over the study table: incidence by group, comorbidity
prevalence, per-feature summaries and missingness. Each is one aggregate
(per-feature results via unpivot, which keeps the work columnar)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.presets import AKI, AkiStudy


def incidence_by_group(table: DataFrame, groups=("gender", "admission_type"),
                       label="aki_outcome") -> DataFrame:
    return (table.groupBy(*groups)
            .agg(F.count(F.lit(1)).alias("n_stays"),
                 F.count(F.when(F.col(label) == 1, 1)).alias("n_aki"))
            .withColumn("aki_rate", F.col("n_aki") / F.col("n_stays")))


def long_features(table: DataFrame, features: list, ids=("stay_id",), extra=()) -> DataFrame:
    """Unpivot ``features`` (cast to double) into (ids..., feature, value)."""
    cols = [F.col(c).cast("double").alias(c) for c in features]
    wide = table.select(*ids, *extra, *cols)
    return wide.unpivot(list(ids) + list(extra), features, "feature", "value")


def comorbidity_prevalence(table: DataFrame, study: AkiStudy = AKI, label="aki_outcome") -> DataFrame:
    flags = [n for n, _ in study.comorbidities]
    long = long_features(table, flags, ids=(), extra=(label,))
    with_flag = F.col("value") == 1
    agg = long.groupBy("feature").agg(
        F.count(F.when(with_flag, 1)).alias("n_with"),
        F.count(F.lit(1)).alias("n_all"),
        F.count(F.when(with_flag & (F.col(label) == 1), 1)).alias("n_with_aki"),
        F.count(F.when(F.col(label) == 1, 1)).alias("n_aki"),
        F.count(F.when(with_flag & (F.col(label) == 0), 1)).alias("n_with_no"),
        F.count(F.when(F.col(label) == 0, 1)).alias("n_no"))
    def share(a, b):
        return F.when(F.col(b) > 0, F.col(a) / F.col(b))

    return agg.select(F.col("feature").alias("flag"), "n_with",
                      share("n_with", "n_all").alias("share_all"),
                      share("n_with_aki", "n_aki").alias("share_aki"),
                      share("n_with_no", "n_no").alias("share_no_aki"))


def feature_summary_by_outcome(table: DataFrame, study: AkiStudy = AKI,
                               label="aki_outcome") -> DataFrame:
    long = long_features(table, study.numeric_features, ids=(), extra=(label,))
    return long.groupBy("feature", label).agg(
        F.count("value").alias("n_present"),
        (F.count(F.lit(1)) - F.count("value")).alias("n_missing"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"), F.max("value").alias("max"))


def missing_rates(table: DataFrame, columns: list) -> DataFrame:
    """Per column: NULL count and share of rows, from a single aggregate."""
    aggs = [F.count(F.lit(1)).alias("_n")] + [
        F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns]
    row = table.agg(*aggs)
    long = row.unpivot(["_n"], columns, "feature", "n_missing")
    return long.select("feature", F.col("n_missing").cast("long"),
                       F.when(F.col("_n") > 0, F.col("n_missing") / F.col("_n")).alias("missing_rate"))


def cohort_characteristics(table: DataFrame, study: AkiStudy = AKI, label="aki_outcome") -> DataFrame:
    """Categorical part of a study's first table: for each text attribute and
    each value as stored (NULL is its own value), counts overall and by
    outcome, and the value's share within each outcome group."""
    cols = list(study.text_columns)
    pieces = ", ".join(f"'{c}', {c}" for c in cols)
    long = table.selectExpr(label, f"stack({len(cols)}, {pieces}) AS (attribute, value)")
    agg = long.groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count(F.when(F.col(label) == 1, 1)).alias("n_aki"),
        F.count(F.when(F.col(label) == 0, 1)).alias("n_no_aki"))
    # every row appears once per attribute, so an attribute's counts add up
    # to the outcome group sizes
    per_attr = Window.partitionBy("attribute")
    totals = agg.withColumn("_t1", F.sum("n_aki").over(per_attr)).withColumn(
        "_t0", F.sum("n_no_aki").over(per_attr))
    return totals.select(
        "attribute", "value", "n_all", "n_aki", "n_no_aki",
        F.when(F.col("_t1") > 0, F.col("n_aki") / F.col("_t1")).alias("share_aki"),
        F.when(F.col("_t0") > 0, F.col("n_no_aki") / F.col("_t0")).alias("share_no_aki"))
