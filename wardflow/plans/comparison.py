"""Rank statistics: features compared between outcomes, and models compared on the same rows.

All of them count how many values lie below a value and how many tie with it. Values are
first collapsed to one row each with their counts, then ordered in buckets
(``bucketed_order``), so no feature or pair of models is sorted in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.operators.windows import bucketed_order
from wardflow.plans.evaluation import roc_auc, score_bucket
from wardflow.plans.reports import long_features
from wardflow.presets import AKI, AkiStudy

#: Buckets while a value grows by the factor e.
BUCKETS_PER_FACTOR_E = 256


def value_bucket(value: str) -> Column:
    """A bucket number that never falls as the value rises."""
    size = F.floor(F.ln(F.abs(F.col(value))) * BUCKETS_PER_FACTOR_E) + 1_000_000
    return F.when(F.col(value) > 0, size).when(F.col(value) < 0, -size).otherwise(0).cast("int")


def compare_by_outcome(table: DataFrame, study: AkiStudy = AKI) -> DataFrame:
    """Per numeric feature: count, median and quartiles of its values for outcome 0 and 1, the rank-sum statistic u
    (pairs in which the outcome-1 value is higher, plus half the equal ones) and its z, corrected for ties.

    Quantiles lie between neighbours in proportion. What cannot be computed is NULL: quantiles without values, u without
    both outcomes, z also if all values are equal."""
    cells = long_features(table, study.numeric_features, ids=(), extra=(study.label,)).withColumn("value", F.round("value", 9)).filter("value is not null")
    counts = cells.groupBy("feature", "value").agg(*[F.count_if(F.col(study.label) == y).alias(f"n{y}") for y in (0, 1)])
    ordered = bucketed_order(counts, ["feature"], ["value"], value_bucket("value"), sums=("n0", "n1"))
    totals = counts.groupBy("feature").agg(F.sum("n0").alias("n_0"), F.sum("n1").alias("n_1"))

    def quantile(y: int, share: float, name: str) -> Column:
        position = 1 + share * (F.col(f"n_{y}") - 1)
        up_to, own = F.col(f"_cum_n{y}"), F.col(f"n{y}")

        def at(rank: Column) -> Column:  # the value that holds this rank
            return F.max(F.when((up_to >= rank) & (up_to - own < rank), F.col("value")))

        low = at(F.floor(position))
        return (low + F.max(position - F.floor(position)) * (at(F.ceil(position)) - low)).alias(f"{name}_{y}")

    n0, n1, ties = F.col("n0").cast("double"), F.col("n1").cast("double"), (F.col("n0") + F.col("n1")).cast("double")
    found = ordered.join(totals, "feature").groupBy("feature", "n_0", "n_1").agg(
        *[quantile(y, share, name) for y in (0, 1) for name, share in (("median", 0.5), ("q1", 0.25), ("q3", 0.75))],
        F.sum(n1 * (F.col("_cum_n0") - F.col("n0")) + n1 * n0 / 2).alias("_u"), F.sum(ties * ties * ties - ties).alias("_t"))
    pairs, n = F.col("n_0").cast("double") * F.col("n_1"), (F.col("n_0") + F.col("n_1")).cast("double")
    variance = pairs * (n * n * n - n - F.col("_t")) / (12 * n * (n - 1))
    u = F.when(pairs > 0, F.col("_u"))
    spark = table.sparkSession
    features = spark.range(1).select(F.explode(F.array(*map(F.lit, study.numeric_features))).alias("feature"))
    return features.join(found, "feature", "left").select(
        "feature", *[F.coalesce(F.col(x), F.lit(0)).alias(x) if x.startswith("n_") else x for y in (0, 1) for x in (f"n_{y}", f"median_{y}", f"q1_{y}", f"q3_{y}")],
        u.alias("u"), F.when((pairs > 0) & (n * n * n - n > F.col("_t")), (F.col("_u") - pairs / 2) / F.sqrt(variance)).alias("z"))


def compare_models(scored: DataFrame) -> DataFrame:
    """Test for each pair of models whether their AUCs differ by more than chance, from paired placements (DeLong's method).

    A row's placement is the share of the other outcome's rows that it is ranked right against, ties counting one half.
    Its difference between two models varies from row to row, which gives the standard error ``se`` of the difference of the
    AUCs. Only rows that both models scored count. Placements are compared as whole numbers, so equal models have an
    ``se`` of exactly 0 and no ``z``."""
    side = scored.select("stay_id", "model", "score", "outcome")
    other = side.select("stay_id", F.col("model").alias("model_b"), F.col("score").alias("score_b"))
    both = side.join(other, "stay_id").filter("model < model_b").withColumn("pair", F.struct(F.col("model").alias("a"), F.col("model_b").alias("b")))
    scores = both.select("pair", "stay_id", "outcome", F.explode(F.array(
        F.struct(F.lit("a").alias("of"), "score"), F.struct(F.lit("b").alias("of"), F.col("score_b").alias("score")))).alias("x")).select("pair", "stay_id", "outcome", "x.*")

    keys = ["pair", "of"]
    counts = scores.groupBy(*keys, "score").agg(F.count_if(F.col("outcome") == 1).alias("pos"), F.count_if(F.col("outcome") == 0).alias("neg"))
    ordered = bucketed_order(counts, keys, ["score"], score_bucket("score"), sums=("pos", "neg"))
    totals = both.groupBy("pair").agg(F.count_if(F.col("outcome") == 1).alias("p"), F.count_if(F.col("outcome") == 0).alias("n"))
    # Twice the number of rows of the other outcome that a row is ranked right against.
    below, above = 2 * F.col("_cum_neg") - F.col("neg"), 2 * (F.col("p") - F.col("_cum_pos")) + F.col("pos")
    places = ordered.join(totals, "pair").select(*keys, "score", below.alias("if_positive"), above.alias("if_negative"))
    placed = scores.join(places, [*keys, "score"]).withColumn("place", F.when(F.col("outcome") == 1, F.col("if_positive")).when(F.col("outcome") == 0, F.col("if_negative")))
    signed = F.when(F.col("of") == "a", F.col("place")).otherwise(-F.col("place"))
    rows = placed.groupBy("pair", "stay_id", "outcome").agg(F.sum(signed).cast("decimal(18,0)").alias("d"), F.max(F.when(F.col("of") == "a", F.col("place"))).alias("a"))

    def summed(value: Column, outcome: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("outcome") == outcome, value)), F.lit(0))

    sums = rows.groupBy("pair").agg(summed(F.col("a"), 1).cast("double").alias("a"), *[
        x for y in (0, 1) for x in (summed(F.col("d"), y).alias(f"d{y}"), summed(F.col("d") * F.col("d"), y).alias(f"dd{y}"))]).join(totals, "pair")
    p, n = F.col("p").cast("double"), F.col("n").cast("double")

    def variance(y: int, count: str, others: Column) -> Column:  # of the placements' differences
        squares = F.col(count).cast("decimal(10,0)") * F.col(f"dd{y}").cast("decimal(28,0)") - F.col(f"d{y}").cast("decimal(19,0)") * F.col(f"d{y}").cast("decimal(19,0)")
        k = F.col(count).cast("double")
        return squares.cast("double") / (k * (k - 1)) / (4 * others * others)

    known = (p > 0) & (n > 0)
    difference = F.when(known, F.col("d1").cast("double") / (2 * p * n))
    auc_a = F.when(known, F.col("a") / (2 * p * n))
    se = F.when((p > 1) & (n > 1), F.sqrt(variance(1, "p", n) / p + variance(0, "n", p) / n))
    return sums.select(F.col("pair.a").alias("model_a"), F.col("pair.b").alias("model_b"), auc_a.alias("auc_a"), (F.when(known, (F.col("a") - F.col("d1").cast("double")) / (2 * p * n))).alias("auc_b"),
                       difference.alias("difference"), se.alias("se"), F.when(se > 0, difference / se).alias("z"))


def roc_auc_by_attribute(scored: DataFrame, icustays: DataFrame, patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """Exact AUC of each model within each gender and within each admission type: model, attribute, group_value,
    n_positive, n_negative, auc. Attributes are as stored; NULL is a group of its own."""
    stays = icustays.select("stay_id", "subject_id", "hadm_id")
    known = (scored.join(stays, "stay_id", "left").join(patients.select("subject_id", "gender"), "subject_id", "left")
             .join(admissions.select("hadm_id", "admission_type"), "hadm_id", "left"))
    attributes = F.array(*[F.struct(F.lit(x).alias("attribute"), F.col(x).alias("group_value")) for x in ("gender", "admission_type")])
    grouped = known.select("model", "score", "outcome", F.explode(attributes).alias("x")).select(F.struct(
        "model", "x.attribute", F.col("x.group_value").isNull().alias("missing"), F.coalesce("x.group_value", F.lit("")).alias("value")).alias("group"), "score", "outcome")
    areas = roc_auc(grouped, group="group")
    return areas.select("group.model", "group.attribute", F.when(~F.col("group.missing"), F.col("group.value")).alias("group_value"), "n_positive", "n_negative", "auc")
