"""Evaluation of scored hold-out rows: confusion counts, ratios, exact AUC
(ties count one half), ROC points and the model leaderboard.

Scores are first collapsed to one row per (model, distinct score) with the
positive and negative counts (a partial+final hash aggregate), so the ordered
windows that follow run over distinct scores, not rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions import guarded_ratio
from wardflow.operators.windows import bucketed_order


def confusion_counts(scored: DataFrame, group="model", label="outcome", pred="predicted") -> DataFrame:
    y, p = F.col(label), F.col(pred)
    return scored.groupBy(group).agg(
        F.count(F.when((p == 0) & (y == 0), 1)).alias("tn"),
        F.count(F.when((p == 1) & (y == 0), 1)).alias("fp"),
        F.count(F.when((p == 0) & (y == 1), 1)).alias("fn"),
        F.count(F.when((p == 1) & (y == 1), 1)).alias("tp"))


def ratio_columns(zero_value=0.0):
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    def r(a, b):
        if zero_value is None:
            return F.try_divide(a.cast("double"), b.cast("double"))
        return guarded_ratio(a, b, zero_value)

    return [r(tp, tp + fn).alias("sensitivity"), r(tn, tn + fp).alias("specificity"),
            r(tp, tp + fp).alias("ppv"), r(tn, tn + fn).alias("npv"),
            r(tp + tn, tp + fp + tn + fn).alias("accuracy")]


def classification_metrics(counts: DataFrame, group="model", zero_value=0.0) -> DataFrame:
    """Sensitivity, specificity, PPV, NPV and accuracy; a zero denominator
    gives ``zero_value`` (0 by default, NULL when None)."""
    return counts.select(group, *ratio_columns(zero_value))


def score_histogram(scored: DataFrame, group="model", score="score", label="outcome") -> DataFrame:
    return scored.groupBy(group, score).agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("pos"),
        F.count(F.when(F.col(label) == 0, 1)).alias("neg"))


# Ordered work is split into score buckets, so no model's distinct scores are
# sorted in a single task. A bucket spans this share of the distance to 0 or 1,
# whichever is nearer, because many models' scores crowd there.
BUCKETS_PER_FACTOR_E = 128


def score_bucket(score: str):
    """A bucket number that never falls as the score rises."""
    s = F.col(score)
    below = F.floor(F.ln(s) * BUCKETS_PER_FACTOR_E)
    above = F.floor(-F.ln(1 - s) * BUCKETS_PER_FACTOR_E)
    return F.when(s <= 0, -1_000_000).when(s < 0.5, below).when(s < 1, above).otherwise(1_000_000).cast("int")


def _ordered_histogram(scored, group, score, label, descending):
    h = score_histogram(scored, group, score, label)
    return bucketed_order(h, [group], [score], score_bucket(score), sums=("pos", "neg"),
                          descending=descending)


def roc_auc(scored: DataFrame, group="model", score="score", label="outcome") -> DataFrame:
    """Exact area under the ROC curve (Mann-Whitney, ties one half)."""
    h = _ordered_histogram(scored, group, score, label, descending=False)
    neg_below = F.col("_cum_neg") - F.col("neg")
    a = h.groupBy(group).agg(
        F.sum("pos").alias("n_positive"), F.sum("neg").alias("n_negative"),
        F.sum(F.col("pos").cast("double") * neg_below
              + 0.5 * F.col("pos").cast("double") * F.col("neg")).alias("_pairs"))
    den = F.col("n_positive").cast("double") * F.col("n_negative")
    return a.select(group, F.col("n_positive").cast("long"), F.col("n_negative").cast("long"),
                    F.when(den > 0, F.col("_pairs") / den).alias("auc"))


def roc_curve_points(scored: DataFrame, group="model", score="score", label="outcome") -> DataFrame:
    """ROC points per model: cumulative counts at each distinct score (high to
    low), collinear interior points dropped, the origin put first.

    A point's steps from the previous point are its own counts (pos, neg), so
    it is collinear when the next lower score has the same counts; the next
    point is found by an equi-join on position, not a window over the model."""
    h = _ordered_histogram(scored, group, score, label, descending=True)
    totals = h.groupBy(group).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                                  F.count(F.lit(1)).alias("_k"))
    nxt = h.select(group, (F.col("_pos") - 1).alias("_pos"), F.col("pos").alias("_npos"),
                   F.col("neg").alias("_nneg"))
    c = h.join(nxt, [group, "_pos"], "left").join(totals, group)
    interior = (F.col("_pos") > 0) & F.col("_npos").isNotNull()
    keep = ~(interior & (F.col("pos") == F.col("_npos")) & (F.col("neg") == F.col("_nneg")))
    kept = c.filter(keep).select(group, F.col(score).alias("threshold"),
                                 F.col("_cum_pos").alias("tp"), F.col("_cum_neg").alias("fp"),
                                 "P", "N")
    origin = totals.select(group, F.lit(float("inf")).alias("threshold"),
                           F.lit(0).cast("long").alias("tp"), F.lit(0).cast("long").alias("fp"),
                           "P", "N")
    pts = kept.unionByName(origin)
    numbered = bucketed_order(pts, [group], ["threshold"], score_bucket("threshold"),
                              descending=True)
    ok = (F.col("N") > 0) & (F.col("P") > 0)
    return numbered.select(
        group, F.col("_pos").cast("int").alias("point_no"), "threshold",
        F.when(ok, F.col("fp") / F.col("N")).alias("fpr"),
        F.when(ok, F.col("tp") / F.col("P")).alias("tpr"))


def leaderboard(scored: DataFrame, group="model") -> DataFrame:
    """One row per model: the five ratios and AUC, best AUC first."""
    m = classification_metrics(confusion_counts(scored, group), group)
    a = roc_auc(scored, group).select(group, "auc")
    return (m.join(a, group).orderBy(F.col("auc").desc_nulls_last(), group)
            .select(group, "sensitivity", "specificity", "ppv", "npv", "accuracy", "auc"))


def best_model(board: DataFrame, group="model") -> DataFrame:
    """The top row of the leaderboard (a top-1 report: the limit is the feature)."""
    return board.orderBy(F.col("auc").desc_nulls_last(), group).limit(1).select(group, "auc")


def calibration_bins(scored: DataFrame, group="model", score="score", label="outcome",
                     n_bins: int = 10) -> DataFrame:
    """Per model and equal-width probability bin (a score of 1 falls in the
    last bin): rows, mean predicted probability and observed outcome rate."""
    b = F.least(F.floor(F.least(F.greatest(F.col(score), F.lit(0.0)), F.lit(1.0)) * n_bins),
                F.lit(n_bins - 1)).cast("int")
    agg = scored.withColumn("bin", b).groupBy(group, "bin").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(score).alias("mean_score"),
        F.avg(F.col(label).cast("double")).alias("observed_rate"))
    return agg.select(group, "bin", (F.col("bin") / F.lit(float(n_bins))).alias("bin_lo"),
                      ((F.col("bin") + 1) / F.lit(float(n_bins))).alias("bin_hi"),
                      "n_rows", "mean_score", "observed_rate")
