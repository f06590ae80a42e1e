"""Preparation stage: integer codes for text columns, sparse-feature removal,
z-scores, and an exact, reproducible stratified split and fold assignment.

Only small statistics (category lists, means, class and bucket counts) reach
the driver; rows never do."""

from __future__ import annotations

import math

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.plans.reports import long_features, missing_rates
from wardflow.presets import AKI, AkiStudy

MISSING_TEXT = "nan"


# ---- category codes ---------------------------------------------------------

def category_values(table: DataFrame, columns) -> dict:
    """The distinct values of each text column, by code point (Spark compares text by its UTF-8 bytes, which
    gives the same order). NULL is the text 'nan'."""
    filled = table.fillna(MISSING_TEXT, subset=list(columns))
    row = filled.agg(*[F.sort_array(F.collect_set(c)).alias(c) for c in columns]).first() if columns else {}
    return {c: list(row[c]) for c in columns}


def category_indexer(values: dict):
    """An MLlib model that gives each value its place in the list as code."""
    return StringIndexerModel.from_arrays_of_labels(list(values.values()), inputCols=list(values), outputCols=[f"{c}_code" for c in values], handleInvalid="keep")


def fit_category_codes(table: DataFrame, columns):
    """Codes 0..k-1 in sorted text order (case, spaces significant); NULL is
    coded as the text 'nan'. Returns a fitted MLlib model (reusable)."""
    return category_indexer(category_values(table, columns))


def apply_category_codes(model, table: DataFrame, columns, replace: bool = False) -> DataFrame:
    filled = table.fillna(MISSING_TEXT, subset=list(columns))
    out = model.transform(filled)
    for c in columns:
        out = out.withColumn(f"{c}_code", F.col(f"{c}_code").cast("int"))
    if replace:
        keep = [F.col(f"{c}_code").alias(c) if c in columns else F.col(c) for c in table.columns]
        out = out.select(*keep)
    return out


def encode_categoricals(table: DataFrame, study: AkiStudy = AKI) -> DataFrame:
    cols = list(study.text_columns)
    coded = apply_category_codes(fit_category_codes(table, cols), table, cols)
    return coded.select("stay_id", *[f"{c}_code" for c in cols])


def coded_table(table: DataFrame, study: AkiStudy = AKI) -> DataFrame:
    """The study table with text columns replaced by their codes."""
    cols = list(study.text_columns)
    return apply_category_codes(fit_category_codes(table, cols), table, cols, replace=True)


# ---- sparsity -----------------------------------------------------------------

def sparse_feature_report(coded: DataFrame, study: AkiStudy = AKI) -> DataFrame:
    """Per candidate feature: missing_rate and whether it is dropped (> 0.2)."""
    rates = missing_rates(coded, study.candidate_features)
    return rates.select("feature", "missing_rate",
                        (F.col("missing_rate") > F.lit(study.sparse_threshold)).alias("dropped"))


def kept_features(coded: DataFrame, study: AkiStudy = AKI) -> list:
    """Candidate features with missing share at most the threshold, in order."""
    rep = {r["feature"]: r["dropped"] for r in sparse_feature_report(coded, study).collect()}
    return [c for c in study.candidate_features if not rep[c]]


# ---- scaling --------------------------------------------------------------------

def fit_standardizer(table: DataFrame, features: list) -> dict:
    """Mean and population standard deviation of each feature (non-NULL)."""
    aggs = []
    for c in features:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"),
                 F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    row = table.agg(*aggs).collect()[0]
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in features}


def standardize_columns(table: DataFrame, stats: dict, keep=()) -> DataFrame:
    """z = (x - mean) / sd, 0 where sd is 0; NULL stays NULL."""
    cols = []
    for c, (m, s) in stats.items():
        x = F.col(c).cast("double")
        if m is None or s is None:
            z = F.lit(None).cast("double")
        elif s == 0:
            z = F.when(x.isNotNull(), F.lit(0.0))
        else:
            z = (x - F.lit(m)) / F.lit(s)
        cols.append(z.alias(c))
    return table.select(*keep, *cols)


def standardize_features(table: DataFrame, study: AkiStudy = AKI) -> DataFrame:
    feats = study.numeric_features
    z = standardize_columns(table, fit_standardizer(table, feats), keep=("stay_id",))
    return long_features(z, feats).select("stay_id", "feature", F.col("value").alias("z"))


# ---- exact stratified ordering ----------------------------------------------------

# Rows are ordered within a class by md5("<seed>:<key>"). Hash-prefix buckets
# (bounded in number) carry exact offsets, so ranks need no single-task sort.
HASH_BUCKET_CHARS = 3


def _hash(key: str, seed):
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def class_positions(df: DataFrame, label: str, key: str, seed) -> DataFrame:
    """Adds ``_pos``: the 0-based position of each row within its class when
    ordered by the seeded key hash (ties impossible for distinct keys).

    Per (class, hash bucket) counts form a table bounded by the bucket count,
    from which every bucket's offset is a cumulative sum; the final rank is
    the offset plus the rank inside the bucket."""
    h = _hash(key, seed)
    hashed = df.withColumn("_h", h).withColumn(
        "_b", F.conv(F.substring("_h", 1, HASH_BUCKET_CHARS), 16, 10).cast("int"))
    counts = hashed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(w), F.lit(0))).select(
        label, "_b", "_off")
    # At most 16**HASH_BUCKET_CHARS rows per class: a proven bound for broadcast.
    ranked = hashed.join(F.broadcast(offsets), [label, "_b"]).withColumn(
        "_pos", F.col("_off") + F.row_number().over(
            Window.partitionBy(label, "_b").orderBy("_h", key)) - 1)
    return ranked.drop("_h", "_b", "_off")


def split_sizes(class_counts: dict, test_share: float = 0.3) -> dict:
    """Per class: (train rows, test rows). The test part has ceil(share * n)
    rows; each class's train count is floor(train * class share), leftover
    rows going to the classes with the largest fractional parts."""
    n = sum(class_counts.values())
    n_test = math.ceil(test_share * n)
    n_train = n - n_test
    exact = {c: n_train * k / n for c, k in class_counts.items()} if n else {}
    train = {c: math.floor(v) for c, v in exact.items()}
    left = n_train - sum(train.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - train[c]), c))[:left]:
        train[c] += 1
    return {c: (train[c], class_counts[c] - train[c]) for c in class_counts}


def class_counts(df: DataFrame, label: str) -> dict:
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def stratified_split(df: DataFrame, label: str = "aki_outcome", key: str = "stay_id",
                     test_share: float = 0.3, seed=42) -> DataFrame:
    """Adds ``part`` ('train' / 'test'): per class the first test-size rows in
    seeded hash order go to test."""
    sizes = split_sizes(class_counts(df, label), test_share)
    pos = class_positions(df, label, key, seed)
    test_n = F.create_map(*[x for c, (_, t) in sizes.items() for x in (F.lit(c), F.lit(t))])
    return pos.withColumn("part", F.when(F.col("_pos") < test_n[F.col(label)], "test")
                          .otherwise("train")).select(*df.columns, "part")


def stratified_folds(train: DataFrame, label: str = "aki_outcome", key: str = "stay_id",
                     k: int = 5, seed=42) -> DataFrame:
    """Adds ``fold`` in 0..k-1: classes laid end to end in a fixed order and
    dealt round-robin, so per-class and total fold sizes differ by at most 1."""
    counts = class_counts(train, label)
    start, acc = {}, 0
    for c in sorted(counts):
        start[c] = acc
        acc += counts[c]
    pos = class_positions(train, label, key, f"{seed}:folds")
    first = F.create_map(*[x for c, s in start.items() for x in (F.lit(c), F.lit(s))])
    return pos.withColumn("fold", ((first[F.col(label)] + F.col("_pos")) % k).cast("int")).select(
        *train.columns, "fold")
