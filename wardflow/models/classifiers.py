"""Classifier fits and scoring over a wide frame of standardised features.

Every ``fit_*`` takes the training rows; every scorer returns
(stay_id, <label>, score, predicted) for the rows it is given, where score is
the probability of class 1 and predicted is 1 when score > 0.5 (except for
the SVM, whose hard label follows the sign of its decision value)."""

from __future__ import annotations

import math
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.ml.classification import (LinearSVC, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = "stay_id"


def assemble(df: DataFrame, features: list, out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out).transform(df)


def _finish(df: DataFrame, label: str, score: str = "score") -> DataFrame:
    return df.select(KEY, F.col(label).cast("int").alias(label), F.col(score).alias("score"),
                     (F.col(score) > 0.5).cast("int").alias("predicted"))


def mllib_scores(model, df: DataFrame, features: list, label: str) -> DataFrame:
    out = model.transform(assemble(df, features))
    out = out.withColumn("score", vector_to_array("probability")[1])
    return _finish(out, label)


# ---- MLlib estimators ---------------------------------------------------------

def fit_logistic(train: DataFrame, features: list, label: str, C: float = 1.0,
                 max_iter: int = 1000):
    """L2 logistic regression minimising 0.5 |w|^2 + C * sum(log loss), the
    intercept unpenalised: MLlib's mean-loss objective with regParam 1/(C n)."""
    n = train.count()
    lr = LogisticRegression(featuresCol="features", labelCol=label, regParam=1.0 / (C * n),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=max_iter, tol=1e-8, family="binomial")
    return lr.fit(assemble(train, features).withColumn(label, F.col(label).cast("double")))


def fit_random_forest(train: DataFrame, features: list, label: str, n_trees: int = 100,
                      seed: int = 42):
    """Bootstrap forest, Gini splits over sqrt(d) random features per node,
    grown to pure leaves (depth capped at MLlib's maximum of 30)."""
    rf = RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=n_trees,
                                maxDepth=30, maxBins=256, minInstancesPerNode=1,
                                featureSubsetStrategy="sqrt", impurity="gini", bootstrap=True,
                                subsamplingRate=1.0, seed=seed)
    return rf.fit(assemble(train, features).withColumn(label, F.col(label).cast("double")))


# ---- Gaussian naive Bayes -------------------------------------------------------

def fit_gaussian_nb(train: DataFrame, features: list, label: str, var_smoothing: float = 1e-9):
    """Class priors, per-class means and population variances (one grouped
    aggregate), each variance plus var_smoothing x the largest feature variance."""
    per_class = train.groupBy(label).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(c).alias(f"m_{c}") for c in features],
        *[F.var_pop(c).alias(f"v_{c}") for c in features]).collect()
    overall = train.agg(*[F.var_pop(c).alias(c) for c in features]).collect()[0]
    eps = var_smoothing * max([overall[c] or 0.0 for c in features] + [0.0])
    n = sum(r["_n"] for r in per_class)
    return {int(r[label]): {"prior": r["_n"] / n,
                            "mean": [r[f"m_{c}"] for c in features],
                            "var": [(r[f"v_{c}"] or 0.0) + eps for c in features]}
            for r in per_class}


def gaussian_nb_scores(model: dict, df: DataFrame, features: list, label: str) -> DataFrame:
    """Posterior of class 1 as a column expression (runs in generated code)."""
    def loglik(cls):
        p = model.get(cls)
        if p is None:
            return F.lit(-math.inf)
        terms = [F.lit(math.log(p["prior"]))]
        for c, m, v in zip(features, p["mean"], p["var"]):
            v = max(v, 1e-300)
            terms.append(F.lit(-0.5 * math.log(2 * math.pi * v)) - (F.col(c) - F.lit(m)) ** 2 / F.lit(2 * v))
        out = terms[0]
        for t in terms[1:]:
            out = out + t
        return out

    diff = loglik(0) - loglik(1)
    score = F.when(diff > 700, F.lit(0.0)).otherwise(1.0 / (1.0 + F.exp(diff)))
    return _finish(df.withColumn("score", score), label)


# ---- nearest neighbours -----------------------------------------------------------

def _block_topk(features_dim: int, k: int):
    def run(key, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"stay_id": [], "tid": [], "dist": [], "ty": []})
        a = np.stack(left["v"].to_numpy())
        b = np.stack(right["v"].to_numpy())
        tid = right["tid"].to_numpy()
        ty = right["ty"].to_numpy()
        out = []
        kk = min(k, len(b))
        for start in range(0, len(a), 64):
            chunk = a[start:start + 64]
            d2 = ((chunk[:, None, :] - b[None, :, :]) ** 2).sum(axis=2)
            # order by (distance, training key) and keep the k first
            order = np.lexsort((np.broadcast_to(tid, d2.shape), d2), axis=1)[:, :kk]
            rows = np.arange(len(chunk))[:, None]
            out.append(pd.DataFrame({
                "stay_id": np.repeat(left["stay_id"].to_numpy()[start:start + 64], kk),
                "tid": tid[order].reshape(-1), "dist": d2[rows, order].reshape(-1),
                "ty": ty[order].reshape(-1)}))
        return pd.concat(out, ignore_index=True)
    return run


def _blocked_neighbours(test: DataFrame, train: DataFrame, features: list, label: str, k: int,
                        block_rows: int, group_keys=()) -> DataFrame:
    """k nearest training rows of every test row, exactly, within each group
    of ``group_keys`` (all rows when empty). Test and training rows are dealt
    into blocks of at most ~block_rows rows; each (test block, training block)
    pair is one cogroup task that computes distances with NumPy and emits only
    its k best per test row; a window then keeps the global k best."""
    n_tr = max(train.count(), 1)
    n_te = max(test.count(), 1)
    r_blocks = max(1, math.ceil(n_tr / block_rows))
    t_blocks = max(1, math.ceil(n_te / block_rows))
    vec = F.array(*[F.col(c).cast("double") for c in features])
    tr = train.select(*group_keys, F.col(KEY).alias("tid"), F.col(label).cast("int").alias("ty"),
                      vec.alias("v"), F.pmod(F.xxhash64(KEY), F.lit(r_blocks)).alias("rb"))
    te = test.select(*group_keys, KEY, vec.alias("v"),
                     F.pmod(F.xxhash64(KEY), F.lit(t_blocks)).alias("tb"))
    tr = tr.withColumn("tb", F.explode(F.sequence(F.lit(0), F.lit(t_blocks - 1))))
    te = te.withColumn("rb", F.explode(F.sequence(F.lit(0), F.lit(r_blocks - 1))))
    keys = list(group_keys) + ["tb", "rb"]
    cand = te.groupBy(*keys).cogroup(tr.groupBy(*keys)).applyInPandas(
        _block_topk(len(features), k), "stay_id long, tid long, dist double, ty int")
    w = Window.partitionBy(KEY).orderBy("dist", "tid")
    cand = cand.dropDuplicates([KEY, "tid"]) if group_keys else cand
    return cand.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)


def knn_scores(train: DataFrame, test: DataFrame, features: list, label: str, k: int = 5,
               block_rows: int = 4096) -> DataFrame:
    """Exact k-nearest-neighbour vote (Euclidean, unweighted) over the whole
    training set."""
    top = _blocked_neighbours(test, train, features, label, k, block_rows)
    votes = top.groupBy(KEY).agg(F.avg("ty").alias("score"))
    return _finish(test.select(KEY, label).join(votes, KEY, "left"), label)


def approx_knn_scores(train: DataFrame, test: DataFrame, features: list, label: str, k: int = 5,
                      n_tables: int = 4, bucket_length: float = 2.0, seed: int = 42,
                      block_rows: int = 4096) -> DataFrame:
    """Approximate k-NN: candidates are the training rows that share a
    random-projection bucket with the test row in any of ``n_tables`` hash
    tables; the nearest k candidates vote. Buckets are searched with the same
    bounded block pairs as the exact search. A test row without candidates
    gets the training share of class 1."""
    d = len(features)
    rng = np.random.default_rng(seed)
    proj = rng.normal(size=(n_tables, d))
    proj /= np.linalg.norm(proj, axis=1, keepdims=True)
    offs = rng.uniform(0, bucket_length, size=n_tables)

    def bucketed(df):
        tabs = []
        for t in range(n_tables):
            dot = sum((F.col(c).cast("double") * float(w) for c, w in zip(features, proj[t])),
                      F.lit(0.0))
            tabs.append(F.struct(F.lit(t).alias("tab"),
                                 F.floor((dot + float(offs[t])) / bucket_length).cast("long").alias("bkt")))
        return df.withColumn("_tb", F.explode(F.array(*tabs))).select(
            "*", "_tb.tab", "_tb.bkt").drop("_tb")

    top = _blocked_neighbours(bucketed(test), bucketed(train), features, label, k, block_rows,
                              group_keys=("tab", "bkt"))
    votes = top.groupBy(KEY).agg(F.avg("ty").alias("score"))
    prior = train.agg(F.avg(F.col(label).cast("double"))).collect()[0][0] or 0.0
    scored = test.select(KEY, label).join(votes, KEY, "left").withColumn(
        "score", F.coalesce(F.col("score"), F.lit(prior)))
    return _finish(scored, label)


# ---- kernel SVM by random Fourier features -------------------------------------------

class RandomFeatureSvm:
    """RBF-kernel soft-margin SVM approximated by random Fourier features
    (Rahimi and Recht), fitted with MLlib's LinearSVC (hinge loss, C), and
    Platt-calibrated by a logistic curve on out-of-fold decision values."""

    def __init__(self, features: list, label: str, C: float = 1.0, n_components: int = 300,
                 seed: int = 42):
        self.features, self.label, self.C = list(features), label, C
        self.n_components, self.seed = n_components, seed

    def _map(self, df: DataFrame) -> DataFrame:
        """Adds ``rff`` = sqrt(2/D) cos(W x + b), computed per Arrow batch."""
        w, b, scale = self.w, self.b, math.sqrt(2.0 / self.n_components)
        feats = self.features
        keep = [c for c in df.columns if c not in ("rff",)]
        schema = df.select(*keep).schema.add("rff_a", T.ArrayType(T.DoubleType()))

        def run(batches):
            for pdf in batches:
                x = pdf[feats].to_numpy(dtype=float)
                z = scale * np.cos(x @ w.T + b)
                pdf = pdf.copy()
                pdf["rff_a"] = list(z)
                yield pdf

        out = df.select(*keep).mapInPandas(run, schema)
        return out.withColumn("rff", array_to_vector("rff_a")).drop("rff_a")

    def _svc(self, train: DataFrame):
        n = train.count()
        svc = LinearSVC(featuresCol="rff", labelCol=self.label, regParam=1.0 / (self.C * n),
                        standardization=False, maxIter=100, tol=1e-4, fitIntercept=True)
        return svc.fit(train.withColumn(self.label, F.col(self.label).cast("double")))

    def fit(self, train: DataFrame, folds: DataFrame | None = None):
        d = len(self.features)
        var = train.select(F.explode(F.array(*[F.col(c).cast("double") for c in self.features])).alias("v")) \
            .agg(F.var_pop("v")).collect()[0][0] or 1.0
        self.gamma = 1.0 / (d * var) if var > 0 else 1.0
        rng = np.random.default_rng(self.seed)
        self.w = rng.normal(scale=math.sqrt(2 * self.gamma), size=(self.n_components, d))
        self.b = rng.uniform(0, 2 * math.pi, size=self.n_components)
        mapped = self._map(train).persist()
        sets, held_out = [mapped], []
        if folds is not None:
            f = mapped.join(folds.select(KEY, "fold"), KEY).persist()
            numbers = sorted(r["fold"] for r in folds.select("fold").distinct().collect())
            sets += [f.filter(F.col("fold") != k) for k in numbers]
            held_out = [f.filter(F.col("fold") == k) for k in numbers]
        # A fit is hundreds of short passes that leave most cores idle, so all fits run side by side.
        with ThreadPool(len(sets)) as pool:
            self.svc, *fold_svcs = pool.map(inheritable_thread_target(train.sparkSession)(self._svc), sets, chunksize=1)
        # Out-of-fold decision values for the calibration curve.
        parts = [m.transform(rows).select(self.label, vector_to_array("rawPrediction")[1].alias("margin"))
                 for m, rows in zip(fold_svcs or [self.svc], held_out or [mapped])]
        oof = parts[0]
        for p in parts[1:]:
            oof = oof.unionByName(p)
        cal = LogisticRegression(featuresCol="mv", labelCol=self.label, regParam=0.0, maxIter=100)
        self.platt = cal.fit(assemble(oof.withColumn(self.label, F.col(self.label).cast("double")),
                                      ["margin"], "mv"))
        if folds is not None:
            f.unpersist()
        mapped.unpersist()
        return self

    def scores(self, df: DataFrame) -> DataFrame:
        out = self.svc.transform(self._map(df)).withColumn(
            "margin", vector_to_array("rawPrediction")[1])
        platt = self.platt.setPredictionCol("_pp").setRawPredictionCol("_rp").setProbabilityCol("_prob")
        out = platt.transform(assemble(out, ["margin"], "mv"))
        return out.select(KEY, F.col(self.label).cast("int").alias(self.label),
                          vector_to_array("_prob")[1].alias("score"),
                          (F.col("margin") > 0).cast("int").alias("predicted"))


def soft_vote(members: list, label: str) -> DataFrame:
    """Unweighted mean of member probabilities, row by row (joined on key)."""
    out = members[0].select(KEY, label, F.col("score").alias("s0"))
    for i, m in enumerate(members[1:], 1):
        out = out.join(m.select(KEY, F.col("score").alias(f"s{i}")), KEY)
    mean = sum((F.col(f"s{i}") for i in range(len(members))), F.lit(0.0)) / len(members)
    return _finish(out.withColumn("score", mean), label)
