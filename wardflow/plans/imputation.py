"""Chained-equation imputation (one deterministic chain, "MICE" style).

Missing cells start at their column mean. Then, for up to ``max_rounds``
rounds, each incomplete column in turn (fewest missing first) is regressed on
all other columns with Bayesian ridge regression over the rows where it is
observed, and its missing cells take the predictions. Rounds stop early when
the filled matrix changes by less than ``tol`` times the largest observed
magnitude (largest row-wise absolute change).

Distribution: the rows stay on the executors as arrays. Each regression needs
only the Gram matrix of its observed rows, which every partition computes
with NumPy and Spark sums (d x d numbers reach the driver). Partitions replay
the fitted steps from the cached mean-filled rows instead of rewriting the
data, so there is one pass per step and the lineage does not grow. The fitted
sequence (column order, coefficients, intercepts) is kept, so new rows are
filled the same way by ``ChainedImputerModel.transform``."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.operators.joins import right_sized


# Largest number of partial sums added up on the driver instead of by Spark.
DIRECT_SUM_ENTRIES = 2_000_000


# ---- Bayesian ridge from sufficient statistics ----------------------------------

def bayesian_ridge_from_gram(n: float, mean_x: np.ndarray, mean_y: float, gxx: np.ndarray,
                             gxy: np.ndarray, gyy: float, max_iter: int = 300, tol: float = 1e-3,
                             a1=1e-6, a2=1e-6, l1=1e-6, l2=1e-6):
    """Evidence-maximising Bayesian ridge regression (Gamma priors on the noise
    and weight precisions, MacKay updates) from centred sums of squares:
    gxx = Xc'Xc, gxy = Xc'yc, gyy = yc'yc. Returns (coef, intercept)."""
    d = gxx.shape[0]
    if d == 0 or n == 0:
        return np.zeros(d), float(mean_y)
    eps = np.finfo(np.float64).eps
    alpha = 1.0 / (gyy / n + eps)
    lam = 1.0
    ev, vec = np.linalg.eigh(gxx)
    ev = np.clip(ev, 0.0, None)
    proj = vec.T @ gxy

    def solve(alpha, lam):
        coef = vec @ (proj / (ev + lam / alpha))
        rmse = gyy - 2.0 * coef @ gxy + coef @ gxx @ coef
        return coef, max(rmse, 0.0)

    coef_old = None
    for it in range(max_iter):
        coef, rmse = solve(alpha, lam)
        gamma = np.sum((alpha * ev) / (lam + alpha * ev))
        lam = (gamma + 2 * l1) / (np.sum(coef ** 2) + 2 * l2)
        alpha = (n - gamma + 2 * a1) / (rmse + 2 * a2)
        if it != 0 and np.sum(np.abs(coef_old - coef)) < tol:
            break
        coef_old = coef.copy()
    coef, _ = solve(alpha, lam)
    return coef, float(mean_y - mean_x @ coef)


# ---- fitted model ---------------------------------------------------------------

@dataclass
class ChainedImputerModel:
    features: list            # imputed feature columns, in input order
    means: list               # initial fill values
    steps: list = field(default_factory=list)   # (column index, coef over all columns, intercept)
    rounds: int = 0

    def replay(self, x: np.ndarray, miss: np.ndarray, n_steps: int | None = None) -> np.ndarray:
        """Fill ``x`` (rows x features, NaN where missing) in place."""
        x[miss] = np.take(np.asarray(self.means, dtype=float), np.nonzero(miss)[1])
        for j, coef, icpt in self.steps[: len(self.steps) if n_steps is None else n_steps]:
            rows = miss[:, j]
            if rows.any():
                x[rows, j] = (x[rows] * coef).sum(1) + icpt  # row by row: a matrix product may round a row differently among others
        return x

    def transform(self, df: DataFrame, keep: list, long: bool = False) -> DataFrame:
        """Fill NULLs of ``df``'s feature columns. Wide output: ``keep`` columns
        then the features; long output: keep, feature, value, imputed."""
        feats = list(self.features)
        src = df.select(*keep, *[F.col(c).cast("double").alias(c) for c in feats])
        key_fields = [f for f in src.schema.fields if f.name in keep]
        model = self

        if long:
            schema = T.StructType(key_fields + [T.StructField("feature", T.StringType()),
                                                T.StructField("value", T.DoubleType()),
                                                T.StructField("imputed", T.BooleanType())])

            def fill_long(batches):
                for pdf in batches:
                    x = pdf[feats].to_numpy(dtype=float, na_value=np.nan)
                    miss = np.isnan(x)
                    x = model.replay(x, miss)
                    n, d = x.shape
                    out = pdf[keep].loc[pdf.index.repeat(d)].reset_index(drop=True)
                    out["feature"] = np.tile(np.array(feats, dtype=object), n)
                    out["value"] = x.reshape(-1)
                    out["imputed"] = miss.reshape(-1)
                    yield out

            return src.mapInPandas(fill_long, schema)

        schema = T.StructType(key_fields + [T.StructField(c, T.DoubleType()) for c in feats])

        def fill_wide(batches):
            for pdf in batches:
                x = pdf[feats].to_numpy(dtype=float, na_value=np.nan)
                x = model.replay(x, np.isnan(x))
                out = pdf[keep].copy()
                for i, c in enumerate(feats):
                    out[c] = x[:, i]
                yield out

        return src.mapInPandas(fill_wide, schema)


# ---- fitting ----------------------------------------------------------------------

def _gram_pass(base: DataFrame, feats: list, model: ChainedImputerModel, n_steps: int,
               target: int, shift: np.ndarray) -> tuple:
    """n, column sums and Gram matrix (shifted by ``shift``) of the rows
    observed in column ``target``, after replaying ``n_steps`` steps."""
    d = len(feats)

    def partial(batches):
        n = 0
        s = np.zeros(d)
        g = np.zeros((d, d))
        for pdf in batches:
            x = pdf[feats].to_numpy(dtype=float, na_value=np.nan)
            miss = np.isnan(x)
            x = model.replay(x, miss, n_steps)
            xs = x[~miss[:, target]] - shift
            n += xs.shape[0]
            s += xs.sum(axis=0)
            g += xs.T @ xs
        vals = np.concatenate([[n], s, g.reshape(-1)])
        yield pd.DataFrame({"i": np.arange(vals.size, dtype=np.int64), "v": vals})

    parts = base.mapInPandas(partial, "i long, v double")
    vals = np.zeros(1 + d + d * d)
    if base.rdd.getNumPartitions() * vals.size <= DIRECT_SUM_ENTRIES:
        # few partials: add them up on the driver (no shuffle stage)
        pdf = parts.toPandas()
        np.add.at(vals, pdf["i"].to_numpy(), pdf["v"].to_numpy())
    else:
        for r in parts.groupBy("i").agg(F.sum("v").alias("v")).collect():
            vals[r["i"]] = r["v"]
    return vals[0], vals[1:1 + d], vals[1 + d:].reshape(d, d)


def _change_pass(base: DataFrame, feats: list, model: ChainedImputerModel, before: int,
                 after: int) -> float:
    """Largest row-wise absolute change of the filled matrix between two
    points of the step sequence."""

    def partial(batches):
        worst = 0.0
        for pdf in batches:
            x = pdf[feats].to_numpy(dtype=float, na_value=np.nan)
            miss = np.isnan(x)
            a = model.replay(x.copy(), miss, before)
            b = model.replay(x.copy(), miss, after)
            if len(x):
                worst = max(worst, float(np.abs(b - a).sum(axis=1).max()))
        yield pd.DataFrame({"v": [worst]})

    return float(base.mapInPandas(partial, "v double").agg(F.max("v")).collect()[0][0] or 0.0)


def fit_chained_imputer(df: DataFrame, features: list, max_rounds: int = 10,
                        tol: float = 1e-3) -> ChainedImputerModel:
    """Fit the chained imputer on ``df``'s ``features`` (NULL = missing)."""
    aggs = []
    for c in features:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.count(F.when(x.isNull(), 1)).alias(f"n_{c}"),
                 F.max(F.abs(x)).alias(f"a_{c}")]
    stats = df.agg(*aggs).collect()[0]
    feats = [c for c in features if stats[f"m_{c}"] is not None]   # drop all-missing
    means = [float(stats[f"m_{c}"]) for c in feats]
    model = ChainedImputerModel(features=feats, means=means)
    d = len(feats)
    order = sorted([i for i, c in enumerate(feats) if stats[f"n_{c}"] > 0],
                   key=lambda i: (stats[f"n_{feats[i]}"], i))
    if not order:
        return model
    largest = max(float(stats[f"a_{c}"] or 0.0) for c in feats)
    n_rows = df.count()
    base = right_sized(df.select(*[F.col(c).cast("double").alias(c) for c in feats]),
                       n_rows).persist()
    shift = np.asarray(means)
    try:
        for rnd in range(max_rounds):
            start = len(model.steps)
            for j in order:
                n, s, g = _gram_pass(base, feats, model, len(model.steps), j, shift)
                mu = s / n if n else np.zeros(d)
                cen = g - n * np.outer(mu, mu)
                others = [k for k in range(d) if k != j]
                coef_o, icpt = bayesian_ridge_from_gram(
                    n, mu[others] + shift[others], mu[j] + shift[j],
                    cen[np.ix_(others, others)], cen[others, j], cen[j, j])
                coef = np.zeros(d)
                coef[others] = coef_o
                model.steps.append((j, coef, icpt))
            model.rounds = rnd + 1
            change = _change_pass(base, feats, model, start, len(model.steps))
            if change < tol * largest:
                break
    finally:
        base.unpersist()
    return model
