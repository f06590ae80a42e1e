"""Split and fold sizes, and the chained imputer against a NumPy oracle."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardflow.plans.imputation import fit_chained_imputer
from wardflow.plans.preparation import split_sizes, stratified_folds, stratified_split


def test_split_sizes_rule():
    assert split_sizes({0: 34, 1: 21}) == {0: (23, 11), 1: (15, 6)}
    sizes = split_sizes({0: 139 + 325, 1: 105 + 245})
    assert sum(t for _, t in sizes.values()) == 245


def test_split_and_folds_are_exact_and_stable(spark):
    rows = [(i, int(i % 7 < 3)) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "stay_id long, aki_outcome int")
    a = stratified_split(df)
    b = stratified_split(df.repartition(5).orderBy(F.rand(3)))
    pa = {r["stay_id"]: r["part"] for r in a.collect()}
    assert pa == {r["stay_id"]: r["part"] for r in b.collect()}
    counts = a.groupBy("part", "aki_outcome").count().collect()
    got = {(r["part"], r["aki_outcome"]): r["count"] for r in counts}
    want = split_sizes({0: sum(1 for _, y in rows if y == 0), 1: sum(1 for _, y in rows if y == 1)})
    for c, (tr, te) in want.items():
        assert got[("train", c)] == tr and got[("test", c)] == te
    folds = stratified_folds(a.filter("part = 'train'").select("stay_id", "aki_outcome"))
    per = folds.groupBy("aki_outcome", "fold").count().collect()
    for c in (0, 1):
        n = [r["count"] for r in per if r["aki_outcome"] == c]
        assert max(n) - min(n) <= 1
    tot = [r["count"] for r in folds.groupBy("fold").count().collect()]
    assert max(tot) - min(tot) <= 1 and len(tot) == 5


def _ridge_oracle(X, y, max_iter=300, tol=1e-3):
    """Bayesian ridge by SVD of the centred design (evidence maximisation)."""
    xm, ym = X.mean(0), y.mean()
    Xc, yc = X - xm, y - ym
    n, d = Xc.shape
    alpha, lam = 1.0 / (np.var(yc) + np.finfo(float).eps), 1.0
    U, S, Vh = np.linalg.svd(Xc, full_matrices=False)
    ev = S ** 2
    xty = Xc.T @ yc
    old = None
    for it in range(max_iter):
        coef = Vh.T @ (Vh / (ev + lam / alpha)[:, None]) @ xty
        rmse = np.sum((yc - Xc @ coef) ** 2)
        gamma = np.sum(alpha * ev / (lam + alpha * ev))
        lam = (gamma + 2e-6) / (np.sum(coef ** 2) + 2e-6)
        alpha = (n - gamma + 2e-6) / (rmse + 2e-6)
        if it and np.sum(np.abs(old - coef)) < tol:
            break
        old = coef
    coef = Vh.T @ (Vh / (ev + lam / alpha)[:, None]) @ xty
    return coef, ym - xm @ coef


def _impute_oracle(X, rounds=10, tol=1e-3):
    miss = np.isnan(X)
    Xf = np.where(miss, np.nanmean(X, 0), X)
    order = sorted([j for j in range(X.shape[1]) if miss[:, j].any()],
                   key=lambda j: (miss[:, j].sum(), j))
    limit = tol * np.max(np.abs(X[~miss]))
    for _ in range(rounds):
        prev = Xf.copy()
        for j in order:
            others = [k for k in range(X.shape[1]) if k != j]
            obs = ~miss[:, j]
            coef, icpt = _ridge_oracle(Xf[obs][:, others], Xf[obs, j])
            Xf[miss[:, j], j] = Xf[miss[:, j]][:, others] @ coef + icpt
        if np.max(np.abs(Xf - prev).sum(1)) < limit:
            break
    return Xf


def test_chained_imputer_matches_numpy(spark):
    rng = np.random.default_rng(0)
    n = 300
    a = rng.normal(size=n)
    X = np.column_stack([a, 2 * a + rng.normal(scale=0.3, size=n), rng.normal(size=n),
                         a - rng.normal(scale=0.5, size=n)])
    X[rng.random((n, 4)) < np.array([0.1, 0.2, 0.0, 0.05])] = np.nan
    rows = [(i, *[None if np.isnan(v) else float(v) for v in X[i]]) for i in range(n)]
    df = spark.createDataFrame(rows, "stay_id long, a double, b double, c double, d double")
    model = fit_chained_imputer(df.repartition(3), ["a", "b", "c", "d"])
    got = model.transform(df, keep=["stay_id"]).toPandas().sort_values("stay_id")
    want = _impute_oracle(X)
    assert np.allclose(got[["a", "b", "c", "d"]].to_numpy(), want, atol=1e-8)
    obs = ~np.isnan(X)
    assert np.array_equal(got[["a", "b", "c", "d"]].to_numpy()[obs], X[obs])
    long = model.transform(df, keep=["stay_id"], long=True)
    assert long.filter(F.isnan("value") | F.col("value").isNull()).count() == 0
    assert long.filter("imputed").count() == int((~obs).sum())
