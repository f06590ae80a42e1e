"""Classifiers on a planted signal, and small exact oracles."""

import threading

import numpy as np
import pytest

from wardflow.models import classifiers as M
from wardflow.models.boosting import BoostParams, fit_boosted, score_frame
from wardflow.plans.evaluation import roc_auc

FEATS = ["f0", "f1", "f2", "f3"]


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(42)
    n = 400
    X = rng.normal(size=(n, 4))
    y = (X[:, 0] + 0.7 * X[:, 1] + rng.normal(scale=0.5, size=n) > 0).astype(int)
    rows = [(i, int(y[i]), *map(float, X[i]), "test" if i % 4 == 0 else "train") for i in range(n)]
    df = spark.createDataFrame(rows, "stay_id long, aki_outcome int, f0 double, f1 double, "
                                     "f2 double, f3 double, part string").persist()
    return df.filter("part = 'train'"), df.filter("part = 'test'"), X, y


def _auc(scored):
    return roc_auc(scored.withColumnRenamed("aki_outcome", "outcome").withColumn(
        "model", __import__("pyspark.sql.functions", fromlist=["lit"]).lit("m"))).first()["auc"]


def test_models_find_planted_signal(planted):
    train, test, _, _ = planted
    label = "aki_outcome"
    scored = {
        "logistic": M.mllib_scores(M.fit_logistic(train, FEATS, label), test, FEATS, label),
        "forest": M.mllib_scores(M.fit_random_forest(train, FEATS, label, n_trees=20), test, FEATS, label),
        "nb": M.gaussian_nb_scores(M.fit_gaussian_nb(train, FEATS, label), test, FEATS, label),
        "knn": M.knn_scores(train, test, FEATS, label),
        "aknn": M.approx_knn_scores(train, test, FEATS, label),
        "svm": M.RandomFeatureSvm(FEATS, label, n_components=100).fit(train).scores(test),
    }
    boosters = fit_boosted(train, FEATS, label, [
        BoostParams(n_trees=20, max_depth=3, gain="count"),
        BoostParams(n_trees=20, max_depth=3, gain="hessian", init="zero", reg_lambda=1.0,
                    min_hessian_leaf=1.0),
        BoostParams(n_trees=20, max_depth=3, gain="hessian", min_rows_leaf=20, max_leaves=31)])
    for i, b in enumerate(boosters):
        scored[f"boost{i}"] = M._finish(score_frame(test, [b], ["stay_id", label], names=["score"]), label)
    for name, s in scored.items():
        assert _auc(s) > 0.8, name
        assert s.count() == test.count(), name
    vote = M.soft_vote([scored["logistic"], scored["boost0"], scored["boost1"]], label)
    v = {r["stay_id"]: r["score"] for r in vote.collect()}
    members = [{r["stay_id"]: r["score"] for r in scored[k].collect()}
               for k in ("logistic", "boost0", "boost1")]
    for key, val in v.items():
        assert val == pytest.approx(sum(m[key] for m in members) / 3, abs=1e-12)


def test_svm_fits_its_folds_side_by_side(planted, monkeypatch):
    train, test, _, _ = planted
    together, fit = threading.Barrier(3), M.RandomFeatureSvm._svc

    def waiting(self, rows):
        together.wait(timeout=60)  # fails unless all three fits have begun
        return fit(self, rows)

    monkeypatch.setattr(M.RandomFeatureSvm, "_svc", waiting)
    folds = train.selectExpr("stay_id", "cast(stay_id % 2 as int) as fold")
    scored = M.RandomFeatureSvm(FEATS, "aki_outcome", n_components=100).fit(train, folds).scores(test)
    assert _auc(scored) > 0.8


def test_knn_matches_brute_force(planted):
    train, test, X, y = planted
    got = {r["stay_id"]: r["score"] for r in
           M.knn_scores(train, test, FEATS, "aki_outcome", block_rows=64).collect()}
    tr = np.array([i for i in range(len(y)) if i % 4])
    for i in range(0, len(y), 4):
        d = ((X[tr] - X[i]) ** 2).sum(1)
        nearest = tr[np.lexsort((tr, d))[:5]]
        assert got[i] == pytest.approx(y[nearest].mean())


def test_naive_bayes_matches_numpy(planted):
    train, test, X, y = planted
    tr = np.array([i for i in range(len(y)) if i % 4])
    eps = 1e-9 * X[tr].var(0).max()
    ll = {}
    for c in (0, 1):
        rows = tr[y[tr] == c]
        mu, var = X[rows].mean(0), X[rows].var(0) + eps
        ll[c] = np.log(len(rows) / len(tr)) - 0.5 * np.log(2 * np.pi * var).sum() \
            - ((X[:, None, :] - mu) ** 2 / (2 * var)).sum(-1)[:, 0]
    want = 1 / (1 + np.exp(ll[0] - ll[1]))
    got = M.gaussian_nb_scores(M.fit_gaussian_nb(train, FEATS, "aki_outcome"), test, FEATS, "aki_outcome")
    for r in got.collect():
        assert r["score"] == pytest.approx(want[r["stay_id"]], abs=1e-9)


def test_single_stump_matches_newton_formula(spark):
    # One feature, one split: leaf weights are -G / (H + lambda) from p = 0.5.
    rows = [(i, int(i >= 6), float(i)) for i in range(10)]
    df = spark.createDataFrame(rows, "stay_id long, aki_outcome int, f0 double")
    m = fit_boosted(df, ["f0"], "aki_outcome", [BoostParams(
        n_trees=1, max_depth=1, learning_rate=1.0, gain="hessian", init="zero", reg_lambda=1.0)])[0]
    tree = m.trees[0]
    assert tree.feature[0] == 0
    g_left, h_left = 6 * 0.5, 6 * 0.25          # rows 0..5, label 0
    g_right, h_right = 4 * -0.5, 4 * 0.25       # rows 6..9, label 1
    assert tree.value[tree.left[0]] == pytest.approx(-g_left / (h_left + 1))
    assert tree.value[tree.right[0]] == pytest.approx(-g_right / (h_right + 1))
    imp = m.feature_importances()
    assert imp.tolist() == [1.0]


def test_growth_in_tasks_and_in_passes_agree(planted, monkeypatch):
    """Boosters grown whole in a task, in passes summed on the driver, and in passes searched on executors have the same trees."""
    from wardflow.models import boosting as B

    train, _, _, _ = planted
    ps = [BoostParams(n_trees=3, max_depth=3, gain="count"),
          BoostParams(n_trees=3, max_depth=3, gain="hessian", init="zero", reg_lambda=1.0,
                      min_hessian_leaf=1.0),
          BoostParams(n_trees=3, max_depth=4, gain="hessian", min_rows_leaf=20, max_leaves=6)]
    in_tasks = fit_boosted(train, FEATS, "aki_outcome", ps)
    monkeypatch.setattr(B, "TASK_ROWS", 0)
    monkeypatch.setattr(B, "right_sized", lambda df, n: df.repartition(3))
    on_driver = fit_boosted(train, FEATS, "aki_outcome", ps)
    monkeypatch.setattr(B, "DIRECT_SUM_ENTRIES", 0)
    on_executors = fit_boosted(train, FEATS, "aki_outcome", ps)
    for other in (on_driver, on_executors):
        for a, b in zip(in_tasks, other):
            assert np.allclose(a.gains, b.gains)
            for ta, tb in zip(a.trees, b.trees):
                assert ta.feature == tb.feature and ta.threshold == tb.threshold
                assert np.allclose(ta.value, tb.value)
