"""Model jobs: each fits on the training part of the prepared, standardised
study table and scores the test part. Fitted models are kept on the Study,
so ensembles, importances and comparisons reuse them instead of refitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.jobs.study import Study, study_for
from wardflow.models import classifiers as M
from wardflow.models.boosting import BoostParams, fit_boosted, score_frame
from wardflow.models.forest import RandomForest, fit_forest
from wardflow.models.risk_model import RiskModel, fit_risk_model
from wardflow.models.tuning import GRID, cross_validate_grid
from wardflow.plans import evaluation as E
from wardflow.session import results_root, work_dir
from wardflow.sources.csv import write_single_csv
from wardflow.sources.results import ResultStore

# The four boosted models, grown together in shared passes.
BOOSTERS = {
    "gbm_default": BoostParams(n_trees=100, max_depth=3, learning_rate=0.1, gain="count",
                               init="prior"),
    "gbm_shallow": BoostParams(n_trees=50, max_depth=2, learning_rate=0.1, gain="count",
                               init="prior", min_rows_leaf=10),
    "newton_boost": BoostParams(n_trees=100, max_depth=3, learning_rate=0.1, gain="hessian",
                                init="zero", reg_lambda=1.0, min_hessian_leaf=1.0, max_bins=256),
    "leafwise_boost": BoostParams(n_trees=100, max_depth=3, learning_rate=0.1, gain="hessian",
                                  init="prior", reg_lambda=0.0, min_rows_leaf=20,
                                  min_hessian_leaf=1e-3, max_leaves=31, max_bins=255),
}

MODEL_NAMES = ["logistic", "random_forest", "gbm_default", "gbm_shallow", "svm_rbf", "knn",
               "naive_bayes", "newton_boost", "leafwise_boost", "soft_vote"]


def _parts(s: Study):
    mi = s.model_input
    return mi.filter("part = 'train'"), mi.filter("part = 'test'"), s.model_features, s.preset.label


def _cached(s: Study, name: str, build):
    if name not in s.fitted:
        s.fitted[name] = build()
    return s.fitted[name]


def _boosters(s: Study) -> dict:
    def build():
        train, _, feats, label = _parts(s)
        fitted = fit_boosted(train, feats, label, list(BOOSTERS.values()))
        return dict(zip(BOOSTERS, fitted))
    return _cached(s, "boosters", build)


def _forest(s: Study):
    """The random forest; MLlib's where the training rows do not fit into a task."""
    def build():
        train, _, feats, label = _parts(s)
        return fit_forest(train, feats, label, "stay_id", 100, 42) or M.fit_random_forest(train, feats, label)
    return _cached(s, "rf", build)


def _booster_scores(s: Study, name: str) -> DataFrame:
    def build():
        _, test, _, label = _parts(s)
        scored = score_frame(test, [_boosters(s)[name]], ["stay_id", label], names=["score"])
        return M._finish(scored, label).persist()
    return _cached(s, f"scores_{name}", build)


def _scores(s: Study, name: str) -> DataFrame:
    if name in BOOSTERS:
        return _booster_scores(s, name)
    train, test, feats, label = _parts(s)

    def build():
        if name == "logistic":
            out = M.mllib_scores(M.fit_logistic(train, feats, label), test, feats, label)
        elif name == "random_forest":
            forest = _forest(s)
            if isinstance(forest, RandomForest):
                out = M._finish(test.select("stay_id", label).join(forest.scores(test, "stay_id"), "stay_id"), label)
            else:
                out = M.mllib_scores(forest, test, feats, label)
        elif name == "naive_bayes":
            out = M.gaussian_nb_scores(M.fit_gaussian_nb(train, feats, label), test, feats, label)
        elif name == "knn":
            out = M.knn_scores(train, test, feats, label)
        elif name == "approx_knn":
            out = M.approx_knn_scores(train, test, feats, label)
        elif name == "svm_rbf":
            out = M.RandomFeatureSvm(feats, label).fit(train, s.folds).scores(test)
        elif name == "soft_vote":
            out = M.soft_vote([_scores(s, m) for m in ("logistic", "gbm_shallow", "newton_boost")],
                              label)
        else:
            raise KeyError(name)
        return out.persist()
    return _cached(s, f"scores_{name}", build)


def logistic_regression_model(spark: SparkSession, root: str) -> DataFrame:
    """L2 logistic regression (C = 1, 1000 iterations): test-stay scores."""
    return _scores(study_for(spark, root), "logistic")


def random_forest_model(spark: SparkSession, root: str) -> DataFrame:
    """100-tree random forest: test-stay scores."""
    return _scores(study_for(spark, root), "random_forest")


def gradient_boosting_model(spark: SparkSession, root: str) -> DataFrame:
    """Gradient boosting, 100 trees of depth 3, rate 0.1: test-stay scores."""
    return _scores(study_for(spark, root), "gbm_default")


def shallow_boosting_model(spark: SparkSession, root: str) -> DataFrame:
    """Shallow gradient boosting (50 trees, depth 2, leaves >= 10 rows)."""
    return _scores(study_for(spark, root), "gbm_shallow")


def kernel_svm_model(spark: SparkSession, root: str) -> DataFrame:
    """RBF-kernel SVM (random Fourier features) with Platt probabilities."""
    return _scores(study_for(spark, root), "svm_rbf")


def knn_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Exact 5-nearest-neighbour vote over the whole training set."""
    return _scores(study_for(spark, root), "knn")


def approx_knn_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5-nearest-neighbour vote among random-projection bucket mates."""
    return _scores(study_for(spark, root), "approx_knn")


def gaussian_nb_model(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian naive Bayes: test-stay posteriors."""
    return _scores(study_for(spark, root), "naive_bayes")


def newton_boosting_model(spark: SparkSession, root: str) -> DataFrame:
    """Second-order boosting (100 trees, depth 3, rate 0.1, L2 1)."""
    return _scores(study_for(spark, root), "newton_boost")


def leafwise_boosting_model(spark: SparkSession, root: str) -> DataFrame:
    """Leaf-wise boosting (100 trees, depth 3, rate 0.1, leaves >= 20 rows)."""
    return _scores(study_for(spark, root), "leafwise_boost")


def soft_vote_ensemble(spark: SparkSession, root: str) -> DataFrame:
    """Mean probability of logistic, shallow and second-order boosting."""
    return _scores(study_for(spark, root), "soft_vote")


def _importances(s: Study) -> DataFrame:
    spark = s.spark
    feats = s.model_features
    rows = []
    rf = _forest(s)
    importances = rf.feature_importances() if isinstance(rf, RandomForest) else rf.featureImportances.toArray()
    for f, v in zip(feats, importances.tolist()):
        rows.append(("random_forest", f, float(v)))
    for name in ("gbm_default", "gbm_shallow"):
        for f, v in zip(feats, _boosters(s)[name].feature_importances().tolist()):
            rows.append((name, f, float(v)))
    df = spark.createDataFrame(rows, "model string, feature string, importance double")
    w = Window.partitionBy("model").orderBy(F.col("importance").desc(), "feature")
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def feature_importances(spark: SparkSession, root: str) -> DataFrame:
    """Normalised impurity importances of the forest and both GBMs, ranked."""
    return _importances(study_for(spark, root))


def top_features(spark: SparkSession, root: str) -> DataFrame:
    """Fifteen most important features of each tree ensemble."""
    imp = _importances(study_for(spark, root))
    return imp.filter(F.col("rank") <= 15).select("model", "rank", "feature", "importance")


def _scored_union(s: Study, names: list) -> DataFrame:
    label = s.preset.label
    parts = [_scores(s, n).select(F.lit(n).alias("model"), "stay_id", "score", "predicted",
                                  F.col(label).alias("outcome")) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _write_roc(s: Study, scored: DataFrame, name: str) -> str:
    path = work_dir(s.spark, name)
    E.roc_curve_points(scored).write.parquet(path)
    s.outputs[name] = path
    return path


def _write_report(s: Study, report: DataFrame, name: str) -> str:
    """Store a result table; ``s.outputs`` tells where."""
    path = work_dir(s.spark, name)
    report.write.parquet(path)
    s.outputs[name] = path
    return path


def train_model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """All ten models on one split: the five ratios and AUC, best AUC first."""
    s = study_for(spark, root)
    board = E.leaderboard(_scored_union(s, MODEL_NAMES))
    return s.spark.read.schema(board.schema).parquet(_write_report(s, board, "model_leaderboard")).orderBy(
        F.col("auc").desc(), "model")


def compare_baseline_models(spark: SparkSession, root: str) -> DataFrame:
    """Six baselines compared by AUC, accuracy, sensitivity, specificity."""
    s = study_for(spark, root)
    names = ["logistic", "random_forest", "gbm_default", "svm_rbf", "knn", "naive_bayes"]
    scored = _scored_union(s, names)
    _write_roc(s, scored, "baseline_roc_points")
    m = E.classification_metrics(E.confusion_counts(scored), zero_value=None)
    a = E.roc_auc(scored).select("model", "auc")
    board = m.join(a, "model").select("model", "auc", "accuracy", "sensitivity", "specificity") \
        .orderBy(F.col("auc").desc(), "model")
    top = board.first()
    if top is not None and top["model"] in ("random_forest", "gbm_default"):
        imp = _importances(s).filter(F.col("model") == top["model"]).orderBy("rank")
        path = work_dir(spark, "baseline_winner_importances")
        imp.coalesce(1).write.parquet(path)
        s.outputs["baseline_winner_importances"] = path
    return board


def compare_boosting_and_voting(spark: SparkSession, root: str) -> DataFrame:
    """AUC of logistic, shallow, second-order and leaf-wise boosting, and
    their soft vote."""
    s = study_for(spark, root)
    names = ["logistic", "gbm_shallow", "newton_boost", "leafwise_boost", "soft_vote"]
    scored = _scored_union(s, names)
    _write_roc(s, scored, "boosting_roc_points")
    return E.roc_auc(scored).select("model", "auc")


def replicate_paper_gbm(spark: SparkSession, root: str) -> DataFrame:
    """The published shallow GBM: top-15 features; metrics and ROC points are
    written beside the run."""
    s = study_for(spark, root)
    scored = _scored_union(s, ["gbm_shallow"])
    _write_roc(s, scored, "paper_gbm_roc_points")
    _write_report(s, E.leaderboard(scored), "paper_gbm_metrics")
    imp = _importances(s).filter(F.col("model") == "gbm_shallow")
    return imp.filter(F.col("rank") <= 15).select("rank", "feature", "importance")


def _tuned(s: Study) -> tuple[DataFrame, dict]:
    """All settings with their mean AUC and rank, and the best one (first in grid order on a tie) with its AUC on the
    test stays after a fit on all training rows; empty without any AUC."""
    def build():
        train, test, feats, label = _parts(s)
        folded = train.join(s.folds.select("stay_id", "fold"), "stay_id")
        per_setting = cross_validate_grid(folded, feats, label, "fold", GRID)
        w = Window.orderBy(F.col("mean_auc").desc())  # one row per setting
        ranked = per_setting.withColumn("rank", F.rank().over(w).cast("int")).select(*GRID, "mean_auc", "rank").persist()
        first = ranked.filter("rank = 1 and mean_auc is not null").orderBy(*GRID).first()
        if first is None:
            return ranked, {}
        model = fit_boosted(train, feats, label, [BoostParams(
            n_trees=first["n_trees"], max_depth=first["max_depth"], learning_rate=first["learning_rate"],
            gain="count", init="prior", min_rows_leaf=first["min_leaf"])])[0]
        scored = score_frame(test, [model], ["stay_id", label], names=["score"])
        auc = E.roc_auc(scored.withColumn("model", F.lit("gbm_tuned")).withColumnRenamed(label, "outcome")).first()
        best = {**{x: float(first[x]) for x in GRID}, "cv_auc": first["mean_auc"], "test_auc": auc and auc["auc"]}
        return ranked, best
    return _cached(s, "tuned", build)


def tune_gbm_grid(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold grid search of gradient boosting over 192 settings; the best
    setting is refitted on all training rows and its test AUC recorded."""
    s = study_for(spark, root)
    ranked, best = _tuned(s)
    if best:
        _write_report(s, long_report(s, "tuning", {"gbm_tuned": best}), "tuned_gbm")
    return ranked


REPORT = "report string, model string, metric string, value double"


def long_report(s: Study, report: str, values: dict[str, dict]) -> DataFrame:
    """One row per model and metric."""
    return s.spark.createDataFrame([(report, model, metric, value) for model, metrics in values.items() for metric, value in metrics.items()], REPORT)


def store_study_results(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Run the whole modelling study and store its results as the tables model_leaderboard (also as a headed CSV file,
    best AUC first), published_model and best_setting below ``folder``. A rerun replaces them.

    Returns the stored rows: report, model, metric, value. The default folder belongs to ``root`` and is the same in
    every session that names a shared folder."""
    s = study_for(spark, root)
    store = ResultStore(spark, folder or f"{results_root(spark)}/study-{s.suffix}")
    board = E.leaderboard(_scored_union(s, MODEL_NAMES)).persist()  # ten rows
    rows = {r["model"]: {k: v for k, v in r.asDict().items() if k != "model"} for r in board.collect()}
    store.replace("model_leaderboard", long_report(s, "leaderboard", rows))
    path = store.new_folder("model_leaderboard_csv")
    store.note("model_leaderboard_csv", write_single_csv(board, path, [F.col("auc").desc_nulls_last(), F.col("model")]))
    published = rows.get("gbm_shallow", {})
    store.replace("published_model", long_report(s, "published", {"gbm_shallow": {x: published[x] for x in ("auc", "accuracy", "sensitivity", "specificity") if x in published}}))
    store.replace("best_setting", long_report(s, "tuning", {"gbm_tuned": _tuned(s)[1]}))
    return store.read("model_leaderboard").unionByName(store.read("published_model")).unionByName(store.read("best_setting"))


def fit_study_model(s: Study, train: DataFrame) -> RiskModel:
    """Preparation and the published shallow model, fitted on the given rows of the feature table alone."""
    p = s.preset
    return fit_risk_model(train, p.text_columns, p.candidate_features, p.label, BOOSTERS["gbm_shallow"], p.sparse_threshold)


def stored_risk_model(s: Study) -> str:
    """Folder of the risk model fitted on the training stays; written when first asked for."""
    if "risk_model" not in s.outputs:
        train = s.features.join(s.split.filter("part = 'train'").select("stay_id"), "stay_id", "left_semi")
        path = work_dir(s.spark, "risk_model")
        fit_study_model(s, train).save(s.spark, path)
        s.outputs["risk_model"] = path
    return s.outputs["risk_model"]


def score_new_stays(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the test stays by a stored model that was fitted, preparation included, without them."""
    s = study_for(spark, root)
    new = s.features.join(s.split.filter("part = 'test'").select("stay_id"), "stay_id", "left_semi")
    return RiskModel.load(spark, stored_risk_model(s)).score(new, ["stay_id", s.preset.label])
