"""Golden metrics: the published confusion counts must give the published
ratios, and AUC must equal a brute-force pair count."""

import itertools

import numpy as np
import pytest

from wardflow.plans.evaluation import (best_model, classification_metrics, confusion_counts, leaderboard,
                                       roc_auc, roc_curve_points, score_bucket)

# Published hold-out results: (tp, fn, tn, fp) and
# (sensitivity, specificity, ppv, npv, accuracy), one row per model.
PUBLISHED = [
    ((70, 35, 119, 20), (0.6666666666666666, 0.8561151079136691, 0.7777777777777778, 0.7727272727272727, 0.7745901639344263)),
    ((61, 44, 114, 25), (0.580952380952381, 0.8201438848920863, 0.7093023255813954, 0.7215189873417721, 0.7172131147540983)),
    ((73, 32, 116, 23), (0.6952380952380952, 0.8345323741007195, 0.7604166666666666, 0.7837837837837838, 0.7745901639344263)),
    ((65, 40, 119, 20), (0.6190476190476191, 0.8561151079136691, 0.7647058823529411, 0.7484276729559748, 0.7540983606557377)),
    ((68, 37, 116, 23), (0.6476190476190476, 0.8345323741007195, 0.7472527472527473, 0.7581699346405228, 0.7540983606557377)),
    ((73, 32, 115, 24), (0.6952380952380952, 0.8273381294964028, 0.7525773195876289, 0.782312925170068, 0.7704918032786885)),
    ((62, 43, 108, 31), (0.5904761904761905, 0.7769784172661871, 0.6666666666666666, 0.7152317880794702, 0.6967213114754098)),
    ((58, 47, 103, 36), (0.5523809523809524, 0.7410071942446043, 0.6170212765957447, 0.6866666666666666, 0.6598360655737705)),
    ((102, 3, 3, 136), (0.9714285714285714, 0.02158273381294964, 0.42857142857142855, 0.5, 0.430327868852459)),
    ((39, 66, 111, 28), (0.37142857142857144, 0.7985611510791367, 0.582089552238806, 0.6271186440677966, 0.6147540983606558)),
]


def _rows(model, tp, fn, tn, fp):
    out, i = [], 0
    for pred, y, n in ((1, 1, tp), (0, 1, fn), (0, 0, tn), (1, 0, fp)):
        for _ in range(n):
            i += 1
            out.append((model, i, 0.5, pred, y))
    return out


def test_published_ratios(spark):
    rows = []
    for k, (counts, _) in enumerate(PUBLISHED):
        rows += _rows(f"m{k}", *counts)
    df = spark.createDataFrame(rows, "model string, stay_id long, score double, predicted int, outcome int")
    got = {r["model"]: r for r in classification_metrics(confusion_counts(df)).collect()}
    for k, (_, ratios) in enumerate(PUBLISHED):
        r = got[f"m{k}"]
        assert [r["sensitivity"], r["specificity"], r["ppv"], r["npv"], r["accuracy"]] == \
            pytest.approx(list(ratios), abs=1e-12)


def test_auc_equals_pair_count_and_roc_laws(spark):
    rng = np.random.default_rng(7)
    y = rng.integers(0, 2, 300)
    s = np.round(rng.random(300) * 0.5 + y * 0.3, 2)     # many ties
    df = spark.createDataFrame([("m", i, float(s[i]), 0, int(y[i])) for i in range(300)],
                               "model string, stay_id long, score double, predicted int, outcome int")
    pos, neg = s[y == 1], s[y == 0]
    pairs = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    assert roc_auc(df).first()["auc"] == pytest.approx(pairs / (len(pos) * len(neg)), abs=1e-12)
    pts = roc_curve_points(df).orderBy("point_no").collect()
    assert pts[0]["threshold"] == float("inf") and pts[0]["fpr"] == 0 and pts[0]["tpr"] == 0
    assert pts[-1]["fpr"] == 1 and pts[-1]["tpr"] == 1
    assert all(a["fpr"] <= b["fpr"] and a["tpr"] <= b["tpr"] for a, b in zip(pts, pts[1:]))


def test_crowded_scores_spread_over_ordered_buckets(spark):
    rng = np.random.default_rng(8)
    tiny = 10.0 ** rng.uniform(-12, -1, 4000)
    scores = np.sort(np.concatenate([tiny, 1 - tiny, rng.random(2000), [0.0, 1.0, 0.5]]))
    df = spark.createDataFrame([(float(x),) for x in scores], "score double").withColumn("bucket", score_bucket("score"))
    buckets = [r["bucket"] for r in df.orderBy("score").collect()]
    assert buckets == sorted(buckets)
    assert max(np.unique(buckets, return_counts=True)[1]) < len(scores) / 100


def test_best_model_has_the_highest_auc(spark):
    rows = [(m, i, s, int(s >= 0.5), y) for m, scores in {"a": (0.9, 0.2, 0.6), "b": (0.1, 0.2, 0.9), "c": (0.9, 0.1, 0.8)}.items()
            for i, (s, y) in enumerate(zip(scores, (1, 0, 1)))]
    board = leaderboard(spark.createDataFrame(rows, "model string, stay_id long, score double, predicted int, outcome int"))
    assert [tuple(r) for r in best_model(board).collect()] == [("a", 1.0)]
