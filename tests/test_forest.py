"""Trees grown in tasks: pure leaves, the planted feature found, and the same forest however the rows arrive. Rows are made up."""

import tracemalloc

import numpy as np

from wardflow.models import boosting
from wardflow.models.forest import NODE, fit_forest, grow_tree, leaf_shares
from wardflow.operators.joins import right_sized


def test_tree_separates_different_rows():
    rng = np.random.default_rng(3)
    bins, y = rng.integers(0, 40, (500, 6)).astype(np.uint8), rng.integers(0, 2, 500).astype(float)
    tree, gains = grow_tree(bins, y, np.random.default_rng(5))
    assert tree.dtype == NODE and set(tree["share"][tree["feature"] < 0]) == {0.0, 1.0}
    drawn = np.unique(np.random.default_rng(5).integers(500, size=500))
    assert (leaf_shares(tree, bins[drawn]) == y[drawn]).all()
    assert abs(gains.sum() - 1) < 1e-12


def test_constant_features_do_not_stop_a_tree():
    bins = np.zeros((60, 9), np.uint8)
    bins[:, 8] = np.arange(60)
    y = (np.arange(60) % 2).astype(float)
    tree, gains = grow_tree(bins, y, np.random.default_rng(1))
    assert gains[8] == 1 and set(tree["share"][tree["feature"] < 0]) == {0.0, 1.0}


def test_forest_does_not_depend_on_partitions(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(600, 4))
    rows = spark.createDataFrame([(i, int(r[2] > 0), *map(float, r)) for i, r in enumerate(x)], "stay_id long, y int, a double, b double, c double, d double")
    found = []
    for n in (1, 5):
        data = rows.repartition(n)
        forest = fit_forest(data.filter("stay_id < 400"), ["a", "b", "c", "d"], "y", "stay_id", 20, 42)
        assert forest.feature_importances().argmax() == 2
        found.append({r["stay_id"]: r["score"] for r in forest.scores(data.filter("stay_id >= 400"), "stay_id").collect()})
    assert found[0] == found[1] and sorted(found[0]) == list(range(400, 600))
    assert np.mean([(score > 0.5) == (x[i, 2] > 0) for i, score in found[0].items()]) > 0.9


def test_rows_of_iterative_fits_are_spread(spark):
    assert right_sized(spark.range(0, 90_000, 1, 40), 90_000).rdd.getNumPartitions() == 9


def test_boosters_on_many_rows_grow_in_tasks(spark, monkeypatch):
    monkeypatch.setattr(boosting, "_histogram_pass", None)  # a pass over all partitions for each level of each tree
    rows = spark.range(60_000).selectExpr("int(id % 7 > 3) y", "double(id % 7) a", "double(id % 11) b")
    model = boosting.fit_boosted(rows, ["a", "b"], "y", [boosting.BoostParams(n_trees=2, max_depth=2)])[0]
    assert [(t.feature[0], t.threshold[0]) for t in model.trees] == [(0, 3), (0, 3)]


def test_growing_a_booster_needs_little_beyond_its_rows():
    rng = np.random.default_rng(2)
    bins = rng.integers(0, 200, (100_000, 20)).astype(np.uint8)
    y = (bins[:, 4] > 120).astype(float)
    tracemalloc.start()
    tree, gains = next(boosting.grow_booster(bins, y, boosting.BoostParams(), 0.0))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (tree.feature[0], tree.threshold[0], gains.argmax()) == (4, 120, 4)
    assert most < 10 * bins.nbytes
