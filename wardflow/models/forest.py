"""Random forest whose trees are grown to pure leaves, each whole in a task of its own.

A tree needs all rows of its bootstrap sample, but as one byte a feature: the training rows
travel packed, about 50 MB for a million stays. The trees stay in a stage table, and scoring
deals pairs of a tree and a block of rows to the tasks, so neither trees nor rows reach the driver."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.models.boosting import BoostParams, _binned, _prepared, _row_bins, in_one_task_each
from wardflow.session import checkpoint_root

#: Up to as many training rows, a tree is grown in one task.
TREE_ROWS = 1_000_000
#: Rows that are scored together by one tree.
SCORED_ROWS = 100_000
#: A node's feature (-1 in a leaf), the last bin that goes left, its left child (the right one follows) and its class-1 share.
NODE = np.dtype([("feature", np.int16), ("bin", np.int16), ("left", np.int32), ("share", np.float64)])


def best_splits(slot: np.ndarray, n_nodes: int, bins: np.ndarray, w: np.ndarray, p: np.ndarray, choice: np.ndarray, tries: int):
    """For each node the feature (-1: none), bin and impurity decrease of its best split by Gini impurity.

    ``slot`` has each row's node, ``w`` its weight, ``p`` its weight if it is of class 1. The first ``tries`` features of
    a node's ``choice`` compete; where all of them are constant, the next one that is not is taken."""
    feature, cut, gain = np.full(n_nodes, -1), np.zeros(n_nodes, int), np.full(n_nodes, -np.inf)
    if not n_nodes:
        return feature, cut, gain
    totals, ones = np.bincount(slot, w, n_nodes), np.bincount(slot, p, n_nodes)
    base = (ones ** 2 + (totals - ones) ** 2) / totals
    rows = np.arange(len(slot))
    for t in range(choice.shape[1]):
        if t >= tries:
            rows = rows[feature[slot[rows]] < 0]
            if not len(rows):
                break
        s = slot[rows]
        cell = s.astype(np.int64) << 16 | bins[rows, choice[s, t]]
        order = np.argsort(cell, kind="stable")
        cell = cell[order]
        last = np.flatnonzero(np.r_[cell[1:] != cell[:-1], True])  # of each node and bin
        node, b = cell[last] >> 16, cell[last] & 0xFFFF
        wl, pl = np.cumsum(w[rows[order]])[last], np.cumsum(p[rows[order]])[last]
        first = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
        before = np.repeat(first, np.diff(np.r_[first, len(node)]))
        wl, pl = wl - np.r_[0.0, wl][before], pl - np.r_[0.0, pl][before]
        wr, pr = totals[node] - wl, ones[node] - pl
        inside = np.r_[node[1:] == node[:-1], False]
        with np.errstate(divide="ignore", invalid="ignore"):
            found = np.where(inside, (pl ** 2 + (wl - pl) ** 2) / wl + (pr ** 2 + (wr - pr) ** 2) / wr - base[node], -np.inf)
        top = np.maximum.reduceat(found, first)
        at = np.minimum.reduceat(np.where(found == np.repeat(top, np.diff(np.r_[first, len(node)])), np.arange(len(node)), len(node)), first)
        better = top > gain[node[first]]
        hit, at = node[first][better], at[better]
        feature[hit], cut[hit], gain[hit] = choice[hit, t], b[at], top[better]
    return feature, cut, np.maximum(gain, 0.0)


def grow_tree(bins: np.ndarray, y: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of a tree on a bootstrap sample of the rows, and each feature's share of the impurity decrease."""
    n, d = bins.shape
    drawn = np.bincount(rng.integers(n, size=n), minlength=n)
    rows = np.flatnonzero(drawn)
    bins, w = bins[rows], drawn[rows].astype(float)
    p = w * y[rows]
    gains, levels, size = np.zeros(d), [], 1
    rows, slot, n_nodes = np.arange(len(w)), np.zeros(len(w), int), 1
    while n_nodes:
        totals, ones = np.bincount(slot, w[rows], n_nodes), np.bincount(slot, p[rows], n_nodes)
        level = np.zeros(n_nodes, NODE)
        level["feature"], level["share"] = -1, ones / totals
        mixed = np.flatnonzero((ones > 0) & (ones < totals))
        place = np.full(n_nodes, -1)
        place[mixed] = np.arange(len(mixed))
        rows, slot = rows[place[slot] >= 0], place[slot[place[slot] >= 0]]
        choice = rng.random((len(mixed), d)).argsort(1)
        feature, cut, gain = best_splits(slot, len(mixed), bins[rows], w[rows], p[rows], choice, max(1, int(math.sqrt(d))))
        split = np.flatnonzero(feature >= 0)
        np.add.at(gains, feature[split], gain[split])
        child = np.full(len(mixed), -1)
        child[split] = 2 * np.arange(len(split))
        level["feature"][mixed], level["bin"][mixed] = feature, cut
        level["left"][mixed] = size + child
        levels.append(level)
        kept = child[slot] >= 0
        rows, slot = rows[kept], slot[kept]
        slot = child[slot] + (bins[rows, feature[slot]] > cut[slot])
        n_nodes = 2 * len(split)
        size += n_nodes
    return np.concatenate(levels), gains / gains.sum() if gains.sum() > 0 else gains


def leaf_shares(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """The class-1 share of the leaf that each row reaches."""
    node, rows = np.zeros(len(bins), int), np.arange(len(bins))
    while len(rows):
        rows = rows[tree["feature"][node[rows]] >= 0]
        at = tree[node[rows]]
        node[rows] = at["left"] + (bins[rows, at["feature"]] > at["bin"])
    return tree["share"][node]


@dataclass
class RandomForest:
    features: list
    cuts: list
    n_bins: int
    trees: DataFrame  # model, nodes, gains

    def feature_importances(self) -> np.ndarray:
        """Each feature's mean share of the impurity decrease over the trees."""
        gains = np.sum([r["gains"] for r in self.trees.select("gains").collect()], axis=0)
        return gains / gains.sum() if gains.sum() > 0 else gains

    def scores(self, df: DataFrame, key: str) -> DataFrame:
        """``key`` and score, the mean of the leaves' class-1 shares."""
        d, n_bins = len(self.features), self.n_bins
        base = df.select(F.col(key).cast("long").alias("_k"), F.lit(0.0).alias("_y"), F.lit(0).alias("_fold"), F.array().cast("array<double>").alias("_m"),
                         *[F.col(c).cast("double").alias(c) for c in self.features])

        def pack(batches):
            for pdf in batches:
                for at in range(0, len(pdf), SCORED_ROWS):
                    part = pdf.iloc[at:at + SCORED_ROWS]
                    yield pd.DataFrame({"keys": [part["_k"].to_numpy(np.int64).tobytes()], "b": [b"".join(part["_b"])]})

        def score(batches):
            for pdf in batches:
                for r in pdf.itertuples(index=False):
                    yield pd.DataFrame({key: np.frombuffer(r.keys, np.int64), "model": r.model, "share": leaf_shares(np.frombuffer(r.nodes, NODE), _row_bins([r.b], d, n_bins))})

        blocks = _binned(base, self.features, self.cuts, n_bins).mapInPandas(pack, "keys binary, b binary")
        shares = self.trees.select("model", "nodes").crossJoin(blocks).mapInPandas(score, f"{key} long, model int, share double")
        # Added up in the order of the trees, so that the last digits never change.
        in_order = F.array_sort(F.collect_list(F.struct("model", "share")))
        return shares.groupBy(key).agg((F.aggregate(in_order, F.lit(0.0), lambda total, x: total + x["share"]) / F.count("model")).alias("score"))


def fit_forest(train: DataFrame, features: list, label: str, key: str, n_trees: int, seed: int) -> RandomForest | None:
    """A forest of ``n_trees`` trees; None if there are more rows than a task may hold."""
    base, models, n_rows, n_bins = _prepared(train, features, label, [BoostParams()], [None], None, key)
    if n_rows > TREE_ROWS:
        return None
    binned = _binned(base.withColumn("_m", F.array().cast("array<double>")), features, models[0].cuts, n_bins)

    def grow(model, bins, y, fold, keys):
        order = np.argsort(keys, kind="stable")  # the same sample however the rows arrive
        nodes, gains = grow_tree(bins[order], y[order], np.random.default_rng([seed, model]))
        yield pd.DataFrame({"model": [model], "nodes": [nodes.tobytes()], "gains": [gains.tolist()]})

    checkpoint_root(train.sparkSession)
    trees = in_one_task_each(binned, n_trees, len(features), n_bins, grow, "model int, nodes binary, gains array<double>").checkpoint()
    return RandomForest(list(features), models[0].cuts, n_bins, trees)
