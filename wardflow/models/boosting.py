"""Histogram gradient boosting on Spark, for binary log loss.

Each tree level is one distributed pass: every partition computes, with
NumPy, the sums of gradients G, hessians H and row counts C per (model, node,
feature, bin) for its rows, and Spark adds them up (a partial + final hash
aggregate). The driver receives only these histograms, whose size is bounded
by models x nodes x features x bins, chooses the splits, and broadcasts the
grown trees in the next pass. Features are binned once; row margins live in an array column that is
refreshed after every tree, with the lineage cut by a reliable checkpoint
every few trees. Where all training rows fit into one task (``TASK_ROWS``), each booster is grown
whole in a task of its own instead (``tree_growth``), in a single pass for all of them.

Several boosters (different settings or training folds) are grown in the
same passes. Variants are expressed by parameters:

* ``gain='count'``: split on the variance reduction of the residuals and set
  leaves by one Newton step (classic gradient boosting, prior log-odds start).
* ``gain='hessian'``: split on G^2 / (H + lambda) with a minimum child hessian
  (second-order boosting), leaves -G / (H + lambda).
* ``max_leaves``: grow the best splits first until the leaf budget is used.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.models.tree_growth import BinnedRows, sigmoid
from wardflow.operators.joins import right_sized
from wardflow.session import checkpoint_root


# Largest number of partial-histogram entries summed on the driver directly.
DIRECT_SUM_ENTRIES = 2_000_000

#: Up to as many training rows, a booster is grown in one task.
TASK_ROWS = 1_000_000


@dataclass(frozen=True)
class BoostParams:
    n_trees: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    reg_lambda: float = 0.0
    min_rows_leaf: int = 1
    min_hessian_leaf: float = 0.0
    gain: str = "count"          # 'count' or 'hessian'
    init: str = "prior"          # 'prior' (training log-odds) or 'zero'
    max_leaves: int | None = None
    max_bins: int = 256


@dataclass
class Tree:
    feature: list = field(default_factory=lambda: [-1])
    threshold: list = field(default_factory=lambda: [0])      # bin index: left if bin <= t
    left: list = field(default_factory=lambda: [-1])
    right: list = field(default_factory=lambda: [-1])
    value: list = field(default_factory=lambda: [0.0])
    depth: list = field(default_factory=lambda: [0])

    def arrays(self):
        return (np.asarray(self.feature), np.asarray(self.threshold), np.asarray(self.left),
                np.asarray(self.right), np.asarray(self.value, dtype=float))

    def apply(self, bins: np.ndarray) -> np.ndarray:
        feat, thr, left, right, _ = self.arrays()
        node = np.zeros(bins.shape[0], dtype=np.int64)
        for _ in range(max(self.depth) + 1):
            f = feat[node]
            internal = f >= 0
            if not internal.any():
                break
            rows = np.nonzero(internal)[0]
            go_left = bins[rows, f[rows]] <= thr[node[rows]]
            node[rows] = np.where(go_left, left[node[rows]], right[node[rows]])
        return node

    def predict(self, bins: np.ndarray) -> np.ndarray:
        return np.asarray(self.value, dtype=float)[self.apply(bins)]


@dataclass
class BoostedModel:
    params: BoostParams
    features: list
    cuts: list
    init_margin: float = 0.0
    trees: list = field(default_factory=list)
    gains: np.ndarray | None = None    # per tree x feature impurity decrease

    def margin(self, bins: np.ndarray, n_trees: int | None = None) -> np.ndarray:
        m = np.full(bins.shape[0], self.init_margin)
        for tree in self.trees[: n_trees or len(self.trees)]:
            m += self.params.learning_rate * tree.predict(bins)
        return m

    def feature_importances(self) -> np.ndarray:
        """Impurity decrease per feature, summed over the model's trees and
        divided by the total (all 0 if no split was made)."""
        if self.gains is None or not len(self.gains):
            return np.zeros(len(self.features))
        gains = np.sum(self.gains, axis=0)
        return gains / gains.sum() if gains.sum() > 0 else gains

    def transform(self, df: DataFrame, keep: list, n_trees: int | None = None) -> DataFrame:
        """Adds score (probability of class 1) to ``keep`` columns."""
        return score_frame(df, [self], keep, n_trees=n_trees, names=["score"])


TREE_FIELDS = ("feature", "threshold", "left", "right", "value", "depth")


def _bins(x: np.ndarray, cuts: list) -> np.ndarray:
    out = np.empty(x.shape, dtype=np.int32)
    for j, c in enumerate(cuts):
        out[:, j] = np.searchsorted(c, x[:, j], side="left")
    return out


def _row_bins(packed, d: int, n_bins: int) -> np.ndarray:
    """The bins (rows x features) that ``_binned`` packed."""
    return np.frombuffer(b"".join(packed), np.min_scalar_type(n_bins - 1)).reshape(-1, d)


def _binned(base: DataFrame, features: list, cuts: list, n_bins: int) -> DataFrame:
    """Label, fold, margins and the packed bins of all features, one byte each
    for up to 256 bins: what every later pass reads."""
    def run(batches):
        for pdf in batches:
            bins = _bins(pdf[features].to_numpy(dtype=float), cuts).astype(np.min_scalar_type(n_bins - 1))
            yield pdf[["_k", "_y", "_fold", "_m"]].assign(_b=[row.tobytes() for row in bins])

    return base.mapInPandas(run, "_k long, _y double, _fold int, _m array<double>, _b binary")


def holdout_scores(data: DataFrame, features: list, label: str, key: str, params: list, masks: list, fold_col: str, stages: list) -> DataFrame:
    """Scores of the rows that each booster's fold holds out, after each number of trees in ``stages``: model (its place in
    ``params``), n_trees, key, outcome, score. The boosters themselves are not kept where each is grown in one task."""
    stages = sorted(stages)
    schema = "model int, n_trees int, key long, outcome int, score double"
    base, models, n_rows, n_bins = _prepared(data, features, label, params, masks, fold_col, key)

    def staged_scores(model, trees, bins, y, keys):
        margin = np.full(len(y), models[model].init_margin)
        for number, tree in enumerate(trees, 1):
            margin += params[model].learning_rate * tree.predict(bins)
            if number in stages:
                yield pd.DataFrame({"model": model, "n_trees": number, "key": keys, "outcome": y.astype(int), "score": sigmoid(margin)})

    def grow(model, bins, y, fold, keys):
        out = fold == masks[model]
        trees = (tree for tree, _ in grow_booster(bins[~out], y[~out], params[model], models[model].init_margin))
        return staged_scores(model, trees, bins[out], y[out], keys[out])

    binned = _binned(base.withColumn("_m", F.array().cast("array<double>")), features, models[0].cuts, n_bins)
    if n_rows <= TASK_ROWS:
        return in_one_task_each(binned, len(params), len(features), n_bins, grow, schema)
    fitted = fit_boosted(data, features, label, params, masks, fold_col)

    def score(batches):
        for pdf in batches:
            bins = _row_bins(pdf["_b"], len(features), n_bins)
            for model, booster in enumerate(fitted):
                out = (pdf["_fold"] == masks[model]).to_numpy()
                yield from staged_scores(model, booster.trees, bins[out], pdf["_y"].to_numpy()[out], pdf["_k"].to_numpy()[out])

    return binned.mapInPandas(score, schema)


def score_frame(df: DataFrame, models: list, keep: list, n_trees=None, names=None) -> DataFrame:
    """One probability column per model (sigmoid of the boosted margin)."""
    feats = models[0].features
    names = names or [f"score_{i}" for i in range(len(models))]
    fields = [f for f in df.schema.fields if f.name in keep]
    schema = T.StructType(fields + [T.StructField(n, T.DoubleType()) for n in names])

    def run(batches):
        for pdf in batches:
            x = pdf[feats].to_numpy(dtype=float)
            out = pdf[keep].copy()
            for name, m in zip(names, models):
                out[name] = 1.0 / (1.0 + np.exp(-m.margin(_bins(x, m.cuts), n_trees)))
            yield out

    return df.select(*keep, *feats).mapInPandas(run, schema)


def quantile_cuts(df: DataFrame, features: list, max_bins: int = 256) -> list:
    """Per feature at most max_bins - 1 sorted distinct cut values (approximate
    quantiles; all distinct values when there are few)."""
    probs = [k / max_bins for k in range(1, max_bins)]
    row = df.agg(*[F.percentile_approx(F.col(c), probs, 10_000).alias(c) for c in features]).collect()[0]
    return [np.unique(np.asarray([v for v in (row[c] or []) if v is not None], dtype=float))
            for c in features]


def _leaf_value(G, H, p: BoostParams) -> float:
    den = H + p.reg_lambda
    return float(-G / den) if abs(den) > 1e-150 else 0.0


def _gain_of(p: BoostParams):
    """What a set of rows contributes to a gain, from its gradient, hessian and count."""
    if p.gain == "count":
        return lambda g, h, c: np.where(c > 0, g * g / np.maximum(c, 1), 0.0)
    return lambda g, h, c: g * g / (h + p.reg_lambda)


def _grow_level(tree: Tree, found: list, p: BoostParams, tree_gain: np.ndarray) -> list:
    """Apply the best splits found for some nodes, best first; returns the new nodes that may be split further."""
    cands, frontier = [], []
    for r in found:
        if r["node"] == 0:
            tree.value[0] = _leaf_value(r["Gt"], r["Ht"], p)
        if r["gain"] > 1e-12 and r["f"] >= 0:
            sums = ((r["GL"], r["HL"], r["CL"]), (r["GR"], r["HR"], r["CR"]))
            cands.append((r["gain"], int(r["node"]), int(r["f"]), int(r["b"]), sums))
    n_leaves = sum(f < 0 for f in tree.feature)
    for gain, node, f, b, sums in sorted(cands, key=lambda c: (-c[0], c[1])):
        if p.max_leaves is not None and n_leaves >= p.max_leaves:
            break
        lid, rid = len(tree.feature), len(tree.feature) + 1
        tree.feature[node], tree.threshold[node] = f, b
        tree.left[node], tree.right[node] = lid, rid
        for (g_c, h_c, c_c), cid in zip(sums, (lid, rid)):
            tree.feature.append(-1)
            tree.threshold.append(0)
            tree.left.append(-1)
            tree.right.append(-1)
            tree.value.append(_leaf_value(g_c, h_c, p))
            tree.depth.append(tree.depth[node] + 1)
            if tree.depth[cid] < p.max_depth and c_c >= 2 * p.min_rows_leaf:
                frontier.append(cid)
        tree_gain[f] += gain
        n_leaves += 1
    return frontier


# ---- boosters grown in one task each ----------------------------------------------

def grow_booster(bins: np.ndarray, y: np.ndarray, p: BoostParams, init: float):
    """Yields each tree and its gain by feature, from binned training rows."""
    rows = BinnedRows(bins)
    by_hessian = p.gain == "hessian" or p.min_hessian_leaf > 0
    margin = np.full(len(y), init)
    for _ in range(p.n_trees):
        prob = sigmoid(margin)
        g, h = prob - y, prob * (1 - prob)
        tree, gains = Tree(), np.zeros(bins.shape[1])
        node, frontier = np.zeros(len(y), np.int64), [0]
        for _ in range(p.max_depth):
            slots = np.full(len(tree.feature), -1)
            slots[frontier] = np.arange(len(frontier))
            found = list(rows.splits(slots[node], frontier, g, h, _gain_of(p), (max(p.min_rows_leaf, 1), p.min_hessian_leaf), by_hessian))
            frontier = _grow_level(tree, found, p, gains)
            feature, threshold, left, right, value = tree.arrays()
            split = np.flatnonzero(feature[node] >= 0)
            at = node[split]
            node[split] = np.where(bins[split, feature[at]] <= threshold[at], left[at], right[at])
            if not frontier:
                break
        margin += p.learning_rate * np.asarray(tree.value, float)[node]
        yield tree, gains


def in_one_task_each(binned: DataFrame, n_models: int, d: int, n_bins: int, work, schema: str) -> DataFrame:
    """Run ``work(model, bins, y, fold, key)`` for each model, each in a task that holds all rows of ``binned``.

    The rows travel packed into one row, a byte for each feature: about 50 MB for a million of them."""
    def pack(batches):
        parts = [pdf for pdf in batches if len(pdf)]
        if parts:
            rows = pd.concat(parts, ignore_index=True)
            yield pd.DataFrame({"y": [rows["_y"].to_numpy(np.float64).tobytes()], "fold": [rows["_fold"].to_numpy(np.int32).tobytes()],
                                "key": [rows["_k"].to_numpy(np.int64).tobytes()], "b": [b"".join(rows["_b"])]})

    def run(batches):
        for pdf in batches:
            for r in pdf.itertuples(index=False):
                yield from work(r.model, _row_bins([r.b], d, n_bins), np.frombuffer(r.y), np.frombuffer(r.fold, np.int32), np.frombuffer(r.key, np.int64))

    packed = binned.coalesce(1).mapInPandas(pack, "y binary, fold binary, key binary, b binary")
    models = packed.select(F.explode(F.sequence(F.lit(0), F.lit(n_models - 1))).alias("model"), "*")
    return models.repartition(n_models).mapInPandas(run, schema)


def _fit_in_tasks(binned: DataFrame, models: list, masks: list, d: int, n_bins: int) -> None:
    params, inits = [m.params for m in models], [m.init_margin for m in models]

    def grow(model, bins, y, fold, key):
        rows = np.ones(len(y), bool) if masks[model] is None else fold != masks[model]
        for number, (tree, gains) in enumerate(grow_booster(bins[rows], y[rows], params[model], inits[model])):
            yield pd.DataFrame({"model": [model], "number": [number], "gains": [gains.tolist()], **{x: [getattr(tree, x)] for x in TREE_FIELDS}})

    fields = ", ".join(f"{x} array<{'double' if x == 'value' else 'int'}>" for x in TREE_FIELDS)
    grown = in_one_task_each(binned, len(models), d, n_bins, grow, f"model int, number int, gains array<double>, {fields}")
    for r in sorted(grown.collect(), key=lambda r: (r["model"], r["number"])):
        m = models[r["model"]]
        m.trees.append(Tree(**{x: list(r[x]) for x in TREE_FIELDS}))
        m.gains = np.vstack([m.gains, r["gains"]])


def _prepared(data: DataFrame, features: list, label: str, params: list, masks: list, fold_col: str | None, key: str | None = None):
    """Rows to fit on, the untrained models with their bins and start values, and the numbers of rows and bins."""
    base = data.select((F.col(key) if key else F.lit(0)).cast("long").alias("_k"), F.col(label).cast("double").alias("_y"),
                       (F.col(fold_col) if fold_col else F.lit(-1)).cast("int").alias("_fold"),
                       *[F.col(c).cast("double").alias(c) for c in features])
    # All models share one binning, so none gets more value ranges than it allows.
    cuts = quantile_cuts(base, features, min(p.max_bins for p in params))
    fold_stats = {r["_fold"]: (r["n"], r["pos"]) for r in base.groupBy("_fold").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_y").alias("pos")).collect()}
    models = []
    for p, mk in zip(params, masks):
        # Start margin: the log-odds of the rows that the model is fitted on, or zero.
        n = sum(v[0] for f, v in fold_stats.items() if mk is None or f != mk)
        pos = sum(v[1] for f, v in fold_stats.items() if mk is None or f != mk)
        prior = min(max(pos / n, 1e-12), 1 - 1e-12) if n else 0.5
        init = math.log(prior / (1 - prior)) if p.init == "prior" else 0.0
        models.append(BoostedModel(params=p, features=list(features), cuts=cuts, init_margin=init,
                                   gains=np.zeros((0, len(features)))))
    return base, models, sum(v[0] for v in fold_stats.values()), max(len(c) for c in cuts) + 1


def fit_boosted(data: DataFrame, features: list, label: str, params: list,
                masks: list | None = None, fold_col: str | None = None,
                checkpoint_every: int = 10) -> list:
    """Fit one booster per entry of ``params``. ``masks[i]`` is None (train on
    all rows) or a fold number whose rows are held out (needs ``fold_col``)."""
    m_count = len(params)
    masks = masks or [None] * m_count
    base, models, n_rows, n_bins = _prepared(data, features, label, params, masks, fold_col)
    d, cuts = len(features), models[0].cuts
    if n_rows <= TASK_ROWS:
        _fit_in_tasks(_binned(base.withColumn("_m", F.array().cast("array<double>")), features, cuts, n_bins), models, masks, d, n_bins)
        return models
    inits = [m.init_margin for m in models]
    start = base.withColumn("_m", F.array(*[F.lit(float(v)) for v in inits]))
    state = right_sized(_binned(start, features, cuts, n_bins), n_rows).persist()
    state.count()
    mask_arr = np.array([-10**9 if mk is None else mk for mk in masks])
    checkpoint_root(data.sparkSession)
    max_trees = max(p.n_trees for p in params)

    pending = {i: [] for i in range(m_count)}    # trees not yet folded into the margins
    for t in range(max_trees):
        active = [i for i, p in enumerate(params) if t < p.n_trees]
        trees = {i: Tree() for i in active}
        frontier = {i: [0] for i in active}          # nodes to try to split this level
        tree_gain = {i: np.zeros(d) for i in active}
        max_depth = max(params[i].max_depth for i in active)
        for level in range(max_depth):
            # One pass: histograms of every (model, frontier node). Children's
            # leaf values follow from the parent's histogram at the split.
            want = {i: fr for i, fr in frontier.items() if fr}
            if not want:
                break
            hist = _histogram_pass(state, d, n_bins, trees, want, mask_arr, pending, params)
            new_frontier = {i: [] for i in active}
            for i, nodes in want.items():
                found = [hist[i, node] for node in nodes if (i, node) in hist]  # others: no training row reached them
                new_frontier[i] = _grow_level(trees[i], found, params[i], tree_gain[i])
            frontier = new_frontier
        for i in active:
            models[i].trees.append(trees[i])
            models[i].gains = np.vstack([models[i].gains, tree_gain[i]])
            pending[i].append(trees[i])
        # Every few trees fold the pending trees into stored margins and cut
        # the lineage with a reliable checkpoint.
        if (t + 1) % checkpoint_every == 0 and t + 1 < max_trees:
            state = _advance_margins(state, d, n_bins, pending, params)
            pending = {i: [] for i in range(m_count)}
    state.unpersist()
    return models


def _histogram_pass(state: DataFrame, d, n_bins, trees, want, mask_arr, pending, params):
    rates = [p.learning_rate for p in params]
    want_nodes = {i: np.asarray(nodes) for i, nodes in want.items()}

    def run(batches):
        acc = {}
        for pdf in batches:
            if not len(pdf):
                continue
            bins = _row_bins(pdf["_b"], d, n_bins)
            y = pdf["_y"].to_numpy(dtype=float)
            fold = pdf["_fold"].to_numpy()
            margins = np.stack(pdf["_m"].to_numpy())
            for i, nodes in want_nodes.items():
                rows = fold != mask_arr[i]
                if not rows.any():
                    continue
                b = bins[rows]
                margin = margins[rows, i].copy()
                for done in pending[i]:
                    margin += rates[i] * done.predict(b)
                pr = 1.0 / (1.0 + np.exp(-margin))
                g = pr - y[rows]
                h = pr * (1.0 - pr)
                node = trees[i].apply(b)
                slot = np.full(len(trees[i].feature), -1)
                slot[nodes] = np.arange(len(nodes))
                s = slot[node]
                keep = s >= 0
                if not keep.any():
                    continue
                b, g, h, s = b[keep], g[keep], h[keep], s[keep]
                idx = ((s[:, None] * d + np.arange(d)[None, :]) * n_bins + b).reshape(-1)
                # only cells that rows fall in are kept (rows x features, not
                # nodes x features x bins)
                cells, inv = np.unique(idx, return_inverse=True)
                G = np.bincount(inv, np.repeat(g, d), len(cells))
                H = np.bincount(inv, np.repeat(h, d), len(cells))
                C = np.bincount(inv, None, len(cells)).astype(float)
                acc.setdefault(i, []).append((cells, G, H, C))
        parts = []
        for i, chunks in acc.items():
            cells = np.concatenate([c[0] for c in chunks])
            uniq, inv = np.unique(cells, return_inverse=True)
            G = np.bincount(inv, np.concatenate([c[1] for c in chunks]), len(uniq))
            H = np.bincount(inv, np.concatenate([c[2] for c in chunks]), len(uniq))
            C = np.bincount(inv, np.concatenate([c[3] for c in chunks]), len(uniq))
            s_, rem = np.divmod(uniq, d * n_bins)
            f, b = np.divmod(rem, n_bins)
            parts.append(pd.DataFrame({"model": i, "node": want_nodes[i][s_], "feat": f, "bin": b,
                                       "G": G, "H": H, "C": C}))
        if parts:
            yield pd.concat(parts, ignore_index=True)

    schema = "model int, node int, feat int, bin int, G double, H double, C double"
    partials = state.mapInPandas(run, schema)
    # Partial histograms are bounded by partitions x (nodes x features x bins).
    # When that bound is small they are summed and searched on the driver;
    # otherwise Spark sums them per (model, node, feature, bin) and each model's
    # histograms - at most frontier nodes x features x bins rows - are searched
    # for the best splits on an executor, so one row per node reaches the driver.
    bound = state.rdd.getNumPartitions() * sum(len(n) for n in want.values()) * d * n_bins
    if bound <= DIRECT_SUM_ENTRIES:
        rows = partials.toPandas().groupby(["model", "node", "feat", "bin"], as_index=False)[
            ["G", "H", "C"]].sum()
        found = [r for i, g in rows.groupby("model")
                 for r in _model_splits(int(i), g, d, n_bins, params[int(i)])]
    else:
        summed = partials.groupBy("model", "node", "feat", "bin").agg(
            F.sum("G").alias("G"), F.sum("H").alias("H"), F.sum("C").alias("C"))

        def split_group(key, pdf):
            return pd.DataFrame(_model_splits(int(key[0]), pdf, d, n_bins, params[int(key[0])]))

        found = summed.groupBy("model").applyInPandas(split_group, SPLIT_SCHEMA) \
            .toPandas().to_dict("records")
    return {(int(r["model"]), int(r["node"])): r for r in found}


SPLIT_SCHEMA = ("model int, node int, Gt double, Ht double, Ct double, gain double, f int, "
                "b int, GL double, HL double, CL double, GR double, HR double, CR double")


def _model_splits(model: int, g: pd.DataFrame, d: int, n_bins: int, p: BoostParams) -> list:
    """Best split of every node of one model from its histogram rows
    (node, feat, bin, G, H, C), all nodes at once. Splits are evaluated at the
    bins that hold rows only: an empty bin never changes the cumulative sums,
    so the first best split is always at a present bin. Equal gains (up to
    rounding) go to the first feature and bin."""
    if not len(g):
        return []
    order = np.lexsort((g["bin"].to_numpy(), g["feat"].to_numpy(), g["node"].to_numpy()))
    node = g["node"].to_numpy()[order]
    feat = g["feat"].to_numpy()[order]
    bins = g["bin"].to_numpy()[order]
    gg, hh, cc = (g[c].to_numpy(float)[order] for c in ("G", "H", "C"))
    n = len(node)
    nodes, nstart, nidx = np.unique(node, return_index=True, return_inverse=True)
    # cumulative sums restarted at every (node, feature) segment
    seg_new = np.r_[True, (node[1:] != node[:-1]) | (feat[1:] != feat[:-1])]
    seg_first = np.maximum.accumulate(np.where(seg_new, np.arange(n), 0))

    def cum(x):
        c = np.cumsum(x)
        return c - np.r_[0.0, c][seg_first]

    GL, HL, CL = cum(gg), cum(hh), cum(cc)
    # node totals from the node's first feature (every row is in one bin of it)
    first_feat = feat[nstart][nidx]
    in_first = feat == first_feat
    Gt = np.bincount(nidx[in_first], gg[in_first], len(nodes))
    Ht = np.bincount(nidx[in_first], hh[in_first], len(nodes))
    Ct = np.bincount(nidx[in_first], cc[in_first], len(nodes))
    GR, HR, CR = Gt[nidx] - GL, Ht[nidx] - HL, Ct[nidx] - CL

    with np.errstate(divide="ignore", invalid="ignore"):
        if p.gain == "count":
            def score(a, h_, c_):
                return np.where(c_ > 0, a * a / np.maximum(c_, 1), 0.0)
        else:
            def score(a, h_, c_):
                return a * a / (h_ + p.reg_lambda)
        gain = score(GL, HL, CL) + score(GR, HR, CR) - score(Gt, Ht, Ct)[nidx]
    ok = (CL >= p.min_rows_leaf) & (CR >= p.min_rows_leaf) & (CL > 0) & (CR > 0)
    if p.min_hessian_leaf > 0:
        ok &= (HL >= p.min_hessian_leaf) & (HR >= p.min_hessian_leaf)
    gain = np.where(ok & np.isfinite(gain), gain, -np.inf)
    best = np.maximum.reduceat(gain, nstart)
    tol = 1e-12 * np.maximum(1.0, np.abs(np.where(np.isfinite(best), best, 0.0)))
    cand = np.isfinite(best[nidx]) & (gain >= (best - tol)[nidx])
    pick = np.minimum.reduceat(np.where(cand, np.arange(n), n), nstart)
    out = []
    for j, nd in enumerate(nodes):
        r = {"model": model, "node": int(nd), "Gt": float(Gt[j]), "Ht": float(Ht[j]),
             "Ct": float(Ct[j]), "gain": -np.inf, "f": -1, "b": -1,
             "GL": 0.0, "HL": 0.0, "CL": 0.0, "GR": 0.0, "HR": 0.0, "CR": 0.0}
        k = int(pick[j])
        if k < n:
            r.update(gain=float(gain[k]), f=int(feat[k]), b=int(bins[k]),
                     GL=float(GL[k]), HL=float(HL[k]), CL=float(CL[k]),
                     GR=float(GR[k]), HR=float(HR[k]), CR=float(CR[k]))
        out.append(r)
    return out


def _advance_margins(state: DataFrame, d, n_bins, pending, params) -> DataFrame:
    """Fold pending trees into the stored margins; checkpoint the result."""
    rates = [p.learning_rate for p in params]
    schema = state.schema

    def run(batches):
        for pdf in batches:
            if not len(pdf):
                yield pdf
                continue
            bins = _row_bins(pdf["_b"], d, n_bins)
            m = np.stack(pdf["_m"].to_numpy()).copy()
            for i, trees in pending.items():
                for tree in trees:
                    m[:, i] += rates[i] * tree.predict(bins)
            pdf = pdf.copy()
            pdf["_m"] = list(m)
            yield pdf

    new = state.mapInPandas(run, schema).checkpoint(eager=True).persist()
    state.unpersist()
    return new
