"""Boosters grown whole inside one task, for training rows that fit there.

At each level of a tree, every feature's gradients are summed for each node and bin, which
takes one pass over the rows, and running sums over the bins give the gain of every possible
split of all nodes at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

#: Values that one step of a pass adds up: they and their places stay in the processor's cache.
STEP_VALUES = 1 << 16


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-x))


class BinnedRows:
    """Binned training rows (rows x features). The bins of all features are numbered through, so that a node's sums are one line."""

    def __init__(self, bins: np.ndarray):
        self.first = np.r_[0, np.cumsum(bins.max(0, initial=0).astype(np.int64) + 1)]  # of each feature, and the end
        self.by_feature = np.ascontiguousarray(bins.T)

    def sums(self, rows: np.ndarray | slice, slot: np.ndarray, n_nodes: int, values: list[np.ndarray | None]) -> list[np.ndarray]:
        """For each of ``values`` its sums by node and bin; None counts the rows. ``slot`` has the node of each of ``rows``."""
        out = [np.empty((n_nodes, self.first[-1]), np.int64 if x is None else float) for x in values]
        step = max(1, STEP_VALUES // max(1, len(slot)))
        repeated = [x if x is None or step == 1 else np.tile(x, min(step, len(self.by_feature))) for x in values]
        for at in range(0, len(self.by_feature), step):
            bins = self.by_feature[at:at + step, rows]
            first = self.first[at:at + len(bins) + 1]
            width = first[-1] - first[0]
            cells = (bins + (slot * width + (first[:-1, None] - first[0]))).ravel()
            for found, x in zip(out, repeated):
                found[:, first[0]:first[-1]] = np.bincount(cells, None if x is None else x[:len(cells)], n_nodes * width).reshape(n_nodes, width)
        return out

    def splits(self, slot: np.ndarray, nodes: list[int], g: np.ndarray, h: np.ndarray, gain_of: Callable, least: tuple[int, float], by_hessian: bool) -> Iterator[dict]:
        """The best split of each of ``nodes``; ``slot`` has each row's place among them, or -1.

        Equal gains, up to rounding, go to the first feature and bin. ``least`` has the smallest number of rows and
        the smallest hessian of a side; without ``by_hessian``, neither it nor the gain looks at hessians."""
        inside = slot >= 0
        rows = slice(None)
        if not inside.all():
            rows = np.flatnonzero(inside)
            slot, g, h = slot[rows], g[rows], h[rows]
        if not len(slot):
            return
        k = len(nodes)
        ct, gt, ht = np.bincount(slot, minlength=k), np.bincount(slot, g, k), np.bincount(slot, h, k)

        def running(sums: np.ndarray) -> np.ndarray:
            """Sums up to each bin within its feature."""
            sums = np.cumsum(sums, axis=1)
            before = np.concatenate([np.zeros((k, 1), sums.dtype), sums[:, self.first[1:-1] - 1]], axis=1)
            return sums - np.repeat(before, np.diff(self.first), axis=1)

        cl, gl, *more = map(running, self.sums(rows, slot, k, [None, g, h] if by_hessian else [None, g]))
        hl = more[0] if more else 0.0
        cr, gr, hr = ct[:, None] - cl, gt[:, None] - gl, ht[:, None] - hl
        ok = (cl >= least[0]) & (cr >= least[0])
        if by_hessian and least[1] > 0:
            ok &= (hl >= least[1]) & (hr >= least[1])
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = gain_of(gl, hl, cl) + gain_of(gr, hr, cr) - gain_of(gt, ht, ct)[:, None]
        gain[~(ok & np.isfinite(gain))] = -np.inf
        top = gain.max(1)
        split = np.isfinite(top)
        at = (gain >= (top - 1e-12 * np.maximum(1.0, np.abs(np.where(split, top, 0.0))))[:, None]).argmax(1)
        feature = np.searchsorted(self.first, at, side="right") - 1
        cut = at - self.first[feature]
        left = self.by_feature[feature[slot], np.arange(self.by_feature.shape[1])[rows]] <= cut[slot]
        hl = np.bincount(slot[left], h[left], k)
        for i in np.flatnonzero(ct):
            found = {"node": nodes[i], "Gt": gt[i], "Ht": ht[i], "gain": -np.inf, "f": -1}
            if split[i]:
                found.update(gain=gain[i, at[i]], f=int(feature[i]), b=int(cut[i]), GL=gl[i, at[i]], HL=hl[i], CL=int(cl[i, at[i]]),
                             GR=gr[i, at[i]], HR=ht[i] - hl[i], CR=int(cr[i, at[i]]))
            yield found
