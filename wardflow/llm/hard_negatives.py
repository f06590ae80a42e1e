"""Hard negatives for contrastive training, found with Fagin's threshold algorithm.

An anchor's positives are the rows of its label with the highest inner products. Its hard
negatives for a positive are the best rows of other labels within a window below the
positive's score: nearly as close, but not so close that they may be unlabelled positives.

Candidates lie in blocks of bounded size. Each block has a list of its rows for every
dimension, sorted by that component. For an anchor the lists are read in step, from the high
end where the anchor's component is positive and from the low end where it is negative.
Every row met is scored in full by random access. The anchor's components times the values
that the lists have come to are the threshold: no row still unseen scores higher. Reading
ends once the threshold is strictly below the k-th score of every window (a row that ties
with it may have a smaller id) or below the window itself.

Anchors travel to all blocks in parts of bounded size, and each block gives at most k rows
for an anchor and window.

Defined results: rows with a NULL id or label, and vectors that are NULL, empty or have NULL
or non-finite components, take no part; vectors of different dimension do not meet; equal
scores are ordered by the smaller id; of rows that repeat an id, the one that sorts first by
label and vector counts; an anchor without positives or negatives has no rows. Components are
whole numbers, and scores must stay below 2^63."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.tables import staged
from wardflow.llm.vector_search import EXACT, best, matrix, usable

#: Rows in a block of candidates, and anchors in a part.
BLOCK_ROWS, PART_ANCHORS = 16_384, 8_192
#: Rows read from each list at first; the depth doubles from there.
FIRST_DEPTH = 16
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


class SortedLists:
    """A block of vectors with one sorted list of its rows for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.vectors = vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.order, 0)
        self.length = np.sqrt((vectors ** 2).sum(1)).max(initial=0)

    def scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        if self.length * np.sqrt((anchor ** 2).sum()) < EXACT:
            return (self.vectors[rows] @ anchor).astype(np.int64)
        return self.vectors[rows].astype(np.int64) @ anchor.astype(np.int64)

    def search(self, anchor: np.ndarray, wanted: np.ndarray, windows: list[tuple[int, int]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each window (lowest and highest score), ids and scores of the k best rows that ``wanted`` marks."""
        n = len(self.ids)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        left = wanted.copy()
        rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        done, depth = 0, min(FIRST_DEPTH, n)
        while True:
            met = np.zeros(n, bool)
            met[self.order[n - depth:n - done][:, up]] = True
            met[self.order[done:depth][:, down]] = True
            if not len(up) and not len(down):
                met[:] = True
            new = np.flatnonzero(met & left)
            left[new] = False
            rows, scores = np.concatenate([rows, new]), np.concatenate([scores, self.scores(new, anchor)])
            if depth == n or not left.any():
                break
            threshold = self.values[n - depth, up] @ anchor[up] + self.values[depth - 1, down] @ anchor[down]
            threshold += abs(threshold) * 1e-9  # rounding must not end the reading too early
            if all(threshold < self.least(scores, window, k) for window in windows):
                break
            done, depth = depth, min(2 * depth, n)
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            top = inside[best(scores[inside], self.ids[rows[inside]], k)]
            yield self.ids[rows[top]], scores[top]

    @staticmethod
    def least(scores: np.ndarray, window: tuple[int, int], k: int) -> int:
        """What an unseen row must reach to count in a window."""
        if window[0] > window[1]:
            return HIGHEST
        inside = scores[(scores >= window[0]) & (scores <= window[1])]
        return window[0] if len(inside) < k else int(np.partition(inside, len(inside) - k)[len(inside) - k])


def searched(anchors: DataFrame, candidates: DataFrame, blocks: int, parts: int, k: int, share: tuple[int, int] | None = None) -> DataFrame:
    """The k best candidates of every block for each anchor and positive, among rows of other labels with a score in the
    window that ``share`` gives; without it, the k best of the anchor's own label.

    ``anchors`` has the columns id, label, v and positives (id and score)."""
    def copies(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # New names for Spark's analyser: both sides come from the same table.
    asking = anchors.select(*[F.col(x).alias(x) for x in ("id", "label", "v", "positives")], F.size("v").alias("dim"), F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"), copies(blocks).alias("block"))
    offered = candidates.select("id", "label", "v", F.size("v").alias("dim"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), copies(parts).alias("part"))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [[np.zeros(0, np.int64)] for _ in range(5)]
        if left.num_rows and right.num_rows:
            lists = SortedLists(right["id"].to_numpy(), matrix(right["v"].combine_chunks()))
            labels = right["label"].to_numpy()
            vectors = matrix(left["v"].combine_chunks())
            for anchor, label, vector, positives in zip(left["id"].to_pylist(), left["label"].to_pylist(), vectors, left["positives"].to_pylist()):
                wanted = ((labels == label) == (share is None)) & (lists.ids != anchor)
                # Scores are whole numbers: the lowest one is rounded up, the highest down.
                windows = [(-(-share[0] * x["score"] // 100), share[1] * x["score"] // 100) for x in positives] if share else [(LOWEST, HIGHEST)]
                for positive, (ids, scores) in zip(positives, lists.search(vector, wanted, windows, k)):
                    for column, value in zip(out, (anchor, positive["id"], positive["score"])):
                        column.append(np.full(len(ids), value))
                    out[3].append(ids)
                    out[4].append(scores)
        return pa.table([pa.array(np.concatenate(x), pa.int64()) for x in out], names=[x.split()[0] for x in FOUND.split(", ")])

    keys = ["dim", "block", "part"]
    return asking.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(run, FOUND)


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of each anchor and window over all blocks, with their rank from 1."""
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
                   key: str = "vec_id", vector: str = "vector", label: str = "label") -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``window`` has the lowest and highest share of the positive's score, in per cent, that a negative may reach."""
    first = F.min(F.struct(F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("v"), is_anchor.alias("is_anchor")))
    complete = rows.filter(F.col(key).isNotNull() & F.col(label).isNotNull() & usable(F.col(vector)))
    candidates = staged(complete.groupBy(F.col(key).alias("id")).agg(first.alias("row")).select("id", "row.*"), "candidates")
    counts = candidates.agg(F.count("*").alias("n"), F.count_if("is_anchor").alias("asked")).first()
    blocks, parts = -(-counts["n"] // BLOCK_ROWS) or 1, -(-counts["asked"] // PART_ANCHORS) or 1

    anchors = candidates.filter("is_anchor")
    none = F.array(F.struct(F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("score")))
    nearest = ranked(searched(anchors.withColumn("positives", none), candidates, blocks, parts, positives), positives)
    found = staged(nearest.groupBy(F.col("anchor_id").alias("of")).agg(F.collect_list(F.struct(F.col("vec_id").alias("id"), "score")).alias("positives")), "positives")
    asking = anchors.join(found, F.col("id") == F.col("of")).select("id", "label", "v", "positives")
    return ranked(searched(asking, candidates, blocks, parts, negatives, window), negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
