"""Text quality from a generalised additive model with pairwise interactions.

Each text is described by a score of whole-text measures: shares of kinds of
characters, how varied its words and lines are, how long they are. The model adds up
one value for each measure and one for each of some pairs of measures, looked up by
the bin that the measure falls into. The tables of values come from boosting with
very shallow trees, one measure after the other in cycles, and then the pairs that
explain most of what is left. Scoring is therefore a row of additions, and each
table can be read and plotted.

The model is fitted on about ``TRAINING_TEXTS`` labelled texts at most, chosen by a hash of
their id; scoring covers every text whole.

Defined results: NULL and empty texts have the measures 0 and a score like others;
without labelled texts of both classes every score is 1. Repeated rows score alike."""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.llm.labels import fold, known_labels, sampled
from wardflow.llm.tables import read_input

TRAINING_TEXTS = 30_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
CYCLES, RATE = 120, 0.15
#: Kinds of characters whose share of a text is a measure. Bytes of non-ASCII letters count as letters.
KINDS = {
    "letters": bytes(range(97, 123)) + bytes(range(128, 256)), "capitals": bytes(range(65, 91)), "digits": b"0123456789",
    "stops": b".,;:'\"-()", "calls": b"!?", "symbols": b"#$%&*+/<=>@[\\]^_`{|}~", "spaces": b" \t", "breaks": b"\n\r",
}
KIND_OF_BYTE = np.array([next((i for i, x in enumerate(KINDS.values()) if b in x), len(KINDS)) for b in range(256)])


def measures(text: str | None) -> list[float]:
    data = (text or "").encode("utf-8", "replace")
    if not data.strip():
        return [0.0] * (len(KINDS) + 9)
    bytes_of = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    kinds = np.bincount(KIND_OF_BYTE, bytes_of, len(KINDS) + 1)[:len(KINDS)] / len(data)
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    distinct, n = len(set(words)), len(words)
    return [
        *kinds,
        float(np.log(n)),
        distinct / n,
        distinct / n ** 0.8,
        sum(map(eq, words, words[1:])) / n,
        sum(map(len, words)) / n,
        len(set(lines)) / len(lines),
        n / len(lines),
        data.count(b".") / n,
        bytes_of[33:48].max() / len(data),
    ]


def tree_values(gradient: np.ndarray, weight: np.ndarray, splits: int = 2, least: float = 1.0) -> np.ndarray:
    """The values of a tree over ordered bins: the best cut, then the best cut of a part, as often as ``splits`` says."""
    g, w = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])
    parts = [(0, len(gradient))]

    def gain(a, b):
        return (g[b] - g[a]) ** 2 / (w[b] - w[a] + least)

    for _ in range(splits):
        found = []
        for a, b in parts:
            if b - a > 1:
                cuts = np.arange(a + 1, b)
                gains = gain(a, cuts) + gain(cuts, b) - gain(a, b)
                found.append((gains.max(), a, int(cuts[gains.argmax()]), b))
        if not found or max(found)[0] <= 1e-9:
            break
        _, a, cut, b = max(found)
        parts.remove((a, b))
        parts += [(a, cut), (cut, b)]
    out = np.zeros(len(gradient))
    for a, b in parts:
        out[a:b] = (g[b] - g[a]) / (w[b] - w[a] + least)
    return out


@dataclass
class AdditiveModel:
    """Bin edges, one table of values for each measure, and one for each pair of measures."""

    edges: list[np.ndarray] = field(default_factory=list)
    constant: float = 30.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(self.edges)])

    def logits(self, bins: np.ndarray) -> np.ndarray:
        out = np.full(len(bins), self.constant)
        for i, table in enumerate(self.tables):
            out += table[bins[:, i]]
        for (i, j), table in self.pairs.items():
            out += table[bins[:, i] * PAIR_BINS // BINS, bins[:, j] * PAIR_BINS // BINS]
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        if not self.tables:
            return np.ones(len(texts))
        x = np.array([measures(t.as_py()) for t in texts], np.float64).reshape(len(texts), len(self.tables))
        return 1 / (1 + np.exp(-np.clip(self.logits(self.bins(x)), -30, 30)))


def fit_additive(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Cyclic boosting of the tables for single measures, then of those for the best pairs."""
    if len(np.unique(y)) < 2:
        return AdditiveModel()
    model = AdditiveModel([np.unique(np.quantile(c, np.arange(1, BINS) / BINS)) for c in x.T])
    bins = model.bins(x)
    share = y.mean()
    model.constant = float(np.log(share / (1 - share)))
    model.tables = [np.zeros(BINS) for _ in x.T]
    logit = np.full(len(y), model.constant)

    def residual():
        p = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        return y - p, p * (1 - p)

    for _ in range(CYCLES):
        for i, table in enumerate(model.tables):
            r, w = residual()
            step = RATE * tree_values(np.bincount(bins[:, i], r, BINS), np.bincount(bins[:, i], w, BINS))
            table += step
            logit += step[bins[:, i]]
    coarse = bins * PAIR_BINS // BINS
    cell = {(i, j): coarse[:, i] * PAIR_BINS + coarse[:, j] for i, j in combinations(range(x.shape[1]), 2)}
    r, w = residual()
    gains = {pair: (np.bincount(c, r, PAIR_BINS ** 2) ** 2 / (np.bincount(c, w, PAIR_BINS ** 2) + 1)).sum() for pair, c in cell.items()}
    for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]:
        model.pairs[pair] = np.zeros((PAIR_BINS, PAIR_BINS))
    for _ in range(CYCLES // 4):
        for pair, table in model.pairs.items():
            r, w = residual()
            g, h = (np.bincount(cell[pair], v, PAIR_BINS ** 2).reshape(PAIR_BINS, PAIR_BINS) for v in (r, w))
            side = tree_values(g.sum(1), h.sum(1), 1)  # one cut of the first measure, then one of the second on each side
            step = np.empty_like(table)
            for value in np.unique(side):
                rows = side == value
                step[rows] = RATE * tree_values(g[rows].sum(0), h[rows].sum(0), 1)
            table += step
            logit += step.ravel()[cell[pair]]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1, label: str = "quality") -> AdditiveModel:
    """Learn from the labelled documents outside the held-out fold."""
    measure = F.arrow_udf(lambda texts: pa.array([measures(t.as_py()) for t in texts], pa.list_(pa.float64())), T.ArrayType(T.DoubleType()))
    known = known_labels(labels, label).filter(fold("of", folds) != held_out)
    # The ids are chosen before any text is read; their number is bounded, so they can go to every task.
    chosen = sampled(known, "of", TRAINING_TEXTS, known.count())
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("of"))
    rows = texts.select("label", "doc_id", measure("text").alias("x")).toPandas().sort_values("doc_id", kind="stable")
    return fit_additive(np.array(rows["x"].tolist()), rows["label"].to_numpy(np.float64)) if len(rows) else AdditiveModel()


def quality_scorer(spark: SparkSession, model: AdditiveModel):
    """A column function from a text to its score."""
    shared = spark.sparkContext.broadcast(model)
    return F.arrow_udf(lambda texts: pa.array(shared.value.score(texts), pa.float64()), T.DoubleType()).asNondeterministic()


def good_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a third of the documents is never learnt from."""
    docs = read_input(spark, root, "documents")
    score = quality_scorer(spark, fit_quality(docs, read_input(spark, root, "labels")))
    return docs.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
