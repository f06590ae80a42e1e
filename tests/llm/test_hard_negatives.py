"""Hard negatives against brute force on small vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardflow.llm import hard_negatives


def brute_force(ids, labels, vectors, every=20):
    out = set()
    scores = vectors.astype(int) @ vectors.astype(int).T

    def ordered(i, rows, k):
        return sorted(rows, key=lambda j: (-scores[i, j], ids[j]))[:k]

    for i in np.flatnonzero(ids % every == 0):
        for p in ordered(i, [j for j in np.flatnonzero(labels == labels[i]) if j != i], 5):
            s = scores[i, p]
            inside = [j for j in np.flatnonzero(labels != labels[i]) if 30 * s <= 100 * scores[i, j] <= 90 * s]
            out |= {(ids[i], ids[p], r + 1, ids[j], s, scores[i, j]) for r, j in enumerate(ordered(i, inside, 10))}
    return {tuple(map(int, x)) for x in out}


@pytest.mark.parametrize("spread", [1, 30])
def test_equals_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "PART_ANCHORS", 10)
    rng = np.random.default_rng(spread)
    ids, labels = np.arange(500), rng.integers(0, 4, 500)
    vectors = rng.integers(-spread, spread + 1, (500, 5)).astype(float) + 2 * spread * np.eye(5)[labels]
    vectors[20] = 0
    rows = [(int(i), int(y), x.tolist(), "x", "y") for i, y, x in zip(ids, labels, vectors)]
    odd = [(None, 1, [1.0] * 5, "x", "y"), (1000, None, [9.0] * 5, "x", "y"), (1020, 1, None, "x", "y"), (1040, 1, [1.0, None, 1.0, 1.0, 1.0], "x", "y"),
           (1060, 1, [float("inf")] * 5, "x", "y"), (1080, 2, [], "x", "y"), (1100, 3, [3.0, 4.0], "x", "y"), rows[40], rows[41]]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, vector array<double>, score string, part string")
    found = [tuple(r) for r in hard_negatives.hard_negatives(table, F.col("vec_id") % 20 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(ids, labels, vectors)
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_reading_ends_early():
    rng = np.random.default_rng(1)
    vectors = np.round(rng.standard_normal((5000, 3)) * 100)
    lists = hard_negatives.SortedLists(np.arange(5000), vectors)
    scored = []
    monitor = lists.scores
    lists.scores = lambda rows, anchor: scored.append(len(rows)) or monitor(rows, anchor)
    ((ids, scores),) = lists.search(vectors[0], np.ones(5000, bool), [(hard_negatives.LOWEST, hard_negatives.HIGHEST)], 5)
    products = vectors @ vectors[0]
    assert ids.tolist() == np.lexsort((np.arange(5000), -products))[:5].tolist()
    assert sum(scored) < 2500
