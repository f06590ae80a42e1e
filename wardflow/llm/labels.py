"""What the text classifiers share: folds by document id, joining labels, and a small logistic fit."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str | Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary") if isinstance(key, str) else key.cast("string").cast("binary")) % folds


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """of (a document's id) and label, for labels of 0 or 1; 1 where an id has both."""
    return labels.filter(F.col(label).isin(0, 1)).groupBy(F.col("doc_id").alias("of")).agg(F.max(label).cast("int").alias("label"))


def sampled(rows: DataFrame, key: str, most: int, of: int) -> DataFrame:
    """About ``most`` of the ``of`` rows, chosen by a threshold on the hash of ``key``."""
    share = min(1.0, most / max(of, 1))
    return rows.filter(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share * 1_000_000)


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2, rounds: int = 50) -> np.ndarray:
    """Weights (the last one constant) by Newton's method."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    penalty = np.diag([ridge] * features.shape[1] + [1e-6])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + penalty, x.T @ (labels - p) - penalty @ weights)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return weights
