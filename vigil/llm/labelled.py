"""Labelled documents to fit classifiers on, and calibrated scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """Which of ``folds`` equal parts a document falls in, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``(text, label)`` of all labelled documents.  Rows without a text, an id or this label are left out."""
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    # Labels needn't fit in memory as a whole, and texts move once, without being sorted.
    known = known.groupBy("doc_id").agg(F.max(label).alias("label")).hint("shuffle_hash")
    return documents.where("text is not null").select("doc_id", "text").join(known, "doc_id").select("text", "label")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, counts: np.ndarray | None = None) -> np.ndarray:
    """Weights that minimise the mean logistic loss, by Newton's method.  ``counts`` says how often each row occurs."""
    share = np.full(len(y), 1 / len(y)) if counts is None else counts / counts.sum()
    weights = np.zeros(x.shape[1])
    ridge = penalty * np.eye(x.shape[1])
    for _ in range(30):
        p = sigmoid(x @ weights)
        slope = x.T @ (share * (p - y)) + penalty * weights
        step = np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + ridge, slope)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights
