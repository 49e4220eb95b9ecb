"""Shared steps of text classifiers: folds, bounded samples of labelled rows, and calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(doc_id: Column, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo the number of folds."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def sample_classes(rows: DataFrame, label: str, per_class: int, seed: int, full_classes: int = 200, least: int = 20) -> DataFrame:
    """About ``per_class`` random rows of each value of ``label``, all of them where there are fewer.

    Rows without a label are left out, and no value is. With more than
    ``full_classes`` values each gives fewer rows, so that the sample stays as
    large as with that many, but never fewer than about ``least``.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = rows.groupBy(label).count()
    most = counts.agg((F.lit(float(per_class * full_classes)) / F.count(F.lit(1))).alias("_most"))
    each = F.least(F.lit(float(per_class)), F.greatest(F.col("_most"), F.lit(float(least))))
    shares = counts.crossJoin(F.broadcast(most)).select(F.col(label).alias("_class"), (each / F.col("count")).alias("_share"))
    drawn = rows.withColumn("_draw", F.rand(seed)).join(F.broadcast(shares), F.col(label) == F.col("_class"))
    return drawn.where("_draw < _share").drop("_draw", "_class", "_share")


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, per_class: int, seed: int) -> DataFrame:
    """(``label``, ``text``) of a bounded sample of labelled documents; only the sample's ids are broadcast."""
    drawn = sample_classes(labels.select("doc_id", F.col(label).alias("label")), "label", per_class, seed)
    return documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("label", "text")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression, the intercept last, by Newton's method; classes weigh the same."""
    x = np.column_stack([features, np.ones(len(features))])
    weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
    w = np.zeros(x.shape[1])
    penalty = ridge * np.eye(len(w))
    for _ in range(steps):
        p = sigmoid(x @ w)
        slope = x.T @ (weight * (p - labels)) / len(x) + penalty @ w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x / len(x) + penalty
        w -= np.linalg.solve(curve, slope)
    return w
