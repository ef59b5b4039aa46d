"""Bounded labelled samples and the calibration shared by the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept out of training: CRC-32 of its id as text leaves remainder 1 by 3."""
    return F.coalesce(F.crc32(F.encode(F.col(doc_id).cast("string") if isinstance(doc_id, str) else
                                       doc_id.cast("string"), "UTF-8")) % 3 == 1, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, target: str, per_class: int) -> DataFrame:
    """``doc_id, text, label, weight`` of at most ``per_class`` training documents of each label.

    Documents are chosen by a hash of their id, so the sample does not depend
    on partitioning.  ``weight`` is the share of the class the sample stands
    for.  Held-out documents and null labels take no part.
    """
    usable = labels.where(~held_out("doc_id") & F.col(target).isin(0, 1)).select(
        "doc_id", F.col(target).cast("int").alias("label"))
    totals = dict(usable.groupBy("label").count().collect())
    chosen = None
    for label in (0, 1):
        rows = usable.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        rows = rows.withColumn("weight", F.lit(max(1.0, totals.get(label, 0) / per_class)))
        chosen = rows if chosen is None else chosen.unionByName(rows)
    # At most 2 x per_class ids and numbers: safe to broadcast at any corpus size.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, prior: np.ndarray, ridge: float) -> np.ndarray:
    """Weighted logistic regression by Newton steps, drawn towards ``prior``; the last coefficient is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    beta, pull = prior.astype(float).copy(), np.full(len(prior), ridge)
    pull[-1] = 1e-3
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weight * (p - y)) + pull * (beta - prior)
        hessian = (x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + np.diag(pull)
        step = np.linalg.solve(hessian, gradient)
        beta -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return beta


def probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
