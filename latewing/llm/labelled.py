"""Bounded samples of labelled documents, and fits that run on them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column | None, max_rows: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``text``, ``label`` of at most about ``max_rows`` documents that have a label.

    ``usable`` is a condition on ``id`` for rows to learn from (all, if None). If more rows qualify, a hash of the id picks an even
    share of them. Null labels are left out, null texts count as empty.
    """
    known = (labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label}`").cast("int").alias("label"))
             .where(F.col("id").isNotNull() & F.col("label").isin(0, 1)).dropDuplicates(["id"]))
    if usable is not None:
        known = known.where(usable)
    total = known.count()
    if total > max_rows:
        known = known.where(F.pmod(F.xxhash64(F.lit(3), "id"), F.lit(1 << 30)) < int(max_rows / total * (1 << 30)))
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(known), "id")  # max_rows bounds the broadcast side


def fit_logistic(x: np.ndarray, y: np.ndarray, prior: np.ndarray, strength: float = 1.0) -> np.ndarray:
    """Weights of a logistic model, drawn towards ``prior`` by a squared penalty; Newton steps on few columns."""
    w = prior.astype(float).copy()

    def loss(v: np.ndarray) -> float:
        z = x @ v
        return float((np.logaddexp(0, z) - y * z).sum() + strength * ((v - prior) ** 2).sum() / 2)

    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        gradient = x.T @ (p - y) + strength * (w - prior)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + strength * np.eye(len(w)), gradient)
        size = 1.0
        while loss(w - size * step) > loss(w) and size > 1e-6:
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-8:
            break
    return w
