"""Shared classifier training utilities: cross-validation folds, bounded sampling of labelled texts, and L-BFGS."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapmart.sources.scratch import materialize

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Return a deterministic sample of untruncated texts as ``text``, ``label`` and the hash sort key ``draw``.

    ``labels`` has ``doc_id`` and ``label``. Texts are taken in hash order until either limit is reached.
    Duplicate texts are collapsed into one row with their majority label. Null texts and labels other than
    0 and 1 are unusable for training and are dropped.
    """
    majority_label = F.round(F.avg("label")).cast("int").alias("label")
    valid_labels = (
        labels.where(F.col("label").isin(0, 1)).groupBy("doc_id").agg(majority_label)
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id")).limit(max_documents)
    texts = documents.select("doc_id", "text").where(
        F.octet_length("text") <= max_bytes
    )
    deduplicated = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(majority_label)
    )
    sample = materialize(
        deduplicated.withColumns(
            {"draw": F.xxhash64("text"), "size": F.octet_length("text")}
        )
    )

    sizes = sample.select("draw", "size").orderBy("draw").limit(max_documents).toArrow()
    hashes_within_limit = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_bytes
    ]
    return sample.where(F.col("draw") <= int(max(hashes_within_limit, default=0))).drop(
        "size"
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflowing on large magnitudes."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def minimize(
    objective: Objective, n_params: int, tolerance: float = 1e-7
) -> np.ndarray:
    """Return the ``n_params`` parameters that minimise a smooth convex objective, which returns (value, gradient).

    Runs L-BFGS from zero until the relative improvement of a step falls below ``tolerance``.
    """
    params = np.zeros(n_params)
    value, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=30)
    while True:
        step = -_newton_direction(gradient, history)
        new_value, new_gradient = objective(params + step)
        while new_value > value + 1e-4 * (gradient @ step):
            step /= 2
            new_value, new_gradient = objective(params + step)
        if not value - new_value > tolerance * max(abs(value), 1):
            return params + step
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        value = new_value
        gradient = new_gradient


def _newton_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        direction += step * (
            alphas.pop() - gradient_delta @ direction / (step @ gradient_delta)
        )
    return direction
