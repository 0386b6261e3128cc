"""Size-limited training samples and lightweight optimisers shared by the classifiers."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    isnotnull,
    lit,
    make_valid_utf8,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from porchlight.llm.documents import settle

MAX_CLASSES = 1000


class TrainingSample(NamedTuple):
    """Labelled texts. ``weights`` have mean 1 and restore the full table's class distribution."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def collect_balanced_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> TrainingSample:
    """Collect up to ``max_rows`` distinct, untruncated texts totalling at most ``max_bytes``.

    ``labels`` has ``doc_id`` and ``label`` columns. Classes are sampled evenly until exhausted, in
    text hash order, so the sample is independent of ids and partitioning. Null labels, null texts
    and texts larger than a sixteenth of ``max_bytes`` are excluded.
    """
    texts = docs.filter(isnotnull("text")).select(
        "doc_id",
        xxhash64("text").alias("key"),
        octet_length("text").alias("bytes"),
        "text",
    )
    candidates = settle(
        texts.drop("text")
        .filter(col("bytes") <= max_bytes // 16)
        .join(labels.filter(isnotnull("label")).select("doc_id", "label"), "doc_id")
        .select("key", "bytes", "label")
        .distinct()
    )
    class_sizes = dict(candidates.groupBy("label").count().take(MAX_CLASSES + 1))
    if len(class_sizes) > MAX_CLASSES:
        raise ValueError(f"More than {MAX_CLASSES} different labels")
    if not class_sizes:
        return TrainingSample(pa.array([], pa.string()), np.zeros(0), np.zeros(0))

    class_size_map = create_map(
        *(lit(part) for entry in class_sizes.items() for part in entry)
    )
    sort_key = (
        shiftrightunsigned("key", 1).cast("double") * class_size_map[col("label")]
    )
    sampled = candidates.orderBy(sort_key, "label").limit(max_rows).toArrow()
    sampled = sampled.filter(np.cumsum(sampled["bytes"].to_numpy()) <= max_bytes)
    keys = docs.sparkSession.createDataFrame(sampled.select(["key"]))
    sampled_texts = (
        texts.join(broadcast(keys), "key", "left_semi")
        .groupBy("key")
        .agg(make_valid_utf8(F.min("text")).alias("text"))
        .toArrow()
    )
    rows = sampled.join(sampled_texts, "key").sort_by(
        [("key", "ascending"), ("label", "ascending")]
    )
    sampled_labels = rows["label"].to_numpy()
    classes, class_indices, counts = np.unique(
        sampled_labels, return_inverse=True, return_counts=True
    )
    weights = (np.array([class_sizes[label] for label in classes]) / counts)[
        class_indices
    ]
    return TrainingSample(
        rows["text"].combine_chunks(), sampled_labels, weights / weights.mean()
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    max_steps: int = 100,
) -> np.ndarray:
    """Minimise a smooth convex ``objective`` that returns its loss and gradient.

    Uses L-BFGS with a backtracking line search, starting from a vector of ``n_params`` zeros.
    """
    params = np.zeros(n_params)
    loss, gradient = objective(params)
    history = deque(maxlen=10)
    for _ in range(max_steps):
        step = -_lbfgs_direction(gradient, history)
        for _ in range(40):
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        params += step
        if loss - new_loss <= 1e-6 * abs(loss):
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        loss, gradient = new_loss, new_gradient
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


@dataclass(frozen=True)
class Calibration:
    """A logistic model that maps a few document features to the probability of label 1."""

    slopes: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> "Calibration":
        """Fit with Platt's smoothed targets, which keep the slopes finite on separable data."""
        n_positive = (labels == 1).sum()
        n_negative = (labels != 1).sum()
        targets = np.where(
            labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            slopes = params[:-1]
            logits = features @ params[:-1] + params[-1]
            errors = weights * (sigmoid(logits) - targets)
            loss = (
                weights @ (np.logaddexp(0, logits) - targets * logits)
                + 0.01 * slopes @ slopes
            )
            return loss, np.append(errors @ features + 0.02 * slopes, errors.sum())

        fitted = minimise(objective, features.shape[1] + 1)
        return cls(fitted[:-1], float(fitted[-1]))

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return sigmoid((features * self.slopes).sum(axis=1) + self.intercept)
