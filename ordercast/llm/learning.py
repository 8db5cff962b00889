"""Shared text classifier utilities: holdout split, training data sampling and small model fits."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32, xxhash64

from ordercast.session import materialize

HOLDOUT_MODULUS = 5
DOCS_PER_TASK = 2000


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set reserved for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % HOLDOUT_MODULUS == 0


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    """Sample up to ``max_docs`` documents by hash and materialize ``doc_id``, ``text``, ``label``.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1 are dropped, as are
    documents with conflicting labels. If a ``doc_id`` has several texts, the lexicographically
    greatest is used.
    """
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter(col("label").isin(0, 1))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_docs)
    )
    sample = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    by_document = sample.groupBy("doc_id", col("label").cast("int").alias("label"))
    n_partitions = max_docs // DOCS_PER_TASK + 1
    return materialize(
        by_document.agg(F.max("text").alias("text")).coalesce(n_partitions)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int = 100,
) -> np.ndarray:
    """Minimise a smooth convex function with L-BFGS, starting from ``x``, and return the solution.

    ``objective`` must return the function's value and gradient.
    """
    value, gradient = objective(x)
    history = deque(maxlen=10)
    for _ in range(max_iter):
        direction, alphas = gradient.copy(), []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ direction / (delta_x @ delta_grad))
            direction -= alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            direction *= delta_x @ delta_grad / (delta_grad @ delta_grad)
        else:
            direction /= max(np.linalg.norm(gradient), 1)
        for delta_x, delta_grad in history:
            direction += delta_x * (
                alphas.pop() - delta_grad @ direction / (delta_x @ delta_grad)
            )
        while (expected_decrease := gradient @ direction) > 1e-6 * (1 + abs(value)):
            new_value, new_gradient = objective(x - direction)
            if new_value <= value - 1e-4 * expected_decrease:
                break
            direction /= 2
        else:
            break
        history.append((-direction, new_gradient - gradient))
        x = x - direction
        value = new_value
        gradient = new_gradient
    return x


@dataclass(frozen=True)
class Calibration:
    """Logistic calibration (Platt scaling) from raw model scores to the probability of label 1."""

    slope: float
    intercept: float

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)

    def refit(
        self, scores: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.1
    ) -> "Calibration":
        """Fit a new calibration to labelled scores, L2-regularised towards the current parameters."""
        initial_params = np.array([self.slope, self.intercept])
        inputs = np.column_stack([scores, np.ones(len(scores))])

        def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            logits = inputs @ params
            delta = params - initial_params
            value = (
                np.logaddexp(0, logits).sum()
                - logits @ labels
                + l2_penalty * delta @ delta / 2
            )
            return value, (sigmoid(logits) - labels) @ inputs + l2_penalty * delta

        return Calibration(*minimise_lbfgs(loss, initial_params).tolist())
