"""Shared classifier utilities: bounded sampling of labelled documents and model fitting."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    isnotnull,
    lit,
    xxhash64,
)

_LBFGS_HISTORY_SIZE = 10


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether an id is in the deterministic 25% holdout set used for evaluation."""
    return coalesce(crc32(col(id_col).cast("string")) % 4 == 2, lit(False))


def sample_labels(labels: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows of ``doc_id`` and ``label`` by hash; safe to broadcast.

    Null ids and labels other than 0 and 1 are dropped. An id with both labels is labelled 1.
    """
    label = col(label_col).cast("int")
    valid_labels = labels.filter(isnotnull("doc_id") & label.isin(0, 1))
    deduplicated = valid_labels.groupBy("doc_id").agg(F.max(label).alias("label"))
    return broadcast(deduplicated.orderBy(xxhash64("doc_id"), "doc_id").limit(limit))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def log_loss(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, logits) - targets * logits


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    max_steps: int = 300,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimise a smooth function with L-BFGS. ``objective`` returns its value and gradient."""
    params, (loss, gradient) = initial_params, objective(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_lbfgs_direction(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
            if np.abs(step).max() < 1e-12:
                return params
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if improvement <= tolerance * abs(loss):
            break
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
        else:
            history.clear()
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
