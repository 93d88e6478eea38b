"""Cumulative-link regression (McCullagh, 1980) on sparse features.

A single weight vector scores each document, and ordered thresholds map the score to grades:
P(grade >= k) = sigmoid(score - threshold[k]). These probabilities are always monotonic in k.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

from route_adherence.llm.batches import parent_indices
from route_adherence.llm.text_features import BUCKETS, SparseFeatures

# Smoothing prior: treat each feature as if it also occurred in this many average documents, to discount rare ones.
PRIOR_DOC_COUNT = 6

# Features whose association with the grade is below this get zero weight. This prunes most of the vocabulary.
MIN_ASSOCIATION = 0.06

ENTRIES_PER_CHUNK = 1 << 16
MAX_STEPS = 80
LBFGS_HISTORY_SIZE = 8
TOLERANCE = 1e-4

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def fit_cumulative_link(
    features: SparseFeatures, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the per-bucket weights and ascending thresholds. Labels must be 0, 1, ... with no gaps.

    The likelihood has a ridge penalty that is weaker for features whose presence is associated with the grade.
    Otherwise, on a small sample, the model overfits to each document's rare words instead of the informative ones.
    """
    rows = parent_indices(features.splits).astype(np.int32)
    num_thresholds = int(labels.max())
    association = _compute_association(rows, features.buckets, labels)
    is_selected = association >= MIN_ASSOCIATION
    selected = np.flatnonzero(is_selected)
    entry_mask = is_selected[features.buckets]
    scales = 0.05 + (3 * association[selected]) ** 3
    rows = rows[entry_mask]
    values = features.values[entry_mask]
    columns = (np.cumsum(is_selected, dtype=np.int32) - 1)[features.buckets[entry_mask]]
    # Precondition by centring the features and scaling by their spread. The optimum is unchanged, but this stops
    # frequent features from making the optimizer oscillate, which would make the result sensitive to rounding.
    means = np.bincount(columns, values, len(selected)) * scales / len(labels)
    sum_squares = (
        np.bincount(columns, values**2, len(selected)) * scales**2
        - len(labels) * means**2
    )
    preconditioner = 1 / np.sqrt(
        1 + np.concatenate([np.full(num_thresholds, len(labels)), sum_squares])
    )
    order = np.argsort(columns, kind="stable").astype(np.int32)
    matrix = _SparseRows(rows, columns, values, len(labels))
    transposed = _SparseRows(columns[order], rows[order], values[order], len(selected))

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gaps, weights = np.split(params * preconditioner, [num_thresholds])
        gaps[0] += _dot(means, weights)
        return gaps, weights

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        gaps, weights = unpack_params(params)
        scores = matrix.times(weights * scales)
        loss, grad_scores, grad_thresholds = _log_loss(
            scores, _gaps_to_thresholds(gaps), labels
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * np.concatenate(
            [[1], _sigmoid(gaps[1:])]
        )
        grad_weights = (
            transposed.times(grad_scores) * scales
            + grad_gaps[0] * means
            + penalty * weights
        )
        return (
            loss + penalty * _dot(weights, weights) / 2,
            np.concatenate([grad_gaps, grad_weights]) * preconditioner,
        )

    gaps, fitted_weights = unpack_params(
        _minimize(objective, np.zeros(num_thresholds + len(selected)))
    )
    weights = np.zeros(BUCKETS, np.float32)
    weights[selected] = fitted_weights * scales
    return weights, _gaps_to_thresholds(gaps)


class _SparseRows:
    """A sparse matrix built from entries sorted by row. Multiplication is chunked to fit in the CPU cache."""

    def __init__(
        self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, num_rows: int
    ) -> None:
        self._height, self._slices = num_rows, []
        for offset in range(0, len(rows), ENTRIES_PER_CHUNK):
            chunk = slice(offset, offset + ENTRIES_PER_CHUNK)
            starts = np.flatnonzero(np.diff(rows[chunk], prepend=-1))
            self._slices.append(
                (rows[chunk][starts], starts, columns[chunk], values[chunk])
            )

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a dense vector."""
        result = np.zeros(self._height)
        for rows, starts, columns, values in self._slices:
            terms = vector.take(columns)
            terms *= values
            result[rows] += np.add.reduceat(terms, starts)
        return result


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a single-threaded dot product. BLAS threading is slower here and makes rounding non-deterministic."""
    return np.einsum("i,i", a, b)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _gaps_to_thresholds(gaps: np.ndarray) -> np.ndarray:
    """Convert gaps to ascending thresholds: the first is unconstrained and each later one adds a softplus."""
    return np.cumsum(np.concatenate([gaps[:1], np.logaddexp(0, gaps[1:]) + 1e-9]))


def _log_loss(
    scores: np.ndarray, thresholds: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients with respect to the scores and thresholds.

    Uses sigmoid(u) - sigmoid(l) = sigmoid(u) * sigmoid(-l) * (1 - exp(l - u)) to avoid catastrophic cancellation.
    """
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    upper = edges[labels + 1] - scores
    lower = edges[labels] - scores
    width = np.diff(edges)[labels]
    width_factor = -np.expm1(-width)
    loss = np.sum(
        np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(width_factor)
    )
    grad_log_factor = np.exp(-width) / width_factor
    grad_upper = -_sigmoid(-upper) - grad_log_factor
    grad_lower = _sigmoid(lower) + grad_log_factor
    grad_edges = np.bincount(labels + 1, grad_upper, len(edges)) + np.bincount(
        labels, grad_lower, len(edges)
    )
    return loss, -grad_upper - grad_lower, grad_edges[1:-1]


def _compute_association(
    rows: np.ndarray, buckets: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Score each bucket from 0 to 1 by how well its presence separates any one grade from the higher grades."""
    doc_freq = np.bincount(buckets, minlength=BUCKETS)
    association = np.zeros(BUCKETS)
    for label in range(labels.max()):
        observed = np.bincount(buckets[(labels == label)[rows]], minlength=BUCKETS)
        expected = doc_freq * np.mean(labels[labels >= label] == label)
        association = np.maximum(
            association, np.abs(observed - expected) / (doc_freq + PRIOR_DOC_COUNT)
        )
        doc_freq -= observed
    return association


def _minimize(objective: Objective, params: np.ndarray) -> np.ndarray:
    """Minimize the objective using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(MAX_STEPS):
        direction = _descent_direction(gradient, history)
        step_size = 1.0
        while (trial := objective(params + step_size * direction))[
            0
        ] > loss + 1e-4 * step_size * _dot(gradient, direction):
            step_size /= 2
            if step_size < 1e-10:
                return params
        step = step_size * direction
        grad_diff = trial[1] - gradient
        improvement = loss - trial[0]
        if _dot(step, grad_diff) > 0:
            history.append((step, grad_diff))
        params, (loss, gradient) = params + step, trial
        if improvement <= TOLERANCE * loss and len(history) == LBFGS_HISTORY_SIZE:
            break
    return params


def _descent_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return -gradient / max(np.sqrt(_dot(gradient, gradient)), 1.0)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= _dot(step, grad_diff) / _dot(grad_diff, grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - _dot(grad_diff, direction) / _dot(step, grad_diff)) * step
    return direction
