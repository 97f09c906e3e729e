"""A second-order factorization machine over binary features (Rendle, 2010)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import cycle

import numpy as np


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """A binary matrix of ``count`` rows in COO format: feature ``columns[i]`` is set in row ``rows[i]``."""

    rows: np.ndarray
    columns: np.ndarray
    count: int

    def every(self, start: int, step: int) -> SparseBinaryMatrix:
        """Return every ``step``-th row, beginning at ``start``."""
        mask = self.rows % step == start
        return SparseBinaryMatrix(
            self.rows[mask] // step,
            self.columns[mask],
            len(range(start, self.count, step)),
        )

    def per_row(self, feature_values: np.ndarray) -> np.ndarray:
        """Sum values over each row's features: ``feature_values @ X.T``, where ``X`` is this matrix."""
        return _scatter_add(feature_values, self.columns, self.rows, self.count)

    def per_feature(self, row_values: np.ndarray, num_features: int) -> np.ndarray:
        """Sum values over the rows that have each feature: ``row_values @ X``, where ``X`` is this matrix."""
        return _scatter_add(row_values, self.rows, self.columns, num_features)


def _scatter_add(
    values: np.ndarray, sources: np.ndarray, targets: np.ndarray, size: int
) -> np.ndarray:
    return np.array(
        [np.bincount(targets, row[sources], size) for row in values], float
    ).reshape(len(values), size)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass
class FactorizationMachine:
    """Binary classifier whose logit sums ``bias``, feature ``weights`` and pairwise dot products of ``factors``."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def _forward(self, data: SparseBinaryMatrix) -> tuple[np.ndarray, np.ndarray]:
        # Compute pairwise interactions in linear time as (square of the sum - sum of squares) / 2.
        factor_sums = data.per_row(self.factors)
        linear_terms = data.per_row(
            (self.weights - (self.factors**2).sum(axis=0) / 2)[None]
        )[0]
        return (
            _sigmoid(self.bias + linear_terms + (factor_sums**2).sum(axis=0) / 2),
            factor_sums,
        )

    def probabilities(self, data: SparseBinaryMatrix) -> np.ndarray:
        return self._forward(data)[0]

    def gradients(
        self, data: SparseBinaryMatrix, labels: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the gradients of the summed log loss with respect to the bias, weights and factors."""
        probabilities, factor_sums = self._forward(data)
        errors = probabilities - labels
        weight_grad = data.per_feature(errors[None], len(self.weights))[0]
        return (
            errors.sum(),
            weight_grad,
            data.per_feature(errors * factor_sums, len(self.weights))
            - weight_grad * self.factors,
        )


class _Adam:
    """Adam moment estimates for one parameter's gradient (Kingma and Ba, 2015)."""

    def __init__(self) -> None:
        self.mean = self.square = self.steps = 0

    def direction(self, gradient: np.ndarray | float) -> tuple[np.ndarray, np.ndarray]:
        """Update the moments and return the bias-corrected mean gradient and its inverse RMS scale."""
        self.steps += 1
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.square = 0.95 * self.square + 0.05 * gradient**2
        return self.mean / (1 - 0.9**self.steps), 1 / (
            np.sqrt(self.square / (1 - 0.95**self.steps)) + 1e-6
        )


def fit(
    data: SparseBinaryMatrix,
    labels: np.ndarray,
    penalties: np.ndarray,
    rank: int,
    factor_penalty: float = 2.0,
    steps: int = 200,
    learning_rate: float = 0.15,
    entries_per_batch: int = 250_000,
) -> FactorizationMachine:
    """Minimise the log loss with proximal Adam, cycling through mini-batches.

    Weights are L1-regularised by the per-feature ``penalties``, which leaves most at zero. Factors are
    L2-regularised by ``penalties`` plus ``factor_penalty``, so they only fit what the weights cannot explain.
    """
    num_positives = labels.sum()
    model = FactorizationMachine(
        float(np.log((num_positives + 0.5) / (len(labels) - num_positives + 0.5))),
        np.zeros(len(penalties)),
        np.random.default_rng(0).normal(0, 0.01, (rank, len(penalties))),
    )
    bias_adam = _Adam()
    weight_adam = _Adam()
    factor_adam = _Adam()
    num_batches = 1 + len(data.rows) // entries_per_batch
    batches = cycle(
        (data.every(start, num_batches), labels[start::num_batches])
        for start in range(num_batches)
    )
    for step_size in np.linspace(
        learning_rate, 0, max(steps, 4 * num_batches), endpoint=False
    ):
        bias_grad, weight_grad, factor_grad = (
            num_batches * grad for grad in model.gradients(*next(batches))
        )
        model.bias -= step_size * float(np.multiply(*bias_adam.direction(bias_grad)))
        gradient, scale = weight_adam.direction(weight_grad)
        updated = model.weights - step_size * scale * gradient
        model.weights = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * scale * penalties, 0
        )
        factor_grad += (factor_penalty + penalties) * model.factors
        model.factors -= (
            step_size / 4 * np.multiply(*factor_adam.direction(factor_grad))
        )
    return model
