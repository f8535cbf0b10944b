"""A factorization machine (Rendle 2010) over binary features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for proximal AdaGrad on log loss.

    Regularization is relative to the summed loss, so its effect weakens as the row count grows. Positive rows are
    oversampled by a factor of `positive_weight`. In each batch, `thinned_rows` rows get 50% feature dropout, so
    that predictions do not depend on many features being present at once.
    """

    rank: int = 8
    steps: int = 1500
    batch_rows: int = 256
    thinned_rows: int = 128
    weight_rate: float = 1.0
    factor_rate: float = 0.1
    weight_l1: float = 0.1
    factor_l2: float = 10.0
    positive_weight: float = 2.0
    seed: int = 42


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log-odds as a bias, plus a weight per active feature, plus a factor inner product per active pair."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(
        self, row_indices: np.ndarray, feature_indices: np.ndarray, row_count: int
    ) -> np.ndarray:
        """Predict a probability per row from distinct (row, feature) pairs, in time linear in the number of pairs."""
        linear_terms = self.weights - 0.5 * np.square(self.factors).sum(axis=1)
        margins = self.bias + np.bincount(
            row_indices, linear_terms[feature_indices], row_count
        )
        for factor in self.factors.T:
            margins += 0.5 * np.square(
                np.bincount(row_indices, factor[feature_indices], row_count)
            )
        return sigmoid(margins)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit(
    packed_features: np.ndarray,
    feature_count: int,
    labels: np.ndarray,
    settings: TrainingSettings,
) -> FactorizationMachine:
    """Fit a model on bit-packed features. If either label is absent, the model predicts the smoothed base rate."""
    rng = np.random.default_rng(settings.seed)
    row_count = len(labels)
    positive_count = labels.sum()
    bias = np.array(
        [np.log((positive_count + 0.5) / (row_count - positive_count + 0.5))],
        np.float32,
    )
    weights = np.zeros(feature_count, np.float32)
    factors = rng.normal(0, 0.01, (feature_count, settings.rank)).astype(np.float32)
    if positive_count in (0, row_count):
        return FactorizationMachine(float(bias[0]), weights, np.zeros_like(factors))

    targets = labels.astype(np.float32)
    squared_grad_sums = [
        np.full_like(param, 1e-6) for param in (bias, weights, factors)
    ]
    sample_weights = np.where(labels, settings.positive_weight, 1.0)
    for batch in rng.choice(
        row_count,
        (settings.steps, settings.batch_rows),
        p=sample_weights / sample_weights.sum(),
    ):
        packed_batch = packed_features[batch]
        packed_batch[: settings.thinned_rows] &= rng.integers(
            0, 256, (settings.thinned_rows, packed_features.shape[1]), np.uint8
        )
        features = np.unpackbits(packed_batch, axis=1, count=feature_count).astype(
            np.float32
        )
        factor_sums = features @ factors
        linear_terms = weights - 0.5 * np.square(factors).sum(axis=1)
        errors = (
            sigmoid(
                bias
                + features @ linear_terms
                + 0.5 * np.square(factor_sums).sum(axis=1)
            )
            - targets[batch]
        ) / len(batch)
        weight_grads = errors @ features
        factor_grads = (
            features.T @ (errors[:, None] * factor_sums)
            - weight_grads[:, None] * factors
        )

        _adagrad_step(bias, errors.sum(), squared_grad_sums[0], settings.weight_rate)
        shrinkage = _adagrad_step(
            weights, weight_grads, squared_grad_sums[1], settings.weight_rate
        ) * (settings.weight_l1 / row_count)
        weights -= np.clip(weights, -shrinkage, shrinkage)
        factors /= 1 + _adagrad_step(
            factors, factor_grads, squared_grad_sums[2], settings.factor_rate
        ) * (settings.factor_l2 / row_count)
    return FactorizationMachine(
        float(bias[0]), weights.astype(float), factors.astype(float)
    )


def _adagrad_step(
    params: np.ndarray,
    grads: np.ndarray,
    squared_grad_sums: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    """Apply one AdaGrad update in place and return the effective learning rate of each parameter."""
    squared_grad_sums += np.square(grads)
    step_sizes = learning_rate / np.sqrt(squared_grad_sums)
    params -= step_sizes * grads
    return step_sizes
