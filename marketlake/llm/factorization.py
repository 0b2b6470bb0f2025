"""A second-order factorization machine (Rendle, 2010) for binary classification on sparse binary features."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from marketlake.llm.weak_labels import sigmoid


@dataclass(frozen=True)
class TrainingConfig:
    """Mini-batch Adam hyperparameters. Small datasets train for more than ``epochs`` epochs to reach ``min_steps``."""

    factors: int = 8
    epochs: int = 4
    min_steps: int = 300
    batch_rows: int = 256
    learning_rate: float = 0.05
    linear_penalty: float = 0.1
    factor_penalty: float = 5.0
    seed: int = 42


class _Batch:
    """A batch of sparse rows, stored as flat arrays of feature indices and row indices."""

    def __init__(self, rows: Sequence[np.ndarray]):
        self.sizes = np.fromiter(map(len, rows), np.int64)
        self.features = np.concatenate(rows)
        self.row_of = np.repeat(np.arange(len(rows)), self.sizes)

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.row_of, values, len(self.sizes))


@dataclass(frozen=True)
class FactorizationMachine:
    """Models a row's logit as the sum of the ``bias``, its features' ``weights``, and their pairwise interactions.

    Each interaction is the dot product of two features' columns in ``factors``. The number of pairs is quadratic
    in the row length, so their sum is divided by the square root of that length to limit the logits of long rows.
    """

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: Sequence[np.ndarray]) -> np.ndarray:
        """Return the positive-class probability for each row of distinct feature indices."""
        return sigmoid(self._forward(_Batch(rows))[0])

    def _forward(self, batch: _Batch) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits and their gradients with respect to the factors of each active feature."""
        active_factors = self.factors[:, batch.features]
        factor_sums = np.stack([batch.row_sums(factor) for factor in active_factors])
        logit_grads = (factor_sums[:, batch.row_of] - active_factors) / np.sqrt(
            batch.sizes[batch.row_of]
        )
        interactions = (active_factors * logit_grads).sum(axis=0) / 2
        return (
            self.bias + batch.row_sums(self.weights[batch.features] + interactions),
            logit_grads,
        )

    def _gradients(self, batch: _Batch, labels: np.ndarray) -> list[np.ndarray]:
        logits, logit_grads = self._forward(batch)
        errors = (sigmoid(logits) - labels) / len(labels)
        feature_errors = errors[batch.row_of]
        dim = len(self.weights)
        factor_grads = np.stack(
            [
                np.bincount(batch.features, feature_errors * grad, dim)
                for grad in logit_grads
            ]
        )
        return [
            errors.sum(keepdims=True),
            np.bincount(batch.features, feature_errors, dim),
            factor_grads,
        ]


def fit_factorization_machine(
    rows: Sequence[np.ndarray],
    labels: np.ndarray,
    prior_scales: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> FactorizationMachine:
    """Fit the model by minimising log loss. ``prior_scales`` is the scale of the prior on each linear weight.

    Unless both classes are present, training is skipped and the model predicts the smoothed base rate for every row.
    """
    rng = np.random.default_rng(config.seed)
    bias = np.array([math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 2))])
    factors = np.zeros((config.factors, len(prior_scales)))
    model = FactorizationMachine(bias, np.zeros(len(prior_scales)), factors)
    if not 0 < labels.sum() < len(labels):
        return model

    factors += rng.normal(0, 0.01, factors.shape)
    parameters = [model.bias, model.weights, factors]
    lr_scales = [1.0, prior_scales, 1.0]
    penalties = [0.0, config.linear_penalty / prior_scales**2, config.factor_penalty]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    num_batches = math.ceil(len(rows) / config.batch_rows)
    epochs = max(config.epochs, math.ceil(config.min_steps / num_batches))
    batches = (
        indices
        for _ in range(epochs)
        for indices in np.array_split(rng.permutation(len(rows)), num_batches)
    )
    for step, indices in enumerate(batches, start=1):
        gradients = model._gradients(
            _Batch([rows[i] for i in indices]), labels[indices]
        )
        lr = config.learning_rate * (1 - step / (epochs * num_batches + 1))
        for param, gradient, lr_scale, penalty, m, v in zip(
            parameters,
            gradients,
            lr_scales,
            penalties,
            first_moments,
            second_moments,
            strict=True,
        ):
            gradient = gradient + penalty * param / len(rows)
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            param -= (
                lr
                * lr_scale
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-4)
            )
    return model
