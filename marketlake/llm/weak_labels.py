"""Weak supervision: train on labeler votes instead of true labels (Dawid and Skene, 1979; Ratner et al., 2016).

Both models are fitted on distinct patterns weighted by count, so their cost does not grow with the corpus.
"""

from __future__ import annotations

import numpy as np

# Prior labeler accuracy by vote polarity, and the strength of that prior as a pseudo-count of votes.
# Negative rules are more specific than the positive rules they counter, so they get a higher prior.
PRIOR_ACCURACY = {1: 0.8, -1: 0.9}
PRIOR_VOTES = 20
ACCURACY_RANGE = (0.55, 0.99)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def log_odds(probability: np.ndarray | float) -> np.ndarray:
    """Convert probabilities to log odds (the inverse of ``sigmoid``)."""
    return np.log(probability / (1 - probability))


def posterior(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the positive-class probability for each row of votes (1, -1, or 0 to abstain) under a uniform prior."""
    return sigmoid(votes @ log_odds(accuracies))


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, prior: np.ndarray, max_iter: int = 1000
) -> np.ndarray:
    """Estimate each labeler's accuracy from agreement between labelers, using expectation-maximisation."""
    accuracies = prior
    for _ in range(max_iter):
        positives = counts * posterior(votes, accuracies)
        correct = positives @ (votes > 0) + (counts - positives) @ (votes < 0)
        updated = np.clip(
            (correct + PRIOR_VOTES * prior) / (counts @ (votes != 0) + PRIOR_VOTES),
            *ACCURACY_RANGE,
        )
        if np.allclose(updated, accuracies, rtol=0, atol=1e-8):
            break
        accuracies = updated
    return accuracies


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    penalty: float = 0.01,
) -> np.ndarray:
    """Fit logistic regression weights to soft labels using damped Newton steps.

    A ridge penalty shrinks the weights toward ``prior``, so features that never occur keep their prior weight.
    """
    weights = prior.astype(float)
    for _ in range(200):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + penalty * (
            weights - prior
        )
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return weights
