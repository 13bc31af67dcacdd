"""Weak supervision from noisy labelers (Dawid and Skene, 1979; Ratner et al., 2016).

Both estimators take rows that Spark has already grouped and counted, so their input does not scale
with the corpus. A vote is 1 (positive), -1 (negative) or 0 (abstain).
"""

import numpy as np

# The prior on labeler reliability, and its strength as a pseudo-count of votes.
PRIOR_RELIABILITY = 0.85
PRIOR_VOTES = 50
# Assume every labeler is better than chance but not perfect.
RELIABILITY_RANGE = (0.55, 0.99)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def logit(probabilities: np.ndarray) -> np.ndarray:
    """Convert probabilities to log odds."""
    return np.log(probabilities / (1 - probabilities))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, steps: int = 200
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    `votes` has a row per vote pattern and a column per labeler; `counts` holds each pattern's
    frequency. Patterns with a single vote are ignored because they fit any reliability equally well.
    """
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(steps):
        posterior = sigmoid(votes @ logit(reliabilities))[:, None]
        expected_correct = counts @ (
            (votes > 0) * posterior + (votes < 0) * (1 - posterior)
        )
        accuracy = (expected_correct + PRIOR_RELIABILITY * PRIOR_VOTES) / (
            counts @ np.abs(votes) + PRIOR_VOTES
        )
        reliabilities = np.clip(accuracy, *RELIABILITY_RANGE)
    return reliabilities


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    steps: int = 200,
) -> np.ndarray:
    """Fit logistic regression weights to soft `targets`, with unit L2 regularisation toward `prior`.

    Each row of `features` holds the indices of the weights that sum to its log odds. Each step
    minimises a separable quadratic bound on the loss, so it needs no learning rate and never overshoots.
    """
    features_per_row = features.shape[1]

    def sum_by_feature(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            features.ravel(), np.repeat(values, features_per_row), len(prior)
        )

    weights = prior.copy()
    curvature = sum_by_feature(counts) * features_per_row / 4 + 1
    for _ in range(steps):
        errors = counts * (sigmoid(weights[features].sum(axis=1)) - targets)
        weights -= (sum_by_feature(errors) + weights - prior) / curvature
    return weights
