"""Weak supervision: learn from labeler votes without ground-truth labels.

Each labeler is assumed to have its own accuracy when it does not abstain, independent of the other
labelers. Expectation-maximization estimates these reliabilities from labeler agreement, as in
Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates" (1979).
"""

from collections.abc import Sequence

import numpy as np

from chargebook.llm.learning import sigmoid


def posteriors(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the positive-class probability for each row of votes (1, -1, or 0 to abstain)."""
    return sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def estimate_reliabilities(
    votes: np.ndarray,
    counts: np.ndarray,
    prior: Sequence[float],
    prior_weight: int = 20,
) -> np.ndarray:
    """Estimate each labeler's reliability from distinct vote patterns and their counts.

    The `prior` reliabilities carry the weight of `prior_weight` votes. Estimates are clipped so
    that no labeler is treated as perfect or worse than chance.
    """
    # Single-vote rows say nothing about agreement. They only slow convergence to the same result.
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    n_votes = counts @ abs(votes)
    prior = reliabilities = np.asarray(prior)
    for _ in range(1000):
        p_positive = posteriors(votes, reliabilities)[:, None]
        expected_correct = counts @ (
            (votes > 0) * p_positive + (votes < 0) * (1 - p_positive)
        )
        accuracies = (expected_correct + prior_weight * prior) / (
            n_votes + prior_weight
        )
        previous = reliabilities
        reliabilities = np.clip(accuracies, 0.5, 0.99)
        if np.abs(reliabilities - previous).max() < 1e-7:
            break
    return reliabilities


def fit_soft_labels(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
    l2_penalty: float = 1.0,
    steps: int = 300,
) -> np.ndarray:
    """Fit logistic regression to soft labels, where each row of `features` lists feature indices.

    Weights start at `prior` and are regularized toward it, so unseen features keep their prior.
    """
    active_features, inverse_indices = np.unique(features, return_inverse=True)
    weights = prior[active_features]
    squared_grad_sum = np.full(len(active_features), 1e-2)
    for _ in range(steps):
        errors = sample_weights * (
            sigmoid(weights[inverse_indices].sum(axis=1)) - targets
        )
        gradient = np.bincount(
            inverse_indices.ravel(),
            errors.repeat(features.shape[1]),
            len(active_features),
        )
        gradient = gradient + l2_penalty * (weights - prior[active_features])
        squared_grad_sum += gradient**2
        weights -= 0.5 * gradient / np.sqrt(squared_grad_sum)
    all_weights = prior.astype(np.float32)
    all_weights[active_features] = weights
    return all_weights
