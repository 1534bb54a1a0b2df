"""Weak supervision: learn from labeler votes without ground-truth labels.

Both models are fitted on a histogram with one row per distinct pattern and its span count, so their cost does not
depend on corpus size. See Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates Using the
EM Algorithm" (1979), and Ratner et al., "Data Programming" (2016).
"""

import numpy as np

_PRIOR_VOTES = 20
_RELIABILITY_RANGE = (0.5, 0.99)
_ALL_ABSTAIN_PROBABILITY = 0.02
_MAX_STEPS = 500
_TOLERANCE = 1e-9


def log_odds(probability: np.ndarray) -> np.ndarray:
    """Compute the logit, the inverse of the logistic function."""
    return np.log(probability / (1 - probability))


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def compute_soft_labels(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the positive-class probability per row of votes. Rows where all labelers abstain are assumed negative."""
    return np.where(
        votes.any(axis=1),
        _logistic(votes @ log_odds(reliabilities)),
        _ALL_ABSTAIN_PROBABILITY,
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, by expectation-maximisation starting from `prior`.

    A single vote gives no information about agreement, so only patterns with multiple votes are used.
    """
    has_multiple_votes = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_multiple_votes]
    counts = counts[has_multiple_votes]
    reliabilities = prior
    for _ in range(_MAX_STEPS):
        soft_labels = compute_soft_labels(votes, reliabilities)[:, None]
        expected_correct = counts @ (
            (votes > 0) * soft_labels + (votes < 0) * (1 - soft_labels)
        )
        estimate = (expected_correct + _PRIOR_VOTES * prior) / (
            counts @ np.abs(votes) + _PRIOR_VOTES
        )
        reliabilities, previous = np.clip(estimate, *_RELIABILITY_RANGE), reliabilities
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            break
    return reliabilities


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression to soft labels by damped Newton steps, with a unit L2 penalty centred on `prior`."""
    weights = prior
    for _ in range(_MAX_STEPS):
        predicted = _logistic(features @ weights)
        gradient = features.T @ (counts * (predicted - labels)) + weights - prior
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        step_norm = np.abs(step).sum()
        weights = weights - step / max(1.0, step_norm)
        if step_norm < _TOLERANCE:
            break
    return weights
