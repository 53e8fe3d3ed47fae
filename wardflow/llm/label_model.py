"""Estimate the accuracy of heuristic labeling functions from their agreement alone, using expectation-maximization.

Implements the two-class model of Dawid and Skene (1979): labeling functions are conditionally independent given a
document's true class, and each has separate accuracies on good and bad documents. Abstentions carry no information.
"""

from dataclasses import dataclass

import numpy as np

GOOD, ABSTAIN, BAD = 1, 0, -1

# Prior accuracies of a labeling function, and the prior's weight as a pseudo-count of votes. Each function detects one
# defect, so it rarely rejects a good document but accepts many bad documents that have other defects.
PRIOR_ACCURACY_ON_GOOD = 0.99
PRIOR_ACCURACY_ON_BAD = 0.6
PRIOR_VOTES = 10

# Lower bound on accuracy for good documents. Without it, fitting a mostly low-quality corpus would identify one type of
# bad document as the good class.
MIN_ACCURACY_ON_GOOD = 0.95

MAX_ITERATIONS = 500
TOLERANCE = 1e-8


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document and the per-class accuracy of each labeling function."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit to the distinct rows of ``votes`` (one column per labeling function), weighted by document ``counts``."""
        n_labelers = votes.shape[1]
        model = cls(
            0.5,
            np.full(n_labelers, PRIOR_ACCURACY_ON_GOOD),
            np.full(n_labelers, PRIOR_ACCURACY_ON_BAD),
        )
        posterior = model.posterior(votes)
        for _ in range(MAX_ITERATIONS):
            good_weights = counts * posterior
            bad_weights = counts * (1 - posterior)
            model = cls(
                (good_weights.sum() + 1) / (counts.sum() + 2),
                np.maximum(
                    _estimate_accuracy(
                        votes, good_weights, GOOD, PRIOR_ACCURACY_ON_GOOD
                    ),
                    MIN_ACCURACY_ON_GOOD,
                ),
                _estimate_accuracy(votes, bad_weights, BAD, PRIOR_ACCURACY_ON_BAD),
            )
            prev_posterior = posterior
            posterior = model.posterior(votes)
            if np.abs(posterior - prev_posterior).max(initial=0) < TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the document is good, for each row of ``votes``."""
        good_log_ratios = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_log_ratios = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return logistic(
            prior_log_odds
            + (votes == GOOD) @ good_log_ratios
            + (votes == BAD) @ bad_log_ratios
        )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _estimate_accuracy(
    votes: np.ndarray, weights: np.ndarray, true_label: int, prior: float
) -> np.ndarray:
    return (weights @ (votes == true_label) + PRIOR_VOTES * prior) / (
        weights @ (votes != ABSTAIN) + PRIOR_VOTES
    )
