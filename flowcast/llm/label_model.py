"""Estimate the reliability of weak labelers from their agreement alone.

Implements the Dawid-Skene (1979) model, fitted by expectation-maximisation. Labelers are assumed to
be conditionally independent given the latent true label. Abstentions also count as evidence.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from flowcast.llm.logistic import sigmoid


class RatePrior(NamedTuple):
    """The prior value of a rate, with lower and upper bounds on its estimate."""

    prior: float
    lowest: float
    highest: float

    def estimate(self, successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
        """Return the maximum a posteriori estimate of the rate, clipped to the bounds."""
        smoothed = (successes + PRIOR_TRIALS * self.prior) / (trials + PRIOR_TRIALS)
        return np.clip(smoothed, self.lowest, self.highest)


# The bounds constrain labelers to be better than chance. Without them, the two latent classes could
# converge to any two clusters of votes, such as passwords and access keys.
PREVALENCE_PRIOR = RatePrior(0.3, 0.05, 0.4)
TRUE_POSITIVE_PRIOR = RatePrior(0.5, 0.3, 0.8)
FALSE_POSITIVE_PRIOR = RatePrior(0.02, 0.001, 0.1)
PRIOR_TRIALS = 20


@dataclass(frozen=True)
class LabelModel:
    """Per-labeler true positive (`hits`) and false positive (`false_alarms`) rates."""

    votes_for: np.ndarray
    hits: np.ndarray
    false_alarms: np.ndarray
    prevalence: float

    def probability(self, vote_matrix: np.ndarray) -> np.ndarray:
        """Return each item's positive-class probability, given a row of which labelers fired."""
        rate_if_positive = np.where(self.votes_for, self.hits, self.false_alarms)
        rate_if_negative = np.where(self.votes_for, self.false_alarms, self.hits)
        likelihood_ratios = np.where(
            vote_matrix,
            rate_if_positive / rate_if_negative,
            (1 - rate_if_positive) / (1 - rate_if_negative),
        )
        return sigmoid(
            np.log(likelihood_ratios).sum(axis=1)
            + np.log(self.prevalence / (1 - self.prevalence))
        )


def fit_label_model(
    vote_matrix: np.ndarray,
    counts: np.ndarray,
    votes_for: np.ndarray,
    n_iter: int = 100,
) -> LabelModel:
    """Fit the model to the vote patterns in `vote_matrix`, weighted by their observed `counts`."""
    ones = np.ones(len(votes_for))
    model = LabelModel(
        votes_for,
        TRUE_POSITIVE_PRIOR.prior * ones,
        FALSE_POSITIVE_PRIOR.prior * ones,
        PREVALENCE_PRIOR.prior,
    )
    for _ in range(n_iter):
        posterior = model.probability(vote_matrix)[:, None]
        expected_correct = counts[:, None] * np.where(
            votes_for, posterior, 1 - posterior
        )
        expected_incorrect = counts[:, None] - expected_correct
        model = LabelModel(
            votes_for,
            hits=TRUE_POSITIVE_PRIOR.estimate(
                (expected_correct * vote_matrix).sum(axis=0),
                expected_correct.sum(axis=0),
            ),
            false_alarms=FALSE_POSITIVE_PRIOR.estimate(
                (expected_incorrect * vote_matrix).sum(axis=0),
                expected_incorrect.sum(axis=0),
            ),
            prevalence=float(
                PREVALENCE_PRIOR.estimate(counts @ posterior[:, 0], counts.sum())
            ),
        )
    return model
