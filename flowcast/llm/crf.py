"""A linear-chain conditional random field with two labels (Lafferty et al., 2001)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from flowcast.llm.logistic import minimize

# Training splits longer sequences into chains of this length so they can be padded to one shape.
CHAIN_LENGTH = 64

Features = Sequence[Sequence[str]]


@dataclass(frozen=True)
class ChainCRF:
    """A binary linear-chain CRF.

    `weights` holds each feature's emission weight for the positive label, and `transitions[a][b]`
    is the score of a transition from label a to label b.
    """

    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, sequence: Features) -> list[bool]:
        """Return the highest-scoring labels using Viterbi decoding. Ties resolve to False."""
        scores, backpointers = (0.0, 0.0), []
        for position, features in enumerate(sequence):
            if position:
                path_scores = [
                    [scores[a] + self.transitions[a][b] for a in (0, 1)] for b in (0, 1)
                ]
                backpointers.append(
                    [from_true > from_false for from_false, from_true in path_scores]
                )
                scores = max(path_scores[0]), max(path_scores[1])
            scores = scores[0], scores[1] + sum(
                self.weights.get(name, 0.0) for name in features
            )
        labels = [scores[1] > scores[0]] if sequence else []
        for pointers in reversed(backpointers):
            labels.append(pointers[labels[-1]])
        return labels[::-1]


def fit_crf(
    examples: Sequence[tuple[Features, Sequence[bool]]], l2: float = 1.0
) -> ChainCRF:
    """Fit a CRF by maximizing the L2-regularized conditional log-likelihood of the labels."""
    chains = [
        (sequence[start : start + CHAIN_LENGTH], labels[start : start + CHAIN_LENGTH])
        for sequence, labels in examples
        for start in range(0, len(labels), CHAIN_LENGTH)
    ]
    if not chains:
        raise ValueError("There is nothing to learn from")
    items = [features for sequence, _ in chains for features in sequence]
    feature_names, feature_idx = np.unique(
        [name for item in items for name in item], return_inverse=True
    )
    item_idx = np.repeat(np.arange(len(items)), [len(features) for features in items])
    mask = np.arange(CHAIN_LENGTH) < np.array([[len(labels)] for _, labels in chains])
    targets = np.zeros(mask.shape, int)
    targets[mask] = [label for _, labels in chains for label in labels]
    observed_transitions = np.bincount(
        (2 * targets[:, :-1] + targets[:, 1:])[mask[:, 1:]], minlength=4
    )
    observed = np.append(
        observed_transitions, np.bincount(feature_idx, targets[mask][item_idx])
    )

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = np.zeros((*mask.shape, 2))
        emissions[mask, 1] = np.bincount(
            item_idx, parameters[4:][feature_idx], len(items)
        )
        transitions = parameters[:4].reshape(2, 2)
        log_partition, marginals, expected_transitions = _forward_backward(
            emissions, transitions, mask
        )
        expected = np.append(
            expected_transitions, np.bincount(feature_idx, marginals[mask, 1][item_idx])
        )
        value = log_partition - parameters @ observed + l2 * parameters @ parameters / 2
        return value, expected - observed + l2 * parameters

    fitted_params = minimize(loss, np.zeros(len(observed)))
    weights = dict(zip(feature_names.tolist(), fitted_params[4:].tolist()))
    return ChainCRF(weights, fitted_params[:4].reshape(2, 2).tolist())


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, mask: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the summed log partition functions, label marginals and expected transition counts."""
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for t in range(1, CHAIN_LENGTH):
        path_scores = forward[:, t - 1, :, None] + transitions
        next_forward = (
            np.logaddexp(path_scores[:, 0], path_scores[:, 1]) + emissions[:, t]
        )
        forward[:, t] = np.where(mask[:, t, None], next_forward, forward[:, t - 1])
    for t in reversed(range(1, CHAIN_LENGTH)):
        path_scores = transitions + (emissions[:, t] + backward[:, t])[:, None]
        backward[:, t - 1] = (
            np.logaddexp(path_scores[..., 0], path_scores[..., 1]) * mask[:, t, None]
        )
    log_partitions = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])
    forward -= log_partitions[:, None, None]
    transition_mask = mask[:, 1:]
    prefix_scores = forward[:, :-1][transition_mask]
    suffix_scores = (emissions + backward)[:, 1:][transition_mask]
    expected_transitions = np.exp(
        prefix_scores[:, :, None] + transitions + suffix_scores[:, None]
    ).sum(axis=0)
    return log_partitions.sum(), np.exp(forward + backward), expected_transitions
