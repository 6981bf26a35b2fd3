"""A binary linear-chain conditional random field (Lafferty, McCallum and Pereira 2001).

Sequences are concatenated and delimited by ``offsets``. A labelling's score is the sum of the
``emissions`` of items labelled 1, plus ``transitions[a, b]`` for each label ``a`` followed by ``b``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tailwater.llm.arrays import concat_ranges
from tailwater.llm.training import minimise, sigmoid


@dataclass(frozen=True)
class LinearChainCRF:
    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its full sequence."""
        # Avoid a matrix product, which would round identical rows differently depending on position.
        emissions = (features * self.weights).sum(axis=1)
        forward, backward = forward_backward(emissions, self.transitions, offsets)
        return sigmoid(forward + emissions + backward)


def fit_crf(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, penalty: float = 1.0
) -> LinearChainCRF:
    """Fit a CRF by maximising the conditional log-likelihood with an L2 ``penalty``."""
    successor_indices = np.flatnonzero(concat_ranges(0, np.diff(offsets)))
    observed_counts = np.bincount(
        2 * labels[successor_indices - 1] + labels[successor_indices], minlength=4
    )

    def gradient(parameters: np.ndarray) -> np.ndarray:
        emissions = features @ parameters[4:]
        transitions = parameters[:4]
        forward, backward = forward_backward(
            emissions, transitions.reshape(2, 2), offsets
        )
        left = (forward + emissions)[successor_indices - 1]
        right = (emissions + backward)[successor_indices]
        pair_scores = transitions[:, None] + np.stack(
            [np.zeros_like(left), right, left, left + right]
        )
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
        expected_counts = (pair_scores / pair_scores.sum(axis=0)).sum(axis=1)
        errors = sigmoid(forward + emissions + backward) - labels
        return (
            np.concatenate([expected_counts - observed_counts, errors @ features])
            + penalty * parameters
        )

    parameters = minimise(gradient, 4 + features.shape[1])
    return LinearChainCRF(parameters[4:], parameters[:4].reshape(2, 2))


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward and backward messages for each item's label, as log odds."""
    backward = _pass_messages(
        emissions[::-1], transitions.T, offsets[-1] - offsets[::-1]
    )
    return _pass_messages(emissions, transitions, offsets), backward[::-1]


def _pass_messages(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Run message passing one position at a time, vectorized across all sequences."""
    (trans_00, trans_01), (trans_10, trans_11) = transitions
    messages = np.zeros(len(emissions))
    positions = offsets[:-1] + 1
    ends = offsets[1:]
    while (active := positions < ends).any():
        positions, ends = positions[active], ends[active]
        log_odds = messages[positions - 1] + emissions[positions - 1]
        messages[positions] = np.logaddexp(
            trans_01, log_odds + trans_11
        ) - np.logaddexp(trans_00, log_odds + trans_10)
        positions = positions + 1
    return messages
