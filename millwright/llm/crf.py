"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF. `weights` are the feature weights for label 1, and `transitions[a][b]` scores label b after a."""

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[float]]

    def decode(self, sequence: Sequence[Sequence[str]]) -> list[bool]:
        """Return the highest-scoring label sequence using the Viterbi algorithm. Ties resolve to label 0."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        score_0, score_1, backpointers = 0.0, 0.0, []
        for t, features in enumerate(sequence):
            if t:
                backpointers.append(
                    (
                        score_1 + trans_10 > score_0 + trans_00,
                        score_1 + trans_11 > score_0 + trans_01,
                    )
                )
                score_0, score_1 = max(score_0 + trans_00, score_1 + trans_10), max(
                    score_0 + trans_01, score_1 + trans_11
                )
            score_1 += sum(self.weights.get(feature, 0.0) for feature in features)
        labels = [score_1 > score_0] if sequence else []
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[::-1]


def fit_crf(
    sequences: Sequence[Sequence[Sequence[str]]],
    labels: Sequence[Sequence[bool]],
    l2_penalty: float = 0.15,
    steps: int = 140,
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised conditional log-likelihood with full-batch RMSProp and momentum."""
    feature_names = sorted(
        {feature for sequence in sequences for item in sequence for feature in item}
    )
    feature_to_id = {name: idx for idx, name in enumerate(feature_names)}
    lengths = np.array([len(sequence) for sequence in sequences], int)
    mask = np.arange(lengths.max(initial=1)) < lengths[:, None]
    feature_ids = np.array(
        [
            feature_to_id[feature]
            for sequence in sequences
            for item in sequence
            for feature in item
        ],
        int,
    )
    item_indices = np.repeat(
        np.flatnonzero(mask),
        [len(item) for sequence in sequences for item in sequence] or 0,
    )
    targets = np.zeros(mask.shape, int)
    targets[mask] = [label for sequence in labels for label in sequence]
    observed_transitions = np.bincount(
        (2 * targets[:, :-1] + targets[:, 1:])[mask[:, 1:]], minlength=4
    )

    params, squared_grads, velocity = np.zeros((3, 4 + len(feature_names)))
    for step in range(steps):
        scores = np.bincount(item_indices, params[4:][feature_ids], mask.size).reshape(
            mask.shape
        )
        marginals, expected_transitions = forward_backward(
            scores, mask, params[:4].reshape(2, 2)
        )
        feature_grad = np.bincount(
            feature_ids, (targets - marginals).ravel()[item_indices], len(feature_names)
        )
        grad = (
            np.concatenate(
                (observed_transitions - expected_transitions.ravel(), feature_grad)
            )
            - l2_penalty * params
        )
        squared_grads = 0.9 * squared_grads + grad**2
        velocity = 0.8 * velocity + grad / np.sqrt(squared_grads + 1.0)
        params += 0.2 * (1 - step / steps) * velocity
    return LinearChainCRF(
        dict(zip(feature_names, params[4:].tolist())), params[:4].reshape(2, 2).tolist()
    )


def forward_backward(
    scores: np.ndarray, mask: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's marginal probability of label 1 and the expected transition counts for padded sequences."""
    emissions = np.exp(-np.logaddexp(0, np.stack((scores, -scores), axis=2)))
    transition_potentials = np.exp(transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for t in range(1, scores.shape[1]):
        forward[:, t] = _normalise(
            forward[:, t - 1] @ transition_potentials * emissions[:, t], 1
        )
    for t in range(scores.shape[1] - 1, 0, -1):
        backward_message = _normalise(
            (emissions[:, t] * backward[:, t]) @ transition_potentials.T, 1
        )
        backward[mask[:, t], t - 1] = backward_message[mask[:, t]]
    prev_forward = forward[:, :-1][mask[:, 1:]]
    next_backward = (emissions * backward)[:, 1:][mask[:, 1:]]
    pairwise_marginals = _normalise(
        prev_forward[:, :, None] * transition_potentials * next_backward[:, None, :],
        (1, 2),
    )
    return _normalise(forward * backward, 2)[:, :, 1], pairwise_marginals.sum(axis=0)


def _normalise(values: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)
