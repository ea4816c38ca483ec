"""A linear-chain conditional random field (CRF), vectorized across sequences with NumPy.

Sequences are concatenated. Every token has the same number of features, and each feature is a row
index into the weight matrix.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from travel_mart.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

SEQUENCES_PER_STEP, LEARNING_RATE = 128, 0.5


class _PackedSequences:
    """A time-major token layout, with sequences sorted by descending length.

    The sequences active at each time step are a prefix of those active at the previous step, so no
    padding is needed.
    """

    def __init__(self, lengths: np.ndarray):
        starts = lengths_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        self.tokens = starts[concat_ranges(0, batch_sizes)] + parent_indices(
            batch_sizes
        )
        step_offsets = lengths_to_offsets(batch_sizes).tolist()
        self.links = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, (start, end) in zip(
                step_offsets, pairwise(step_offsets[1:])
            )
        ]


@dataclass(frozen=True)
class Crf:
    """A CRF with parameters ``weights[feature, label]`` and ``transitions[prev_label, label]``.

    Feature 0 is reserved for an absent feature.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most likely labels using Viterbi decoding. Ties go to the lowest label."""
        packed = _PackedSequences(lengths)
        scores = self._emissions(features[:, packed.tokens]).T.copy()
        transitions = self.transitions
        for prev, curr in packed.links:
            scores[:, curr] += (scores[:, None, prev] + transitions[:, :, None]).max(
                axis=0
            )
        scores = scores.T.copy()
        path = scores.argmax(axis=1)
        for prev, curr in reversed(packed.links):
            path[prev] = (scores[prev] + transitions.T.take(path[curr], axis=0)).argmax(
                axis=1
            )
        labels = np.empty_like(path)
        labels[packed.tokens] = path
        return labels

    def slopes(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood gradients: expected minus observed counts."""
        packed = _PackedSequences(lengths)
        features, labels = features[:, packed.tokens], labels[packed.tokens]
        scores = self._emissions(features).astype(float)
        emit = np.exp(scores - scores.max(axis=1, keepdims=True))
        trans = np.exp(self.transitions)
        forward = _normalise_rows(emit)
        backward = np.ones_like(emit)
        for prev, curr in packed.links:
            forward[curr] = _normalise_rows(forward[prev] @ trans * emit[curr])
        d_transitions = np.zeros_like(self.transitions)
        for prev, curr in reversed(packed.links):
            message = _normalise_rows(emit[curr] * backward[curr])
            backward[prev] = message @ trans.T
            normalizers = (forward[prev] * backward[prev]).sum(axis=1, keepdims=True)
            d_transitions += (forward[prev] / normalizers).T @ message * trans
            np.subtract.at(d_transitions, (labels[prev], labels[curr]), 1)
        errors = _normalise_rows(forward * backward)
        errors[np.arange(len(labels)), labels] -= 1
        d_weights = [
            np.bincount(
                features.ravel(), np.tile(error, len(features)), len(self.weights)
            )
            for error in errors.T
        ]
        return np.transpose(d_weights), d_transitions

    def _emissions(self, features: np.ndarray) -> np.ndarray:
        scores = np.zeros(
            (features.shape[1], len(self.transitions)), self.weights.dtype
        )
        for start in range(0, len(scores), 4096):
            block = scores[start : start + 4096]
            for feature_ids in features[:, start : start + 4096]:
                block += self.weights.take(feature_ids, axis=0)
        return scores


def fit_crf(
    features: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    n_labels: int,
    epochs: int = 6,
    weight_decay: float = 0.003,
) -> Crf:
    """Fit a CRF by maximizing the L2-regularized conditional log-likelihood with AdaGrad."""
    crf = Crf(np.zeros((n_features, n_labels)), np.zeros((n_labels, n_labels)))
    params = crf.weights, crf.transitions
    grad_sq_sums = [np.full_like(param, 1e-2) for param in params]
    rng = np.random.default_rng(0)
    starts = lengths_to_offsets(lengths)
    for _ in range(epochs):
        shuffled = rng.permutation(len(lengths))
        for batch_start in range(0, len(shuffled), SEQUENCES_PER_STEP):
            batch_idx = shuffled[batch_start : batch_start + SEQUENCES_PER_STEP]
            token_idx = concat_ranges(starts[batch_idx], lengths[batch_idx])
            grads = crf.slopes(
                features[:, token_idx], lengths[batch_idx], labels[token_idx]
            )
            for param, grad_sq_sum, grad in zip(
                params, grad_sq_sums, grads, strict=True
            ):
                grad += weight_decay * param
                grad_sq_sum += grad * grad
                param -= LEARNING_RATE * grad / np.sqrt(grad_sq_sum)
            crf.weights[0] = 0
    # Making scores relative to label 0 gives the same labels and keeps precision on long sequences.
    weights = crf.weights - crf.weights[:, :1]
    transitions = crf.transitions - crf.transitions[0, 0]
    return Crf(weights.astype(np.float32), transitions.astype(np.float32))


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
