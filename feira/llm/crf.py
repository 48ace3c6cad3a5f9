"""The forward-backward algorithm for linear-chain CRFs, vectorized over a batch of sequences."""

from typing import NamedTuple

import numpy as np

from feira.llm.batches import lengths_to_offsets


class ForwardBackwardResult(NamedTuple):
    """Unary potentials and forward and backward messages per word and label, up to a scale factor.

    ``forward`` includes the word's own ``potentials``; ``backward`` does not.
    """

    potentials: np.ndarray
    forward: np.ndarray
    backward: np.ndarray

    def marginals(self) -> np.ndarray:
        """Return the probability of each label at each word, given the whole sequence."""
        return _normalize_rows(self.forward * self.backward)

    def expected_transitions(
        self, transitions: np.ndarray, to_indices: np.ndarray
    ) -> np.ndarray:
        """Return the expected counts of label transitions into the words at ``to_indices``."""
        weights = np.exp(transitions)
        prev_forward = self.forward[to_indices - 1]
        weighted_backward = self.potentials[to_indices] * self.backward[to_indices]
        normalizers = ((prev_forward @ weights) * weighted_backward).sum(
            axis=1, keepdims=True
        )
        return weights * ((prev_forward / normalizers).T @ weighted_backward)


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> ForwardBackwardResult:
    """Run the forward and backward passes over a batch of concatenated sequences.

    ``scores`` has one row per word, and ``transitions`` is indexed [from, to].

    Words are packed in time-major order, longest sequence first. Each step over all active
    sequences is then a single matrix product on contiguous rows, with no padding.
    """
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    positions = np.arange(len(scores)) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )
    batch_sizes = np.bincount(positions)
    offsets = lengths_to_offsets(batch_sizes)
    packed_indices = offsets[positions] + np.repeat(ranks, lengths)
    steps = list(zip(offsets.tolist(), offsets[1:].tolist(), batch_sizes[1:].tolist()))

    weights = np.exp(transitions).astype(scores.dtype)
    potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
    packed = np.empty_like(potentials)
    packed[packed_indices] = potentials
    forward = packed.copy()
    backward = np.ones_like(packed)
    for prev, curr, size in steps:
        incoming = forward[prev : prev + size] @ weights
        forward[curr : curr + size] = _normalize_rows(
            incoming * packed[curr : curr + size]
        )
    for prev, curr, size in reversed(steps):
        weighted_backward = backward[curr : curr + size] * packed[curr : curr + size]
        backward[prev : prev + size] = _normalize_rows(weighted_backward @ weights.T)
    return ForwardBackwardResult(
        potentials, forward[packed_indices], backward[packed_indices]
    )


def _normalize_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)
