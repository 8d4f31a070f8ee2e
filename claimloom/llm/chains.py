"""Batched forward-backward inference for linear-chain models."""

from __future__ import annotations

from functools import cached_property
from itertools import pairwise

import numpy as np

from claimloom.llm.arrays import lengths_to_offsets, get_segment_positions

# Floor on log weights relative to the best score: negligible, but prevents underflow to zero.
MIN_LOG_WEIGHT = -100.0
# A message from the rest of a sequence to the adjacent position: one relative weight per label.
Message = np.ndarray | float
NO_MESSAGE = 1.0


class ChainPosterior:
    """Posterior distribution over the labels of concatenated sequences with the given `lengths`.

    `scores` has a row per position and a column per label. `transitions[a, b]` is the score of
    label `b` following label `a`. A sequence that does not fit in memory can be processed in
    chunks: the `before` message summarizes everything preceding the first sequence and `after`
    everything following the last, so the marginals match those of the full sequence.
    """

    def __init__(
        self,
        scores: np.ndarray,
        transitions: np.ndarray,
        lengths: np.ndarray,
        before: Message = NO_MESSAGE,
        after: Message = NO_MESSAGE,
    ):
        shifted_scores = scores - scores.max(axis=1, keepdims=True)
        self._weights = np.exp(np.maximum(shifted_scores, MIN_LOG_WEIGHT))
        if lengths[:1].any():
            self._weights[0] *= before
        if lengths[-1:].any():
            self._weights[-1] *= after
        self._moves = np.exp(transitions - transitions.max(), dtype=np.float64)
        self._lengths = lengths
        self._before = before
        self._after = after

    @cached_property
    def _forward(self) -> np.ndarray:
        return _forward_pass(self._weights, self._moves, self._lengths)

    @cached_property
    def _backward(self) -> np.ndarray:
        return _forward_pass(self._weights[::-1], self._moves.T, self._lengths[::-1])[
            ::-1
        ]

    def message_forward(self) -> Message:
        """Return the `before` message for the next chunk, which continues the last sequence."""
        if self._lengths[-1]:
            return (self._forward[-1] / self._after) @ self._moves
        return self._before if len(self._lengths) == 1 else NO_MESSAGE

    def message_backward(self) -> Message:
        """Return the `after` message for the previous chunk, which the first sequence continues."""
        if self._lengths[0]:
            return self._moves @ (self._backward[0] / self._before)
        return self._after if len(self._lengths) == 1 else NO_MESSAGE

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        joint = self._forward * self._backward / self._weights
        return joint / joint.sum(axis=1, keepdims=True)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected count of each label transition, summed over all sequences."""
        next_positions = np.flatnonzero(get_segment_positions(self._lengths))
        forward = self._forward[next_positions - 1]
        backward = self._backward[next_positions]
        normalizers = (forward @ self._moves * backward).sum(axis=1, keepdims=True)
        return (forward / normalizers).T @ backward * self._moves


def _forward_pass(
    weights: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute the normalized weight of all paths ending in each label at each position.

    Positions are packed in time-major order, longest sequence first, so a single matrix
    multiplication advances all active sequences.
    """
    steps = get_segment_positions(lengths)
    step_offsets = lengths_to_offsets(np.bincount(steps))
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_indices = step_offsets[steps] + np.repeat(length_ranks, lengths)
    alpha = np.empty(weights.shape)
    alpha[packed_indices] = weights

    ones = np.ones(transitions.shape)
    previous = None
    for start, end in pairwise(step_offsets.tolist()):
        current = alpha[start:end]
        if previous is not None:
            current *= previous[: end - start].dot(transitions)
        current /= current.dot(ones)
        previous = current
    return alpha.take(packed_indices, axis=0)
