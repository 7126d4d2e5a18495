"""Batched forward-backward algorithm for a linear-chain conditional random field."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from claimcast.llm.batches import lengths_to_offsets, concat_ranges


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label marginals for each position and the total expected transition counts.

    ``scores`` has one row of label scores per position, and ``offsets`` marks sequence boundaries.
    ``transitions[a, b]`` is the score of label ``b`` following ``a``. Sequences are packed in
    time-major order, longest first, so each time step is one matrix product. Probabilities are
    rescaled at every step to prevent underflow.
    """
    lengths = np.diff(offsets)
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    steps = concat_ranges(np.zeros_like(lengths), lengths)
    step_offsets = lengths_to_offsets(np.bincount(steps))
    packed_idx = step_offsets[steps] + np.repeat(ranks, lengths)
    step_slices = [
        slice(start, stop) for start, stop in pairwise(step_offsets.tolist())
    ]
    step_pairs = [
        (slice(prev.start, prev.start + curr.stop - curr.start), curr)
        for prev, curr in pairwise(step_slices)
    ]

    emissions = np.empty(scores.shape)
    emissions[packed_idx] = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions - transitions.max())
    ones = np.ones((len(exp_transitions), 1))
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    scales = np.ones((len(emissions), 1))
    for prev, curr in step_pairs:
        unscaled = forward[prev] @ exp_transitions * emissions[curr]
        scales[curr] = scale = unscaled @ ones
        forward[curr] = unscaled / scale
    emissions /= scales
    for prev, curr in reversed(step_pairs):
        backward[prev] = emissions[curr] * backward[curr] @ exp_transitions.T

    non_initial = np.flatnonzero(steps)
    emissions *= backward
    expected_counts = exp_transitions * (
        forward[packed_idx[non_initial - 1]].T @ emissions[packed_idx[non_initial]]
    )
    forward *= backward
    forward /= forward @ ones
    return forward[packed_idx], expected_counts
