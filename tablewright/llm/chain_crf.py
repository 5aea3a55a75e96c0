"""Batched forward-backward inference for a linear-chain conditional random field (CRF)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tablewright.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)


@dataclass(frozen=True)
class ChainPosterior:
    marginals: np.ndarray
    """Marginal probability of each label at each position."""
    transition_counts: np.ndarray
    """Expected number of transitions between each pair of labels."""
    log_partition: float
    """Log partition function, summed over all sequences."""


def forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> ChainPosterior:
    """Compute the posterior of the sequences concatenated in ``emissions``, given log potentials.

    Positions are reordered time-major, longest sequence first, so that each time step is a single
    small matrix multiplication across all sequences.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    time_major_order = lengths_to_offsets(lengths)[longest_first][
        concat_ranges(0, batch_sizes)
    ] + lengths_to_row_indices(batch_sizes)
    steps = [
        slice(*bounds) for bounds in pairwise(lengths_to_offsets(batch_sizes).tolist())
    ]
    step_pairs = [
        (slice(a.start, a.start + b.stop - b.start), b) for a, b in pairwise(steps)
    ]

    max_emissions = emissions.max(axis=1, keepdims=True)
    exp_emissions = np.exp(emissions - max_emissions)[time_major_order]
    exp_transitions = np.exp(transitions)
    ones = np.ones((len(exp_transitions), 1))

    forward = exp_emissions.copy()
    scales = exp_emissions @ ones
    forward /= scales
    for prev, curr in step_pairs:
        unscaled = forward[prev] @ exp_transitions * exp_emissions[curr]
        scales[curr] = unscaled @ ones
        forward[curr] = unscaled / scales[curr]

    exp_emissions /= scales
    backward = np.ones_like(forward)
    pairwise_sums = np.zeros_like(exp_transitions)
    for prev, curr in reversed(step_pairs):
        weighted_backward = exp_emissions[curr] * backward[curr]
        backward[prev] = weighted_backward @ exp_transitions.T
        pairwise_sums += forward[prev].T @ weighted_backward

    marginals = np.empty_like(forward)
    marginals[time_major_order] = forward * backward
    return ChainPosterior(
        marginals,
        pairwise_sums * exp_transitions,
        float(np.log(scales).sum() + max_emissions.sum()),
    )


def compute_marginals(
    emissions: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
    window_size: int = 256,
) -> np.ndarray:
    """Compute the same marginals as :func:`forward_backward`, optimized for long sequences.

    ``window_size`` only controls how the work is vectorized and does not affect the result.
    """
    exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    joint = exp_emissions * _compute_forward_messages(
        exp_emissions, lengths, exp_transitions, window_size
    )
    joint *= _compute_forward_messages(
        exp_emissions[::-1].copy(), lengths[::-1], exp_transitions.T, window_size
    )[::-1]
    return joint / (joint @ np.ones((len(exp_transitions), 1)))


def _compute_forward_messages(
    exp_emissions: np.ndarray,
    lengths: np.ndarray,
    exp_transitions: np.ndarray,
    window_size: int,
) -> np.ndarray:
    """Compute the forward message into each position from the earlier positions in its sequence.

    The recursion starts from a uniform message in every window in parallel. Each one continues past
    the end of its window, overwriting the messages of later windows until it converges with them,
    after which they would be identical. The message from the start of a sequence therefore
    propagates as far as it affects the result.
    """
    offsets = lengths_to_offsets(lengths)
    window_counts = -(-lengths // window_size)
    ones = np.ones_like(exp_transitions)
    positions = concat_ranges(offsets[:-1], window_counts, window_size)
    ends = np.repeat(offsets[1:], window_counts)
    messages = np.empty_like(exp_emissions)
    current = np.ones((len(positions), len(exp_transitions)))
    steps = 0
    while len(positions):
        messages[positions] = current
        current = (current * exp_emissions.take(positions, axis=0)) @ exp_transitions
        current /= current @ ones
        positions, steps = positions + 1, steps + 1
        active = np.flatnonzero(positions < ends)
        if steps >= window_size:
            converged = np.isclose(
                current[active], messages[positions[active]], rtol=1e-13, atol=0
            )
            active = active[~converged.all(axis=1)]
        positions = positions[active]
        ends = ends[active]
        current = current.take(active, axis=0)
    return messages
