"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF)."""

from __future__ import annotations

import numpy as np

from dishlake.llm.arrays import concat_ranges


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal label probabilities per position and the expected transition counts.

    ``scores`` has one row per position of the concatenated sequences. Rows are packed by time
    step, longest sequence first, so that one matrix multiplication advances every sequence.
    """
    ranks = np.empty(len(lengths), np.int64)
    ranks[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
    time_steps = concat_ranges(0, lengths)
    batch_sizes = np.bincount(time_steps)
    offsets = np.cumsum(batch_sizes) - batch_sizes
    packed_indices = offsets[time_steps] + np.repeat(ranks, lengths)
    step_pairs = list(
        zip(offsets[:-1].tolist(), offsets[1:].tolist(), batch_sizes[1:].tolist())
    )

    emissions = np.empty_like(scores)
    emissions[packed_indices] = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions - transitions.max()).astype(scores.dtype)
    ones = np.ones((len(exp_transitions), 1), scores.dtype)

    alpha = emissions / emissions.dot(ones)
    for prev, curr, batch_size in step_pairs:
        predicted = alpha[prev : prev + batch_size].dot(exp_transitions)
        step_emissions = emissions[curr : curr + batch_size]
        # Rescale emissions in place so neither pass underflows or overflows on long sequences.
        step_emissions /= (predicted * step_emissions).dot(ones)
        alpha[curr : curr + batch_size] = predicted * step_emissions

    beta = np.ones_like(alpha)
    next_messages = np.zeros_like(alpha)
    for prev, curr, batch_size in reversed(step_pairs):
        message = emissions[curr : curr + batch_size] * beta[curr : curr + batch_size]
        next_messages[prev : prev + batch_size] = message
        beta[prev : prev + batch_size] = message.dot(exp_transitions.T)
    return (alpha * beta)[packed_indices], exp_transitions * alpha.T.dot(next_messages)
