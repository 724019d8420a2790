"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from __future__ import annotations

import numpy as np

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def run_lengths(starts: np.ndarray, total_length: int) -> np.ndarray:
    return np.diff(starts, append=total_length)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash mixer so that each output bit depends on all input bits."""
    mixed = values.astype(np.uint64, copy=False) * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed *= _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a polynomial hash of each sliding window of unsigned values. High bits mix best."""
    num_windows = max(len(values) - window_size + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        hashes += values[offset : offset + num_windows]
        hashes *= _ODD_MULTIPLIER
    return hashes
