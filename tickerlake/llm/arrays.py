"""NumPy helpers for code that runs on executors."""

from collections.abc import Iterator

import numpy as np

# Fibonacci hashing multiplier: the odd integer nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def rolling_hash(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit polynomial hash of each sliding window. Only the high bits are well mixed."""
    hashes = values.astype(np.uint64)
    for level, step in enumerate(_doubling_steps(window_size)):
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, 2**level, 2**64))
            + hashes[step:]
        )
    return hashes * np.uint64(_HASH_MULTIPLIER)


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window."""
    for step in _doubling_steps(window_size):
        values = np.minimum(values[:-step], values[step:])
    return values


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values. The array must not be empty."""
    return np.concatenate(([0], np.flatnonzero(values[1:] != values[:-1]) + 1))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indexes of the given ranges."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def _doubling_steps(window_size: int) -> Iterator[int]:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        yield step
        current_size += step
