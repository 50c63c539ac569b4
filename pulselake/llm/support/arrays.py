"""Vectorised utilities for ragged and sorted NumPy arrays."""

from collections.abc import Callable

import numpy as np

# The multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_A = 0xBF58476D1CE4E5B9
_MIX_B = 0x94D049BB133111EB


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges, where range i has ``counts[i]`` values from ``starts[i]`` in increments of ``step``."""
    offsets = lengths_to_offsets(counts)
    return np.repeat(starts - step * offsets[:-1], counts) + step * np.arange(
        offsets[-1]
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def repeated_run_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Given the output of ``run_start_mask``, return a mask of the elements in runs longer than one."""
    return ~(is_run_start & np.roll(is_run_start, -1))


def run_bounds(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of equal values."""
    bounds = np.append(np.flatnonzero(run_start_mask(values)), len(values))
    return bounds[:-1], bounds[1:]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_A
    values = (values ^ (values >> 27)) * _MIX_B
    return values ^ (values >> 31)


def sliding_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` values."""

    def combine(left: np.ndarray, right: np.ndarray, current_width: int) -> np.ndarray:
        return left * pow(_GOLDEN, current_width, 1 << 64) + right

    return _sliding_reduce(values.astype(np.uint64), width, combine) * _MIX_A


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    return _sliding_reduce(
        values, width, lambda left, right, _: np.minimum(left, right)
    )


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], current_width)
        current_width += step
    return values


def unaligned_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a strided view whose n-th element is the ``dtype`` value at byte offset n."""
    return np.ndarray(
        len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )
