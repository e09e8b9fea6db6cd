"""NumPy building blocks for the work inside a task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# Odd multipliers with well-spread bits, from SplitMix64.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
HASH_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of the given sizes start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where the runs of equal neighbours start, followed by the length of the array."""
    is_edge = np.ones(len(values) + 1, bool)
    is_edge[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_edge)


def run_ids(offsets: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """For each element, the number of the run that holds it."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=dtype), np.diff(offsets))


def run_positions(offsets: np.ndarray) -> np.ndarray:
    """For each element, its place within its run."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def run_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each run, which is 0 for an empty one."""
    sums = np.zeros(len(offsets) - 1, dtype)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return sums


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ordered pair of unsigned 64-bit values."""
    mixed = left * GOLDEN_RATIO_64 + right
    mixed ^= mixed >> np.uint64(31)
    mixed *= HASH_MIX_MULTIPLIER
    return mixed


def number_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number pairs of 31-bit values from 0, so that just the equal pairs share a number."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def sliding_window_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """One value for every window of `width` elements, made by combining those of its two overlapping halves."""
    if width == 1:
        return values
    halves = sliding_window_reduce(values, (width + 1) // 2, combine)
    shift = width // 2
    return combine(halves[:-shift], halves[shift:])


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of linked elements. `roots`, given and returned, names the smallest member of each one's set."""
    roots = roots.copy()
    while True:
        left, right = roots[left], roots[right]
        apart = left != right
        if not apart.any():
            return roots
        left, right = left[apart], right[apart]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(jumped := roots[roots], roots):
            roots = jumped
