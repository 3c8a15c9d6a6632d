"""NumPy helpers for vectorized operations on concatenated texts."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# 2**64 divided by the golden ratio: the standard odd multiplier for Fibonacci hashing.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    shifts = (starts + lengths - lengths.cumsum()).repeat(lengths)
    return shifts + np.arange(len(shifts))


def segments_from_boundaries(is_boundary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return segment starts and lengths, given a segment-start flag for every element except the first."""
    offsets = np.concatenate(([True], is_boundary, [True])).nonzero()[0]
    return offsets[:-1], offsets[1:] - offsets[:-1]


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts, lengths = segments_from_boundaries(values[1:] != values[:-1])
    return starts[: len(values)], lengths[: len(values)]


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices, each totalling at most ``target_size`` plus the size of its last item."""
    starts, _ = find_runs(lengths_to_offsets(sizes)[:-1] // target_size)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values, so that the high bits depend on every input bit."""
    mixed = values * np.uint64(_GOLDEN_RATIO_64)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(_GOLDEN_RATIO_64)
    return mixed


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` symbols in O(log width) passes."""
    hashes = symbols.astype(np.uint64)
    current_width = 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-current_width]
            * np.uint64(pow(_GOLDEN_RATIO_64, current_width, 1 << 64))
            + hashes[current_width:]
        )
        current_width *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_GOLDEN_RATIO_64) + symbols[current_width:]
            current_width += 1
    return mix64(hashes)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
