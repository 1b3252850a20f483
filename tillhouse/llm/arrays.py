"""NumPy helpers for the flattened columns of an Arrow batch.

Lists use the Arrow layout: a flat values array, plus ``offsets`` with n + 1 entries for n lists.
"""

import numpy as np
import pyarrow as pa

# SplitMix64 generator constants.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def generate_seeds(count: int) -> np.ndarray:
    """Generate ``count`` pseudorandom 64-bit seeds, deterministic across machines."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO)


def combine_hashes(hash_arrays: np.ndarray | list[np.ndarray]) -> np.ndarray:
    """Combine arrays of the same shape element-wise into order-dependent 64-bit hashes."""
    result = np.zeros(hash_arrays[0].shape, np.uint64)
    for hashes in hash_arrays:
        result += hashes
        result *= GOLDEN_RATIO
    return result


def hash_ngrams(values: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of length ``size`` starting at each position, zero-padding past the end.

    The hashes have the same unsigned dtype as the input.
    """
    factor = GOLDEN_RATIO.astype(values.dtype)
    hashes = values * factor
    for shift in range(1, size):
        hashes[:-shift] += values[shift:]
        hashes *= factor
    return hashes


def sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each complete sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def list_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each value's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans. Empty lists sum to zero."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=np.int64)
    return sums


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list column, reinterpreting uint64 hashes as Spark's signed longs."""
    values = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def from_lists(column: pa.ListArray | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list column, which must not contain nulls."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]
