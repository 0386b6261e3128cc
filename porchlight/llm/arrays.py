"""NumPy utilities for ragged arrays and integer hashing.

A ragged array is one flat array with ``bounds``: group ``g`` is ``flat[bounds[g]:bounds[g + 1]]``.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def hash_ngrams(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Compute an n-gram hash at each position from the values at the given relative offsets.

    The input is zero-padded, so callers must discard positions where a full n-gram does not fit.
    """
    padded = np.concatenate([hashes, np.zeros(max(offsets), np.uint64)])
    ngram_hashes = np.zeros(len(hashes), np.uint64)
    for offset in offsets:
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += padded[offset : offset + len(hashes)]
    return mix64(ngram_hashes)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the bounds of consecutive groups with the given sizes."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def group_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def positions_in_group(bounds: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def reduce_groups(
    ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray, empty=0
) -> np.ndarray:
    """Reduce each group along the first axis, using ``empty`` as the fill value for empty groups."""
    reduced = np.full((len(bounds) - 1, *values.shape[1:]), empty, values.dtype)
    nonempty_groups = np.flatnonzero(np.diff(bounds))
    reduced[nonempty_groups] = ufunc.reduceat(values, bounds[nonempty_groups], axis=0)
    return reduced


def split_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split a sequence into slices that cost at most ``budget``, excluding their last element."""
    split_points = run_bounds(sizes_to_bounds(costs)[:-1] // budget).tolist()
    return map(slice, split_points, split_points[1:])


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_list_array(list_array: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and bounds of an Arrow list array, treating null lists as empty."""
    return list_array.flatten(), sizes_to_bounds(
        list_array.value_lengths().fill_null(0).to_numpy()
    )
