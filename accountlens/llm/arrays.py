"""Helpers for ragged NumPy arrays, stored as flat values plus ``offsets`` (each row's start and the last row's end)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of SplitMix64.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value, given the row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    non_empty = offsets[1:] > offsets[:-1]
    sums = np.add.reduceat(values, offsets[:-1][non_empty])
    result = np.zeros(len(non_empty), sums.dtype)
    result[non_empty] = sums
    return result


def chunk_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield row slices with a total weight of at most ``max_weight``; a row over the limit gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def find(sorted_keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return the index of each lookup key in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(lookup_keys), -1)
    indices = np.searchsorted(sorted_keys, lookup_keys).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == lookup_keys, indices, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return lists.value_lengths().fill_null(0).to_numpy()
