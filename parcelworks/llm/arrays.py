"""NumPy ragged array and hashing utilities for executor-side code."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# SplitMix64 finaliser multipliers and increment.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixer."""
    hashes = values.astype(np.uint64) + _SPLITMIX_INCREMENT
    hashes ^= hashes >> np.uint64(30)
    hashes *= _MIX_FIRST
    hashes ^= hashes >> np.uint64(27)
    hashes *= _MIX_SECOND
    hashes ^= hashes >> np.uint64(31)
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, with the total length appended."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given consecutive segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag rows that differ from the previous row in any column. The first row is always flagged."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return is_start


def flatten_binary_array(
    array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of an Arrow string or binary array."""
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values``, split at the element ``offsets``."""
    byte_offsets = pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(values).reshape(-1))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def binary_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of ``matrix`` as raw bytes in an Arrow binary array."""
    return to_binary_array(matrix, np.arange(len(matrix) + 1) * matrix.shape[1])


def binary_array_to_matrix(
    array: pa.Array | pa.ChunkedArray, dtype: type
) -> np.ndarray:
    """Deserialize a matrix produced by `binary_rows`."""
    return flatten_binary_array(array)[0].view(dtype).reshape(len(array), -1)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    array: pa.Array | pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and row offsets of an Arrow list array, treating null lists as empty."""
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    return array.flatten(), lengths_to_offsets(
        array.value_lengths().fill_null(0).to_numpy()
    )
