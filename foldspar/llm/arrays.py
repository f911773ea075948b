"""Helpers for text batches as flat NumPy arrays, so tasks avoid looping over bytes or words."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15


def flat(
    values: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary array without nulls into a data array and row offsets."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return data, (offsets - offsets[0]) // data.itemsize


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from data and row offsets; the inverse of ``flat``."""
    offsets = np.asarray(offsets, np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(data: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), data)


def flatten_list_array(values: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return data and row offsets, inverting ``to_list_array``. Null lists are treated as empty."""
    lengths = values.value_lengths().fill_null(0).to_numpy()
    return values.flatten().to_numpy(), lengths_to_offsets(lengths)


def iter_batch_slices(offsets: np.ndarray, batch_size: int) -> Iterator[slice]:
    """Yield row slices of about ``batch_size`` elements each; a longer row is never split."""
    starts = run_starts(offsets[:-1] // batch_size).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(offsets) - 1]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(changes(values))


def spread(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand row lengths into each element's row index and position within that row."""
    row = np.arange(len(lengths)).repeat(lengths)
    return row, np.arange(len(row)) - lengths_to_offsets(lengths)[row]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of keys below 2**36.

    Packing each key with its index and sorting the integers is several times faster than argsort.
    """
    index_bits = len(keys).bit_length()
    packed = keys.astype(np.int64) << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & (1 << index_bits) - 1


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom bijection on 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(_HASH_BASE)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    return mixed ^ mixed >> 31


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return the Karp-Rabin hash of each window of ``width`` values; the high bits are best mixed.

    Doubling the window instead of sliding it gives the same hashes in only a few array operations.
    """
    if len(values) < width:
        return np.empty(0, np.uint64)
    unigram_hashes = hashes = values * np.uint64(_HASH_BASE)
    window_size = 1
    for bit in bin(width)[3:]:
        doubled = hashes[:-window_size] * np.uint64(pow(_HASH_BASE, window_size, 2**64))
        doubled += hashes[window_size:]
        hashes, window_size = doubled, 2 * window_size
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_HASH_BASE) + unigram_hashes[window_size:]
            window_size = window_size + 1
    return hashes
