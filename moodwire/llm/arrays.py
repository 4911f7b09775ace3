"""NumPy helpers for ragged arrays, and compact array serialization for shuffles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard

_COMPRESSION_LEVEL = 1


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_run_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the run index of each element in consecutive runs with the given sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, dtype=bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return their sorted starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, dtype=bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return an Arrow binary array holding the raw bytes of each run of values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def compress(data: np.ndarray) -> bytes:
    return zstandard.compress(data.tobytes(), _COMPRESSION_LEVEL)


def decompress(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), dtype=np.uint8)


def pack(values: np.ndarray, ascending: bool = False) -> bytes:
    """Byte-shuffle and compress integers. If ``ascending`` is set, delta-encode them first."""
    values = values.astype("<i8")
    if ascending:
        values = np.diff(values, prepend=0)
    return compress(values.view(np.uint8).reshape(-1, 8).T)


def unpack(data: bytes, ascending: bool = False) -> np.ndarray:
    values = np.ascontiguousarray(decompress(data).reshape(8, -1).T).view("<i8").ravel()
    return np.cumsum(values) if ascending else values


def unpack_all(column: pa.ChunkedArray, ascending: bool = False) -> np.ndarray:
    """Unpack and concatenate a column of packed integer arrays."""
    return np.concatenate(
        [
            np.zeros(0, np.int64),
            *(unpack(data, ascending) for data in column.to_pylist()),
        ]
    )
