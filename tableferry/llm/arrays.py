"""Vectorised NumPy and Arrow helpers for code that runs inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Texts = pa.Array | pa.ChunkedArray

# The odd number nearest to 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
# Text is processed in chunks of this size, regardless of Spark's batch size.
CHUNK_BYTES = 3 << 19


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers uniformly over their range with a collision-free bit mixer."""
    mixed = values.astype(np.uint64, copy=False) * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    return mixed


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return is_start


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(starts[i], starts[i] + counts[i])`` for every ``i``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def find_roots(parents: np.ndarray) -> np.ndarray:
    """Return the root of each node in a forest where roots are their own parents."""
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into slices whose total size exceeds ``limit`` by less than their last item."""
    offsets = run_offsets(counts_to_offsets(sizes)[:-1] // limit).tolist()
    return map(slice, offsets, offsets[1:])


def index_in(
    values: np.ndarray | pa.Array, value_set: np.ndarray | pa.Array
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return pc.index_in(values, value_set=pa.array(value_set)).fill_null(-1).to_numpy()


def slice_texts_by_bytes(texts: Texts, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of about ``limit`` bytes each, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that the ``text`` column of each holds about ``CHUNK_BYTES``."""
    for batch in batches:
        for row_slice in slice_texts_by_bytes(batch["text"]):
            yield batch[row_slice]


def unpack_binary(
    column: Texts, dtype: np.dtype | type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary column into flat values and row offsets; treat nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary column with one row per pair of consecutive offsets."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    data = np.ascontiguousarray(values).view(np.uint8)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())
