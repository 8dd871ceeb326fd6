"""NumPy and Arrow helpers for executor-side code.

Variable-length lists are stored flattened: ``values[offsets[i]:offsets[i + 1]]`` is list ``i``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are tens of times larger than the input text, so text is processed in small chunks.
CHUNK_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def positions_in_runs(*columns: np.ndarray) -> np.ndarray:
    """Return each row's zero-based index within its run, as defined by :func:`run_offsets`."""
    lengths = np.diff(run_offsets(*columns))
    return concat_ranges(np.zeros_like(lengths), lengths)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Return a well-mixed 64-bit hash of each integer, using the SplitMix64 output function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a list column, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert numeric lists to zero-padded matrix rows. float32 is preserved, and other types become float64."""
    values, offsets = from_list_array(lists)
    matrix = np.zeros(
        (len(lists), width), np.float32 if values.dtype == np.float32 else float
    )
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string column, treating nulls as empty strings."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Wrap the bytes of each list as one binary value, without copying the data."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_chunk_bounds(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Yield the ``(start, stop)`` row bounds of chunks of about ``target_size``. Oversized rows are never split."""
    return pairwise(run_offsets(lengths_to_offsets(sizes)[:-1] // target_size).tolist())


def chunk_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``target_bytes`` bytes in their ``text`` column."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, stop in iter_chunk_bounds(sizes, target_bytes):
            yield batch.slice(start, stop - start)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group rows by integer key columns, yielding ``(key, batches)`` pairs. Rows with equal keys must be adjacent."""
    runs = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(
            run_offsets(*(batch[key].to_numpy() for key in keys))
        )
    )
    return groupby(runs, lambda run: tuple(run[key][0].as_py() for key in keys))
