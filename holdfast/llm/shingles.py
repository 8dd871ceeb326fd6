"""Vectorised 64-bit hashing of words and word shingles over batches of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    utf8_bytes,
)

SHINGLE_WORDS = 5

_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data >= 0x09) & (data <= 0x0D)


def hash_byte_runs(
    data: np.ndarray, text_offsets: np.ndarray, byte_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each run of bytes of the same class, skipping class 0. Return the hashes and their per-text offsets."""
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & (byte_classes != 0))
    ends = np.flatnonzero(is_boundary[1:] & (byte_classes != 0)) + 1

    # Read each run in 8-byte blocks and hash each block together with the number of bytes remaining.
    blocks = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    block_counts = (ends - starts + 7) >> 3
    block_offsets = lengths_to_offsets(block_counts)
    positions = np.repeat(starts - 8 * block_offsets[:-1], block_counts) + np.arange(
        0, 8 * block_offsets[-1], 8
    )
    remaining = (np.repeat(ends, block_counts) - positions).view(np.uint64)
    trimmed = blocks[positions] << (
        np.uint64(8) - np.minimum(remaining, np.uint64(8))
    ) * np.uint64(8)
    return np.add.reduceat(
        splitmix64(trimmed + remaining * _HASH_MULTIPLIER), block_offsets[:-1]
    ), np.searchsorted(starts, text_offsets)


def shingle_hashes(
    texts: pa.Array, width: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and offsets of all ``width``-word shingles, lowercasing A-Z and splitting on ASCII whitespace.

    A text with fewer words yields a single shingle of all its words. Null texts and texts without words yield none.
    """
    data, text_offsets = utf8_bytes(pc.ascii_lower(texts))
    word_hashes, offsets = hash_byte_runs(data, text_offsets, ~is_space(data))
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width - 1), 0)
    rolling_hashes = padded[: len(padded) - width + 1].copy()
    for step in range(1, width):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded[step : step + len(rolling_hashes)]
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    starts = offsets[:-1] + (width - 1) * np.arange(len(lengths))
    return splitmix64(
        rolling_hashes[concat_ranges(starts, counts)]
    ), lengths_to_offsets(counts)


def sort_and_deduplicate(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each list's distinct values in ascending order, with updated offsets. ``values`` is sorted in place."""
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[offsets] = True
    return values[is_new[:-1]], offsets - np.searchsorted(
        np.flatnonzero(~is_new), offsets
    )


def shingle_sets(
    texts: pa.Array, width: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the output of :func:`shingle_hashes`, sorted and deduplicated for each text."""
    return sort_and_deduplicate(*shingle_hashes(texts, width))
