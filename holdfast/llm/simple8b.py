"""Simple-8b integer compression (Anh and Moffat, 2010): each 64-bit word has a 4-bit selector and a 60-bit payload.

The selector, in the top bits, determines how many values are packed into the payload. Selector 0 is an escape: its
word holds only the top four bits of the single value in the next word, so any 64-bit integer can be stored, such as
the ignore label -100.

Values are encoded in word-aligned blocks, so each block can be decoded independently. Encoding and decoding are both
vectorised over all words with the same selector.
"""

from __future__ import annotations

import numpy as np

from holdfast.llm.arrays import lengths_to_offsets

PAYLOAD_BITS = 60
ESCAPE_SELECTOR = 0

# Values per word, by selector. Each takes PAYLOAD_BITS // count bits, so selector 1 is a run of zeros.
VALUES_PER_SELECTOR = np.array([0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])

_SELECTOR_SHIFT = np.uint64(PAYLOAD_BITS)
_PAYLOAD_MASK = np.uint64((1 << PAYLOAD_BITS) - 1)


def _densest_selectors(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most values without crossing a block boundary."""
    selectors = np.full(len(values), len(VALUES_PER_SELECTOR) - 1, np.uint8)
    bit_widths = np.frexp(values.astype(np.float64))[1].astype(np.uint8)
    continuation_widths = bit_widths.copy()
    continuation_widths[offsets[offsets < len(values)]] = 255
    max_widths, count = bit_widths, 1
    for target_count in VALUES_PER_SELECTOR[-2:0:-1].tolist():
        while count < target_count:
            max_widths = np.maximum(max_widths[:-1], continuation_widths[count:])
            count = count + 1
        fits = max_widths <= PAYLOAD_BITS // count
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def encode(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode the blocks ``values[offsets[i]:offsets[i + 1]]`` and return the words and each block's word offset."""
    values = values.astype(np.int64).view(np.uint64)
    best_selectors = _densest_selectors(values, offsets)

    # Greedy packing is sequential within a block, so vectorise across blocks, advancing one word at a time.
    is_word_start = np.zeros(len(values), bool)
    positions, ends = offsets[:-1], offsets[1:]
    while (unfinished := positions < ends).any():
        positions = positions[unfinished]
        ends = ends[unfinished]
        is_word_start[positions] = True
        positions = positions + VALUES_PER_SELECTOR[best_selectors[positions]]
    starts = np.flatnonzero(is_word_start)

    selectors = best_selectors[starts]
    first_values = values[starts]
    words = (
        selectors.astype(np.uint64) << _SELECTOR_SHIFT | first_values & _PAYLOAD_MASK
    )
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        count = int(VALUES_PER_SELECTOR[selector])
        packed = words[word_indices]
        value_starts = starts[word_indices]
        for slot in range(1, count):
            packed |= values[value_starts + slot] << np.uint64(
                slot * (PAYLOAD_BITS // count)
            )
        words[word_indices] = packed

    escape_indices = np.flatnonzero(first_values > _PAYLOAD_MASK)
    word_offsets = np.searchsorted(starts, offsets)
    return np.insert(
        words, escape_indices, first_values[escape_indices] >> _SELECTOR_SHIFT
    ), word_offsets + np.searchsorted(escape_indices, word_offsets)


def decode(words: np.ndarray) -> np.ndarray:
    """Decode any sequence of complete blocks into signed 64-bit integers."""
    selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    value_offsets = lengths_to_offsets(VALUES_PER_SELECTOR[selectors])
    values = np.empty(value_offsets[-1], np.uint64)
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=len(VALUES_PER_SELECTOR)) * VALUES_PER_SELECTOR
    ):
        word_indices = np.flatnonzero(selectors == selector)
        count = int(VALUES_PER_SELECTOR[selector])
        packed = words[word_indices]
        value_starts = value_offsets[word_indices]
        bit_width = PAYLOAD_BITS // count
        for slot in range(count):
            values[value_starts + slot] = packed >> np.uint64(
                slot * bit_width
            ) & np.uint64((1 << bit_width) - 1)
    escape_indices = np.flatnonzero(selectors == ESCAPE_SELECTOR)
    values[value_offsets[escape_indices]] |= words[escape_indices] << _SELECTOR_SHIFT
    return values.view(np.int64)
