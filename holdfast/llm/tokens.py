"""Tokenize whole texts using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from holdfast.llm.arrays import (
    lengths_to_offsets,
    iter_chunk_bounds,
    concat_ranges,
    to_binary_array,
    to_list_array,
    utf8_bytes,
)
from holdfast.llm.tasks import map_column

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# A task clears its cache of encoded pieces once it exceeds this many bytes.
MEMO_BYTES = 32 << 20

_PORTION_BYTES = 4 << 20
_CALL_BYTES = 4 << 10


def read_tokenizer_json(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to the byte-level BPE in ``TOKENIZER_DIR``."""
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text("utf-8")


def _in_range(data: np.ndarray, byte_range: bytes) -> np.ndarray:
    return (data >= byte_range[0]) & (data <= byte_range[-1])


def _find_safe_boundaries(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of split points: text bounds, a space or line feed before a word, punctuation after a letter."""
    # In UTF-8, all non-ASCII whitespace starts with C2, E1, E2 or E3.
    is_visible = (data > ord(" ")) & (data != 0xC2) & ~_in_range(data, b"\xe1-\xe3")
    before_word = np.append(is_visible, False)[1:]
    before_word[bounds[bounds > 0] - 1] = False
    line_feed = before_word & (data == ord("\n"))
    is_boundary = np.append(line_feed | before_word & (data == ord(" ")), False)
    is_boundary[1:] |= line_feed
    is_boundary[1:-1] |= (_in_range(data, b"a-z") | _in_range(data, b"A-Z"))[
        :-1
    ] & _in_range(data, b"!-@")[1:]
    is_boundary[bounds] = True
    return is_boundary


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check for a plain byte-level BPE, which never merges across the boundaries of its fixed pre-tokenizer regex."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )


class TextEncoder:
    """Encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)``, with no truncation or padding.

    Most words in a corpus are repeats. With a byte-level BPE, texts are therefore split where the pre-tokenizer is
    guaranteed to split them, and each distinct piece is encoded once and cached. Other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._piecewise = _is_plain_byte_level_bpe(config)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        if self._piecewise:
            sizes = {
                token_id: len(token)
                for token, token_id in config["model"]["vocab"].items()
            }
            sizes |= {
                token_id: len(token.encode()) for token, token_id in self._added.items()
            }
            self._token_bytes = np.zeros(max(sizes) + 1, np.int64)
            self._token_bytes[list(sizes)] = list(sizes.values())
        self._forget()

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield token ids and offsets per chunk of texts. Treat nulls as empty and append ``end_id`` to each text."""
        data, bounds = utf8_bytes(texts)
        for start, stop in iter_chunk_bounds(np.diff(bounds), _PORTION_BYTES):
            chunk = to_binary_array(
                data[bounds[start] : bounds[stop]],
                bounds[start : stop + 1] - bounds[start],
            )
            ids, offsets = (
                self._by_piece(chunk) if self._piecewise else self._whole(chunk)
            )
            if end_id is not None:
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
            yield ids, offsets

    def _whole(self, texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(id_lists), np.int32), lengths_to_offsets(
            [len(ids) for ids in id_lists]
        )

    def _by_piece(self, texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = utf8_bytes(texts)
        is_boundary = _find_safe_boundaries(data, bounds)
        for token in self._added:
            for row in np.flatnonzero(pc.match_substring_regex(texts, rf"\Q{token}\E")):
                is_boundary[bounds[row] + 1 : bounds[row + 1]] = False
        split_points = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, split_points).dictionary_encode()
        cache_indices = self._memo_entries(pieces.dictionary)[pieces.indices.to_numpy()]
        starts = self._memo_offsets[cache_indices]
        lengths = self._memo_offsets[cache_indices + 1] - starts
        return (
            self._memo_ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(split_points, bounds)],
        )

    def _memo_entries(self, pieces: pa.BinaryArray) -> np.ndarray:
        """Return the cache index of each distinct piece, encoding and caching any misses."""
        if self._memo_pieces.nbytes + self._memo_ids.nbytes > MEMO_BYTES:
            self._forget()
        piece_indices = pc.index_in(self._memo_pieces, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices[piece_indices >= 0]] = np.flatnonzero(
            piece_indices >= 0
        )
        misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._memo_pieces) + np.arange(
            len(misses)
        )

        words = misses.cast(pa.string()).to_numpy(zero_copy_only=False)
        sizes = pc.binary_length(misses).to_numpy()
        batches = (
            [words[start:stop].tolist()]
            for start, stop in iter_chunk_bounds(sizes, _CALL_BYTES)
        )
        encode = self._tokenizer.encode_batch_fast
        id_lists = (
            encode(batch, is_pretokenized=True, add_special_tokens=False)[0].ids
            for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
        ends = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), np.cumsum(sizes)
        )

        self._memo_pieces = pa.concat_arrays([self._memo_pieces, misses])
        self._memo_offsets = np.concatenate(
            [self._memo_offsets, len(self._memo_ids) + ends]
        )
        self._memo_ids = np.concatenate([self._memo_ids, ids])
        return cache_indices

    def _forget(self) -> None:
        self._memo_pieces = pa.array([], pa.binary())
        self._memo_ids, self._memo_offsets = np.zeros(0, np.int32), np.zeros(
            1, np.int64
        )


def token_ids(
    text: str = "text", tokenizer_path: str | None = None, end_id: int | None = None
) -> Column:
    """Return the token ids of each whole text, followed by ``end_id`` if given. Null texts are treated as empty."""
    tokenizer_json = read_tokenizer_json(tokenizer_path)

    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TextEncoder(tokenizer_json)
        return (
            to_list_array(*chunk)
            for texts in batches
            for chunk in encoder.encode(texts, end_id)
        )

    return map_column(F.make_valid_utf8(text), tokenize, "array<int>")


def token_count(
    text: str = "text", tokenizer_path: str | None = None, end_id: int | None = None
) -> Column:
    """Return the length of :func:`token_ids` without sending the ids back to the JVM."""
    tokenizer_json = read_tokenizer_json(tokenizer_path)

    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TextEncoder(tokenizer_json)
        return (
            pa.array(np.diff(offsets))
            for texts in batches
            for _, offsets in encoder.encode(texts, end_id)
        )

    return map_column(F.make_valid_utf8(text), count_tokens, "long")
