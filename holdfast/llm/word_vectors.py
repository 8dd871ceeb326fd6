"""Train word vectors with random indexing (Kanerva et al., 2000) and pool them per document.

Every token has a fixed, sparse index vector of random signs. Its word vector is the sum of the index vectors of its
neighbours across the corpus, so tokens that occur in similar contexts get similar vectors. Tokens are hashed into
a fixed number of slots, which bounds the table size regardless of vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import chunk_batches, utf8_bytes
from holdfast.llm.shingles import is_space, hash_byte_runs, sort_and_deduplicate
from holdfast.llm.tasks import map_batches

INDEX_SIGNS = (1, -1, 1, -1)

# Token distances at which a text's word vectors are compared to detect repetition.
LAGS = (1, 2, 3)

_TOKENS_AT_ONCE = 8192


def hash_tokens(texts: pa.Array, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hash slots and offsets of tokens (runs of letters, digits or symbols). Keep case, a quality signal."""
    data, bounds = utf8_bytes(texts)
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z")) | (data >= 0x80)
    is_digit = (data >= ord("0")) & (data <= ord("9"))
    char_classes = (
        (~is_space(data)).view(np.uint8) + is_letter + 2 * is_digit.view(np.uint8)
    )
    hashes, offsets = hash_byte_runs(data, bounds, char_classes)
    return (hashes % np.uint64(slots)).view(np.int64), offsets


def train_word_vectors(
    documents: DataFrame,
    text_col: str = "text",
    slots: int = 1 << 15,
    dimensions: int = 64,
    seed: int = 0,
) -> np.ndarray:
    """Train one unit vector per slot from each token's immediate neighbours. Unused slots get a zero vector.

    Each task pre-aggregates its texts into one table. The sums are integers, so partitioning cannot affect the result.
    """
    dim_cols = [f"d{dimension}" for dimension in range(dimensions)]

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index_positions = np.random.default_rng(seed).integers(
            dimensions, size=(len(INDEX_SIGNS), slots)
        )
        sums = np.zeros(slots * dimensions, np.int64)
        for chunk in chunk_batches(batches):
            tokens, offsets = hash_tokens(chunk["text"], slots)
            has_next = np.ones(len(tokens), bool)
            has_next[offsets[offsets > 0] - 1] = False
            left = tokens[has_next]
            right = tokens[1:][has_next[:-1]]
            for row_offsets, neighbours in (
                (left * dimensions, right),
                (right * dimensions, left),
            ):
                for sign, positions in zip(INDEX_SIGNS, index_positions, strict=True):
                    np.add.at(sums, row_offsets + positions[neighbours], sign)
        table = sums.reshape(slots, dimensions)
        used_slots = np.flatnonzero(table.any(axis=1))
        yield pa.record_batch([used_slots, *table[used_slots].T], ["slot", *dim_cols])

    schema = ", ".join(f"{name} long" for name in ["slot", *dim_cols])
    partial_sums_df = map_batches(
        documents.select(F.col(text_col).alias("text")), sum_contexts, schema
    )
    totals = (
        partial_sums_df.groupBy("slot")
        .agg(*(F.sum(name).alias(name) for name in dim_cols))
        .toArrow()
    )

    vectors = np.zeros((slots, dimensions), np.float32)
    if totals.num_rows:
        unit_vectors = _l2_normalise(
            np.column_stack([totals[name] for name in dim_cols]).astype(float)[
                np.argsort(totals["slot"])
            ]
        )
        # Frequent neighbours bias all vectors in the same direction. Mean-centre them to keep what distinguishes words.
        vectors[np.sort(totals["slot"])] = _l2_normalise(
            unit_vectors - unit_vectors.mean(axis=0)
        )
    return vectors


def _l2_normalise(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def pool_word_vectors(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Pool each text's word vectors into a fixed-length feature row.

    The features are the mean vector; the mean cosine similarity and token repeat rate at each lag; the distinct token
    ratio; and the log token count. Null texts and texts without tokens yield zeros. Long texts are summed in chunks.
    """
    tokens, offsets = hash_tokens(texts, len(vectors))
    dimensions = vectors.shape[1]
    sums = np.zeros((len(texts), dimensions + 2 * len(LAGS) + 1))
    for row, (start, stop) in zip(sums, pairwise(offsets.tolist()), strict=True):
        doc_tokens = tokens[start:stop]
        for chunk_start in range(0, len(doc_tokens), _TOKENS_AT_ONCE):
            with_lookahead = vectors.take(
                doc_tokens[chunk_start : chunk_start + _TOKENS_AT_ONCE + LAGS[-1]],
                axis=0,
            )
            chunk = with_lookahead[:_TOKENS_AT_ONCE]
            row[:dimensions] += chunk.sum(axis=0)
            shifted_chunks = (with_lookahead[lag : lag + len(chunk)] for lag in LAGS)
            row[dimensions : dimensions + len(LAGS)] += [
                np.vdot(chunk[: len(shifted)], shifted) for shifted in shifted_chunks
            ]
        row[dimensions + len(LAGS) : -1] = [
            np.count_nonzero(doc_tokens[lag:] == doc_tokens[:-lag]) for lag in LAGS
        ]
    sums[:, -1] = np.diff(sort_and_deduplicate(tokens.astype(np.uint32), offsets)[1])
    lengths = np.diff(offsets)[:, None]
    return np.hstack([sums / np.maximum(lengths, 1), np.log1p(lengths)])
