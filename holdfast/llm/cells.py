"""Candidate generation by prefix filtering: every pair of similar documents shares at least one small cell.

Each shingle that occurs more than once has a ``level``, the logarithm of its frequency, and an ``anchor``, the
minimum id of the documents containing it. Shingles are ordered globally by level and anchor. If two documents share
T shingles, both have at least T from their first shared shingle onwards. Each document is therefore assigned to the
anchor's cell for every shingle in its prefix, meaning those that start a suffix of at least T. Most documents have
too many unique shingles to be assigned to any cell, and common passages sort too late to create one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm import simple8b
from holdfast.llm.arrays import (
    lengths_to_offsets,
    chunk_batches,
    run_offsets,
    splitmix64,
    iter_sorted_groups,
    to_binary_array,
    to_list_array,
    utf8_bytes,
)
from holdfast.llm.shingles import shingle_sets
from holdfast.llm.tasks import map_batches

# Maximum number of frequent shingles to count up front so that their postings can be spread across partitions.
HOT_SHINGLES = 1 << 17
POSTINGS_PER_PART = 1 << 20

_PORTION_BYTES = 4 << 20
_LEAST_REPEATS = 3
_CONTENDERS_PER_PLACE = 64
_COLD = np.uint32(1 << 31)


def summarise_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and a 128-bit ``digest`` of each document's shingle set.

    A shingle that is frequent within a chunk of rows is listed once in ``repeats``, with its count in that chunk.
    """

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, _PORTION_BYTES):
            hashes, offsets = shingle_sets(chunk["text"], width)
            digests = [
                xxhash.xxh3_128_digest(hashes[start:stop])
                for start, stop in pairwise(offsets)
            ]
            order = np.argsort(hashes)
            run_bounds = run_offsets(hashes[order])
            is_repeated = np.diff(run_bounds) >= _LEAST_REPEATS
            counts = np.zeros(len(hashes), np.int64)
            counts[np.minimum.reduceat(order, run_bounds[:-1])[is_repeated]] = np.diff(
                run_bounds
            )[is_repeated]
            repeat_indices = np.flatnonzero(counts)
            repeats = pa.StructArray.from_arrays(
                [hashes[repeat_indices].view(np.int64), counts[repeat_indices]],
                ["shingle", "count"],
            )
            columns = {
                "doc_id": chunk["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": digests,
            }
            yield pa.record_batch(
                columns
                | {
                    "repeats": to_list_array(
                        repeats, np.searchsorted(repeat_indices, offsets)
                    )
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, repeats array<struct<shingle: long, count: long>>"
    return map_batches(texts, summarise_batches, schema)


def _find_hot_shingles(
    summaries_df: DataFrame, n_postings: int
) -> tuple[np.ndarray, ...]:
    """Return the hashes, counts and anchors of up to ``HOT_SHINGLES`` frequent shingles, sorted by hash.

    The choice of shingles does not affect which documents end up linked.
    """
    counts_df = summaries_df.select("doc_id", F.inline("repeats")).groupBy("shingle")
    counts_df = counts_df.agg(
        F.sum("count").alias("count"), F.min("doc_id").alias("anchor")
    )
    # A limited number of shingles can reach this share of the postings, which bounds the single task that ranks them.
    candidates_df = counts_df.filter(
        F.col("count") >= n_postings / (_CONTENDERS_PER_PLACE * HOT_SHINGLES)
    )
    hot_table = (
        candidates_df.orderBy(F.desc("count"), "shingle")
        .limit(HOT_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    return tuple(column.to_numpy() for column in hot_table.columns)


def _count_shared_shingles(
    texts: DataFrame, summaries_df: DataFrame, width: int
) -> DataFrame:
    """Count each document's shared ``shingles`` by ``level`` and ``anchor``, using an inverted index of all texts.

    Posting lists are partitioned by shingle hash. Each posting is shuffled as 31 further bits of that hash and a
    delta-encoded document id. Shingles that collide on both partition and hash bits are treated as one, which can add
    a comparison but never miss one. Postings of hot shingles are partitioned by document instead, and store their
    index in the hot shingle table.
    """
    n_postings = summaries_df.agg(F.sum("n_shingles")).first()[0] or 0
    hot_hashes, hot_counts, hot_anchors = _find_hot_shingles(summaries_df, n_postings)
    n_shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_parts = max(4 * n_shuffle_partitions, math.ceil(n_postings / POSTINGS_PER_PART))

    def partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hot_lookup = pa.array(hot_hashes)
        for chunk in chunk_batches(batches, _PORTION_BYTES):
            hashes, offsets = shingle_sets(chunk["text"], width)
            doc_ids = np.repeat(chunk["doc_id"].to_numpy(), np.diff(offsets))
            codes = hashes.astype(np.uint32) | _COLD
            partition_keys = hashes >> np.uint64(31)
            hot_indices = pc.index_in(hashes.view(np.int64), hot_lookup)
            hot_postings = np.flatnonzero(hot_indices.is_valid())
            codes[hot_postings], partition_keys[hot_postings] = (
                hot_indices.drop_null(),
                splitmix64(doc_ids[hot_postings]),
            )

            part_ids = (partition_keys % np.uint64(n_parts)).astype(
                np.min_scalar_type(n_parts)
            )
            order = np.argsort(part_ids, kind="stable")
            part_offsets = run_offsets(part_ids[order])
            doc_ids = doc_ids[order]
            gaps = np.diff(doc_ids, prepend=0)
            gaps[part_offsets[:-1]] = doc_ids[part_offsets[:-1]]
            yield pa.record_batch(
                {
                    "part": part_ids[order[part_offsets[:-1]]].astype(np.int64),
                    "codes": to_binary_array(codes[order], part_offsets),
                    "gaps": to_binary_array(*simple8b.encode(gaps, part_offsets)),
                }
            )

    def build_posting_lists(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, group in iter_sorted_groups(batches, "part"):
            batch = pa.concat_batches(list(group))
            code_bytes, byte_offsets = utf8_bytes(batch["codes"])
            prefix_sums = lengths_to_offsets(
                simple8b.decode(utf8_bytes(batch["gaps"])[0].view(np.uint64))
            )
            doc_ids = prefix_sums[1:] - np.repeat(
                prefix_sums[byte_offsets[:-1] // 4], np.diff(byte_offsets) // 4
            )

            order = np.argsort(code_bytes.view(np.uint32))
            codes = code_bytes.view(np.uint32)[order]
            doc_ids = doc_ids[order]
            list_offsets = run_offsets(codes)
            codes = codes[list_offsets[:-1]]
            counts = np.diff(list_offsets)
            anchors = np.minimum.reduceat(doc_ids, list_offsets[:-1])
            hot_indices = codes[codes < _COLD]
            counts[: len(hot_indices)], anchors[: len(hot_indices)] = (
                hot_counts[hot_indices],
                hot_anchors[hot_indices],
            )
            columns = {
                "level": np.frexp(counts)[1],
                "anchor": anchors,
                "doc_ids": to_list_array(doc_ids, list_offsets),
            }
            yield pa.record_batch(columns).filter(counts > 1)

    partitioned_df = map_batches(
        texts, partition_postings, "part long, codes binary, gaps binary"
    ).repartition("part")
    shared_df = map_batches(
        partitioned_df.sortWithinPartitions("part"),
        build_posting_lists,
        "level int, anchor long, doc_ids array<long>",
    )
    postings_df = shared_df.select(
        F.explode("doc_ids").alias("doc_id"), "level", "anchor"
    )
    return postings_df.groupBy(postings_df.columns).agg(F.count("*").alias("shingles"))


def assign_cells(
    texts: DataFrame,
    summaries_df: DataFrame,
    sets_df: DataFrame,
    threshold: Fraction,
    width: int,
) -> DataFrame:
    """Return one row per document in ``sets_df`` and assigned ``cell``, with its ``n_shingles`` and ``copies``.

    ``leads`` is false if the document cannot be the smaller one of a pair in this cell, which requires more overlap.
    ``typicality`` is the mean level of its shingles, which is highest at the centre of a near-duplicate cluster.
    """
    shared_df = _count_shared_shingles(texts, summaries_df, width).join(
        sets_df.select("doc_id", "n_shingles", "copies"), "doc_id"
    )
    doc_window = Window.partitionBy("doc_id")
    numerator = threshold.numerator
    denominator = threshold.denominator
    set_size = F.col("n_shingles")
    suffix_size = F.col("reach")
    ranked_df = shared_df.withColumns(
        {
            "reach": F.sum("shingles").over(
                doc_window.orderBy(F.desc("level"), F.desc("anchor"))
            ),
            "typicality": F.sum(F.col("shingles") * F.col("level")).over(doc_window)
            / set_size,
        }
    )
    return (
        ranked_df.filter(suffix_size * denominator >= set_size * numerator)
        .groupBy(
            "doc_id",
            "n_shingles",
            "copies",
            "typicality",
            F.col("anchor").alias("cell"),
        )
        .agg(
            F.bool_or(
                suffix_size * (numerator + denominator) >= set_size * (2 * numerator)
            ).alias("leads")
        )
    )
