"""Pack documents into padded batches, using length buckets that minimise padding.

Documents longer than the context length are split into chunks. Spark builds a histogram of chunk lengths, dynamic
programming chooses the bucket boundaries from it, and each bucket's chunks are batched up to a token budget.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import lengths_to_offsets
from holdfast.llm.id_ranges import range_partition_id
from holdfast.operators.ordering import running_totals
from holdfast.sources.scratch import checkpoint_df

_COPIES_PER_ROW = 1024


def optimal_boundaries(histogram: Mapping[int, int], max_buckets: int) -> list[int]:
    """Return up to ``max_buckets`` ascending bucket upper bounds that minimise total padding.

    ``cost[j]`` is the minimum padded size of the ``j`` shortest lengths. The optimal start of the last bucket is
    non-decreasing in ``j``, so each additional bucket is solved by divide and conquer.
    """
    lengths = sorted(histogram)
    cum_counts = lengths_to_offsets([histogram[length] for length in lengths])
    cost = cum_counts * np.array([0, *lengths])
    starts = [np.zeros(len(cost), int)]
    for _ in range(1, min(max_buckets, len(lengths))):
        prev_cost, cost, start = cost, np.zeros_like(cost), np.zeros(len(cost), int)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                end = (low + high) // 2
                candidates = slice(min_start, min(max_start, end - 1) + 1)
                totals = prev_cost[candidates] + lengths[end - 1] * (
                    cum_counts[end] - cum_counts[candidates]
                )
                cost[end], start[end] = totals.min(), min_start + totals.argmin()
                stack += [
                    (low, end - 1, min_start, start[end]),
                    (end + 1, high, start[end], max_start),
                ]
        starts.append(start)

    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = starts.pop()[end]
    return boundaries[::-1]


def _split_into_chunks(lengths: DataFrame, max_length: int) -> DataFrame:
    """Return the ``doc_id``, ``copy``, ``start`` and ``length`` of every chunk.

    Copies of a heavily duplicated row are numbered across multiple tasks to avoid skew.
    """
    last_copy = F.col("count") - 1
    range_starts = F.sequence(F.lit(0).cast("long"), last_copy, F.lit(_COPIES_PER_ROW))
    copy_ranges = (
        lengths.groupBy("doc_id", "total")
        .count()
        .withColumn("first", F.explode(range_starts))
    )
    copy = F.explode(
        F.sequence("first", F.least(F.col("first") + _COPIES_PER_ROW - 1, last_copy))
    )
    start = F.explode(
        F.sequence(
            F.lit(0).cast("long"),
            F.greatest(F.col("total") - 1, F.lit(0)),
            F.lit(max_length),
        )
    )
    length = F.least(F.col("total") - F.col("start"), F.lit(max_length)).cast("int")
    copies = copy_ranges.repartition("doc_id", "first").withColumn("copy", copy)
    return copies.withColumn("start", start).select(
        "doc_id", "copy", "start", length.alias("length")
    )


def plan_batches(
    documents: DataFrame,
    length: Column,
    max_length: int = 4096,
    max_buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
    id_col: str = "doc_id",
) -> DataFrame:
    """Assign a ``bucket``, ``padded_length``, ``batch`` and ``slot`` to every chunk of every document.

    A chunk is defined by ``doc_id``, ``copy``, ``start`` and ``length``; every token belongs to exactly one chunk.
    A batch holds chunks from one bucket, shuffled by ``seed``, and its row count times its padded length never exceeds
    ``token_budget``. Only a bucket's last batch can be partial. Batches and slots are numbered consecutively from 0.

    Duplicate rows are all packed and distinguished by ``copy``; null ids are treated like any other id. A row with a
    null or non-positive length yields one zero-length chunk with no bucket or batch. Other columns are ignored.
    """
    if not 0 < max_length <= token_budget or max_buckets < 1:
        raise ValueError(
            "Packing needs at least one bucket, and a token budget that holds a piece of max_length"
        )
    total = F.greatest(length.cast("long"), F.lit(0))
    chunks = checkpoint_df(
        _split_into_chunks(
            documents.select(F.col(id_col).alias("doc_id"), total.alias("total")),
            max_length,
        )
    )
    non_empty_chunks = chunks.filter(F.col("length") > 0)

    histogram = dict(
        non_empty_chunks.groupBy("length").count().collect()
    )  # At most max_length rows.
    boundaries = optimal_boundaries(histogram, max_buckets) or [max_length]
    bucket_sizes = [0] * len(boundaries)
    for chunk_length, count in histogram.items():
        bucket_sizes[bisect_left(boundaries, chunk_length)] += count
    batch_sizes = [token_budget // boundary for boundary in boundaries]
    batch_offsets = list(
        accumulate(
            (
                -(-num_chunks // size)
                for num_chunks, size in zip(bucket_sizes, batch_sizes)
            ),
            initial=0,
        )
    )

    bucketed = non_empty_chunks.withColumns(
        {
            "bucket": range_partition_id(F.col("length") - 1, boundaries),
            "turn": F.xxhash64(F.lit(seed), "doc_id", "copy", "start"),
            "rows": F.lit(1),
        }
    )
    ranked = running_totals(bucketed, ["bucket"], ["turn", *chunks.columns], ["rows"])
    bucket = F.col("bucket")
    row_index = F.col("rows_so_far") - 1
    batch_size = F.lit(batch_sizes)[bucket]
    batched = ranked.select(
        *chunks.columns,
        "bucket",
        F.lit(boundaries)[bucket].alias("padded_length"),
        (F.lit(batch_offsets)[bucket] + F.floor(row_index / batch_size)).alias("batch"),
        (row_index % batch_size).cast("int").alias("slot"),
    )
    return batched.unionByName(
        chunks.filter(F.col("length") == 0), allowMissingColumns=True
    )


def fill_batches(
    plan: DataFrame,
    sequences: DataFrame,
    pad_id: int = 0,
    id_col: str = "doc_id",
    ids_col: str = "ids",
) -> DataFrame:
    """Return one row per ``batch`` with its padded ``ids`` matrix and unpadded ``lengths``, in slot order.

    ``sequences`` must have one row of token ids per document. No output row exceeds the plan's token budget.
    """
    tokens = sequences.select(F.col(id_col).alias("owner"), F.col(ids_col).alias("ids"))
    joined = plan.filter(F.col("batch").isNotNull()).join(
        tokens, F.col("doc_id").eqNullSafe(F.col("owner"))
    )
    chunk = F.slice("ids", F.col("start").cast("int") + 1, F.col("length"))
    padded = F.concat(
        chunk, F.array_repeat(F.lit(pad_id), F.col("padded_length") - F.col("length"))
    )
    rows = F.sort_array(F.collect_list(F.struct("slot", "length", padded.alias("ids"))))
    batches = joined.groupBy("batch").agg(rows.alias("rows"))
    return batches.select(
        "batch", F.col("rows.ids").alias("ids"), F.col("rows.length").alias("lengths")
    )
