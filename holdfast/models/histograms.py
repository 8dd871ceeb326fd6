"""Bit-packed blocks of cached training rows, and the Spark job that sums their residuals per feature and bucket."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache, partial
from itertools import batched
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from holdfast.models.encoding import NUM_BUCKETS

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_BLOCK = 40_000

# Limits a task's blocks to about 200 MB for 60 features.
MAX_ROWS_PER_TASK = 4_000_000

# A stretch is the group of trees between refreshes of the cached margins. Each tree has one bit of a row's sample mask.
TREES_PER_STRETCH = 16

_BITS_PER_BUCKET = (NUM_BUCKETS - 1).bit_length()
_PAIRS_PER_WORD = 32 // (2 * _BITS_PER_BUCKET)
_FEATURES_PER_WORD = 2 * _PAIRS_PER_WORD

# One (margin, split) per node, parents first. A split is (feature, threshold, left, right), or None for a leaf.
Tree = list[tuple[float, tuple[int, float, int, int] | None]]

# (bit-packed buckets, labels, sample masks, margins), with rows on the last axis. Margins are None before any tree.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray | None]


def pack_training_rows(
    df: DataFrame, n_rows: int, seeds: Sequence[int], sample_rate: float
) -> RDD:
    """Pack ``churn``, the bucket indices in ``features`` and one sampling bit per seed into blocks of rows.

    Sampling depends on the partitioning and order of ``df``. The blocks are then repartitioned evenly across all cores.
    """
    mask_exprs = (
        " + ".join(
            f"if(rand({seed}L) < {float(sample_rate)!r}D, {1 << bit}, 0)"
            for bit, seed in enumerate(seed_batch)
        )
        for seed_batch in batched(seeds, TREES_PER_STRETCH)
    )
    sample_masks = F.array(*map(F.expr, mask_exprs)).alias("draws")
    arrays_df = df.select(
        vector_to_array(F.col("features"), "float32").alias("buckets"),
        "churn",
        sample_masks,
    )
    blocks_df = arrays_df.mapInArrow(
        _pack_batches, "number int, words binary, churn binary, draws binary"
    )
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        math.ceil(n_rows / ROWS_PER_BLOCK),
        n_cores * math.ceil(n_rows / (n_cores * MAX_ROWS_PER_TASK)),
    )
    block_id = F.col("number") * df.rdd.getNumPartitions() + F.spark_partition_id()
    return (
        blocks_df.withColumn("task", block_id % n_tasks)
        .repartitionById(n_tasks, "task")
        .rdd
    )


@contextmanager
def stretch_after(packed: RDD, trees: Sequence[Tree]) -> Iterator[RDD]:
    """Yield cached blocks with the margins from ``trees`` and the sample masks for the next stretch of trees."""
    trees_bc = packed.context.broadcast(list(trees))
    # PySpark compresses the cache at any other storage level, so every job would have to decompress it.
    blocks = packed.map(lambda row: _unpack_block(row, trees_bc.value)).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    try:
        yield blocks
    finally:
        blocks.unpersist()
        trees_bc.destroy()


def residual_sums(
    blocks: RDD,
    recent: Sequence[Tree],
    churner_weight: float,
    growing: Tree,
    nodes: Sequence[int],
) -> list[tuple[np.ndarray, float]]:
    """Return a histogram and the weighted sum of squared residuals for the sampled rows in each of ``nodes``.

    A histogram holds the row count, total weight and weighted residual sum per feature and bucket. ``growing`` is
    the tree being built, and ``recent`` holds the trees completed since the cached margins were refreshed.
    """
    partial_sums = blocks.mapPartitions(
        partial(_aggregate_partition, recent, churner_weight, growing, nodes)
    )
    # Limit the fan-in of each reduce step to about 256 tasks.
    sums = partial_sums.treeReduce(
        add, depth=max(1, math.ceil(math.log(blocks.getNumPartitions(), 256)))
    )
    return [
        (node_sums[:-1].reshape(3, -1, NUM_BUCKETS), float(node_sums[-1]))
        for node_sums in sums
    ]


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def serialize_block(
        block_index: int, chunks: list[tuple[np.ndarray, ...]]
    ) -> pa.RecordBatch:
        columns = (
            [np.concatenate(column).T.tobytes()] for column in zip(*chunks, strict=True)
        )
        return pa.record_batch(
            [np.int32([block_index]), *columns],
            names=["number", "words", "churn", "draws"],
        )

    block_index, buffer, n_rows = 0, [], 0
    for batch in (
        source.slice(i, ROWS_PER_BLOCK)
        for source in batches
        for i in range(0, len(source), ROWS_PER_BLOCK)
    ):
        buckets, masks = (
            batch[name].flatten().to_numpy().reshape(len(batch), -1)
            for name in ("buckets", "draws")
        )
        words = buckets[:, ::_FEATURES_PER_WORD].astype(np.uint32)
        for slot in range(1, _FEATURES_PER_WORD):
            shifted = (
                buckets[:, slot::_FEATURES_PER_WORD].astype(np.uint32)
                << slot * _BITS_PER_BUCKET
            )
            words[:, : shifted.shape[1]] |= shifted
        churn = batch["churn"].to_numpy(zero_copy_only=False)
        if not np.isin(churn, (0, 1)).all():
            raise ValueError("The churn of every training row must be 0 or 1")
        buffer.append((words, churn == 1, masks.astype(np.uint16)))
        n_rows += len(batch)
        if n_rows >= ROWS_PER_BLOCK:
            yield serialize_block(block_index, buffer)
            block_index, buffer, n_rows = block_index + 1, [], 0
    if buffer:
        yield serialize_block(block_index, buffer)


def _unpack_block(row: Row, trees: Sequence[Tree]) -> Block:
    churn = np.frombuffer(row.churn, bool)
    words = np.frombuffer(row.words, np.uint32).reshape(-1, len(churn))
    sample_masks = np.frombuffer(row.draws, np.uint16).reshape(-1, len(churn))[
        len(trees) // TREES_PER_STRETCH
    ]
    return (
        words,
        churn,
        sample_masks,
        _add_margins(np.zeros(len(churn)), words, trees) if trees else None,
    )


def _make_bucket_reader(words: np.ndarray) -> Callable[[int], np.ndarray]:
    """Return a function that unpacks a feature's bucket indices as bytes, memoised for reuse across splits."""

    @cache
    def read_buckets(feature: int) -> np.ndarray:
        word_index, slot = divmod(feature, _FEATURES_PER_WORD)
        return (words[word_index] >> slot * _BITS_PER_BUCKET).astype(np.uint8) & (
            2**_BITS_PER_BUCKET - 1
        )

    return read_buckets


def _predict_leaf_indices(
    read_buckets: Callable[[int], np.ndarray], tree: Tree, node_index: int = 0
) -> np.ndarray:
    """Return each row's leaf index, or a scalar index if the node is itself a leaf."""
    if (split := tree[node_index][1]) is None:
        return np.min_scalar_type(len(tree)).type(node_index)
    feature, threshold, *children = split
    goes_left = read_buckets(feature) <= int(threshold)
    left, right = (
        _predict_leaf_indices(read_buckets, tree, child) for child in children
    )
    # Branchless equivalent of np.where(goes_left, left, right), which is many times slower on unsorted rows.
    return right ^ (goes_left.view(np.uint8) * (left ^ right))


def _add_margins(
    margins: np.ndarray, words: np.ndarray, trees: Sequence[Tree]
) -> np.ndarray:
    read_buckets = _make_bucket_reader(words)
    for tree in trees:
        margins += np.array([margin for margin, _ in tree]).take(
            _predict_leaf_indices(read_buckets, tree)
        )
    return margins


def _update_pair_histograms(
    grids: np.ndarray, words: np.ndarray, values: np.ndarray
) -> None:
    """Add the rows' ``values`` to ``grids`` in place. Each pass updates the joint histogram of one feature pair."""
    shifted = np.empty(len(values), words.dtype)
    bin_indices = np.empty(len(values), np.intp)
    for word, word_grids in zip(words, grids, strict=True):
        for pair_index, grid in enumerate(word_grids):
            np.right_shift(word, 2 * pair_index * _BITS_PER_BUCKET, out=shifted)
            shifted &= len(grid) - 1
            bin_indices[:] = shifted
            np.add.at(grid, bin_indices, values)


def _to_feature_histograms(grids: np.ndarray) -> np.ndarray:
    """Marginalise each node's pair histograms into per-feature histograms."""
    grids = grids.reshape(len(grids), -1, 2**_BITS_PER_BUCKET, 2**_BITS_PER_BUCKET)
    return np.stack([grids.sum(axis=2), grids.sum(axis=3)], axis=2)[
        ..., :NUM_BUCKETS
    ].reshape(len(grids), -1)


def _aggregate_partition(
    recent: Sequence[Tree],
    churner_weight: float,
    growing: Tree,
    nodes: Sequence[int],
    blocks: Iterator[Block],
) -> Iterator[np.ndarray]:
    """Aggregate a partition's blocks into shared pair histograms, which are marginalised only once at the end."""
    grids, sum_squares = None, np.zeros(len(nodes))
    for block in blocks:
        if grids is None:
            shape = len(nodes), len(block[0]), _PAIRS_PER_WORD, 4**_BITS_PER_BUCKET
            grids = np.zeros(shape, complex), np.zeros(shape)
        sum_squares += _accumulate_block(
            recent, churner_weight, growing, nodes, block, *grids
        )
    if grids is not None:
        sums, churner_counts = map(_to_feature_histograms, grids)
        yield np.column_stack(
            [
                sums.imag,
                sums.imag + (churner_weight - 1) * churner_counts,
                sums.real,
                sum_squares,
            ]
        )


def _accumulate_block(
    recent: Sequence[Tree],
    churner_weight: float,
    growing: Tree,
    nodes: Sequence[int],
    block: Block,
    row_grids: np.ndarray,
    churner_grids: np.ndarray,
) -> list[float]:
    """Add sampled rows to their nodes' pair histograms and return each node's weighted sum of squared residuals."""
    all_words, churn, sample_masks, margins = block
    is_sampled = (sample_masks & (1 << len(recent))) > 0
    sum_squares = []
    leaf_indices = _predict_leaf_indices(_make_bucket_reader(all_words), growing)
    for node, node_row_grids, node_churner_grids in zip(
        nodes, row_grids, churner_grids, strict=True
    ):
        rows = np.flatnonzero(is_sampled & (leaf_indices == node))
        words = all_words.take(rows, axis=1)
        is_churner = churn.take(rows)
        churner_indices = np.flatnonzero(is_churner)
        signs = 2.0 * is_churner - 1
        # The first tree fits the labels directly. Later trees fit the negative gradient of the logistic loss.
        residuals = signs
        if recent or margins is not None:
            row_margins = _add_margins(
                np.zeros(len(rows)) if margins is None else margins.take(rows),
                words,
                recent,
            )
            with np.errstate(over="ignore"):
                residuals = 4 * signs / (1 + np.exp(2 * signs * row_margins))
        # Use complex numbers to sum residuals (real part) and row counts (imaginary part) in one pass.
        weighted = residuals + 1j
        weighted.real[churner_indices] *= churner_weight
        # Accumulate each block from zero so that rounding error does not grow with the partition size.
        block_grids = np.zeros_like(node_row_grids)
        _update_pair_histograms(block_grids, words, weighted)
        node_row_grids += block_grids
        _update_pair_histograms(
            node_churner_grids,
            words.take(churner_indices, axis=1),
            np.ones(len(churner_indices)),
        )
        sum_squares.append((weighted.real * residuals).sum())
    return sum_squares
