"""Join each query to the vectors in the LSH buckets that it probes, using tasks of bounded size.

Bucket keys are range-partitioned with about one shard of vectors per range. A query is shuffled only to the ranges
that it probes, skipping buckets known to be empty. To handle skew, a hot bucket is split into several shards, and
the queries of a heavily probed range into several blocks. Each task holds one shard of a range in memory and streams
one block of queries against it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    positions_in_runs,
    run_offsets,
    iter_sorted_groups,
    to_list_array,
    to_matrix,
)
from holdfast.llm.multiprobe import KEY_BITS, HashTables
from holdfast.llm.reranking import Shard
from holdfast.llm.tasks import map_batches

# Number of cells in the key histogram. This bounds the size of the layout that the driver computes and sends to tasks.
NUM_CELLS = 1 << 18

_KEYS_PER_CELL = (1 << KEY_BITS) // NUM_CELLS
_HASH_BATCH_ROWS = 1024
_TASK_KEYS = ("range", "shard", "block")
_VECTORS, _QUERIES = 0, 1

BucketKeyFunction = Callable[[np.ndarray], np.ndarray]


class TaskSize(NamedTuple):
    """The target number of vectors and queries per task."""

    shard_rows: int
    block_rows: int


class PartitionLayout(NamedTuple):
    """Which cells hold any vector, the keys between the ranges, and each range's number of shards and of blocks."""

    occupied: np.ndarray
    bounds: np.ndarray
    shards: np.ndarray
    blocks: np.ndarray


def _hash_batches(
    batches: Iterable[pa.RecordBatch], key_fn: BucketKeyFunction, dimensions: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _HASH_BATCH_ROWS):
            chunk = batch.slice(start, _HASH_BATCH_ROWS)
            yield chunk, key_fn(to_matrix(chunk["vector"], dimensions))


def _count_by_cell(
    df: DataFrame, key_fn: BucketKeyFunction, dimensions: int, count_col: str
) -> DataFrame:
    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, keys in _hash_batches(batches, key_fn, dimensions):
            cells, counts = np.unique(keys // _KEYS_PER_CELL, return_counts=True)
            yield pa.record_batch({"cell": cells, count_col: counts})

    return map_batches(df.select("vector"), count_keys, f"cell int, {count_col} long")


def plan_partitions(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    tables: HashTables,
    dimensions: int,
    task_size: TaskSize,
) -> PartitionLayout:
    """Compute the partition layout from a histogram of the bucket keys of all vectors and probes."""
    vector_counts_df = _count_by_cell(vectors_df, tables.buckets, dimensions, "vectors")
    probe_counts_df = _count_by_cell(queries_df, tables.probes, dimensions, "probes")
    counts_df = (
        vector_counts_df.unionByName(probe_counts_df, allowMissingColumns=True)
        .groupBy("cell")
        .sum("vectors", "probes")
        .fillna(0)
    )
    histogram = counts_df.filter(F.col("sum(vectors)") > 0).toArrow().sort_by("cell")
    cells, n_vectors, n_probes = (column.to_numpy() for column in histogram.columns)

    range_starts = run_offsets(
        lengths_to_offsets(n_vectors)[:-1] // task_size.shard_rows,
        n_vectors >= task_size.shard_rows,
    )[:-1]
    n_shards = np.rint(np.add.reduceat(n_vectors, range_starts) / task_size.shard_rows)
    n_blocks = np.ceil(
        np.minimum(np.add.reduceat(n_probes, range_starts), queries_df.count())
        / task_size.block_rows
    )
    occupied = np.bincount(cells, minlength=NUM_CELLS) > 0
    return PartitionLayout(
        occupied,
        cells[range_starts[1:]] * _KEYS_PER_CELL,
        *np.maximum([n_shards, n_blocks], 1).astype(np.int64),
    )


def replicate_to_partitions(
    df: DataFrame,
    key_fn: BucketKeyFunction,
    dimensions: int,
    layout: PartitionLayout,
    salt_col: str,
    replica_col: str,
) -> DataFrame:
    """Replicate each row for every hash table and ``range`` in which it has ``keys``, preserving key order.

    ``salt_col`` and ``replica_col`` are ``"shard"`` and ``"block"``, in either order. A row is hashed by id to one
    value of ``salt_col`` and replicated across all values of ``replica_col``, so a vector and a query in the same
    range are co-located exactly once.
    """

    def split_by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, keys in _hash_batches(batches, key_fn, dimensions):
            _, n_tables, n_keys = keys.shape
            occupied_indices = np.flatnonzero(layout.occupied[keys // _KEYS_PER_CELL])
            list_ids = occupied_indices // n_keys
            keys = keys.ravel()[occupied_indices]
            range_ids = np.searchsorted(layout.bounds, keys, "right")
            order = np.lexsort((range_ids, list_ids))
            offsets = run_offsets(list_ids, range_ids[order])
            range_ids = range_ids[order[offsets[:-1]]]
            source_rows = batch.take(list_ids[offsets[:-1]] // n_tables)
            columns = {
                "id": source_rows["id"],
                "vector": source_rows["vector"],
                "keys": to_list_array(keys[order], offsets),
            }
            split_counts = {
                "shards": layout.shards[range_ids],
                "blocks": layout.blocks[range_ids],
            }
            yield pa.record_batch(columns | {"range": range_ids} | split_counts)

    schema = f"id long, vector {dict(df.dtypes)['vector']}, keys array<int>, range long, shards long, blocks long"
    return map_batches(df, split_by_range, schema).select(
        *("id", "vector", "keys", "range"),
        F.pmod(F.xxhash64("id"), f"{salt_col}s").alias(salt_col),
        F.explode(
            F.sequence(F.lit(0).cast("long"), F.col(f"{replica_col}s") - 1)
        ).alias(replica_col),
    )


def _load_shard(batches: Iterable[pa.RecordBatch], dimensions: int, k: int) -> Shard:
    batch_arrays = [
        (
            np.array(batch["id"]),
            to_matrix(batch["vector"], dimensions),
            np.array(batch["key"]),
            np.array(batch["digest"]),
        )
        for batch in batches
    ]
    return Shard(*map(np.concatenate, zip(*batch_arrays, strict=True)), k)


def find_candidates(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    tables: HashTables,
    dimensions: int,
    k: int,
    task_size: TaskSize,
) -> DataFrame:
    """Return ``query_id``, ``vec_id`` and exact ``score`` for each query's top ``k`` vectors per hash table and shard.

    Both inputs need ``id`` and ``vector`` columns. For each query, table and probed shard, ``n_scored`` holds the
    number of scores computed on the first row, and 0 on the others.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_key, shard = None, None
        for (*task_key, side), group in iter_sorted_groups(
            batches, *_TASK_KEYS, "side"
        ):
            if side == _VECTORS:
                loaded_key = task_key
                shard = _load_shard(group, dimensions, k)
            elif task_key == loaded_key:
                for query_batch in group:
                    top_k, n_scored = shard.search(
                        to_matrix(query_batch["vector"], dimensions),
                        *from_list_array(query_batch["keys"]),
                    )
                    columns = {
                        "query_id": query_batch["id"].take(top_k.askers),
                        "vec_id": top_k.ids,
                        "score": top_k.scores,
                    }
                    counts = n_scored[top_k.askers] * (
                        positions_in_runs(top_k.askers) == 0
                    )
                    yield pa.record_batch(columns | {"n_scored": counts})

    layout = plan_partitions(vectors_df, queries_df, tables, dimensions, task_size)
    build_df = replicate_to_partitions(
        vectors_df, tables.buckets, dimensions, layout, "shard", "block"
    ).withColumn("side", F.lit(_VECTORS))
    probe_df = replicate_to_partitions(
        queries_df, tables.probes, dimensions, layout, "block", "shard"
    ).withColumn("side", F.lit(_QUERIES))
    # The search is expensive relative to its input size, so set the partition count to prevent AQE from coalescing.
    n_partitions = int(vectors_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    colocated_df = (
        build_df.unionByName(probe_df)
        .repartition(n_partitions, *_TASK_KEYS)
        .sortWithinPartitions(*_TASK_KEYS, "side")
    )
    search_input_df = colocated_df.withColumns(
        {"key": F.col("keys")[0], "digest": F.xxhash64("vector")}
    )
    return map_batches(
        search_input_df,
        search_partition,
        "query_id long, vec_id long, score double, n_scored long",
    )
