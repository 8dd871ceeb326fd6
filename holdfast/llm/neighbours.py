"""Approximate nearest neighbours by inner product, with multiprobe p-stable hashing and exact reranking.

1. A pilot sample of a few hundred queries is answered by brute force, in one pass without shuffling vectors.
2. The hash tables are tuned to the smallest buckets that still meet the target recall on that sample.
3. All vectors are shuffled by bucket, once per table, and every query probes its highest-probability buckets.
4. Candidates from all tables are merged and ranked by their exact inner products.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.arrays import to_matrix
from holdfast.llm.bucket_join import TaskSize, find_candidates
from holdfast.llm.frames import sample_bottom_k, uniform
from holdfast.llm.multiprobe import HashTables, PilotSample, ProbeConfig
from holdfast.llm.reranking import Shard
from holdfast.llm.tasks import map_batches
from holdfast.sources.scratch import checkpoint_df

log = logging.getLogger(__name__)

# Approximate per-task limits: vector components held in memory (64 MB of floats), and queries streamed against them.
SHARD_VALUES = 1 << 24
BLOCK_QUERIES = 1 << 18

# Small tables are split into smaller shards to use all cores, but below this size task overhead outweighs the gain.
_MIN_SHARD_ROWS = 2048


class _PreparedVectors(NamedTuple):
    """Rows with one ``vector`` per ``id``, plus the row count, maximum dimension and maximum Euclidean norm."""

    rows: DataFrame
    n_rows: int
    dimensions: int
    longest: float


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> _PreparedVectors:
    """Drop invalid vectors and deduplicate by id. Vectors are shuffled only if there are duplicate ids."""
    vectors_df = df.select(F.col(id_col).cast("long"), vector_col).toDF("id", "vector")
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    valid_df = vectors_df.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    norm = F.aggregate("vector", F.lit(0.0), lambda acc, value: F.hypot(acc, value))
    id_stats_df = valid_df.groupBy("id").agg(
        F.count("*").alias("copies"),
        F.max(F.size("vector")).alias("size"),
        F.max(norm).alias("length"),
    )
    n_rows, max_rows_per_id, dimensions, max_norm = id_stats_df.agg(
        F.count("*"), *map(F.max, ("copies", "size", "length"))
    ).first()
    if n_rows and max_rows_per_id > 1:
        valid_df = checkpoint_df(
            valid_df.groupBy("id").agg(F.max("vector").alias("vector"))
        )
    return _PreparedVectors(valid_df, n_rows, dimensions or 1, max_norm or 1.0)


def _rank_by_score() -> Column:
    return F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )


def _build_pilot_sample(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    dimensions: int,
    k: int,
    is_allowed: Column,
    config: ProbeConfig,
) -> PilotSample:
    """Sample pilot queries by hash and find their exact nearest neighbours among all vectors."""
    sample_df = sample_bottom_k(
        queries_df.withColumn("draw", uniform(F.lit(config.seed), "id")),
        config.pilot_queries,
    )
    sample_table = sample_df.toArrow().sort_by("id")
    query_ids = sample_table["id"].to_numpy()
    query_matrix = to_matrix(sample_table["vector"], dimensions)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            digests = batch["digest"].to_numpy()
            single_bucket_shard = Shard(
                ids,
                to_matrix(batch["vector"], dimensions),
                np.zeros_like(ids),
                digests,
                k + 1,
            )
            top_matches, _ = single_bucket_shard.search(
                query_matrix, np.zeros_like(query_ids), np.arange(len(query_matrix) + 1)
            )
            yield pa.record_batch(
                {
                    "query_id": query_ids[top_matches.askers],
                    "vec_id": top_matches.ids,
                    "score": top_matches.scores,
                }
            )

    hashed_df = vectors_df.withColumn("digest", F.xxhash64("vector"))
    scores_df = map_batches(
        hashed_df, score_batches, "query_id long, vec_id long, score double"
    ).filter(is_allowed)
    # Safe to broadcast: at most k rows per pilot query.
    top_k_df = F.broadcast(
        checkpoint_df(
            scores_df.withColumn("rank", _rank_by_score()).filter(F.col("rank") <= k)
        )
    )
    ground_truth = (
        vectors_df.join(top_k_df, F.col("id") == F.col("vec_id"))
        .select("query_id", "vector")
        .toArrow()
    )
    return PilotSample(
        query_matrix,
        np.searchsorted(query_ids, ground_truth["query_id"]),
        to_matrix(ground_truth["vector"], dimensions),
    )


def _merge(candidates_df: DataFrame, k: int, is_allowed: Column) -> DataFrame:
    """Return the top ``k`` candidates per query across all tables, using a single shuffle."""
    return (
        candidates_df.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"), F.sum("n_scored").alias("n_scored"))
        .withColumn("n_scored", F.sum("n_scored").over(Window.partitionBy("query_id")))
        .filter(is_allowed)
        .select(
            "query_id", _rank_by_score().alias("rank"), "vec_id", "score", "n_scored"
        )
        .filter(F.col("rank") <= k)
    )


def nearest_neighbours(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int = 20,
    config: ProbeConfig = ProbeConfig(),
    exclude_own_id: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_values: int = SHARD_VALUES,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return ``query_id``, one-based ``rank``, ``vec_id`` and ``score`` for the ``k`` nearest vectors found per query.

    The score is the double-precision inner product of the original vectors, with ties broken by the smaller id. A query
    with fewer than ``k`` results falls back to exact search, so it gets all candidates if there are at most ``k``.
    ``n_scored`` counts the inner products computed for it. The neighbours depend only on the rows and ``config``.

    A row is excluded if its id is null, or its vector is null, zero, or has a null or non-finite component. Duplicate
    ids resolve to the maximum vector. Shorter vectors are zero-padded. Other columns are ignored. The result is
    empty if there are no vectors or no queries.
    """
    if k < 1:
        raise ValueError(f"A search needs k of at least 1, not {k}")
    corpus = _prepare_vectors(vectors_df, id_col, vector_col)
    prepared_queries = _prepare_vectors(queries_df, id_col, vector_col)
    dimensions = max(corpus.dimensions, prepared_queries.dimensions)
    valid_queries_df = checkpoint_df(prepared_queries.rows)
    is_allowed = (F.col("query_id") != F.col("vec_id")) | F.lit(not exclude_own_id)

    def search(search_queries_df: DataFrame, tables: HashTables) -> DataFrame:
        rows_per_core = (
            corpus.n_rows
            * tables.probing.tables
            // vectors_df.sparkSession.sparkContext.defaultParallelism
            + 1
        )
        task_size = TaskSize(
            min(
                math.ceil(shard_values / dimensions),
                max(rows_per_core, _MIN_SHARD_ROWS),
            ),
            block_queries,
        )
        return _merge(
            find_candidates(
                corpus.rows, search_queries_df, tables, dimensions, k + 1, task_size
            ),
            k,
            is_allowed,
        )

    exact_tables = HashTables(ProbeConfig(tables=1), corpus.longest)
    pilot = _build_pilot_sample(
        corpus.rows, valid_queries_df, dimensions, k, is_allowed, config
    )
    if not len(pilot.neighbours):
        return search(valid_queries_df, exact_tables)
    tables = HashTables.fit(pilot, corpus.longest, config)
    log.info(
        "With %d hashes, %d pilot queries recall %.3f",
        tables.hashes,
        len(pilot.queries),
        tables.recall(pilot),
    )

    results_df = checkpoint_df(search(valid_queries_df, tables))
    complete_ids_df = results_df.filter(F.col("rank") == k).select("query_id")
    fallback_queries_df = valid_queries_df.join(
        complete_ids_df, F.col("id") == F.col("query_id"), "left_anti"
    )
    if fallback_queries_df.isEmpty():
        return results_df
    return results_df.join(complete_ids_df, "query_id", "left_semi").union(
        search(checkpoint_df(fallback_queries_df), exact_tables)
    )
