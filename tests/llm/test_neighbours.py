from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdfast.llm import queries
from holdfast.llm.bucket_join import TaskSize, plan_partitions, replicate_to_partitions
from holdfast.llm.frames import read_corpus
from holdfast.llm.multiprobe import HashTables, PilotSample, ProbeConfig
from holdfast.llm.neighbours import nearest_neighbours
from holdfast.llm.reranking import Shard
from tests.compare import assert_same_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(
    rows: list, vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Validate ordering and scores against brute force, and return recall@k."""
    neighbours_by_query = defaultdict(list)
    for row in sorted(rows):
        neighbours_by_query[row.query_id].append(row)
    assert sorted(neighbours_by_query) == list(query_ids)
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        exact_scores = vectors @ vectors[query_id]
        exact_scores[query_id] = -np.inf
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in neighbours] == pytest.approx(
            exact_scores[[row.vec_id for row in neighbours]], rel=1e-12
        )
        hits += len(
            {row.vec_id for row in neighbours} & set(np.argsort(-exact_scores)[:k])
        )
    return hits / k / len(neighbours_by_query)


def generate_clustered_vectors(
    n_vectors: int, n_clusters: int, noise: float
) -> np.ndarray:
    rng = np.random.default_rng(1)
    points = rng.normal(size=(n_clusters, 32))[
        np.arange(n_vectors) % n_clusters
    ] + noise * rng.normal(size=(n_vectors, 32))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def make_pilot(vectors: np.ndarray, query_slice: slice, k: int) -> PilotSample:
    neighbour_ids = np.argsort(-vectors[query_slice] @ vectors.T)[:, :k]
    return PilotSample(
        vectors[query_slice],
        np.repeat(np.arange(len(neighbour_ids)), k),
        vectors[neighbour_ids.ravel()],
    )


def create_vectors_df(spark, vectors: np.ndarray):
    return spark.createDataFrame(enumerate(vectors.tolist()), VECTORS_SCHEMA)


def test_buckets_are_probed_in_order_of_hit_probability():
    # The estimate assumes independent projections, which approximately holds at this dimensionality.
    dimensions, distance = 400, 0.1
    query = np.eye(1, dimensions)
    neighbours = (
        query
        + np.random.default_rng(4).normal(size=(20_000, dimensions))
        * distance
        / dimensions**0.5
    )
    neighbours /= np.linalg.norm(neighbours, axis=1, keepdims=True)
    full_lsh, limited_lsh = (
        HashTables(ProbeConfig(tables=2, probes=probes, width=2), 1, distance, 4)
        for probes in (100, 10)
    )
    assert np.array_equal(full_lsh.probes(query)[..., :10], limited_lsh.probes(query))
    assert np.array_equal(full_lsh.probes(query)[..., :1], full_lsh.buckets(query))
    for probes, buckets in zip(
        full_lsh.probes(query)[0], full_lsh.buckets(neighbours)[..., 0].T, strict=True
    ):
        hit_rates = (buckets == probes[:, None]).mean(axis=1)
        assert len(set(probes)) == 3**4 and hit_rates.sum() > 0.9
        assert (np.cumsum(hit_rates) > np.cumsum(np.sort(hit_rates)[::-1]) - 0.03).all()


def test_fitted_hash_tables_maintain_recall_on_held_out_queries():
    for vectors in (
        generate_clustered_vectors(6000, 100, 0.25),
        generate_clustered_vectors(6000, 1, 100),
    ):
        tables = HashTables.fit(make_pilot(vectors, slice(256), 10), 1, ProbeConfig())
        assert (
            tables.hashes > 8
            and tables.recall(make_pilot(vectors, slice(1000, 1500), 10)) >= 0.92
        )


@given(st.integers(0, 2**32), st.integers(1, 400), st.integers(1, 6))
@settings(deadline=None)
def test_shard_search_returns_top_k_from_probed_buckets_only(seed, n_vectors, k):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-2, 3, (n_vectors, 3))
    query_vectors = rng.integers(-2, 3, (7, 3))
    ids = rng.permutation(n_vectors)
    bucket_keys = rng.integers(3, size=n_vectors)
    probes = rng.integers(5, size=14)
    shard = Shard(ids, vectors.astype(float), bucket_keys, vectors @ [25, 5, 1], k)
    top_k, _ = shard.search(query_vectors, probes, np.arange(0, 15, 2))
    for i, (query, probed_keys) in enumerate(
        zip(query_vectors, probes.reshape(7, 2), strict=True)
    ):
        is_candidate = np.isin(bucket_keys, probed_keys)
        expected = sorted(
            zip(-vectors[is_candidate] @ query, ids[is_candidate], strict=True)
        )[:k]
        assert (
            list(
                zip(
                    -top_k.scores[top_k.askers == i],
                    top_k.ids[top_k.askers == i],
                    strict=True,
                )
            )
            == expected
        )


def test_search_scores_small_fraction_of_clustered_vectors(spark):
    vectors = generate_clustered_vectors(8000, 100, 0.25)
    vectors_df = create_vectors_df(spark, vectors)
    results = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 500"), 10
    ).collect()
    assert validate_and_compute_recall(results, vectors, range(500), 10) >= 0.9
    assert np.mean([row.n_scored for row in results]) < 0.05 * 8000


def test_partitioning_limits_query_fan_out_and_splits_skewed_buckets(spark):
    vectors = generate_clustered_vectors(9000, 299, 0.1)
    vectors[::3] = vectors[0]
    vectors_df = create_vectors_df(spark, vectors).toDF("id", "vector")
    task_size = TaskSize(shard_rows=100, block_rows=10**6)
    queries_df = vectors_df.filter("id < 300 and id % 3 > 0")
    tables = HashTables.fit(
        make_pilot(vectors, slice(99), 5), 1, ProbeConfig(probes=32)
    )
    layout = plan_partitions(vectors_df, queries_df, tables, 32, task_size)
    shard_counts = (
        replicate_to_partitions(
            vectors_df, tables.buckets, 32, layout, "shard", "block"
        )
        .groupBy("range", "shard")
        .count()
        .collect()
    )
    assert (
        sum(row["count"] for row in shard_counts) == 3 * 9000
        and max(row["count"] for row in shard_counts) < 2 * 100
    )
    assert replicate_to_partitions(
        queries_df, tables.probes, 32, layout, "block", "shard"
    ).count() < 0.1 * 200 * len(shard_counts)


def test_falls_back_to_exact_search_when_probes_are_exhausted(spark):
    vectors = np.vstack([generate_clustered_vectors(600, 20, 0.01), np.eye(1, 32)])
    vectors_df = create_vectors_df(spark, vectors)
    results = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), 5
    ).collect()
    outlier_rows = [row for row in results if row.query_id == 600]
    assert validate_and_compute_recall(
        outlier_rows, vectors, range(600, 601), 5
    ) == 1 and outlier_rows[0].n_scored == len(vectors)
    assert validate_and_compute_recall(results, vectors, range(0, 601, 10), 5) >= 0.9


def test_recall_across_many_shards_with_varying_vector_norms(spark, as_if_large):
    vectors = generate_clustered_vectors(3000, 30, 1.0) * np.random.default_rng(
        3
    ).lognormal(0, 0.5, (3000, 1))
    vectors_df = create_vectors_df(spark, vectors)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    result_df = nearest_neighbours(
        vectors_df, queries_df, 10, shard_values=32 * 300, block_queries=16
    )
    assert (
        validate_and_compute_recall(
            result_df.collect(), vectors, range(0, 3000, 50), 10
        )
        >= 0.9
    )
    assert_same_rows(
        result_df, nearest_neighbours(vectors_df.repartition(3), queries_df, 10)
    )


def test_ties_among_many_identical_vectors_are_broken_by_lowest_id(spark):
    vectors = generate_clustered_vectors(900, 300, 1.0)
    vectors[::3] = vectors[0]
    vectors_df = create_vectors_df(spark, vectors)
    results = (
        nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id = 6"), 4, shard_values=32 * 100
        )
        .orderBy("rank")
        .collect()
    )
    assert [row.vec_id for row in results] == [0, 3, 9, 12]


def test_handles_invalid_duplicate_and_short_vectors_with_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [9.0, 9.0]),
        *[(10, [1.0, 2.0])] * 2,
        (11, [3.0]),
        (12, [-1.0, 0.5]),
    ]
    df = spark.createDataFrame(rows, VECTORS_SCHEMA).withColumns(
        {name: F.lit("mine") for name in ("id", "shard", "score")}
    )
    expected = [
        (10, 1, 11, 3),
        (10, 2, 12, 0),
        (11, 1, 10, 3),
        (11, 2, 12, -3),
        (12, 1, 10, 0),
        (12, 2, 11, -3),
    ]
    assert sorted(row[:4] for row in nearest_neighbours(df, df).collect()) == expected
    single_row_df = df.filter("vec_id = 11")
    assert nearest_neighbours(single_row_df, single_row_df).collect() == []
    assert_same_rows(
        nearest_neighbours(single_row_df, single_row_df, exclude_own_id=False),
        [(11, 1, 11, 9.0, 1)],
    )
    assert (
        nearest_neighbours(df.limit(0), df).collect()
        == nearest_neighbours(df, df.limit(0)).collect()
        == []
    )


def test_embedding_neighbours_meets_recall_target(spark, medium_dir):
    rows = read_corpus(spark, medium_dir, "embeddings").orderBy("vec_id").collect()
    vectors = np.array([row.embedding for row in rows])
    results = queries.embedding_neighbours(spark, medium_dir).collect()
    assert (
        validate_and_compute_recall(results, vectors, range(0, len(rows), 20), 20)
        >= 0.9
    )
