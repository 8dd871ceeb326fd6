"""Exact reranking: top-k inner product search over the buckets assigned to one task."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from holdfast.llm.arrays import positions_in_runs, run_offsets

# Limits per matrix multiplication: the number of vectors and the total number of query components.
_VECTORS_PER_STEP = 128
_QUERY_VALUES_PER_STEP = 1 << 15


class Matches(NamedTuple):
    """Parallel arrays of query indices (``askers``), vector ids and their inner products."""

    askers: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


class Shard:
    """Vectors indexed by bucket key. Identical vectors have equal ``digests``."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        keys: np.ndarray,
        digests: np.ndarray,
        k: int,
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._k = k
        order = np.lexsort((ids, digests, keys))
        # Ties go to the smaller id, so only the first k duplicates of a vector need to be scored.
        self._rows = order[positions_in_runs(keys[order], digests[order]) < k]
        self._offsets = run_offsets(keys[self._rows])
        self._keys = keys[self._rows[self._offsets[:-1]]]

    def search(
        self, queries: np.ndarray, probes: np.ndarray, offsets: np.ndarray
    ) -> tuple[Matches, np.ndarray]:
        """Return each query's top ``k`` matches in the buckets it probes, and the number of vectors it scored.

        Matrix multiplication can round a pair's score differently depending on its position, which would break ties
        arbitrarily. It is only used to select candidates, with an error margin; these are then rescored pairwise.
        """
        queries = queries.astype(float)
        margins = np.abs(queries).sum(axis=1) * (
            2 * queries.shape[1] * np.finfo(float).eps
        )
        kth_scores = np.full(len(queries), -np.inf)
        num_scored = np.zeros(len(queries), np.int64)
        matches = [Matches(np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0))]
        num_new = 0
        for query_indices, rows in self._steps(probes, offsets):
            query_batch = queries[query_indices]
            vector_batch = self._vectors[rows].astype(float)
            thresholds = (
                kth_scores[query_indices]
                - margins[query_indices] * np.abs(vector_batch).max()
            )
            query_pos, vector_pos = np.nonzero(
                query_batch @ vector_batch.T >= thresholds[:, None]
            )
            scores = np.einsum(
                "ij,ij->i", query_batch[query_pos], vector_batch[vector_pos]
            )
            matches.append(
                Matches(query_indices[query_pos], self._ids[rows[vector_pos]], scores)
            )
            num_scored[query_indices] += len(rows)
            num_new += len(scores)
            if num_new > 2 * self._k * len(queries):
                top_k = self._best(matches)
                is_kth = positions_in_runs(top_k.askers) == self._k - 1
                kth_scores[top_k.askers[is_kth]] = top_k.scores[is_kth]
                matches, num_new = [top_k], 0
        return self._best(matches), num_scored

    def _steps(
        self, probes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query and row indices for each probed bucket, ordering buckets by mean probe rank."""
        query_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        probe_ranks = positions_in_runs(query_indices)
        buckets = np.searchsorted(self._keys, probes)
        hits = np.flatnonzero(self._keys.take(buckets, mode="clip") == probes)
        hits = hits[np.argsort(buckets[hits], kind="stable")]
        hits = hits[run_offsets(buckets[hits], query_indices[hits])[:-1]]
        query_indices, buckets, hit_offsets = (
            query_indices[hits],
            buckets[hits],
            run_offsets(buckets[hits]),
        )

        batch_size = max(1, _QUERY_VALUES_PER_STEP // self._vectors.shape[1])
        for i in np.argsort(
            np.add.reduceat(probe_ranks[hits], hit_offsets[:-1]) / np.diff(hit_offsets)
        ):
            bucket = buckets[hit_offsets[i]]
            bucket_queries = query_indices[hit_offsets[i] : hit_offsets[i + 1]]
            rows = self._rows[self._offsets[bucket] : self._offsets[bucket + 1]]
            for start in range(0, len(rows), _VECTORS_PER_STEP):
                for query_start in range(0, len(bucket_queries), batch_size):
                    yield bucket_queries[query_start : query_start + batch_size], rows[
                        start : start + _VECTORS_PER_STEP
                    ]

    def _best(self, matches: list[Matches]) -> Matches:
        """Return each query's top ``k`` matches by descending score, breaking ties by smaller id."""
        query_indices, ids, scores = map(np.concatenate, zip(*matches, strict=True))
        order = np.lexsort((ids, -scores, query_indices))
        top_indices = order[positions_in_runs(query_indices[order]) < self._k]
        return Matches(
            query_indices[top_indices], ids[top_indices], scores[top_indices]
        )
