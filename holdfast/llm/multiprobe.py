"""p-stable LSH tables (Datar et al., 2004), probed in order of estimated success probability (Lv et al., 2007).

A table's bucket is a tuple of slots ``floor((a·x + b) / width)`` for Gaussian ``a``. Along each projection, a point
at distance ``r`` from the query has a normally distributed offset with standard deviation ``r``. This gives an
estimate of the probability that each bucket near the query's contains that point.

All vectors are scaled into the unit ball and augmented with one component that gives them unit norm. For a unit query,
the squared distance is then 2 minus twice the scaled inner product, so the nearest point maximises the inner product.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from holdfast.llm.arrays import splitmix64

# Bucket keys are integers below 2 ** KEY_BITS, with a disjoint key range for each table.
KEY_BITS = 31

_PROBE_OFFSETS = np.array([-1, 0, 1])
_MIN_DISTANCE = 1e-6


@dataclass(frozen=True)
class ProbeConfig:
    """Configuration for a multiprobe LSH search.

    Attributes:
        tables: number of independent hash tables. Each requires a shuffled copy of the vectors.
        probes: number of buckets that a query probes in each table.
        width: slot width, as a multiple of the ``recall`` quantile of the true neighbour distances.
        recall: target recall. Tables use the most hash functions, up to ``max_hashes``, that still achieve it.
        pilot_queries: maximum number of queries answered by brute force to estimate that quantile and the recall.
    """

    tables: int = 3
    probes: int = 128
    width: float = 3.0
    recall: float = 0.95
    max_hashes: int = 40
    pilot_queries: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.tables, self.probes, self.pilot_queries) < 1
            or self.width <= 0
            or not 0 < self.recall <= 1
        ):
            raise ValueError(
                "A search needs a table, a probe, a pilot query, a positive width and a recall up to 1"
            )


class PilotSample(NamedTuple):
    """Sampled queries with their ground truth: ``neighbours[i]`` is a true neighbour of ``queries[askers[i]]``."""

    queries: np.ndarray
    askers: np.ndarray
    neighbours: np.ndarray


def _normal_tail(z_scores: np.ndarray) -> np.ndarray:
    """Approximate the standard normal survival function to within 0.0002."""
    return 0.5 - 0.5 * np.tanh(
        math.sqrt(2 / math.pi) * z_scores * (1 + 0.044715 * z_scores**2)
    )


def _augment_vectors(vectors: np.ndarray, scale: float) -> np.ndarray:
    scaled = vectors.astype(float) / scale
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    )


def _augment_queries(queries: np.ndarray) -> np.ndarray:
    """Normalise queries and append a zero. Max-abs scaling comes first so the norm cannot overflow or underflow."""
    scaled = queries.astype(float) / np.abs(queries).max(axis=1, keepdims=True)
    return np.column_stack(
        [scaled / np.linalg.norm(scaled, axis=1, keepdims=True), np.zeros(len(queries))]
    )


@dataclass(frozen=True)
class HashTables:
    """LSH functions for vectors with norm at most ``scale``, derived deterministically from these fields.

    When ``hashes`` is 0, each table has a single bucket, which makes the search exact.
    """

    probing: ProbeConfig
    scale: float
    distance: float = 1.0
    hashes: int = 0

    @classmethod
    def fit(cls, pilot: PilotSample, scale: float, config: ProbeConfig) -> HashTables:
        """Return the tables with the smallest buckets that still meet the target recall on the pilot sample."""
        differences = (
            _augment_vectors(pilot.neighbours, scale)
            - _augment_queries(pilot.queries)[pilot.askers]
        )
        distance = max(
            float(np.quantile(np.linalg.norm(differences, axis=1), config.recall)),
            _MIN_DISTANCE,
        )

        def is_below_target_recall(n_hashes: int) -> bool:
            return cls(config, scale, distance, n_hashes).recall(pilot) < config.recall

        return cls(
            config,
            scale,
            distance,
            bisect_left(
                range(1, config.max_hashes + 1), True, key=is_below_target_recall
            ),
        )

    def recall(self, pilot: PilotSample) -> float:
        """Return the fraction of the pilot's true neighbours that fall in a bucket probed by their query."""
        probed_keys = np.arange(len(pilot.queries))[
            :, None, None
        ] << KEY_BITS | self.probes(pilot.queries)
        neighbour_keys = pilot.askers[:, None, None] << KEY_BITS | self.buckets(
            pilot.neighbours
        )
        return float(np.isin(neighbour_keys, probed_keys).any(axis=(1, 2)).mean())

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each vector in each table."""
        positions, multipliers = self._project(_augment_vectors(vectors, self.scale))
        return self._keys(
            (np.floor(positions).astype(np.int64) * multipliers).sum(axis=0)
        )

    def probes(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each query and table, in descending order of success probability.

        A bucket's probability is a product over its slots, so every top bucket extends one of the top slot prefixes.
        A beam search that perturbs one slot at a time therefore finds them all.
        """
        shape = (len(queries), self.probing.tables)
        probabilities = np.ones((*shape, 1))
        codes = np.zeros((*shape, 1), np.int64)
        for positions, multipliers in zip(
            *self._project(_augment_queries(queries)), strict=True
        ):
            slots = np.floor(positions).astype(np.int64) + _PROBE_OFFSETS
            lower, upper = (
                _normal_tail((edge - positions) * self.probing.width)
                for edge in (slots, slots + 1)
            )
            probabilities = (
                probabilities[:, :, None] * (lower - upper)[..., None]
            ).reshape(*shape, -1)
            codes = (codes[:, :, None] + (slots * multipliers)[..., None]).reshape(
                *shape, -1
            )
            top_indices = np.argsort(-probabilities, axis=2, kind="stable")[
                ..., : self.probing.probes
            ]
            probabilities = np.take_along_axis(probabilities, top_indices, 2)
            codes = np.take_along_axis(codes, top_indices, 2)
        return self._keys(codes)

    def _project(self, augmented: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return projections in slot units by hash, row and table, and the multipliers that combine slots into a code."""
        shape = (self.hashes, 1, self.probing.tables, 1)
        direction_rng, shift_rng, multiplier_rng = np.random.default_rng(
            self.probing.seed
        ).spawn(3)
        directions = direction_rng.normal(
            size=(self.hashes, augmented.shape[1], self.probing.tables)
        )
        positions = (augmented @ directions)[..., None] / (
            self.probing.width * self.distance
        ) + shift_rng.random(shape)
        return positions, multiplier_rng.integers(1 << 62, size=shape)

    def _keys(self, codes: np.ndarray) -> np.ndarray:
        keys_per_table = (1 << KEY_BITS) // self.probing.tables
        table_offsets = (
            np.arange(self.probing.tables, dtype=np.uint64)[:, None] * keys_per_table
        )
        return (table_offsets + splitmix64(codes) % keys_per_table).astype(np.int32)
