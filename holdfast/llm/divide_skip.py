"""T-occurrence search over one block of sets, using DivideSkip (Li, Lu and Lu, 2008).

A set that shares T elements with the query appears in T of the query's posting lists. The longest lists, with total
weight L < T, are excluded from the merge. The short lists are merged with a heap, skipping sets that cannot appear
T - L times in them. Only the remaining candidates are looked up in the long lists, by binary search.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np

from holdfast.llm.arrays import concat_ranges, run_offsets, splitmix64

# The paper's coefficient in L = T / (MU * log(longest list) + 1).
MU = 0.0085

# Initial batch size, in sets when merging and in lists when probing. It grows with each iteration.
_INITIAL_STEP = 16


class InvertedIndex:
    """An inverted index over the sets ``values[offsets[i]:offsets[i + 1]]``, with zero-based set ids.

    Elements of the same passage usually have identical posting lists. These are traversed once, as one weighted list.
    """

    def __init__(self, values: np.ndarray, offsets: np.ndarray) -> None:
        self._count = len(offsets) - 1
        order = np.argsort(values, kind="stable")
        self._sets = np.repeat(np.arange(self._count), np.diff(offsets))[order]
        self._bounds = run_offsets(values[order])
        self._elements = values[order[self._bounds[:-1]]]
        # Combine list id and set id into a sorted composite key, so that one call can search many lists.
        self._keys = (
            np.repeat(
                np.arange(len(self._elements)) * self._count, np.diff(self._bounds)
            )
            + self._sets
        )
        list_hashes = np.add.reduceat(splitmix64(self._sets), self._bounds[:-1])
        _, first_indices, inverse = np.unique(
            list_hashes, return_index=True, return_inverse=True
        )
        self._list_of = first_indices[inverse]

    def search(
        self, query: np.ndarray, required_overlap: np.ndarray, is_active: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the ids ``i`` of active sets that share at least ``required_overlap[i]`` elements with the query.

        The query must be one of the indexed sets. Results are yielded in ascending batches. Between batches, the
        caller may clear entries of the ``is_active`` mask to skip those sets.
        """
        if not is_active.any():
            return
        list_ids, weights = np.unique(
            self._list_of[np.searchsorted(self._elements, query)], return_counts=True
        )
        cursors = np.searchsorted(
            self._keys, list_ids * self._count + is_active.argmax()
        )
        lengths = self._bounds[list_ids + 1] - cursors
        by_length = np.argsort(-lengths)[: np.count_nonzero(lengths)]
        list_ids = list_ids[by_length]
        weights = weights[by_length]
        cursors = cursors[by_length]
        min_overlap = int(required_overlap[is_active].min())
        if weights.sum() < min_overlap:
            return

        max_long_weight = min(
            min_overlap - 1, min_overlap / (MU * math.log2(lengths.max()) + 1)
        )
        n_long = int(np.searchsorted(np.cumsum(weights), max_long_weight, side="right"))
        short_slice = slice(n_long, None)
        threshold = min_overlap - int(weights[:n_long].sum())
        for set_ids, counts in self._merge(
            list_ids[short_slice],
            weights[short_slice],
            cursors[short_slice],
            threshold,
            is_active,
        ):
            matches = self._probe(
                list_ids[:n_long][::-1],
                weights[:n_long][::-1],
                set_ids,
                required_overlap[set_ids] - counts,
            )
            if len(matches):
                yield matches

    def _merge(
        self,
        list_ids: np.ndarray,
        weights: np.ndarray,
        cursors: np.ndarray,
        threshold: int,
        is_active: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run MergeSkip, yielding the ids and weighted counts of active sets that reach ``threshold`` in the lists."""
        heap = list(
            zip(self._sets[cursors].tolist(), range(len(list_ids)), strict=True)
        )
        heapq.heapify(heap)
        list_weights = weights.tolist()
        batch_size = _INITIAL_STEP
        while True:
            popped, popped_weight = [], 0
            while heap and popped_weight < threshold:
                head, list_index = heapq.heappop(heap)
                popped.append(list_index)
                popped_weight += list_weights[list_index]
            if popped_weight < threshold or not is_active[head:].any():
                return
            # Sets before this head cannot reach the threshold, so advance all popped lists past them.
            start = head + int(is_active[head:].argmax())
            stop, batch_size = min(start + batch_size, self._count), 4 * batch_size
            while heap and heap[0][0] < stop:
                popped.append(heapq.heappop(heap)[1])

            popped_indices = np.array(popped)
            low, high = (
                np.searchsorted(
                    self._keys, list_ids[popped_indices] * self._count + bound
                )
                for bound in (start, stop)
            )
            hits = self._sets[concat_ranges(low, high - low)] - start
            counts = np.bincount(
                hits, np.repeat(weights[popped_indices], high - low), stop - start
            )
            has_next = high < self._bounds[list_ids[popped_indices] + 1]
            for entry in zip(
                self._sets[high[has_next]].tolist(),
                popped_indices[has_next].tolist(),
                strict=True,
            ):
                heapq.heappush(heap, entry)
            candidates = np.flatnonzero((counts >= threshold) & is_active[start:stop])
            yield start + candidates, counts[candidates]

    def _probe(
        self,
        list_ids: np.ndarray,
        weights: np.ndarray,
        set_ids: np.ndarray,
        missing_overlap: np.ndarray,
    ) -> np.ndarray:
        """Return the sets that reach their required overlap in the long lists, pruning any that no longer can."""
        start, batch_size = 0, _INITIAL_STEP
        while True:
            is_viable = missing_overlap <= weights[start:].sum()
            set_ids = set_ids[is_viable]
            missing_overlap = missing_overlap[is_viable]
            if start >= len(list_ids) or not len(set_ids):
                return set_ids
            probe_keys = (
                list_ids[start : start + batch_size, None] * self._count + set_ids
            )
            is_present = (
                self._keys.take(np.searchsorted(self._keys, probe_keys), mode="clip")
                == probe_keys
            )
            missing_overlap = (
                missing_overlap - weights[start : start + batch_size] @ is_present
            )
            start = start + batch_size
            batch_size = 2 * batch_size
