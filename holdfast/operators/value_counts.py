"""Value counts across many columns without exploding each value into its own row."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Approximate number of values a task processes per chunk (64 MB).
VALUES_PER_CHUNK = 2**23

# Maximum number of counts a task buffers between chunks (32 MB).
MAX_HELD_COUNTS = 2**21


def partial_value_counts(
    rows: DataFrame,
    names: Sequence[str],
    cell_of: Callable[[np.ndarray], np.ndarray] | None = None,
    is_wanted: Callable[[int, np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Count occurrences (``copies``) of each ``value`` per column ``position`` in ``names``, excluding null and NaN.

    A task flushes its partial counts when it finishes or its buffer is full, so the caller must sum them.
    ``is_wanted(position, values)`` filters the values to count. ``cell_of`` maps values to buckets: consecutive values
    in the same bucket are counted under the lowest of them, and values whose bucket is NaN are not merged.
    """
    rows_per_chunk = VALUES_PER_CHUNK // max(len(names), 1)

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, n_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            n_rows += batch.num_rows
            if n_rows >= rows_per_chunk:
                yield pa.Table.from_batches(buffer)
                buffer, n_rows = [], 0
        if buffer:
            yield pa.Table.from_batches(buffer)

    def to_record_batches(
        buffer: dict[int, tuple[np.ndarray, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        for position, (values, counts) in buffer.items():
            positions = np.full(len(values), position, np.int32)
            yield pa.record_batch(
                {"position": positions, "value": values, "copies": counts}
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = {}
        for chunk in iter_chunks(batches):
            for position, column in enumerate(chunk.columns):
                values = column.to_numpy()
                values, counts = np.unique(
                    values[~np.isnan(values)], return_counts=True
                )
                if is_wanted:
                    mask = is_wanted(position, values)
                    values, counts = values[mask], counts[mask]
                if not len(values):
                    continue
                if position in buffer:
                    values, counts = map(
                        np.concatenate,
                        zip(buffer[position], (values, counts), strict=True),
                    )
                    order = values.argsort(kind="stable")
                    values, counts = values[order], counts[order]
                is_group_start = np.append(True, values[1:] != values[:-1])
                if cell_of:
                    is_group_start &= np.diff(cell_of(values), prepend=np.nan) != 0
                group_starts = np.flatnonzero(is_group_start)
                buffer[position] = values[group_starts], np.add.reduceat(
                    counts, group_starts
                )
            if sum(len(values) for values, _ in buffer.values()) > MAX_HELD_COUNTS:
                yield from to_record_batches(buffer)
                buffer = {}
        yield from to_record_batches(buffer)

    value_cols = (
        F.col(name).cast("double").alias(f"value_{position}")
        for position, name in enumerate(names)
    )
    return rows.select(*value_cols).mapInArrow(
        count_partition, "position int, value double, copies bigint"
    )
