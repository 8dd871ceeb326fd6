"""Range partitioning by id that is deterministic across task retries."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.frames import uniform

# Number of ids sampled per range to estimate the bounds. With this many, range sizes vary by about an eighth.
SAMPLES_PER_RANGE = 64


def compute_range_bounds(ids_df: DataFrame, n_ranges: int) -> list[int]:
    """Return sorted bounds that split the single-column ``ids_df`` into at most ``n_ranges`` ranges of similar size.

    Spark's built-in range partitioning evaluates every column to sample its bounds, and resamples on each run. This
    reads only the ids and samples them by hash, so the data collected to the driver scales with the number of ranges
    rather than the number of rows.
    """
    non_null_df = ids_df.select(
        F.col(ids_df.columns[0]).cast("long").alias("id")
    ).dropna()
    sample_rate = n_ranges * SAMPLES_PER_RANGE / max(non_null_df.count(), 1)
    sample = np.sort(
        non_null_df.filter(uniform("id") < sample_rate).distinct().toArrow()["id"]
    )
    return (
        np.unique(sample[np.arange(1, n_ranges) * len(sample) // n_ranges]).tolist()
        if len(sample)
        else []
    )


def range_partition_id(value: Column, bounds: Sequence[int]) -> Column:
    """Return the number of sorted ``bounds`` that are at most ``value``, using binary search. Nulls map to 0."""
    if not bounds:
        return F.lit(0)
    bounds_array = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<long>")
    steps = F.lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: acc
        + F.when(F.get(bounds_array, acc + step - 1) <= value, step).otherwise(0),
    )
