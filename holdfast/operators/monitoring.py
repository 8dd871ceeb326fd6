"""Model monitoring: input feature drift and the observed outcomes of scored accounts."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from operator import add, or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import period_to_date
from holdfast.functions.numeric import indicator
from holdfast.operators.ordering import running_totals
from holdfast.operators.splits import in_months
from holdfast.operators.value_counts import partial_value_counts
from holdfast.periods import Months
from holdfast.sources.scratch import checkpoint_df

# A value must exceed an edge by more than this, so that a rounding error cannot move it to the next bin.
EDGE_TOLERANCE = 1e-9

# Lower bound on a bin's share, since an empty bin would make the PSI infinite.
MIN_BIN_SHARE = 1e-4

# Quantiles are first located in buckets about 1% wide. Values beyond the limit are clamped to the outermost buckets.
_BUCKETS_PER_ROOT_UNIT = 1024
_BUCKET_VALUE_LIMIT = 1e30


def _bucket_id(value: Column) -> Column:
    """Return an integer bucket ID that is non-decreasing in ``value``, using a 16th root (cheaper than a log)."""
    root = F.sqrt(
        F.sqrt(F.sqrt(F.sqrt(F.least(F.abs(value), F.lit(_BUCKET_VALUE_LIMIT)))))
    )
    return F.floor(
        root
        * F.when(value < 0, -_BUCKETS_PER_ROOT_UNIT).otherwise(_BUCKETS_PER_ROOT_UNIT)
    )


def _quantile_edges(df: DataFrame, features: Sequence[str], bins: int) -> DataFrame:
    """Compute exact quantile bin ``edges`` per feature ``position``, omitting features with no values.

    The first pass counts values per bucket. The second sorts only the values in buckets that contain an edge.
    """
    bucket = _bucket_id(F.col("value"))
    offset = F.col("before")
    total = F.col("total")
    window = Window.partitionBy("position").orderBy("cell")
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def bucketize(values: np.ndarray) -> np.ndarray:
        """Compute :func:`_bucket_id` in NumPy. Results match exactly because both round square roots identically."""
        root = np.sqrt(
            np.sqrt(np.sqrt(np.sqrt(np.minimum(np.abs(values), _BUCKET_VALUE_LIMIT))))
        )
        return np.floor(np.copysign(root, values) * _BUCKETS_PER_ROOT_UNIT)

    def reaches_quantile(cumulative_count: Column, edge_index: int) -> Column:
        return cumulative_count * bins >= total * edge_index

    has_edge = (
        ~reaches_quantile(offset, i) & reaches_quantile(offset + F.col("count"), i)
        for i in range(1, bins)
    )
    edge_buckets_df = checkpoint_df(
        partial_value_counts(df, features, bucketize)
        .groupBy("position", bucket.alias("cell"))
        .agg(F.sum("copies").alias("count"))
        .withColumns(
            {
                "before": F.sum("count").over(window) - F.col("count"),
                "total": F.sum("count").over(unbounded),
            }
        )
        .filter(reduce(or_, has_edge))
    )
    # Safe to collect: at most one row per feature and edge.
    buckets_by_position = dict(
        edge_buckets_df.groupBy("position").agg(F.collect_list("cell")).collect()
    )

    def in_edge_bucket(position: int, values: np.ndarray) -> np.ndarray:
        return np.isin(bucketize(values), buckets_by_position.get(position, []))

    candidates_df = partial_value_counts(
        df, features, is_wanted=in_edge_bucket
    ).withColumn("cell", bucket)
    joined_df = candidates_df.join(F.broadcast(edge_buckets_df), ["position", "cell"])
    counts_df = joined_df.groupBy("position", "before", "total", "value").agg(
        F.sum("copies").alias("copies")
    )
    running_count = offset + F.col("copies_so_far")
    edges = (
        F.min(F.when(reaches_quantile(running_count, i), F.col("value")))
        for i in range(1, bins)
    )
    ranked_df = running_totals(counts_df, ["position", "before"], ["value"], ["copies"])
    return ranked_df.groupBy("position").agg(F.array(*edges).alias("edges"))


def _count_bins(
    df: DataFrame, features: Sequence[str], edges: Mapping[int, list[float]], bins: int
) -> DataFrame:
    """Compute bin ``sizes`` per task, month and feature ``position``. The last bin counts nulls."""
    cutoffs = [
        np.array(edges.get(position, []), float)[:, None]
        for position in range(len(features))
    ]
    schema = pa.schema(
        {
            "period_int": pa.int32(),
            "position": pa.int32(),
            "sizes": pa.list_(pa.int64()),
        }
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            months = batch.column(0).dictionary_encode(null_encoding="encode")
            offsets = months.indices.to_numpy() * (bins + 1)
            histograms = []
            for column, cutoff in zip(batch.columns[1:], cutoffs, strict=True):
                # Count down from the top bin so that NaN exceeds every edge, as it does in Spark.
                exceeded = len(cutoff) - (
                    column.to_numpy(zero_copy_only=False) - cutoff <= EDGE_TOLERANCE
                ).sum(axis=0)
                bin_indices = np.where(
                    column.is_null().to_numpy(zero_copy_only=False), bins, exceeded
                )
                histograms.append(
                    np.bincount(
                        offsets + bin_indices,
                        minlength=len(months.dictionary) * (bins + 1),
                    )
                )
            sizes_by_month = np.reshape(
                histograms, (len(cutoffs), len(months.dictionary), bins + 1)
            ).swapaxes(0, 1)
            for period, sizes in zip(
                months.dictionary.to_pylist(), sizes_by_month, strict=True
            ):
                totals[period] = totals.get(period, 0) + sizes
        for period, sizes in totals.items():
            yield pa.record_batch(
                [[period] * len(cutoffs), list(range(len(cutoffs))), sizes.tolist()],
                schema=schema,
            )

    values = (
        F.col(name).cast("double").alias(f"value_{position}")
        for position, name in enumerate(features)
    )
    return df.select("period_int", *values).mapInArrow(
        count_partition, "period_int int, position int, sizes array<bigint>"
    )


def compute_psi(
    df: DataFrame, features: Sequence[str], baseline: Months, bins: int = 10
) -> DataFrame:
    """Compute the row count, null count and population stability index (``psi``) per feature and month.

    Each month is compared with ``baseline``. Bin edges are exact quantiles of the baseline months, with an extra
    bin for nulls. A PSI above 0.25 is commonly treated as significant drift. The result is empty if the baseline
    has no rows. ``df`` is scanned three times.
    """
    # Safe to collect: one row per feature.
    edges = dict(
        _quantile_edges(df.filter(in_months(baseline)), features, bins).collect()
    )
    bin_cols = [f"in_bin_{i}" for i in range(bins + 1)]
    counts_df = (
        _count_bins(df, features, edges, bins)
        .groupBy("position", "period_int")
        .agg(
            *(
                F.sum(F.col("sizes")[i]).alias(bin_col)
                for i, bin_col in enumerate(bin_cols)
            )
        )
        .withColumn("n_rows", reduce(add, map(F.col, bin_cols)))
    )

    def sum_over_baseline(count_col: str) -> Column:
        return F.sum(F.when(in_months(baseline), F.col(count_col))).over(
            Window.partitionBy("position")
        )

    def compute_psi_term(bin_col: str) -> Column:
        actual = F.greatest(F.col(bin_col) / F.col("n_rows"), F.lit(MIN_BIN_SHARE))
        expected = F.greatest(
            F.col(f"baseline_{bin_col}") / F.col("baseline_n_rows"),
            F.lit(MIN_BIN_SHARE),
        )
        return (actual - expected) * F.log(actual / expected)

    comparison_df = counts_df.withColumns(
        {f"baseline_{col}": sum_over_baseline(col) for col in ("n_rows", *bin_cols)}
    )
    return comparison_df.filter(F.isnotnull("baseline_n_rows")).select(
        F.lit(list(features))[F.col("position")].alias("feature"),
        period_to_date().alias("month_period"),
        "n_rows",
        F.col(bin_cols[-1]).alias("n_null"),
        reduce(add, map(compute_psi_term, bin_cols)).alias("psi"),
    )


def join_prediction_outcomes(predictions: DataFrame, panel: DataFrame) -> DataFrame:
    """Join each run's account-month predictions to the current ``outcome`` in the panel.

    Predictions are deduplicated by taking the maximum score and maximum ``recorded_y``. The ``status`` is unmatched
    if there is no panel row, filled if the run recorded no outcome, and otherwise confirmed or revised.
    """
    recorded = F.col("recorded_y")
    outcome = F.col("outcome")
    match_status = F.when(recorded == outcome, "confirmed").otherwise("revised")
    status = (
        F.when(outcome.isNull(), "unmatched")
        .when(recorded.isNull(), "filled")
        .otherwise(match_status)
    )
    deduplicated_df = predictions.groupBy(
        "model_name", "run_at", "account_id", "month_period"
    ).agg(F.max("y_pred").alias("y_pred"), F.max("y").alias("recorded_y"))
    outcomes_df = panel.select(
        "account_id", "month_period", F.col("churn").alias("outcome")
    )
    # Force a sort-merge join: Spark's size estimate ignores the panel's exploded periods and would trigger a broadcast.
    joined_df = deduplicated_df.join(
        outcomes_df.hint("merge"), ["account_id", "month_period"], "left"
    )
    return joined_df.select(*deduplicated_df.columns, outcome, status.alias("status"))
