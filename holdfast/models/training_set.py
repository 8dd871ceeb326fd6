"""Labelled training data and its monthly counts, which are used to size and validate each fit."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.columns import ACCOUNT_MONTH_KEY, CANDIDATE_FEATURES, MODEL_FEATURES
from holdfast.models.encoding import (
    NUM_BUCKETS,
    apply_stages,
    compute_bucket_edges,
    build_bucket_encoder,
)
from holdfast.operators.features import filter_complete_accounts
from holdfast.operators.splits import in_months
from holdfast.periods import Months
from holdfast.sources.scratch import checkpoint_df
from holdfast.threads import Item, Result, run_concurrently

# Boosting runs three short jobs per tree. Below the minimum, task startup overhead dominates;
# above the maximum, a task's cached rows no longer fit comfortably in memory.
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 500_000

MAX_CONCURRENT_FITS = 16


class MonthCount(NamedTuple):
    n_rows: int
    churners: int


class _BucketedData(NamedTuple):
    """Labelled rows whose ``buckets`` vector has one entry for each feature in ``edges``, in that order."""

    edges: dict[str, list[float]]
    rows: DataFrame


@dataclass(frozen=True)
class TrainingSet:
    """Feature rows with a ``churn`` label. They are scanned repeatedly, so use a stored table or a checkpoint."""

    rows: DataFrame
    counts: Mapping[int, MonthCount]
    _bucketed: list[_BucketedData] = field(
        default_factory=list, init=False, repr=False, compare=False
    )
    _bucketing: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False, compare=False
    )

    @classmethod
    def of(cls, df: DataFrame) -> TrainingSet:
        monthly_counts = (
            df.groupBy("period_int").agg(F.count("*"), F.sum("churn")).collect()
        )
        return cls(
            df,
            {
                period: MonthCount(n_rows, churners)
                for period, n_rows, churners in sorted(monthly_counts)
            },
        )

    def during(self, months: Months) -> TrainingSet:
        counts = {
            period: self.counts[period] for period in months if period in self.counts
        }
        return TrainingSet(self.rows.filter(in_months(months)), counts)

    @property
    def n_rows(self) -> int:
        return sum(month.n_rows for month in self.counts.values())

    @property
    def churners(self) -> int:
        return sum(month.churners for month in self.counts.values())

    @property
    def churn_rate(self) -> float:
        return self.churners / self.n_rows

    @property
    def has_both_outcomes(self) -> bool:
        return 0 < self.churners < self.n_rows

    @property
    def n_tasks(self) -> int:
        """The task count, which scales with the square root of the row count until tasks reach their maximum size."""
        return max(
            1,
            math.isqrt(self.n_rows // MIN_ROWS_PER_TASK),
            math.ceil(self.n_rows / MAX_ROWS_PER_TASK),
        )

    def in_fixed_order(self, features: Sequence[str]) -> DataFrame:
        """Return the key columns, label and ``features`` with deterministic partitioning and row order.

        MLlib samples rows by partition and position, so this gives the same model on a cluster of any size.
        """
        selected_df = self.rows.select(*ACCOUNT_MONTH_KEY, "churn", *features)
        return selected_df.repartition(
            self.n_tasks, *ACCOUNT_MONTH_KEY
        ).sortWithinPartitions(*ACCOUNT_MONTH_KEY)

    def in_buckets(self, features: Sequence[str]) -> tuple[PipelineModel, DataFrame]:
        """Return the bucket encoder for ``features`` and the labelled rows with their vector of bucket indices.

        The encoded rows are reused by all fits on these features or any subset of them.
        """
        with self._bucketing:
            bucketed = next(
                (
                    cached
                    for cached in self._bucketed
                    if cached.edges.keys() >= set(features)
                ),
                None,
            )
            if bucketed is None:
                bucketed = self._bucket(features)
                self._bucketed.append(bucketed)
        indices = list(map(list(bucketed.edges).index, features))
        if indices == list(range(len(bucketed.edges))):
            # Skip VectorSlicer, which would rebuild every vector on each training pass.
            df = bucketed.rows.withColumnRenamed("buckets", "features")
        else:
            df = VectorSlicer(
                inputCol="buckets", outputCol="features", indices=indices
            ).transform(bucketed.rows)
        return build_bucket_encoder(bucketed.edges, features), df.select(
            "churn", "features"
        )

    def _bucket(self, features: Sequence[str]) -> _BucketedData:
        # Coalesce first: each task emits thousands of counts per feature, even if few of its rows are in these months.
        n_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        coalesced_df = self.rows.coalesce(
            n_cores * max(1, math.ceil(self.n_rows / (n_cores * MAX_ROWS_PER_TASK)))
        )
        edges = dict(
            zip(
                features,
                compute_bucket_edges(coalesced_df, features, NUM_BUCKETS - 1),
                strict=True,
            )
        )
        encoded_df = apply_stages(
            build_bucket_encoder(edges, features), self.in_fixed_order(features)
        )
        # Clear the metadata so that MLlib does not treat the buckets as unordered categories. Hundreds of jobs read
        # these rows, so checkpoint them to preserve their order after executor loss and to truncate the lineage.
        df = encoded_df.select(
            "churn", F.col("features").alias("buckets")
        ).withMetadata("buckets", {})
        return _BucketedData(edges, checkpoint_df(df))

    def run_fits(
        self, fit: Callable[[Item], Result], items: Sequence[Item], min_workers: int = 1
    ) -> list[Result]:
        """Run ``fit(item)`` for every item, assuming that no fit uses more data than this training set.

        Small fits spend most of their time between jobs, so they run concurrently. Fits that saturate the cluster
        run sequentially, unless ``min_workers`` requires more concurrency.
        """
        spark = self.rows.sparkSession
        workers = max(
            min_workers,
            min(
                MAX_CONCURRENT_FITS,
                4 * spark.sparkContext.defaultParallelism // self.n_tasks,
            ),
        )
        return run_concurrently(spark, fit, items, workers)


@dataclass(frozen=True)
class FeatureSet:
    """The feature table columns used to train a model.

    With ``complete_accounts``, training uses only accounts whose contract ages are known in every month.
    """

    names: tuple[str, ...] = MODEL_FEATURES
    complete_accounts: bool = False

    def __post_init__(self) -> None:
        if unknown := set(self.names) - set(CANDIDATE_FEATURES):
            raise ValueError(
                f"The feature table has no features named {sorted(unknown)}"
            )
        if not self.names or len(set(self.names)) < len(self.names):
            raise ValueError("A model needs at least one feature, and each only once")

    def notes(self) -> dict[str, object]:
        return {
            "features": list(self.names),
            "complete_accounts": self.complete_accounts,
        }

    def rows_of(self, features_df: DataFrame, months: Months) -> TrainingSet:
        """Return the rows in ``months`` that are eligible for training or evaluation with this feature set."""
        if not self.complete_accounts:
            return TrainingSet.of(features_df.filter(in_months(months)))
        return TrainingSet.of(
            checkpoint_df(
                filter_complete_accounts(features_df).filter(in_months(months))
            )
        )
