"""Queries that run a streaming job over all available files and return its output table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from holdfast.jobs.training import train_and_store
from holdfast.models.learners import BoostedTrees, Learner
from holdfast.plans.stages import workspace_with_features
from holdfast.sources.workspace import Workspace
from holdfast.streaming import requests, scoring, snapshots


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    start: Callable[[str, Workspace], StreamingQuery],
) -> Workspace:
    workspace = Workspace.scratch(spark)
    start(data_dir, workspace).awaitTermination()
    return workspace


def stream_churn_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, churn requests and denials by month, handling late and duplicate events."""
    return requests.read_request_counts(
        _run_stream_to_completion(spark, data_dir, requests.start_request_counts)
    )


def stream_first_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's first churn event by matching the request stream to the snapshot stream."""
    return requests.read_first_churns(
        _run_stream_to_completion(spark, data_dir, requests.start_first_churns)
    )


def stream_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly ad and revenue totals from a snapshot stream that includes restated rows."""
    return snapshots.read_monthly_totals(
        _run_stream_to_completion(spark, data_dir, snapshots.start_monthly_totals)
    )


def stream_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's latest three-month rolling means and deltas, handling out-of-order snapshots."""
    return snapshots.read_rolling_features(
        _run_stream_to_completion(spark, data_dir, snapshots.start_rolling_features)
    )


def stream_scoring(
    spark: SparkSession, data_dir: str, learner: Learner = BoostedTrees()
) -> DataFrame:
    """Train and store a model, then read the stored feature table as a stream and score every row."""
    workspace = workspace_with_features(spark, data_dir)
    train_and_store(workspace, learner=learner)
    scoring.start_scoring(workspace.features.root, workspace).awaitTermination()
    return scoring.read_live_predictions(workspace)
