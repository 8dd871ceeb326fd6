"""Streaming jobs for cancellation requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from holdfast.columns import ACCOUNT_MONTH_KEY
from holdfast.config import STRICT_POLICY, LabelPolicy
from holdfast.functions.dates import period_before
from holdfast.functions.numeric import indicator
from holdfast.functions.requests import is_churn, is_denied
from holdfast.operators.reshape import union_by_name
from holdfast.operators.withdrawals import request_month
from holdfast.sources.workspace import Workspace
from holdfast.streaming.runtime import FileStreamSource, Pace, start_foreach_batch
from holdfast.streaming.sinks import RunningTotals, UpsertLog

REQUEST_COUNTS = "live/request_counts"
FIRST_CHURNS = "live/first_churns"


def start_request_counts(
    data_dir: str,
    workspace: Workspace,
    pace: Pace = Pace(),
    policy: LabelPolicy = STRICT_POLICY,
) -> StreamingQuery:
    """Start the query that maintains the monthly counts returned by :func:`read_request_counts`.

    State is one row per request. Deduplication uses an aggregation because ``dropDuplicates`` would shuffle all
    duplicates of a hot key to one task. Each request is counted only in the micro-batch where it first appears.
    """
    source = FileStreamSource.of_table(workspace.spark, data_dir, "withdrawals")
    requests_df = source.stream(pace).select(
        "withdrawal_id",
        request_month(),
        indicator(is_churn(policy.terms, policy.accept_incomplete)).alias(
            "churn_requests"
        ),
        indicator(is_denied(policy.terms)).alias("denied_requests"),
    )
    new_requests_df = (
        requests_df.withColumn("batch_time", F.current_timestamp())
        .groupBy(requests_df.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .select(
            "withdrawal_month",
            F.lit(1).alias("n_requests"),
            "churn_requests",
            "denied_requests",
        )
    )
    totals = RunningTotals(workspace, REQUEST_COUNTS, "withdrawal_month")
    return start_foreach_batch(
        new_requests_df, totals.add, workspace, REQUEST_COUNTS, pace, source
    )


def read_request_counts(workspace: Workspace) -> DataFrame:
    """Read the total, churn and denied request counts per month across all completed micro-batches."""
    return workspace.table(REQUEST_COUNTS).read()


def _churn_log(workspace: Workspace) -> UpsertLog:
    return UpsertLog(
        workspace, FIRST_CHURNS, "account_id", ["requested_at", "withdrawal_id"]
    )


def start_first_churns(
    data_dir: str,
    workspace: Workspace,
    pace: Pace = Pace(),
    policy: LabelPolicy = STRICT_POLICY,
) -> StreamingQuery:
    """Start the query that feeds :func:`read_first_churns`. Each micro-batch writes only the matches it affects.

    The two streams are matched with a union and an aggregation instead of a stream-stream join. State is one small
    row per account-month regardless of the number of versions and requests, and either side may arrive first.
    """
    snapshot_source, request_source = (
        FileStreamSource.of_table(workspace.spark, data_dir, name)
        for name in ("snapshots", "withdrawals")
    )
    observed_months_df = snapshot_source.stream(pace).select(
        *ACCOUNT_MONTH_KEY, F.lit(True).alias("observed")
    )
    churn_requests_df = (
        request_source.stream(pace)
        .filter(
            is_churn(policy.terms, policy.accept_incomplete)
            & F.isnotnull("withdrawal_creation_date")
        )
        .select(
            "account_id",
            period_before("withdrawal_creation_date", policy.horizon).alias(
                "period_int"
            ),
            F.struct(
                F.col("withdrawal_creation_date").alias("requested_at"), "withdrawal_id"
            ).alias("request"),
        )
    )
    matched_df = (
        union_by_name([observed_months_df, churn_requests_df])
        .groupBy(*ACCOUNT_MONTH_KEY)
        .agg(F.max("observed").alias("observed"), F.min("request").alias("request"))
        .filter(F.col("observed") & F.isnotnull("request"))
        .select(*ACCOUNT_MONTH_KEY, "request.withdrawal_id", "request.requested_at")
        .withColumnRenamed("period_int", "churn_period")
    )
    sink = _churn_log(workspace)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        sink.append(batch_df)

    return start_foreach_batch(
        matched_df,
        upsert_batch,
        workspace,
        FIRST_CHURNS,
        pace,
        snapshot_source,
        request_source,
    )


def read_first_churns(workspace: Workspace) -> DataFrame:
    """Read each account's earliest churn request that has a matching snapshot to label."""
    return _churn_log(workspace).read()
