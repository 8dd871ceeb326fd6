"""Streaming jobs for monthly snapshots, which can be restated, duplicated or delivered out of order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from holdfast.columns import ROLLING_MONTHS, rolling_name
from holdfast.functions.dates import period_to_date
from holdfast.operators.activity import TREND_MEASURES
from holdfast.sources.workspace import Workspace
from holdfast.streaming.runtime import FileStreamSource, Pace, start_foreach_batch
from holdfast.streaming.sinks import RunningTotals, UpsertLog
from holdfast.streaming.versions import version_changes

MONTHLY_TOTALS = "live/monthly_totals"
ROLLING_FEATURES = "live/rolling_features"
LIVE_MEASURES = (
    "monthly_leads",
    "monthly_visits",
    "monthly_published_ads",
    "monthly_total_invoice",
)


def start_monthly_totals(
    data_dir: str, workspace: Workspace, pace: Pace = Pace()
) -> StreamingQuery:
    """Start the query that maintains the monthly ad and revenue totals returned by :func:`read_monthly_totals`.

    Each micro-batch adds new snapshot versions and retracts the ones they supersede. Revenue is stored as a decimal
    so that retractions do not accumulate floating-point error.
    """

    def to_signed_delta(amount: Column) -> Column:
        return F.when(F.col("is_current"), amount).otherwise(-amount)

    source = FileStreamSource.of_table(workspace.spark, data_dir, "snapshots")
    deltas_df = version_changes(
        source.stream(pace).fillna(0, list(TREND_MEASURES)), TREND_MEASURES
    ).select(
        period_to_date().alias("month_period"),
        to_signed_delta(F.lit(1)).alias("n_accounts"),
        to_signed_delta(F.col("monthly_contracted_ads")).alias("contracted_ads"),
        to_signed_delta(F.col("monthly_published_ads")).alias("published_ads"),
        to_signed_delta(F.col("monthly_total_invoice").cast("decimal(38, 12)")).alias(
            "total_invoice"
        ),
    )
    totals = RunningTotals(workspace, MONTHLY_TOTALS, "month_period")
    return start_foreach_batch(
        deltas_df, totals.add, workspace, MONTHLY_TOTALS, pace, source
    )


def read_monthly_totals(workspace: Workspace) -> DataFrame:
    """Read monthly totals of accounts, contracted ads, published ads and invoiced revenue for all completed batches."""
    return (
        workspace.table(MONTHLY_TOTALS)
        .read()
        .withColumn("total_invoice", F.col("total_invoice").cast("double"))
    )


def _rolling_log(workspace: Workspace) -> UpsertLog:
    return UpsertLog(workspace, ROLLING_FEATURES, "account_id", [F.desc("segment")])


def start_rolling_features(
    data_dir: str,
    workspace: Workspace,
    pace: Pace = Pace(),
    measures: Sequence[str] = LIVE_MEASURES,
) -> StreamingQuery:
    """Start the query that feeds :func:`read_rolling_features`. Each micro-batch upserts one row per affected account.

    A month that leaves an account's rolling window can never re-enter it, so state holds only the current windows.
    """
    agg_exprs = [
        F.max("period_int").alias("period_int"),
        F.count("*").cast("int").alias("window_rows"),
    ]
    for name in measures:
        agg_exprs.append(F.avg(name).alias(rolling_name(name, "mean")))
        agg_exprs.append(
            (F.max_by(name, "period_int") - F.avg(name)).alias(
                rolling_name(name, "mean_delta")
            )
        )
    sink = _rolling_log(workspace)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        sink.append(batch_df.groupBy("account_id").agg(*agg_exprs))

    source = FileStreamSource.of_table(workspace.spark, data_dir, "snapshots")
    snapshots_df = source.stream(pace).withColumns(
        {name: F.col(name).cast("double") for name in measures}
    )
    windows_df = version_changes(snapshots_df, measures, ROLLING_MONTHS).filter(
        "is_current"
    )
    return start_foreach_batch(
        windows_df, upsert_batch, workspace, ROLLING_FEATURES, pace, source
    )


def read_rolling_features(workspace: Workspace) -> DataFrame:
    """Read each account's latest period, with the rolling means and deltas for the window ending in that period."""
    return _rolling_log(workspace).read()
