"""Queries that replay the input tables through the merge and export jobs in an isolated scratch workspace."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.dates import timestamp_ntz_literal
from holdfast.jobs import exports, merges
from holdfast.jobs.monitoring import backfill_outcomes
from holdfast.jobs.panel import prepare_panel, refresh_panel
from holdfast.operators.labels import build_panel
from holdfast.sources.inputs import read_raw, read_table
from holdfast.sources.workspace import Workspace


def snapshot_upsert(
    spark: SparkSession,
    data_dir: str,
    late_from: datetime = datetime(2024, 7, 1),
    late_until: datetime = datetime(2024, 12, 1),
) -> DataFrame:
    """Upsert snapshots in three batches by load time, with the middle one arriving late, and return the table."""
    snapshots = read_table(spark, data_dir, "snapshots")
    workspace = Workspace.scratch(spark)
    is_early = F.col("loaded_at") < timestamp_ntz_literal(late_from)
    is_recent = F.col("loaded_at") >= timestamp_ntz_literal(late_until)
    for batch_filter in (is_early, is_recent, ~is_early & ~is_recent):
        merges.merge_snapshots(snapshots.filter(batch_filter), workspace)
    return workspace.snapshots.read()


def account_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the account dimension and return each account with its merge action."""
    workspace = Workspace.scratch(spark)
    updates, accounts = (
        read_table(spark, data_dir, table) for table in ("account_updates", "accounts")
    )
    merges.merge_account_updates(updates, workspace, accounts)
    return workspace.accounts.read()


def panel_monthly_refresh(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2024, 12, 10)
) -> DataFrame:
    """Refresh a panel built as of ``since`` and return the inserted, updated and deleted rows."""
    raw = read_raw(spark, data_dir)
    workspace = Workspace.scratch(spark)
    prepare_panel(raw.as_of(since), workspace)
    return refresh_panel(raw, workspace)


def predictions_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archived predictions as CSV, one directory per model and run, and return reconciliation totals."""
    workspace = Workspace.scratch(spark)
    exports.export_predictions(
        read_table(spark, data_dir, "past_predictions"), workspace
    )
    return exports.reconcile_exports(workspace)


def current_risk_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest run followed by all earlier runs, and return each account's most recent churn risk."""
    predictions = read_table(spark, data_dir, "past_predictions")
    workspace = Workspace.scratch(spark)
    latest_run_at = timestamp_ntz_literal(
        predictions.agg(F.max("run_at")).first()[0] or datetime.min
    )
    for batch_filter in (
        F.col("run_at") >= latest_run_at,
        F.col("run_at") < latest_run_at,
    ):
        merges.merge_risk(predictions.filter(batch_filter), workspace)
    return workspace.current_risk.read()


def prediction_outcome_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill archived predictions with the currently known outcomes and compare them with the recorded labels."""
    predictions = read_table(spark, data_dir, "past_predictions")
    panel = build_panel(read_raw(spark, data_dir))
    return backfill_outcomes(predictions, panel, Workspace.scratch(spark))
