"""Merge incoming batches into stored tables. Every merge is atomic and safe to replay."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.functions.dates import validate_period
from holdfast.operators.versions import (
    apply_account_updates,
    current_snapshots,
    latest_risk,
)
from holdfast.sources import schemas
from holdfast.sources.workspace import Workspace


def merge_snapshots(batch_df: DataFrame, workspace: Workspace) -> list[int]:
    """Upsert snapshots, keeping the latest loaded version of each account month, and return the rewritten months."""
    schemas.validate_schema(batch_df.schema, schemas.SNAPSHOTS, "The snapshot delivery")
    validated_df = batch_df.select(schemas.SNAPSHOTS.names).withColumn(
        "period_int", validate_period()
    )
    return sorted(workspace.snapshots.merge(validated_df, current_snapshots))


def merge_account_updates(
    updates: DataFrame, workspace: Workspace, extract: DataFrame | None = None
) -> None:
    """Apply a change feed to the account dimension, initialising it from ``extract`` on the first run.

    The ``merge_action`` column records the action that the latest merge applied to each account.
    """
    schemas.validate_schema(updates.schema, schemas.ACCOUNTS, "The account feed")
    dimension = workspace.accounts
    if extract is not None and not dimension.exists():
        dimension.replace(extract.select(schemas.ACCOUNTS.names))
    version = dimension.version()
    existing_df = dimension.read().select(schemas.ACCOUNTS.names)
    dimension.replace(apply_account_updates(existing_df, updates), based_on=version)


def merge_risk(predictions: DataFrame, workspace: Workspace) -> None:
    """Upsert predictions into the current risk table, keeping the latest churn risk per account."""
    schemas.validate_schema(predictions.schema, schemas.PREDICTIONS, "The scoring run")
    scores = predictions.select(
        "account_id", "month_period", "model_name", "run_at", "y_pred"
    )
    workspace.current_risk.merge(scores, latest_risk)
