"""Deduplication, upserts and change detection for versioned records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.columns import ACCOUNT_MONTH_KEY, MONEY_MEASURES
from holdfast.functions.numeric import nan_to_null


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows for each key in the given order.

    Spark applies a limit on ``row_number`` inside every map task before the shuffle (a partial
    ``WindowGroupLimit``), so even a hot key with a third of the table shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") <= n).drop("_place")
    )


def current_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest loaded version of each account month, with NaN replaced by null."""
    latest_df = first_per_key(snapshots, ACCOUNT_MONTH_KEY, [F.desc("loaded_at")])
    return latest_df.withColumns(
        {
            name: nan_to_null(name)
            for name in MONEY_MEASURES
            if name in snapshots.columns
        }
    )


def deduplicate_requests(withdrawals: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per withdrawal request, with its ID and ``columns``.

    Rows with the same ID are exact duplicates, so the columns are projected first. This keeps long free text
    out of the shuffle unless it is selected.
    """
    return withdrawals.select("withdrawal_id", *columns).distinct()


def apply_account_updates(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert full-row updates into the account dimension, adding a ``merge_action`` of inserted, updated or kept.

    An account's latest update is applied if it is strictly newer than the stored row, or if the stored
    ``updated_at`` is null.
    """
    latest_updates_df = first_per_key(
        updates.select(accounts.columns), ["account_id"], [F.desc("updated_at")]
    )
    target_df = accounts.select("account_id", F.struct("*").alias("stored"))
    source_df = latest_updates_df.select("account_id", F.struct("*").alias("fed"))
    is_newer = F.isnull("stored.updated_at") | (
        F.col("fed.updated_at") > F.col("stored.updated_at")
    )
    action = (
        F.when(F.isnull("stored"), "inserted")
        .when(F.isnotnull("fed") & is_newer, "updated")
        .otherwise("kept")
    )
    return (
        target_df.join(source_df, "account_id", "full")
        .withColumn("merge_action", action)
        .withColumn(
            "winner",
            F.when(F.col("merge_action") == "kept", F.col("stored")).otherwise(
                F.col("fed")
            ),
        )
        .select("winner.*", "merge_action")
    )


def latest_risk(predictions: DataFrame) -> DataFrame:
    """Return each account's score for its latest scored month, taken from the latest run that scored it."""
    sort_cols = ("month_period", "run_at", "model_name", "y_pred")
    scored_df = predictions.filter(F.isnotnull("y_pred"))
    return first_per_key(
        scored_df, ["account_id"], [F.desc(name) for name in sort_cols]
    )


def diff_tables(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose rows differ, with a ``merge_action`` and both versions as ``old`` and ``new`` structs."""
    value_cols = [name for name in new_df.columns if name not in keys]
    before_df = old_df.select(*keys, F.struct(*value_cols).alias("old"))
    after_df = new_df.select(*keys, F.struct(*value_cols).alias("new"))
    action = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    return (
        before_df.join(after_df, list(keys), "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(*keys, action.alias("merge_action"), "old", "new")
    )


def apply_changes(
    df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply a change set from :func:`diff_tables`. This operation is idempotent."""
    unchanged_df = df.join(changes_df.select(*keys), list(keys), "left_anti")
    return unchanged_df.unionByName(
        changes_df.filter(F.isnotnull("new")).select(*keys, "new.*")
    )
