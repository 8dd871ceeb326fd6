"""Panel preparation job: build and store the labelled panel from the three raw tables."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.columns import ACCOUNT_MONTH_KEY
from holdfast.config import STRICT_POLICY, LabelPolicy
from holdfast.operators import labels
from holdfast.operators.label_audits import count_outcomes
from holdfast.operators.versions import apply_changes, diff_tables
from holdfast.sources import schemas
from holdfast.sources.inputs import SourceFingerprint, RawTables
from holdfast.sources.scratch import checkpoint_df
from holdfast.sources.workspace import Workspace

log = logging.getLogger(__name__)

# Each write task sorts its rows by month first. This many rows take about 100 MB.
ROWS_PER_WRITER = 500_000


def build_panel_metadata(
    policy: LabelPolicy, fingerprint: SourceFingerprint | None
) -> dict[str, object]:
    """Return the metadata stored with the panel: its label policy and, if known, its source fingerprint."""
    return {"policy": repr(policy), "horizon": policy.horizon, "origin": fingerprint}


def prepare_panel(
    raw: RawTables,
    workspace: Workspace,
    policy: LabelPolicy = STRICT_POLICY,
    fingerprint: SourceFingerprint | None = None,
) -> dict[str, int]:
    """Overwrite the stored panel and return counts of its rows, backfilled labels, and removed accounts and rows."""
    outcomes_df = labels.resolve_outcomes(
        checkpoint_df(labels.collect_churn_evidence(raw, policy)), policy
    )
    labelled_df = labels.label_snapshots(
        raw.snapshots, labels.build_monthly_labels(outcomes_df)
    )
    panel_df = labelled_df.filter(~labels.is_idle(policy)).select(schemas.PANEL.names)
    counts = count_outcomes(outcomes_df).first()
    n_labelled_rows = (
        counts.current_rows - counts.rows_after_churn - counts.unresolved_rows
    )
    # Limit the writers to avoid small files: each task writes one file per month, and file creation would dominate.
    n_cores = workspace.spark.sparkContext.defaultParallelism
    n_writers = n_cores * max(
        1, math.ceil(n_labelled_rows / (n_cores * ROWS_PER_WRITER))
    )
    workspace.panel.replace(
        panel_df.coalesce(n_writers), build_panel_metadata(policy, fingerprint)
    )

    # Derive the idle row count by subtraction to avoid a second scan of the snapshots.
    n_panel_rows = workspace.panel.read().count()
    report = {
        "panel_rows": n_panel_rows,
        "backfilled_labels": counts.backfilled_labels,
        "removed_accounts": counts.unresolved_accounts,
        "removed_idle_rows": n_labelled_rows - n_panel_rows,
    }
    log.info("Stored the panel in %s: %s", workspace.panel.root, report)
    return report


def refresh_panel(
    raw: RawTables,
    workspace: Workspace,
    policy: LabelPolicy = STRICT_POLICY,
    fingerprint: SourceFingerprint | None = None,
) -> DataFrame:
    """Refresh the stored panel, overwriting only the month partitions that changed, and return the changes.

    A new month advances the latest period, which can add or remove any account's entire history, so all
    accounts are relabelled. The changes are written first and then applied atomically: an interrupted
    refresh leaves the old panel intact, and a rerun computes the same changes.
    """
    panel = workspace.panel
    change_log = workspace.table("panel_changes")
    version = panel.version()
    current_df = panel.read()
    change_log.replace(
        diff_tables(
            current_df,
            labels.build_panel(raw, policy).select(current_df.columns),
            ACCOUNT_MONTH_KEY,
        )
    )

    changes_df = change_log.read()
    changed_months = sorted(
        period for (period,) in changes_df.select("period_int").distinct().collect()
    )
    if changed_months:
        refreshed_df = apply_changes(
            current_df.filter(F.col("period_int").isin(changed_months)),
            changes_df,
            ACCOUNT_MONTH_KEY,
        )
        panel.replace_partitions(
            refreshed_df,
            cleared=changed_months,
            notes=build_panel_metadata(policy, fingerprint),
            based_on=version,
        )
    log.info("Refreshed %d months of the panel in %s", len(changed_months), panel.root)
    return changes_df.select(
        *ACCOUNT_MONTH_KEY,
        "merge_action",
        F.col("old.churn").alias("old_churn"),
        F.col("new.churn").alias("new_churn"),
    )
