"""Tests for data job outputs and their state after interruptions and reruns."""

import csv
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from holdfast.jobs import merges
from holdfast.jobs.exploration import write_exploration_report
from holdfast.jobs.importing import conform_to_schema
from holdfast.jobs.panel import prepare_panel, refresh_panel
from holdfast.jobs.validation import validate_inputs
from holdfast.plans import exploration_sql, labelling_sql, maintenance_sql, requests_sql
from holdfast.sources.inputs import read_raw, read_table
from holdfast.sources.schemas import SchemaError
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.tables import (
    Stopped,
    make_account,
    create_table_df,
    history,
    create_raw_tables,
    request,
    make_snapshot,
)


def to_csv_lines(table):
    rows = []
    for path in (
        path
        for folder in table.folders()
        for path in sorted(Path(folder).glob("*.csv"))
    ):
        with path.open(newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def prediction(account_id, y_pred, y=None, month=1, day=9):
    run_metadata = {
        "model_name": "20240101-000000_churn",
        "run_at": datetime(2024, 3, day, 6, 30),
    }
    return {
        "account_id": account_id,
        "month_period": date(2024, month, 1),
        "y": y,
        "y_pred": y_pred,
        **run_metadata,
    }


def test_prepare_panel_reports_cleaning_metrics_after_interruption(
    spark, awkward_dir, workspace, stop_before_publishing
):
    raw = read_raw(spark, awkward_dir)
    stop_before_publishing("panel")
    with pytest.raises(Stopped):
        prepare_panel(raw, workspace)
    assert not workspace.panel.exists()

    report = prepare_panel(raw, workspace)
    audit_sql = f"""
        SELECT panel_rows, backfilled_labels, unresolved_accounts, idle_rows FROM ({labelling_sql.CLEANING_AUDIT})
    """
    assert all(report.values())
    assert [tuple(report.values())] == run_sql(awkward_dir, audit_sql)[1]
    assert_matches_sql(
        workspace.panel.read(), awkward_dir, labelling_sql.LABELLED_PANEL
    )


def test_rejects_invalid_period_even_in_filtered_out_row(spark, workspace):
    raw = create_raw_tables(
        spark,
        snapshots=history(1, [202301, 202313]),
        withdrawals=[request(1, "2023-02-02")],
    )
    with pytest.raises(SparkRuntimeException, match="202313"):
        prepare_panel(raw, workspace)
    with pytest.raises(SparkRuntimeException, match="202313"):
        merges.merge_snapshots(raw.snapshots, workspace)
    assert not Path(workspace.root).exists()


def test_refresh_panel_matches_full_rebuild_after_interruption(
    spark, awkward_dir, workspace, stop_before_publishing
):
    raw = read_raw(spark, awkward_dir)
    prepare_panel(raw.as_of(datetime(2024, 12, 10)), workspace)
    stop_before_publishing("panel")
    with pytest.raises(Stopped):
        refresh_panel(raw, workspace)

    assert_matches_sql(
        refresh_panel(raw, workspace),
        awkward_dir,
        maintenance_sql.PANEL_MONTHLY_REFRESH,
    )
    assert_matches_sql(
        workspace.panel.read(), awkward_dir, labelling_sql.LABELLED_PANEL
    )
    assert refresh_panel(raw, workspace).isEmpty()
    assert workspace.panel.version() == 2


def test_refresh_panel_can_empty_a_partition_and_skips_unchanged_partitions(
    spark, workspace
):
    snapshots = history(1, [202301, 202302, 202303])
    prepare_panel(create_raw_tables(spark, snapshots=snapshots), workspace)
    january_dir = workspace.panel.folders()[0]
    changes_df = refresh_panel(
        create_raw_tables(
            spark, snapshots=snapshots, withdrawals=[request(1, "2023-03-09")]
        ),
        workspace,
    )
    assert_same_rows(
        changes_df, [(1, 202302, "update", 0, 1), (1, 202303, "delete", 0, None)]
    )
    assert_same_rows(
        workspace.panel.read().select("period_int", "churn"), [(202301, 0), (202302, 1)]
    )
    assert workspace.panel.folders()[0] == january_dir


def test_merge_snapshots_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, workspace, stop_before_publishing
):
    snapshots_df = read_table(spark, awkward_dir, "snapshots")
    batches = [
        snapshots_df.filter(F.pmod(F.hash("loaded_at"), F.lit(3)) == bucket)
        for bucket in (2, 0, 2, 1)
    ]
    merges.merge_snapshots(batches[0], workspace)
    committed_rows = workspace.snapshots.read().collect()
    stop_before_publishing("snapshots")
    with pytest.raises(Stopped):
        merges.merge_snapshots(batches[1], workspace)
    assert_same_rows(workspace.snapshots.read(), committed_rows)

    for batch_df in batches[1:]:
        merges.merge_snapshots(batch_df, workspace)
    assert_matches_sql(
        workspace.snapshots.read(), awkward_dir, maintenance_sql.SNAPSHOT_UPSERT
    )


def test_merge_snapshots_rewrites_only_affected_partitions(spark, workspace):
    merges.merge_snapshots(
        create_table_df(
            spark, "snapshots", history(1, [202301, 202302]) + history(2, [202302])
        ),
        workspace,
    )
    january_dir = workspace.snapshots.folders()[0]
    updates_df = create_table_df(
        spark,
        "snapshots",
        [make_snapshot(1, 202302, monthly_leads=None, loaded_at=datetime(2025, 2, 1))],
    )
    assert merges.merge_snapshots(updates_df, workspace) == [202302]
    assert workspace.snapshots.folders()[0] == january_dir
    actual_df = workspace.snapshots.read().select(
        "account_id", "period_int", "monthly_leads"
    )
    assert_same_rows(actual_df, [(1, 202301, 1), (1, 202302, None), (2, 202302, 1)])
    with pytest.raises(SchemaError):
        merges.merge_snapshots(updates_df.drop("monthly_leads"), workspace)


def test_merge_account_updates_is_idempotent(
    spark, awkward_dir, workspace, stop_before_publishing
):
    updates_df, extract_df = (
        read_table(spark, awkward_dir, table)
        for table in ("account_updates", "accounts")
    )
    merges.merge_account_updates(updates_df, workspace, extract_df)
    merged_df = workspace.accounts.read()
    stop_before_publishing("accounts")
    with pytest.raises(Stopped):
        merges.merge_account_updates(updates_df, workspace, extract_df)
    assert_same_rows(workspace.accounts.read(), merged_df)

    merges.merge_account_updates(updates_df, workspace, extract_df)
    assert_same_rows(
        workspace.accounts.read(), merged_df.withColumn("merge_action", F.lit("kept"))
    )


def test_backfill_of_older_months_does_not_overwrite_current_risk(spark, workspace):
    current_run = [prediction(1, 0.2, month=2)]
    backfill_run = [prediction(1, 0.9, day=20), prediction(2, None, day=20)]
    for run in (current_run, backfill_run, current_run):
        merges.merge_risk(create_table_df(spark, "past_predictions", run), workspace)
        assert_same_rows(
            workspace.current_risk.read().select("account_id", "y_pred"), [(1, 0.2)]
        )


def test_quarantine_lists_rule_violations_and_is_overwritten_on_rerun(spark, workspace):
    stale_row = make_snapshot(
        1, 202301, monthly_leads=-1, loaded_at=datetime(2024, 1, 1)
    )
    validate_inputs(
        create_raw_tables(
            spark,
            accounts=[make_account(1)],
            snapshots=[stale_row, stale_row, make_snapshot(1, 202301)],
        ),
        workspace,
    )
    quarantine = workspace.table("quarantine/snapshots")
    actual_df = quarantine.read().select("monthly_leads", "copies", "broken_rules")
    assert_same_rows(
        actual_df, [(-1, 2, ["repeated_row", "superseded", "negative_measure"])]
    )

    validate_inputs(
        create_raw_tables(spark, snapshots=[make_snapshot(2, 202301)]), workspace
    )
    assert_same_rows(
        quarantine.read().select("account_id", "broken_rules"),
        [(2, ["unknown_account"])],
    )


def test_exploration_report_is_overwritten_on_rerun(
    spark, small_dir, awkward_dir, workspace
):
    for data_dir in (small_dir, awkward_dir):
        write_exploration_report(read_raw(spark, data_dir), workspace)
    sql_by_table = {
        "table_profile": exploration_sql.TABLE_PROFILE,
        "province_extremes": exploration_sql.PROVINCE_EXTREMES,
        "signups_by_year": exploration_sql.SIGNUPS_BY_YEAR,
        "monthly_trend": exploration_sql.MONTHLY_TREND,
        "lifetime_stats": exploration_sql.LIFETIME_STATS,
        "top_withdrawers": requests_sql.TOP_WITHDRAWERS,
        "repeat_withdrawers": requests_sql.REPEAT_WITHDRAWERS,
        "win_back_rate": requests_sql.WIN_BACK_RATE,
    }
    for name, sql in sql_by_table.items():
        assert_matches_sql(workspace.table(f"report/{name}").read(), awkward_dir, sql)


def test_conform_to_schema_renames_adds_and_casts_columns(spark):
    expected_df = create_table_df(
        spark,
        "snapshots",
        [make_snapshot(5, 202301), make_snapshot(6, 202301, monthly_leads=None)],
    )
    # Tools without nullable integers write counts as doubles, with NaN for missing values.
    leads = F.coalesce(F.col("monthly_leads").cast("double"), F.lit(float("nan")))
    extract_df = (
        expected_df.withColumn("monthly_leads", leads)
        .withColumnRenamed("account_id", "customer")
        .drop("loaded_at")
    )
    conformed_df = conform_to_schema(
        extract_df, "snapshots", {"account_id": "customer", "loaded_at": "'2025-01-01'"}
    )
    assert conformed_df.dtypes == expected_df.dtypes
    assert_same_rows(conformed_df, expected_df)
    with pytest.raises(SchemaError, match="account_id.*loaded_at"):
        conform_to_schema(extract_df, "snapshots", {})
