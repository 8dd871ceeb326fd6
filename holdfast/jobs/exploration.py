"""Exploratory analysis report for the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import period_to_date
from holdfast.functions.numeric import sum_or_zero
from holdfast.operators import accounts, activity, quality, withdrawals
from holdfast.operators.reshape import combine_summaries
from holdfast.operators.versions import current_snapshots
from holdfast.sources.inputs import RawTables
from holdfast.sources.workspace import Workspace


def compute_summary_stats(raw: RawTables) -> DataFrame:
    """Return a single-row summary of accounts, cancellation requests and snapshot coverage."""
    request_stats = withdrawals.requests_per_account(raw.withdrawals).agg(
        sum_or_zero("num_withdrawals").alias("n_requests"),
        F.count_if(F.col("num_withdrawals") > 1).alias("multi_request_accounts"),
    )
    snapshot_coverage = raw.snapshots.agg(
        F.count_distinct("account_id").alias("snapshot_accounts"),
        F.min(period_to_date()).alias("first_month"),
        F.max(period_to_date()).alias("last_month"),
    )
    return combine_summaries(
        accounts.status_counts(raw.accounts), request_stats, snapshot_coverage
    )


def write_exploration_report(raw: RawTables, workspace: Workspace) -> DataFrame:
    """Overwrite the tables under ``report/`` and return the summary statistics."""
    report_tables = {
        "headline": compute_summary_stats(raw),
        "table_profile": quality.profile_tables(raw._asdict()),
        "province_extremes": accounts.top_and_bottom_provinces(raw.accounts),
        "signups_by_year": accounts.yearly_signups(raw.accounts),
        "monthly_trend": activity.monthly_totals(current_snapshots(raw.snapshots)),
        "top_withdrawers": withdrawals.get_top_requesters(raw.withdrawals),
        "repeat_withdrawers": withdrawals.find_repeat_requesters(raw.withdrawals),
        "win_back_rate": withdrawals.count_win_backs(raw.withdrawals, raw.accounts),
        "lifetime_stats": accounts.contract_lifetime_stats(raw.accounts),
    }
    workspace.replace_tables("report", report_tables)
    return workspace.table("report/headline").read()
