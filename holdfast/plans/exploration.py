"""Queries that profile and validate the raw accounts and snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.columns import ACCOUNT_MONTH_KEY, MEASURES
from holdfast.jobs.exploration import write_exploration_report
from holdfast.jobs.validation import validate_inputs
from holdfast.operators import accounts, activity, quality, statistics
from holdfast.operators.ordering import get_top_n
from holdfast.operators.versions import current_snapshots
from holdfast.sources.inputs import read_raw, read_table
from holdfast.sources.workspace import Workspace


def _read_current_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_snapshots(read_table(spark, data_dir, "snapshots"))


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exploration report and return its summary metrics for accounts, requests and coverage."""
    return write_exploration_report(read_raw(spark, data_dir), Workspace.scratch(spark))


def input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows that fail validation, and count violations per table and rule."""
    return validate_inputs(read_raw(spark, data_dir), Workspace.scratch(spark))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw table's row count, with the data type and non-null count of each column."""
    return quality.profile_tables(read_raw(spark, data_dir)._asdict())


def contract_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each account's contract date strings into dates, month keys and durations; invalid dates become null."""
    return accounts.parse_contract_dates(read_table(spark, data_dir, "accounts"))


def accounts_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of accounts in each province."""
    return accounts.province_shares(read_table(spark, data_dir, "accounts"))


def province_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten provinces by account count."""
    return accounts.top_and_bottom_provinces(read_table(spark, data_dir, "accounts"))


def signups_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new accounts by the year of their first contract."""
    return accounts.yearly_signups(read_table(spark, data_dir, "accounts"))


def lifetime_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median days to churn for never-renewed, renewed and all accounts."""
    return accounts.contract_lifetime_stats(read_table(spark, data_dir, "accounts"))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact count, mean, standard deviation, min, max and quartiles of each monthly measure."""
    return statistics.describe(_read_current_snapshots(spark, data_dir), MEASURES)


def approx_describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max and approximate quartiles of each measure by month."""
    return statistics.describe_approx(
        _read_current_snapshots(spark, data_dir), ["period_int"], MEASURES
    )


def correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the monthly measures."""
    return statistics.correlate(_read_current_snapshots(spark, data_dir), MEASURES)


def period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts first seen, last seen or missing in each month of the snapshot range."""
    return activity.summarise_monthly_coverage(read_table(spark, data_dir, "snapshots"))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum contracted ads, published ads and invoiced revenue by month."""
    return activity.monthly_totals(_read_current_snapshots(spark, data_dir))


def funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly conversion rates from visits to calls, emails and leads, along with ad reuse."""
    return activity.compute_funnel_metrics(_read_current_snapshots(spark, data_dir))


def premium_tier_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visits and leads per published ad for each premium tier and for rows with no premium ads."""
    return activity.engagement_by_tier(_read_current_snapshots(spark, data_dir))


def province_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and engagement by province."""
    return activity.performance_by_province(
        _read_current_snapshots(spark, data_dir),
        read_table(spark, data_dir, "accounts"),
    )


def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct contract holders by province, by year, by both and overall."""
    return activity.estimate_contract_holders(
        _read_current_snapshots(spark, data_dir),
        read_table(spark, data_dir, "accounts"),
    )


def account_history(
    spark: SparkSession, data_dir: str, account_id: int | None = None
) -> DataFrame:
    """Return an account's timeline for manual label review; defaults to the first account with requests."""
    raw = read_raw(spark, data_dir)
    return activity.build_account_timeline(
        raw,
        activity.first_account_with_requests(raw) if account_id is None else account_id,
    )


def ordered_preview(spark: SparkSession, data_dir: str, count: int = 30) -> DataFrame:
    """Return the first account-month rows, ordered by account and month."""
    return get_top_n(
        _read_current_snapshots(spark, data_dir).select(
            *ACCOUNT_MONTH_KEY, *activity.PREVIEW_COLUMNS
        ),
        ACCOUNT_MONTH_KEY,
        count,
    )
