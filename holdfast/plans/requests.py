"""Queries on cancellation requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import withdrawals
from holdfast.sources.inputs import read_table


def flag_churn_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request under the strict, lenient and contract-change rules, and add the month it would label."""
    return withdrawals.classify_requests(read_table(spark, data_dir, "withdrawals"))


def withdrawals_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request count and distinct request types for each account."""
    return withdrawals.requests_per_account(read_table(spark, data_dir, "withdrawals"))


def top_withdrawers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by request count."""
    return withdrawals.get_top_requesters(read_table(spark, data_dir, "withdrawals"))


def repeat_withdrawers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with more than one full cancellation due to a contract change."""
    return withdrawals.find_repeat_requesters(
        read_table(spark, data_dir, "withdrawals")
    )


def win_back_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts that sign a new contract after a contract change and after true churn."""
    return withdrawals.count_win_backs(
        read_table(spark, data_dir, "withdrawals"),
        read_table(spark, data_dir, "accounts"),
    )


def withdrawal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by month and reason."""
    return withdrawals.reasons_by_month(read_table(spark, data_dir, "withdrawals"))


def opt_out_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of accounts with at least one full cancellation request that was not denied."""
    return withdrawals.count_opt_outs(
        read_table(spark, data_dir, "withdrawals"),
        read_table(spark, data_dir, "accounts"),
    )
