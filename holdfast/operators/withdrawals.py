"""Reports on cancellation requests. Duplicate rows are always counted once."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.config import STRICT_POLICY, REQUEST_TERMS, LabelPolicy, RequestTerms
from holdfast.functions.dates import month_start, parse_iso_date
from holdfast.functions.numeric import indicator
from holdfast.functions.requests import ends_contract, is_churn, is_contract_change
from holdfast.operators.ordering import get_top_n
from holdfast.operators.reshape import fill_missing_rows, create_literal_df
from holdfast.operators.versions import deduplicate_requests


def request_month() -> Column:
    """Return the month a request was created, or null if it has no creation date."""
    return month_start("withdrawal_creation_date").alias("withdrawal_month")


def classify_requests(
    withdrawals: DataFrame, policy: LabelPolicy = STRICT_POLICY
) -> DataFrame:
    """Return each request with its month, the month it would label, and a 0/1 flag for each of the three rules."""
    return deduplicate_requests(
        withdrawals,
        "account_id",
        request_month(),
        F.add_months(request_month(), -policy.horizon).alias("predict_month"),
        indicator(is_churn(policy.terms)).alias("churn"),
        indicator(is_churn(policy.terms, accept_incomplete=True)).alias(
            "churn_lenient"
        ),
        indicator(is_contract_change(policy.terms)).alias("contract_change"),
    )


def requests_per_account(withdrawals: DataFrame) -> DataFrame:
    """Return each account's request count and its distinct request types as a sorted, comma-separated string."""
    request_types = F.array_join(F.sort_array(F.collect_set("withdrawal_type")), ", ")
    return (
        deduplicate_requests(withdrawals, "account_id", "withdrawal_type")
        .groupBy("account_id")
        .agg(
            F.count("*").alias("num_withdrawals"),
            request_types.alias("withdrawal_types"),
        )
    )


def get_top_requesters(withdrawals: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` accounts with the most requests, among those with more than one."""
    repeat_requesters = requests_per_account(withdrawals).filter(
        F.col("num_withdrawals") > 1
    )
    return get_top_n(
        repeat_requesters, [F.desc("num_withdrawals"), "account_id"], count
    )


def find_repeat_requesters(
    withdrawals: DataFrame, rule: Column | None = None
) -> DataFrame:
    """Return accounts with multiple requests matching ``rule``, which defaults to contract changes."""
    matching_requests = withdrawals.filter(
        is_contract_change() if rule is None else rule
    )
    repeat_requesters = (
        deduplicate_requests(
            matching_requests, "account_id", "withdrawal_creation_date"
        )
        .groupBy("account_id")
        .agg(
            F.count("*").alias("n_requests"),
            F.min("withdrawal_creation_date").alias("first_request_at"),
            F.max("withdrawal_creation_date").alias("last_request_at"),
        )
        .filter(F.col("n_requests") > 1)
    )
    return repeat_requesters.withColumn(
        "total_accounts", repeat_requesters.agg(F.count("*")).scalar()
    )


def count_win_backs(
    withdrawals: DataFrame,
    accounts: DataFrame,
    rules: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count, per rule, the accounts that withdrew and those that re-signed after their first matching withdrawal.

    The rules default to contract changes and true churn. Accounts that are missing from the dimension
    table or lack a date count as not returned.
    """
    rules = rules or {"contract_change": is_contract_change(), "churn": is_churn()}
    matched_rules = F.array(*(F.when(rule, name) for name, rule in rules.items()))
    renewal_dates = accounts.select(
        "account_id", parse_iso_date("latest_new_contract_date").alias("signed_on")
    )
    returned_count = F.count_if(F.col("signed_on") > F.col("withdrew_on"))
    counts = (
        withdrawals.select(
            "account_id",
            "withdrawal_creation_date",
            F.explode(matched_rules).alias("rule_name"),
        )
        .filter(F.isnotnull("rule_name"))
        .groupBy("account_id", "rule_name")
        .agg(F.to_date(F.min("withdrawal_creation_date")).alias("withdrew_on"))
        .join(renewal_dates, "account_id", "left")
        .groupBy("rule_name")
        .agg(
            F.count("*").alias("withdrawn"),
            returned_count.alias("returned"),
            (100 * returned_count / F.count("*")).alias("return_rate_pct"),
        )
    )
    rule_names = create_literal_df(
        withdrawals.sparkSession, zip(rules), "rule_name string"
    )
    return fill_missing_rows(counts, rule_names, ["withdrawn", "returned"])


def reasons_by_month(withdrawals: DataFrame) -> DataFrame:
    """Count requests by month and reason, with per-month and per-reason totals."""
    counts = (
        deduplicate_requests(withdrawals, request_month(), "withdrawal_reason")
        .groupBy("withdrawal_month", "withdrawal_reason")
        .agg(F.count("*").alias("n_requests"))
    )
    # Reasons are free text with unbounded cardinality, so monthly totals use a join instead of a window.
    # The broadcast side and each per-reason window partition hold at most one row per calendar month.
    monthly_totals = counts.groupBy(F.col("withdrawal_month").alias("month")).agg(
        F.sum("n_requests").alias("month_requests")
    )
    return (
        counts.join(
            F.broadcast(monthly_totals),
            F.col("withdrawal_month").eqNullSafe(F.col("month")),
        )
        .withColumn(
            "reason_requests",
            F.sum("n_requests").over(Window.partitionBy("withdrawal_reason")),
        )
        .drop("month")
    )


def count_opt_outs(
    withdrawals: DataFrame, accounts: DataFrame, terms: RequestTerms = REQUEST_TERMS
) -> DataFrame:
    """Return one row with the count and share of ``accounts`` that have a termination request that was not denied."""
    opted_out = (
        withdrawals.filter(ends_contract(terms))
        .select("account_id", F.lit(True).alias("asked"))
        .distinct()
    )
    return accounts.join(opted_out, "account_id", "left").agg(
        F.count("*").alias("n_accounts"),
        F.count("asked").alias("opted_out"),
        F.try_divide(F.count("asked"), F.count("*")).alias("opt_out_share"),
    )
