"""The labelled panel: one row per account and month at risk, with ``churn`` 1 just before the account churned.

Churn status and timing are resolved on a narrow table with one row per account. The wide snapshot rows
are shuffled once, to deduplicate them to their current version, and joined to the labels on the same keys.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.columns import ACCOUNT_MONTH_KEY
from holdfast.config import STRICT_POLICY, LabelPolicy
from holdfast.functions.dates import (
    validate_period,
    month_start,
    parse_iso_date,
    period_before,
    period_to_date,
)
from holdfast.functions.numeric import indicator
from holdfast.functions.requests import is_churn
from holdfast.operators.versions import current_snapshots
from holdfast.sources.inputs import RawTables


def collect_churn_evidence(
    raw: RawTables, policy: LabelPolicy = STRICT_POLICY
) -> DataFrame:
    """Aggregate the snapshot ``periods``, churn ``request_months`` and contract ``end_date`` per account with snapshots.

    Both sets hold calendar months and are partially aggregated before the shuffle, so they stay small
    regardless of how many rows an account has.
    """
    snapshot_periods = raw.snapshots.select(
        "account_id", validate_period().alias("period")
    )
    request_months = raw.withdrawals.filter(
        is_churn(policy.terms, policy.accept_incomplete)
    ).select(
        "account_id", month_start("withdrawal_creation_date").alias("request_month")
    )
    end_dates = raw.accounts.select(
        "account_id", parse_iso_date("contract_churn_date").alias("end_date")
    ).dropna()
    return (
        snapshot_periods.unionByName(request_months, allowMissingColumns=True)
        .unionByName(end_dates, allowMissingColumns=True)
        .filter(F.isnotnull("account_id"))
        .groupBy("account_id")
        .agg(
            F.collect_set("period").alias("periods"),
            F.collect_set("request_month").alias("request_months"),
            F.max("end_date").alias("end_date"),
        )
        .filter(F.size("periods") > 0)
    )


def add_cutoff_periods(
    evidence: DataFrame, policy: LabelPolicy = STRICT_POLICY
) -> DataFrame:
    """Add ``request_period``, ``churn_period`` and ``last_period``, the cutoff for the account's history.

    A request or end date labels the period ``policy.horizon`` months earlier, but only if the account has
    a snapshot for that period. The earliest period labelled by a request takes precedence over the end date.
    """
    candidate_periods = F.transform(
        "request_months", lambda month: period_before(month, policy.horizon)
    )
    period_before_end = period_before("end_date", policy.horizon)
    backfill_period = F.when(
        F.lit(policy.backfill) & F.array_contains("periods", period_before_end),
        period_before_end,
    )
    return (
        evidence.withColumn(
            "request_period",
            F.array_min(F.array_intersect("periods", candidate_periods)),
        )
        .withColumn("churn_period", F.coalesce("request_period", backfill_period))
        .withColumn("last_period", F.coalesce("churn_period", F.array_max("periods")))
    )


def resolve_outcomes(
    evidence: DataFrame, policy: LabelPolicy = STRICT_POLICY
) -> DataFrame:
    """Apply :func:`add_cutoff_periods` and add each account's ``outcome``.

    Churned accounts are ``request`` or ``backfill``, depending on the label source. Other accounts are ``active``
    if their history reaches the latest period and ``unresolved`` if it ends earlier.
    """
    cutoffs = add_cutoff_periods(evidence, policy)
    latest_period = policy.latest_period or cutoffs.agg(F.max("last_period")).scalar()
    outcome = (
        F.when(F.isnotnull("request_period"), "request")
        .when(F.isnotnull("churn_period"), "backfill")
        .when(F.col("last_period") >= latest_period, "active")
        .otherwise("unresolved")
    )
    return cutoffs.withColumn("outcome", outcome)


def periods_at_risk() -> Column:
    """Filter an outcome row's ``periods`` array to those up to and including ``last_period``."""
    return F.filter("periods", lambda period: period <= F.col("last_period"))


def build_monthly_labels(
    outcomes: DataFrame, keep_unresolved: bool = False
) -> DataFrame:
    """Return ``account_id``, ``period_int`` and ``churn`` per month at risk, excluding unresolved accounts by default."""
    return (
        outcomes.filter(F.lit(keep_unresolved) | (F.col("outcome") != "unresolved"))
        .select(
            "account_id",
            F.explode(periods_at_risk()).alias("period_int"),
            "churn_period",
        )
        .select(
            *ACCOUNT_MONTH_KEY,
            indicator(F.col("period_int") == F.col("churn_period")).alias("churn"),
        )
    )


def is_idle(policy: LabelPolicy = STRICT_POLICY) -> Column:
    """Check whether a month has no contract and no activity. Evaluates to false if any checked column is null."""
    inactivity_conditions = (
        F.col(name).eqNullSafe(0) for name in policy.activity_columns
    )
    return reduce(
        and_, inactivity_conditions, F.col("has_active_contract").eqNullSafe(False)
    )


def label_snapshots(snapshots: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join the current snapshots to their labels and add ``month_period``. Idle months are kept."""
    current = current_snapshots(snapshots).drop("loaded_at")
    label_cols = [name for name in labels.columns if name not in ACCOUNT_MONTH_KEY]
    # Force a sort-merge join: the snapshots are already sorted, and Spark's size estimate ignores the
    # explode on periods, so it would otherwise broadcast a labels table that is far too large.
    joined = current.join(labels.hint("merge"), list(ACCOUNT_MONTH_KEY))
    return joined.select(
        *current.columns, period_to_date().alias("month_period"), *label_cols
    )


def build_panel(
    raw: RawTables, policy: LabelPolicy = STRICT_POLICY, keep_unresolved: bool = False
) -> DataFrame:
    """Build the labelled panel. Each account has at most one row with ``churn`` 1, always its last.

    Months after churn and idle months are excluded. Unresolved accounts (those that end early without churn)
    are also excluded unless ``keep_unresolved`` is set, which keeps them with ``churn`` 0.
    """
    labels = build_monthly_labels(
        resolve_outcomes(collect_churn_evidence(raw, policy), policy), keep_unresolved
    )
    return label_snapshots(raw.snapshots, labels).filter(~is_idle(policy))


def churn_rates(
    df: DataFrame, *group_cols: Column | str, count_as: str = "n_rows"
) -> DataFrame:
    """Compute the row count, ``churners`` and ``churn_rate`` for each group of labelled rows."""
    return df.groupBy(*group_cols).agg(
        F.count("*").alias(count_as),
        F.sum("churn").alias("churners"),
        F.avg("churn").alias("churn_rate"),
    )
