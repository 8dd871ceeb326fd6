"""Audits that explain the panel: where labels come from and what the cleaning removes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.columns import ACCOUNT_MONTH_KEY
from holdfast.config import STRICT_POLICY, LabelPolicy
from holdfast.functions.dates import (
    calendar_months_between,
    period_before,
    period_to_date,
)
from holdfast.functions.numeric import indicator, sum_or_zero
from holdfast.functions.requests import is_churn
from holdfast.operators import labels
from holdfast.operators.reshape import (
    fill_missing_rows,
    create_literal_df,
    combine_summaries,
    union_by_name,
)
from holdfast.operators.skew import salted_join
from holdfast.operators.versions import deduplicate_requests
from holdfast.sources.inputs import RawTables

# Maps each labelling stage to its churn period column in the output of labels.add_cutoff_periods.
STAGES = {"before_backfill": "request_period", "after_backfill": "churn_period"}


def _dated_requests(withdrawals: DataFrame, policy: LabelPolicy) -> DataFrame:
    """Deduplicate requests that have a creation date, adding the ``period_int`` each would label and its ``churn`` flag."""
    return deduplicate_requests(
        withdrawals.filter(F.isnotnull("withdrawal_creation_date")),
        "account_id",
        period_before("withdrawal_creation_date", policy.horizon).alias("period_int"),
        indicator(is_churn(policy.terms, policy.accept_incomplete)).alias("churn"),
    )


def join_snapshots_to_requests(
    snapshots: DataFrame, withdrawals: DataFrame, policy: LabelPolicy = STRICT_POLICY
) -> DataFrame:
    """Left join each account month to the requests that would label it.

    ``churn`` is the request-level flag and ``month_churn`` is the flag for the whole account month.
    """
    requests = _dated_requests(withdrawals, policy)
    flags = requests.groupBy(*ACCOUNT_MONTH_KEY).agg(
        F.max("churn").alias("month_churn")
    )
    months = (
        snapshots.select(*ACCOUNT_MONTH_KEY)
        .dropna()
        .distinct()
        .join(flags, list(ACCOUNT_MONTH_KEY), "left")
    )
    matched = salted_join(
        requests,
        months.filter(F.isnotnull("month_churn")),
        ACCOUNT_MONTH_KEY,
        "withdrawal_id",
        "inner",
    )
    return union_by_name([matched, months.filter(F.isnull("month_churn"))]).fillna(
        0, ["churn", "month_churn"]
    )


def get_all_churn_events(
    snapshots: DataFrame, withdrawals: DataFrame, policy: LabelPolicy = STRICT_POLICY
) -> DataFrame:
    """Return all months labelled by a churn request, numbered per account, with the months since the previous one."""
    churn_requests = withdrawals.filter(
        is_churn(policy.terms, policy.accept_incomplete)
    )
    window = Window.partitionBy("account_id").orderBy("period_int")
    return (
        _dated_requests(churn_requests, policy)
        .groupBy(*ACCOUNT_MONTH_KEY)
        .agg(F.count("*").alias("churn_requests"))
        .join(snapshots.select(*ACCOUNT_MONTH_KEY).distinct(), list(ACCOUNT_MONTH_KEY))
        .withColumns(
            {
                "churn_number": F.row_number().over(window),
                "months_since_previous": calendar_months_between(
                    F.lag(period_to_date()).over(window), period_to_date()
                ),
            }
        )
    )


def describe_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return each account's outcome, period range, and the number of months kept and dropped by the cutoff."""
    months_observed = F.size(labels.periods_at_risk()).cast("bigint")
    return outcomes.select(
        "account_id",
        "outcome",
        F.array_min("periods").alias("first_period"),
        "last_period",
        "churn_period",
        months_observed.alias("months_observed"),
        (F.size("periods") - months_observed).alias("months_cut"),
    )


def count_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return one row counting labels by source, and the rows and accounts removed before the idle month filter."""
    outcome = F.col("outcome")
    return describe_outcomes(outcomes).agg(
        sum_or_zero(F.col("months_observed") + F.col("months_cut")).alias(
            "current_rows"
        ),
        F.count_if(outcome == "request").alias("request_labels"),
        F.count_if(outcome == "backfill").alias("backfilled_labels"),
        sum_or_zero("months_cut").alias("rows_after_churn"),
        F.count_if(outcome == "unresolved").alias("unresolved_accounts"),
        sum_or_zero(F.when(outcome == "unresolved", F.col("months_observed"))).alias(
            "unresolved_rows"
        ),
    )


def audit_cleaning(raw: RawTables, policy: LabelPolicy = STRICT_POLICY) -> DataFrame:
    """Return one row that reconciles row and label counts between the raw snapshots and the panel."""
    outcomes = labels.resolve_outcomes(
        labels.collect_churn_evidence(raw, policy), policy
    )
    idle = labels.is_idle(policy)
    churned = F.col("churn") == 1
    idle_filter_counts = labels.label_snapshots(
        raw.snapshots, labels.build_monthly_labels(outcomes)
    ).agg(
        F.count_if(idle).alias("idle_rows"),
        F.count_if(idle & churned).alias("idle_churners"),
        F.count_if(~idle).alias("panel_rows"),
        F.count_if(~idle & churned).alias("panel_churners"),
    )
    return combine_summaries(
        raw.snapshots.agg(F.count("*").alias("raw_rows")),
        count_outcomes(outcomes),
        idle_filter_counts,
    )


def compare_horizons(
    raw: RawTables, horizons: Sequence[int], policy: LabelPolicy = STRICT_POLICY
) -> DataFrame:
    """Compute the panel's monthly account count and churn rate for each horizon. All horizons share the input scans."""
    evidence = labels.collect_churn_evidence(raw, policy)

    def build_labels(horizon: int) -> DataFrame:
        outcomes = labels.resolve_outcomes(evidence, replace(policy, horizon=horizon))
        return labels.build_monthly_labels(outcomes).withColumn(
            "horizon", F.lit(horizon)
        )

    panels = labels.label_snapshots(
        raw.snapshots, union_by_name(map(build_labels, horizons))
    ).filter(~labels.is_idle(policy))
    return labels.churn_rates(panels, "horizon", "month_period", count_as="n_accounts")


def _get_last_periods(raw: RawTables, policy: LabelPolicy) -> DataFrame:
    """Return the ``churned`` flag and the cutoff (``last_period``) for each stage and account."""
    stage_structs = (
        F.struct(
            F.lit(stage).alias("stage"),
            F.isnotnull(churn_period).alias("churned"),
            F.coalesce(churn_period, F.array_max("periods")).alias("last_period"),
        )
        for stage, churn_period in STAGES.items()
    )
    cutoffs = labels.add_cutoff_periods(
        labels.collect_churn_evidence(raw, policy), policy
    )
    return cutoffs.select("account_id", F.inline(F.array(*stage_structs)))


def _count_non_churned_by_last_period(last_periods: DataFrame) -> DataFrame:
    return last_periods.groupBy("stage", "last_period").agg(
        F.count_if(~F.col("churned")).alias("n_accounts")
    )


def last_seen_counts(raw: RawTables, policy: LabelPolicy = STRICT_POLICY) -> DataFrame:
    """Count non-churned accounts by last observed period, before and after the backfill."""
    return _count_non_churned_by_last_period(_get_last_periods(raw, policy)).filter(
        F.col("n_accounts") > 0
    )


def audit_censoring(raw: RawTables, policy: LabelPolicy = STRICT_POLICY) -> DataFrame:
    """Count non-churned accounts that reach the latest period or end early, before and after the backfill."""
    counts = (
        _count_non_churned_by_last_period(_get_last_periods(raw, policy))
        .groupBy("stage")
        .agg(
            F.max("last_period").alias("latest_period"),
            F.sum("n_accounts").alias("never_churned"),
            F.max_by("n_accounts", "last_period").alias("reach_latest"),
        )
        .withColumn("end_early", F.col("never_churned") - F.col("reach_latest"))
    )
    stages = create_literal_df(counts.sparkSession, zip(STAGES), "stage string")
    return fill_missing_rows(
        counts, stages, ["never_churned", "reach_latest", "end_early"]
    )


def find_unresolved_accounts(
    raw: RawTables, policy: LabelPolicy = STRICT_POLICY
) -> DataFrame:
    """Find non-churned accounts whose history ends early, with their last contract flag, before and after the backfill."""
    last_periods = _get_last_periods(raw, policy)
    # Safe to broadcast: only two rows, one per stage.
    latest_by_stage = F.broadcast(
        last_periods.groupBy("stage").agg(F.max("last_period").alias("latest_period"))
    )
    last_flags = raw.snapshots.groupBy("account_id").agg(
        F.max_by("has_active_contract", F.struct("period_int", "loaded_at")).alias(
            "has_active_contract"
        )
    )
    return (
        last_periods.join(latest_by_stage, "stage")
        .filter(~F.col("churned") & (F.col("last_period") < F.col("latest_period")))
        .join(last_flags, "account_id")
        .select("stage", "account_id", "last_period", "has_active_contract")
    )
