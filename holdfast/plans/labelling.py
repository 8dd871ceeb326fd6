"""Queries that build and audit the labelled panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.columns import ACCOUNT_MONTH_KEY
from holdfast.config import LENIENT_POLICY, STRICT_POLICY, LabelPolicy
from holdfast.jobs.panel import prepare_panel
from holdfast.operators import activity, label_audits, label_steps, labels
from holdfast.sources.inputs import RawTables, read_raw, read_table
from holdfast.sources.workspace import Workspace


def labelled_panel(
    spark: SparkSession, data_dir: str, policy: LabelPolicy = STRICT_POLICY
) -> DataFrame:
    """Run the preparation job and return the stored panel: account months labelled with next month's churn."""
    workspace = Workspace.scratch(spark)
    prepare_panel(read_raw(spark, data_dir), workspace, policy)
    return workspace.panel.read()


def labelled_panel_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lenient panel, where incomplete requests count as churn and months with unique ads are never idle."""
    return labelled_panel(spark, data_dir, LENIENT_POLICY)


def monthly_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of at-risk accounts per month and their next-month churn rate."""
    return labels.churn_rates(
        labels.build_panel(read_raw(spark, data_dir)),
        "month_period",
        count_as="n_accounts",
    )


def revenue_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-month revenue churn rate and account churn rate for each month."""
    return activity.compute_churned_revenue(
        labels.build_panel(read_raw(spark, data_dir))
    )


def label_horizon_comparison(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Compare monthly churn rates across prediction horizons (one, two and three months by default)."""
    return label_audits.compare_horizons(read_raw(spark, data_dir), horizons)


def churn_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rates by band of published ads and of leads, to show how activity relates to retention."""
    panel = labels.build_panel(read_raw(spark, data_dir))
    return activity.churn_by_band(panel, ["monthly_published_ads", "monthly_leads"])


def account_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's churn outcome, churn period, label source and number of truncated months."""
    return label_audits.describe_outcomes(
        labels.resolve_outcomes(
            labels.collect_churn_evidence(read_raw(spark, data_dir))
        )
    )


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each account month to the following month's requests, before any cleaning."""
    return label_audits.join_snapshots_to_requests(
        *(read_table(spark, data_dir, table) for table in ("snapshots", "withdrawals"))
    )


def repeat_churns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all churn events per account, for analysing accounts that reactivate and churn again."""
    return label_audits.get_all_churn_events(
        *(read_table(spark, data_dir, table) for table in ("snapshots", "withdrawals"))
    )


def censoring_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-churned accounts whose history reaches the latest month or ends early, before and after backfill."""
    return label_audits.audit_censoring(read_raw(spark, data_dir))


def last_seen_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-churned accounts by last observed month, before and after backfill."""
    return label_audits.last_seen_counts(read_raw(spark, data_dir))


def last_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that drop out without a recorded churn, with their last contract flag, for follow-up."""
    return label_audits.find_unresolved_accounts(read_raw(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and labels added or removed by each preparation step."""
    return label_audits.audit_cleaning(read_raw(spark, data_dir))


def _truncate_at_churn_request(raw: RawTables) -> DataFrame:
    account_months = raw.snapshots.select(*ACCOUNT_MONTH_KEY).distinct()
    return label_steps.truncate_after_churn(
        label_steps.label_by_requests(account_months, raw.withdrawals)
    )


def months_until_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelling step 1: truncate each account's history at its first request-based churn label."""
    return _truncate_at_churn_request(read_raw(spark, data_dir))


def months_until_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelling step 2: for accounts without a request-based label, backfill and truncate at the contract end."""
    raw = read_raw(spark, data_dir)
    return label_steps.backfill_labels(_truncate_at_churn_request(raw), raw.accounts)


def resolved_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelling step 3: remove accounts that drop out without a churn label. Idle months are not yet filtered."""
    return label_steps.drop_unresolved(months_until_churn(spark, data_dir))
