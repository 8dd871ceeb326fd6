"""The labelling rules as separate transformations, for inspecting or replacing a single step.

Chained in definition order, they produce the same panel as :func:`holdfast.operators.labels.build_panel`,
which shuffles less data. Each expects one row per account and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.columns import ACCOUNT_MONTH_KEY
from holdfast.config import STRICT_POLICY, LabelPolicy
from holdfast.functions.dates import parse_iso_date, period_before
from holdfast.functions.requests import is_churn
from holdfast.operators.labels import is_idle


def _over_account(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy("account_id"))


def label_by_requests(
    months: DataFrame, withdrawals: DataFrame, policy: LabelPolicy = STRICT_POLICY
) -> DataFrame:
    """Add ``churn``: 1 for each month that is ``policy.horizon`` months before a churn request, otherwise 0."""
    churn_months = withdrawals.filter(
        is_churn(policy.terms, policy.accept_incomplete)
    ).select(
        "account_id",
        period_before("withdrawal_creation_date", policy.horizon).alias("period_int"),
    )
    labels = churn_months.distinct().withColumn("churn", F.lit(1))
    return months.join(labels, list(ACCOUNT_MONTH_KEY), "left").fillna(0, ["churn"])


def truncate_after_churn(labelled: DataFrame) -> DataFrame:
    """Keep each account's rows up to and including its first churn, or all rows if it never churns."""
    first_churn = _over_account(F.min(F.when(F.col("churn") == 1, F.col("period_int"))))
    is_after_churn = F.coalesce(F.col("period_int") > first_churn, F.lit(False))
    return (
        labelled.withColumn("_is_later", is_after_churn)
        .filter(~F.col("_is_later"))
        .drop("_is_later")
    )


def backfill_labels(
    labelled: DataFrame, accounts: DataFrame, policy: LabelPolicy = STRICT_POLICY
) -> DataFrame:
    """Backfill labels from the contract end date for accounts with no churn label, then truncate after churn."""
    end_periods = accounts.select(
        "account_id",
        period_before(parse_iso_date("contract_churn_date"), policy.horizon).alias(
            "_end"
        ),
    )
    needs_label = (_over_account(F.max("churn")) == 0) & (
        F.col("period_int") == F.col("_end")
    )
    df = labelled.join(end_periods, "account_id", "left").withColumn(
        "churn", F.when(needs_label, 1).otherwise(F.col("churn"))
    )
    return truncate_after_churn(df.drop("_end"))


def drop_unresolved(labelled: DataFrame, latest_period: int | None = None) -> DataFrame:
    """Remove non-churned accounts whose history ends before ``latest_period`` (default: the maximum period in the data)."""
    latest = latest_period or labelled.agg(F.max("period_int")).scalar()
    return (
        labelled.withColumns(
            {
                "_churned": _over_account(F.max("churn")),
                "_last": _over_account(F.max("period_int")),
            }
        )
        .filter((F.col("_churned") == 1) | (F.col("_last") >= latest))
        .drop("_churned", "_last")
    )


def drop_idle_months(rows: DataFrame, policy: LabelPolicy = STRICT_POLICY) -> DataFrame:
    """Remove months with no contract and no activity, even if they are labelled as churn."""
    return rows.filter(~is_idle(policy))
