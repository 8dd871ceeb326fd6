"""Reports on monthly activity. ``current`` is a table of current snapshots, one per account and month."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.columns import ACCOUNT_MONTH_KEY, CONTRACT_DATES, PREMIUM_TIERS
from holdfast.functions.dates import month_start, period_to_date
from holdfast.functions.numeric import ratio_or_zero, sum_or_zero
from holdfast.operators.labels import churn_rates
from holdfast.operators.reshape import fill_missing_rows, create_literal_df
from holdfast.operators.versions import current_snapshots
from holdfast.sources.inputs import RawTables

TREND_MEASURES = (
    "monthly_contracted_ads",
    "monthly_published_ads",
    "monthly_total_invoice",
)
ENGAGEMENT_MEASURES = ("monthly_published_ads", "monthly_visits", "monthly_leads")
PREVIEW_COLUMNS = (
    "has_active_contract",
    "monthly_published_ads",
    "monthly_total_invoice",
)


def _sum_measures(measures: Sequence[str]) -> list[Column]:
    return [sum_or_zero(name).alias(name.removeprefix("monthly_")) for name in measures]


def _all_not_null(measures: Sequence[str]) -> Column:
    return reduce(and_, map(F.isnotnull, measures))


def monthly_totals(current: DataFrame) -> DataFrame:
    """Aggregate account count, contracted ads, published ads and invoiced revenue by month."""
    by_month = current.groupBy("period_int").agg(
        F.count("*").alias("n_accounts"), *_sum_measures(TREND_MEASURES)
    )
    return by_month.select(period_to_date().alias("month_period"), "*").drop(
        "period_int"
    )


def summarise_monthly_coverage(snapshots: DataFrame) -> DataFrame:
    """Count rows, accounts, first-seen and last-seen accounts, and accounts with a gap for every month in the date range."""
    period = F.col("period_int")
    account_window = Window.partitionBy("account_id")
    monthly_counts = (
        snapshots.groupBy(*ACCOUNT_MONTH_KEY)
        .agg(F.count("*").alias("versions"))
        .withColumns(
            {
                "first": F.min(period).over(account_window),
                "last": F.max(period).over(account_window),
            }
        )
        .groupBy(period_to_date().alias("observed_month"))
        .agg(
            F.sum("versions").alias("raw_rows"),
            F.count("*").alias("n_accounts"),
            F.count_if(period == F.col("first")).alias("first_seen"),
            F.count_if(period == F.col("last")).alias("last_seen"),
        )
    )
    # The unpartitioned windows see only one row per month. Each row is exploded to fill the missing months after it.
    month = F.col("observed_month")
    count_cols = monthly_counts.columns[1:]
    fill_end_month = F.coalesce(
        F.add_months(F.lead(month).over(Window.orderBy(month)), -1), month
    )
    continuing_accounts = F.sum(F.col("first_seen") - F.col("last_seen")).over(
        Window.orderBy("month_period")
    )
    return (
        monthly_counts.withColumn("until", fill_end_month)
        .withColumn(
            "month_period",
            F.explode(F.sequence(month, "until", F.expr("INTERVAL 1 MONTH"))),
        )
        .withColumns(
            {
                name: F.when(F.col("month_period") == month, F.col(name)).otherwise(0)
                for name in count_cols
            }
        )
        .withColumn(
            "gap_accounts",
            continuing_accounts + F.col("last_seen") - F.col("n_accounts"),
        )
        .select("month_period", *count_cols, "gap_accounts")
    )


def compute_funnel_metrics(current: DataFrame) -> DataFrame:
    """Compute monthly conversion rates from visits to calls, emails and leads, and the ad reuse ratio.

    Each numerator and denominator is summed over the same rows, so nulls do not bias the ratio.
    """
    contacts = {
        "calls": "monthly_total_calls",
        "emails": "monthly_total_emails",
        "leads": "monthly_leads",
    }
    funnel_steps = {"visits": "monthly_visits", **contacts}
    reuse_cols = ("monthly_unique_published_ads", "monthly_distinct_ads")
    in_funnel = _all_not_null(list(funnel_steps.values()))
    sums = {
        name: sum_or_zero(F.when(in_funnel, F.col(measure)))
        for name, measure in funnel_steps.items()
    }
    unique_ads, distinct_ads = (
        F.sum(F.when(_all_not_null(reuse_cols), F.col(measure)))
        for measure in reuse_cols
    )
    return current.groupBy(period_to_date().alias("month_period")).agg(
        F.count_if(in_funnel).alias("funnel_rows"),
        *(total.alias(name) for name, total in sums.items()),
        *(
            ratio_or_zero(sums[name], sums["visits"]).alias(f"{name}_per_visit")
            for name in contacts
        ),
        ratio_or_zero(unique_ads, distinct_ads).alias("unique_per_distinct_ad"),
    )


def engagement_by_tier(current: DataFrame) -> DataFrame:
    """Compute visits and leads per published ad for the account months using each premium tier, and those using none."""
    tier_flags = {tier: F.col(measure) > 0 for tier, measure in PREMIUM_TIERS.items()}
    tier_flags["none"] = reduce(
        and_, (F.col(measure) == 0 for measure in PREMIUM_TIERS.values())
    )
    totals = (
        current.filter(_all_not_null(ENGAGEMENT_MEASURES))
        .withColumn(
            "tier",
            F.explode(
                F.array(*(F.when(flag, tier) for tier, flag in tier_flags.items()))
            ),
        )
        .groupBy("tier")
        .agg(F.count("*").alias("n_rows"), *_sum_measures(ENGAGEMENT_MEASURES))
    )
    tiers = fill_missing_rows(
        totals,
        create_literal_df(current.sparkSession, zip(tier_flags), "tier string"),
        totals.columns[1:],
    )
    return tiers.withColumns(
        {
            f"{name}_per_ad": ratio_or_zero(name, "published_ads")
            for name in ("visits", "leads")
        }
    )


def performance_by_province(current: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate revenue and engagement by province. Accounts with an unknown province are grouped into one row."""
    measures = ("monthly_total_invoice", *ENGAGEMENT_MEASURES)
    return (
        current.groupBy("account_id")
        .agg(
            F.count("*").alias("n_rows"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .join(accounts.select("account_id", "province"), "account_id", "left")
        .groupBy("province")
        .agg(
            F.count("*").alias("n_accounts"),
            F.sum("n_rows").alias("n_rows"),
            *_sum_measures(measures),
        )
        .withColumn("invoice_per_account", F.col("total_invoice") / F.col("n_accounts"))
        .withColumn("leads_per_visit", ratio_or_zero("leads", "visits"))
    )


def estimate_contract_holders(
    current: DataFrame, accounts: DataFrame, log2_registers: int = 14
) -> DataFrame:
    """Estimate distinct accounts with an active contract by province and year, by each alone, and overall.

    One HyperLogLog sketch is built per province and year and merged for the coarser grains. The default
    size has a standard error of 0.8%.
    """
    by_province = F.grouping("province_id") == 0
    by_year = F.grouping("period_year") == 0
    grain = (
        F.when(by_province & by_year, "province_year")
        .when(by_province, "province")
        .when(by_year, "year")
    )
    return (
        current.filter("has_active_contract")
        .groupBy("account_id", F.year(period_to_date()).alias("period_year"))
        .agg(F.count("*").alias("n_rows"))
        .join(accounts.select("account_id", "province_id"), "account_id", "left")
        .groupBy("province_id", "period_year")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_agg("account_id", log2_registers).alias("holders"),
        )
        .cube("province_id", "period_year")
        .agg(
            grain.otherwise("total").alias("grain"),
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("holders")).alias("n_accounts"),
        )
        .select("grain", "province_id", "period_year", "n_rows", "n_accounts")
    )


def churn_by_band(
    panel: DataFrame,
    measures: Sequence[str],
    lower_bounds: Sequence[int] = (1, 10, 50, 200),
) -> DataFrame:
    """Compute the churn rate per band of each count measure. ``lower_bounds`` holds the minimum of each band above 0."""
    value = F.col("value")
    band = F.when(value.isNull(), "unknown").when(value < lower_bounds[0], "0")
    for lower, upper in pairwise(lower_bounds):
        band = band.when(value < upper, f"{lower}-{upper - 1}")
    unpivoted = panel.unpivot("churn", list(measures), "measure_name", "value")
    return churn_rates(
        unpivoted, "measure_name", band.otherwise(f"{lower_bounds[-1]}+").alias("band")
    )


def compute_churned_revenue(panel: DataFrame) -> DataFrame:
    """Compute the monthly revenue invoiced to at-risk accounts and the portion that churns the following month."""
    invoice = F.col("monthly_total_invoice")
    churned_invoice = F.when(F.col("churn") == 1, invoice)
    return panel.groupBy("month_period").agg(
        sum_or_zero(invoice).alias("invoiced"),
        sum_or_zero(churned_invoice).alias("churned_invoice"),
        ratio_or_zero(sum_or_zero(churned_invoice), F.sum(invoice)).alias(
            "revenue_churn_rate"
        ),
        F.avg("churn").alias("churn_rate"),
        F.avg(churned_invoice).alias("invoice_per_churner"),
    )


def survival_by_tenure(panel_with_tenure: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of accounts ``retained`` beyond each month of ``tenure``.

    An account is at risk at every tenure for which it has a row. It is left-truncated if it signed before the first
    snapshot, and right-censored if its rows end without churn. Censoring is assumed to be non-informative.
    """
    rates = churn_rates(
        panel_with_tenure.filter(F.isnotnull("tenure")), "tenure", count_as="at_risk"
    )
    # The unpartitioned window sees only one row per month of tenure.
    return rates.withColumn(
        "retained", F.product(1 - F.col("churn_rate")).over(Window.orderBy("tenure"))
    )


def first_account_with_requests(raw: RawTables) -> int | None:
    """Return the smallest account id that has both snapshots and requests."""
    snapshot_accounts, request_accounts = (
        table.select("account_id").distinct()
        for table in (raw.snapshots, raw.withdrawals)
    )
    return (
        snapshot_accounts.join(request_accounts, "account_id")
        .agg(F.min("account_id"))
        .first()[0]
    )


def build_account_timeline(raw: RawTables, account_id: int | None) -> DataFrame:
    """Build a monthly timeline of one account's snapshots, request counts and contract dates."""
    accounts, snapshots, withdrawals = (
        table.filter(F.col("account_id") == account_id) for table in raw
    )
    monthly_snapshots = current_snapshots(snapshots).select(
        "account_id",
        period_to_date().alias("month_period"),
        F.lit(True).alias("has_snapshot"),
        *PREVIEW_COLUMNS,
    )
    request_counts = (
        withdrawals.filter(F.isnotnull("withdrawal_creation_date"))
        .groupBy(
            "account_id", month_start("withdrawal_creation_date").alias("month_period")
        )
        .agg(F.count_distinct("withdrawal_id").alias("n_requests"))
    )
    return (
        monthly_snapshots.join(request_counts, ["account_id", "month_period"], "full")
        .fillna({"has_snapshot": False, "n_requests": 0})
        .join(accounts.select("account_id", *CONTRACT_DATES), "account_id", "left")
    )
