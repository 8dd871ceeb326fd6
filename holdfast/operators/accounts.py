"""Reports on the account dimension."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.columns import CONTRACT_DATES
from holdfast.functions.dates import (
    format_month,
    months_elapsed,
    parse_iso_date,
    to_period,
)
from holdfast.functions.numeric import indicator
from holdfast.operators.ordering import get_top_n
from holdfast.operators.reshape import (
    fill_missing_rows,
    create_literal_df,
    union_by_name,
)
from holdfast.operators.statistics import exact_summary


def count_bad_dates() -> Column:
    """Count how many of an account's three contract date strings are non-null but fail to parse."""
    return reduce(
        add,
        (
            indicator(F.isnotnull(name) & F.isnull(parse_iso_date(name)))
            for name in CONTRACT_DATES
        ),
    )


def parse_contract_dates(accounts: DataFrame) -> DataFrame:
    """Parse the contract dates and derive the first contract's period, month and year, and the time to churn."""
    start_col = "first_contract_date"
    end_col = "contract_churn_date"
    parsed = accounts.select(
        "account_id",
        *(parse_iso_date(name).alias(name) for name in CONTRACT_DATES),
        count_bad_dates().alias("bad_dates"),
    )
    return parsed.withColumns(
        {
            "first_contract_period": to_period(start_col),
            "first_contract_month": format_month(start_col),
            "first_contract_year": F.year(start_col),
            "days_to_churn": F.datediff(end_col, start_col),
            "months_to_churn": months_elapsed(start_col, end_col),
        }
    )


def status_counts(accounts: DataFrame) -> DataFrame:
    """Return one row counting accounts, distinct provinces, accounts with no churn date and renewed accounts."""
    renewed_count = F.count(parse_iso_date("latest_new_contract_date"))
    return accounts.agg(
        F.count("*").alias("n_accounts"),
        F.count_distinct("province_id").alias("n_provinces"),
        F.count_if(F.isnull(parse_iso_date("contract_churn_date"))).alias(
            "without_churn_date"
        ),
        renewed_count.alias("with_new_contract"),
        F.try_divide(100 * renewed_count, F.count("*")).alias("return_rate_pct"),
    )


def _province_counts(accounts: DataFrame) -> DataFrame:
    return (
        accounts.filter(F.isnotnull("province"))
        .groupBy("province")
        .agg(F.count("*").alias("n_accounts"))
    )


def province_shares(accounts: DataFrame) -> DataFrame:
    """Return the account count per province name and its share of all accounts with a non-null province."""
    counts = _province_counts(accounts)
    return counts.withColumn(
        "account_share", F.col("n_accounts") / counts.agg(F.sum("n_accounts")).scalar()
    )


def top_and_bottom_provinces(accounts: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` and bottom ``n`` provinces by account count, distinguished by the ``side`` column."""
    counts = _province_counts(accounts)
    return union_by_name(
        get_top_n(counts, [sort_order, "province"], n).select(
            F.lit(side).alias("side"), "*"
        )
        for side, sort_order in (
            ("top", F.desc("n_accounts")),
            ("bottom", F.asc("n_accounts")),
        )
    )


def yearly_signups(accounts: DataFrame) -> DataFrame:
    """Count accounts by the year of their first contract."""
    years = accounts.select(
        F.year(parse_iso_date("first_contract_date")).alias("signup_year")
    )
    return years.dropna().groupBy("signup_year").agg(F.count("*").alias("n_accounts"))


def contract_lifetime_stats(accounts: DataFrame) -> DataFrame:
    """Compute the mean and median whole days from the latest contract start to churn, per cohort and overall."""
    renewal_date = parse_iso_date("latest_new_contract_date")
    days = F.datediff(
        parse_iso_date("contract_churn_date"),
        F.coalesce(renewal_date, parse_iso_date("first_contract_date")),
    )
    cohort = F.when(renewal_date.isNull(), "never_renewed").otherwise("renewed")
    lifetimes = accounts.select(
        days.alias("value"), F.explode(F.array(cohort, F.lit("all"))).alias("cohort")
    )
    summary = exact_summary(lifetimes, ["cohort"], {"median": 0.5}).select(
        "cohort",
        F.col("n_values").alias("n_accounts"),
        F.col("mean_value").cast("bigint").alias("mean_days"),
        F.col("median").cast("bigint").alias("median_days"),
    )
    cohorts = create_literal_df(
        accounts.sparkSession,
        [("never_renewed",), ("renewed",), ("all",)],
        "cohort string",
    )
    return fill_missing_rows(summary, cohorts, ["n_accounts"])
