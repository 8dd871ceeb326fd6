"""Profiling and data quality checks for the raw tables.

The ``*_findings`` functions return each distinct invalid row with its occurrence count (``copies``) and the
names of the rules it violates (``broken_rules``).
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.columns import ACCOUNT_MONTH_KEY, MEASURES, MONEY_MEASURES
from holdfast.functions.numeric import nan_to_null
from holdfast.operators.accounts import count_bad_dates
from holdfast.operators.reshape import (
    fill_missing_rows,
    create_literal_df,
    union_by_name,
)
from holdfast.operators.skew import salted_join
from holdfast.sources.inputs import RawTables

RULES = {
    "accounts": ("bad_date",),
    "snapshots": (
        "repeated_row",
        "superseded",
        "unknown_account",
        "nan_measure",
        "negative_measure",
    ),
    "withdrawals": ("repeated_row", "unknown_account", "undated", "incomplete"),
}


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column of each table, with its ordinal position, data type and non-null count."""
    return union_by_name(_profile_table(name, df) for name, df in tables.items())


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    names, dtypes = map(list, zip(*df.dtypes))
    counts = (
        F.count(nan_to_null(name) if dtype in ("double", "float") else name)
        for name, dtype in df.dtypes
    )
    return (
        df.agg(F.count("*").alias("n_rows"), F.array(*counts).alias("filled"))
        .select("n_rows", F.posexplode("filled").alias("position", "non_null"))
        .select(
            F.lit(table_name).alias("table_name"),
            F.get(F.lit(names), "position").alias("column_name"),
            (F.col("position") + 1).alias("ordinal"),
            F.get(F.lit(dtypes), "position").alias("data_type"),
            "n_rows",
            "non_null",
        )
    )


def _count_duplicates(df: DataFrame) -> DataFrame:
    return df.groupBy(df.columns).agg(F.count("*").alias("copies"))


def _known(accounts: DataFrame) -> DataFrame:
    return accounts.select("account_id", F.lit(True).alias("_known"))


def _find_violations(df: DataFrame, source_df: DataFrame, **rules: Column) -> DataFrame:
    failed_rules = F.array_compact(
        F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))
    )
    return df.filter(reduce(or_, rules.values())).select(
        *source_df.columns, "copies", failed_rules.alias("broken_rules")
    )


def account_findings(raw: RawTables) -> DataFrame:
    """Return accounts with an invalid date string."""
    accounts_df = raw.accounts.withColumn("copies", F.lit(1).cast("bigint"))
    return _find_violations(accounts_df, raw.accounts, bad_date=count_bad_dates() > 0)


def snapshot_findings(raw: RawTables) -> DataFrame:
    """Return snapshots that are duplicated or superseded, or have an unknown account or a NaN or negative measure."""
    flagged_months_df = (
        raw.snapshots.groupBy(*ACCOUNT_MONTH_KEY)
        .agg(F.min("loaded_at").alias("_earliest"), F.max("loaded_at").alias("_latest"))
        .join(_known(raw.accounts), "account_id", "left")
        .withColumn("_unknown", F.isnull("_known"))
        .filter(F.col("_unknown") | (F.col("_earliest") < F.col("_latest")))
    )
    return _find_violations(
        salted_join(
            _count_duplicates(raw.snapshots),
            flagged_months_df,
            ACCOUNT_MONTH_KEY,
            "loaded_at",
            "left",
        ),
        raw.snapshots,
        repeated_row=F.col("copies") > 1,
        superseded=F.col("loaded_at") < F.col("_latest"),
        unknown_account=F.col("_unknown"),
        nan_measure=reduce(or_, map(F.isnan, MONEY_MEASURES)),
        negative_measure=F.least(*MEASURES) < 0,
    )


def withdrawal_findings(raw: RawTables) -> DataFrame:
    """Return withdrawal requests that are duplicated, have an unknown account, or lack a date, type, status or reason."""
    return _find_violations(
        salted_join(
            _count_duplicates(raw.withdrawals),
            _known(raw.accounts),
            ["account_id"],
            "withdrawal_id",
            "left",
        ),
        raw.withdrawals,
        repeated_row=F.col("copies") > 1,
        unknown_account=F.isnull("_known"),
        undated=F.isnull("withdrawal_creation_date"),
        incomplete=F.isnull("withdrawal_type")
        | F.isnull("withdrawal_status")
        | F.isnull("withdrawal_reason"),
    )


VALIDATORS = {
    "accounts": account_findings,
    "snapshots": snapshot_findings,
    "withdrawals": withdrawal_findings,
}


def count_violations(
    table_name: str, df: DataFrame, findings_df: DataFrame
) -> DataFrame:
    """Count violations per rule of ``table_name``, alongside the table's row count.

    Every occurrence of a row counts, except that ``repeated_row`` excludes the first occurrence and
    ``superseded`` counts each version once.
    """
    rule = F.col("rule_name")
    occurrences = F.col("copies")
    weight = (
        F.when(rule == "repeated_row", occurrences - 1)
        .when(rule == "superseded", 1)
        .otherwise(occurrences)
    )
    counts_df = (
        findings_df.select("copies", F.explode("broken_rules").alias("rule_name"))
        .groupBy("rule_name")
        .agg(F.sum(weight).alias("violations"))
    )
    rules_df = create_literal_df(
        df.sparkSession, zip(RULES[table_name]), "rule_name string"
    )
    return fill_missing_rows(counts_df, rules_df, ["violations"]).select(
        F.lit(table_name).alias("table_name"),
        "rule_name",
        df.agg(F.count("*")).scalar().alias("n_rows"),
        "violations",
    )
