"""Tenure, ratio and rolling features.

All inputs have one row per account and month, so each window partition is bounded by the number of months.
All windows share the same partitioning and ordering, so the feature table needs one shuffle and one sort.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from holdfast import columns
from holdfast.columns import ROLLING_MONTHS, rolling_name
from holdfast.functions.dates import months_elapsed, parse_iso_date
from holdfast.functions.numeric import indicator, ratio_or_zero
from holdfast.operators.versions import first_per_key

Statistic = Callable[[Column, WindowSpec], Column]

STATISTICS: Mapping[str, Statistic] = {
    "mean": lambda values, window: F.avg(values).over(window),
    "std": lambda values, window: F.stddev_samp(values).over(window),
    "var": lambda values, window: F.var_samp(values).over(window),
    "min": lambda values, window: F.min(values).over(window),
    "max": lambda values, window: F.max(values).over(window),
    "sum": lambda values, window: F.sum(values).over(window),
    "count": lambda values, window: F.count(values).over(window),
    "median": lambda values, window: F.percentile(values, 0.5).over(window),
}


def _account_window() -> WindowSpec:
    return Window.partitionBy("account_id").orderBy("period_int")


def _unbounded_account_window() -> WindowSpec:
    return _account_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _first_month_without_contract() -> Column:
    return F.min(F.when(~F.col("has_active_contract"), F.col("month_period")))


def add_tenure(panel: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``tenure``, ``months_since_last_contract`` and ``has_renewed`` to panel rows.

    Tenure starts at the account's first panel month without a contract (assumed to be a free trial), falling
    back to its first contract date, and is null before that. The account dimension stores only the latest
    renewal, so earlier months are treated as never renewed.
    """
    return _add_contract_ages(_add_trial_start(panel), accounts)


def _add_trial_start(panel: DataFrame) -> DataFrame:
    return panel.withColumn(
        "_trial_start",
        _first_month_without_contract().over(_unbounded_account_window()),
    )


def _add_contract_ages(df: DataFrame, accounts: DataFrame) -> DataFrame:
    contracts = accounts.select(
        "account_id",
        parse_iso_date("first_contract_date").alias("_signed"),
        parse_iso_date("latest_new_contract_date").alias("_renewed"),
    )
    tenure = months_elapsed(F.coalesce("_trial_start", "_signed"), "month_period")
    months_since_renewal = months_elapsed("_renewed", "month_period")
    age_cols = {
        "tenure": tenure,
        "months_since_last_contract": F.coalesce(months_since_renewal, tenure),
        "has_renewed": indicator(months_since_renewal.isNotNull()),
    }
    return (
        df.join(contracts, "account_id", "left")
        .withColumns(age_cols)
        .drop("_trial_start", "_signed", "_renewed")
    )


def add_ratios(df: DataFrame) -> DataFrame:
    """Add the premium ad total (null if any tier is null) and the ten ratio features."""
    premium_total = reduce(add, map(F.col, columns.PREMIUM_TIERS.values()))
    ratios = {
        name: ratio_or_zero(*operands) for name, operands in columns.RATIOS.items()
    }
    return df.withColumn(columns.PREMIUM_TOTAL, premium_total).withColumns(ratios)


def add_price_ratios(df: DataFrame) -> DataFrame:
    """Add ``stock_value`` (average ad price times contracted ads) and the ratios relating it to invoice and leads."""
    stock_value = F.col("monthly_avg_ad_price") * F.col("monthly_contracted_ads")
    return df.withColumns(
        {
            "stock_value": stock_value,
            "return_on_investment": ratio_or_zero("monthly_total_invoice", stock_value),
            "expenditure_per_lead": ratio_or_zero(stock_value, "monthly_leads"),
        }
    )


def add_rolling(
    df: DataFrame,
    measures: Sequence[str],
    statistics: Sequence[str] | Mapping[str, Statistic] = ("mean", "std", "min", "max"),
    months: int = ROLLING_MONTHS,
    deltas: bool = True,
) -> DataFrame:
    """Add rolling statistics of each measure over the account's last ``months`` rows, including the current row.

    The window frame is row-based, so it spans missing months. Nulls are ignored. ``statistics`` lists keys
    of :data:`STATISTICS` or maps custom names to functions with the same signature. With ``deltas``, each
    rolling mean also gets a column holding the current value minus that mean.
    """
    if not isinstance(statistics, Mapping):
        statistics = {name: STATISTICS[name] for name in statistics}
    rolling_window = _account_window().rowsBetween(1 - months, Window.currentRow)
    rolling_cols, delta_cols = {}, {}
    for measure in measures:
        value, get_col_name = F.col(measure), partial(
            rolling_name, measure, months=months
        )
        rolling_cols |= {
            get_col_name(name): statistic(value, rolling_window)
            for name, statistic in statistics.items()
        }
        if deltas and "mean" in statistics:
            # Reference the mean by column name, because Spark would evaluate a repeated window expression twice.
            delta_cols[get_col_name("mean_delta")] = value - F.col(get_col_name("mean"))
    return df.withColumns(rolling_cols).withColumns(delta_cols)


def _add_feature_columns(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add all features to rows that have ``_trial_start``. The join runs last because it does not preserve sort order."""
    with_rolling = add_rolling(add_ratios(df), columns.ROLLING_MEASURES, ["mean"])
    return _add_contract_ages(with_rolling, accounts).select(
        *columns.ID_AND_LABEL_COLUMNS, *columns.CANDIDATE_FEATURES
    )


def build_features(panel: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build the feature table: one row per panel row, with its keys, its label and the 65 candidate features."""
    # Repartition and sort up front; otherwise Spark computes the ratios first and carries them through the shuffle and sort.
    sorted_panel = panel.repartition("account_id").sortWithinPartitions(
        *columns.ACCOUNT_MONTH_KEY
    )
    return _add_feature_columns(_add_trial_start(sorted_panel), accounts)


def build_month_features(
    panel: DataFrame, accounts: DataFrame, period: int
) -> DataFrame:
    """Compute :func:`build_features` for one month, shuffling only the few rows per account that its windows need."""
    trial_starts = (
        panel.filter(~F.col("has_active_contract"))
        .groupBy("account_id")
        .agg(_first_month_without_contract().alias("_trial_start"))
    )
    history = panel.filter(F.col("period_int") <= period)
    lookback_rows = first_per_key(
        history, ["account_id"], [F.desc("period_int")], ROLLING_MONTHS
    )
    features = _add_feature_columns(
        lookback_rows.join(trial_starts, "account_id", "left"), accounts
    )
    return features.filter(F.col("period_int") == period)


def _add_flip_flag(panel: DataFrame) -> DataFrame:
    flag = F.col("has_active_contract")
    return panel.withColumn(
        "_flip",
        flag.eqNullSafe(False) & F.lag(flag).over(_account_window()).eqNullSafe(True),
    )


def find_flag_flips(panel: DataFrame) -> DataFrame:
    """Find accounts whose contract flag changes from true to false between consecutive rows."""
    return (
        _add_flip_flag(panel)
        .groupBy("account_id")
        .agg(
            F.count_if("_flip").alias("flips"),
            F.min(F.when(F.col("_flip"), F.col("period_int"))).alias(
                "first_flip_period"
            ),
            F.count_if(~F.col("has_active_contract").eqNullSafe(True)).alias(
                "rows_to_repair"
            ),
        )
        .filter(F.col("flips") > 0)
    )


def repair_contract_flags(panel: DataFrame) -> DataFrame:
    """Set the contract flag to true on every row of an account whose flag flips from true to false.

    The panel ends at churn, so a contract that lapses within it is a data error. If not repaired,
    it would be treated as a free trial and reset the account's tenure.
    """
    has_flip = F.bool_or("_flip").over(_unbounded_account_window())
    repaired_flag = F.when(has_flip, True).otherwise(F.col("has_active_contract"))
    return (
        _add_flip_flag(panel)
        .withColumn("has_active_contract", repaired_flag)
        .drop("_flip")
    )


def filter_complete_accounts(
    df: DataFrame, required_cols: Sequence[str] = columns.CONTRACT_AGES
) -> DataFrame:
    """Remove every account that has a null in any of ``required_cols`` in any month."""
    has_null = F.bool_or(reduce(or_, map(F.isnull, required_cols))).over(
        _unbounded_account_window()
    )
    return (
        df.withColumn("_has_gap", has_null).filter(~F.col("_has_gap")).drop("_has_gap")
    )


def pack_features(
    df: DataFrame, features: Sequence[str] = columns.CANDIDATE_FEATURES
) -> DataFrame:
    """Return a compact view of ``features``, packing each of the four large feature groups into an array column."""
    feature_groups = {
        "measures": columns.MEASURES,
        "ratios": columns.RATIOS,
        "means": columns.ROLLING_MEAN_COLUMNS,
        "deltas": columns.ROLLING_DELTA_COLUMNS,
    }
    scalar_cols = [
        name
        for name in features
        if not any(name in group for group in feature_groups.values())
    ]
    array_cols = [
        F.array(*(name for name in group if name in features))
        .cast("array<double>")
        .alias(group_name)
        for group_name, group in feature_groups.items()
    ]
    return df.select(*columns.ID_AND_LABEL_COLUMNS, *scalar_cols, *array_cols)
