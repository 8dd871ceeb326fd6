"""Descriptive statistics of numeric columns. Missing values must be null, not NaN."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numeric import sum_or_zero
from holdfast.operators.ordering import running_totals
from holdfast.operators.reshape import (
    fill_missing_rows,
    posexplode_columns,
    create_literal_df,
    build_position_lookup,
)

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def small_group_quantiles(
    value_col: str, quantiles: Mapping[str, float] = QUARTILES
) -> list[Column]:
    """Build aggregate expressions for exact interpolated quantiles.

    Each group is held in memory, so use these on per-fold results rather than row-level data.
    """
    percentiles = F.percentile(value_col, list(quantiles.values()))
    return [percentiles[index].alias(name) for index, name in enumerate(quantiles)]


def exact_summary(
    df: DataFrame, by: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact interpolated quantiles of ``value`` per group.

    Distinct values are counted first and then ranked across tasks, so groups can be of any size.
    """
    value = F.col("value")
    frequency = F.col("copies")
    group_size = F.col("copies_total")
    counts_df = (
        df.filter(value.isNotNull())
        .groupBy(*by, "value")
        .agg(F.count("*").alias("copies"))
    )
    ranked_df = running_totals(
        counts_df.withColumn("mass", value * frequency),
        by,
        ["value"],
        ["copies", "mass"],
    )
    mean = F.col("mass_total") / group_size

    def get_value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("copies_so_far") > rank, value))

    def interpolate_quantile(fraction: float) -> Column:
        rank = (group_size - 1) * fraction
        lower = get_value_at_rank(F.floor(rank))
        upper = get_value_at_rank(F.ceil(rank))
        return lower + (upper - lower) * F.first(rank - F.floor(rank))

    # Force zero variance for constant groups, whose mean can be off by a rounding error.
    sum_of_squares = F.when(
        F.count("*") > 1, F.sum(frequency * F.pow(value - mean, 2))
    ).otherwise(0.0)
    return ranked_df.groupBy(*by).agg(
        F.sum(frequency).alias("n_values"),
        F.first(mean).alias("mean_value"),
        F.sqrt(F.try_divide(sum_of_squares, F.sum(frequency) - 1)).alias("std_value"),
        F.min(value).alias("min_value"),
        *(
            interpolate_quantile(fraction).alias(name)
            for name, fraction in quantiles.items()
        ),
        F.max(value).alias("max_value"),
    )


def describe(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return one :func:`exact_summary` row per measure."""
    summary_df = exact_summary(df.select(posexplode_columns(measures)), ["position"])
    lookup_df = build_position_lookup(df.sparkSession, measures, "measure_name")
    return fill_missing_rows(summary_df, lookup_df, ["n_values"]).drop("position")


def describe_approx(
    df: DataFrame, by: Sequence[str], measures: Sequence[str], sketch_size: int = 2000
) -> DataFrame:
    """Compute the exact count, min and max, and approximate quartiles, per group and measure.

    The quartiles come from KLL sketches, which at the default size have a rank error of about 0.15% and
    ingest values several times faster than ``percentile_approx``.
    """
    summaries = (
        F.struct(
            F.lit(name).alias("measure_name"),
            F.count(name).alias("n_values"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            F.kll_sketch_agg_double(name, sketch_size).alias("sketch"),
        )
        for name in measures
    )
    quartiles = (
        F.when(
            F.col("n_values") > 0,
            F.kll_sketch_get_quantile_double("sketch", F.lit(fraction)),
        ).alias(name)
        for name, fraction in QUARTILES.items()
    )
    return (
        df.select(*by, *(F.col(name).cast("double") for name in measures))
        .groupBy(*by)
        .agg(F.array(*summaries).alias("summaries"))
        .select(*by, F.inline("summaries"))
        .select(*by, "measure_name", "n_values", "min_value", *quartiles, "max_value")
    )


def correlate(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each pair of measures over the rows where both are non-null.

    The correlation is null if either measure is constant on those rows. Each task emits one set of moments
    per column pair, regardless of the row count.
    """
    names = sorted(measures)
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    correlations_df = (
        df.select(F.array(*names).cast("array<double>").alias("measures"))
        .select("measures", F.posexplode("measures").alias("a", "x"))
        .filter(F.isnotnull("x"))
        .select(
            "a",
            "x",
            F.posexplode(F.slice("measures", F.col("a") + 2, len(names))).alias(
                "later", "y"
            ),
        )
        .filter(F.isnotnull("y"))
        .groupBy("a", (F.col("a") + F.col("later") + 1).alias("b"))
        .agg(
            F.count("*").alias("n_rows"),
            F.when(both_vary, pearson).alias("correlation"),
        )
    )
    grid_df = create_literal_df(
        df.sparkSession,
        ((*first, *second) for first, second in combinations(enumerate(names), 2)),
        "a int, measure_a string, b int, measure_b string",
    )
    return fill_missing_rows(correlations_df, grid_df, ["n_rows"]).drop("a", "b")


def screen_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's null count and rate, mean per class and correlation with ``churn``."""
    class_stats_df = (
        df.select("churn", posexplode_columns(features))
        .groupBy("position", "churn")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("value").alias("n"),
            F.avg("value").alias("mean"),
            (F.var_pop("value") * F.count("value")).alias("squares"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )

    def get_class_stat(label: int, stat_col: str) -> Column:
        return F.max(F.when(F.col("churn") == label, F.col(stat_col)))

    # With a binary label, the squared correlation is the between-class share of the total variance.
    mean_diff = get_class_stat(1, "mean") - get_class_stat(0, "mean")
    weight = F.try_divide(get_class_stat(1, "n"), F.sum("n")) * get_class_stat(0, "n")
    correlation = mean_diff * F.sqrt(
        F.try_divide(weight, F.sum("squares") + weight * mean_diff * mean_diff)
    )
    n_null = sum_or_zero(F.col("n_rows") - F.col("n"))
    summary_df = class_stats_df.groupBy("position").agg(
        n_null.alias("n_null"),
        (n_null / F.sum("n_rows")).alias("null_share"),
        get_class_stat(1, "mean").alias("mean_churned"),
        get_class_stat(0, "mean").alias("mean_retained"),
        F.when(F.min("low") < F.max("high"), correlation).alias("churn_correlation"),
    )
    return fill_missing_rows(
        summary_df,
        build_position_lookup(df.sparkSession, features, "feature"),
        ["n_null"],
    ).drop("position")
