"""Learning curves and feature rankings from the losses and gains that backtests store.

Each fold is a calendar month, so aggregations across folds always run on small groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.statistics import small_group_quantiles

CURVE_KEYS = ("backtest_id", "fold", "split")
SPLITS = ("train", "eval")


def normalise_losses(losses: DataFrame, split: str | None = None) -> DataFrame:
    """Deduplicate losses and add ``norm_logloss``, the relative change from each curve's first non-null loss."""
    if split is not None:
        if split not in SPLITS:
            raise ValueError(f"split must be one of {SPLITS}, not {split!r}")
        losses = losses.filter(F.col("split") == split)
    baselines = (
        losses.filter(F.isnotnull("logloss"))
        .groupBy(*CURVE_KEYS)
        .agg(F.min_by("logloss", "n_trees").alias("start"))
    )
    return (
        losses.select(*CURVE_KEYS, "n_trees", "logloss")
        .distinct()
        .join(baselines, list(CURVE_KEYS), "left")
        .withColumn(
            "norm_logloss", F.try_divide(F.col("logloss") - F.col("start"), "start")
        )
        .drop("start")
    )


def compute_loss_band(losses: DataFrame, split: str = "eval") -> DataFrame:
    """Compute the mean and the 10th and 90th percentiles of normalised loss across folds for each tree count."""
    return (
        normalise_losses(losses, split)
        .filter(F.isnotnull("norm_logloss"))
        .groupBy("backtest_id", "n_trees")
        .agg(
            F.count("*").alias("n_folds"),
            F.avg("norm_logloss").alias("mean_loss"),
            *small_group_quantiles("norm_logloss", {"p10": 0.1, "p90": 0.9}),
        )
    )


def compute_loss_distribution(
    losses: DataFrame, first_trees: int = 40, tree_interval: int = 10
) -> DataFrame:
    """Compute the min, quartiles and max of normalised loss across folds, for the first trees and then at intervals."""
    is_sampled = (F.col("n_trees") < first_trees) | (
        F.col("n_trees") % tree_interval == 0
    )
    return (
        normalise_losses(losses)
        .filter(is_sampled & F.isnotnull("norm_logloss"))
        .groupBy("backtest_id", "split", "n_trees")
        .agg(
            F.count("*").alias("n_folds"),
            F.min("norm_logloss").alias("min_loss"),
            *small_group_quantiles("norm_logloss"),
            F.max("norm_logloss").alias("max_loss"),
        )
    )


def get_top_features(gains: DataFrame, n: int = 10) -> DataFrame:
    """Return each backtest's top ``n`` features, ranked by mean gain across the folds that used them."""
    # Sum in sorted order so that features with equal gains tie exactly, regardless of partitioning.
    total_gain = F.aggregate(
        F.sort_array("gains"), F.lit(0.0), lambda acc, gain: acc + gain
    )
    rank = F.row_number().over(
        Window.partitionBy("backtest_id").orderBy(F.desc("mean_importance"), "feature")
    )
    return (
        gains.filter(F.col("importance") != 0)
        .select("backtest_id", "fold", "feature", "importance")
        .distinct()
        .groupBy("backtest_id", "feature")
        .agg(F.count("*").alias("n_folds"), F.collect_list("importance").alias("gains"))
        .withColumn("mean_importance", total_gain / F.col("n_folds"))
        .select(
            "backtest_id", rank.alias("place"), "feature", "n_folds", "mean_importance"
        )
        .filter(F.col("place") <= n)
    )
