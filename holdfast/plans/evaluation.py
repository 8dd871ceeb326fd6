"""Queries that evaluate archived predictions and backtests, and estimate retention campaign profit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.jobs.exports import export_contact_list
from holdfast.operators import campaign, curves, ranking
from holdfast.sources.inputs import read_table
from holdfast.sources.workspace import Workspace


def _read_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "past_fold_scores")


def _read_validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_fold_scores(spark, data_dir).filter(F.col("split") == "val")


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC-AUC and average precision for each scoring run."""
    predictions = read_table(spark, data_dir, "past_predictions")
    return ranking.compute_ranking_metrics(
        predictions, ["model_name", "run_at"], "y", "y_pred"
    ).drop("pr_auc")


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss and calibration by model and scored month."""
    predictions = read_table(spark, data_dir, "past_predictions")
    return ranking.compute_calibration(
        predictions, ["model_name", "month_period"], "y", "y_pred"
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for each backtest fold and split."""
    return ranking.roc_points(
        _read_fold_scores(spark, data_dir), ranking.FOLD_SPLIT_KEYS
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full precision-recall curve for each backtest fold and split."""
    return ranking.precision_recall_points(
        _read_fold_scores(spark, data_dir), ranking.FOLD_SPLIT_KEYS
    )


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for a constant baseline that predicts the fold's training churn rate."""
    return ranking.constant_baselines(_read_fold_scores(spark, data_dir))


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and validation ROC-AUC and PR-AUC per fold, with their baselines."""
    return ranking.fold_summary(_read_fold_scores(spark, data_dir))


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC-AUC and average precision per fold and split to within 0.005, using binned scores."""
    return ranking.estimate_ranking_metrics(
        _read_fold_scores(spark, data_dir), ranking.FOLD_SPLIT_KEYS
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of validation probabilities with a bin width of 0.05."""
    return ranking.compute_score_histogram(_read_validation_scores(spark, data_dir))


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fit's loss after every tree, normalised to its initial loss so that folds are comparable."""
    return curves.normalise_losses(read_table(spark, data_dir, "past_losses"))


def learning_curve_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each backtest's mean normalised validation loss across folds, with a 10th to 90th percentile band."""
    return curves.compute_loss_band(read_table(spark, data_dir, "past_losses"))


def learning_curve_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise normalised training and validation loss across folds for the first 40 trees, then every tenth."""
    return curves.compute_loss_distribution(read_table(spark, data_dir, "past_losses"))


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each backtest's top ten features by mean gain across the folds that used them."""
    return curves.get_top_features(read_table(spark, data_dir, "past_gains"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention campaign profit and ROI at 101 thresholds for each validation fold."""
    return campaign.sweep_thresholds(_read_validation_scores(spark, data_dir), ["fold"])


def threshold_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distribution of profit and ROI across validation folds at thresholds from 0 to 0.36."""
    return campaign.spread_across_folds(threshold_sweep(spark, data_dir))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest-ROI threshold and the highest-profit threshold for each validation fold."""
    return campaign.best_steps(threshold_sweep(spark, data_dir), ["fold"])


def lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gain and lift by score decile per validation fold, for fixed-size campaigns."""
    return ranking.cumulative_lift(_read_validation_scores(spark, data_dir), ["fold"])


def retention_campaign_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the contact list for the latest run's most recent month, at the most profitable threshold."""
    predictions, accounts = (
        read_table(spark, data_dir, table) for table in ("past_predictions", "accounts")
    )
    return export_contact_list(
        predictions, accounts, Workspace.scratch(spark), require_outcomes=False
    )
