"""Evaluation report for a stored backtest."""

from __future__ import annotations

from pyspark.sql import functions as F

from holdfast.jobs.backtest import Backtest
from holdfast.operators import campaign, curves, ranking


def write_backtest_report(backtest: Backtest) -> list[str]:
    """Overwrite the tables in the backtest's ``report/`` directory and return their names."""
    scores = backtest.scores.read()
    losses = backtest.losses.read()
    sweep = backtest.sweep.read()
    report_tables = {
        "fold_metrics": ranking.fold_summary(scores),
        "baseline_metrics": ranking.constant_baselines(scores),
        "roc_curve": ranking.roc_points(scores, ranking.FOLD_SPLIT_KEYS),
        "pr_curve": ranking.precision_recall_points(scores, ranking.FOLD_SPLIT_KEYS),
        "score_histogram": ranking.compute_score_histogram(
            scores.filter(F.col("split") == "val")
        ),
        "learning_curve_band": curves.compute_loss_band(losses),
        "learning_curve_spread": curves.compute_loss_distribution(losses),
        "top_features": curves.get_top_features(backtest.gains.read()),
        "threshold_spread": campaign.spread_across_folds(sweep),
        "best_threshold": campaign.best_steps(sweep, ["fold"]),
    }
    backtest.workspace.replace_tables(f"{backtest.folder}/report", report_tables)
    return list(report_tables)
