"""Queries that train, score and compare churn models, starting from the raw tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.columns import CONTRACT_AGES, MODEL_FEATURES
from holdfast.config import (
    BACKTEST_FOLDS,
    BACKTEST_MONTHS,
    HOLDOUT_FOLD,
    TRAINING_MONTHS,
)
from holdfast.functions.dates import to_period
from holdfast.jobs.backtest import BACKTEST_LEARNER, Backtest
from holdfast.jobs.end_to_end import run_stages
from holdfast.jobs.exports import read_predictions
from holdfast.jobs.monitoring import explain_month
from holdfast.jobs.monthly import run_month
from holdfast.jobs.scoring import predict, score_and_export
from holdfast.jobs.training import train_and_store, training_notes
from holdfast.jobs.tuning import build_candidate_grid, tune_and_store
from holdfast.models import experiments
from holdfast.models.learners import BoostedTrees, Learner, Logistic, RandomForest
from holdfast.models.training_set import FeatureSet, TrainingSet
from holdfast.operators.ranking import compute_calibration, compute_ranking_metrics
from holdfast.operators.reshape import create_literal_df, union_by_name
from holdfast.operators.splits import in_months
from holdfast.periods import Months
from holdfast.plans.stages import derive_features, workspace_with_features
from holdfast.sources.model_store import model_name
from holdfast.sources.scratch import checkpoint_df
from holdfast.sources.workspace import Workspace

HOLDOUT_MONTHS = Months(HOLDOUT_FOLD.start, HOLDOUT_FOLD.val.last)
TUNED_SETTINGS = {"depth": (3, 5), "learning_rate": (0.01, 0.05)}


def _build_training_set(
    spark: SparkSession, data_dir: str, months: Months
) -> TrainingSet:
    return TrainingSet.of(
        checkpoint_df(derive_features(spark, data_dir).filter(in_months(months)))
    )


def training_job(
    spark: SparkSession, data_dir: str, learner: BoostedTrees = BoostedTrees()
) -> DataFrame:
    """Fit and store the boosted churn model on the training months, and return its loss after each tree."""
    return train_and_store(
        workspace_with_features(spark, data_dir), learner=learner
    ).loss_history()


def scoring_job(
    spark: SparkSession,
    data_dir: str,
    learner: Learner = BoostedTrees(),
    work_dir: str | None = None,
) -> DataFrame:
    """Score every account month with the latest stored model, export the predictions and return them.

    A model is trained first unless the workspace in ``work_dir`` already has one.
    """
    workspace = workspace_with_features(spark, data_dir, work_dir)
    if not workspace.models.names():
        train_and_store(workspace, learner=learner)
    return score_and_export(workspace).predictions


def raw_to_scores_run(
    spark: SparkSession, data_dir: str, learner: Learner = BoostedTrees()
) -> DataFrame:
    """Resume a run that stopped after its feature stage, and summarise the exported predictions by month."""
    workspace = workspace_with_features(spark, data_dir)
    run_stages(data_dir, workspace, learner=learner)
    # Checkpoint because both metrics read the predictions, and parsing the CSV costs more than either metric.
    predictions = checkpoint_df(
        read_predictions(workspace).select("month_period", "y", "y_pred")
    )
    group_cols = ["month_period"]
    mean_scores = compute_calibration(predictions, group_cols, "y", "y_pred").select(
        "month_period", "mean_score"
    )
    return (
        compute_ranking_metrics(predictions, group_cols, "y", "y_pred")
        .join(mean_scores, group_cols)
        .select(
            "month_period",
            F.col("n_rows").alias("n_accounts"),
            "churners",
            to_period("month_period").isin(list(TRAINING_MONTHS)).alias("in_training"),
            "mean_score",
            "roc_auc",
        )
    )


def score_with_named_model(
    spark: SparkSession, data_dir: str, learner: Learner = BoostedTrees()
) -> DataFrame:
    """Store two monthly model versions and score the latest month with both, loading the older one by name."""
    workspace = workspace_with_features(spark, data_dir)
    newer_name = model_name(datetime(2025, 1, 1))
    older_name = model_name(datetime(2024, 12, 1))
    training_windows = {
        newer_name: Months.ending(202411, 6),
        older_name: Months.ending(202410, 6),
    }
    dataset = TrainingSet.of(workspace.features.read())
    models = dataset.run_fits(
        learner.fit,
        list(map(dataset.during, training_windows.values())),
        learner.fits_at_once,
    )
    for (name, months), model in zip(training_windows.items(), models, strict=True):
        workspace.models.save(name, model, training_notes(workspace, months, learner))

    unlabelled = dataset.rows.filter(F.col("period_int") == max(dataset.counts)).drop(
        "churn"
    )
    return union_by_name(
        predict(unlabelled, *workspace.models.load(name)).select(
            F.lit(chosen_by).alias("chosen_by"), "*"
        )
        for chosen_by, name in (("name", older_name), ("latest", None))
    )


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, learner: BoostedTrees = BACKTEST_LEARNER
) -> DataFrame:
    """Refit the model for each of the 14 monthly folds and return its scores on both splits."""
    backtest = Backtest(workspace_with_features(spark, data_dir))
    backtest.run(learner=learner)
    return backtest.scores.read().select(
        "fold", "account_id", "period_int", "split", "churn", "prob"
    )


def horizon_decay(
    spark: SparkSession, data_dir: str, learner: Learner = BoostedTrees(trees=300)
) -> DataFrame:
    """Measure decay of the first fold's model as its log loss in each of the 14 months after training."""
    dataset = _build_training_set(spark, data_dir, BACKTEST_MONTHS)
    return experiments.loss_by_horizon(
        dataset, BACKTEST_FOLDS[0].train, len(BACKTEST_FOLDS), learner
    )


def train_validated(
    spark: SparkSession, data_dir: str, learner: BoostedTrees = BoostedTrees(trees=300)
) -> DataFrame:
    """Return the training and holdout loss after each tree, with early stopping on the holdout month."""
    return experiments.validate_boosting(
        _build_training_set(spark, data_dir, HOLDOUT_MONTHS), HOLDOUT_FOLD, learner
    )


def feature_importance(
    spark: SparkSession, data_dir: str, learner: Learner = BoostedTrees()
) -> DataFrame:
    """Rank the churn model's 59 features by their share of the total split gain."""
    model = learner.fit(_build_training_set(spark, data_dir, TRAINING_MONTHS))
    ranked_features = (
        (rank, *gain) for rank, gain in enumerate(model.split_gains(), start=1)
    )
    return create_literal_df(
        spark,
        ranked_features,
        "place int, feature string, n_splits int, importance double, mean_gain double",
    )


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic baseline's intercept and standardised coefficients, or no rows if a class is missing."""
    training_set = _build_training_set(spark, data_dir, TRAINING_MONTHS)
    coefficients = (
        Logistic().fit(training_set).coefficients()
        if training_set.has_both_outcomes
        else {}
    )
    return create_literal_df(
        spark, coefficients.items(), "term string, coefficient double"
    )


def compare_models(
    spark: SparkSession, data_dir: str, boosted: BoostedTrees = BoostedTrees()
) -> DataFrame:
    """Compare holdout scores and ranking metrics for logistic regression, a random forest and boosted trees."""
    learners = {
        "boosted_trees": boosted,
        "random_forest": RandomForest(),
        "logistic_regression": Logistic(),
    }
    candidates = {kind: (learner, MODEL_FEATURES) for kind, learner in learners.items()}
    scores = experiments.score_candidates(
        _build_training_set(spark, data_dir, HOLDOUT_MONTHS), HOLDOUT_FOLD, candidates
    )
    return scores.withColumnRenamed("candidate", "model_kind").drop("n_features")


def feature_ablation(
    spark: SparkSession, data_dir: str, learner: Learner = BACKTEST_LEARNER
) -> DataFrame:
    """Compare holdout scores and ranking metrics as contract age, tenure and the renewal flag are dropped in turn."""
    candidates = {
        name: (learner, features) for name, features in experiments.ABLATIONS.items()
    }
    scores = experiments.score_candidates(
        _build_training_set(spark, data_dir, HOLDOUT_MONTHS), HOLDOUT_FOLD, candidates
    )
    return scores.withColumnRenamed("candidate", "feature_set")


def dominant_feature_elimination(
    spark: SparkSession, data_dir: str, learner: Learner = BoostedTrees()
) -> DataFrame:
    """Drop the feature that dominates the split gain and refit until none does, reporting the effect on loss."""
    dataset = _build_training_set(spark, data_dir, HOLDOUT_MONTHS)
    return experiments.eliminate_dominant_features(dataset, HOLDOUT_FOLD, learner)


def model_tuning_job(
    spark: SparkSession,
    data_dir: str,
    values: Mapping[str, Sequence[float]] = TUNED_SETTINGS,
) -> DataFrame:
    """Grid-search depth and learning rate on the holdout month, store the best model and return all trial scores."""
    tuning_run = tune_and_store(
        workspace_with_features(spark, data_dir), build_candidate_grid(values)
    )
    # Broadcast the trials table, which has only one row per candidate.
    scores = tuning_run.scores.join(
        F.broadcast(tuning_run.trials), "candidate"
    ).withColumnRenamed("depth", "max_depth")
    return scores.select(
        "candidate",
        "account_id",
        "max_depth",
        "learning_rate",
        "churn",
        "prob",
        "logloss",
        "is_best",
    )


def fold_model_replay(
    spark: SparkSession, data_dir: str, learner: BoostedTrees = BACKTEST_LEARNER
) -> DataFrame:
    """Backtest with the contract ages as features, then score all later months with each fold's reloaded model."""
    backtest = Backtest(workspace_with_features(spark, data_dir))
    backtest.run(
        learner=learner,
        features=FeatureSet((*MODEL_FEATURES, *CONTRACT_AGES), complete_accounts=True),
    )
    return backtest.replay()


def score_explanations(
    spark: SparkSession, data_dir: str, learner: BoostedTrees = BoostedTrees()
) -> DataFrame:
    """Decompose each account's score for the latest month into log-odds contributions from the 59 features."""
    dataset = TrainingSet.of(workspace_with_features(spark, data_dir).features.read())
    return explain_month(
        dataset.rows, learner.fit(dataset.during(TRAINING_MONTHS)), max(dataset.counts)
    )


def monthly_retention_run(
    spark: SparkSession,
    data_dir: str,
    learner: Learner = BoostedTrees(),
    earlier: datetime = datetime(2024, 12, 10),
) -> DataFrame:
    """Run the monthly job as of ``earlier``, then on all data, and return the stored scores and contacts."""
    workspace = Workspace.scratch(spark)
    for as_of in (earlier, None):
        run_month(data_dir, workspace, learner=learner, as_of=as_of)
    return workspace.campaign_scores.read()
