"""Test the training, scoring and backtest jobs and their downstream queries, using models with only a few trees."""

import shutil
from collections import defaultdict
from datetime import date
from threading import Barrier

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.columns import MODEL_FEATURES
from holdfast.config import Campaign
from holdfast.jobs.tuning import build_candidate_grid, tune_and_store
from holdfast.models.learners import BoostedTrees
from holdfast.models.training_set import FeatureSet, TrainingSet
from holdfast.periods import Months
from holdfast.plans import features_sql, labelling_sql, modelling, streams
from holdfast.plans.stages import workspace_with_features
from holdfast.sources.model_store import model_name
from tests import brute_force
from tests.compare import assert_same_rows, run_sql
from tests.tables import Stopped

FAST_MODEL = BoostedTrees(trees=3, learning_rate=0.2, min_leaf_weight=1)
PANEL_SUBQUERY = f"({labelling_sql.LABELLED_PANEL})"


@pytest.fixture(scope="module")
def prepared(spark, small_dir):
    return workspace_with_features(spark, small_dir)


@pytest.fixture
def with_features(prepared, workspace):
    shutil.copytree(prepared.root.removeprefix("file:"), workspace.root)
    return workspace


def test_backtest_scores_every_row_of_every_split(spark, small_dir):
    scores_df = modelling.walk_forward_backtest(spark, small_dir, FAST_MODEL).where(
        "prob BETWEEN 0 AND 1"
    )
    expected = run_sql(
        small_dir,
        f"SELECT fold, split, n_rows, churners FROM ({features_sql.FORWARD_SPLIT})",
    )[1]
    assert_same_rows(
        scores_df.groupBy("fold", "split").agg(F.count("*"), F.sum("churn")), expected
    )


def test_loss_history_covers_training_months(spark, small_dir):
    (counts,) = run_sql(
        small_dir, f"SELECT count(*), sum(churn) FROM ({features_sql.TRAINING_MATRIX})"
    )[1]
    assert_same_rows(
        modelling.training_job(spark, small_dir, FAST_MODEL).drop("logloss"),
        [(n, *counts) for n in range(3)],
    )


def test_batch_and_streaming_scores_match(spark, awkward_dir):
    batch_df = modelling.scoring_job(spark, awkward_dir, FAST_MODEL).where(
        "y_pred BETWEEN 0 AND 1"
    )
    expected = run_sql(
        awkward_dir, f"SELECT account_id, month_period, churn FROM {PANEL_SUBQUERY}"
    )[1]
    assert_same_rows(batch_df.select("account_id", "month_period", "y"), expected)
    streamed_df = streams.stream_scoring(spark, awkward_dir, FAST_MODEL).drop(
        "model_name"
    )
    assert_same_rows(streamed_df, batch_df.select(streamed_df.columns))


def test_run_summary_covers_panel_months(spark, small_dir):
    summary_df = modelling.raw_to_scores_run(spark, small_dir, FAST_MODEL).where(
        "mean_score BETWEEN 0 AND 1"
    )
    expected_sql = f"""
        SELECT month_period, n_accounts, churners, month_period BETWEEN '2024-06-01' AND '2024-11-01', churners = 0
        FROM ({labelling_sql.MONTHLY_CHURN_RATE})
    """
    assert_same_rows(
        summary_df.select(*summary_df.columns[:4], F.isnull("roc_auc")),
        run_sql(small_dir, expected_sql)[1],
    )


def test_named_and_latest_models_score_latest_month(spark, small_dir):
    scores_df = modelling.score_with_named_model(spark, small_dir, FAST_MODEL)
    (latest_month_row,) = run_sql(
        small_dir,
        f"SELECT month_period, count(*) FROM {PANEL_SUBQUERY} GROUP BY 1 ORDER BY 1 DESC LIMIT 1",
    )[1]
    assert_same_rows(
        scores_df.groupBy("chosen_by", "model_name", "month_period").count(),
        [
            ("name", "20241201-000000_churn", *latest_month_row),
            ("latest", "20250101-000000_churn", *latest_month_row),
        ],
    )
    assert (
        scores_df.select("account_id", "y_pred").distinct().count()
        > latest_month_row[1]
    )


def test_model_versions_are_fitted_concurrently_on_large_tables(
    spark, small_dir, with_features, monkeypatch
):
    fit_barrier = Barrier(2, timeout=30)

    class BlockingLearner(BoostedTrees):
        def fit(self, training):
            fit_barrier.wait()
            raise Stopped("models")

    monkeypatch.setattr(TrainingSet, "n_tasks", 10**6)
    monkeypatch.setattr(modelling, "workspace_with_features", lambda *_: with_features)
    with pytest.raises(Stopped):
        modelling.score_with_named_model(spark, small_dir, BlockingLearner())


def test_horizon_decay_is_reported_by_scored_month(spark, small_dir, prepared):
    expected_sql = f"""
        SELECT month_period, date_diff('month', DATE '2023-09-01', month_period), count(*), sum(churn),
            avg(-ln(CASE WHEN churn = 1 THEN rate ELSE 1 - rate END))
        FROM (SELECT *, avg(churn) FILTER (period_int BETWEEN 202303 AND 202309) OVER () AS rate FROM {PANEL_SUBQUERY})
        WHERE period_int BETWEEN 202310 AND 202411
        GROUP BY month_period
    """
    decay_df = modelling.horizon_decay(spark, small_dir, FAST_MODEL)
    assert_same_rows(decay_df.drop("logloss"), run_sql(small_dir, expected_sql)[1])

    dataset = TrainingSet.of(prepared.features.read())
    scores_pdf = (
        FAST_MODEL.fit(dataset.during(Months(202303, 202309)))
        .score(dataset.rows)
        .toPandas()
    )
    for month, loss in decay_df.select("month_period", "logloss").collect():
        month_pdf = scores_pdf[scores_pdf.month_period == month]
        assert loss == pytest.approx(
            brute_force.log_loss(month_pdf.churn, month_pdf.prob)
        )


@pytest.mark.parametrize(
    ("query", "candidates"),
    [(modelling.compare_models, 3), (modelling.feature_ablation, 4)],
)
def test_candidate_metrics_match_their_own_predictions(
    spark, small_dir, query, candidates
):
    rows_by_candidate = defaultdict(list)
    for row in query(spark, small_dir, FAST_MODEL).collect():
        rows_by_candidate[row[0], row.roc_auc, row.average_precision].append(
            (row.account_id, row.churn, row.prob)
        )
    assert len(rows_by_candidate) == candidates
    holdout = run_sql(
        small_dir,
        f"SELECT account_id, churn FROM {PANEL_SUBQUERY} WHERE period_int = 202411",
    )[1]
    for (_, roc_auc, average_precision), predictions in rows_by_candidate.items():
        account_ids, labels, scores = zip(*predictions, strict=True)
        assert_same_rows(zip(account_ids, labels, strict=True), holdout)
        assert roc_auc == pytest.approx(brute_force.roc_auc(labels, scores))
        assert average_precision == pytest.approx(
            brute_force.average_precision(labels, scores)
        )


def test_each_ablation_is_fitted_on_its_own_features(spark, small_dir):
    feature_diffs = []

    class SpyLearner(BoostedTrees):
        def fit(self, training, features):
            feature_diffs.append(sorted(set(features) ^ set(MODEL_FEATURES)))
            return FAST_MODEL.fit(training, features)

    feature_counts_df = (
        modelling.feature_ablation(spark, small_dir, SpyLearner())
        .select("feature_set", "n_features")
        .distinct()
    )
    expected = {
        "all_time_features": 61,
        "with_tenure": 60,
        "standard": 59,
        "no_time_features": 58,
    }
    assert_same_rows(feature_counts_df, expected.items())
    assert sorted(feature_diffs) == [
        [],
        ["has_renewed"],
        ["months_since_last_contract", "tenure"],
        ["tenure"],
    ]


def test_feature_elimination_ends_with_no_dominant_feature(spark, medium_dir):
    *unbalanced_steps, last_step = steps = modelling.dominant_feature_elimination(
        spark, medium_dir
    ).collect()
    assert [step.n_features for step in steps] == list(range(61, 61 - len(steps), -1))
    assert [step.removed_feature for step in steps] == [
        None,
        *(step.top_feature for step in unbalanced_steps),
    ]
    assert all(
        step.top_gain_share > 0.1 and not step.is_balanced for step in unbalanced_steps
    )
    assert 0 < last_step.top_gain_share <= 0.1 and last_step.is_balanced


def test_reloaded_fold_models_reproduce_stored_scores_and_score_later_months(
    spark, small_dir
):
    replay_df = modelling.fold_model_replay(spark, small_dir, FAST_MODEL).where(
        "prob BETWEEN 0 AND 1"
    )
    expected_sql = f"""
        WITH folded AS (
            SELECT *, (date_diff('month', fold, strptime(period_int::VARCHAR, '%Y%m')) - 6) AS horizon
            FROM (
                SELECT *, unnest(generate_series(DATE '2023-03-01', DATE '2024-04-01', INTERVAL 1 MONTH))::DATE AS fold
                FROM ({features_sql.DROP_ACCOUNTS_WITH_NULLS})
            )
        )
        SELECT fold, account_id, period_int, horizon, 61,
            count(*) FILTER (horizon BETWEEN -6 AND 0) OVER (PARTITION BY fold), churn, if(horizon = 1, true, NULL)
        FROM folded QUALIFY horizon > 0 AND period_int <= 202411
    """
    matches_backtest = F.abs(F.col("prob") - F.col("backtest_prob")) < 1e-12
    assert_same_rows(
        replay_df.select(*replay_df.columns[:-2], matches_backtest),
        run_sql(small_dir, expected_sql)[1],
    )


def test_errors_list_unknown_features_and_settings():
    with pytest.raises(ValueError, match="no features named .'churn', 'tenur'"):
        FeatureSet(("tenur", "tenure", "churn"))
    with pytest.raises(ValueError, match="Unknown model settings .'width'"):
        build_candidate_grid({"depth": [2], "width": [3]})


def test_tuning_stores_only_refitted_best_model(with_features):
    features = FeatureSet(("tenure", "monthly_leads", "monthly_visits"))
    candidates = build_candidate_grid(
        {"learning_rate": [0.2, 0.001], "min_leaf_weight": [1], "trees": [3, 3]}
    )
    run = tune_and_store(with_features, candidates, features=features)
    trials = sorted(with_features.table(f"tuning/{run.model}").read().collect())
    scores_pdf = run.scores.toPandas()
    losses = [
        brute_force.log_loss(group.churn, group.prob)
        for _, group in scores_pdf.groupby("candidate")
    ]
    assert [trial.logloss for trial in trials] == pytest.approx(losses)
    assert losses[0] == losses[1] != losses[2] == losses[3]
    best_index = losses.index(min(losses))
    assert [(trial.learning_rate, trial.is_best) for trial in trials] == [
        (candidate.learning_rate, index == best_index)
        for index, candidate in enumerate(candidates)
    ]

    assert with_features.models.names() == [run.model]
    dataset = TrainingSet.of(with_features.features.read())
    refitted_model = candidates[best_index].fit(
        dataset.during(Months(202406, 202411)), features.names
    )
    assert_same_rows(
        with_features.models.load()[1].score(dataset.rows),
        refitted_model.score(dataset.rows),
    )


def test_every_tuning_candidate_scores_holdout_month(spark, small_dir):
    actual_df = modelling.model_tuning_job(
        spark, small_dir, {"trees": [2], **modelling.TUNED_SETTINGS}
    )
    ((n_rows,),) = run_sql(
        small_dir, f"SELECT count(*) FROM {PANEL_SUBQUERY} WHERE period_int = 202411"
    )[1]
    expected = [
        (1, 3, 0.01, n_rows),
        (2, 3, 0.05, n_rows),
        (3, 5, 0.01, n_rows),
        (4, 5, 0.05, n_rows),
    ]
    assert_same_rows(
        actual_df.groupBy("candidate", "max_depth", "learning_rate").count(), expected
    )


def test_contributions_sum_to_log_odds_for_latest_month(spark, awkward_dir):
    explanations_df = modelling.score_explanations(spark, awkward_dir, FAST_MODEL)
    residual = (
        F.sum("contribution")
        + F.col("base_value")
        - F.log(F.col("y_pred") / (1 - F.col("y_pred")))
    )
    totals_df = explanations_df.groupBy("account_id", "base_value", "y_pred").agg(
        F.count_distinct("feature"), residual
    )
    expected_sql = f"SELECT account_id, 59, 0::DOUBLE FROM {PANEL_SUBQUERY} QUALIFY period_int = max(period_int) OVER ()"
    assert_same_rows(
        totals_df.drop("base_value", "y_pred"), run_sql(awkward_dir, expected_sql)[1]
    )


def test_monthly_run_uses_most_profitable_validation_threshold(spark, small_dir):
    scores_pdf = modelling.monthly_retention_run(
        spark, small_dir, FAST_MODEL
    ).toPandas()
    assert sorted(set(scores_pdf.campaign_month)) == [
        date(2024, 11, 1),
        date(2024, 12, 1),
    ]
    for month, run_pdf in scores_pdf.groupby("campaign_month"):
        val_pdf, campaign_pdf = (
            run_pdf[run_pdf.split == "val"],
            run_pdf[run_pdf.split == "campaign"],
        )
        assert set(val_pdf.month_period) == {
            month.replace(month=month.month - 1)
        } and set(campaign_pdf.month_period) == {month}
        assert (
            val_pdf.y.notna().all()
            and campaign_pdf.y.isna().all()
            and not val_pdf.contact.any()
        )
        profits = [
            (700 * val_pdf.y - 100)[val_pdf.y_pred >= step * 0.01].sum()
            for step in range(101)
        ]
        assert set(run_pdf.threshold) == {np.argmax(profits) * 0.01}
        assert campaign_pdf.contact.equals(
            campaign_pdf.y_pred >= campaign_pdf.threshold
        )


def test_explanations_cover_every_feature(spark, awkward_dir):
    importance_df = modelling.feature_importance(spark, awkward_dir, FAST_MODEL)
    assert_same_rows(
        importance_df.agg(
            F.count_distinct("feature"), F.max("place"), F.sum("importance")
        ),
        [(59, 59, 1.0)],
    )
    assert (
        modelling.logistic_baseline(spark, awkward_dir)
        .where("abs(coefficient) < 10")
        .count()
        == 60
    )


@pytest.mark.parametrize(
    "name",
    [
        "walk_forward_backtest",
        "fold_model_replay",
        "train_validated",
        "model_tuning_job",
        "logistic_baseline",
        "dominant_feature_elimination",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert getattr(modelling, name)(spark, empty_dir).isEmpty()
