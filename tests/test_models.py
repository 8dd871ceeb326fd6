"""Test model fitting on held-out months and against reference implementations."""

import json
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.columns import MODEL_FEATURES
from holdfast.config import TRAINING_MONTHS
from holdfast.models.encoding import compute_bucket_edges
from holdfast.models.learners import BoostedTrees, Logistic, RandomForest
from holdfast.models.training_set import MonthCount, TrainingSet
from holdfast.operators.splits import in_months
from holdfast.periods import Fold, Months
from holdfast.plans.stages import derive_features
from holdfast.sources.scratch import checkpoint_df
from tests import brute_force
from tests.compare import assert_same_rows

FAST_MODEL = BoostedTrees(trees=4, learning_rate=0.2)
NO_SPLIT_MODEL = replace(FAST_MODEL, trees=2, min_leaf_weight=10**6)
FOLD = Fold(202401, training_months=3)


@pytest.fixture(scope="module")
def sample(spark, medium_dir):
    return TrainingSet.of(checkpoint_df(derive_features(spark, medium_dir)))


def generate_churn_df(spark, n_rows, churn_prob_expr, **features):
    """Return a synthetic four-month ``TrainingSet`` with churn probability given by ``churn_prob_expr``."""
    df = spark.range(0, n_rows, 1, 2).selectExpr(
        "id AS account_id", "int(202401 + id % 4) AS period_int"
    )
    for name, column in features.items():
        df = df.withColumn(name, column)
    return TrainingSet.of(
        checkpoint_df(
            df.withColumn("churn", (F.rand(60) < F.expr(churn_prob_expr)).cast("int"))
        )
    )


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic data in which ``strong`` is the main predictor of churn.

    A null ``absent`` and a high ``weak`` have equal, smaller effects; ``noise`` has no effect.
    """
    churn_prob_expr = "0.02 + 0.5 * int(strong > 0.5) + 0.2 * int(weak > 0.5) + 0.2 * int(absent IS NULL)"
    nullable_feature = F.when(F.rand(30) < 0.5, F.randn(40))
    return generate_churn_df(
        spark,
        8000,
        churn_prob_expr,
        strong=F.rand(10),
        weak=F.rand(20),
        absent=nullable_feature,
        noise=F.rand(50),
    )


SYNTHETIC_FEATURES = ["noise", "absent", "weak", "strong"]


def outcomes(model, df):
    return np.array(model.score(df).select("churn", "prob").collect()).T


def test_default_model_reduces_loss_is_calibrated_and_generalises(sample):
    training = sample.during(TRAINING_MONTHS)
    model = BoostedTrees().fit(training)
    assert model.classifier.getNumTrees == 150
    assert max(tree.depth for tree in model.classifier.trees) == 3

    labels, scores = outcomes(model, training.rows)
    losses = model.loss_per_tree(training.rows)
    assert losses[-1] == pytest.approx(brute_force.log_loss(labels, scores))
    assert losses[-1] < min(
        losses[0], 0.98 * brute_force.log_loss(labels, training.churn_rate)
    )
    assert 0.75 < scores.mean() / training.churn_rate < 1.25
    assert (
        brute_force.roc_auc(
            *outcomes(model, sample.rows.filter(~in_months(TRAINING_MONTHS)))
        )
        > 0.6
    )


@pytest.mark.parametrize(
    "learner", [RandomForest(), Logistic()], ids=["forest", "logistic"]
)
def test_alternative_learners_rank_rare_churn_in_holdout_months(sample, learner):
    model = learner.fit(sample.during(TRAINING_MONTHS))
    labels, scores = outcomes(model, sample.rows.filter(~in_months(TRAINING_MONTHS)))
    assert 0 <= scores.min() < scores.max() <= 1
    assert brute_force.roc_auc(labels, scores) > 0.6


def test_logistic_coefficients_minimise_regularised_loss(sample):
    degenerate_columns = {
        "monthly_oro_ads": F.lit(0.1),
        "monthly_plata_ads": F.lit(None).cast("double"),
    }
    training = TrainingSet.of(
        sample.during(TRAINING_MONTHS).rows.withColumns(degenerate_columns)
    )
    coefficients = Logistic().fit(training).coefficients()
    assert [coefficients.pop(name) for name in degenerate_columns] == [0, 0]

    matrix = np.array(
        training.rows.select("churn", *list(coefficients)[1:]).collect(), dtype=float
    )
    labels, values = matrix[:, 0], matrix[:, 1:]
    design = np.c_[
        np.ones(len(labels)),
        np.nan_to_num((values - np.nanmean(values, 0)) / np.nanstd(values, 0, ddof=1)),
    ]
    weights = np.zeros(len(coefficients))
    ridge = np.diag([0] + [0.01 * len(labels)] * values.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-design @ weights))
        weights -= np.linalg.solve(
            design.T * (p * (1 - p)) @ design + ridge,
            design.T @ (p - labels) + ridge @ weights,
        )
    assert list(coefficients.values()) == pytest.approx(weights, abs=1e-4)


def test_split_gains_identify_predictive_features_including_missingness(planted):
    gains = FAST_MODEL.fit(planted, SYNTHETIC_FEATURES).split_gains()
    assert (gains[0].feature, gains[-1].feature) == ("strong", "noise")
    assert min(gain.total_gain for gain in gains[:3]) > 0.05
    assert sum(gain.n_splits * gain.mean_gain for gain in gains) == pytest.approx(1)


def test_refit_on_feature_subset_reuses_encoding_and_matches_fresh_fit(
    planted, monkeypatch
):
    feature_subset = ["strong", "absent"]
    shared_dataset = TrainingSet(planted.rows, planted.counts)
    encoding_calls = []
    fresh_model = FAST_MODEL.fit(
        TrainingSet(planted.rows, planted.counts), feature_subset
    )
    original_in_fixed_order = TrainingSet.in_fixed_order

    def spy_in_fixed_order(training, features):
        encoding_calls.append(list(features))
        return original_in_fixed_order(training, features)

    monkeypatch.setattr(TrainingSet, "in_fixed_order", spy_in_fixed_order)
    FAST_MODEL.fit(shared_dataset, SYNTHETIC_FEATURES)
    assert_same_rows(
        FAST_MODEL.fit(shared_dataset, feature_subset).score(planted.rows),
        fresh_model.score(planted.rows),
    )
    assert encoding_calls == [SYNTHETIC_FEATURES]


@pytest.mark.parametrize("condition", ["churn = 0", "churn = 1", "account_id = 0"])
def test_boosting_handles_single_class_or_single_row(planted, condition):
    model = FAST_MODEL.fit(
        TrainingSet.of(planted.rows.filter(condition)), SYNTHETIC_FEATURES
    )
    scores = outcomes(model, planted.rows)[1]
    assert 0 <= scores.min() <= scores.max() <= 1


@pytest.mark.parametrize(
    ("n_rows", "n_tasks"), [(10, 1), (60_000, 2), (2_000_000, 14), (10**10, 20_000)]
)
def test_task_count_scales_with_row_count(planted, n_rows, n_tasks):
    dataset = TrainingSet(
        planted.rows, {202401: MonthCount(n_rows, 0), 202402: MonthCount(10**12, 0)}
    )
    assert dataset.during(Months(202401, 202401)).n_tasks == n_tasks


def test_fit_is_deterministic_across_core_counts(spark, tmp_path):
    generate_churn_df(
        spark, 90_000, "0.02 + 0.1 * a * b", a=F.rand(1), b=F.rand(7)
    ).rows.write.parquet(f"{tmp_path}/rows")
    command = [sys.executable, "-m", "tests.fit_alone", f"{tmp_path}/rows"]
    repo_root = Path(__file__).parents[1]
    processes = [
        subprocess.Popen([*command, cores], cwd=repo_root, stdout=subprocess.PIPE)
        for cores in "28"
    ]
    two_core_scores, eight_core_scores = (
        json.loads(process.communicate(timeout=300)[0]) for process in processes
    )
    assert len(two_core_scores) == 90_000 and len(set(two_core_scores)) > 10
    assert np.allclose(two_core_scores, eight_core_scores, rtol=0, atol=1e-12)


def test_model_is_calibrated_under_extreme_class_imbalance(spark):
    dataset = generate_churn_df(
        spark,
        100_000,
        "0.001 + 0.004 * int(cause > 0.75)",
        cause=F.rand(1),
        noise=F.rand(7),
    )
    labels, scores = outcomes(
        BoostedTrees().fit(dataset, ["cause", "noise"]), dataset.rows
    )
    assert labels.mean() == pytest.approx(0.002, rel=0.2)
    assert 0.75 < scores.mean() / labels.mean() < 1.25


def test_rare_predictive_nulls_do_not_inflate_scores_of_low_values(spark):
    dataset = generate_churn_df(
        spark,
        60_000,
        "if(value IS NULL, 0.8, 0.03)",
        value=F.when(F.rand(1) > 0.01, F.rand(7)),
    )
    scores_df = (
        BoostedTrees(trees=20, learning_rate=0.1)
        .fit(dataset, ["value"])
        .score(dataset.rows)
    )
    mean_null_score, max_low_value_score = scores_df.selectExpr(
        "avg(if(value IS NULL, prob, NULL))", "max(if(value < 0.02, prob, 0))"
    ).first()
    assert mean_null_score == pytest.approx(0.8, abs=0.07)
    assert max_low_value_score < 0.05


def test_bucket_edges_separate_rare_values_and_ignore_row_order(spark):
    df = spark.range(1000).selectExpr(
        "id - 500 AS spread", "int(id > 0) AS flag", "7 AS same", "int(NULL) AS none"
    )
    expected = [[-250, 0, 250], [1], [], []]
    assert (
        compute_bucket_edges(df, df.columns, 4)
        == compute_bucket_edges(df.repartition(3), df.columns, 4)
        == expected
    )


def test_contributions_match_brute_force_shapley_values(planted):
    learner = replace(FAST_MODEL, trees=3, depth=5, min_leaf_weight=1, row_sample=1)
    model = learner.fit(planted, SYNTHETIC_FEATURES)
    sample_df = planted.rows.filter("account_id < 6")
    training_rows = (
        model.encoder.transform(planted.rows)
        .orderBy("account_id")
        .select("features", "churn")
        .collect()
    )
    inputs = np.array([row.features.toArray() for row in training_rows])
    weights = np.where(
        [row.churn for row in training_rows], learner.churner_weight(planted), 1
    )
    trees = [
        brute_force.parse_tree(tree.toDebugString) for tree in model.classifier.trees
    ]

    def compute_log_odds(known_features):
        margins = [
            brute_force.expected_output(tree, known_features, inputs, weights)
            for tree in trees
        ]
        return 2 * np.dot(model.classifier.treeWeights, margins) - np.log(
            learner.churner_weight(planted)
        )

    explanations = model.explain(sample_df, ["account_id"]).collect()
    for row in sample_df.collect():
        account_rows = [
            entry for entry in explanations if entry.account_id == row.account_id
        ]
        assert [(entry.feature, entry.feature_value) for entry in account_rows] == [
            (name, row[name]) for name in SYNTHETIC_FEATURES
        ]
        contributions = [entry.contribution for entry in account_rows]
        assert contributions == pytest.approx(
            brute_force.shapley_values(compute_log_odds, inputs[row.account_id]),
            abs=1e-9,
        )
        assert account_rows[0].base_value == pytest.approx(compute_log_odds({}))
        assert account_rows[0].base_value + sum(contributions) == pytest.approx(
            np.log(account_rows[0].prob / (1 - account_rows[0].prob))
        )


def test_model_without_splits_has_zero_contributions(planted):
    model = NO_SPLIT_MODEL.fit(planted, SYNTHETIC_FEATURES)
    assert_same_rows(
        model.explain(planted.rows, []).select("contribution").distinct(), [[0.0]]
    )
    assert model.loss_per_tree(planted.rows)[-1] == pytest.approx(
        brute_force.log_loss(*outcomes(model, planted.rows))
    )
