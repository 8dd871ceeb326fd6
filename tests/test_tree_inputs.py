"""Tests that boosted trees read only their split features and match the built-in Spark ML pipeline."""

import math
import sys

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array

from holdfast.models.learners import BoostedTrees
from holdfast.models.training_set import TrainingSet
from tests import brute_force

EDGE_CASE_VALUES = [
    None,
    math.nan,
    -math.inf,
    -sys.float_info.max,
    -1.0,
    -0.0,
    0.0,
    0.5,
    1.0,
    2.0,
    math.inf,
]


@pytest.fixture(scope="module")
def model(spark):
    train_df = spark.range(0, 2000, 1, 1).selectExpr(
        *(
            "id AS account_id",
            "202401 AS period_int",
            "7D AS same",
            "double(nullif(id % 5, 4) - 1) AS value",
        ),
        "int(rand(1) < 0.1 + 0.2 * (id % 5)) AS churn",
    )
    return BoostedTrees(trees=3, learning_rate=0.5).fit(
        TrainingSet.of(train_df), ["same", "value"]
    )


@pytest.fixture
def expected(spark, model, monkeypatch):
    """Return edge-case rows scored by the pipeline, and fail the test on any later VectorAssembler transform."""
    rows = [(i % 2, 7.0, value) for i, value in enumerate(EDGE_CASE_VALUES)]
    df = spark.createDataFrame(rows, "churn int, same double, value double")
    pipeline_score = vector_to_array("corrected_probability")[1].alias("own")
    scored_df = model.pipeline.transform(df).select(*df.columns, pipeline_score)
    monkeypatch.setattr(
        VectorAssembler,
        "_transform",
        lambda *_: pytest.fail("All features were encoded"),
    )
    return scored_df


def test_log_loss_matches_pipeline_on_edge_cases(model, expected):
    labels, scores = zip(*expected.select("churn", "own").collect(), strict=True)
    assert len(set(scores)) == 5
    assert model.loss_per_tree(expected)[-1] == pytest.approx(
        brute_force.log_loss(labels, scores), abs=1e-12
    )


def test_scores_match_pipeline_on_edge_cases(model, expected):
    actual_scores, pipeline_scores = zip(
        *model.score(expected).select("prob", "own").collect(), strict=True
    )
    assert actual_scores == pytest.approx(pipeline_scores, abs=1e-12)
