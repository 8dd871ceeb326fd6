"""Tests for the feature encoder applied to every row during scoring."""

import pytest

from holdfast.models.learners import BoostedTrees
from holdfast.models.training_set import TrainingSet

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


@pytest.mark.parametrize(("chosen", "expected"), [(None, "8000"), ("65535", "65535")])
def test_scoring_sets_huge_method_limit_unless_already_configured(
    spark, configure, chosen, expected
):
    df = spark.range(0, 20, 1, 1).selectExpr(
        "id AS account_id", "202401 AS period_int", "int(id % 2) AS churn", "id"
    )
    model = BoostedTrees(trees=1, learning_rate=1).fit(TrainingSet.of(df), ["id"])
    configure({HUGE_METHOD_LIMIT_KEY: expected})
    if chosen is None:
        spark.conf.unset(HUGE_METHOD_LIMIT_KEY)
    assert model.score(df).filter("prob BETWEEN 0 AND 1").count() == 20
    assert spark.conf.get(HUGE_METHOD_LIMIT_KEY) == expected
