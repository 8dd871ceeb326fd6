"""Tests that model fits reuse the encoded training data."""

from holdfast.models.training_set import TrainingSet


def test_vectors_are_rebuilt_only_when_feature_list_differs(spark):
    df = spark.range(0, 2, 1, 1).selectExpr(
        "id AS account_id",
        "202401 AS period_int",
        "int(id) AS churn",
        "id AS rising",
        "-id AS falling",
    )
    training_set = TrainingSet.of(df)
    full_df, swapped_df = (
        training_set.in_buckets(cols)[1]
        for cols in (["rising", "falling"], ["falling", "rising"])
    )
    assert [list(row.features) for row in full_df.collect()] == [[1, 2], [2, 1]]
    assert [list(row.features) for row in swapped_df.collect()] == [[2, 1], [1, 2]]
    assert "UDF" not in full_df._jdf.queryExecution().optimizedPlan().toString()
    assert not full_df.schema["features"].metadata
