"""Test ranking metrics and the distributed ordering operators they depend on."""

from itertools import accumulate
from random import Random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from holdfast.config import Campaign
from holdfast.operators import curves, ordering, ranking
from holdfast.operators.reshape import create_literal_df
from holdfast.plans.evaluation import approx_ranking_metrics
from holdfast.plans.evaluation_sql import FOLD_RANKING
from holdfast.sources.inputs import read_table
from tests import brute_force
from tests.compare import assert_same_rows, run_sql

pytestmark = pytest.mark.usefixtures("as_if_large")

SCORED_SCHEMA = "churn int, prob double"


@pytest.fixture
def six_scores(spark):
    rows = [
        (1, 0.9),
        (0, 0.8),
        (0, 0.7),
        (1, 0.6),
        (0, 0.6),
        (0, 0.2),
        (None, 0.95),
        (1, None),
    ]
    return create_literal_df(spark, rows, SCORED_SCHEMA)


def test_ranking_metrics_match_hand_computed_values(six_scores):
    assert_same_rows(
        ranking.compute_ranking_metrics(six_scores), [(6, 2, 0.6875, 0.7, 41 / 60)]
    )


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 1), st.sampled_from([0.0, 0.5, 1.0]) | st.floats(0, 1)
        ),
        min_size=5,
    )
)
def test_ranking_metrics_match_brute_force(spark, rows):
    labels, scores = zip(*rows, strict=True)
    actual = ranking.compute_ranking_metrics(
        create_literal_df(spark, rows, SCORED_SCHEMA)
    ).first()
    if len(set(labels)) == 1:
        assert (actual.roc_auc, actual.average_precision, actual.pr_auc) == (
            None,
            None,
            None,
        )
    else:
        assert actual.roc_auc == pytest.approx(brute_force.roc_auc(labels, scores))
        assert actual.average_precision == pytest.approx(
            brute_force.average_precision(labels, scores)
        )


def test_roc_auc_matches_mllib(spark, medium_dir):
    scores_df = read_table(spark, medium_dir, "past_fold_scores")
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="prob", labelCol="churn", numBins=0
    ).evaluate(scores_df)
    assert ranking.compute_ranking_metrics(scores_df).first().roc_auc == pytest.approx(
        expected, abs=1e-12
    )


@pytest.mark.parametrize(
    "tables", ["small_dir", "medium_dir", "awkward_dir", "empty_dir"]
)
def test_approximate_ranking_metrics_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected_dtypes, exact_rows = run_sql(data_dir, FOLD_RANKING)
    approx_df = approx_ranking_metrics(spark, data_dir)
    assert approx_df.dtypes == expected_dtypes
    for actual, expected in zip(
        sorted(approx_df.collect()), sorted(exact_rows), strict=True
    ):
        assert actual[:4] == expected[:4]
        assert actual[4:] == pytest.approx(expected[4:], abs=0.005)


def test_scores_clustered_in_one_bin_are_ranked_exactly(spark):
    clustered_rows = [(None, int(step >= 30), 0.3 + step * 1e-12) for step in range(40)]
    uniform_rows = [("spread", int(step < 10), step / 40) for step in range(40)]
    scores_df = create_literal_df(
        spark, clustered_rows + uniform_rows, f"run string, {SCORED_SCHEMA}"
    )
    actual_df = ranking.estimate_ranking_metrics(scores_df, ["run"])
    assert_same_rows(
        actual_df.select("run", "n_rows", "roc_auc"),
        [(None, 40, 1.0), ("spread", 40, 0.0)],
    )


def test_running_totals_accumulate_across_partitions(spark):
    rng = Random(1)
    groups = {
        name: [rng.randint(-5, 5) for _ in range(size)]
        for name, size in (("hot", 900), (None, 200), ("", 1))
    }
    rows = [
        (name, index, amount)
        for name, amounts in groups.items()
        for index, amount in enumerate(amounts)
    ]
    rng.shuffle(rows)
    actual_df = ordering.running_totals(
        create_literal_df(spark, rows, "g string, at int, n int"), ["g"], ["at"], ["n"]
    )
    expected = [
        (name, index, amounts[index], running_total, sum(amounts))
        for name, amounts in groups.items()
        for index, running_total in enumerate(accumulate(amounts))
    ]
    assert_same_rows(actual_df, expected)


def test_global_row_numbers_are_consecutive_with_many_tied_scores(spark):
    df = spark.range(1000).withColumn("score", (F.col("id") >= 990).cast("int"))
    numbered_df = ordering.add_global_row_number(df, [F.desc("score"), "id"])
    assert_same_rows(
        numbered_df.select("place", "id"),
        enumerate([*range(990, 1000), *range(990)], start=1),
    )


def test_unknown_split_raises_value_error(spark, small_dir):
    with pytest.raises(ValueError, match="split must be"):
        curves.normalise_losses(read_table(spark, small_dir, "past_losses"), "test")
