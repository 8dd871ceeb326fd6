"""Test that computations shared across boosted trees are not repeated."""

import math
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from holdfast.models import leaves
from tests import brute_force


def make_stump_leaves(tree, left, right, left_fraction=0.5):
    """Return the leaves of a tree that splits input 0 at 0.5, with ``left_fraction`` of the training weight on the left."""
    sides = (left, (-math.inf, 0.5, left_fraction)), (
        right,
        (0.5, math.inf, 1 - left_fraction),
    )
    return [
        leaves.Leaf(tree, log_odds, [0], *np.reshape(side, (3, 1, 1)))
        for log_odds, side in sides
    ]


def test_repeated_split_is_deduplicated_and_applied_to_every_tree(spark):
    model_leaves = make_stump_leaves(0, -1.0, 2.0) + make_stump_leaves(1, 0.5, -3.0)
    assert leaves.distinct_conditions(model_leaves) == (
        [(0, -math.inf, 0.5), (0, 0.5, math.inf)],
        [[0], [1], [0], [1]],
    )
    df = spark.range(2).selectExpr("int(id) AS churn", "array(double(id)) AS inputs")
    scores = 1 / (1 + np.exp(-np.array([[-0.75, 2.25], [-0.25, -0.75]])))
    assert leaves.staged_losses(df, model_leaves, 0.25) == pytest.approx(
        [brute_force.log_loss([0, 1], p) for p in scores]
    )


@pytest.mark.parametrize("n_rows", [1, 100])
def test_shapley_values_are_integrated_per_combination_not_per_row(monkeypatch, n_rows):
    widths, original_einsum = [], np.einsum

    def spy_einsum(subscripts, weights, operand):
        widths.append(operand.shape[-1])
        return original_einsum(subscripts, weights, operand)

    monkeypatch.setattr(np, "einsum", spy_einsum)
    monkeypatch.setattr(leaves.F, "arrow_udf", lambda _: lambda func: func)
    actual = leaves.shapley_values(
        pa.array([[row % 2, 7.0] for row in range(n_rows)]),
        make_stump_leaves(0, -1.0, 3.0, 0.25),
    )
    assert np.allclose(
        actual.to_pylist(), [[1.0 if row % 2 else -3.0, 0.0] for row in range(n_rows)]
    )
    assert widths == [min(n_rows, 2)] * 2


def test_bucket_conditions_avoid_pairwise_value_edge_comparison():
    edges = np.arange(1000.0)
    values = np.arange(-2, 1002, 0.25)
    bounds = [-math.inf, 0.5, 1.0, 499.5, 999.5, 1000.5, math.inf]
    conditions = [(0, low, high) for low, high in combinations(bounds, 2)]
    evaluate = leaves._make_condition_evaluator(conditions, [edges.tolist()])
    arrays = pa.array(values[:, None].tolist())
    tracemalloc.start()
    try:
        condition_masks, (_, peak_bytes) = (
            evaluate(arrays),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    buckets = np.searchsorted(edges, values, "right")
    assert np.array_equal(
        condition_masks,
        [(buckets > low) & (buckets <= high) for _, low, high in conditions],
    )
    assert peak_bytes < len(edges) * len(values) / 4
