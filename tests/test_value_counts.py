"""Tests for map-side value counts and the exact bucket edges derived from them."""

import math

import numpy as np
import pytest

from holdfast.models.encoding import compute_bucket_edges
from holdfast.operators import value_counts
from holdfast.operators.monitoring import compute_psi
from holdfast.periods import Months
from tests.compare import assert_same_rows


@pytest.fixture
def executed_plans(spark, monkeypatch):
    """Capture the optimized plan of each DataFrame collected or checkpointed during the test."""
    plans, df_class = [], type(spark.range(0))

    def capture_plan(action):
        def wrapper(df):
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
            return action(df)

        return wrapper

    for name in ("collect", "checkpoint"):
        monkeypatch.setattr(df_class, name, capture_plan(getattr(df_class, name)))
    return plans


def test_counts_accumulate_across_chunks_and_exclude_missing_values(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(value_counts, "VALUES_PER_CHUNK", 20)
    mixed_expr = "array(NULL, double('nan'), -1.5D, 2.25D, 2.5D)[int(id % 5)] AS mixed"
    df = spark.range(0, 100, 1, 2).selectExpr("int(NULL) AS none", mixed_expr)

    def sum_partial_counts(**options):
        counts_df = value_counts.partial_value_counts(df, df.columns, **options)
        return counts_df.groupBy("position", "value").sum("copies")

    assert_same_rows(
        sum_partial_counts(is_wanted=lambda _, values: values > 0),
        [(1, 2.25, 20), (1, 2.5, 20)],
    )
    assert_same_rows(
        sum_partial_counts(cell_of=np.floor), [(1, -1.5, 20), (1, 2.25, 40)]
    )


@pytest.mark.parametrize(("most_held", "n_counts"), [(5, 5), (4, 50)])
def test_task_emits_each_value_once_unless_buffer_limit_is_exceeded(
    spark, configure, monkeypatch, most_held, n_counts
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    monkeypatch.setattr(value_counts, "VALUES_PER_CHUNK", 10)
    monkeypatch.setattr(value_counts, "MAX_HELD_COUNTS", most_held)
    counts_df = value_counts.partial_value_counts(
        spark.range(0, 100, 1, 1).selectExpr("id % 5 AS few"), ["few"]
    )
    assert counts_df.count() == n_counts
    assert_same_rows(
        counts_df.groupBy("value").sum("copies"),
        [(float(value), 20) for value in range(5)],
    )


def test_bucket_edges_avoid_posexplode_and_respect_cell_boundaries(
    spark, executed_plans
):
    below_one = math.nextafter(1, 0)
    values = [
        -math.inf,
        -2.0,
        -1.0,
        0.0,
        below_one,
        1.0,
        1.0001,
        1.0002,
        2.0,
        math.inf,
        math.nan,
    ]
    values_sql = ", ".join(f"double('{value!r}')" for value in values)
    df = spark.range(1).selectExpr(f"explode(array({values_sql})) AS odd")
    df = df.selectExpr("odd", "if(odd < 0, -2, 2) AS mirrored")
    assert compute_bucket_edges(df, df.columns, 31) == [
        [-1.0, 0.0, below_one, 1.0, 2.0],
        [2.0],
    ]
    assert executed_plans and not any("posexplode" in plan for plan in executed_plans)


def test_psi_avoids_posexplode(spark, executed_plans):
    df = spark.range(0, 100, 1, 2).selectExpr(
        "202301 AS period_int", "id - 50 AS spread"
    )
    psi_df = compute_psi(df, ["spread"], Months(202301, 202301))
    assert_same_rows(psi_df.select("n_rows", "psi"), [(100, 0.0)])
    assert executed_plans and not any("posexplode" in plan for plan in executed_plans)
