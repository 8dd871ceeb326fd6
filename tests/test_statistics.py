"""Tests for the numerical stability of exact statistics and the error bounds of approximate ones."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.columns import MEASURES
from holdfast.operators import statistics
from holdfast.operators.activity import estimate_contract_holders
from holdfast.operators.reshape import create_literal_df
from holdfast.plans import exploration
from holdfast.plans.shared_sql import CURRENT_SNAPSHOTS
from tests.compare import assert_same_rows, run_sql

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_exact_summary_handles_large_values_with_low_variance_and_many_ties(spark):
    values = 1e9 + np.concatenate(
        [np.zeros(300), np.random.default_rng(1).normal(size=601)]
    )
    df = create_literal_df(spark, zip(values.tolist()), "value double")
    actual = statistics.exact_summary(
        df, [], {"p01": 0.01, "p50": 0.5, "p87": 0.8765}
    ).first()
    assert actual.std_value == pytest.approx(values.std(ddof=1), rel=1e-6)
    assert [actual.p01, actual.p50, actual.p87] == pytest.approx(
        np.quantile(values, [0.01, 0.5, 0.8765]), abs=1e-6
    )


def test_constant_column_has_zero_stddev_and_null_correlation(spark):
    df = spark.range(0, 1001, 1, 7).select(
        F.lit(0.1).alias("constant"),
        F.col("id").alias("rising"),
        F.when(F.col("id") == 3, 5.0).alias("single"),
        (F.col("id") % 2).alias("churn"),
    )
    measures = ["constant", "rising", "single"]
    stddevs = dict(
        statistics.describe(df, measures).select("measure_name", "std_value").collect()
    )
    assert (stddevs["constant"], stddevs["single"]) == (0, None)
    assert_same_rows(
        statistics.correlate(df, measures),
        [
            ("constant", "rising", 1001, None),
            ("constant", "single", 1, None),
            ("rising", "single", 1, None),
        ],
    )
    screened_df = statistics.screen_features(df, measures).select(
        "feature", "churn_correlation"
    )
    assert_same_rows(
        screened_df, [("constant", None), ("rising", 0.0), ("single", None)]
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_approx_quartiles_have_rank_error_within_one_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    non_null_values = defaultdict(list)
    for period, *row in run_sql(
        data_dir, f"SELECT period_int, {', '.join(MEASURES)} FROM {CURRENT_SNAPSHOTS}"
    )[1]:
        for name, value in zip(MEASURES, row, strict=True):
            non_null_values[period, name] += [] if value is None else [value]

    actual = exploration.approx_describe_columns(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(non_null_values)
    for row in actual:
        values = np.array(non_null_values[row[:2]])
        if not len(values):
            assert row[2:] == (0, None, None, None, None, None)
            continue
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, fraction in statistics.QUARTILES.items():
            assert np.sum(values < row[name]) <= (fraction + 0.01) * len(values) + 1
            assert np.sum(values <= row[name]) >= (fraction - 0.01) * len(values) - 1


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_approx_distinct_accounts_is_close_to_exact_count(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ids_by_group = defaultdict(list)
    active_contracts_sql = f"""
        SELECT account_id, province_id, period_int // 100
        FROM {CURRENT_SNAPSHOTS} LEFT JOIN accounts USING (account_id)
        WHERE has_active_contract
    """
    for account_id, province, year in run_sql(data_dir, active_contracts_sql)[1]:
        ids_by_group["province_year", province, year].append(account_id)
        ids_by_group["province", province, None].append(account_id)
        ids_by_group["year", None, year].append(account_id)
        ids_by_group["total", None, None].append(account_id)

    actual = exploration.approx_distinct_accounts(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in actual],
        [(*group, len(ids)) for group, ids in ids_by_group.items()],
    )
    for row in actual:
        assert row.n_accounts == pytest.approx(
            len(set(ids_by_group[row[:3]])), rel=0.05, abs=2
        )


def test_contract_holder_estimate_is_accurate_when_cardinality_exceeds_sketch_size(
    spark,
):
    accounts_df = spark.range(300_000).select(
        F.col("id").alias("account_id"), (F.col("id") % 3).alias("province_id")
    )
    snapshots_df = accounts_df.select(
        "account_id",
        F.lit(202401).alias("period_int"),
        F.lit(True).alias("has_active_contract"),
    )
    for row in estimate_contract_holders(snapshots_df, accounts_df).collect():
        assert row.n_accounts == pytest.approx(row.n_rows, rel=0.03)
