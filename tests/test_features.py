"""Feature engineering tests with hand-computed expected values."""

import math

import pytest
from pyspark.sql import functions as F

from holdfast import columns
from holdfast.functions.dates import period_to_date
from holdfast.operators import features
from holdfast.operators.labels import build_panel
from holdfast.operators.reshape import create_literal_df
from holdfast.sources import schemas
from holdfast.sources.inputs import read_raw
from tests.compare import assert_same_rows
from tests.tables import make_account, create_table_df


def flagged(spark, *contract_flags):
    rows = [
        (1, period, flag) for period, flag in enumerate(contract_flags, start=202301)
    ]
    panel_df = create_literal_df(
        spark, rows, "account_id bigint, period_int int, has_active_contract boolean"
    )
    return panel_df.withColumn("month_period", period_to_date())


def collect_columns_by_month(df, *column_names):
    return [
        list(values)
        for values in zip(
            *df.orderBy("period_int").select(*column_names).collect(), strict=True
        )
    ]


@pytest.mark.parametrize(
    ("flags", "signed", "renewed", "expected"),
    [
        ([True, None, True], "2022-11-30", None, [[2, 3, 4], [2, 3, 4], [0, 0, 0]]),
        (
            [True, True, True],
            "2022-11-30",
            "2023-02-15",
            [[2, 3, 4], [2, 0, 1], [0, 1, 1]],
        ),
        ([False, True, True], "2023-02-01", None, [[0, 1, 2], [0, 1, 2], [0, 0, 0]]),
        (
            [True, False, True],
            "2022-11-30",
            None,
            [[None, 0, 1], [None, 0, 1], [0, 0, 0]],
        ),
        (
            [True, True, True],
            "s/f",
            "2023-03-31",
            [[None] * 3, [None, None, 0], [0, 0, 1]],
        ),
    ],
    ids=["plain", "renewed", "trial", "lapsed flag", "no first contract"],
)
def test_tenure(spark, flags, signed, renewed, expected):
    accounts_df = create_table_df(
        spark,
        "accounts",
        [make_account(1, first_contract_date=signed, latest_new_contract_date=renewed)],
    )
    assert (
        collect_columns_by_month(
            features.add_tenure(flagged(spark, *flags), accounts_df),
            *columns.TIME_FEATURES,
        )
        == expected
    )


@pytest.mark.parametrize(
    ("flags", "is_repaired"),
    [
        ([False, None, True, False], True),
        ([True, None, False], False),
        ([False, True, True], False),
    ],
)
def test_repairs_contract_flags_only_on_direct_active_to_inactive_transition(
    spark, flags, is_repaired
):
    (actual,) = collect_columns_by_month(
        features.repair_contract_flags(flagged(spark, *flags)), "has_active_contract"
    )
    assert actual == ([True] * len(flags) if is_repaired else flags)


@pytest.fixture
def gappy(spark):
    rows = [
        (1, 202301, 10),
        (1, 202302, 20),
        (1, 202305, None),
        (1, 202306, 60),
        (2, 202307, 5),
    ]
    return create_literal_df(spark, rows, "account_id bigint, period_int int, x int")


def test_rolling_windows_are_row_based_and_ignore_nulls(gappy):
    column_names = [
        f"x_3_months_{stat}" for stat in ("mean", "mean_delta", "std", "min", "max")
    ]
    rolling_df = features.add_rolling(gappy, ["x"])
    assert sorted(rolling_df.columns[3:]) == sorted(column_names)
    expected = [
        (1, 202301, 10, 10.0, 0.0, None, 10, 10),
        (1, 202302, 20, 15.0, 5.0, math.sqrt(50), 10, 20),
        (1, 202305, None, 15.0, None, math.sqrt(50), 10, 20),
        (1, 202306, 60, 40.0, 20.0, math.sqrt(800), 20, 60),
        (2, 202307, 5, 5.0, 0.0, None, 5, 5),
    ]
    assert_same_rows(rolling_df.select(*gappy.columns, *column_names), expected)


def test_rolling_supports_named_and_custom_aggregations(gappy):
    named_stats_df = features.add_rolling(
        gappy, ["x"], ["median", "count", "sum", "var", "mean"], months=2, deltas=False
    )
    assert collect_columns_by_month(named_stats_df, *named_stats_df.columns[3:]) == [
        [10, 15, 20, 60, 5],
        [1, 2, 1, 1, 1],
        [10, 30, 20, 60, 5],
        [None, 50, None, None, None],
        [10, 15, 20, 60, 5],
    ]
    custom_stats_df = features.add_rolling(
        gappy,
        ["x"],
        {"range": lambda x, window: F.max(x).over(window) - F.min(x).over(window)},
    )
    assert collect_columns_by_month(custom_stats_df, "x_3_months_range") == [
        [0, 10, 10, 40, 0]
    ]


@pytest.mark.parametrize("period", [202310, 202404, 202412])
def test_single_month_features_match_full_build(spark, awkward_dir, period):
    raw = read_raw(spark, awkward_dir)
    panel_df = build_panel(raw)
    expected = (
        features.build_features(panel_df, raw.accounts)
        .filter(F.col("period_int") == period)
        .collect()
    )
    assert expected
    assert_same_rows(
        features.build_month_features(panel_df, raw.accounts, period), expected
    )


def test_feature_column_counts_and_order():
    assert len(schemas.FEATURES) == 69
    assert schemas.FEATURES.names == [
        *columns.ID_AND_LABEL_COLUMNS,
        *columns.CANDIDATE_FEATURES,
    ]
    assert len(set(columns.MODEL_FEATURES)) == 59
