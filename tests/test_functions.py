"""Tests for date, period and numeric helpers."""

import math
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from holdfast.config import BACKTEST_FOLDS, TRAINING_MONTHS
from holdfast.functions import dates, numeric, requests
from holdfast.operators.reshape import create_literal_df
from holdfast.periods import Fold, Months, first_day, shift_period
from tests.awkward import BAD_DATES
from tests.tables import create_table_df, request


def evaluate(spark, expression, schema, *rows):
    return [
        value
        for (value,) in create_literal_df(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def test_parse_iso_date_accepts_only_valid_iso_dates(spark):
    date_strings = ["2024-02-29", "1970-01-01", "2024", "31/10/2022", None, *BAD_DATES]
    actual = evaluate(
        spark, dates.parse_iso_date("text"), "text string", *zip(date_strings)
    )
    assert actual == [date(2024, 2, 29), date(1970, 1, 1)] + [None] * (
        len(date_strings) - 2
    )


def test_month_arithmetic_ignores_day_of_month(spark):
    date_pairs = [
        ("2023-01-31", "2023-02-01"),
        ("2023-01-31", "2023-01-01"),
        ("2023-02-01", "2023-01-31"),
        (None, None),
    ]
    assert evaluate(
        spark, dates.calendar_months_between("a", "b"), "a date, b date", *date_pairs
    ) == [1, 0, -1, None]
    assert evaluate(
        spark, dates.months_elapsed("a", "b"), "a date, b date", *date_pairs
    ) == [1, 0, None, None]
    assert evaluate(
        spark, dates.period_before("a", 1), "a date, b date", *date_pairs
    ) == [202212, 202212, 202301, None]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("period", [202300, 202313, -202301, None])
def test_validate_period_rejects_invalid_periods(spark, configure, ansi, period):
    configure({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(SparkRuntimeException, match="not a real YYYYMM month"):
        evaluate(spark, dates.validate_period(), "period_int int", [period])


def test_ratio_is_zero_for_null_or_non_positive_denominator(spark):
    operands = [(1, 4), (-1, 4), (1, 0), (1, -2), (1, None), (None, 0), (None, 4)]
    actual = evaluate(spark, numeric.ratio_or_zero("n", "d"), "n int, d int", *operands)
    assert actual == [0.25, -0.25, 0, 0, 0, 0, None]


def test_cross_entropy_stays_finite(spark):
    actual = evaluate(
        spark,
        numeric.cross_entropy("y", "p"),
        "y int, p double",
        (1, 0.5),
        (1, 1.0),
        (1, 0.0),
        (0, 1.0),
    )
    assert actual == pytest.approx(
        [math.log(2), 0, 16 * math.log(10), 16 * math.log(10)]
    )


@pytest.mark.parametrize(
    ("fields", "strict", "lenient", "change"),
    [
        ({}, True, True, False),
        ({"reason": ""}, True, True, False),
        ({"reason": None}, False, True, False),
        ({"status": None}, False, True, False),
        ({"status": "Denegada"}, False, False, False),
        ({"kind": None}, False, False, False),
        ({"kind": "total"}, False, False, False),
        ({"reason": "Cambio a Bundle Online", "status": None}, False, False, True),
    ],
)
def test_classifies_churn_and_contract_change_requests(
    spark, fields, strict, lenient, change
):
    predicates = F.array(
        requests.is_churn(),
        requests.is_churn(accept_incomplete=True),
        requests.is_contract_change(),
    )
    (actual,) = (
        create_table_df(spark, "withdrawals", [request(1, None, **fields)])
        .select(predicates)
        .first()
    )
    assert actual == [strict, lenient, change]


@given(st.integers(1900, 2100), st.integers(1, 12), st.integers(0, 60))
def test_shift_period_round_trip(year, month, month_offset):
    period = year * 100 + month
    assert shift_period(shift_period(period, month_offset), -month_offset) == period
    assert len(Months(period, shift_period(period, month_offset))) == month_offset + 1


def test_default_training_and_backtest_windows():
    assert list(TRAINING_MONTHS) == [202406, 202407, 202408, 202409, 202410, 202411]
    assert [fold.val.first for fold in BACKTEST_FOLDS] == list(Months(202310, 202411))
    assert all(
        len(fold.train) == 7 and fold.train.last < fold.val.first
        for fold in BACKTEST_FOLDS
    )
    assert Fold(202303, gap=3).val == Months(202312, 202312)


@pytest.mark.parametrize(
    "make",
    [
        lambda: first_day(202413),
        lambda: Months(202402, 202401),
        lambda: Fold(202401, gap=0),
    ],
)
def test_rejects_invalid_periods_ranges_and_folds(make):
    with pytest.raises(ValueError):
        make()
