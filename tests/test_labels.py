"""Test churn labelling against hand-computed cases. The months are in 2023, and the latest is June."""

from dataclasses import replace
from datetime import datetime

import pytest

from holdfast.config import LENIENT_POLICY, STRICT_POLICY
from holdfast.operators import label_steps
from holdfast.operators.labels import build_panel
from holdfast.operators.versions import current_snapshots
from holdfast.sources.inputs import read_raw
from tests.compare import assert_same_rows
from tests.tables import (
    make_account,
    history,
    create_raw_tables,
    request,
    make_snapshot,
)

RETAINED_ACCOUNT_ID = 99
ALL_RETAINED = dict.fromkeys(range(1, 7), 0)


def months(*month_numbers):
    return history(1, [202300 + month for month in month_numbers])


def make_inactive_february_snapshots(**overrides):
    return [make_snapshot(1, 202302, has_active_contract=False, **overrides)]


def compute_labels_by_month(
    spark, snapshots, withdrawals=(), ended=None, policy=STRICT_POLICY
):
    raw = create_raw_tables(
        spark,
        accounts=[make_account(1, contract_churn_date=ended)] if ended else [],
        snapshots=snapshots + history(RETAINED_ACCOUNT_ID, range(202301, 202307)),
        withdrawals=withdrawals,
    )
    rows = build_panel(raw, policy).filter("account_id = 1").collect()
    assert len(rows) == len({row.period_int for row in rows})
    return {row.period_int % 100: row.churn for row in rows}


def test_labels_month_before_first_request_and_drops_later_months(spark):
    requests = [
        request(1, "2023-06-01"),
        request(1, "2023-03-31 23:59:59"),
        request(1, "2023-03-02", kind="PARCIAL"),
    ]
    assert compute_labels_by_month(spark, months(1, 2, 3, 4, 5, 6), requests) == {
        1: 0,
        2: 1,
    }


def test_ignores_request_when_previous_month_is_missing(spark):
    assert compute_labels_by_month(
        spark, months(1, 3, 4), [request(1, "2023-03-05"), request(1, "2023-05-05")]
    ) == {1: 0, 3: 0, 4: 1}


def test_ignores_non_churn_requests(spark):
    requests = [
        request(1, "2023-03-05", kind="PARCIAL"),
        request(1, "2023-04-05", status="Denegada"),
        request(1, "2023-05-05", reason="Cambio a Bundle Online"),
        request(1, None),
    ]
    assert (
        compute_labels_by_month(spark, months(1, 2, 3, 4, 5, 6), requests)
        == ALL_RETAINED
    )


def test_incomplete_request_counts_only_under_lenient_policy(spark):
    snapshots = months(1, 2, 3, 4, 5, 6)
    requests = [request(1, "2023-04-05", reason=None)]
    assert compute_labels_by_month(spark, snapshots, requests) == ALL_RETAINED
    assert compute_labels_by_month(
        spark, snapshots, requests, policy=LENIENT_POLICY
    ) == {1: 0, 2: 0, 3: 1}


def test_falls_back_to_contract_end_date_without_request(spark):
    assert compute_labels_by_month(spark, months(2, 3, 4), ended="2023-04-10") == {
        2: 0,
        3: 1,
    }


def test_request_takes_precedence_over_earlier_end_date(spark):
    assert compute_labels_by_month(
        spark, months(1, 2, 3, 4), [request(1, "2023-04-05")], "2023-02-10"
    ) == {1: 0, 2: 0, 3: 1}


@pytest.mark.parametrize(
    "evidence",
    [{}, {"ended": "2023-06-10"}, {"withdrawals": [request(1, "2022-12-05")]}],
)
def test_drops_account_whose_history_ends_without_churn_label(spark, evidence):
    assert compute_labels_by_month(spark, months(1, 2), **evidence) == {}


def test_latest_period_is_computed_after_truncation(spark):
    assert compute_labels_by_month(
        spark, months(1, 2, 3), [request(RETAINED_ACCOUNT_ID, "2023-03-05")]
    ) == {1: 0, 2: 0, 3: 0}


def test_latest_period_is_configurable(spark):
    assert compute_labels_by_month(
        spark, months(1, 2), policy=replace(STRICT_POLICY, latest_period=202302)
    ) == {1: 0, 2: 0}


def test_horizon_shifts_request_and_end_date_labels(spark):
    policy = replace(STRICT_POLICY, horizon=3)
    assert compute_labels_by_month(
        spark, months(1, 2, 3, 4), [request(1, "2023-05-05")], policy=policy
    ) == {1: 0, 2: 1}
    assert compute_labels_by_month(
        spark, months(1, 2, 3, 4), ended="2023-05-31", policy=policy
    ) == {1: 0, 2: 1}


def test_only_strict_policy_drops_idle_month_with_churn_label(spark):
    snapshots = months(1, 3) + make_inactive_february_snapshots(monthly_published_ads=0)
    requests = [request(1, "2023-03-05")]
    assert compute_labels_by_month(spark, snapshots, requests) == {1: 0}
    assert compute_labels_by_month(
        spark, snapshots, requests, policy=LENIENT_POLICY
    ) == {1: 0, 2: 1}


def test_null_activity_is_not_idle(spark):
    assert (
        compute_labels_by_month(
            spark,
            months(1, 3, 4, 5, 6)
            + make_inactive_february_snapshots(monthly_published_ads=None),
        )
        == ALL_RETAINED
    )


def test_idle_check_uses_only_latest_snapshot_version(spark):
    def make_restated_snapshots(loaded_at):
        return months(1, 2, 3, 4, 5, 6) + make_inactive_february_snapshots(
            monthly_published_ads=0, loaded_at=loaded_at
        )

    assert 2 in compute_labels_by_month(
        spark, make_restated_snapshots(datetime(2024, 1, 1))
    )
    assert 2 not in compute_labels_by_month(
        spark, make_restated_snapshots(datetime(2026, 1, 1))
    )


@pytest.mark.parametrize(
    "policy",
    [
        STRICT_POLICY,
        replace(LENIENT_POLICY, horizon=2),
        replace(STRICT_POLICY, latest_period=202406),
    ],
)
def test_chained_label_steps_match_build_panel(spark, awkward_dir, policy):
    raw = read_raw(spark, awkward_dir)
    stepwise_df = (
        current_snapshots(raw.snapshots)
        .transform(label_steps.label_by_requests, raw.withdrawals, policy)
        .transform(label_steps.truncate_after_churn)
        .transform(label_steps.backfill_labels, raw.accounts, policy)
        .transform(label_steps.drop_unresolved, policy.latest_period)
        .transform(label_steps.drop_idle_months, policy)
    )
    panel_df = build_panel(raw, policy).drop("month_period")
    assert panel_df.filter("churn = 1").count() > 10
    assert_same_rows(stepwise_df.select(panel_df.columns), panel_df)
