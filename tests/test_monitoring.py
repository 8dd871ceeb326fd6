"""Test feature drift, outcome backfills, revenue churn and decile lift against hand-computed cases."""

import math
from datetime import date, datetime

import numpy as np

from holdfast.jobs import monitoring
from holdfast.operators.labels import build_panel
from holdfast.operators.monitoring import compute_psi
from holdfast.operators.ordering import running_totals
from holdfast.operators.ranking import cumulative_lift
from holdfast.operators.reshape import create_literal_df
from holdfast.periods import Months
from holdfast.plans.labelling import revenue_churn
from tests.compare import assert_same_rows
from tests.tables import (
    create_table_df,
    create_raw_tables,
    request,
    make_snapshot,
    write_tables,
)

JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)


def test_psi_for_shifted_feature_and_all_null_baseline(spark):
    rows = [(202301, float(value), None) for value in range(1, 11)]
    rows += [(202302, 1 + 1e-12, 5.0), (202302, None, None)]
    df = create_literal_df(
        spark, rows, "period_int int, shifted double, missing double"
    )

    def compute_psi_term(actual, expected):
        return (actual - expected) * math.log(actual / expected)

    assert_same_rows(
        compute_psi(df, ["shifted", "missing"], Months(202301, 202301)),
        [
            ("shifted", JANUARY, 10, 0, 0.0),
            (
                "shifted",
                FEBRUARY,
                2,
                1,
                compute_psi_term(0.5, 0.1)
                + 9 * compute_psi_term(1e-4, 0.1)
                + compute_psi_term(0.5, 1e-4),
            ),
            ("missing", JANUARY, 10, 10, 0.0),
            (
                "missing",
                FEBRUARY,
                2,
                1,
                compute_psi_term(0.5, 1e-4) + compute_psi_term(0.5, 1),
            ),
        ],
    )
    assert compute_psi(df, ["shifted"], Months(202401, 202401)).isEmpty()


def test_psi_is_exact_but_sorts_only_values_near_bin_edges(spark, monkeypatch):
    sorted_value_counts = {}

    def spy_running_totals(counts_df, *args):
        sorted_value_counts.update(counts_df.groupBy("position").count().collect())
        return running_totals(counts_df, *args)

    monkeypatch.setattr(
        "holdfast.operators.monitoring.running_totals", spy_running_totals
    )
    features = {
        "spread": "randn(1)",
        "crowded": "1 + rand(2) / 1e4",
        "vast": "randn(3) * 1e40",
        "tied": "id % 7 - 3",
    }
    feature_exprs = (f"double({expr}) AS {name}" for name, expr in features.items())
    df = spark.range(0, 20_001, 1, 2).selectExpr(
        "int(202301 + id % 2) AS period_int", *feature_exprs
    )
    pdf, expected = df.toPandas(), []
    for name in features:
        monthly_values = [
            np.sort(values) for _, values in pdf.groupby("period_int")[name]
        ]
        edges = monthly_values[0][
            [
                math.ceil(decile * len(monthly_values[0]) / 10) - 1
                for decile in range(1, 10)
            ]
        ]
        bins = [
            (values[:, None] - edges > 1e-9).sum(axis=1) for values in monthly_values
        ]
        baseline, current = (
            np.maximum(np.bincount(bin_ids, minlength=10) / len(bin_ids), 1e-4)
            for bin_ids in bins
        )
        expected += [
            (name, JANUARY, 0.0),
            (name, FEBRUARY, float((current - baseline) @ np.log(current / baseline))),
        ]
    psi_df = compute_psi(df, list(features), Months(202301, 202301))
    assert_same_rows(psi_df.select("feature", "month_period", "psi"), expected)
    assert sorted_value_counts[0] < 1000


def test_backfill_marks_predictions_confirmed_revised_filled_or_unmatched(
    spark, workspace
):
    snapshots = [make_snapshot(account_id, 202301) for account_id in (1, 2, 3)]
    panel_df = build_panel(
        create_raw_tables(
            spark, snapshots=snapshots, withdrawals=[request(1, "2023-02-09")]
        )
    )
    run_metadata = {
        "model_name": "20230101-000000_churn",
        "run_at": datetime(2023, 2, 1),
        "month_period": JANUARY,
    }
    scores = [(1, 0, 0.3), (1, None, 0.6), (2, 0, 0.7), (3, None, 0.1), (4, 1, None)]
    rows = [
        dict(zip(("account_id", "y", "y_pred"), score, strict=True)) | run_metadata
        for score in scores
    ]
    for _ in range(2):
        backfilled_df = monitoring.backfill_outcomes(
            create_table_df(spark, "past_predictions", rows), panel_df, workspace
        )
        assert_same_rows(
            backfilled_df.select("account_id", "y_pred", "outcome", "status"),
            [
                (1, 0.6, 1, "revised"),
                (2, 0.7, 0, "confirmed"),
                (3, 0.1, 0, "filled"),
                (4, None, None, "unmatched"),
            ],
        )
    quality_df = workspace.table(monitoring.RUN_QUALITY_TABLE).read()
    assert_same_rows(
        quality_df.select("n_rows", "roc_auc", "average_precision"), [(3, 0.5, 0.5)]
    )


def test_revenue_churn_weights_accounts_by_invoice_amount(spark, tmp_path):
    invoices = {
        (1, 202301): 300.0,
        (2, 202301): 100.0,
        (3, 202301): math.nan,
        (2, 202302): 50.0,
        (3, 202302): None,
    }
    snapshots = [
        make_snapshot(*key, monthly_total_invoice=invoice)
        for key, invoice in invoices.items()
    ]
    data_dir = write_tables(
        tmp_path, snapshots=snapshots, withdrawals=[request(1, "2023-02-09")]
    )
    expected = [
        (JANUARY, 400.0, 300.0, 0.75, 1 / 3, 300.0),
        (FEBRUARY, 50.0, 0.0, 0.0, 0.0, None),
    ]
    assert_same_rows(revenue_churn(spark, data_dir), expected)


def test_lift_prorates_churners_across_tied_scores(spark):
    scores_df = create_literal_df(
        spark,
        [(1, 0.9), (1, 0.5), *[(0, 0.5)] * 3, *[(0, 0.1)] * 5],
        "churn int, prob double",
    )
    capture_rates = [0.5, 0.625, 0.75, 0.875, *[1.0] * 6]
    expected = [
        (decile, rate, rate * 10 / decile)
        for decile, rate in enumerate(capture_rates, start=1)
    ]
    assert_same_rows(
        cumulative_lift(scores_df).select("decile", "captured", "lift"), expected
    )
