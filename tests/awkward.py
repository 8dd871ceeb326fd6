"""Small test tables covering the dirty data the inputs may contain. All values, including corrupt text, are synthetic."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from random import Random

from holdfast.columns import CONTRACT_DATES, MEASURES, MONEY_MEASURES
from holdfast.config import REQUEST_TERMS
from holdfast.periods import Months, first_day
from tests.tables import make_account, request, make_snapshot

HOT_ACCOUNT_ID = 7
PERIODS = [
    period for period in Months(202310, 202412) if period not in (202402, 202403)
]
BAD_DATES = [
    "",
    "pendiente",
    "2023-02-30",
    "0000-01-01",
    "2024-5-01",
    " 2024-05-01",
    "2024-05-01\n",
    "2024-05-01T10",
]
PROVINCES = [
    None,
    "",
    "Norte",
    "norte",
    "Norte ",
    "Ínsula",
    "Ínsula",
    "￮",
    "\U0001f3d4",
    *"ABCDEF",
]
MODELS = [
    "20240101-000000_árbol",
    '20240202-000000_a,"b"/{c}*[d]=%20 ',
    "20240303-000000_two\nlines",
]
SCORES = [
    0.0,
    1.0,
    0.025,
    0.075,
    0.07,
    0.29,
    0.35,
    0.35000000000000003,
    0.57,
    0.58,
    1e-9,
    0.5,
    0.5,
]


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng: Random) -> datetime:
    return datetime(2023, 9, 1) + timedelta(
        days=rng.randrange(520), hours=rng.choice([0, 0, 13])
    )


def _random_account(rng: Random, account_id: int, updated_at: datetime | None) -> dict:
    def random_date_string() -> str | None:
        return rng.choice(
            [
                None,
                rng.choice(BAD_DATES),
                *(f"{_random_timestamp(rng):%Y-%m-%d}" for _ in range(3)),
            ]
        )

    return make_account(
        account_id,
        province_id=rng.choice([None, 1, 2, 3]),
        province=rng.choice(PROVINCES),
        updated_at=updated_at,
        **{name: random_date_string() for name in CONTRACT_DATES},
    )


def _random_snapshot(
    rng: Random, account_id: int, period: int, loaded_at: datetime
) -> dict:
    measures = {
        name: rng.choice([None, -1, 0, 0, 0, 1, 9, 10, 49, 50, 199, 200])
        for name in MEASURES
    }
    measures |= {
        name: rng.choice([None, math.nan, -0.0, -7.5, rng.uniform(0, 900)])
        for name in MONEY_MEASURES
    }
    # Include one constant measure and one that is always null.
    measures |= {"monthly_unique_emails": 3, "monthly_unique_leads": None}
    is_active = rng.choice([True, True, True, True, False, None])
    return make_snapshot(
        account_id,
        period,
        has_active_contract=is_active,
        loaded_at=loaded_at,
        **measures,
    )


def _random_snapshots(rng: Random) -> list[dict]:
    rows = []
    for account_id in range(-2, 70):
        start = rng.randrange(8)
        for period in PERIODS[
            start : rng.choice([len(PERIODS), start + rng.randint(1, 6)])
        ]:
            for days_late in rng.sample(
                [35, 60, 200], rng.choice([0, 1, 1, 1, 1, 2, 3])
            ):
                loaded_at = datetime(period // 100, period % 100, 1) + timedelta(
                    days=days_late
                )
                rows.append(_random_snapshot(rng, account_id, period, loaded_at))
    reload_times = [
        datetime(2024, 12, 9) + timedelta(minutes=7 * step + 1)
        for step in range(len(rows) // 2)
    ]
    return rows + [
        _random_snapshot(rng, HOT_ACCOUNT_ID, 202411, loaded_at)
        for loaded_at in reload_times
    ]


def _random_request(rng: Random, account_id: int) -> dict:
    return request(
        account_id,
        rng.choice([None, *(_random_timestamp(rng).isoformat() for _ in range(8))]),
        kind=rng.choice([None, "", "total", "TOTAL ", "PARCIAL", *["TOTAL"] * 7]),
        status=rng.choice([None, "", "Denegada", "denegada", "Aceptada", "Aceptada"]),
        reason=rng.choice(
            [
                None,
                "",
                'uno, "dos"\ntres ' * 300,
                "cambio a bundle online",
                *REQUEST_TERMS.contract_changes,
            ]
        ),
    )


def _random_score(rng: Random) -> float:
    return rng.choice([rng.choice(SCORES), rng.random()])


def _random_predictions(rng: Random) -> list[dict]:
    # Two runs tie for the latest timestamp, and one falls in the European daylight saving time gap.
    runs = [
        (MODELS[0], datetime(2024, 3, 31, 2, 30, 0, 250)),
        (MODELS[1], datetime(2024, 9, 9)),
        (MODELS[2], datetime(2024, 9, 9)),
        (MODELS[0], datetime(2024, 6, 6)),
    ]
    return [
        {
            "account_id": rng.randrange(90),
            "month_period": date(2024, rng.randint(1, 3), 1),
            "model_name": model,
            "run_at": run_at,
            "y": 0 if run_at.month == 6 else rng.choice([None, 0, 0, 0, 0, 0, 1]),
            "y_pred": rng.choice([None, *(_random_score(rng) for _ in range(9))]),
        }
        for model, run_at in runs
        for _ in range(120)
    ]


def _random_fold_scores(rng: Random) -> list[dict]:
    splits = [
        (3, "train", 0.2),
        (3, "val", 0.2),
        (4, "train", 0.1),
        (4, "val", 0),
        (5, "train", 1),
        (6, "val", 0.5),
    ]
    return [
        {
            "account_id": rng.randrange(70),
            "period_int": 202310,
            "fold": date(2023, month, 1),
            "split": split,
            "churn": int(rng.random() < churn_rate),
            "prob": _random_score(rng) if month != 6 else 0.25,
        }
        for month, split, churn_rate in splits
        for _ in range(60)
    ]


def generate_edge_case_tables(seed: int = 5) -> dict[str, list[dict]]:
    """Generate rows for every input table, skewed so one account has about a third of the snapshots and requests."""
    rng = Random(seed)
    timestamps = [datetime(2025, 1, day) for day in (1, 2, 3)]
    fold_keys = [
        {"backtest_id": run_id, "fold": first_day(fold)}
        for run_id in (1, 2)
        for fold in Months(202303, 202307)
    ]
    updates = [
        _random_account(rng, key, ts)
        for key in range(40, 90)
        for ts in rng.sample(timestamps, rng.randrange(3))
    ]
    requests = [
        _random_request(rng, rng.choice([HOT_ACCOUNT_ID, *rng.sample(range(80), 2)]))
        for _ in range(400)
    ]
    losses = [
        {
            **fold_key,
            "split": split,
            "n_trees": n_trees,
            "logloss": rng.choice([None, 0.0, 0.25, 0.25, rng.random()]),
        }
        for fold_key in fold_keys
        for split in ("train", "eval")
        for n_trees in rng.sample(range(62), 45)
    ]
    importances = [
        {
            **fold_key,
            "feature": feature,
            "importance": rng.choice([None, 0.0, -1.0, 2.0, 2.0, 0.5]),
        }
        for fold_key in fold_keys
        for feature in rng.sample(PROVINCES[1:], 11)
    ]
    non_unique_tables = {
        "account_updates": updates,
        "snapshots": _random_snapshots(rng),
        "withdrawals": requests,
        "past_predictions": _random_predictions(rng),
        "past_fold_scores": _random_fold_scores(rng),
        "past_losses": losses,
        "past_gains": importances,
    }
    accounts = [
        _random_account(rng, key, rng.choice([None, *timestamps]))
        for key in range(3, 76)
    ]
    return {"accounts": accounts} | {
        table: _with_duplicates(rng, rows) for table, rows in non_unique_tables.items()
    }
