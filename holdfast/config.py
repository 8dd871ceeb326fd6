"""Business rules, model settings and job defaults."""

from __future__ import annotations

from dataclasses import dataclass

from holdfast.periods import Fold, Months, sliding_folds


@dataclass(frozen=True)
class RequestTerms:
    """Billing system values used to classify cancellation requests. Strings must match exactly."""

    whole_contract: str = "TOTAL"
    denied: str = "Denegada"
    # Reasons that indicate a contract change rather than churn.
    contract_changes: tuple[str, ...] = (
        "Upselling-cambio de contrato",
        "Cambio a Bundle Online",
        "Cambio de Contrato/propuesta/producto",
    )


@dataclass(frozen=True)
class LabelPolicy:
    """Rules for labelling account months and selecting which to include in the panel.

    Attributes:
        horizon: how many months before the cancellation the label is placed.
        accept_incomplete: whether a request with a missing status or reason counts as churn.
        backfill: whether to fall back to the dimension's churn date for accounts not labelled by a request.
        activity_columns: a month without a contract is inactive when all of these columns are 0.
        latest_period: the month that a non-churned account's history must reach. Defaults to the
            latest month remaining after histories are truncated at churn.
    """

    horizon: int = 1
    accept_incomplete: bool = False
    backfill: bool = True
    activity_columns: tuple[str, ...] = ("monthly_published_ads",)
    latest_period: int | None = None
    terms: RequestTerms = RequestTerms()


@dataclass(frozen=True)
class Campaign:
    """Economics of a retention campaign, in euros."""

    action_cost: float = 100.0
    account_value: float = 1000.0
    success_rate: float = 0.7

    @property
    def value_per_churner(self) -> float:
        """Expected value retained by contacting an account that would otherwise churn."""
        return self.account_value * self.success_rate


REQUEST_TERMS = RequestTerms()
STRICT_POLICY = LabelPolicy()
LENIENT_POLICY = LabelPolicy(
    accept_incomplete=True,
    activity_columns=("monthly_published_ads", "monthly_unique_published_ads"),
)
CAMPAIGN = Campaign()

TRAINING_MONTHS = Months.ending(202411, 6)
BACKTEST_MONTHS = Months(202303, 202411)
BACKTEST_FOLDS = sliding_folds(BACKTEST_MONTHS)
HOLDOUT_FOLD = Fold(202404)
