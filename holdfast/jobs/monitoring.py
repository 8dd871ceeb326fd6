"""Monitoring jobs for deployed models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.models.model import ChurnModel
from holdfast.operators.monitoring import compute_psi, join_prediction_outcomes
from holdfast.operators.ranking import compute_ranking_metrics
from holdfast.periods import Months
from holdfast.sources.workspace import Workspace

PREDICTION_OUTCOMES_TABLE = "monitoring/prediction_outcomes"
RUN_QUALITY_TABLE = "monitoring/run_quality"


def backfill_outcomes(
    predictions: DataFrame, panel: DataFrame, workspace: Workspace
) -> DataFrame:
    """Write and return predictions joined to current outcomes. Save per-run ranking metrics to :data:`RUN_QUALITY_TABLE`."""
    table = workspace.table(PREDICTION_OUTCOMES_TABLE)
    table.replace(join_prediction_outcomes(predictions, panel))
    workspace.table(RUN_QUALITY_TABLE).replace(
        compute_ranking_metrics(
            table.read(), ["model_name", "run_at"], "outcome", "y_pred"
        )
    )
    return table.read()


def write_drift_report(
    workspace: Workspace, model_name: str | None = None
) -> DataFrame:
    """Write and return feature drift (PSI) relative to a model's training months. Defaults to the latest model."""
    model_name = workspace.models.resolve(model_name)
    metadata = workspace.models.notes(model_name)
    table = workspace.table(f"monitoring/drift/{model_name}")
    table.replace(
        compute_psi(
            workspace.features.read(), metadata["features"], Months(*metadata["months"])
        )
    )
    return table.read()


def explain_month(features: DataFrame, model: ChurnModel, period: int) -> DataFrame:
    """Compute feature contributions to each account's score for one month of the feature table."""
    contributions = model.explain(
        features.filter(F.col("period_int") == period),
        ["account_id", "month_period"],
        "y_pred",
    )
    return contributions.select(
        "account_id", "feature", "month_period", *contributions.columns[3:]
    )


def write_explanations(
    workspace: Workspace, model_name: str | None = None, period: int | None = None
) -> DataFrame:
    """Write and return :func:`explain_month` output (default: latest model and month). Other months are unchanged."""
    model_name, model = workspace.models.load(model_name)
    period = period or max(map(int, workspace.features.partitions()))
    table = workspace.table(f"explanations/{period}")
    table.replace(
        explain_month(workspace.features.read(), model, period), {"model": model_name}
    )
    return table.read()
