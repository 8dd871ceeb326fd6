"""Helpers that build the feature table from the raw tables, either lazily or materialised in a workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs.end_to_end import run_stages
from holdfast.operators.features import build_features
from holdfast.operators.labels import build_panel
from holdfast.sources.inputs import read_raw
from holdfast.sources.workspace import Workspace


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 69-column feature table as a single lazy plan, without persisting anything."""
    raw = read_raw(spark, data_dir)
    return build_features(build_panel(raw), raw.accounts)


def workspace_with_features(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> Workspace:
    """Run the panel and feature stages and return the workspace (a new scratch workspace by default)."""
    workspace = Workspace(spark, work_dir) if work_dir else Workspace.scratch(spark)
    run_stages(data_dir, workspace, ["panel", "features"])
    return workspace
