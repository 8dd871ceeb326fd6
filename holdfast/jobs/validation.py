"""Validation job: run data quality checks on the raw tables before a pipeline run."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.operators.quality import VALIDATORS, count_violations
from holdfast.operators.reshape import union_by_name
from holdfast.sources.inputs import RawTables
from holdfast.sources.workspace import Workspace
from holdfast.threads import run_concurrently


def validate_inputs(raw: RawTables, workspace: Workspace) -> DataFrame:
    """Overwrite ``quarantine/<table>`` with each table's invalid rows and return the violation count per rule.

    Invalid rows are copied for inspection but not filtered out, as downstream jobs have defined behaviour for them.
    """

    def validate_table(table: str) -> DataFrame:
        quarantine = workspace.table(f"quarantine/{table}")
        quarantine.replace(VALIDATORS[table](raw))
        return count_violations(table, getattr(raw, table), quarantine.read())

    return union_by_name(
        run_concurrently(workspace.spark, validate_table, list(VALIDATORS))
    )
