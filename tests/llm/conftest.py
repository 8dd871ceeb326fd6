from __future__ import annotations

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.llm.corpus import get_physical_plan


@pytest.fixture
def checkpointed_plans(monkeypatch) -> list[str]:
    """Capture the physical plan before each checkpoint, since checkpointing truncates the result's lineage."""
    plans = []
    original_checkpoint = DataFrame.checkpoint

    def record_and_checkpoint(df: DataFrame) -> DataFrame:
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrame, "checkpoint", record_and_checkpoint)
    return plans
