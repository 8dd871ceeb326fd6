"""File-based store for named, immutable model versions."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from holdfast.models.model import ChurnModel
from holdfast.sources.files import FileSystemClient


class ModelNotFoundError(LookupError):
    """Raised when the store is empty or has no model with the requested name."""


def model_name(trained_at: datetime, label: str = "churn") -> str:
    """Build a ``<YYYYmmdd-HHMMSS>_<label>`` name, so that model names sort chronologically."""
    if not re.fullmatch(r"[\w.-]+", label):
        raise ValueError(
            f"A model label may hold only letters, digits, '_', '.' and '-', unlike {label!r}"
        )
    return f"{trained_at:%Y%m%d-%H%M%S}_{label}"


class ModelStore:
    """Saves and loads models. ``model.json`` is written last as a commit marker, so partial saves are ignored."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystemClient(spark, root)

    def names(self) -> list[str]:
        """Return the names of all committed models, oldest first."""
        return [
            name
            for name in self._files.names(self.root)
            if self._files.exists(self._record_path(name))
        ]

    def resolve(self, name: str | None = None) -> str:
        """Return ``name`` if that model exists, or the latest model's name if none is given."""
        names = self.names()
        if not names:
            raise ModelNotFoundError(
                f"No model is stored in {self.root}; train one first"
            )
        if name is not None and name not in names:
            raise ModelNotFoundError(
                f"No model named {name!r} in {self.root}; the newest is {names[-1]!r}"
            )
        return name or names[-1]

    def save(
        self, name: str, model: ChurnModel, notes: Mapping[str, Any] | None = None
    ) -> None:
        """Save a model under a new name."""
        if self._files.exists(self._record_path(name)):
            raise FileExistsError(
                f"A model named {name!r} is already stored in {self.root}"
            )
        pipeline_dir = f"pipeline-{uuid.uuid4().hex[:8]}"
        model.pipeline.write().session(self.spark).save(
            f"{self.root}/{name}/{pipeline_dir}"
        )
        self._files.publish_json(
            self._record_path(name),
            {"pipeline": pipeline_dir, "notes": dict(notes or {})},
        )

    def load(self, name: str | None = None) -> tuple[str, ChurnModel]:
        """Load a model (the latest by default) and return ``(name, model)``."""
        name = self.resolve(name)
        pipeline_dir = self._files.read_json(self._record_path(name))["pipeline"]
        return name, ChurnModel(
            PipelineModel.read()
            .session(self.spark)
            .load(f"{self.root}/{name}/{pipeline_dir}")
        )

    def notes(self, name: str | None = None) -> dict[str, Any]:
        """Return a model's training metadata."""
        return self._files.read_json(self._record_path(self.resolve(name)))["notes"]

    def find(self, notes: Mapping[str, Any]) -> str | None:
        """Return the name of the latest model whose metadata equals ``notes``, or ``None``."""
        for name in reversed(self.names()):
            if self._files.read_json(self._record_path(name))["notes"] == notes:
                return name
        return None

    def _record_path(self, name: str) -> str:
        return f"{self.root}/{name}/model.json"
