"""Shared streaming utilities: file sources, triggers and checkpointing.

No job sets a watermark. Requests and restatements can arrive months late and must still be processed, so state is
retained indefinitely. On a cluster, use the RocksDB state store.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from holdfast.sources.files import FileSystemClient, input_files
from holdfast.sources.footers import validate_file_schemas
from holdfast.sources.inputs import table_path
from holdfast.sources.schemas import INPUT_TABLES
from holdfast.sources.workspace import Workspace

KEY_COLUMNS = ("account_id", "period_int", "loaded_at", "withdrawal_id")


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        every: trigger interval, such as ``"10 minutes"``. If unset, the query processes all
            available files and then stops.
        files_per_batch: maximum number of files per micro-batch; the rest are deferred to later batches.
    """

    every: str | None = None
    files_per_batch: int = 10_000

    @property
    def source_options(self) -> dict[str, object]:
        """File source options. The default ``maxFileAge`` silently skips files a week older than the newest one."""
        return {"maxFilesPerTrigger": self.files_per_batch, "maxFileAge": "36500d"}

    @property
    def trigger(self) -> dict[str, object]:
        return {"processingTime": self.every} if self.every else {"availableNow": True}


def _require_not_null(col_name: str) -> Column:
    """Fail the query on a null key, before the row can be merged with others in the state store."""
    return F.coalesce(
        col_name, F.raise_error(F.lit(f"An arriving file has rows without {col_name}"))
    )


class FileStreamSource:
    """A streaming Parquet source with schema validation. ``path`` can be a directory or a single file."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._checked: set[str] = set()

    @classmethod
    def of_table(
        cls, spark: SparkSession, data_dir: str, table_name: str
    ) -> FileStreamSource:
        return cls(spark, table_path(data_dir, table_name), INPUT_TABLES[table_name])

    def check(self) -> None:
        """Raise :class:`SchemaError` if a file added since the last check does not match the declared schema."""
        current_files = set(
            input_files(self.spark.read.schema(self.schema).parquet(self.path))
        )
        validate_file_schemas(
            self.spark, self.path, sorted(current_files - self._checked), self.schema
        )
        self._checked = current_files

    def stream(self, config: Pace) -> DataFrame:
        """Validate the existing files and return a streaming DataFrame over the source."""
        self.check()
        path = self.path
        if FileSystemClient(self.spark, path).is_file(path):
            # The file source only accepts directories and globs, so use a glob that matches just this file.
            parent_dir, _, name = path.rpartition("/")
            path = f"{parent_dir}/{{{name}}}"
        df = self.spark.readStream.load(
            path, "parquet", self.schema, **config.source_options
        ).select(self.schema.names)
        return df.withColumns(
            {
                name: _require_not_null(name)
                for name in KEY_COLUMNS
                if name in self.schema.names
            }
        )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    workspace: Workspace,
    checkpoint_name: str,
    config: Pace,
    *sources: FileStreamSource,
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch and its ID to ``process_batch``.

    ``process_batch`` must be idempotent. The query is checkpointed in the workspace under ``checkpoint_name``.
    The file schemas of all ``sources`` are validated before each batch. On a mismatch, the query fails without
    applying the batch: replace the file named in the error with a corrected one and restart the query.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        for source in sources:
            source.check()
        process_batch(batch_df, batch_id)

    writer = (
        stream_df.writeStream.outputMode("update")
        .trigger(**config.trigger)
        .foreachBatch(on_batch)
    )
    return writer.start(
        checkpointLocation=f"{workspace.root}/stream_progress/{checkpoint_name}"
    )
