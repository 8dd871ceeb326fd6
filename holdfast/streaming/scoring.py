"""Streaming inference on feature rows, using the latest model available when the query starts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from holdfast.jobs.scoring import predict
from holdfast.sources import schemas
from holdfast.sources.stored import StoredTable
from holdfast.sources.workspace import Workspace
from holdfast.streaming.runtime import FileStreamSource, Pace, start_foreach_batch

LIVE_PREDICTIONS = "live/predictions"
FILE_PREDICTIONS = "live/file_predictions"


def _prediction_table(workspace: Workspace, table_name: str) -> StoredTable:
    return workspace.table(table_name, partition_by="part", rebalance=False)


def start_scoring(
    table_root: str, workspace: Workspace, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain one prediction in :data:`LIVE_PREDICTIONS` per current row of the feature table at ``table_root``.

    The query streams the table's manifests, so it never sees uncommitted writes. Each micro-batch scores the months
    whose files have changed, and overwrites or drops only those months' prediction partitions.
    """
    model_name, model = workspace.models.load()
    feature_table = StoredTable(
        workspace.spark, table_root, schemas.FEATURES, "period_int"
    )
    sink = _prediction_table(workspace, LIVE_PREDICTIONS)

    def score_changed_months(*_: object) -> None:
        committed = feature_table.partitions()
        scored = sink.notes().get("scored", {})
        changed_months = [
            int(month)
            for month in committed | scored
            if committed.get(month) != scored.get(month)
        ]
        df = (
            feature_table.read()
            .filter(F.col("period_int").isin(changed_months))
            .withColumnRenamed("period_int", "part")
        )
        sink.replace_partitions(
            predict(df, model_name, model, "part"),
            changed_months,
            {"scored": committed},
        )
        sink.discard_own_stale_writes()

    options = {"pathGlobFilter": "*.json", **pace.source_options}
    manifests_df = workspace.spark.readStream.load(
        feature_table.manifest_folder, "text", **options
    )
    return start_foreach_batch(
        manifests_df, score_changed_months, workspace, LIVE_PREDICTIONS, pace
    )


def start_file_scoring(
    features_dir: str, workspace: Workspace, pace: Pace = Pace()
) -> StreamingQuery:
    """Score files as they arrive in a plain directory, appending one prediction per row to :data:`FILE_PREDICTIONS`."""
    if StoredTable(workspace.spark, features_dir).exists():
        raise ValueError(
            f"{features_dir} is a stored table and also holds replaced files; follow it as a table"
        )
    model_name, model = workspace.models.load()
    sink = _prediction_table(workspace, FILE_PREDICTIONS)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.replace_partitions(batch_df.withColumn("part", F.lit(batch_id)))

    source = FileStreamSource(workspace.spark, features_dir, schemas.FEATURES)
    predictions_df = predict(source.stream(pace), model_name, model)
    return start_foreach_batch(
        predictions_df, append_batch, workspace, FILE_PREDICTIONS, pace, source
    )


def read_live_predictions(
    workspace: Workspace, table_name: str = LIVE_PREDICTIONS
) -> DataFrame:
    """Read the predictions from all completed micro-batches."""
    return _prediction_table(workspace, table_name).read().drop("part")
