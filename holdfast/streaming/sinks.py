"""Incremental streaming sinks whose write cost scales with the micro-batch size rather than the stream's history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.versions import first_per_key
from holdfast.sources.files import FileSystemClient
from holdfast.sources.workspace import Workspace

# Compact a segment with all newer segments once their combined size reaches this multiple of its size.
COMPACTION_RATIO = 3


class RunningTotals:
    """A small table of running totals by ``key``. Each micro-batch is applied exactly once."""

    def __init__(self, workspace: Workspace, name: str, key: str) -> None:
        self.stored, self.key = workspace.table(name), key

    def add(self, deltas_df: DataFrame, batch_id: int) -> None:
        last_batch_id = self.stored.notes().get("batch", -1)
        if batch_id == last_batch_id:
            # This batch was applied, but the query stopped before checkpointing it. A no-op write commits its state.
            deltas_df.write.save(format="noop", mode="append")
            return
        if batch_id != last_batch_id + 1:
            raise ValueError(
                f"{self.stored.root} ends at batch {last_batch_id}, but its stream is at batch {batch_id}"
            )
        combined_df = (
            deltas_df.unionByName(self.stored.read()) if batch_id else deltas_df
        )
        sum_exprs = (
            F.sum(name).alias(name) for name in deltas_df.columns if name != self.key
        )
        self.stored.replace(
            combined_df.groupBy(self.key).agg(*sum_exprs), {"batch": batch_id}
        )
        self.stored.discard_own_stale_writes()


class UpsertLog:
    """A merge-on-read table with one row per ``key``. Each micro-batch's upserts are stored as a numbered ``segment``.

    Reads deduplicate by key, keeping the first row in ``order_by`` order. Small segments are compacted periodically,
    so the segment count and write amplification grow only logarithmically with the table size.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        key: str,
        order_by: Sequence[Column | str],
    ) -> None:
        self.stored = workspace.table(name, partition_by="segment", rebalance=False)
        self.key, self.precedence = key, order_by

    def read(self) -> DataFrame:
        return self._resolved(self.stored.read())

    def append(self, updates_df: DataFrame) -> None:
        """Write a batch as a new segment and compact if needed. Replaying a batch does not change read results."""
        self._store(updates_df)
        fs = FileSystemClient(self.stored.spark, self.stored.root)
        segment_sizes = {
            int(segment): fs.size(path)
            for segment, path in self.stored.partitions().items()
        }
        for oldest in sorted(segment_sizes):
            newer = [segment for segment in segment_sizes if segment > oldest]
            if (
                sum(map(segment_sizes.get, newer))
                >= COMPACTION_RATIO * segment_sizes[oldest]
            ):
                self._store(
                    self._resolved(
                        self.stored.read().filter(F.col("segment") >= oldest)
                    ),
                    [oldest, *newer],
                )
                break
        self.stored.discard_own_stale_writes()

    def _resolved(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, [self.key], self.precedence).drop("segment")

    def _store(self, df: DataFrame, replaced_segments: Sequence[int] = ()) -> None:
        self.stored.replace_partitions(
            df.withColumn("segment", F.lit(self.stored.version())),
            cleared=replaced_segments,
        )
