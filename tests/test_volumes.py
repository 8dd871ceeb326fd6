"""Tests for the data volume that jobs process, in total and per task."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from holdfast.columns import RATIOS
from holdfast.jobs.panel import prepare_panel
from holdfast.models.learners import BoostedTrees
from holdfast.plans.modelling import raw_to_scores_run
from holdfast.sources.inputs import read_raw


def test_panel_file_count_is_bounded_with_many_shuffle_partitions(
    spark, small_dir, workspace, configure, as_if_large
):
    num_cores = spark.sparkContext.defaultParallelism
    configure({"spark.sql.shuffle.partitions": str(4 * num_cores)})
    prepare_panel(read_raw(spark, small_dir), workspace)
    partition_dirs = Path(workspace.panel.root).glob("write=*/period_int=*")
    assert (
        0
        < max(
            len(list(partition_dir.glob("part-*.parquet")))
            for partition_dir in partition_dirs
        )
        <= num_cores
    )


def test_run_summary_does_not_rescan_csv_export_per_metric(spark, small_dir):
    summary_df = raw_to_scores_run(spark, small_dir, BoostedTrees(trees=1))
    assert "csv" not in summary_df._jdf.queryExecution().optimizedPlan().toString()
    assert (
        summary_df.filter("mean_score BETWEEN 0 AND 1").count()
        == summary_df.count()
        > 0
    )
