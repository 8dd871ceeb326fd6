"""Test the physical plan properties that determine whether a query scales on a cluster."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from holdfast.functions.dates import timestamp_ntz_literal
from holdfast.jobs.panel import prepare_panel
from holdfast.operators.features import build_features
from holdfast.operators.labels import build_panel
from holdfast.operators.quality import snapshot_findings
from holdfast.operators.ranking import roc_points
from holdfast.operators.skew import salted_join
from holdfast.operators.splits import in_months
from holdfast.operators.versions import current_snapshots
from holdfast.periods import Months
from holdfast.plans.catalog import QUERIES
from holdfast.sources.inputs import read_raw
from tests.compare import assert_same_rows
from tests.tables import create_raw_tables, make_snapshot

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan_of(configure):
    """Return a function that renders a DataFrame's physical plan as text.

    Adaptive query execution is disabled so that plans are not optimised for the small test tables.
    """
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "5000",
        }
    )
    return lambda df: df._jdf.queryExecution().executedPlan().toString()


def find_hash_shuffles(plan):
    return [
        line
        for line in plan.splitlines()
        if re.search(r"- Exchange hashpartitioning", line)
    ]


def get_max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_snapshot_versions_are_partially_deduplicated_before_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(current_snapshots(read_raw(spark, small_dir).snapshots))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_panel_scans_and_shuffles_wide_rows_once(spark, small_dir, plan_of):
    plan = plan_of(build_panel(read_raw(spark, small_dir)))
    narrow_schema, wide_schema = sorted(
        re.findall(r"FileScan.*snapshots.*ReadSchema: (.*)", plan), key=len
    )
    assert narrow_schema == "struct<account_id:bigint,period_int:int>"
    assert "monthly_visits" in wide_schema
    # One shuffle each for snapshot deduplication, churn evidence and labels.
    assert len(find_hash_shuffles(plan)) == 3


def test_features_shuffle_panel_once_and_month_filters_prune_partitions(
    spark, small_dir, workspace, plan_of
):
    raw = read_raw(spark, small_dir)
    prepare_panel(raw, workspace)
    plan = plan_of(build_features(workspace.panel.read(), raw.accounts))
    # The second shuffle and sort are for the accounts table.
    assert len(find_hash_shuffles(plan)) == len(re.findall(r"\) Sort ", plan)) == 2
    pruned_plan = plan_of(
        workspace.panel.read().filter(in_months(Months(202401, 202403)))
    )
    assert re.search(r"PartitionFilters: \[[^]]*202401[^]]*202403", pruned_plan)


def test_account_filter_is_pushed_down_to_every_scan(spark, small_dir, plan_of):
    scans = re.findall(
        r"FileScan.*", plan_of(QUERIES["account_history"](spark, small_dir, 140))
    )
    assert len(scans) == 3
    assert all("EqualTo(account_id,140)" in scan for scan in scans)


def test_salted_join_distributes_hot_key_and_preserves_rows(spark):
    facts_df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") < 25_000, 0).otherwise(F.col("id"))
    )
    lookup_df = spark.range(0, 30_000, 2).select(
        F.col("id").alias("key"), (F.col("id") + 1).alias("found")
    )
    joined_df = salted_join(facts_df, lookup_df, ["key"], "id", "left")
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key", "left"))
    assert get_max_partition_fraction(joined_df) < 0.3


def test_validating_heavily_restated_month_avoids_partition_skew(spark):
    raw = create_raw_tables(spark, snapshots=[make_snapshot(1, 202301)])
    load_offset = F.make_dt_interval(secs=F.col("second"))
    versions_df = raw.snapshots.withColumn(
        "second", F.explode(F.sequence(F.lit(1), F.lit(20_000)))
    )
    restated_df = versions_df.withColumn(
        "loaded_at", timestamp_ntz_literal(datetime(2023, 2, 1)) + load_offset
    ).drop("second")
    assert (
        get_max_partition_fraction(
            snapshot_findings(raw._replace(snapshots=restated_df))
        )
        < 0.3
    )


def test_ranking_single_group_of_clustered_scores_avoids_partition_skew(spark):
    roc_df = roc_points(
        spark.range(3_000_000).selectExpr(
            "id % 2 AS churn", "0.03 + id * 1e-12 AS prob"
        )
    )
    assert (
        roc_df.filter("tp = (point_no + 1) DIV 2 AND fp = point_no DIV 2").count()
        == 3_000_001
    )
    assert get_max_partition_fraction(roc_df) < 0.3
