"""Tests for streaming queries with out-of-order input, mid-batch failures and restarts."""

from datetime import datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from holdfast.plans import streams_sql
from holdfast.session import STREAMING_SETTINGS
from holdfast.sources.schemas import SchemaError
from holdfast.sources.stored import StoredTable
from holdfast.streaming import requests, snapshots
from holdfast.streaming.runtime import Pace
from holdfast.streaming.sinks import RunningTotals, UpsertLog
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import (
    Stopped,
    append_table_file,
    create_table_df,
    history,
    request,
    make_snapshot,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

STREAMS = {
    requests.REQUEST_COUNTS: (
        requests.start_request_counts,
        requests.read_request_counts,
    ),
    requests.FIRST_CHURNS: (requests.start_first_churns, requests.read_first_churns),
    snapshots.MONTHLY_TOTALS: (
        snapshots.start_monthly_totals,
        snapshots.read_monthly_totals,
    ),
    snapshots.ROLLING_FEATURES: (
        snapshots.start_rolling_features,
        snapshots.read_rolling_features,
    ),
}
SQL_STATEMENTS = {
    requests.REQUEST_COUNTS: streams_sql.STREAM_CHURN_REQUESTS,
    requests.FIRST_CHURNS: streams_sql.STREAM_FIRST_CHURN,
    snapshots.MONTHLY_TOTALS: streams_sql.STREAM_MONTHLY_TREND,
    snapshots.ROLLING_FEATURES: streams_sql.STREAM_ROLLING_FEATURES,
}


@pytest.mark.parametrize("table", STREAMS)
def test_stream_output_is_exactly_once_across_restarts(
    workspace, tmp_path, monkeypatch, stop_before_publishing, table
):
    (start, read), rows_by_table, input_dir = (
        STREAMS[table],
        generate_edge_case_tables(),
        tmp_path / "arrivals",
    )
    for name in ("snapshots", "withdrawals"):
        Random(name).shuffle(rows_by_table[name])

    def ingest_chunks(*chunk_ids):
        for chunk_id in chunk_ids:
            for name in ("snapshots", "withdrawals"):
                append_table_file(input_dir, name, rows_by_table[name][chunk_id::5])
        query = start(str(input_dir), workspace, ONE_FILE_PER_BATCH)
        query.awaitTermination()
        return query

    def stop_after_publishing(_):
        raise Stopped(table)

    ingest_chunks(0, 1)
    assert_matches_sql(read(workspace), str(input_dir), SQL_STATEMENTS[table])
    stop_before_publishing(table)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        ingest_chunks(2, 3)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(StoredTable, "discard_own_stale_writes", stop_after_publishing)
        ingest_chunks()
    assert ingest_chunks(4, 0).lastProgress.batchId == 5
    assert_matches_sql(read(workspace), str(input_dir), SQL_STATEMENTS[table])


@pytest.mark.parametrize("table", STREAMS)
def test_incremental_writes_and_state_updates_are_bounded_by_batch_size(
    workspace, tmp_path, table
):
    (start, read), months = STREAMS[table], range(202301, 202306)
    append_table_file(
        tmp_path,
        "snapshots",
        [row for account_id in range(5000) for row in history(account_id, months)],
    )
    append_table_file(
        tmp_path,
        "withdrawals",
        [request(account_id, "2023-05-09") for account_id in range(5000)] * 2,
    )
    start(str(tmp_path), workspace).awaitTermination()
    files_before = set(Path(workspace.root).rglob("*.parquet"))

    late_update = {
        "monthly_leads": 7,
        "monthly_total_invoice": 0.1,
        "loaded_at": datetime(2025, 2, 1),
    }
    append_table_file(
        tmp_path,
        "snapshots",
        [make_snapshot(499 * i, months[i % 5], **late_update) for i in range(10)],
    )
    append_table_file(
        tmp_path,
        "withdrawals",
        [request(499 * i, f"2023-0{i % 5 + 2}-01") for i in range(10)],
    )
    query = start(str(tmp_path), workspace)
    query.awaitTermination()

    new_files = set(Path(workspace.root).rglob("*.parquet")) - files_before
    assert 0 < sum(pq.read_metadata(file).num_rows for file in new_files) <= 10
    (state_metrics,) = query.lastProgress.stateOperators
    assert state_metrics.numRowsUpdated <= 10
    assert table != requests.REQUEST_COUNTS or state_metrics.numRowsTotal == 5010
    assert_matches_sql(read(workspace), str(tmp_path), SQL_STATEMENTS[table])


def test_upsert_log_compacts_only_small_segments(spark, workspace):
    log = UpsertLog(workspace, "log", "id", [F.desc("segment")])
    log.append(spark.range(50_000).withColumn("batch", F.lit(0)))
    (large_segment_dir,) = log.stored.folders()
    for batch_id in range(1, 10):
        log.append(
            spark.range(batch_id, batch_id + 2, 1, 1).withColumn(
                "batch", F.lit(batch_id)
            )
        )
    assert large_segment_dir in log.stored.folders() and len(log.stored.folders()) <= 5
    assert log.read().count() == 50_000
    assert_same_rows(
        log.read().filter("batch > 0"), [(key, min(key, 9)) for key in range(1, 11)]
    )


def test_running_totals_skip_replayed_batch_and_reject_older_batch_ids(
    spark, workspace
):
    totals = RunningTotals(workspace, "totals", "id")
    amounts_df = spark.range(1).withColumn("amount", F.lit(1))
    for batch_id in (0, 1, 1, 2):
        totals.add(amounts_df, batch_id)
    with pytest.raises(ValueError, match="ends at batch 2"):
        totals.add(amounts_df, 0)
    assert_same_rows(totals.stored.read(), [(0, 3)])


def test_late_snapshot_moves_first_churn_earlier(workspace, configure, tmp_path):
    configure(STREAMING_SETTINGS)

    def run_and_collect_churn_periods():
        requests.start_first_churns(str(tmp_path), workspace).awaitTermination()
        return [
            row.churn_period for row in requests.read_first_churns(workspace).collect()
        ]

    append_table_file(
        tmp_path, "withdrawals", [request(1, "2023-03-05"), request(1, "2023-06-05")]
    )
    for period, expected in ((202301, []), (202305, [202305]), (202302, [202302])):
        append_table_file(tmp_path, "snapshots", history(1, [period]))
        assert run_and_collect_churn_periods() == expected


def test_running_stream_ingests_files_from_initially_empty_dir(workspace, tmp_path):
    (tmp_path / "snapshots.parquet").mkdir()
    query = snapshots.start_monthly_totals(
        str(tmp_path), workspace, Pace(every="100 milliseconds")
    )
    try:
        for account_id, periods in ((1, [202301, 202302]), (2, [202302])):
            append_table_file(
                tmp_path / "draft", "snapshots", history(account_id, periods)
            ).rename(tmp_path / "snapshots.parquet" / f"{account_id}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    totals_df = snapshots.read_monthly_totals(workspace)
    assert_same_rows(
        totals_df.select(F.month("month_period"), "n_accounts"), [(1, 1), (2, 2)]
    )


def test_stream_rejects_files_with_missing_column_at_startup(
    spark, workspace, tmp_path
):
    create_table_df(spark, "withdrawals", []).drop("withdrawal_type").write.parquet(
        f"{tmp_path}/withdrawals.parquet"
    )
    with pytest.raises(SchemaError, match="withdrawal_type is missing"):
        requests.start_request_counts(str(tmp_path), workspace)


def test_running_stream_fails_on_missing_column_and_recovers_after_file_is_fixed(
    workspace, tmp_path
):
    append_table_file(tmp_path, "withdrawals", [request(1, None)])
    second_file = tmp_path / "withdrawals.parquet" / "second.parquet"
    rows = [request(2, None)]
    query = requests.start_request_counts(
        str(tmp_path), workspace, Pace(every="100 milliseconds")
    )
    try:
        query.processAllAvailable()
        append_table_file(
            tmp_path / "draft", "withdrawals", rows, without="withdrawal_type"
        ).rename(second_file)
        with pytest.raises(
            StreamingQueryException,
            match="second.parquet does not match.*withdrawal_type is missing",
        ):
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(requests.read_request_counts(workspace), [(None, 1, 1, 0)])

    append_table_file(tmp_path / "draft", "withdrawals", rows).replace(second_file)
    requests.start_request_counts(str(tmp_path), workspace).awaitTermination()
    assert_same_rows(requests.read_request_counts(workspace), [(None, 2, 2, 0)])


def test_null_key_fails_stream_and_leaves_table_unchanged(workspace, tmp_path):
    append_table_file(tmp_path, "withdrawals", [request(1, None)])
    requests.start_request_counts(str(tmp_path), workspace).awaitTermination()
    append_table_file(
        tmp_path, "withdrawals", [request(1, None) | {"withdrawal_id": None}]
    )
    with pytest.raises(StreamingQueryException, match="rows without withdrawal_id"):
        requests.start_request_counts(str(tmp_path), workspace).awaitTermination()
    assert_same_rows(requests.read_request_counts(workspace), [(None, 1, 1, 0)])
