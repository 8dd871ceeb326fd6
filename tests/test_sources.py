"""Tests for schema validation, stored tables and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.operators.reshape import create_literal_df
from holdfast.plans.catalog import QUERIES
from holdfast.sources.files import FileSystemClient
from holdfast.sources.footers import FOOTERS_PER_TASK
from holdfast.sources.inputs import get_raw_fingerprint, read_table
from holdfast.sources.schemas import SchemaError
from holdfast.sources.scratch import new_scratch_dir, ensure_shared_dir
from tests.compare import assert_same_rows
from tests.tables import (
    Stopped,
    append_table_file,
    create_table_df,
    history,
    request,
    write_tables,
)


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, "month int, text string")


@pytest.fixture
def table(workspace, rows):
    stored_table = workspace.table("notes", partition_by="month")
    stored_table.replace(rows((1, "a"), (2, "b"), (3, "c")), {"source": "first"})
    return stored_table


def test_read_table_reports_missing_and_mistyped_columns_and_allows_extras(
    spark, small_dir, tmp_path
):
    accounts_df = read_table(spark, small_dir, "accounts").withColumn("extra", F.lit(1))
    accounts_df.write.parquet(f"{tmp_path}/wider/accounts.parquet")
    assert "extra" in read_table(spark, f"{tmp_path}/wider", "accounts").columns

    accounts_df.drop("province").withColumn("group_id", F.lit("x")).write.parquet(
        f"{tmp_path}/bad/accounts.parquet"
    )
    with pytest.raises(
        SchemaError, match="province is missing; group_id is string, not bigint"
    ):
        read_table(spark, f"{tmp_path}/bad", "accounts")


@pytest.mark.parametrize("name", ["labelled_panel", "input_validation"])
def test_job_fails_and_reports_file_with_missing_column(spark, tmp_path, name):
    data_dir = write_tables(tmp_path, snapshots=history(1, [202301]))
    invalid_file = append_table_file(
        tmp_path, "withdrawals", [request(1, "2023-02-02")], without="withdrawal_type"
    )
    invalid_file.rename(invalid_file.with_name("last [of all].parquet"))
    with pytest.raises(
        SchemaError,
        match=r"last \[of all\].parquet does not match.*withdrawal_type is missing",
    ):
        QUERIES[name](spark, data_dir)


@pytest.mark.parametrize("only_spark_reads", [False, True])
def test_detects_single_schema_mismatch_among_many_files(
    spark, configure, tmp_path, only_spark_reads
):
    configure(
        {
            "fs.viewfs.mounttable.deliveries.link./raw": tmp_path.as_uri(),
            "fs.viewfs.impl.disable.cache": "true",
        }
    )
    data_dir = (
        "viewfs://deliveries/raw/a folder"
        if only_spark_reads
        else str(tmp_path / "a folder")
    )
    for account_id in range(FOOTERS_PER_TASK + 1):
        append_table_file(
            tmp_path / "a folder", "snapshots", history(account_id, [202301])
        )
    assert read_table(spark, data_dir, "snapshots").count() == FOOTERS_PER_TASK + 1
    invalid_file = append_table_file(
        tmp_path / "a folder", "snapshots", [], without="has_active_contract"
    )
    with pytest.raises(
        SchemaError,
        match=f"{invalid_file.name} does not match.*has_active_contract is missing",
    ):
        read_table(spark, data_dir, "snapshots")


def test_read_table_discovers_partition_columns(spark, tmp_path):
    snapshots_df = create_table_df(spark, "snapshots", history(1, [202301, 202302]))
    snapshots_df.write.partitionBy("period_int").parquet(
        f"{tmp_path}/snapshots.parquet"
    )
    assert_same_rows(
        read_table(spark, str(tmp_path), "snapshots").select(snapshots_df.columns),
        snapshots_df,
    )


def test_raw_fingerprint_changes_only_when_files_change(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    fingerprints = [
        get_raw_fingerprint(spark, data_dir),
        get_raw_fingerprint(spark, data_dir),
    ]
    added_file = append_table_file(tmp_path, "withdrawals", [request(1, None)])
    fingerprints.append(get_raw_fingerprint(spark, data_dir))
    append_table_file(
        tmp_path, "withdrawals", [request(1, None, reason="Another reason")]
    ).replace(added_file)
    assert (
        fingerprints[0]
        == fingerprints[1]
        != fingerprints[2]
        != get_raw_fingerprint(spark, data_dir)
    )


def test_replace_accepts_df_derived_from_same_table(table):
    original_df = table.read()
    table.replace(original_df.filter("month > 1").withColumn("text", F.upper("text")))
    assert_same_rows(table.read(), [(2, "B"), (3, "C")])
    assert original_df.count() == 3
    assert table.notes() == {}


def test_partitions_are_replaced_added_and_cleared(table, rows):
    unchanged_dir = table.folders()[0]
    table.replace_partitions(
        rows((2, "new"), (4, "added")), cleared=[3], notes={"patched": True}
    )
    assert_same_rows(table.read(), [(1, "a"), (2, "new"), (4, "added")])
    assert unchanged_dir in table.folders()
    assert table.notes() == {"source": "first", "patched": True}


def test_failed_write_leaves_table_unchanged(table, rows):
    with pytest.raises(PySparkException):
        table.replace(
            rows((1, "x")).withColumn("text", F.raise_error("text").cast("string"))
        )
    assert (table.version(), table.read().count()) == (1, 3)


def test_unpublished_write_is_ignored_and_reported_as_stale(
    table, rows, stop_before_publishing
):
    stop_before_publishing("notes")
    with pytest.raises(Stopped):
        table.replace(rows((1, "x")))
    assert table.read().count() == 3
    assert len(table.stale_folders()) == 1


def test_merge_fails_on_concurrent_write_without_data_loss(workspace, table, rows):
    def resolve_with_concurrent_write(candidates_df):
        workspace.table("notes", partition_by="month").merge(
            rows((1, "quicker")), lambda df: df
        )
        return candidates_df

    with pytest.raises(FileExistsError):
        table.merge(rows((1, "slower")), resolve_with_concurrent_write)
    assert_same_rows(table.read().filter("month = 1"), [(1, "a"), (1, "quicker")])


def test_read_requires_only_latest_manifest(workspace, table, rows):
    table.replace_partitions(rows((4, "d")))
    Path(table.root, "_manifests", "000001.json").unlink()
    assert workspace.table("notes").read().count() == 4


def test_reading_unpublished_table_raises(workspace):
    with pytest.raises(FileNotFoundError, match="No complete table"):
        workspace.panel.read()


def test_stored_table_validates_schema_on_write_and_read(workspace, table, rows):
    with pytest.raises(SchemaError):
        workspace.panel.replace(rows())
    with pytest.raises(SchemaError):
        table.replace_partitions(rows((1, "a")).withColumn("text", F.lit(1)))
    with pytest.raises(SchemaError):
        workspace.table("notes", StructType.fromDDL("month bigint"), "month").read()


def test_csv_round_trip_preserves_text(workspace, rows):
    text_df = rows((1, ' a, "b"\nc\\'), (2, None), (3, "ñ"))
    csv_table = workspace.table("export", file_format="csv")
    csv_table.replace(text_df)
    assert_same_rows(csv_table.read(), text_df)


def test_writer_discards_only_its_own_stale_writes(workspace, table, rows):
    (other_writer_dir,) = table.write_folders()
    writer = workspace.table("notes", partition_by="month")
    writer.replace(rows((9, "kept")))
    for i in range(5):
        writer.replace_partitions(rows((1, str(i))))
        writer.discard_own_stale_writes(spare=2)
        assert writer.version() == i + 3
    assert_same_rows(writer.read(), [(9, "kept"), (1, "4")])
    assert Path(other_writer_dir).exists()
    assert len(writer.stale_folders()) == 2


def test_publish_json_does_not_overwrite_existing_file(spark, tmp_path):
    fs = FileSystemClient(spark, str(tmp_path))
    path = f"{tmp_path}/record.json"
    fs.publish_json(path, "first")
    with pytest.raises(FileExistsError):
        fs.publish_json(path, "second")
    assert fs.read_json(path) == "first"


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    assert new_scratch_dir(spark) != new_scratch_dir(spark)
    assert new_scratch_dir(spark).startswith(ensure_shared_dir(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_shared_dir(fake_spark)
