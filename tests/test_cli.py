"""End-to-end CLI tests, from importing an extract to generating a contact list."""

import json
import shutil

import pytest

from holdfast.cli import main
from holdfast.plans import maintenance_sql, streams_sql
from holdfast.plans.catalog import QUERIES
from holdfast.plans.exploration_sql import SIGNUPS_BY_YEAR
from holdfast.sources.inputs import read_table
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import append_table_file, history


@pytest.fixture
def holdfast(spark, workspace, capsys):
    def run_cli(*args):
        main([*args, "--output", workspace.root], spark)
        return capsys.readouterr().out

    return run_cli


def test_stage_reruns_only_when_input_path_or_files_change(
    holdfast, small_dir, awkward_dir, tmp_path
):
    def run_panel_stage(data_dir):
        return json.loads(
            holdfast("run", "--input", str(data_dir), "--stage", "panel")
        )["stages_run"]

    input_dir = shutil.copytree(awkward_dir, tmp_path / "raw")
    assert [
        run_panel_stage(data_dir) for data_dir in (small_dir, input_dir, input_dir)
    ] == [["panel"], ["panel"], []]
    append_table_file(input_dir, "snapshots", history(123_456, [202412]))
    assert run_panel_stage(input_dir) == ["panel"]


def test_tunes_and_monitors_model_with_custom_features(holdfast, small_dir, workspace):
    model_args = (
        "--trees",
        "2",
        "--features",
        "monthly_leads",
        "has_renewed",
        "--add-features",
        "tenure",
    )
    model_args += (
        "--drop-features",
        "has_renewed",
        "--complete-accounts",
        "--min-leaf-weight",
        "1",
    )
    monthly_result = json.loads(holdfast("monthly", "--input", small_dir, *model_args))
    assert (
        monthly_result["campaign_month"] == "2024-12-01"
        and monthly_result["stages_run"][-1] == "contacts"
    )
    tuning_result = json.loads(holdfast("tune", *model_args, "--depth", "1", "2"))
    assert [trial["depth"] for trial in tuning_result["trials"]] == [1, 2]
    name, model = workspace.models.load()
    assert (name, model.features) == (
        tuning_result["model"],
        ["monthly_leads", "tenure"],
    )

    assert "contribution" in holdfast("explain") and "psi" in holdfast("drift")
    assert workspace.table(f"monitoring/drift/{name}").read().count() == 2 * 24
    holdfast("outcomes", "--archive", f"{small_dir}/past_predictions.parquet")
    outcomes_df = workspace.table("monitoring/prediction_outcomes").read()
    assert_matches_sql(
        outcomes_df, small_dir, maintenance_sql.PREDICTION_OUTCOME_BACKFILL
    )
    holdfast("backtest", *model_args, "--first-month", "202404", "--replay")
    assert_same_rows(
        workspace.table("backtests/1/replay")
        .read()
        .select("n_features", "horizon")
        .distinct(),
        [(2, 1)],
    )


def test_merge_rejects_batch_when_one_file_is_missing_a_column(
    holdfast, workspace, tmp_path
):
    for missing_column in (None, "monthly_leads"):
        file_path = append_table_file(
            tmp_path, "snapshots", history(1, [202301]), missing_column
        )
    file_path.rename(file_path.with_name("last.parquet"))
    with pytest.raises(
        SystemExit, match="last.parquet does not match.*monthly_leads is missing"
    ):
        holdfast("merge-snapshots", "--input", str(file_path.parent))
    assert not workspace.snapshots.exists()


def test_merge_export_and_stream_commands(holdfast, small_dir, workspace):
    holdfast("merge-snapshots", "--input", f"{small_dir}/snapshots.parquet")
    assert_matches_sql(
        workspace.snapshots.read(), small_dir, maintenance_sql.SNAPSHOT_UPSERT
    )
    updates_path = f"{small_dir}/account_updates.parquet"
    extract_path = f"{small_dir}/accounts.parquet"
    holdfast("merge-accounts", "--input", updates_path, "--extract", extract_path)
    assert_matches_sql(
        workspace.accounts.read(), small_dir, maintenance_sql.ACCOUNT_DIMENSION_MERGE
    )
    assert "score_sum" in holdfast("export", "--input", small_dir)
    holdfast("stream", "request-counts", "--input", small_dir)
    assert_matches_sql(
        workspace.table("live/request_counts").read(),
        small_dir,
        streams_sql.STREAM_CHURN_REQUESTS,
    )


def test_imports_extract_with_column_mapping(
    spark, holdfast, small_dir, workspace, tmp_path
):
    accounts_df = read_table(spark, small_dir, "accounts")
    accounts_df.withColumnRenamed("account_id", "customer_no").write.parquet(
        f"{tmp_path}/extract"
    )
    holdfast(
        "import",
        "accounts",
        "--input",
        f"{tmp_path}/extract",
        "--column",
        "account_id=customer_no",
    )
    assert_same_rows(read_table(spark, workspace.root, "accounts"), accounts_df)


def test_lists_queries_and_writes_query_results(holdfast, small_dir, workspace, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    holdfast("query", "signups_by_year", "--input", small_dir)
    assert_matches_sql(
        workspace.table("queries/signups_by_year").read(), small_dir, SIGNUPS_BY_YEAR
    )


@pytest.mark.parametrize(
    ("words", "message"),
    [
        (["score"], "No model is stored"),
        (["train"], "No complete table"),
        (["train", "--add-features", "age"], "no features named"),
        (["backtest", "--learning-rate", "2"], "at most 1"),
        (["prepare", "--input", "/no/such/folder"], "does not exist"),
    ],
)
def test_invalid_usage_exits_with_error_message(holdfast, words, message):
    with pytest.raises(SystemExit, match=message):
        holdfast(*words)
