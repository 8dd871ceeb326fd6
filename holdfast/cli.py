"""The command line: ``python -m holdfast <command>``, or ``holdfast/__main__.py`` under spark-submit."""

from __future__ import annotations

import json
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from holdfast import config
from holdfast.columns import MODEL_FEATURES
from holdfast.jobs import exports, merges, monitoring
from holdfast.jobs.backtest import BACKTEST_LEARNER, Backtest
from holdfast.jobs.backtest_report import write_backtest_report
from holdfast.jobs.end_to_end import STAGES, run_stages
from holdfast.jobs.exploration import write_exploration_report
from holdfast.jobs.features import store_features, store_month_features
from holdfast.jobs.importing import import_extract
from holdfast.jobs.monthly import run_month
from holdfast.jobs.panel import prepare_panel, refresh_panel
from holdfast.jobs.scoring import score_and_export
from holdfast.jobs.training import train_and_store, with_best_tree_count
from holdfast.jobs.tuning import build_candidate_grid, tune_and_store
from holdfast.jobs.validation import validate_inputs
from holdfast.models.learners import BoostedTrees
from holdfast.models.training_set import FeatureSet
from holdfast.periods import Months, first_day, now, sliding_folds
from holdfast.plans import catalog
from holdfast.session import STREAMING_SETTINGS, get_session
from holdfast.sources import schemas
from holdfast.sources.footers import read_checked
from holdfast.sources.inputs import get_raw_fingerprint, read_raw, read_table
from holdfast.sources.model_store import ModelNotFoundError, model_name
from holdfast.sources.workspace import Workspace
from holdfast.streaming import requests, scoring, snapshots
from holdfast.streaming.runtime import Pace

STREAMS = {
    "request-counts": requests.start_request_counts,
    "first-churns": requests.start_first_churns,
    "monthly-totals": snapshots.start_monthly_totals,
    "rolling-features": snapshots.start_rolling_features,
    "scores": scoring.start_scoring,
    "file-scores": scoring.start_file_scoring,
}

# Mistakes in the input or the arguments, which need a message and no stack trace.
USER_ERRORS = (
    AnalysisException,
    FileExistsError,
    FileNotFoundError,
    ModelNotFoundError,
    ValueError,
)

Command = Callable[[Workspace, Namespace], None]


def _period(text: str) -> int:
    try:
        first_day(int(text))
    except ValueError:
        raise ArgumentTypeError(f"{text!r} is not a month in the form YYYYMM") from None
    return int(text)


def _assignment(text: str) -> tuple[str, str]:
    name, _, expression = text.partition("=")
    if not expression:
        raise ArgumentTypeError(f"{text!r} is not of the form COLUMN=SQL")
    return name, expression


def _build_label_policy(args: Namespace) -> config.LabelPolicy:
    policy = config.LENIENT_POLICY if args.lenient else config.STRICT_POLICY
    return replace(policy, horizon=args.horizon, latest_period=args.latest_period)


def _get_hyperparameters(args: Namespace) -> dict[str, Any]:
    return {name: getattr(args, name) for name in asdict(BoostedTrees())}


def _build_learner(args: Namespace) -> BoostedTrees:
    return BoostedTrees(**_get_hyperparameters(args))


def _build_feature_set(args: Namespace) -> FeatureSet:
    names = (*args.features, *args.add_features)
    if unused := set(args.drop_features) - set(names):
        raise ValueError(
            f"Cannot drop {sorted(unused)}, which are not among the model's features"
        )
    return FeatureSet(
        tuple(name for name in names if name not in args.drop_features),
        args.complete_accounts,
    )


def _build_campaign(args: Namespace) -> config.Campaign:
    return config.Campaign(args.action_cost, args.account_value, args.success_rate)


def _import(workspace: Workspace, args: Namespace) -> None:
    """Convert a Parquet extract into an input table."""
    # All files must agree with the one that Spark takes the columns from.
    extract = read_checked(
        workspace.spark, args.input, workspace.spark.read.parquet(args.input).schema
    )
    import_extract(extract, args.table, workspace.root, dict(args.column))


def _validate(workspace: Workspace, args: Namespace) -> None:
    """Count the raw rows that break an assumption and set them aside."""
    validate_inputs(read_raw(workspace.spark, args.input), workspace).show()


def _explore(workspace: Workspace, args: Namespace) -> None:
    """Store the descriptive report on the raw tables."""
    write_exploration_report(read_raw(workspace.spark, args.input), workspace).show(
        vertical=True
    )


def _prepare(workspace: Workspace, args: Namespace) -> None:
    """Build the labelled panel."""
    origin = get_raw_fingerprint(workspace.spark, args.input)
    print(
        json.dumps(
            prepare_panel(
                read_raw(workspace.spark, args.input),
                workspace,
                _build_label_policy(args),
                origin,
            )
        )
    )


def _refresh(workspace: Workspace, args: Namespace) -> None:
    """Bring the stored panel up to date and log what changed."""
    origin = get_raw_fingerprint(workspace.spark, args.input)
    changes = refresh_panel(
        read_raw(workspace.spark, args.input),
        workspace,
        _build_label_policy(args),
        origin,
    )
    changes.groupBy("merge_action").count().show()


def _features(workspace: Workspace, args: Namespace) -> None:
    """Build the feature table from the stored panel."""
    store_features(
        read_table(workspace.spark, args.input, "accounts"),
        workspace,
        args.repair_flags,
    )


def _append_month(workspace: Workspace, args: Namespace) -> None:
    """Add or replace one month of the feature table."""
    store_month_features(
        read_table(workspace.spark, args.input, "accounts"), workspace, args.month
    )


def _train(workspace: Workspace, args: Namespace) -> None:
    """Fit and store a churn model."""
    months = Months.ending(args.last_month, args.months)
    learner = _build_learner(args)
    features = _build_feature_set(args)
    if args.stop_early:
        learner = with_best_tree_count(workspace, months, learner, features)
    run = train_and_store(
        workspace, months, learner, model_name(now(), args.label), features
    )
    print(json.dumps({"model": run.name, **run.loss_history().tail(1)[0].asDict()}))


def _tune(workspace: Workspace, args: Namespace) -> None:
    """Try every combination of the given settings on the last month, and store a model with the best."""
    months = Months.ending(args.last_month, args.months)
    run = tune_and_store(
        workspace,
        build_candidate_grid(_get_hyperparameters(args)),
        months,
        _build_feature_set(args),
    )
    print(
        json.dumps(
            {
                "model": run.model,
                "trials": [trial.asDict() for trial in run.trials.collect()],
            }
        )
    )


def _score(workspace: Workspace, args: Namespace) -> None:
    """Score the feature table with a stored model and export the predictions."""
    run = score_and_export(
        workspace,
        args.model,
        args.run_at,
        Months(args.month, args.month) if args.month else None,
    )
    print(
        json.dumps({"roc_auc": run.roc_auc, "average_precision": run.average_precision})
    )


def _run(workspace: Workspace, args: Namespace) -> None:
    """Go from the raw tables to exported predictions, keeping the stages that are finished."""
    months = Months.ending(args.last_month, args.months)
    learner = _build_learner(args)
    features = _build_feature_set(args)
    stages = args.stage or STAGES
    ran = run_stages(
        args.input,
        workspace,
        stages,
        _build_label_policy(args),
        months,
        learner,
        args.run_at,
        args.redo,
        features,
    )
    print(json.dumps({"stages_run": ran}))


def _monthly(workspace: Workspace, args: Namespace) -> None:
    """Go from the newest raw tables to a contact list, with a fresh model and a threshold from a held-out month."""
    model = _build_learner(args), _build_feature_set(args)
    run = run_month(
        args.input,
        workspace,
        _build_label_policy(args),
        *model,
        _build_campaign(args),
        args.months,
        args.as_of,
    )
    print(json.dumps(asdict(run), default=str))


def _backtest(workspace: Workspace, args: Namespace) -> None:
    """Run or resume a walk-forward backtest and store its report."""
    backtest = Backtest(workspace, args.id)
    folds = sliding_folds(Months(args.first_month, args.last_month))
    run = backtest.run(
        folds, _build_learner(args), _build_campaign(args), _build_feature_set(args)
    )
    write_backtest_report(backtest)
    if args.replay:
        workspace.table(f"{backtest.folder}/replay").replace(
            backtest.replay(args.last_month)
        )
    print(
        json.dumps(
            {
                outcome: [fold.start for fold in folds]
                for outcome, folds in vars(run).items()
            }
        )
    )


def _merge_snapshots(workspace: Workspace, args: Namespace) -> None:
    """Merge a Parquet delivery of snapshots into the table of current ones."""
    delivery = read_checked(workspace.spark, args.input, schemas.SNAPSHOTS)
    print(json.dumps({"months": merges.merge_snapshots(delivery, workspace)}))


def _merge_accounts(workspace: Workspace, args: Namespace) -> None:
    """Merge a Parquet feed of changed accounts into the stored dimension."""
    read = partial(read_checked, workspace.spark, declared=schemas.ACCOUNTS)
    merges.merge_account_updates(
        read(args.input), workspace, read(args.extract) if args.extract else None
    )


def _merge_risk(workspace: Workspace, args: Namespace) -> None:
    """Merge exported predictions into the table of each account's current risk."""
    merges.merge_risk(exports.read_predictions(workspace, args.export), workspace)


def _export(workspace: Workspace, args: Namespace) -> None:
    """Export the archived predictions as CSV and show their control totals."""
    exports.export_predictions(
        read_table(workspace.spark, args.input, "past_predictions"), workspace
    )
    exports.reconcile_exports(workspace).show(truncate=False)


def _contacts(workspace: Workspace, args: Namespace) -> None:
    """Export the accounts to contact, from the latest exported predictions."""
    campaign = _build_campaign(args)
    threshold = args.threshold
    if args.backtest is not None:
        threshold = Backtest(workspace, args.backtest).best_threshold(campaign)
    accounts = read_table(workspace.spark, args.input, "accounts")
    horizon = workspace.panel.notes().get("horizon", config.STRICT_POLICY.horizon)
    predictions = exports.without_newest_labels(
        exports.read_predictions(workspace), horizon
    )
    exports.export_contact_list(predictions, accounts, workspace, campaign, threshold)


def _explain(workspace: Workspace, args: Namespace) -> None:
    """Split each account's score into the contributions of its features."""
    explanations = monitoring.write_explanations(workspace, args.model, args.month)
    explanations.orderBy(F.desc("contribution")).show(truncate=False)


def _drift(workspace: Workspace, args: Namespace) -> None:
    """Measure how far each month's features lie from a model's training months."""
    monitoring.write_drift_report(workspace, args.model).orderBy(
        F.desc("month_period"), F.desc("psi")
    ).show(truncate=False)


def _outcomes(workspace: Workspace, args: Namespace) -> None:
    """Give past predictions the outcomes in the stored panel, and measure each run against them."""
    if args.archive:
        predictions = read_checked(workspace.spark, args.archive, schemas.PREDICTIONS)
    else:
        predictions = exports.read_predictions(workspace)
    monitoring.backfill_outcomes(predictions, workspace.panel.read(), workspace)
    workspace.table(monitoring.RUN_QUALITY_TABLE).read().orderBy(F.desc("run_at")).show(
        truncate=False
    )


def _stream(workspace: Workspace, args: Namespace) -> None:
    """Keep a table up to date as files arrive."""
    STREAMS[args.name](
        args.input, workspace, Pace(args.every, args.files_per_batch)
    ).awaitTermination()


def _query(workspace: Workspace, args: Namespace) -> None:
    """Run a ready-made query, store its result and show the first rows."""
    result = workspace.table(f"queries/{args.name}")
    result.replace(catalog.QUERIES[args.name](workspace.spark, args.input))
    result.read().show()
    print(*result.folders())


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="holdfast", description="Churn analytics for subscription businesses."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add(
        run: Command,
        reads: str | None = "folder of input tables",
        writes: str = "workspace",
    ) -> ArgumentParser:
        command = commands.add_parser(
            run.__name__[1:].replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
        )
        command.set_defaults(run=run)
        if reads:
            command.add_argument("--input", required=True, metavar="PATH", help=reads)
        command.add_argument("--output", required=True, metavar="FOLDER", help=writes)
        return command

    def add_label_options(command: ArgumentParser) -> None:
        command.add_argument(
            "--lenient", action="store_true", help="count incomplete requests as churn"
        )
        command.add_argument(
            "--horizon",
            type=int,
            default=config.STRICT_POLICY.horizon,
            help="months of warning",
        )
        command.add_argument(
            "--latest-period",
            type=_period,
            help="month that accounts without churn must reach",
        )

    def add_model_options(
        command: ArgumentParser, defaults: BoostedTrees, several: bool = False
    ) -> None:
        for name, value in asdict(defaults).items():
            values = (
                {"nargs": "+", "default": [value]} if several else {"default": value}
            )
            command.add_argument(
                f"--{name.replace('_', '-')}",
                type=type(value),
                help=f"default: {value}",
                **values,
            )
        names = {"nargs": "+", "metavar": "NAME"}
        command.add_argument(
            "--features",
            default=MODEL_FEATURES,
            help="default: the standard 59",
            **names,
        )
        command.add_argument(
            "--add-features", default=[], help="use these as well", **names
        )
        command.add_argument(
            "--drop-features", default=[], help="leave these out", **names
        )
        command.add_argument(
            "--complete-accounts",
            action="store_true",
            help="drop accounts with a null contract age",
        )

    def add_training_options(command: ArgumentParser, several: bool = False) -> None:
        command.add_argument(
            "--last-month",
            type=_period,
            default=config.TRAINING_MONTHS.last,
            metavar="YYYYMM",
        )
        command.add_argument(
            "--months",
            type=int,
            default=len(config.TRAINING_MONTHS),
            help="months to train on",
        )
        add_model_options(command, BoostedTrees(), several)

    def add_campaign_options(command: ArgumentParser) -> None:
        for name, value in asdict(config.CAMPAIGN).items():
            command.add_argument(
                f"--{name.replace('_', '-')}",
                type=float,
                default=value,
                help=f"default: {value}",
            )

    command = add(_import, reads="Parquet extract", writes="folder of input tables")
    command.add_argument(
        "table", choices=("accounts", "account_updates", "snapshots", "withdrawals")
    )
    command.add_argument(
        "--column", type=_assignment, action="append", default=[], metavar="COLUMN=SQL"
    )

    add(_validate)
    add(_explore)
    add_label_options(add(_prepare))
    add_label_options(add(_refresh))
    add(_features).add_argument(
        "--repair-flags", action="store_true", help="repair lapsed contract flags first"
    )
    add(_append_month).add_argument(
        "--month", type=_period, metavar="YYYYMM", help="default: the newest"
    )

    command = add(_train, reads=None)
    add_training_options(command)
    command.add_argument(
        "--stop-early",
        action="store_true",
        help="let the last month choose the number of trees",
    )
    command.add_argument(
        "--label", default="churn", help="follows the time in the model's name"
    )

    add_training_options(add(_tune, reads=None), several=True)

    command = add(_score, reads=None)
    command.add_argument("--model", help="default: the newest")
    command.add_argument(
        "--run-at", type=datetime.fromisoformat, help="default: now, in UTC"
    )
    command.add_argument(
        "--month", type=_period, metavar="YYYYMM", help="default: all months"
    )

    command = add(_run)
    add_label_options(command)
    add_training_options(command)
    command.add_argument(
        "--run-at", type=datetime.fromisoformat, help="default: now, in UTC"
    )
    command.add_argument(
        "--stage", choices=STAGES, action="append", help="may be repeated; default: all"
    )
    command.add_argument(
        "--redo", action="store_true", help="run the stages even if they are finished"
    )

    command = add(_monthly)
    add_label_options(command)
    add_model_options(command, BoostedTrees())
    add_campaign_options(command)
    command.add_argument(
        "--months",
        type=int,
        default=len(config.TRAINING_MONTHS),
        help="months to train on",
    )
    command.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="ignore what was delivered from this time on",
    )

    command = add(_backtest, reads=None)
    command.add_argument(
        "--id", type=int, default=1, help="number under which the backtest is stored"
    )
    command.add_argument(
        "--first-month",
        type=_period,
        default=config.BACKTEST_MONTHS.first,
        metavar="YYYYMM",
    )
    command.add_argument(
        "--last-month",
        type=_period,
        default=config.BACKTEST_MONTHS.last,
        metavar="YYYYMM",
    )
    command.add_argument(
        "--replay",
        action="store_true",
        help="also score all later months with each fold's model",
    )
    add_model_options(command, BACKTEST_LEARNER)
    add_campaign_options(command)

    add(_merge_snapshots, reads="Parquet delivery")
    add(_merge_accounts, reads="Parquet feed").add_argument(
        "--extract", help="full dimension to start from"
    )
    add(_merge_risk, reads=None).add_argument(
        "--export", help="name of one export; default: all"
    )
    add(_export)

    command = add(_contacts)
    choice = command.add_mutually_exclusive_group()
    choice.add_argument(
        "--threshold",
        type=float,
        help="default: what paid best on the run's earlier months",
    )
    choice.add_argument(
        "--backtest",
        type=int,
        metavar="ID",
        help="take the threshold that paid best in this backtest",
    )
    add_campaign_options(command)

    command = add(_explain, reads=None)
    command.add_argument("--model", help="default: the newest")
    command.add_argument(
        "--month", type=_period, metavar="YYYYMM", help="default: the newest"
    )
    add(_drift, reads=None).add_argument("--model", help="default: the newest")
    add(_outcomes, reads=None).add_argument(
        "--archive", metavar="PATH", help="Parquet; default: the exported runs"
    )

    command = add(
        _stream,
        reads="folder of input tables; for scores the feature table; for file-scores any folder",
    )
    command.add_argument("name", choices=STREAMS)
    command.add_argument(
        "--every", help="keep running at this interval, such as '10 minutes'"
    )
    command.add_argument("--files-per-batch", type=int, default=Pace.files_per_batch)

    add(_query).add_argument(
        "name", choices=catalog.QUERIES, metavar="name", help="see the list command"
    )
    commands.add_parser("list", help="Describe the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, in ``spark`` if given and otherwise in a new session."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:30}{catalog.get_query_summary(name)}"
                for name in catalog.QUERIES
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    spark = spark or get_session(
        f"holdfast {args.command}", STREAMING_SETTINGS if args.run is _stream else None
    )
    try:
        args.run(Workspace(spark, args.output), args)
    except USER_ERRORS as error:
        sys.exit(f"holdfast {args.command}: {error}")
