"""Hyperparameter tuning job: evaluate candidates on a holdout month, then train and store the best one."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, fields
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.config import TRAINING_MONTHS
from holdfast.jobs.training import train_and_store
from holdfast.models.learners import BoostedTrees
from holdfast.models.training_set import FeatureSet
from holdfast.operators.ranking import compute_calibration
from holdfast.operators.reshape import create_literal_df, union_by_name
from holdfast.periods import Fold, Months, now, shift_period
from holdfast.sources.model_store import model_name
from holdfast.sources.scratch import checkpoint_df
from holdfast.sources.workspace import Workspace

log = logging.getLogger(__name__)

TRIAL_SCORES_SCHEMA = "candidate int, account_id bigint, churn int, prob double"
TRIALS_SCHEMA = (
    "candidate int, trees int, depth int, learning_rate double, min_leaf_weight double, row_sample double, "
    "column_sample double, seed bigint, logloss double, is_best boolean"
)


@dataclass(frozen=True)
class TuningRun:
    """Each candidate's hyperparameters, holdout loss and scores, and the name of the stored model, if any."""

    trials: DataFrame
    scores: DataFrame
    model: str | None


def build_candidate_grid(
    param_grid: Mapping[str, Sequence[float]],
) -> list[BoostedTrees]:
    """Return a learner for every hyperparameter combination, with the last parameter varying fastest."""
    valid_params = [param.name for param in fields(BoostedTrees)]
    if unknown_params := set(param_grid) - set(valid_params):
        raise ValueError(
            f"Unknown model settings {sorted(unknown_params)}; choose from {valid_params}"
        )
    return [
        BoostedTrees(**dict(zip(param_grid, values, strict=True)))
        for values in product(*param_grid.values())
    ]


def tune_and_store(
    workspace: Workspace,
    candidates: Sequence[BoostedTrees],
    months: Months = TRAINING_MONTHS,
    features: FeatureSet = FeatureSet(),
) -> TuningRun:
    """Evaluate the candidates on the last of ``months``, then refit the best on all of ``months`` and store it.

    Candidates are numbered from 1. Each trial trains on ``months`` shifted back by one month. The candidate with the
    lowest log loss is selected, with ties going to the first. Trial results are written to ``tuning/<model name>``,
    but trial models are discarded so that scoring never loads one. Nothing is trained or stored if the training data
    is missing a class or the holdout month is empty.
    """
    spark = workspace.spark
    fold = Fold(shift_period(months.first, -1), len(months))
    dataset = features.rows_of(
        workspace.features.read(), Months(fold.start, months.last)
    )
    training = dataset.during(fold.train)
    holdout = dataset.during(fold.val)
    if not (candidates and training.has_both_outcomes and holdout.n_rows):
        log.warning("There is nothing to tune on in %s and %s", fold.train, fold.val)
        return TuningRun(
            create_literal_df(spark, [], TRIALS_SCHEMA),
            create_literal_df(spark, [], TRIAL_SCORES_SCHEMA),
            None,
        )

    learners_by_id = dict(enumerate(candidates, start=1))

    def run_trial(trial_id: int) -> DataFrame:
        scored_df = (
            learners_by_id[trial_id].fit(training, features.names).score(holdout.rows)
        )
        return scored_df.select(
            F.lit(trial_id).alias("candidate"), "account_id", "churn", "prob"
        )

    scores_df = checkpoint_df(
        union_by_name(
            training.run_fits(
                run_trial, list(learners_by_id), BoostedTrees.fits_at_once
            )
        )
    )
    losses = dict(
        compute_calibration(scores_df, ["candidate"])
        .select("candidate", "logloss")
        .collect()
    )
    # Round before comparing, since floating-point summation order across tasks can change the last bit of equal losses.
    best_id = min(learners_by_id, key=lambda trial_id: round(losses[trial_id], 12))
    results = (
        (trial_id, *astuple(learner), losses[trial_id], trial_id == best_id)
        for trial_id, learner in learners_by_id.items()
    )
    name = model_name(now(), "tuned")
    trials_df = create_literal_df(spark, results, TRIALS_SCHEMA)
    workspace.table(f"tuning/{name}").replace(trials_df, features.notes())
    train_and_store(workspace, months, learners_by_id[best_id], name, features)
    return TuningRun(trials_df, scores_df, name)
