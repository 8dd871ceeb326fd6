"""Time-ordered training and validation splits."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.reshape import fill_missing_rows, create_literal_df
from holdfast.periods import Fold, Months, first_day


def in_months(months: Months) -> Column:
    """Return a predicate for rows within ``months``. On a stored stage this enables partition pruning."""
    return F.col("period_int").between(months.first, months.last)


def _iter_splits(folds: Sequence[Fold]) -> Iterator[tuple[Fold, str, Months]]:
    for fold in folds:
        yield fold, "train", fold.train
        yield fold, "val", fold.val


def tag_splits(df: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Replicate each row for every fold that uses it, tagged with the ``fold`` and ``split`` (train or val)."""
    assignments = [
        (period, fold.name, split)
        for fold, split, months in _iter_splits(folds)
        for period in months
    ]
    # Safe to broadcast: one row per fold and month, regardless of data volume.
    calendar_df = F.broadcast(
        create_literal_df(
            df.sparkSession, assignments, "period_int int, fold date, split string"
        )
    )
    in_any_fold = F.col("period_int").isin(
        sorted({period for period, _, _ in assignments})
    )
    return df.filter(in_any_fold).join(calendar_df, "period_int")


def split_sizes(panel: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Return the month range, row count, account count and churn per fold and split, including empty splits."""
    # Repartition by account first so that rows replicated across overlapping folds are not shuffled.
    tagged_df = tag_splits(
        panel.select("account_id", "period_int", "churn").repartition("account_id"),
        folds,
    )
    sizes_df = (
        tagged_df.groupBy("account_id", "fold", "split")
        .agg(F.count("*").alias("n_rows"), F.sum("churn").alias("churners"))
        .groupBy("fold", "split")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_accounts"),
            F.sum("churners").alias("churners"),
        )
        .withColumn("churn_rate", F.try_divide("churners", "n_rows"))
    )
    grid_df = create_literal_df(
        panel.sparkSession,
        (
            (fold.name, split, first_day(months.first), first_day(months.last))
            for fold, split, months in _iter_splits(folds)
        ),
        "fold date, split string, first_month date, last_month date",
    )
    return fill_missing_rows(sizes_df, grid_df, ["n_rows", "n_accounts", "churners"])
