"""Ranking and calibration metrics for binary classification, computed per group of any size.

Rows with a null label or score are excluded. A metric that requires both classes is null for a group
that has only one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numeric import cross_entropy
from holdfast.operators.ordering import running_totals
from holdfast.periods import Fold
from holdfast.sources.scratch import checkpoint_df

FOLD_SPLIT_KEYS = ("fold", "split")


def _class_counts(label: str) -> list[Column]:
    return [
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    ]


def _thresholds(df: DataFrame, by: Sequence[str], label: str, score: str) -> DataFrame:
    """Count ``pos`` and ``neg`` rows per distinct score, with group totals and running totals by descending score."""
    counts_df = (
        df.filter(F.isnotnull(label) & F.isnotnull(score))
        .groupBy(*by, F.col(score).alias("threshold"))
        .agg(*_class_counts(label), F.lit(1).alias("point"))
    )
    return running_totals(counts_df, by, [F.desc("threshold")], ["pos", "neg", "point"])


def _when_both_classes_present(metric: Column) -> Column:
    return F.when((F.sum("pos") > 0) & (F.sum("neg") > 0), metric)


def _mean_over_positives(value: Column) -> Column:
    return _when_both_classes_present(
        F.try_divide(F.sum(F.col("pos") * value), F.sum("pos"))
    )


def _auc_aggregates() -> list[Column]:
    """Build aggregates over the output of :func:`_thresholds`. Each AUC is a mean over the positives (churners)."""
    pos, neg, tp, fp = map(F.col, ("pos", "neg", "pos_so_far", "neg_so_far"))
    concordance = F.try_divide(F.col("neg_total") - fp + neg / 2, "neg_total")
    precision = tp / (tp + fp)
    previous_precision = F.coalesce(
        F.try_divide(tp - pos, tp - pos + fp - neg), F.lit(1.0)
    )
    return [
        F.sum(pos + neg).alias("n_rows"),
        F.sum(pos).alias("churners"),
        _mean_over_positives(concordance).alias("roc_auc"),
        _mean_over_positives(precision).alias("average_precision"),
        _mean_over_positives((precision + previous_precision) / 2).alias("pr_auc"),
    ]


def compute_ranking_metrics(
    df: DataFrame, by: Sequence[str] = (), label: str = "churn", score: str = "prob"
) -> DataFrame:
    """Compute exact ``roc_auc`` (ties count as half), step-wise ``average_precision`` and trapezoidal ``pr_auc``."""
    return _thresholds(df, by, label, score).groupBy(*by).agg(*_auc_aggregates())


def estimate_ranking_metrics(
    df: DataFrame,
    by: Sequence[str],
    label: str = "churn",
    score: str = "prob",
    tolerance: float = 0.005,
    bins: int = 2**14,
) -> DataFrame:
    """Estimate ``roc_auc`` and ``average_precision`` to within ``tolerance`` without sorting the probabilities.

    A single pass counts the classes per score bin, and scores within a bin are treated as tied. Bins are finer
    near 0, where rare-event scores concentrate. The counts also bound the error from any ordering within the
    bins; groups whose bound exceeds the tolerance fall back to the exact computation.
    """
    pos, neg, tp, fp = map(F.col, ("pos", "neg", "pos_so_far", "neg_so_far"))
    window = Window.partitionBy(*by).orderBy(F.desc("bin"))
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    binned_df = (
        df.filter(F.isnotnull(label) & F.isnotnull(score))
        .groupBy(*by, F.floor(F.sqrt(score) * bins).alias("bin"))
        .agg(
            *_class_counts(label),
            (F.min(score) < F.max(score)).cast("int").alias("is_mixed"),
        )
        .withColumns(
            {
                "pos_so_far": F.sum(pos).over(window),
                "neg_so_far": F.sum(neg).over(window),
                "neg_total": F.sum(neg).over(unbounded),
            }
        )
    )
    roc_error = F.try_divide(neg / 2, "neg_total")
    precision_error = F.try_divide(tp, tp + fp - neg) - (tp - pos + 1) / (
        tp - pos + 1 + fp
    )
    error_bound = F.greatest(
        *(
            _mean_over_positives(F.col("is_mixed") * error)
            for error in (roc_error, precision_error)
        )
    )
    estimates_df = checkpoint_df(
        binned_df.groupBy(*by).agg(
            *_auc_aggregates(),
            (error_bound > tolerance).eqNullSafe(True).alias("in_doubt"),
        )
    )

    result_df = estimates_df.filter(~F.col("in_doubt")).drop("in_doubt")
    fallback_groups_df = estimates_df.filter("in_doubt").select(
        F.struct(*by).alias("_group")
    )
    if not fallback_groups_df.isEmpty():
        fallback_df = df.join(
            fallback_groups_df, F.struct(*by) == F.col("_group"), "left_semi"
        )
        result_df = result_df.unionByName(
            compute_ranking_metrics(fallback_df, by, label, score)
        )
    return result_df.drop("pr_auc")


def _curve_points(
    df: DataFrame, by: Sequence[str], label: str, score: str
) -> DataFrame:
    """Return ``tp`` and ``fp`` at each threshold, plus a point 0 with a null threshold and no predicted positives."""
    point_index = F.col("point_so_far")
    point_indices = F.when(
        point_index == 1, F.array(point_index - 1, point_index)
    ).otherwise(F.array(point_index))
    has_threshold = F.col("point_no") > 0
    return (
        _thresholds(df, by, label, score)
        .withColumn("point_no", F.explode(point_indices))
        .withColumns(
            {
                "threshold": F.when(has_threshold, F.col("threshold")),
                "tp": F.when(has_threshold, F.col("pos_so_far")).otherwise(0),
                "fp": F.when(has_threshold, F.col("neg_so_far")).otherwise(0),
            }
        )
    )


def roc_points(
    df: DataFrame, by: Sequence[str] = (), label: str = "churn", score: str = "prob"
) -> DataFrame:
    """Return the full ROC curve: the origin, then one point per distinct score."""
    rates = F.try_divide("tp", "pos_total").alias("tpr"), F.try_divide(
        "fp", "neg_total"
    ).alias("fpr")
    return _curve_points(df, by, label, score).select(
        *by, "point_no", "threshold", "tp", "fp", *rates
    )


def precision_recall_points(
    df: DataFrame, by: Sequence[str] = (), label: str = "churn", score: str = "prob"
) -> DataFrame:
    """Return the full precision-recall curve: recall 0 at precision 1, then one point per distinct score."""
    predicted_positives = F.col("tp") + F.col("fp")
    return _curve_points(df, by, label, score).select(
        *by,
        "point_no",
        "threshold",
        predicted_positives.alias("flagged"),
        "tp",
        F.coalesce(F.try_divide("tp", predicted_positives), F.lit(1.0)).alias(
            "precision_rate"
        ),
        F.try_divide("tp", "pos_total").alias("recall_rate"),
    )


def cumulative_lift(
    df: DataFrame, by: Sequence[str] = (), label: str = "churn", score: str = "prob"
) -> DataFrame:
    """Compute the cumulative share of churners ``captured`` per score decile and its ``lift`` over random targeting.

    When a decile cutoff falls among tied scores, their churners are prorated by the fraction included.
    """
    pos, neg, tp, fp = map(F.col, ("pos", "neg", "pos_so_far", "neg_so_far"))
    contacts = (F.col("pos_total") + F.col("neg_total")) * F.col("decile") / 10
    rows_past_cutoff = tp + fp - contacts
    capture_rate = F.try_divide(tp - pos * rows_past_cutoff / (pos + neg), "pos_total")
    return (
        _thresholds(df, by, label, score)
        .withColumn("decile", F.explode(F.sequence(F.lit(1), F.lit(10))))
        .filter((rows_past_cutoff >= 0) & (rows_past_cutoff < pos + neg))
        .select(
            *by,
            "decile",
            "threshold",
            contacts.alias("contacts"),
            capture_rate.alias("captured"),
        )
        .withColumn("lift", F.col("captured") * 10 / F.col("decile"))
    )


def compute_calibration(
    df: DataFrame,
    by: Sequence[Column | str] = (),
    label: str = "churn",
    score: str = "prob",
) -> DataFrame:
    """Compute the observed ``churn_rate``, ``mean_score`` and ``logloss`` per group."""
    return (
        df.filter(F.isnotnull(label) & F.isnotnull(score))
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(label).alias("churn_rate"),
            F.avg(score).alias("mean_score"),
            F.avg(cross_entropy(label, score)).alias("logloss"),
        )
    )


def compute_score_histogram(
    df: DataFrame, width: float = 0.05, label: str = "churn", score: str = "prob"
) -> DataFrame:
    """Count rows and churners per score bin. Bins are centred on multiples of ``width`` and closed on the right."""
    return (
        df.filter(F.isnotnull(label) & F.isnotnull(score))
        .groupBy(F.ceil(F.col(score) / width - 0.5).cast("int").alias("bin_no"))
        .agg(F.count("*").alias("n_rows"), F.sum(label).alias("churners"))
        .select(
            "bin_no",
            (F.col("bin_no") * width).alias("bin_centre"),
            "n_rows",
            "churners",
        )
    )


def _metric_for_split(split: str, metric: Column | str) -> Column:
    return F.max(
        F.when(
            F.col("split") == split,
            F.col(metric) if isinstance(metric, str) else metric,
        )
    )


def constant_baselines(fold_scores: DataFrame) -> DataFrame:
    """Compute metrics per fold and split for a baseline that always predicts the fold's training churn rate."""
    prevalence = F.col("prevalence")
    score = F.col("baseline_score")
    has_both_classes = (prevalence > 0) & (prevalence < 1)
    training_rate = _metric_for_split("train", prevalence).over(
        Window.partitionBy("fold")
    )
    logloss = prevalence * cross_entropy(F.lit(1), score) + (
        1 - prevalence
    ) * cross_entropy(F.lit(0), score)
    return (
        fold_scores.groupBy(*FOLD_SPLIT_KEYS)
        .agg(F.count("*").alias("n_rows"), F.avg("churn").alias("prevalence"))
        .withColumn("baseline_score", F.coalesce(training_rate, F.lit(0.0)))
        .withColumns(
            {
                "roc_auc": F.when(has_both_classes, 0.5),
                "average_precision": F.when(has_both_classes, prevalence),
                "pr_auc": F.when(has_both_classes, (1 + prevalence) / 2),
                "logloss": logloss,
            }
        )
    )


def fold_summary(
    fold_scores: DataFrame, training_months: int = Fold.training_months
) -> DataFrame:
    """Return one row per fold with the training and validation ROC AUC and PR AUC, plus their baselines."""
    return (
        compute_ranking_metrics(fold_scores, FOLD_SPLIT_KEYS)
        .groupBy("fold")
        .agg(
            F.add_months("fold", training_months).alias("val_month"),
            _metric_for_split("train", "roc_auc").alias("model_train_roc_auc"),
            _metric_for_split("val", "roc_auc").alias("model_val_roc_auc"),
            F.lit(0.5).alias("baseline_roc_auc"),
            _metric_for_split("train", "pr_auc").alias("model_train_pr_auc"),
            _metric_for_split("val", "pr_auc").alias("model_val_pr_auc"),
            _metric_for_split("val", F.col("churners") / F.col("n_rows")).alias(
                "baseline_pr_auc"
            ),
        )
    )
