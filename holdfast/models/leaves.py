"""Vectorised evaluation of boosted trees: scores, staged losses after class-weight correction, and Shapley values."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import and_, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.sources.files import FileSystemClient
from holdfast.sources.scratch import new_scratch_dir


class Leaf(NamedTuple):
    """A leaf that adds ``log_odds`` to rows where each feature in ``inputs`` satisfies ``low < value <= high``.

    ``shares`` holds the fraction of training weight that followed the leaf's path at the splits on each feature.
    ``lows``, ``highs`` and ``shares`` are column vectors.
    """

    tree: int
    log_odds: float
    inputs: list[int]
    lows: np.ndarray
    highs: np.ndarray
    shares: np.ndarray


def read_leaves(spark: SparkSession, classifier: GBTClassificationModel) -> list[Leaf]:
    """Return the leaves of all trees. PySpark exposes tree nodes only in a saved model, so it is saved temporarily."""
    model_dir = new_scratch_dir(spark)
    classifier.write().session(spark).save(model_dir)
    nodes = {
        (tree_id, node.id): node
        for tree_id, node in spark.read.parquet(f"{model_dir}/data").collect()
    }
    FileSystemClient(spark, model_dir).remove(model_dir)
    tree_weights = classifier.treeWeights

    def iter_leaves(
        tree_id: int, node_id: int, conditions: dict[int, tuple[float, float, float]]
    ) -> Iterator[Leaf]:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            columns = np.reshape(list(conditions.values()), (-1, 3)).T[:, :, None]
            # MLlib's margin is half the log-odds.
            yield Leaf(
                tree_id,
                2 * tree_weights[tree_id] * node.prediction,
                list(conditions),
                *columns,
            )
            return
        feature, (threshold,) = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        low, high, share = conditions.get(feature, (-math.inf, math.inf, 1.0))
        for child_id, bounds in (
            (node.leftChild, (low, threshold)),
            (node.rightChild, (threshold, high)),
        ):
            child_share = (
                nodes[tree_id, child_id].impurityStats[0] / node.impurityStats[0]
            )
            yield from iter_leaves(
                tree_id,
                child_id,
                conditions | {feature: (*bounds, share * child_share)},
            )

    return [
        leaf
        for tree_id in range(len(tree_weights))
        for leaf in iter_leaves(tree_id, 0, {})
    ]


def distinct_conditions(
    leaves: list[Leaf],
) -> tuple[list[tuple[int, float, float]], list[list[int]]]:
    """Deduplicate the (feature, low, high) conditions that trees share, and return them with each leaf's indices."""
    indices: dict[tuple[int, float, float], int] = {}
    leaf_conditions = (
        zip(leaf.inputs, leaf.lows.flat, leaf.highs.flat, strict=True)
        for leaf in leaves
    )
    paths = [
        [indices.setdefault(condition, len(indices)) for condition in path]
        for path in leaf_conditions
    ]
    return list(indices), paths


def _make_condition_evaluator(
    conditions: list[tuple[int, float, float]], edges: Sequence[Sequence[float]] | None
) -> Callable[[pa.Array], list[np.ndarray]]:
    """Return a function that computes a row mask per condition. With ``edges``, conditions refer to bucket indices."""

    def to_sort_keys(doubles: Sequence[float]) -> np.ndarray:
        """Map doubles to integer keys that match ``Bucketizer`` ordering, where -0.0 sorts before 0.0."""
        bits = np.asarray(doubles, float).view(np.int64)
        return bits ^ ((bits >> 63) & (2**63 - 1))

    def get_max_key(feature: int, bucket: float) -> int:
        """Return the largest sort key that falls in ``bucket`` or a lower bucket."""
        if bucket < 0:
            return -(2**63)
        return (
            int(to_sort_keys(edges[feature])[int(bucket)]) - 1
            if bucket < len(edges[feature])
            else 2**63 - 1
        )

    if edges:
        # Convert bucket ranges to value ranges to avoid comparing each row with every edge.
        conditions = [
            (index, get_max_key(index, low), get_max_key(index, high))
            for index, low, high in conditions
        ]

    def evaluate_conditions(arrays: pa.Array) -> list[np.ndarray]:
        values = arrays.flatten().to_numpy().reshape(len(arrays), -1).T.copy()
        values = to_sort_keys(values) if edges else values
        return [
            (values[feature] > low) & (values[feature] <= high)
            for feature, low, high in conditions
        ]

    return evaluate_conditions


def staged_losses(
    df: DataFrame,
    leaves: list[Leaf],
    intercept: float,
    edges: Sequence[Sequence[float]] | None = None,
) -> list[float]:
    """Return the mean log loss after each tree. ``df`` must have a ``churn`` label and an ``inputs`` array.

    If ``edges`` is given, the trees are evaluated on the bucket index of each input.
    """
    n_trees, (conditions, paths) = leaves[-1].tree + 1, distinct_conditions(leaves)
    evaluate_conditions = _make_condition_evaluator(conditions, edges)
    leaf_tuples = [
        (leaf.tree, leaf.log_odds, path)
        for leaf, path in zip(leaves, paths, strict=True)
    ]

    def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks = evaluate_conditions(batch["inputs"])
            logits = np.zeros(batch.num_rows)
            sign = 1.0 - 2 * batch["churn"].to_numpy()
            losses = np.zeros(n_trees)
            for tree_id, tree_leaves in groupby(leaf_tuples, itemgetter(0)):
                for _, log_odds, path in tree_leaves:
                    logits += (
                        log_odds * reduce(and_, (masks[index] for index in path))
                        if path
                        else log_odds
                    )
                signed_logits = (intercept + logits) * sign
                losses[tree_id] = (
                    np.maximum(signed_logits, 0)
                    + np.log1p(np.exp(-np.abs(signed_logits)))
                ).sum()
            yield pa.record_batch(
                {
                    "tree": np.arange(n_trees),
                    "loss": losses,
                    "n_rows": [batch.num_rows] * n_trees,
                }
            )

    sums_df = df.mapInArrow(sum_losses, "tree long, loss double, n_rows long")
    return [
        loss
        for _, loss in sorted(
            sums_df.groupBy("tree").agg(F.sum("loss") / F.sum("n_rows")).collect()
        )
    ]


def probability(
    input_array: Column,
    leaves: list[Leaf],
    intercept: float,
    edges: Sequence[Sequence[float]] | None = None,
) -> Column:
    """Return the predicted probability, merging leaves with equal paths. See :func:`staged_losses` for ``edges``."""
    conditions, paths = distinct_conditions(leaves)
    evaluate_conditions = _make_condition_evaluator(conditions, edges)
    log_odds_by_path = defaultdict(float)
    for leaf, path in zip(leaves, paths, strict=True):
        log_odds_by_path[frozenset(path)] += leaf.log_odds

    @F.arrow_udf("double")
    def predict_probability(arrays: pa.Array) -> pa.Array:
        masks = evaluate_conditions(arrays)
        logits = np.full(len(arrays), intercept)
        for path, log_odds in log_odds_by_path.items():
            logits += (
                log_odds * reduce(and_, (masks[index] for index in path))
                if path
                else log_odds
            )
        with np.errstate(over="ignore"):
            return pa.array(1 / (1 + np.exp(-logits)))

    return predict_probability(input_array)


def expected_log_odds(leaves: list[Leaf]) -> float:
    """Return the trees' expected contribution to the log-odds when no feature is known."""
    return math.fsum(leaf.log_odds * leaf.shares.prod() for leaf in leaves)


def shapley_values(input_array: Column, leaves: list[Leaf]) -> Column:
    """Return each feature's exact Shapley value for the log-odds (Lundberg, Erion and Lee, 2018).

    A leaf's value function is a product with one factor per feature: its share if the feature is unknown, else 1 or 0.
    The Shapley value of such a product is the integral of its gradient from "all unknown" to "all known" (Owen, 1972).
    The integrand is a polynomial, so Gauss-Legendre quadrature is exact with a few points. The result depends only on
    which leaf conditions a row meets, so it is precomputed per combination unless those outnumber the rows.
    """
    points, weights = np.polynomial.legendre.leggauss(
        max(len(leaf.inputs) for leaf in leaves) // 2 + 1
    )
    p_known, weights, (conditions, paths) = (
        (points[:, None, None] + 1) / 2,
        weights / 2,
        distinct_conditions(leaves),
    )
    leaf_tuples = [
        (leaf.log_odds, leaf.inputs, leaf.shares, path)
        for leaf, path in zip(leaves, paths, strict=True)
    ]

    def integrate(
        log_odds: float, shares: np.ndarray, is_met: np.ndarray
    ) -> np.ndarray:
        deltas = is_met - shares
        factors = shares + p_known * deltas
        product_of_others = factors.prod(axis=1, keepdims=True) / factors
        return log_odds * deltas * np.einsum("p,pir->ir", weights, product_of_others)

    @F.arrow_udf("array<double>")
    def compute_contributions(arrays: pa.Array) -> pa.Array:
        values = arrays.flatten().to_numpy().reshape(len(arrays), -1).T.copy()
        masks = [
            (values[feature] > low) & (values[feature] <= high)
            for feature, low, high in conditions
        ]
        totals = np.zeros_like(values)
        for log_odds, features, shares, path in filter(itemgetter(3), leaf_tuples):
            is_met = np.array([masks[index] for index in path])
            n_combinations = 2 ** len(path)
            if n_combinations > len(arrays):
                totals[features] += integrate(log_odds, shares, is_met)
                continue
            bits = (1 << np.arange(len(path))[:, None]).astype(
                np.min_scalar_type(n_combinations)
            )
            combination_ids = (
                (is_met * bits).sum(axis=0, dtype=bits.dtype).astype(np.intp)
            )
            lookup_table = integrate(
                log_odds, shares, (np.arange(n_combinations) & bits) > 0
            )
            for feature, contributions in zip(features, lookup_table, strict=True):
                totals[feature] += contributions.take(combination_ids)
        return pa.ListArray.from_arrays(
            np.arange(0, totals.size + 1, len(totals), np.int32), totals.T.ravel()
        )

    return compute_contributions(input_array)
