"""Histogram-based gradient-boosted tree training, with one Spark job per tree level and no row shuffle."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.models.encoding import NUM_BUCKETS
from holdfast.models.histograms import (
    TREES_PER_STRETCH,
    Tree,
    pack_training_rows,
    residual_sums,
    stretch_after,
)
from holdfast.sources.files import FileSystemClient
from holdfast.sources.scratch import new_scratch_dir

# Sample size that GBTClassifier uses to find candidate thresholds. Splits are then evaluated on all rows.
_THRESHOLD_ROWS = 10_000

# Differences in gain or variance below this fraction of the mean squared residual are treated as rounding error.
_ROUNDING_TOLERANCE = 1e-13

_SAVED_TREES_SCHEMA = "treeID int, metadata string, weights double"
_SAVED_NODES_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


@dataclass
class _Node:
    """Aggregates over a node's sampled rows. ``squares`` is not needed at a tree's last level, so it stays NaN."""

    n_rows: float
    weight: float
    residuals: float
    squares: float = math.nan
    gain: float = -1.0
    split: tuple[int, float, int, int] | None = None

    @property
    def mean(self) -> float:
        return self.residuals / self.weight if self.n_rows else 0.0

    @property
    def variance(self) -> float:
        return self.squares / self.weight - self.mean**2 if self.n_rows else 0.0

    @property
    def rounding(self) -> float:
        return _ROUNDING_TOLERANCE * (self.variance + self.mean**2)


class HistogramBoosting(Estimator):
    """Estimator that fits the GBT model configured by ``settings`` on bucketized ``features``.

    ``GBTClassifier`` scans every row and feature at every level of every tree. This estimator aggregates two features
    at once, and only for the smaller child of a split; the sibling is derived by histogram subtraction. A given seed
    samples the same rows, features and thresholds in both, so the trees match except where rounding error broke a tie.
    """

    def __init__(
        self, settings: GBTClassifier, n_rows: int, churners: int, churner_weight: float
    ) -> None:
        super().__init__()
        self.settings = settings
        self.n_rows = n_rows
        self.churners = churners
        self.churner_weight = churner_weight

    def _fit(self, dataset: DataFrame) -> GBTClassificationModel:
        spark = dataset.sparkSession
        settings = self.settings
        seeds = range(settings.getSeed(), settings.getSeed() + settings.getMaxIter())
        step_sizes = [1.0] + [settings.getStepSize()] * (len(seeds) - 1)
        thresholds = self._thresholds(dataset)
        nodes_by_tree = []
        trees = []
        packed = pack_training_rows(
            dataset,
            self.n_rows,
            [seed + 1 for seed in seeds],
            settings.getSubsamplingRate(),
        )
        for batch in batched(zip(seeds, step_sizes, strict=True), TREES_PER_STRETCH):
            batch_trees = []
            with stretch_after(packed, trees) as blocks:
                for seed, step_size in batch:
                    compute_histograms = partial(
                        residual_sums, blocks, batch_trees, self.churner_weight
                    )
                    nodes_by_tree.append(
                        self._grow(
                            compute_histograms,
                            thresholds,
                            self._columns(spark, len(thresholds), seed),
                        )
                    )
                    batch_trees.append(_to_tree(nodes_by_tree[-1], step_size))
            trees += batch_trees
        return _to_gbt_model(
            spark, settings, nodes_by_tree, step_sizes, len(thresholds)
        )

    def _thresholds(self, df: DataFrame) -> np.ndarray:
        """Return candidate split thresholds, indexed by feature and last bucket on the left; NaN if there is none."""
        spark = df.sparkSession
        fraction = min(1.0, _THRESHOLD_ROWS / self.n_rows)
        if fraction < 1:
            seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
                self.settings.getSeed()
            ).nextInt()
            sample = df._jdf.javaRDD().sample(False, fraction, seed)
            df = DataFrame(
                spark._jsparkSession.createDataFrame(sample, df._jdf.schema()), spark
            )
        exploded_df = df.select(
            "weight",
            F.posexplode(vector_to_array(F.col("features"))).alias("feature", "bucket"),
        )
        bucket_totals = exploded_df.groupBy("feature", "bucket").sum("weight").collect()
        weights = np.zeros((max(row.feature for row in bucket_totals) + 1, NUM_BUCKETS))
        for feature, bucket, weight in bucket_totals:
            weights[feature, int(bucket)] = weight
        # Treat the missing-value bucket as non-empty if the other buckets sum to less than the expected sample weight.
        expected_weight = fraction * (
            self.n_rows + (self.churner_weight - 1) * self.churners
        )
        weights[:, 0] = weights[:, 1:].sum(axis=1) < expected_weight * (1 - 1e-11)
        thresholds = np.full(weights.shape, np.nan)
        for feature, bucket_weights in enumerate(weights):
            for low, high in pairwise(np.flatnonzero(bucket_weights)):
                thresholds[feature, (low + high) // 2] = (low + high) / 2
        return thresholds

    def _columns(
        self, spark: SparkSession, n_features: int, seed: int
    ) -> Iterator[list[int]]:
        """Yield a random subset of candidate split features for each successive node."""
        subset_size = math.ceil(
            float(self.settings.getFeatureSubsetStrategy()) * n_features
        )
        jvm = spark._jvm
        rng = jvm.java.util.Random(seed)
        all_features = jvm.scala.runtime.RichInt(0).until(n_features)
        sample = jvm.org.apache.spark.util.random.SamplingUtils.reservoirSampleAndCount
        int_tag = jvm.scala.reflect.ClassTag.Int()
        to_string = jvm.java.util.Arrays.toString
        while True:
            yield json.loads(
                to_string(
                    sample(
                        all_features.iterator(), subset_size, rng.nextLong(), int_tag
                    )._1()
                )
            )

    def _grow(
        self,
        compute_histograms: Callable[
            [Tree, Sequence[int]], list[tuple[np.ndarray, float]]
        ],
        thresholds: np.ndarray,
        feature_subsets: Iterator[list[int]],
    ) -> list[_Node]:
        """Grow one tree level by level and return its nodes."""
        ((histogram, squares),) = compute_histograms([(0.0, None)], [0])
        nodes, level = [_Node(*histogram[:, 0].sum(axis=1).tolist(), squares)], {
            0: histogram
        }
        for remaining_depth in reversed(range(self.settings.getMaxDepth())):
            for node_id, histogram in level.items():
                if nodes[node_id].variance > nodes[node_id].rounding:
                    nodes += self._split(
                        nodes[node_id],
                        histogram,
                        thresholds,
                        next(feature_subsets),
                        len(nodes),
                    )
            parents = [node_id for node_id in level if nodes[node_id].split]
            if not (parents and remaining_depth):
                break
            siblings = [
                sorted(nodes[parent].split[2:], key=lambda child: nodes[child].n_rows)
                for parent in parents
            ]
            child_stats, next_level = (
                compute_histograms(
                    _to_tree(nodes), [smaller for smaller, _ in siblings]
                ),
                {},
            )
            for parent, (smaller, larger), (histogram, squares) in zip(
                parents, siblings, child_stats, strict=True
            ):
                next_level[smaller], nodes[smaller].squares = histogram, squares
                next_level[larger], nodes[larger].squares = (
                    level[parent] - histogram,
                    nodes[parent].squares - squares,
                )
            level = {
                node_id: next_level[node_id]
                for node_id in sorted(next_level, reverse=True)
            }
        return nodes

    def _split(
        self,
        node: _Node,
        histogram: np.ndarray,
        thresholds: np.ndarray,
        features: list[int],
        left_id: int,
    ) -> list[_Node]:
        """Apply the split that reduces ``node``'s variance most (first on ties), if any, and return its children."""
        left = histogram[:, features].cumsum(axis=2)
        right = left[:, :, -1:] - left
        has_min_instances = (
            np.minimum(left[0], right[0]) >= self.settings.getMinInstancesPerNode()
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = (
                left[1]
                * right[1]
                * ((left[2] / left[1] - right[2] / right[1]) / node.weight) ** 2
            )
        gains = np.where(has_min_instances & ~np.isnan(thresholds[features]), gains, 0)
        if gains.max() <= node.rounding:
            return []
        subset_index, bucket = np.argwhere(gains >= gains.max() - node.rounding)[0]
        node.gain = float(gains[subset_index, bucket])
        node.split = (
            features[subset_index],
            float(thresholds[features[subset_index], bucket]),
            left_id,
            left_id + 1,
        )
        return [
            _Node(*side[:, subset_index, bucket].tolist()) for side in (left, right)
        ]


def _to_tree(nodes: Sequence[_Node], step_size: float = 1.0) -> Tree:
    return [(step_size * node.mean, node.split) for node in nodes]


def _to_gbt_model(
    spark: SparkSession,
    settings: GBTClassifier,
    trees: Sequence[list[_Node]],
    weights: Sequence[float],
    n_features: int,
) -> GBTClassificationModel:
    """Convert the trees to an MLlib model by saving and loading them, the only way PySpark accepts custom nodes."""

    def build_metadata(class_name: str, params: dict[str, object]) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        sizes = {"numFeatures": n_features, "numTrees": len(trees)}
        return json.dumps(
            header
            | sizes
            | {"uid": settings.uid, "paramMap": params, "defaultParamMap": {}}
        )

    def serialize_node(node_id: int, node: _Node) -> tuple[object, ...]:
        feature, threshold, left, right = node.split or (-1, None, -1, -1)
        stats = [node.weight, node.residuals, node.squares]
        split = (feature, [threshold] if node.split else [], -1)
        return (
            node_id,
            node.mean,
            node.variance,
            stats,
            int(node.n_rows),
            node.gain,
            left,
            right,
            split,
        )

    params = {param.name: value for param, value in settings.extractParamMap().items()}
    tree_metadata = build_metadata(
        "regression.DecisionTreeRegressionModel", {"maxDepth": settings.getMaxDepth()}
    )
    node_rows = [
        (tree_id, serialize_node(*entry))
        for tree_id, nodes in enumerate(trees)
        for entry in enumerate(nodes)
    ]
    outputs = (
        (
            "metadata",
            "text",
            [(build_metadata("classification.GBTClassificationModel", params),)],
            "value string",
        ),
        (
            "treesMetadata",
            "parquet",
            [
                (tree_id, tree_metadata, weight)
                for tree_id, weight in enumerate(weights)
            ],
            _SAVED_TREES_SCHEMA,
        ),
        ("data", "parquet", node_rows, _SAVED_NODES_SCHEMA),
    )
    model_dir = new_scratch_dir(spark)
    try:
        for name, file_format, rows, schema in outputs:
            df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 1), schema)
            df.write.save(f"{model_dir}/{name}", file_format)
        return GBTClassificationModel.read().session(spark).load(model_dir)
    finally:
        FileSystemClient(spark, model_dir).remove(model_dir)
