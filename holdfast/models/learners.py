"""The supported model types and their hyperparameters."""

from __future__ import annotations

import logging
import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.columns import MODEL_FEATURES
from holdfast.models.boosting import HistogramBoosting
from holdfast.models.encoding import NUM_BUCKETS, fit_standard_encoder
from holdfast.models.model import ChurnModel
from holdfast.models.training_set import TrainingSet

log = logging.getLogger(__name__)

TREES_PER_CHECKPOINT = 20

# Below this row count, each job's Python task startup overhead outweighs the faster aggregation.
MIN_ROWS_FOR_HISTOGRAMS = 200_000

# MLlib applies no shrinkage to its first tree. Giving churners this share of the weight keeps that tree's effect small.
CHURNER_SHARE = 0.05


class Learner(ABC):
    """Base class for fitting a :class:`ChurnModel`. Implement ``estimator`` to use another Spark ML classifier."""

    # Number of fits that may run concurrently regardless of their size.
    fits_at_once: ClassVar[int] = 1

    @abstractmethod
    def estimator(self, training: TrainingSet) -> Estimator:
        """Return a probabilistic classifier or a regressor that predicts ``churn`` from ``features``."""

    def churner_weight(self, training: TrainingSet) -> float:
        """Return the class weight for churners; other rows have weight 1. Probabilities are corrected for it."""
        return 1.0

    def encode(
        self, training: TrainingSet, features: Sequence[str]
    ) -> tuple[PipelineModel, DataFrame]:
        """Return the feature encoder and the training data with its label and ``features`` vector."""
        return training.in_buckets(features)

    def fit(
        self, training: TrainingSet, features: Sequence[str] = MODEL_FEATURES
    ) -> ChurnModel:
        """Fit a model on all of ``training``, including rows with null features."""
        if not training.n_rows:
            raise ValueError("There are no rows in the training months")
        encoder, encoded_df = self.encode(training, features)
        weight = self.churner_weight(training)
        weighted_df = encoded_df.withColumn(
            "weight", F.when(F.col("churn") == 1, weight).otherwise(1.0)
        )
        return ChurnModel.of(encoder, self.estimator(training).fit(weighted_df), weight)


@dataclass(frozen=True)
class BoostedTrees(Learner):
    """Gradient-boosted trees with logistic loss.

    ``learning_rate`` and ``min_leaf_weight`` use the scale of second-order boosting, where a row has weight
    ``p(1 - p)``, so the same values suit any churn rate ``p``. MLlib uses only gradients, which shrink as churn
    gets rarer. Churners are therefore reweighted to a fixed share of the total, so one step size works at any rate.
    """

    # Even a large fit caches little data, and leaves cores idle between its many short jobs.
    fits_at_once: ClassVar[int] = 4

    trees: int = 150
    depth: int = 3
    learning_rate: float = 0.01
    min_leaf_weight: float = 10.0
    row_sample: float = 0.8
    column_sample: float = 0.8
    seed: int = 1

    def __post_init__(self) -> None:
        if not all(
            0 < rate <= 1
            for rate in (self.learning_rate, self.row_sample, self.column_sample)
        ):
            raise ValueError(
                "The learning rate and the row and column samples must be above 0 and at most 1"
            )
        if self.trees < 1 or self.depth < 1:
            raise ValueError("Boosting needs at least one tree, of depth 1 or more")

    @property
    def churner_share(self) -> float:
        """The churners' share of the total weight, raised at high learning rates to keep MLlib's step size valid."""
        return max(CHURNER_SHARE, self.learning_rate / 2)

    def churner_weight(self, training: TrainingSet) -> float:
        if not training.has_both_outcomes:
            return 1.0
        return (
            self.churner_share
            / (1 - self.churner_share)
            * (1 - training.churn_rate)
            / training.churn_rate
        )

    def estimator(self, training: TrainingSet) -> Estimator:
        row_weight = max(
            training.churn_rate * (1 - training.churn_rate), 0.25 / training.n_rows
        )
        if self.trees * self.learning_rate < 1:
            log.warning(
                "%d trees at rate %s will overstate a low risk of churn",
                self.trees,
                self.learning_rate,
            )
        classifier = GBTClassifier(
            labelCol="churn",
            weightCol="weight",
            maxIter=self.trees,
            maxDepth=self.depth,
            maxBins=NUM_BUCKETS,
            # A step of size s moves the log-odds by 8s times the residual, so the exact divisor is 8. But MLlib starts
            # every prediction near 14% instead of at the churners' share, so the step is doubled to remove that bias.
            stepSize=self.learning_rate
            / (4 * self.churner_share * (1 - self.churner_share)),
            minInstancesPerNode=max(
                1, min(math.ceil(self.min_leaf_weight / row_weight), 2**30)
            ),
            subsamplingRate=self.row_sample,
            featureSubsetStrategy=str(float(self.column_sample)),
            seed=self.seed,
            checkpointInterval=TREES_PER_CHECKPOINT,
        )
        if training.n_rows < MIN_ROWS_FOR_HISTOGRAMS:
            return classifier
        return HistogramBoosting(
            classifier,
            training.n_rows,
            training.churners,
            self.churner_weight(training),
        )


@dataclass(frozen=True)
class RandomForest(Learner):
    """A random forest that averages the churn rates of its leaves.

    Regression on the 0/1 label picks the same splits as Gini impurity. MLlib's classifier merges leaves that
    predict the same class, which would prune the trees to stumps on data this imbalanced.
    """

    trees: int = 100
    depth: int = 6
    min_leaf_rows: int = 50
    seed: int = 1

    def estimator(self, training: TrainingSet) -> Estimator:
        return RandomForestRegressor(
            labelCol="churn",
            numTrees=self.trees,
            maxDepth=self.depth,
            maxBins=NUM_BUCKETS,
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
        )


@dataclass(frozen=True)
class Logistic(Learner):
    """Logistic regression on standardised features, so that its coefficients are comparable.

    It minimises the mean log loss plus ``penalty`` times the sum of the squared coefficients. Nulls are imputed
    with the feature's training mean, and constant features get a zero coefficient.
    """

    penalty: float = 0.005
    max_iterations: int = 500
    tolerance: float = 1e-8

    def encode(
        self, training: TrainingSet, features: Sequence[str]
    ) -> tuple[PipelineModel, DataFrame]:
        """Standardise the features. This learner does not sample rows, so no repartitioning is needed."""
        encoder = fit_standard_encoder(training.rows, features)
        return encoder, encoder.transform(training.rows).select("churn", "features")

    def estimator(self, training: TrainingSet) -> Estimator:
        return LogisticRegression(
            labelCol="churn",
            regParam=2 * self.penalty,
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )
