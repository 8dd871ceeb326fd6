"""A fitted churn model."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import (
    Bucketizer,
    ElementwiseProduct,
    Normalizer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.models.encoding import INPUT_PREFIX, apply_stages
from holdfast.models.leaves import (
    Leaf,
    expected_log_odds,
    probability,
    read_leaves,
    shapley_values,
    staged_losses,
)


class SplitGain(NamedTuple):
    """Split count and gain for one feature. Gains are fractions of the model's total gain."""

    feature: str
    n_splits: int
    total_gain: float
    mean_gain: float


class _TreeInputs(NamedTuple):
    """Inputs for evaluating ``leaves``: apply ``stages``, select the ``values`` array, bucket by ``edges`` if set."""

    stages: PipelineModel
    values: Column
    leaves: list[Leaf]
    edges: list[list[float]] | None


@dataclass(frozen=True)
class ChurnModel:
    """A pipeline of a feature encoder, a classifier and, if churners were weighted, class-weight correction stages.

    The pipeline uses only built-in stages and handles nulls itself, so any Spark
    application can load it and get the same scores.
    """

    pipeline: PipelineModel

    @classmethod
    def of(
        cls,
        encoder: PipelineModel,
        classifier: Transformer,
        churner_weight: float = 1.0,
    ) -> ChurnModel:
        """Build a model that divides the predicted odds by ``churner_weight`` to correct for class weighting."""
        stages = [*encoder.stages, classifier]
        if churner_weight != 1:
            scale = Vectors.dense(1, 1 / churner_weight)
            stages.append(
                ElementwiseProduct(
                    scalingVec=scale, inputCol="probability", outputCol="_odds"
                )
            )
            stages.append(
                Normalizer(p=1, inputCol="_odds", outputCol="corrected_probability")
            )
        return cls(PipelineModel(stages))

    @property
    def encoder(self) -> PipelineModel:
        stage_types = [type(stage) for stage in self.pipeline.stages]
        return PipelineModel(
            self.pipeline.stages[: stage_types.index(VectorAssembler) + 1]
        )

    @property
    def classifier(self) -> Transformer:
        return self.pipeline.stages[len(self.encoder.stages)]

    @property
    def features(self) -> list[str]:
        return [
            name.removeprefix(INPUT_PREFIX)
            for name in self.encoder.stages[-1].getInputCols()
        ]

    def score(self, df: DataFrame, output_col: str = "prob") -> DataFrame:
        """Add a churn probability column. Supports streaming DataFrames and needs neither a label nor a shuffle."""
        if not isinstance(self.classifier, GBTClassificationModel):
            return apply_stages(self.pipeline, df).select(
                *df.columns, self._probability().alias(output_col)
            )
        stages, values, leaves, edges = self._tree_inputs
        score = probability(values, leaves, self.intercept, edges)
        return apply_stages(stages, df).select(*df.columns, score.alias(output_col))

    def loss_per_tree(self, df: DataFrame) -> list[float]:
        """Compute the log loss on labelled data after each tree, in a single pass. Boosted trees only."""
        stages, values, leaves, edges = self._tree_inputs
        inputs_df = apply_stages(stages, df).select("churn", values.alias("inputs"))
        return staged_losses(inputs_df, leaves, self.intercept, edges)

    def explain(
        self, df: DataFrame, columns: Sequence[str], output_col: str = "prob"
    ) -> DataFrame:
        """Return one row per input row and ``feature``, with ``columns`` and its ``contribution``. Boosted trees only.

        A contribution is the feature's Shapley value, and is computed for null values too. A row's contributions
        and ``base_value`` sum to the log-odds of its predicted probability.
        """
        shap = F.arrays_zip(
            F.lit(self.features).alias("feature"),
            F.array(*self.features).cast("array<double>").alias("feature_value"),
            shapley_values(vector_to_array(F.col("features")), self.leaves).alias(
                "contribution"
            ),
        )
        base_value = F.lit(self.intercept + expected_log_odds(self.leaves)).alias(
            "base_value"
        )
        preds = self.pipeline.transform(df).select(
            *columns, shap.alias("_parts"), self._probability().alias(output_col)
        )
        return preds.select(*columns, F.inline_outer("_parts"), base_value, output_col)

    def split_gains(self) -> list[SplitGain]:
        """Return each feature's split gain, sorted by descending total gain. Tree models only."""
        split_counts = Counter(
            map(int, re.findall(r"If \(feature (\d+) ", self.classifier.toDebugString))
        )
        importances = self.classifier.featureImportances.toArray().tolist()
        gains = (
            SplitGain(
                name,
                split_counts[index],
                importances[index],
                importances[index] / max(split_counts[index], 1),
            )
            for index, name in enumerate(self.features)
        )
        return sorted(gains, key=lambda gain: (-gain.total_gain, gain.feature))

    def coefficients(self) -> dict[str, float]:
        """Return the intercept and each feature's coefficient. Linear models only."""
        weights = zip(
            self.features, self.classifier.coefficients.toArray().tolist(), strict=True
        )
        return {
            "intercept": self.classifier.intercept + self.intercept,
            **dict(weights),
        }

    @cached_property
    def leaves(self) -> list[Leaf]:
        """The leaves of all trees. Boosted trees only."""
        return read_leaves(SparkSession.active(), self.classifier)

    @property
    def intercept(self) -> float:
        """The offset that class-weight correction adds to the classifier's log-odds."""
        return (
            math.log(self.pipeline.stages[-2].getScalingVec()[1])
            if self._is_corrected
            else 0.0
        )

    @cached_property
    def _tree_inputs(self) -> _TreeInputs:
        """Inputs pruned to the features used in splits, as assembling the full vector costs more than scoring."""
        stages = self.encoder.stages
        if len(stages) < 2 or not (
            isinstance(stages[-2], Bucketizer) and stages[-2].isSet("splitsArray")
        ):
            return _TreeInputs(
                self.encoder, vector_to_array(F.col("features")), self.leaves, None
            )
        input_cols = stages[-2].getInputCols()
        splits = stages[-2].getSplitsArray()
        used_indices = sorted(
            {index for leaf in self.leaves for index in leaf.inputs}
        ) or [0]
        return _TreeInputs(
            PipelineModel(stages[:-2]),
            F.array(*(input_cols[index] for index in used_indices)),
            [
                leaf._replace(inputs=list(map(used_indices.index, leaf.inputs)))
                for leaf in self.leaves
            ],
            [list(splits[index])[1:-1] for index in used_indices],
        )

    @property
    def _is_corrected(self) -> bool:
        return self.pipeline.stages[-1] is not self.classifier

    def _probability(self) -> Column:
        if not self.classifier.hasParam("probabilityCol"):
            return F.col("prediction")
        return vector_to_array(
            F.col("corrected_probability" if self._is_corrected else "probability")
        )[1]
