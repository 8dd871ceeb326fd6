"""A text-only quality classifier: a small neural network over pooled random-indexing word vectors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.arrays import from_list_array, chunk_batches, to_list_array
from holdfast.llm.frames import sample_bottom_k, uniform
from holdfast.llm.network import Network, fit_network
from holdfast.llm.tasks import map_batches, map_texts
from holdfast.llm.word_vectors import train_word_vectors, pool_word_vectors
from holdfast.sources.scratch import checkpoint_df

MAX_EXAMPLES = 20_000
THRESHOLD = 0.3

# Every nth example is held out from training and used for temperature calibration.
CALIBRATION_STEP = 5


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and a classifier network. Model size depends only on the hyperparameters: 8 MB by default."""

    vectors: np.ndarray
    network: Network

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1 for each full text, never null. Null texts are scored as empty strings."""
        vectors, network = self.vectors, self.network
        return map_texts(
            text,
            lambda batch: pa.array(
                network.probabilities(pool_word_vectors(vectors, batch))
            ),
            "double",
        )

    def accepted(
        self, documents: DataFrame, threshold: float = THRESHOLD, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged and without a shuffle."""
        return documents.filter(self.score(text_col) >= threshold)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new directory as Parquet, with one row per array."""
        arrays = {"vectors": self.vectors, **asdict(self.network)}
        columns = {
            "name": list(arrays),
            "shape": [np.shape(array) for array in arrays.values()],
            "values": [np.ravel(array).astype(float) for array in arrays.values()],
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> QualityModel:
        """Load a model written by :meth:`save`. It reproduces the original scores exactly."""
        rows = zip(*spark.read.parquet(folder).toArrow().columns, strict=True)
        arrays = {
            name.as_py(): values.values.to_numpy().reshape(shape.as_py())
            for name, shape, values in rows
        }
        return cls(arrays.pop("vectors").astype(np.float32), Network(**arrays))


def _sample_training_examples(
    texts: DataFrame, labels: DataFrame, vectors: np.ndarray, limit: int, seed: int
) -> pa.Table:
    """Return ``label`` and pooled ``features`` for up to ``limit`` labelled documents, sampled and sorted by hash."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            features = pool_word_vectors(vectors, batch["text"])
            column = to_list_array(
                features.ravel(), np.arange(0, features.size + 1, features.shape[1])
            )
            yield batch.drop_columns("text").append_column("features", column)

    # Use a union instead of a join so duplicates on either side are aggregated before the shuffle.
    labelled_ids = checkpoint_df(
        labels.unionByName(
            texts.select("doc_id", F.lit(True).alias("exists")),
            allowMissingColumns=True,
        )
        .groupBy("doc_id")
        .agg(
            F.min("label").alias("label"),
            F.max("label").alias("other"),
            F.bool_or("exists").alias("exists"),
        )
        .filter(F.col("exists") & (F.col("label") == F.col("other")))
        .select("doc_id", "label", uniform(F.lit(seed), "doc_id").alias("draw"))
    )
    sampled = texts.join(
        F.broadcast(sample_bottom_k(labelled_ids, limit)), "doc_id"
    ).select("draw", "label", "text")
    examples = map_batches(
        sampled, extract_features, "draw double, label int, features array<double>"
    )
    return (
        examples.groupBy("draw", "label")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("draw")
    )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Train word vectors on all documents and the network on at most ``max_examples`` labelled documents.

    Only the examples' pooled features, under 1 KB each, are collected to the driver. Labels that are not 0 or 1,
    conflict, or have no matching document are ignored, and examples are deduplicated by id. If either class is
    missing, the model gives every text the same score: 0.5 when there are no examples at all.
    """
    texts = documents.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")
    )
    valid_labels = labels.filter(F.col(label_col).cast("double").isin(0, 1))
    valid_labels = valid_labels.select(
        F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label")
    )
    vectors = train_word_vectors(texts, seed=seed)

    examples = _sample_training_examples(
        texts, valid_labels, vectors, max_examples, seed
    )
    num_features = pool_word_vectors(vectors, pa.array([""])).shape[1]
    features = from_list_array(examples["features"])[0].reshape(-1, num_features)
    targets = examples["label"].to_numpy()
    calibration_mask = np.arange(1, len(targets) + 1) % CALIBRATION_STEP == 0
    network = fit_network(
        features[~calibration_mask], targets[~calibration_mask], seed=seed
    )
    return QualityModel(
        vectors,
        network.calibrated(features[calibration_mask], targets[calibration_mask]),
    )
