"""Pipeline stages that encode feature columns into the ``features`` vector, fitted on training data only."""

from __future__ import annotations

import math
import sys
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.reshape import posexplode_columns
from holdfast.operators.value_counts import partial_value_counts

INPUT_PREFIX = "_input_"

# MLlib's default maxBins: its trees evaluate every split for features with up to this many distinct values.
NUM_BUCKETS = 32

# Values are counted in log-scale cells that are 0.1% wide, so the range of a double bounds the number of cells.
_CELLS_PER_LOG_UNIT = 1000

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
_MAX_JIT_METHOD_BYTES = 8000
_METHOD_LIMIT_CONF_KEY = "spark.sql.codegen.hugeMethodLimit"


def apply_stages(pipeline: PipelineModel, df: DataFrame) -> DataFrame:
    """Transform ``df`` with an encoder or a full model pipeline.

    Whole-stage codegen would encode all features in one method too large to JIT-compile, so ``hugeMethodLimit`` is
    set to the JVM's limit unless the session already sets it. It is not restored, because evaluation is lazy.
    """
    conf = df.sparkSession.conf
    if conf.get(_METHOD_LIMIT_CONF_KEY, None) is None:
        conf.set(_METHOD_LIMIT_CONF_KEY, _MAX_JIT_METHOD_BYTES)
    return pipeline.transform(df)


def _build_sql_transformer(expressions: Mapping[str, str]) -> SQLTransformer:
    select_list = ", ".join(
        f"{expression} AS `{name}`" for name, expression in expressions.items()
    )
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")


def _build_assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(
        inputCols=[INPUT_PREFIX + name for name in features], outputCol="features"
    )


def compute_bucket_edges(
    df: DataFrame, features: Sequence[str], n_buckets: int
) -> list[list[float]]:
    """Return the sorted edges that split each feature's finite values into at most ``n_buckets`` quantile buckets.

    The edges come from exact counts, because an approximate quantile sketch would depend on row order.
    """

    def compute_cell_ids(values: np.ndarray) -> np.ndarray:
        """Return each value's cell ID, or NaN at a cell boundary, where NumPy and Spark could round differently."""
        with np.errstate(divide="ignore", invalid="ignore"):
            scaled = np.log(np.abs(values)) * _CELLS_PER_LOG_UNIT
            return np.where(
                np.abs(scaled - np.rint(scaled)) > 1e-6,
                2 * np.floor(scaled) + (values > 0),
                np.nan,
            )

    value, count = F.col("value"), F.col("copies")
    window = Window.partitionBy("position").orderBy("lowest")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    quantile = F.floor(
        n_buckets
        * (F.sum(count).over(window) - count / 2)
        / F.sum(count).over(full_window)
    )
    bucket = F.when(F.count("*").over(full_window) > n_buckets, quantile).otherwise(
        F.row_number().over(window)
    )
    bucket_starts_df = (
        partial_value_counts(df, features, compute_cell_ids)
        .filter(F.abs(value) < math.inf)
        .groupBy(
            "position",
            F.signum(value),
            F.floor(F.log(F.abs(value)) * _CELLS_PER_LOG_UNIT),
        )
        .agg(F.min(value).alias("lowest"), F.sum(count).alias("copies"))
        .withColumn("bucket", bucket)
        .groupBy("position", "bucket")
        .agg(F.min("lowest").alias("start"))
        .groupBy("position")
        .agg(F.collect_list("start"))
    )
    starts_by_position = dict(bucket_starts_df.collect())
    return [
        sorted(starts_by_position.get(position, []))[1:]
        for position in range(len(features))
    ]


def build_bucket_encoder(
    edges: Mapping[str, Sequence[float]], features: Sequence[str]
) -> PipelineModel:
    """Build an encoder that maps each feature to its bucket index. Bucket 0 is always reserved for missing values."""
    assembler = _build_assembler(features)
    fill_exprs = {
        f"_filled_{name}": f"coalesce(nanvl(double(`{name}`), NULL), double('-inf'))"
        for name in features
    }
    splits = [
        [-math.inf, -sys.float_info.max, *edges[name], math.inf] for name in features
    ]
    bucketizer = Bucketizer(
        splitsArray=splits,
        inputCols=list(fill_exprs),
        outputCols=assembler.getInputCols(),
    )
    return PipelineModel([_build_sql_transformer(fill_exprs), bucketizer, assembler])


def fit_standard_encoder(df: DataFrame, features: Sequence[str]) -> PipelineModel:
    """Fit an encoder that standardises each feature to a z-score. Nulls and constant features map to 0."""
    moments_df = (
        df.select(posexplode_columns(features))
        .groupBy("position")
        .agg(
            F.avg("value"),
            F.when(F.min("value") < F.max("value"), F.stddev_samp("value")),
        )
    )
    assembler = _build_assembler(features)
    input_exprs = dict.fromkeys(assembler.getInputCols(), "0D")
    for position, mean, stddev in moments_df.collect():
        if stddev:
            name = features[position]
            input_exprs[INPUT_PREFIX + name] = (
                f"coalesce((`{name}` - ({mean!r}D)) / {stddev!r}D, 0D)"
            )
    return PipelineModel([_build_sql_transformer(input_exprs), assembler])
