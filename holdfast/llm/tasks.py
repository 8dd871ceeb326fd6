"""Helpers for running NumPy code on Arrow batches while keeping Python worker memory low and stable.

By default Spark sends batches of up to 64 MB, and full documents do reach that limit. Each batch is held twice off-heap
and once in the Python worker. These helpers therefore lower the batch size unless the session has set it explicitly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.arrays import chunk_batches

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20


def _set_default_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def _release_memory() -> None:
    """Release unused Arrow pool memory, which a reused worker would otherwise retain after the task ends."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow record batches."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_memory()

    _set_default_batch_size(df.sparkSession)
    return df.mapInArrow(wrapper, schema)


def map_column(
    column: Column,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    result_type: str,
) -> Column:
    """Like :func:`map_batches`, but apply ``func`` to a single column. It must return one value per row."""

    def wrapper(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(arrays)
        _release_memory()

    _set_default_batch_size(SparkSession.active())
    return F.arrow_udf(wrapper, result_type)(column)


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply a stateless ``func`` to chunks of whole texts and return one value per text."""

    def wrapper(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(chunk["text"])
                for chunk in chunk_batches([pa.record_batch({"text": texts})])
            ]
        )

    _set_default_batch_size(SparkSession.active())
    return F.arrow_udf(wrapper, result_type)(text)
