"""Spark session factory with recommended settings for these jobs. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Master, memory, shuffle partitions and spark.checkpoint.dir depend on the cluster and are left to spark-submit.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution sizes shuffle partitions and output files, and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    # Let Spark clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression doubles the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Streaming state is never evicted, so keep it on disk in RocksDB rather than on the heap.
STREAMING_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(
    app_name: str = "holdfast", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with :data:`SETTINGS` and ``overrides``."""
    conf = SparkConf().setAll(list({**SETTINGS, **(overrides or {})}.items()))
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()
