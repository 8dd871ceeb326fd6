"""Validate every file of a Parquet table against its declared schema.

Spark infers a table's schema from one file and fills columns missing from other files with nulls. Without this check,
a file missing ``withdrawal_type`` would silently be read as non-churn requests.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from functools import cache
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.sources.files import FileSystemClient, input_files, literal_path
from holdfast.sources.schemas import validate_schema
from holdfast.threads import run_concurrently

FOOTERS_PER_TASK = 32


def _one_file_per_schema(spark: SparkSession, uris: Sequence[str]) -> list[str]:
    """Return one representative file per distinct schema, reading the Parquet footers on the executors.

    Files that Arrow cannot open (e.g. in a store that only Spark has a connector for) are always included.
    """

    @F.arrow_udf("string")
    def read_schema_signatures(uri_batch: pa.Array) -> pa.Array:
        resolve_filesystem = cache(FileSystem.from_uri)
        signatures = []
        for uri in uri_batch.to_pylist():
            dir_uri, _, filename = re.sub("^s3a:", "s3:", uri).rpartition("/")
            try:
                fs, path = resolve_filesystem(dir_uri)
                schema = pq.read_metadata(
                    f"{path}/{unquote(filename)}", filesystem=fs
                ).schema
                signatures.append(
                    ";".join(
                        f"{col.path} {col.physical_type} {col.logical_type}"
                        for col in schema
                    )
                )
            except (OSError, pa.ArrowException):
                signatures.append(uri)
        return pa.array(signatures, pa.string())

    num_partitions = min(
        math.ceil(len(uris) / FOOTERS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    files = spark.createDataFrame(pa.table({"uri": uris})).repartition(num_partitions)
    representative_files = (
        files.withColumn("layout", read_schema_signatures("uri"))
        .groupBy("layout")
        .agg(F.min("uri").alias("uri"))
    )
    return sorted(uri for (uri,) in representative_files.select("uri").collect())


def validate_file_schemas(
    spark: SparkSession, path: str, uris: Sequence[str], declared: StructType
) -> None:
    """Validate the given files of the table at ``path``, raising :class:`SchemaError` naming a mismatched file."""
    # Set basePath so that partition columns encoded in directory names are included in the schema.
    options = (
        {"basePath": path} if FileSystemClient(spark, path).is_folder(path) else {}
    )

    def validate_file(uri: str) -> None:
        file_path = unquote(uri)
        validate_schema(
            spark.read.options(**options).parquet(literal_path(file_path)).schema,
            declared,
            file_path,
        )

    run_concurrently(
        spark,
        validate_file,
        _one_file_per_schema(spark, uris) if len(uris) > FOOTERS_PER_TASK else uris,
    )


def read_checked(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """Read a Parquet file or directory, validating that every file has the declared columns. Extras are allowed."""
    df = spark.read.parquet(path)
    if len(uris := input_files(df)) > 1:
        validate_file_schemas(spark, path, uris, declared)
    validate_schema(df.schema, declared, path)
    return df
