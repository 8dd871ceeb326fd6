"""Readers for the input tables at ``<data_dir>/<table>.parquet``, each a Parquet file or a directory of them."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.dates import timestamp_ntz_literal
from holdfast.sources.files import FileSystemClient
from holdfast.sources.footers import read_checked
from holdfast.sources.schemas import INPUT_TABLES

SourceFingerprint = dict[str, str]


class RawTables(NamedTuple):
    """The three raw source tables that all downstream data is derived from."""

    accounts: DataFrame
    snapshots: DataFrame
    withdrawals: DataFrame

    def as_of(self, cutoff: datetime) -> RawTables:
        """Filter to snapshots loaded and requests created before ``cutoff``. The accounts dimension has no history."""
        return self._replace(
            snapshots=self.snapshots.filter(
                F.col("loaded_at") < timestamp_ntz_literal(cutoff)
            ),
            withdrawals=self.withdrawals.filter(
                F.col("withdrawal_creation_date") < timestamp_ntz_literal(cutoff)
            ),
        )


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw input table after validating each of its files against the declared schema."""
    return read_checked(
        spark, table_path(data_dir, table_name), INPUT_TABLES[table_name]
    )


def read_raw(spark: SparkSession, data_dir: str) -> RawTables:
    """Read and validate the accounts, snapshots and withdrawals tables."""
    return RawTables(
        *(read_table(spark, data_dir, table_name) for table_name in RawTables._fields)
    )


def get_raw_fingerprint(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> SourceFingerprint:
    """Return a fingerprint of the raw tables that changes when a file is added, removed or rewritten."""
    paths = [table_path(data_dir, table_name) for table_name in RawTables._fields]
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True).drop(
        "content"
    )
    digest = (
        files_df.coalesce(spark.sparkContext.defaultParallelism)
        .agg(F.hex(F.bit_xor(F.xxhash64("*"))))
        .first()[0]
    )
    return {
        "folder": FileSystemClient(spark, data_dir).qualified(data_dir),
        "files": digest,
        "as_of": str(as_of or "now"),
    }
