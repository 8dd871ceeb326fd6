"""Table layout of the output directory shared by all jobs."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.columns import ROLLING_DELTA_COLUMNS, ROLLING_MEAN_COLUMNS, RATIOS
from holdfast.sources import schemas
from holdfast.sources.model_store import ModelStore
from holdfast.sources.scratch import new_scratch_dir
from holdfast.sources.stored import StoredTable
from holdfast.threads import run_concurrently

# Ratios and means are too high-cardinality for dictionary encoding, but Zstandard compresses repeats in large pages.
_FEATURE_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": 2**17,
    "parquet.compression.codec.zstd.level": 6,
    **{
        f"parquet.enable.dictionary#{name}": False
        for name in (*RATIOS, *ROLLING_MEAN_COLUMNS, *ROLLING_DELTA_COLUMNS)
    },
}

# Dictionary encoding is slow and saves no space for ratios and their rolling means and deltas.
_RATIO_ENCODING_OPTIONS = {
    f"parquet.enable.dictionary#{name}": False
    for name in (*RATIOS, *ROLLING_MEAN_COLUMNS, *ROLLING_DELTA_COLUMNS)
    if name.startswith(tuple(RATIOS))
}


class Workspace:
    """Provides access to the tables and models that jobs store under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Workspace:
        """Create an empty workspace in the cluster's shared directory."""
        return cls(spark, new_scratch_dir(spark))

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        partition_by: str | None = None,
        file_format: str = "parquet",
        rebalance: bool = True,
    ) -> StoredTable:
        return StoredTable(
            self.spark,
            f"{self.root}/{name}",
            schema,
            partition_by,
            file_format,
            rebalance,
        )

    def replace_tables(self, subdir: str, tables: Mapping[str, DataFrame]) -> None:
        """Concurrently overwrite the table at ``<subdir>/<name>`` for each entry in ``tables``."""
        run_concurrently(
            self.spark,
            lambda name: self.table(f"{subdir}/{name}").replace(tables[name]),
            list(tables),
        )

    @property
    def panel(self) -> StoredTable:
        # The panel is already shuffled by account and month, so rebalancing would add a second full shuffle.
        return self.table("panel", schemas.PANEL, "period_int", rebalance=False)

    @property
    def features(self) -> StoredTable:
        # Each task's output is five times the size of its panel input, so files are already large enough.
        # Rebalancing would shuffle more data than all the other shuffles in a run combined.
        return StoredTable(
            self.spark,
            f"{self.root}/features",
            schemas.FEATURES,
            "period_int",
            rebalance=False,
            write_options=_RATIO_ENCODING_OPTIONS,
        )

    @property
    def repaired_features(self) -> StoredTable:
        # This table is always fully overwritten, so it is unpartitioned and stays in account order. That avoids
        # a second sort by month and lets an account's similar monthly rows compress together.
        root = f"{self.root}/repaired_features"
        return StoredTable(
            self.spark, root, schemas.FEATURES, write_options=_FEATURE_PARQUET_OPTIONS
        )

    @property
    def models(self) -> ModelStore:
        return ModelStore(self.spark, f"{self.root}/models")

    @property
    def predictions(self) -> StoredTable:
        return self.prediction_exports()

    def prediction_exports(self, rebalance: bool = True) -> StoredTable:
        return self.table(
            "predictions", schemas.PREDICTIONS_CSV, "export_name", "csv", rebalance
        )

    @property
    def campaign_scores(self) -> StoredTable:
        return self.table(
            "campaign_scores", partition_by="campaign_month", rebalance=False
        )

    def contact_list(self, month: date) -> StoredTable:
        return self.table(f"contact_lists/{month:%Y-%m}", file_format="csv")

    @property
    def snapshots(self) -> StoredTable:
        return self.table("snapshots", schemas.SNAPSHOTS, "period_int")

    @property
    def accounts(self) -> StoredTable:
        return self.table("accounts", schemas.ACCOUNTS)

    @property
    def current_risk(self) -> StoredTable:
        return self.table("current_risk")
