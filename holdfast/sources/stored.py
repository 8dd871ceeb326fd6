"""Output tables that support atomic overwrites of the whole table or of individual partitions.

Spark's overwrite mode deletes the old files before the new ones exist, so an interrupted job loses data and a
merge cannot read its own target table. Here every write goes to a new directory and then commits a small
manifest that lists the active directories::

    panel/write=000001-5f2c9a1e/period_int=202411/part-00000.parquet
    panel/write=000002-b71d03c4/period_int=202412/part-00000.parquet
    panel/_manifests/000002.json

Each table supports only one writer process at a time.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.sources.files import FileSystemClient, literal_path
from holdfast.sources.schemas import validate_schema

# Use RFC 4180 quoting and preserve string values exactly, including whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Cap the file size: multiline CSV is not splittable, so each file is read by a single task.
CSV_ROWS_PER_FILE = 200_000

_WRITE_OPTIONS = {
    "csv": {"maxRecordsPerFile": CSV_ROWS_PER_FILE},
    "parquet": {"compression": "zstd"},
}

_UNPARTITIONED = ""


class StoredTable:
    """A Parquet or CSV table under ``root``, optionally partitioned by one column.

    If ``schema`` is given, both writes and reads are validated against it. With ``rebalance``, rows are
    shuffled by the partition column before a write, so tasks do not each write a small file to every partition.
    Adaptive query execution splits skewed shuffle partitions, so a large month does not end up in a single task.
    Rebalancing is unnecessary for single-partition writes. ``write_options`` are passed to the ``DataFrameWriter``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | None = None,
        partition_by: str | None = None,
        file_format: str = "parquet",
        rebalance: bool = True,
        write_options: Mapping[str, Any] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self.file_format = file_format
        self.rebalance = rebalance
        self.manifest_folder = f"{self.root}/_manifests"
        self._options = CSV_OPTIONS if file_format == "csv" else {}
        self._write_options = _WRITE_OPTIONS.get(file_format, {}) | dict(
            write_options or {}
        )
        self._files = FileSystemClient(spark, root)
        self._publishing = threading.Lock()
        self._own_writes: list[str] = []
        self._last_seen = 0

    def version(self) -> int:
        """Return the latest committed version, or 0. Manifests are listed once; later calls only probe for new ones."""
        version = self._last_seen
        if not version:
            names = self._files.names(self.manifest_folder)
            version = max(
                (
                    int(name.removesuffix(".json"))
                    for name in names
                    if name.endswith(".json")
                ),
                default=0,
            )
        while self._files.exists(self._manifest_path(version + 1)):
            version += 1
        self._last_seen = version
        return version

    def exists(self) -> bool:
        return self.version() > 0

    def notes(self) -> dict[str, Any]:
        """Return the writer-supplied metadata of the current version, or an empty dict if there is none."""
        return self._manifest()["notes"] if self.exists() else {}

    def folders(self) -> list[str]:
        """Return the data directories of the current version, for external readers."""
        return self._paths(self._manifest())

    def partitions(self) -> dict[str, str]:
        """Map each partition value, as a string, to its current directory."""
        return {path.rpartition("=")[2]: path for path in self.folders()}

    def write_folders(self) -> list[str]:
        """Return the write directories referenced by the current version, oldest first."""
        return [
            f"{self.root}/{write_dir}"
            for write_dir in sorted(set(self._manifest()["folders"].values()))
        ]

    def stale_folders(self) -> list[str]:
        """Return superseded or uncommitted write directories. Cleanup is left to the owner's retention policy."""
        active_paths = self.write_folders() if self.exists() else []
        write_paths = (
            f"{self.root}/{name}"
            for name in self._files.names(self.root)
            if name.startswith("write=")
        )
        return [path for path in write_paths if path not in active_paths]

    def discard_own_stale_writes(self, spare: int = 3) -> None:
        """Delete stale directories written by this instance. Long-running streams need this to limit storage.

        Directories referenced by the last ``spare`` versions are retained for in-flight readers.
        """
        if len(self._own_writes) <= spare:
            return
        manifests = map(self._manifest, range(1, self.version() + 1)[-spare:])
        retained = {
            f"{self.root}/{write_dir}"
            for manifest in manifests
            for write_dir in manifest["folders"].values()
        }
        for path in set(self._own_writes) - retained:
            self._files.remove(path)
            self._own_writes.remove(path)

    def read(self) -> DataFrame:
        """Read the current version. Later writes do not affect the returned DataFrame."""
        manifest = self._manifest()
        schema = StructType.fromJson(manifest["schema"])
        self._check(schema)
        literal_paths = list(map(literal_path, self._paths(manifest)))
        reader = self.spark.read.options(basePath=self.root, **self._options)
        return reader.load(literal_paths, self.file_format, schema).select(schema.names)

    def replace(
        self,
        df: DataFrame,
        notes: Mapping[str, Any] | None = None,
        based_on: int | None = None,
    ) -> None:
        """Atomically overwrite the whole table with ``df``.

        For optimistic concurrency control, set ``based_on`` to the table version that ``df`` was derived from.
        If another writer has committed since, ``FileExistsError`` is raised to prevent a lost update.
        """
        new_dirs = self._write(df)
        with self._publishing:
            version = self.version() if based_on is None else based_on
            self._publish(version + 1, df.schema, new_dirs, dict(notes or {}))

    def replace_partitions(
        self,
        df: DataFrame,
        cleared: Iterable[object] = (),
        notes: Mapping[str, Any] | None = None,
        based_on: int | None = None,
    ) -> None:
        """Like :meth:`replace`, but overwrite only the partitions present in ``df``.

        Partitions whose values (numbers or dates) are listed in ``cleared`` are dropped if ``df`` has
        no rows for them. All other partitions are unchanged.
        """
        if self.exists():
            validate_schema(
                df.schema, StructType.fromJson(self._manifest()["schema"]), self.root
            )
        new_dirs = self._write(df)
        dropped = {f"{self.partition_by}={value}" for value in cleared}
        with self._publishing:
            version = self.version() if based_on is None else based_on
            previous = (
                self._manifest(version) if version else {"folders": {}, "notes": {}}
            )
            retained = {
                partition: path
                for partition, path in previous["folders"].items()
                if partition not in dropped
            }
            self._publish(
                version + 1,
                df.schema,
                retained | new_dirs,
                previous["notes"] | dict(notes or {}),
            )

    def merge(
        self, updates_df: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
    ) -> list[Any]:
        """Upsert ``updates_df`` and return the affected partition values. Only those partitions are read and rewritten.

        ``deduplicate`` receives the union of existing and new rows and selects the rows to keep for each key. If it
        is insensitive to row order and duplicates, updates can be applied in any order and safely replayed.
        """
        partition_values = []
        partition_filter = F.lit(True)
        if self.partition_by:
            partition_values = [
                value
                for (value,) in updates_df.select(self.partition_by)
                .distinct()
                .collect()
            ]
            if None in partition_values:
                raise ValueError(
                    f"Cannot merge rows without a {self.partition_by} into {self.root}"
                )
            partition_filter = F.col(self.partition_by).isin(partition_values)
        version = self.version()
        combined_df = (
            self.read().filter(partition_filter).unionByName(updates_df)
            if version
            else updates_df
        )
        self.replace_partitions(deduplicate(combined_df), based_on=version)
        return partition_values

    def _write(self, df: DataFrame) -> dict[str, str]:
        """Write ``df`` to a new directory and return a mapping from each written partition to that directory's name."""
        self._check(df.schema)
        write_dir = f"write={self.version() + 1:06d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{write_dir}"
        self._own_writes.append(path)
        options = self._options | self._write_options
        if not self.partition_by:
            df.write.save(path, self.file_format, **options)
            return {_UNPARTITIONED: write_dir}
        if self.rebalance:
            df = df.hint("rebalance", self.partition_by)
        df.write.save(path, self.file_format, partitionBy=self.partition_by, **options)
        return {
            name: write_dir
            for name in self._files.names(path)
            if name.startswith(f"{self.partition_by}=")
        }

    def _publish(
        self,
        version: int,
        schema: StructType,
        write_dirs: dict[str, str],
        notes: dict[str, Any],
    ) -> None:
        manifest = {"notes": notes, "folders": write_dirs, "schema": schema.jsonValue()}
        self._files.publish_json(self._manifest_path(version), manifest)

    def _manifest(self, version: int | None = None) -> dict[str, Any]:
        version = version or self.version()
        if not version:
            raise FileNotFoundError(f"No complete table is stored in {self.root}")
        return self._files.read_json(self._manifest_path(version))

    def _manifest_path(self, version: int) -> str:
        return f"{self.manifest_folder}/{version:06d}.json"

    def _paths(self, manifest: dict[str, Any]) -> list[str]:
        entries = sorted(manifest["folders"].items())
        return [
            f"{self.root}/{write_dir}/{partition}".rstrip("/")
            for partition, write_dir in entries
        ]

    def _check(self, schema: StructType) -> None:
        if self.schema is not None:
            validate_schema(schema, self.schema, self.root)
