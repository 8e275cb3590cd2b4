"""Upserts on plain Parquet, for clusters without a table format that supports ``MERGE``."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.sources.files import (
    FINISHED_MARKER,
    list_matching_paths,
    read_text,
    replacement,
    write_text,
)
from patronage.sources.schemas import Schema, ddl
from patronage.sources.workspace import create_small_table

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_DEFINITION_FILE = "_table.json"


@dataclass(frozen=True)
class KeyedTable:
    """A versioned merge-on-read table with one row per key.

    Each version writes only its changed rows to its own directory and becomes visible once its commit marker exists.
    Reads return the latest row per key. A full snapshot is written every ``snapshot_every`` versions to bound read
    cost; directories older than the latest snapshot are no longer needed and may be expired.
    """

    spark: SparkSession
    path: str
    schema: Schema
    keys: Sequence[str]
    snapshot_every: int = 16

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable":
        """Open an existing table using its stored schema and keys."""
        return cls(
            spark, path, **json.loads(read_text(spark, f"{path}/{_DEFINITION_FILE}"))
        )

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return list(self._folders())

    def read(self) -> DataFrame:
        """Return the current rows of the table."""
        version_dirs = self._current_folders()
        entries = self._entries(version_dirs)
        return (self._newest(entries) if len(version_dirs) > 1 else entries).select(
            *self.schema
        )

    def upsert(
        self, changes: DataFrame, version: int, remove: Column | None = None
    ) -> None:
        """Upsert ``changes``, which must have one row per key, and delete the keys for which ``remove`` is true.

        Versions must increase. Replaying a committed version is a no-op.
        """
        committed_versions = self.versions()
        if version in committed_versions:
            return
        if committed_versions and version < committed_versions[-1]:
            raise ValueError(
                f"version {version} is older than version {committed_versions[-1]} of {self.path}"
            )
        entries = changes.select(
            *(F.col(name).cast(data_type) for name, data_type in self.schema.items()),
            F.lit(version).cast("bigint").alias("_version"),
            (F.lit(False) if remove is None else remove.eqNullSafe(True)).alias(
                "_removed"
            ),
        )
        version_dirs = self._current_folders()
        if not version_dirs:
            definition = {"schema": dict(self.schema), "keys": list(self.keys)}
            write_text(
                self.spark, f"{self.path}/{_DEFINITION_FILE}", json.dumps(definition)
            )
            version_type = _SNAPSHOT
            entries = entries.filter("NOT _removed")
        elif len(version_dirs) >= self.snapshot_every:
            version_type = _SNAPSHOT
            entries = self._newest(entries.unionByName(self._entries(version_dirs)))
        else:
            version_type = _CHANGES
        output_dir = f"{self.path}/{version}.{version_type}"
        with replacement(self.spark, output_dir) as target:
            entries.write.mode("append").parquet(target)
        write_text(self.spark, f"{output_dir}/{FINISHED_MARKER}", "")

    def _folders(self) -> dict[int, str]:
        names = [
            marker.split("/")[-2]
            for marker in list_matching_paths(
                self.spark, self.path, f"[0-9]*.*/{FINISHED_MARKER}"
            )
        ]
        return dict(
            sorted((int(name.split(".")[0]), f"{self.path}/{name}") for name in names)
        )

    def _current_folders(self) -> list[str]:
        version_dirs = list(self._folders().values())
        return version_dirs[
            max(
                (i for i, path in enumerate(version_dirs) if path.endswith(_SNAPSHOT)),
                default=0,
            ) :
        ]

    def _entries(self, paths: Sequence[str]) -> DataFrame:
        schema = f"{ddl(self.schema)}, _version bigint, _removed boolean"
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_table(self.spark, [], schema)
        )

    def _newest(self, entries: DataFrame) -> DataFrame:
        latest_values = [
            F.max_by(name, "_version").alias(name)
            for name in entries.columns
            if name not in self.keys
        ]
        return entries.groupBy(*self.keys).agg(*latest_values).filter("NOT _removed")
