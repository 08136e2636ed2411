"""Versioned outputs with atomic commits.

Every write goes to a new numbered folder, and a commit file written last makes that folder the
current version. If a job fails midway, the previous version stays current, and concurrent readers
never lose their files. Nothing is deleted; ``VersionedTable.superseded`` lists the versions
eligible for cleanup. Each output supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from tickertide.sources.storage import StorageFolder
from tickertide.sources.tables import create_local_table

_COMMIT_FILE = "_commit.json"
_PARTITION_COLUMN = "part"
_REPLACED_KEYS = "_replaced/keys"
# Thresholds that trigger compaction on write, bounding commit file size and read amplification.
MAX_APPENDS, MAX_DELTAS = 64, 16


@dataclass(frozen=True)
class Version:
    """A version folder and its commit metadata."""

    name: str
    path: str
    details: dict[str, Any]


class VersionedFolder:
    """The numbered versions of one output, independent of file format."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = StorageFolder(spark, path)
        self.path = self._folder.path

    def _names(self) -> list[str]:
        return [name for name in self._folder.names() if re.fullmatch(r"v\d{8}", name)]

    def version(self, name: str = "") -> Version:
        """Return the named committed version (default: current); raise if it does not exist."""
        if not name:
            if current := self.current():
                return current
            raise FileNotFoundError(f"nothing has been committed at {self.path}")
        details = json.loads(self._folder.read(f"{name}/{_COMMIT_FILE}"))
        return Version(name, f"{self.path}/{name}", details)

    def history(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for name in reversed(self._names()):
            if self._folder.has(f"{name}/{_COMMIT_FILE}"):
                yield self.version(name)

    def current(self) -> Version | None:
        """Return the latest committed version, or None."""
        return next(self.history(), None)

    def draft(self) -> Version:
        """Return the next, uncommitted version, pointing to an unused folder."""
        name = f"v{max((int(name[1:]) for name in self._names()), default=0) + 1:08d}"
        return Version(name, f"{self.path}/{name}", {})

    def commit(self, draft: Version, **details: Any) -> Version:
        """Commit a fully written draft as the current version."""
        self._folder.write(f"{draft.name}/{_COMMIT_FILE}", json.dumps(details).encode())
        return Version(draft.name, draft.path, details)


class VersionedTable:
    """A Parquet table whose commit file is a manifest of its data folders.

    With ``partition``, a low-cardinality integer expression such as a year or a hash bucket, an
    update rewrites only the affected partitions. Every write can record a ``progress`` value.
    It is committed atomically with the rows, so a restarted job can apply each increment
    exactly once. A table with a declared ``schema`` reads as empty until its first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: Column | None = None,
        schema: str = "",
    ) -> None:
        self.spark = spark
        self.versions = VersionedFolder(spark, path)
        self._partition = partition
        self._schema = schema

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.versions.current() is not None

    def progress(self) -> Any:
        """Return the ``progress`` value of the latest commit, or None."""
        current = self.versions.current()
        return current.details["progress"] if current else None

    def read(
        self, partitions: Collection[int] | None = None, version: str = ""
    ) -> DataFrame:
        """Read the current or a named version, optionally pruned to the given partitions."""
        if self._schema and not self.exists():
            return create_local_table(self.spark, [], self._schema)
        snapshot = self.versions.version(version)
        folders = snapshot.details["folders"].items()
        selected_folders = [
            name for name, part in folders if partitions is None or part in partitions
        ]
        return self._scan(snapshot, selected_folders)

    def partitions_of(self, rows: DataFrame) -> set[int | None]:
        """Return the distinct partition values of ``rows``."""
        if self._partition is None:
            return {None}
        return {row[0] for row in rows.select(self._partition).distinct().collect()}

    def partitions_changed_since(self, version: str) -> set[int]:
        """Return the partitions modified since the named version."""
        previous_folders = self.versions.version(version).details["folders"]
        return {
            partition
            for _, partition in self._folders().items() ^ previous_folders.items()
        }

    def superseded(self) -> list[str]:
        """Return the paths of older versions that the current version no longer references."""
        referenced_versions = {
            folder.partition("/")[0] for folder in [*self._folders(), *self._deltas()]
        }
        older_versions = list(self.versions.history())[1:]
        return [
            version.path
            for version in older_versions
            if version.name not in referenced_versions
        ]

    def replace(
        self, rows: DataFrame, progress: Any = None, **options: str
    ) -> DataFrame:
        """Overwrite the table with ``rows``, using any writer ``options``, and read it back."""
        self._commit(rows, {}, [], progress, **options)
        return self.read()

    def append(self, rows: DataFrame, progress: Any = None) -> None:
        """Append rows. At ``MAX_APPENDS``, compact the smaller half of the folders with them."""
        self._adopt_partitioning()
        retained_folders = self._folders()
        if len({name.partition("/")[0] for name in retained_folders}) >= MAX_APPENDS:
            small_folders = sorted(
                retained_folders, key=StorageFolder(self.spark, self.versions.path).size
            )[: len(retained_folders) // 2]
            rows = rows.unionByName(
                self._scan(self.versions.version(), small_folders)
            ).hint("rebalance")
            retained_folders = {
                name: part
                for name, part in retained_folders.items()
                if name not in small_folders
            }
        self._commit(rows, retained_folders, self._deltas(), progress)

    def replace_keys(
        self, keys: DataFrame, rows: DataFrame, progress: Any = None
    ) -> None:
        """Replace all existing rows that match ``keys`` with ``rows``, using merge-on-read.

        Only the new rows and the keys are written; readers filter out the superseded rows. Once
        there are ``MAX_DELTAS`` such writes, the table is compacted first.
        """
        self._adopt_partitioning()
        if len(self._deltas()) >= MAX_DELTAS:
            self.compact()
        self._commit(rows, self._folders(), self._deltas(), progress, keys)

    def compact(self) -> None:
        """Rewrite the table to consolidate small files, preserving its ``progress`` value."""
        self.replace(self.read().hint("rebalance"), self.progress())

    def update(
        self,
        changes: DataFrame,
        apply_changes: Callable[[DataFrame, DataFrame], DataFrame],
        progress: Any = None,
    ) -> None:
        """Rewrite the affected partitions with ``apply_changes(existing_df, changes)``."""
        self._adopt_partitioning()
        changes = changes.persist()
        try:
            affected_partitions = self.partitions_of(changes)
            existing_df = (
                self.read(affected_partitions) if self.exists() else changes.limit(0)
            )
            retained_folders = {
                name: part
                for name, part in self._folders().items()
                if part not in affected_partitions
            }
            self._commit(
                apply_changes(existing_df, changes),
                retained_folders,
                self._deltas(),
                progress,
            )
        finally:
            changes.unpersist()

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        progress: Any = None,
    ) -> None:
        """Upsert ``changes``; ``combine`` reduces the existing and new rows to one row per key."""
        self.update(
            changes,
            lambda existing_df, new_df: combine(existing_df.unionByName(new_df)),
            progress,
        )

    def _adopt_partitioning(self) -> None:
        """Rewrite the table before an incremental write if its partitioning has changed."""
        current = self.versions.current()
        if current and current.details["partitioning"] != str(self._partition):
            self.compact()

    def _folders(self) -> dict[str, int | None]:
        current = self.versions.current()
        return current.details["folders"] if current else {}

    def _deltas(self) -> list[str]:
        current = self.versions.current()
        return current.details.get("deltas", []) if current else []

    def _scan(self, version: Version, folders: Sequence[str]) -> DataFrame:
        """Read the given folders of a version, excluding rows superseded by a later delta."""
        root = self.versions.path
        schema = StructType.fromJson(version.details["schema"])
        if not folders:
            return create_local_table(self.spark, [], schema)
        paths = (f"{root}/{folder}" for folder in folders)
        rows = self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
        if deltas := version.details.get("deltas"):
            keys = self.spark.read.parquet(
                *(f"{root}/{name}/{_REPLACED_KEYS}" for name in deltas)
            )
            source_version = regexp_extract(
                "_metadata.file_path", r".*/(v\d{8})/", 1
            ).alias("_origin")
            records = rows.select("*", source_version)
            tombstones = keys.select("*", source_version)
            is_superseded = [
                records._origin < tombstones._origin,
                *(records[key] == tombstones[key] for key in keys.columns),
            ]
            rows = records.join(tombstones, is_superseded, "left_anti").drop("_origin")
        return rows

    def _commit(
        self,
        rows: DataFrame,
        retained_folders: dict[str, int | None],
        deltas: list[str],
        progress: Any,
        replaced_keys: DataFrame | None = None,
        **options: str,
    ) -> None:
        draft = self.versions.draft()
        if self._partition is None:
            rows.write.options(**options).parquet(draft.path)
            new_folders = {draft.name: None}
        else:
            # Rebalancing gives a small partition one file and splits a large one over many tasks.
            partitioned_df = rows.withColumn(_PARTITION_COLUMN, self._partition).hint(
                "rebalance", _PARTITION_COLUMN
            )
            partitioned_df.write.options(**options).partitionBy(
                _PARTITION_COLUMN
            ).parquet(draft.path)
            new_folders = {
                f"{draft.name}/{name}": int(name.removeprefix(f"{_PARTITION_COLUMN}="))
                for name in StorageFolder(self.spark, draft.path).names()
                if name.startswith(f"{_PARTITION_COLUMN}=")
            }
        if replaced_keys is not None:
            replaced_keys.write.parquet(f"{draft.path}/{_REPLACED_KEYS}")
            deltas = [*deltas, draft.name]
        self.versions.commit(
            draft,
            folders=retained_folders | new_folders,
            deltas=deltas,
            partitioning=str(self._partition),
            schema=rows.schema.jsonValue(),
            progress=progress,
        )
