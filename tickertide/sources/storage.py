"""Shared storage: work folders, intermediate tables and small files.

Paths go through the Hadoop FileSystem API, so they may point to any store Spark can write to.
This module never deletes or overwrites a file.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from functools import cache
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A new path under ``spark.checkpoint.dir``, the folder all executors share."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _get_local_root()
    return f"{root.rstrip('/')}/tickertide/{label}-{uuid.uuid4().hex}"


@cache
def _get_local_root() -> str:
    """Return a temporary folder to use as a fallback for shared storage in local mode."""
    return Path(tempfile.mkdtemp(prefix="tickertide-")).as_uri()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to a work folder and read them back.

    The result can be reused without recomputation and survives executor loss.
    """
    path = new_work_folder(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def compute_fingerprint(*parts: object) -> str:
    """Return a short hash of settings and input signatures, used to detect stale outputs."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


def compute_files_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a hash that changes when files are added or replaced under any of ``paths``."""
    return compute_fingerprint(
        *(StorageFolder(spark, path).signature() for path in paths)
    )


class StorageFolder:
    """A folder in shared storage, used for small non-table files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._store = self._locate().getFileSystem(spark._jsc.hadoopConfiguration())

    def _locate(self, name: str = "") -> Any:
        return self._new_path(f"{self.path}/{name}")

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._store.mkdirs(self._locate())

    def has(self, name: str = "") -> bool:
        """Return whether an entry exists, or the folder itself if no name is given."""
        return self._store.exists(self._locate(name))

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a folder."""
        return self._store.getFileStatus(self._locate()).isFile()

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under an entry."""
        return self._store.getContentSummary(self._locate(name)).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.has():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._store.listStatus(self._locate())
        )

    def signature(self) -> tuple[str, int, int, int]:
        """Return the path, file count, size and modification time, for change detection."""
        summary = self._store.getContentSummary(self._locate())
        modified_at = self._store.getFileStatus(self._locate()).getModificationTime()
        return self.path, summary.getFileCount(), summary.getLength(), modified_at

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._store.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> None:
        """Create a small file via a temp file and rename, so readers never see a partial write."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._store.create(self._locate(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry; raise ``OSError`` if ``new_name`` exists or the rename fails."""
        if self.has(new_name) or not self._store.rename(
            self._locate(name), self._locate(new_name)
        ):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")
