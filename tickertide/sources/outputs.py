"""Manage a job's output folder: tables, reports and completed stages."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from tickertide.sources.storage import new_work_folder
from tickertide.sources.versions import VersionedTable

logger = logging.getLogger(__name__)

_MAX_LOGGED_ROWS = 10


class JobOutput:
    """Named tables under ``output_dir``, or under a new work folder if none is given."""

    def __init__(
        self, spark: SparkSession, output_dir: str | None, job_name: str
    ) -> None:
        self.spark = spark
        self.root = (
            str(output_dir).rstrip("/")
            if output_dir
            else new_work_folder(spark, job_name)
        )
        logger.info("%s writes to %s", job_name, self.root)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def table(
        self, name: str, partition: Column | None = None, schema: str = ""
    ) -> VersionedTable:
        """Return a handle to the named table, which may not exist yet."""
        return VersionedTable(self.spark, self.path(name), partition, schema)

    def publish(self, name: str, rows: DataFrame, **options: str) -> DataFrame:
        """Write ``rows`` as the current version of a table and read them back."""
        return self.table(name).replace(rows, **options)

    def report(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a full report under ``reports/``, log its first few rows, and return it."""
        report_df = self.publish(f"reports/{name}", rows)
        if logger.isEnabledFor(logging.INFO):
            logger.info(
                "%s: %s",
                name,
                [row.asDict() for row in report_df.take(_MAX_LOGGED_ROWS)],
            )
        return report_df

    def stage(
        self, name: str, run_fingerprint: str, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Publish ``build()``, or reuse the current output if its run fingerprint matches."""
        table = self.table(name)
        if table.progress() == run_fingerprint:
            logger.info("%s is already done", name)
            return table.read()
        return table.replace(build(), progress=run_fingerprint)
