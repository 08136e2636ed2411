"""Read and write the daily sentiment CSV that news jobs produce and price jobs consume."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, raise_error, when
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from tickertide.functions.arrays import evaluate_once
from tickertide.sources.storage import StorageFolder
from tickertide.sources.tables import require_columns
from tickertide.sources.versions import Version, VersionedFolder

logger = logging.getLogger(__name__)

# Header names and date format of the published file.
DATE_HEADER = "date"
SCORE_HEADER = "sentiment_score_mean_day"
DATE_FORMAT = "yyyy-MM-dd"


def to_export_schema(sentiment_df: DataFrame) -> DataFrame:
    """Select ``(sentiment_date, sentiment)`` and rename the columns to the CSV headers."""
    column_mapping = {"sentiment_date": DATE_HEADER, "sentiment": SCORE_HEADER}
    return sentiment_df.select(*column_mapping).withColumnsRenamed(column_mapping)


def write_daily_sentiment(
    sentiment_df: DataFrame, path: str, separator: str = ",", run: str | None = None
) -> str:
    """Publish daily sentiment as the current version under ``path`` and as ``<path>.csv``.

    Returns the path of that file, which always holds the current version for external consumers.
    The write is skipped if the current version has the same ``run`` fingerprint.
    """
    versions = VersionedFolder(sentiment_df.sparkSession, path)
    current = versions.current()
    if not (run and current and current.details["run"] == run):
        draft = versions.draft()
        # There is one row per calendar day, so the data fits in a single small file.
        export_df = (
            to_export_schema(sentiment_df)
            .repartition(1)
            .sortWithinPartitions(DATE_HEADER)
        )
        export_df.write.csv(
            draft.path, sep=separator, header=True, dateFormat=DATE_FORMAT
        )
        _copy_to_fixed_path(sentiment_df.sparkSession, draft, versions.path)
        versions.commit(draft, run=run)
    logger.info("the daily sentiment is in %s.csv", versions.path)
    return f"{versions.path}.csv"


def _copy_to_fixed_path(spark: SparkSession, version: Version, path: str) -> None:
    """Copy the version's part file to ``<path>.csv``.

    Any existing file is backed up as ``_previous`` in the new version's folder.
    """
    version_folder = StorageFolder(spark, version.path)
    (part_file,) = (name for name in version_folder.names() if name.startswith("part-"))
    content = version_folder.read(part_file)
    parent, _, name = path.rpartition("/")
    parent_folder = StorageFolder(spark, parent or ".")
    if parent_folder.has(f"{name}.csv"):
        parent_folder.rename(f"{name}.csv", f"{name}/{version.name}/_previous")
    parent_folder.write(f"{name}.csv", content)


def read_daily_sentiment(
    spark: SparkSession, path: str, separator: str = ","
) -> DataFrame:
    """Read ``(sentiment_date, sentiment)`` from a published folder or from plain CSV files.

    A missing column raises immediately. A null or malformed value or a duplicate date fails the
    first action, regardless of downstream filters, so no day is silently dropped or duplicated.
    """
    current = VersionedFolder(spark, path).current()
    path = current.path if current else str(path)
    options = {
        "sep": separator,
        "header": True,
        "dateFormat": DATE_FORMAT,
        "mode": "FAILFAST",
    }
    column_types = {DATE_HEADER: DateType(), SCORE_HEADER: DoubleType()}
    header = spark.read.csv(path, **options).columns
    require_columns(header, column_types, path)
    schema = StructType(
        [StructField(name, column_types.get(name, StringType())) for name in header]
    )
    day, score = (
        coalesce(name, raise_error(f"{path}: a row lacks {name}"))
        for name in column_types
    )
    df = spark.read.csv(path, schema, enforceSchema=False, **options)
    df = df.select(evaluate_once(day).alias("day"), score.alias("score"))
    daily_df = df.groupBy("day").agg(
        F.max("score").alias("sentiment"), count("*").alias("rows")
    )
    duplicate_error = raise_error(f"{path}: a date is repeated")
    unique_day = when(col("rows") == 1, col("day")).otherwise(duplicate_error)
    return daily_df.select(
        evaluate_once(unique_day).alias("sentiment_date"), "sentiment"
    )
