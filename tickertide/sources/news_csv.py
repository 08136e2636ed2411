"""Parse headline timestamps and titles from raw CSV exports.

Exports come either as a table with one file per row, where layouts may differ, or as files on
disk. A file stored in a row is a single value, so it is limited to 2 GB. The task that reads it
projects the two required fields, so only those narrow records are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    count_if,
    get,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    transform,
    when,
)

from tickertide.functions import csv
from tickertide.functions.arrays import evaluate_once
from tickertide.operators.distribution import broadcast_if_small
from tickertide.sources.storage import materialize
from tickertide.sources.tables import require_columns

# Maps each output column to its required CSV header.
HEADERS = {"published_raw": "Date", "title": "Article_title"}


def with_status(files: DataFrame) -> DataFrame:
    """Add each file's parsed ``header`` and validation ``status``.

    The status is ``ok`` or the reason the file cannot be loaded: ``not_found``, ``empty``,
    ``unclosed_quote`` or ``missing_column``.
    """
    text = col("csv_text")
    header = transform(csv.split_fields(csv.extract_header(text)), csv.unquote)
    missing_headers = array_except(lit(list(HEADERS.values())), "header")
    status = (
        when(text.isNull(), "not_found")
        .when(csv.is_empty(text), "empty")
        .when(~csv.has_closed_quotes(text), "unclosed_quote")
        .when(size(missing_headers) > 0, "missing_column")
        .otherwise("ok")
    )
    return files.withColumn("header", header).withColumn(
        "status", evaluate_once(status)
    )


def find_rejected_files(files: DataFrame) -> DataFrame:
    """Return the files that fail validation, with the rejection reason."""
    rejected_files = with_status(files).filter(col("status") != "ok")
    return rejected_files.select("file_id", "file_name", col("status").alias("reason"))


def parse_file_records(
    files: DataFrame, rejected_files: DataFrame | None = None
) -> DataFrame:
    """Parse the timestamp and title of every record in the valid files, numbered from 1 per file.

    Pass the stored result of ``find_rejected_files`` to avoid validating the files again.
    """
    if rejected_files is None:
        files_with_status = with_status(files)
    else:
        valid_files = files.join(
            broadcast_if_small(rejected_files), "file_id", "left_anti"
        )
        files_with_status = with_status(valid_files).withColumn("status", lit("ok"))
    return (
        _explode_records(files_with_status)
        .filter(col("record_no") > 0)
        .select("file_id", "record_no", *HEADERS)
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's status, with record and missing-value counts for valid files."""
    is_record = col("record_no") > 0
    count_conditions = {
        "record_count": is_record,
        "missing_titles": is_record & col("title").isNull(),
        "missing_dates": is_record & col("published_raw").isNull(),
    }
    is_valid = col("status") == "ok"
    return (
        _explode_records(with_status(files))
        .groupBy("file_id", "file_name", "status")
        .agg(
            *(
                when(is_valid, count_if(condition)).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )


def _explode_records(files_with_status: DataFrame) -> DataFrame:
    """Return one row per record (the header is record 0) and one empty row per rejected file."""
    file_columns = ("file_id", "file_name", "status")
    valid_records = when(col("status") == "ok", csv.split_records(col("csv_text")))
    positions = {
        f"{column}_at": array_position("header", header).cast("int") - 1
        for column, header in HEADERS.items()
    }
    return (
        files_with_status.withColumns(positions)
        .select(
            *file_columns,
            *positions,
            posexplode_outer(valid_records).alias("line", "record"),
        )
        .withColumn("fields", csv.split_fields(col("record")))
        .withColumns({column: get("fields", col(f"{column}_at")) for column in HEADERS})
        .withColumns({column: csv.unquote(col(column)) for column in HEADERS})
        .select(
            *file_columns,
            col("line").cast("bigint").alias("record_no"),
            *(csv.null_if_missing(col(column)).alias(column) for column in HEADERS),
        )
    )


def read_news_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read headlines record by record from CSV files of any size that share a layout.

    ``multi_line`` allows line breaks inside quotes but forces each file to be read by one task.
    The files have no key, so each record gets a surrogate ``news_id``. The result is
    materialized to keep those IDs stable and let downstream steps run in parallel.
    """
    options = {
        "header": True,
        "multiLine": multi_line,
        "escape": '"',
        "enforceSchema": False,
    }
    raw_df = spark.read.csv(path, **options)
    require_columns(raw_df.columns, HEADERS.values(), path)
    headlines = raw_df.select(
        monotonically_increasing_id().alias("news_id"),
        *(
            csv.null_if_missing(col(header)).alias(column)
            for column, header in HEADERS.items()
        ),
    )
    return materialize(headlines, "news-export")
