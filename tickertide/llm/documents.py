"""Helpers for reading corpus tables and identifying documents by key.

A document is identified by a composite key of its id and a hash of its text, so results join back
to the correct row even when ids are null or duplicated. A null text is treated as empty, and null
ids sort last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from tickertide.operators.distribution import broadcast_if_small
from tickertide.sources.tables import require_columns, table_path

KEY_COLUMNS = ["key_id", "key_text"]
_NULL_ID_SENTINEL = 2**63 - 1
_REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``benchmark`` or ``pages``, failing fast if a column is missing."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    require_columns(df.columns, _REQUIRED_COLUMNS[name], path)
    return df


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit("")).alias(column)


def build_key_columns() -> list[Column]:
    """Build the two non-null ``KEY_COLUMNS`` from ``doc_id`` and ``text``."""
    return [
        coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL)).alias("key_id"),
        xxhash64(text_or_empty()).alias("key_text"),
    ]


def key_to_doc_id(key_id: str = "key_id") -> Column:
    """Convert a key back to its document id, mapping the sentinel to null."""
    return nullif(col(key_id), lit(_NULL_ID_SENTINEL))


def keep_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one unchanged row of ``docs`` per key in ``keys``, breaking ties on other columns."""
    window = Window.partitionBy(*KEY_COLUMNS).orderBy(
        to_json(col("row").dropFields("text"))
    )
    deduplicated = (
        _pack_rows(docs)
        .withColumn("copy", row_number().over(window))
        .filter("copy = 1")
    )
    return deduplicated.join(
        keys.select(*KEY_COLUMNS), KEY_COLUMNS, "left_semi"
    ).select("row.*")


def drop_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against a materialized table of keys, leaving all columns unchanged."""
    keys_to_drop = broadcast_if_small(keys).select(*KEY_COLUMNS)
    return _pack_rows(docs).join(keys_to_drop, KEY_COLUMNS, "left_anti").select("row.*")


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Add the key columns and nest the input columns in a struct to avoid name collisions."""
    return docs.select(*build_key_columns(), struct("*").alias("row"))
