"""Input table schemas and the readers that enforce them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_QUOTE_SCHEMA = "open_price double, high_price double, low_price double, close_price double, volume bigint"

SCHEMAS = {
    "news_articles": (
        "news_id bigint, published_raw string, title string, stock_symbol string, "
        "publisher string, received_at timestamp"
    ),
    "news_files": "file_id bigint, file_name string, csv_text string",
    "daily_bars": f"symbol string, trade_date date, {_QUOTE_SCHEMA}",
    "price_downloads": (
        "download_id bigint, fetched_at timestamp, trade_date date, "
        f"quotes array<struct<symbol string, {_QUOTE_SCHEMA}>>"
    ),
    "watchlists": "watchlist_id bigint, symbols array<string>",
    "market_sentiment": "sentiment_date date, sentiment double",
    "sentiment_lexicon": "token string, valence double",
    "sentiment_modifiers": "token string, kind string",
    "network_weights": "tensor_name string, n_rows int, n_cols int, weights array<double>",
}


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnError`` if any required column is missing from ``columns``."""
    missing = sorted(set(required) - set(columns))
    if missing:
        raise MissingColumnError(
            f"{source} lacks required columns: {', '.join(missing)}"
        )


def table_path(data_dir: str, name: str) -> str:
    """Return an input table's path, which may be a single Parquet file or a folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    Columns are validated first because Spark would silently fill missing ones with nulls.
    """
    path = table_path(data_dir, name)
    schema = StructType.fromDDL(SCHEMAS[name])
    require_columns(spark.read.parquet(path).columns, schema.names, path)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame (e.g. a loss history) via Arrow, so reads need no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
