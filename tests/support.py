"""Builders for small synthetic tables and assertions with floating-point tolerance."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from functools import cache
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickertide.operators.features import split_chronologically
from tickertide.plans import sql
from tickertide.settings import BAR_KEY, FEATURES
from tickertide.sources.tables import SCHEMAS, create_local_table
from tickertide.sources.versions import VersionedTable

FIRST_DAY = date(2020, 1, 1)


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(days=offset)


def make_bar_rows(
    symbol: str, closes: Iterable[float | None], first: int = 0
) -> list[tuple]:
    """Build bars for consecutive days, with all OHLC prices set to the close."""
    return [
        (symbol, day(offset), close, close, close, close, 100 + offset % 7)
        for offset, close in enumerate(closes, start=first)
    ]


def create_bars_df(
    spark: SparkSession, **closes_by_symbol: Iterable[float | None]
) -> DataFrame:
    rows = [
        row
        for symbol, closes in closes_by_symbol.items()
        for row in make_bar_rows(symbol, closes)
    ]
    return table(spark, "daily_bars", rows)


def create_features_df(
    spark: SparkSession, **closes_by_symbol: Iterable[float]
) -> DataFrame:
    """Build train/test feature rows from the given closes; other features are deterministic noise."""
    noise_columns = {
        name: F.hash("trade_date", lit(name)) / 2**31 for name in FEATURES[1:]
    }
    return split_chronologically(
        create_bars_df(spark, **closes_by_symbol)
        .withColumns(noise_columns)
        .select(*BAR_KEY, *FEATURES)
    )


def generate_random_walk(seed: int, length: int, start: float = 50.0) -> list[float]:
    steps = np.random.default_rng(seed).normal(0, 0.02, length)
    return (start * np.exp(steps.cumsum())).round(4).tolist()


def make_sentiment_rows(num_days: int, seed: int = 0) -> list[tuple]:
    scores = np.random.default_rng(seed).uniform(-1, 1, num_days).tolist()
    return [(day(offset), score) for offset, score in enumerate(scores)]


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_table(spark, rows, SCHEMAS[name])


def append_parquet_files(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Append one Parquet file to each named input table in ``data_dir`` and return the directory."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        path = data_dir / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(arrow_table, path / f"part-{len(list(path.iterdir()))}.parquet")
    return str(data_dir)


def open_output_table(
    spark: SparkSession, output_dir: Path | str, name: str
) -> VersionedTable:
    return VersionedTable(spark, f"{output_dir}/{name}")


def collect_column(
    df: DataFrame, name: str, order_by: Sequence[str] = ("symbol", "trade_date")
) -> list:
    return [row[name] for row in df.orderBy(*order_by).collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns or df.columns)
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


@cache
def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                file_glob = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_glob)).create_view(table_name)
        return pa.table(connection.sql(sql.build_statement(name)))


def load_reference_samples(data_dir: str) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the reference SQL's train and test samples: feature rows with scalers, and model inputs."""
    samples = run_reference_sql(data_dir, "samples").sort_by(
        [(name, "ascending") for name in BAR_KEY]
    )
    x = (
        pc.list_flatten(samples["x"], recursive=True)
        .to_numpy()
        .reshape(-1, 60, len(FEATURES))
    )
    features_pdf = run_reference_sql(data_dir, "feature_table").to_pandas()
    train_closes = features_pdf.close_price.where(
        features_pdf.split == "train"
    ).groupby(features_pdf.symbol)
    features_pdf["close_min"], features_pdf["baseline"] = map(
        train_closes.transform, ("min", "mean")
    )
    features_pdf["close_range"] = (
        train_closes.transform("max") - features_pdf.close_min
    ).replace(0, 1)
    return samples.drop_columns("x").to_pandas().merge(features_pdf, "left"), x


@contextmanager
def inject_failure(owner: object, name: str, after_calls: int = 0) -> Iterator[None]:
    """Patch a function to raise after ``after_calls`` calls and assert that the error propagates."""
    original = getattr(owner, name)
    call_counter = itertools.count()

    def failing_wrapper(*args: object, **kwargs: object) -> object:
        if next(call_counter) >= after_calls:
            raise RuntimeError("simulated crash")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, failing_wrapper), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all cached blocks and shuffle output to simulate a lost executor."""
    spark_env = spark._jsc.sc().env()
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Non-float columns must form a unique key."""
    actual = _normalize_for_comparison(actual)
    expected = _normalize_for_comparison(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        while pa.types.is_list(left.type):
            assert pc.list_value_length(left).equals(pc.list_value_length(right)), name
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        assert left.type == right.type, name
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), name
            np.testing.assert_allclose(
                left, right, rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            assert left.to_pylist() == right.to_pylist(), name


def _normalize_for_comparison(data: DataFrame | pa.Table) -> pa.Table:
    data = data.toArrow() if isinstance(data, DataFrame) else data
    sort_keys = []
    for index, field in enumerate(data.schema):
        if pa.types.is_timestamp(field.type):
            data = data.set_column(
                index, field.name, data[index].cast(pa.timestamp("us"))
            )
        if not (pa.types.is_floating(field.type) or pa.types.is_nested(field.type)):
            sort_keys.append((field.name, "ascending"))
    return data.sort_by(sort_keys) if sort_keys else data
