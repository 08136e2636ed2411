"""Shared helpers for Python tasks: size-bounded batching, array utilities and model broadcast."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

Model = TypeVar("Model")
MAX_MODEL_BYTES = 256 << 20


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Serialize a model with its code, check its size, broadcast it and return a loader."""
    payload = cloudpickle.dumps(model)
    if len(payload) > MAX_MODEL_BYTES:
        raise ValueError(f"a model of {len(payload)} bytes is too large to broadcast")
    broadcast = spark.sparkContext.broadcast(payload)
    return lambda: cloudpickle.loads(broadcast.value)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices that each total less than ``limit``, excluding their last item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(sizes)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``max_bytes`` of text in ``column``, which must not contain nulls."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch],
    key_column: str,
    limit: int,
    size_column: str | None = None,
) -> Iterator[pa.Table]:
    """Regroup rows sorted by an integer key into tables that never split a key.

    Each table holds about ``limit`` rows plus one key group. If ``size_column`` is given, the
    limit applies to the sum of that column instead of the row count.
    """
    pending = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        starts = find_run_starts(table[key_column].to_numpy())
        sizes = (
            table[size_column].to_numpy()
            if size_column
            else np.ones(len(table), np.int64)
        )
        *complete_slices, last_slice = slice_by_size(
            np.add.reduceat(sizes, starts), limit
        )
        for group_slice in complete_slices:
            yield table[starts[group_slice.start] : starts[group_slice.stop]]
        pending = table[starts[last_slice.start] :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(is_run_start(values))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each length: ``[2, 3]`` gives ``[0, 1, 0, 1, 2]``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
