"""Helpers to merge the spans to delete from documents and extract the remaining content."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    collect_list,
    concat,
    sort_array,
    struct,
    when,
    zip_with,
)

from tickertide.llm.documents import KEY_COLUMNS


def merge_cuts(cuts: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` spans within each document.

    Returns one row per document key, with the sorted ``spans`` and total length ``n_removed``.
    """
    window = Window.partitionBy(*KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_span_start = when(
        prev_max_end.isNull() | (col("start") > prev_max_end), col("start")
    )
    merged_spans = (
        cuts.withColumn("opens", new_span_start)
        .withColumn("start", F.max("opens").over(window))
        .groupBy(*KEY_COLUMNS, "start")
        .agg(F.max("end").alias("end"))
    )
    return merged_spans.groupBy(*KEY_COLUMNS).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
        F.sum(col("end") - col("start")).alias("n_removed"),
    )


def extract_outside_spans(
    spans_column: str, size: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of ``slice_fn(1-based position, length)`` per gap around sorted spans."""
    starts = array_prepend(col(spans_column)["end"], 0)
    ends = concat(col(spans_column)["start"], array(size))
    return zip_with(
        starts,
        ends,
        lambda start, end: slice_fn((start + 1).cast("int"), (end - start).cast("int")),
    )
