"""Sliding-window model inputs. A sample is a target row and the ``length`` rows preceding it.

Fully expanded samples are ``length`` times the size of the features. They are therefore
stored, shuffled and used for training as *segments*: runs of consecutive samples from one symbol
and split that share overlapping rows. A segment has these columns:

``symbol``, ``split``, ``segment_no``
    the segment key; numbering starts at the symbol's first test row and is negative in training
``samples``
    the number of samples in the segment
``steps``
    ``length + samples`` feature vectors, oldest first
``targets``
    one struct per sample describing its target row
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from tickertide.operators.distribution import estimate_task_count
from tickertide.operators.features import SPLITS, filter_by_min_train_rows
from tickertide.settings import FEATURES, SEQUENCE_LENGTH
from tickertide.sources.storage import materialize
from tickertide.sources.tables import create_local_table

SEGMENT_SAMPLES = 128
# About 40 MB when expanded. The distinct values still fit in a Parquet dictionary, so each value
# is stored once rather than once per sample that uses it.
SAMPLES_PER_TASK = 10_000
TARGET_COLUMNS = ("trade_date", "close_price", "close_min", "close_range")


def to_segments(
    scaled_df: DataFrame,
    length: int = SEQUENCE_LENGTH,
    carry: Sequence[str] = (),
    size: int = SEGMENT_SAMPLES,
) -> DataFrame:
    """Group scaled rows into segments of up to ``size`` samples.

    The ``carry`` columns are passed through to the targets. Training samples never include test
    rows, while the first test samples look back into the training rows. Symbols with fewer than
    ``length`` training rows are dropped.
    """
    # Assign each row to the segment where it is a target and to those that use it as input.
    offset = col("row_no") - col("train_rows") - 1
    segment_no = explode(
        sequence(floor(offset / size), floor((offset + length) / size))
    )
    row = struct("row_no", "features", struct(*TARGET_COLUMNS, *carry).alias("target"))
    return (
        filter_by_min_train_rows(scaled_df, length)
        .select("symbol", row.alias("row"), segment_no.alias("segment_no"))
        .groupBy("symbol", "segment_no")
        .agg(sort_array(collect_list("row")).alias("rows"))
        .filter(F.size("rows") > length)
        .select(
            "symbol",
            when(col("segment_no") < 0, "train").otherwise("test").alias("split"),
            "segment_no",
            (F.size("rows") - length).alias("samples"),
            col("rows.features").alias("steps"),
            F.slice("rows.target", length + 1, size).alias("targets"),
        )
    )


def materialize_segments(
    scaled_df: DataFrame, length: int = SEQUENCE_LENGTH, carry: Sequence[str] = ()
) -> DataFrame:
    """Build segments and write them to shared storage, for jobs that read them repeatedly."""
    return materialize(to_segments(scaled_df, length, carry), "segments")


def filter_by_split(df: DataFrame, split: str) -> DataFrame:
    """Return the segments or rows in the ``train`` or ``test`` split."""
    return df.filter(col("split") == split)


def assign_shard(num_shards: Column | int) -> Column:
    """Assign each symbol's segments to shards round-robin, offset by the symbol's hash.

    Shards are roughly balanced in size and symbol mix, regardless of feature values.
    """
    return pmod(F.hash("symbol").cast("bigint") + col("segment_no"), num_shards).cast(
        "int"
    )


def repartition_segments(
    segments: DataFrame, num_shards: int | None = None
) -> DataFrame:
    """Repartition segments evenly, since their small size understates their processing cost."""
    num_shards = num_shards or estimate_task_count(segments)
    return segments.repartitionById(num_shards, assign_shard(num_shards))


def to_samples(segments: DataFrame, estimated_count: float | None = None) -> DataFrame:
    """Explode segments into samples with input ``x`` (``[step][feature]``) and scaled close ``y``.

    The partition count scales with the number of samples. Passing ``estimated_count`` skips
    counting them, which saves a pass over segments that are not materialized.
    """
    if estimated_count is None:
        estimated_count = segments.agg(F.sum("samples")).collect()[0][0] or 0
    num_tasks = max(
        estimate_task_count(segments), math.ceil(estimated_count / SAMPLES_PER_TASK)
    )
    length = F.size("steps") - col("samples")
    index = col("index")
    dates = col("targets.trade_date").alias("dates")
    return (
        repartition_segments(
            segments.select("symbol", "segment_no", "samples", "steps", dates),
            num_tasks,
        )
        .select("*", posexplode("dates").alias("index", "trade_date"))
        .select(
            "symbol",
            "trade_date",
            F.slice("steps", index + 1, length).alias("x"),
            col("steps")[index + length][0].alias("y"),
        )
    )


def compute_control_totals(samples: DataFrame) -> DataFrame:
    """Compute sample counts by ``split`` and two checksums for each symbol.

    The checksums detect missing or misplaced values. ``label_sum`` is the sum of all labels.
    ``input_sum`` is the sum of all inputs, each weighted by its 1-based step and feature position.
    """
    weighted_sum = sum(
        col("vector")[index] * (index + 1) for index in range(len(FEATURES))
    )
    is_first_step = col("step") == 0
    return (
        samples.select("symbol", "split", "y", posexplode("x").alias("step", "vector"))
        .groupBy("symbol")
        .agg(
            *(
                count_if(is_first_step & (col("split") == split)).alias(
                    f"{split}_samples"
                )
                for split in SPLITS
            ),
            F.sum(when(is_first_step, col("y"))).alias("label_sum"),
            F.sum(weighted_sum * (col("step") + 1)).alias("input_sum"),
        )
    )


def compute_split_shapes(df: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Compute the size, shape and date range of each split without building the samples."""
    shapes_df = (
        filter_by_min_train_rows(df, length)
        .filter(col("row_no") > length)
        .groupBy("split")
        .agg(
            count("*").alias("samples"),
            count_distinct("symbol").alias("symbols"),
            lit(length).alias("time_steps"),
            lit(len(FEATURES)).alias("features"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
        )
    )
    return fill_missing_splits(shapes_df, counts=["samples", "symbols"])


def fill_missing_splits(summary: DataFrame, counts: Sequence[str]) -> DataFrame:
    """Add a row for each missing split, with 0 in the ``counts`` columns and null elsewhere."""
    splits_df = create_local_table(
        summary.sparkSession, [(split,) for split in SPLITS], "split string"
    )
    return splits_df.join(summary, "split", "left").fillna(0, list(counts))
