"""Partitioning helpers that balance work across the cluster for skewed keys and global sorts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    xxhash64,
)

from tickertide.sources.storage import materialize
from tickertide.sources.tables import create_local_table

MAX_BROADCAST_BYTES = 10 << 20
MAX_HOT_KEYS = 10_000
_SMALL_SPLIT_BYTES = 4 << 20
_MIN_TASK_BYTES = 256 << 10
# monotonically_increasing_id stores the row's position within its partition in this many low bits.
_POSITION_BITS = 33


def estimate_task_count(*inputs: DataFrame) -> int:
    """Estimate the task count for a stage that is compute-heavy relative to its input size.

    Adaptive query execution (AQE) would coalesce its partitions by size. Instead, use at least one
    task per core, and the full ``spark.sql.shuffle.partitions`` unless the source tables are tiny.
    """
    spark = inputs[0].sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size_based_tasks = sum(map(_estimate_source_bytes, inputs)) // _MIN_TASK_BYTES
    return max(
        spark.sparkContext.defaultParallelism, min(shuffle_partitions, size_based_tasks)
    )


def _estimate_source_bytes(rows: DataFrame) -> int:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (leaves.apply(i).computeStats().sizeInBytes() for i in range(leaves.size()))
    return sum(int(str(size)) for size in sizes)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the total file size for a stored table."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(rows: DataFrame) -> bool:
    """Check whether a DataFrame is small enough to broadcast."""
    return estimate_size_bytes(rows) <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small lookup table; larger tables use a shuffle join."""
    return broadcast(rows) if can_broadcast(rows) else rows


def repartition_if_small(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition across all cores only if the input is too small to give each core a split."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = _estimate_source_bytes(rows) < cores * _SMALL_SPLIT_BYTES
    return rows.repartition(cores, *key) if is_small else rows


def fan_out_join(
    requests: DataFrame,
    data: DataFrame,
    key: str,
    salt_by: str,
    rows_per_bucket: int = 32,
    extra_join_keys: Sequence[str] = (),
    key_count_source: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Run a salted inner or left join for cases where many requests share a join key.

    The skew is in the join output, which AQE cannot detect. Requests for a hot key are therefore
    hashed on ``salt_by`` into buckets of about ``rows_per_bucket`` rows, and the key's data is
    replicated per bucket. Only the ``MAX_HOT_KEYS`` most frequent keys are broadcast for salting;
    every other key has under ``1 / MAX_HOT_KEYS`` of the requests and is joined unsalted. If
    ``requests`` is expensive to compute, pass ``key_count_source`` to count keys there instead.
    """
    hot_keys = (
        (requests if key_count_source is None else key_count_source)
        .groupBy(key)
        .agg(ceil(F.count("*") / rows_per_bucket).alias("_slices"))
        .filter(col("_slices") > 1)
        .orderBy(desc("_slices"), key)
        .limit(MAX_HOT_KEYS)
    )
    n_buckets = coalesce("_slices", lit(1))
    join_keys = [key, *extra_join_keys, "_slice"]
    n_partitions = estimate_task_count(requests, data)

    def salt_and_repartition(rows: DataFrame, salt: Column) -> DataFrame:
        rows = rows.join(broadcast(hot_keys), key, "left").withColumn("_slice", salt)
        return rows.drop("_slices").repartition(n_partitions, *join_keys)

    requests = salt_and_repartition(requests, pmod(xxhash64(salt_by), n_buckets))
    data = salt_and_repartition(data, explode(sequence(lit(0), n_buckets - 1)))
    return requests.join(data, join_keys, how).drop("_slice")


def top_n_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column],
    count: int,
    name: str = "place",
) -> DataFrame:
    """Return the top ``count`` rows per group under a total order, ranked from 1 as ``name``.

    No single task receives an entire skewed group. For small counts, Spark limits each group
    before the shuffle; above its threshold, the limit is first applied per salt bucket.
    """
    spark = rows.sparkSession

    def take_top_n(candidates: DataFrame, *keys: Column | str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates.withColumn(name, row_number).filter(col(name) <= count)

    if count > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        rows = take_top_n(
            rows, *group, pmod(F.hash(*rows.columns), estimate_task_count(rows))
        ).drop(name)
    return take_top_n(rows, *group)


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[Column], name: str
) -> DataFrame:
    """Number all rows from 1 under a total order, without shuffling to a single partition.

    Rows are range-partitioned on the full sort key, which also splits runs of equal leading keys.
    Each row's position within its partition is offset by the row counts of earlier partitions.
    Every job resamples the range boundaries, so the sorted rows are materialized first.
    """
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized = materialize(
        sorted_df.withColumn("_id", monotonically_increasing_id()), "ranges"
    )
    materialized = materialized.withColumn("_range", shiftright("_id", _POSITION_BITS))

    # One row per partition, so small enough to collect and broadcast.
    partition_sizes = dict(sorted(materialized.groupBy("_range").count().collect()))
    partition_starts = zip(
        partition_sizes, accumulate(partition_sizes.values(), initial=0)
    )
    offsets = create_local_table(
        rows.sparkSession, partition_starts, "_range bigint, _before bigint"
    )

    position = col("_id") - shiftleft("_range", _POSITION_BITS)
    joined = materialized.join(broadcast(offsets), "_range")
    return joined.select(*rows.columns, (col("_before") + position + 1).alias(name))
