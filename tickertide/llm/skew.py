"""Skew-resistant joins and prefix sums for data with hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    sqrt,
    xxhash64,
)

from tickertide.sources.storage import materialize

MAX_HOT_KEYS = 10_000
ROWS_PER_SLICE = 128
MAX_REPLICAS = 128


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    count: str,
    spread_by: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, salting the hot keys.

    ``lookup`` must be materialized and have one row per key, with the number of matching rows in
    the column named by ``count``. If a materialized ``counts`` table supplies that column instead,
    ``lookup`` need not be materialized and may have several rows per key.

    Rows with a hot key are salted by hashing ``spread_by``, and the lookup row is replicated for
    each salt. At most ``MAX_HOT_KEYS`` keys are broadcast for this. All other keys are joined
    unsalted, and any excluded by that limit holds at most ``1 / MAX_HOT_KEYS`` of the rows.
    """
    on = list(on)
    target_salts = least(
        ceil(col(count) / ROWS_PER_SLICE), lit(4 * _get_shuffle_partitions(rows))
    )
    hot_keys = _find_hot_keys(lookup if counts is None else counts, on, count)
    hot_keys = hot_keys.select(*on, target_salts.alias("_slices"))
    n_salts = coalesce("_slices", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        df = df.join(broadcast(hot_keys), on, "left")
        return df.withColumn("_slice", salt).drop("_slices")

    rows = add_salt(rows, pmod(xxhash64(*spread_by), n_salts))
    lookup = add_salt(lookup, explode(sequence(lit(0), n_salts - 1)))
    return rows.join(lookup, [*on, "_slice"], how).drop("_slice")


def replicated_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a much smaller table when the hot keys are unknown.

    Every row is salted by hashing ``spread_by``, and the whole lookup is replicated for each salt.
    """
    n_salts = min(_get_shuffle_partitions(rows), MAX_REPLICAS)
    rows = rows.withColumn("_slice", pmod(F.hash(*spread_by), n_salts))
    lookup = lookup.withColumn("_slice", explode(lit(list(range(n_salts)))))
    return rows.join(lookup, [on, "_slice"], how).drop("_slice")


def collapse_duplicates(
    rows: DataFrame, key_cols: Sequence[str], counts: DataFrame | None = None
) -> DataFrame:
    """Collapse identical rows of hot keys and add ``copies``, the number of rows each represents.

    Identical rows have no distinguishing column to salt on, so those with hot keys are aggregated
    map-side. All other rows pass through unshuffled with ``copies = 1``. Passing ``counts``, with a
    ``count`` per key, avoids a scan to find the hot keys. At most ``MAX_HOT_KEYS`` are broadcast.
    """
    key_cols = list(key_cols)
    counts = rows.groupBy(*key_cols).count() if counts is None else counts
    hot_keys = materialize(
        _find_hot_keys(counts, key_cols, "count").select(*key_cols), "repeated-keys"
    )
    single_rows = rows.withColumn("copies", lit(1).cast("long"))
    if hot_keys.isEmpty():
        return single_rows
    hot_rows = rows.join(broadcast(hot_keys), key_cols, "left_semi")
    collapsed_rows = hot_rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    single_rows = single_rows.join(broadcast(hot_keys), key_cols, "left_anti")
    return materialize(collapsed_rows, "folded-rows").unionByName(single_rows)


def expand_duplicates(rows: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times with a zero-based ``copy`` index, spread across tasks."""
    chunk_size = ceil(sqrt("copies"))
    chunk_starts = sequence(lit(0), col("copies") - 1, chunk_size)
    copy_indices = sequence("copy", least(col("copy") + chunk_size, "copies") - 1)
    expanded_rows = (
        rows.filter("copies > 1")
        .withColumn("copy", explode(chunk_starts))
        .repartition(_get_shuffle_partitions(rows), "copies", "copy")
        .withColumn("copy", explode(copy_indices))
    )
    single_rows = rows.filter("copies = 1").withColumn("copy", lit(0).cast("long"))
    return single_rows.unionByName(expanded_rows).drop("copies")


def with_exclusive_prefix_sum(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight_col: str,
    band_bits: int,
) -> DataFrame:
    """Add ``before``, the sum of ``weight_col`` over the preceding rows of the same group.

    The first of ``order_cols`` must be an integer column. Shifting it right by ``band_bits`` splits
    each group into bands. Bands are summed independently, and only their totals are combined.
    """
    banded = rows.withColumn("_band", shiftright(order_cols[0], band_bits))
    band_cols = [*group_cols, "_band"]

    def sum_preceding(
        value_col: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return F.sum(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(value_col)

    band_totals = banded.groupBy(*band_cols).agg(F.sum(weight_col).alias("_total"))
    band_offsets = band_totals.select(
        *band_cols, sum_preceding("_total", group_cols, ["_band"]).alias("_start")
    )
    prefix_sum = col("_start") + sum_preceding(weight_col, band_cols, order_cols)
    return banded.join(band_offsets, band_cols).select(
        *rows.columns, prefix_sum.alias("before")
    )


def _find_hot_keys(counts: DataFrame, key_cols: Sequence[str], count: str) -> DataFrame:
    frequent_keys = counts.filter(col(count) > ROWS_PER_SLICE)
    return frequent_keys.orderBy(desc(count), *key_cols).limit(MAX_HOT_KEYS)


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
