"""Fixed-size training samples that avoid shuffling the whole corpus into a few partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    ceil,
    col,
    log1p,
    shiftrightunsigned,
)

from tickertide.operators.distribution import top_n_per_group
from tickertide.sources.tables import create_local_table


def sample_bottom_k(
    df: DataFrame, group_col: str, count: int, max_groups: int
) -> list[Row]:
    """Collect up to ``count`` rows per group with the smallest distinct ``draw`` hashes.

    A first pass counts each group's hashes by order of magnitude to find a cutoff, so only a small
    multiple of the sample size is shuffled. The result is sorted by group and ``draw``.
    """
    bucketed = df.withColumn("draw", shiftrightunsigned("draw", 1))
    bucketed = bucketed.withColumn("magnitude", ceil(log1p("draw")))
    histogram = bucketed.groupBy(group_col, "magnitude").agg(
        approx_count_distinct("draw").alias("size")
    )
    n_smaller = F.sum("size").over(
        Window.partitionBy(group_col).orderBy("magnitude")
    ) - col("size")
    eligible_buckets = histogram.withColumn("smaller", n_smaller).filter(
        col("smaller") < count
    )
    cutoffs = eligible_buckets.groupBy(group_col).agg(F.max("magnitude").alias("limit"))

    cutoff_rows = cutoffs.take(max_groups + 1)
    if len(cutoff_rows) > max_groups:
        raise ValueError(f"{group_col} has more than {max_groups} values")
    cutoffs = broadcast(
        create_local_table(df.sparkSession, cutoff_rows, cutoffs.schema)
    )
    candidates = (
        bucketed.join(cutoffs, group_col)
        .filter("magnitude <= limit")
        .select(*df.columns)
    )
    sample = top_n_per_group(candidates.distinct(), [group_col], [col("draw")], count)
    return sorted(sample.collect(), key=lambda row: (row[group_col], row["draw"]))
