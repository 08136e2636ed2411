"""Profiling helpers for any table: row previews, date coverage and percentiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    percentile_approx,
    posexplode,
    row_number,
)

from tickertide.settings import Period


def preview(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order_by``, with a 1-based ``row_no``."""
    head_df = df.orderBy(*order_by).limit(limit)
    return head_df.withColumn("row_no", row_number().over(Window.orderBy(*order_by)))


def compute_date_coverage(
    df: DataFrame, date_col: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the first date, last date and distinct date count, overall or per group.

    Rows with a null ``date_col`` are not counted, but their group still appears in the result.
    """
    dates_df = df.select(*by, date_col.alias("day")).distinct()
    return dates_df.groupBy(*by).agg(
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        count("day").alias("row_count"),
    )


def compute_series_coverage(df: DataFrame, date_col: str, period: Period) -> DataFrame:
    """Return two date coverage rows for a daily series: overall (``all``) and within ``period``."""
    subsets = {"all": df, "period": df.filter(period.contains(date_col))}
    overall_df, period_df = (
        compute_date_coverage(subset_df, col(date_col)).select(
            lit(name).alias("series"), "*"
        )
        for name, subset_df in subsets.items()
    )
    return overall_df.unionByName(period_df)


def compute_approx_percentiles(
    df: DataFrame,
    by: str,
    value_col: str,
    percentiles: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Return one row per group and percentile, with the estimate and the exact ``count``.

    Each estimate is an observed value whose rank is off by at most ``rank_error`` times the count.
    Each task builds a mergeable sketch per group, so the raw values are never shuffled.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    # Merging sketches loosens their error bound, so use five times the requested accuracy.
    estimates = percentile_approx(value_col, quantiles, int(5 / rank_error))
    return (
        df.groupBy(by)
        .agg(count(value_col).alias("count"), estimates.alias("estimates"))
        .select(by, "count", posexplode("estimates").alias("index", value_col))
        .select(
            by,
            get(lit(list(percentiles)), "index").alias("percentile"),
            "count",
            value_col,
        )
    )
