"""Min-max scaling, fitted per symbol on training rows only.

Test values are not clipped, and a feature that is constant in training uses a range of 1.
Scaling preserves the original columns and adds three:

``features``
    the scaled values as an array, in model input order
``close_min``, ``close_range``
    the parameters needed to inverse-transform a scaled close into a price
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tickertide.operators.windows import unbounded_window
from tickertide.settings import BAR_KEY, FEATURES

# Scaled values within this tolerance of the training range count as in range.
_RANGE_TOLERANCE = 1e-6


def fit_scalers(df: DataFrame) -> DataFrame:
    """Compute the training row count, last training date, min and max per symbol and feature."""
    feature_stats = (
        struct(
            lit(name).alias("feature"),
            F.min(name).cast("double").alias("min_value"),
            F.max(name).cast("double").alias("max_value"),
        )
        for name in FEATURES
    )
    return (
        df.filter(col("split") == "train")
        .groupBy("symbol")
        .agg(
            count("*").alias("train_rows"),
            F.max("trade_date").alias("last_train_date"),
            inline(array(*feature_stats)),
        )
        .select(
            "symbol",
            "feature",
            "train_rows",
            "last_train_date",
            "min_value",
            "max_value",
        )
    )


def fit_and_scale(df: DataFrame) -> DataFrame:
    """Fit on the training split and scale all rows in one pass, using windows to avoid a join."""
    is_train = col("split") == "train"
    frame = unbounded_window()
    bound_cols = {}
    for name in FEATURES:
        train_value = when(is_train, col(name))
        bound_cols[f"{name}_low"] = F.min(train_value).over(frame)
        bound_cols[f"{name}_high"] = F.max(train_value).over(frame)
    return min_max_scale(df.withColumns(bound_cols))


def apply_scalers(df: DataFrame, scalers: DataFrame) -> DataFrame:
    """Apply stored scalers to a batch or streaming DataFrame and add their ``last_train_date``.

    Symbols without a scaler are dropped.
    """
    bound_cols = (
        expr(f"max({source_col}) FILTER (WHERE feature = '{name}') AS {name}_{suffix}")
        for name in FEATURES
        for source_col, suffix in (("min_value", "low"), ("max_value", "high"))
    )
    bounds_df = scalers.groupBy("symbol", "last_train_date").agg(*bound_cols)
    return min_max_scale(df.join(bounds_df, "symbol"))


def min_max_scale(df: DataFrame) -> DataFrame:
    """Scale each feature using the row's ``<feature>_low`` and ``<feature>_high`` bounds."""
    range_exprs = [
        f"if({name}_high > {name}_low, {name}_high - {name}_low, 1D)"
        for name in FEATURES
    ]
    scaled_exprs = [
        f"({name} - {name}_low) / {range_expr}"
        for name, range_expr in zip(FEATURES, range_exprs)
    ]
    output_cols = {
        "features": array(*map(expr, scaled_exprs)),
        "close_min": col("close_price_low"),
        "close_range": expr(range_exprs[0]),
    }
    bound_cols = (f"{name}_{suffix}" for name in FEATURES for suffix in ("low", "high"))
    return df.withColumns(output_cols).drop(*bound_cols)


def unscale_close(scaled_close: Column) -> Column:
    """Inverse-transform a scaled close, such as a prediction, with the row's scaler parameters."""
    return scaled_close * col("close_range") + col("close_min")


def expand_feature_columns(scaled_df: DataFrame) -> DataFrame:
    """Expand the ``features`` array into one named column per feature."""
    feature_cols = (
        col("features")[index].alias(name) for index, name in enumerate(FEATURES)
    )
    return scaled_df.select(*BAR_KEY, "split", *feature_cols)


def compute_range_drift(scaled_df: DataFrame) -> DataFrame:
    """Measure how often and how far test values leave the training range, by symbol and feature."""
    value = col("value")
    return (
        expand_feature_columns(scaled_df.filter(col("split") == "test"))
        .unpivot("symbol", FEATURES, "feature", "value")
        .groupBy("symbol", "feature")
        .agg(
            count("*").alias("test_rows"),
            count_if(value < -_RANGE_TOLERANCE).alias("rows_below"),
            count_if(value > 1 + _RANGE_TOLERANCE).alias("rows_above"),
            F.min(value).alias("scaled_min"),
            F.max(value).alias("scaled_max"),
        )
    )
