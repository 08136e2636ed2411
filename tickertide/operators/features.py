"""Build model features: join indicators to daily sentiment and split chronologically per symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, row_number, when

from tickertide.functions.numeric import ceil_fraction
from tickertide.operators import bars, indicators
from tickertide.operators.distribution import broadcast_if_small
from tickertide.operators.windows import history, unbounded_window
from tickertide.settings import (
    BAR_KEY,
    FEATURES,
    SEQUENCE_LENGTH,
    STUDY_PERIOD,
    TRAIN_RATIO,
    Period,
)

SPLITS = ("train", "test")


def join_sentiment(
    df: DataFrame, daily_sentiment: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join market ``sentiment`` on the exact trade date, without filling from other days.

    ``daily_sentiment`` has one row per day. Broadcasting it keeps ``df`` partitioned by symbol.
    """
    lookup = daily_sentiment.select(
        col("sentiment_date").alias("trade_date"), "sentiment"
    )
    return df.join(broadcast_if_small(lookup), "trade_date", how)


def split_chronologically(
    df: DataFrame, train_ratio: float = TRAIN_RATIO, warm_up: int = 0
) -> DataFrame:
    """Label the first ``train_ratio`` of each symbol's rows as ``train`` and the rest as ``test``.

    Adds ``split``, a one-based ``row_no`` and the symbol's ``train_rows`` count. The first
    ``warm_up`` rows are training rows that do not count towards the ratio.
    """
    total_rows = count("*").over(unbounded_window())
    rows_after_warm_up = greatest(col("train_rows") - warm_up, lit(0))
    split = when(col("row_no") <= col("train_rows"), "train").otherwise("test")
    return (
        df.withColumns(
            {"row_no": row_number().over(history()), "train_rows": total_rows}
        )
        .withColumn(
            "train_rows",
            col("train_rows")
            - rows_after_warm_up
            + ceil_fraction(rows_after_warm_up, train_ratio),
        )
        .withColumn("split", split)
    )


def build_features(
    raw_bars: DataFrame,
    daily_sentiment: DataFrame,
    period: Period = STUDY_PERIOD,
    train_ratio: float = TRAIN_RATIO,
) -> DataFrame:
    """Build model features for trading days with sentiment and split them chronologically.

    Order matters: indicators use every complete bar, while the split uses only the remaining days.
    """
    indicator_rows = indicators.build_indicator_rows(
        bars.get_price_histories(raw_bars, period)
    )
    return split_chronologically(
        join_sentiment(indicator_rows, daily_sentiment).select(*BAR_KEY, *FEATURES),
        train_ratio,
    )


def filter_by_min_train_rows(
    df: DataFrame, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Keep symbols with enough training rows for at least one input sequence."""
    return df.filter(col("train_rows") >= sequence_length)


def summarize_splits(df: DataFrame) -> DataFrame:
    """Return each symbol's split sizes, last training date and range of training closes."""
    is_train = col("split") == "train"
    train_close = when(is_train, col("close_price"))
    return df.groupBy("symbol").agg(
        count_if(is_train).alias("train_rows"),
        count_if(~is_train).alias("test_rows"),
        F.max(when(is_train, col("trade_date"))).alias("last_train_date"),
        F.min(train_close).alias("close_min"),
        F.max(train_close).alias("close_max"),
    )


def compute_join_attrition(
    indicator_rows: DataFrame, daily_sentiment: DataFrame
) -> DataFrame:
    """Summarize the rows retained and dropped by the sentiment join for each symbol."""
    unmatched_date = when(col("sentiment").isNull(), col("trade_date"))
    return (
        join_sentiment(indicator_rows, daily_sentiment, "left")
        .groupBy("symbol")
        .agg(
            count("*").alias("rows_before"),
            count("sentiment").alias("rows_after"),
            count(unmatched_date).alias("rows_lost"),
            F.min(unmatched_date).alias("first_lost_date"),
            F.max(unmatched_date).alias("last_lost_date"),
        )
    )


def with_status(
    symbols: DataFrame,
    raw_bars: DataFrame,
    daily_sentiment: DataFrame,
    period: Period = STUDY_PERIOD,
    train_ratio: float = TRAIN_RATIO,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Add each symbol's row count after every stage and a ``status``: its skip reason or ``ok``."""
    bars_with_indicators = indicators.with_indicators(
        bars.get_price_histories(raw_bars, period)
    )
    joined = join_sentiment(bars_with_indicators, daily_sentiment, "left")
    stage_conditions = {
        "bar_rows": lit(True),
        "indicator_rows": indicators.has_indicators(),
        "joined_rows": indicators.has_indicators() & col("sentiment").isNotNull(),
    }
    counts = joined.groupBy("symbol").agg(
        *(
            count_if(condition).alias(stage)
            for stage, condition in stage_conditions.items()
        )
    )
    status = (
        when(col("bar_rows") == 0, "no_data")
        .when(col("indicator_rows") == 0, "no_indicators")
        .when(col("joined_rows") == 0, "no_sentiment")
        .when(
            ceil_fraction(col("joined_rows"), train_ratio) < sequence_length,
            "too_short",
        )
        .otherwise("ok")
    )
    symbols_with_counts = symbols.join(counts, "symbol", "left").fillna(
        0, list(stage_conditions)
    )
    return symbols_with_counts.withColumn("status", status)


def find_skipped_symbols(
    raw_bars: DataFrame,
    daily_sentiment: DataFrame,
    period: Period = STUDY_PERIOD,
    train_ratio: float = TRAIN_RATIO,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Return the stored symbols that cannot be modelled, each with its ``reason``."""
    symbols = raw_bars.select("symbol").distinct()
    statuses = with_status(
        symbols, raw_bars, daily_sentiment, period, train_ratio, sequence_length
    )
    return statuses.filter(col("status") != "ok").withColumnRenamed("status", "reason")


def find_symbols_without_forecast(
    requested_symbols: DataFrame,
    stored_bars: DataFrame,
    scalers: DataFrame,
    forecasts: DataFrame,
) -> DataFrame:
    """Return the requested symbols that have no forecast.

    ``reason`` is ``no_data``, ``no_scaler`` or ``no_recent_rows``.
    """
    missing = requested_symbols.join(forecasts, "symbol", "left_anti")
    for flag_name, df in {"has_bars": stored_bars, "has_scaler": scalers}.items():
        symbol_flags = df.select("symbol", lit(True).alias(flag_name)).distinct()
        missing = missing.join(symbol_flags, "symbol", "left")
    reason = when(col("has_scaler"), "no_recent_rows").when(
        col("has_bars"), "no_scaler"
    )
    return missing.select("symbol", reason.otherwise("no_data").alias("reason"))
