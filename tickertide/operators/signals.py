"""Trading signals derived from technical indicators."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    datediff,
    desc,
    lit,
    try_divide,
    when,
)

from tickertide.functions.labels import rsi_zone
from tickertide.functions.numeric import relative_change
from tickertide.operators.distribution import top_n_per_group
from tickertide.operators.windows import lead_by_symbol, last_non_null, lag_by_symbol
from tickertide.settings import BAR_KEY

# Two series within this tolerance are treated as equal, so no crossover is detected.
CROSSING_TOLERANCE = 1e-8


def find_rsi_zone_episodes(df: DataFrame) -> DataFrame:
    """Return one row per maximal run of consecutive overbought or consecutive oversold bars."""
    zone = col("rsi_zone")
    entry_date = when(~zone.eqNullSafe(lag_by_symbol(zone)), col("trade_date"))
    is_last = lead_by_symbol("trade_date").isNull()
    extreme_rsi = when(zone == "overbought", F.max("rsi_strict")).otherwise(
        F.min("rsi_strict")
    )
    return (
        df.withColumns({"entered_on": entry_date, "is_last": is_last})
        .withColumn("start_date", last_non_null("entered_on"))
        .filter(zone != "neutral")
        .groupBy("symbol", "start_date", "rsi_zone")
        .agg(
            F.max("trade_date").alias("end_date"),
            count("*").alias("bar_count"),
            extreme_rsi.alias("extreme_rsi"),
            bool_or("is_last").alias("is_open"),
        )
        .select(
            "symbol",
            "start_date",
            "end_date",
            zone,
            "bar_count",
            "extreme_rsi",
            "is_open",
        )
    )


def find_band_breakouts(df: DataFrame, horizon: int = 5) -> DataFrame:
    """Find Bollinger band breakouts of the close and their ``horizon``-bar forward returns."""
    close = col("close_price")
    upper = col("upper_band")
    lower = col("lower_band")
    side = (
        when(upper == lower, None)
        .when(close - upper > CROSSING_TOLERANCE, "above")
        .when(lower - close > CROSSING_TOLERANCE, "below")
    )
    return (
        df.withColumn("side", side)
        .withColumns(
            {
                "side_before": lag_by_symbol("side"),
                "later_close": lead_by_symbol(close, horizon),
            }
        )
        .filter(col("side").isNotNull() & ~col("side").eqNullSafe(col("side_before")))
        .select(
            *BAR_KEY,
            "side",
            close,
            when(col("side") == "above", upper).otherwise(lower).alias("band"),
            relative_change(col("later_close"), close).alias("later_return"),
        )
    )


def find_macd_crossovers(df: DataFrame) -> DataFrame:
    """Find the bars where the MACD line crosses its signal line."""
    macd_histogram = col("macd") - col("signal_line")
    direction = when(macd_histogram > CROSSING_TOLERANCE, "bullish").when(
        macd_histogram < -CROSSING_TOLERANCE, "bearish"
    )
    return (
        df.withColumn("direction", direction)
        .withColumn("direction_before", last_non_null("direction", offset=-1))
        .filter(col("direction") != col("direction_before"))
        .select(
            *BAR_KEY,
            "direction",
            "macd",
            "signal_line",
            lag_by_symbol("trade_date").alias("previous_cross_date"),
        )
    )


def screen_latest_indicators(indicators_df: DataFrame, as_of: date) -> DataFrame:
    """Return each symbol's latest indicators, band position (%B) and staleness on ``as_of``."""
    close = col("close_price")
    upper = col("upper_band")
    lower = col("lower_band")
    return top_n_per_group(indicators_df, ["symbol"], [desc("trade_date")], 1).select(
        *BAR_KEY,
        datediff(lit(as_of), "trade_date").alias("days_stale"),
        close,
        "rsi",
        rsi_zone(col("rsi")).alias("rsi_zone"),
        "macd",
        "signal_line",
        try_divide(close - lower, upper - lower).alias("band_position"),
    )
