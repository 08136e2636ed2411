"""Technical indicators on the close price: returns, Bollinger bands, RSI and MACD.

Each operator adds columns to a DataFrame with ``symbol``, ``trade_date`` and ``close_price``,
and one row per symbol and day. There is no look-ahead: indicators never depend on later rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp, try_divide, when

from tickertide.functions.labels import rsi_zone
from tickertide.functions.numeric import positive_part, relative_change
from tickertide.operators.distribution import repartition_if_small
from tickertide.operators.windows import (
    history,
    lag_by_symbol,
    rolling,
    with_exponential_averages,
)
from tickertide.settings import BAR_KEY

# Standard parameters for Bollinger bands, RSI and MACD.
BAND_WINDOW, BAND_DEVIATIONS = 20, 2
RSI_WINDOW = 14
FAST_SPAN, SLOW_SPAN, SIGNAL_SPAN = 12, 26, 9

INDICATORS = ("rsi", "macd", "signal_line", "sma_20", "upper_band", "lower_band")


def with_returns(rows: DataFrame) -> DataFrame:
    """Add ``price_change`` and ``daily_return``; the return is null if the previous close is 0."""
    close = col("close_price")
    prev_close = lag_by_symbol("close_price")
    return rows.withColumns(
        {
            "price_change": close - prev_close,
            "daily_return": relative_change(close, prev_close),
        }
    )


def with_bollinger_bands(
    rows: DataFrame, window: int = BAND_WINDOW, deviations: float = BAND_DEVIATIONS
) -> DataFrame:
    """Add ``sma_<window>``, the sample standard deviation ``std_<window>``, and both bands."""
    sma_col = f"sma_{window}"
    std_col = f"std_{window}"
    rows = rows.withColumns(
        {
            sma_col: rolling(avg, "close_price", window),
            std_col: rolling(stddev_samp, "close_price", window),
        }
    )
    middle_band = col(sma_col)
    half_width = col(std_col) * deviations
    return rows.withColumns(
        {"upper_band": middle_band + half_width, "lower_band": middle_band - half_width}
    )


def with_rsi(rows: DataFrame, window: int = RSI_WINDOW) -> DataFrame:
    """Add ``gain``, ``loss`` and the relative strength index from their simple moving averages.

    ``rsi`` treats a symbol's first close as a zero change, so it starts on row ``window``.
    ``rsi_strict`` requires a full window of observed changes and starts one row later. Both are
    null if the price is flat throughout the window.
    """
    change = col("close_price") - lag_by_symbol("close_price")
    changes_df = rows.withColumn("_change", change).withColumns(
        {"gain": positive_part(col("_change")), "loss": positive_part(-col("_change"))}
    )
    frame = history().rowsBetween(1 - window, 0)
    gain_sum, loss_sum = (F.sum(column).over(frame) for column in ("gain", "loss"))
    close_count, change_count = (
        count(column).over(frame) for column in ("close_price", "_change")
    )
    totals = {
        "_gains": gain_sum,
        "_losses": loss_sum,
        "_closes": close_count,
        "_changes": change_count,
    }
    rsi = 100 * try_divide("_gains", col("_gains") + col("_losses"))
    rsi_cols = {
        "rsi": when(col("_closes") == window, rsi),
        "rsi_strict": when(col("_changes") == window, rsi),
    }
    return changes_df.withColumns(totals).withColumns(rsi_cols).drop("_change", *totals)


def with_macd(
    rows: DataFrame,
    fast: int = FAST_SPAN,
    slow: int = SLOW_SPAN,
    signal: int = SIGNAL_SPAN,
) -> DataFrame:
    """Add ``ema_<fast>``, ``ema_<slow>``, their difference ``macd`` and its ``signal_line``."""
    macd = col(f"ema_{fast}") - col(f"ema_{slow}")
    ema_specs = {f"ema_{span}": (col("close_price"), span) for span in (fast, slow)}
    ema_df = with_exponential_averages(rows, ema_specs, {"signal_line": (macd, signal)})
    return ema_df.withColumn("macd", macd)


def with_indicators(rows: DataFrame) -> DataFrame:
    """Add Bollinger bands, RSI and MACD with their standard parameters."""
    return rows.transform(with_bollinger_bands).transform(with_rsi).transform(with_macd)


def has_indicators() -> Column:
    """Check that all indicators are non-null: the row is past warm-up and not in a long halt."""
    return col("sma_20").isNotNull() & col("rsi").isNotNull()


def build_indicator_rows(complete_bars: DataFrame) -> DataFrame:
    """Return bars with all indicators defined. Dropped bars still contribute to later windows."""
    closes_df = complete_bars.select(*BAR_KEY, "close_price", "volume")
    indicators_df = with_indicators(repartition_if_small(closes_df, "symbol"))
    return indicators_df.filter(has_indicators()).select(
        *BAR_KEY, "close_price", "volume", *INDICATORS
    )


def build_indicator_panel(
    filled_closes: DataFrame, pre_listing_df: DataFrame
) -> DataFrame:
    """Compute returns and indicators on gap-filled closes for charts, including warm-up rows.

    Rows in ``pre_listing_df`` predate a symbol's first close and are appended with null values.
    """
    indicators_df = with_indicators(with_returns(filled_closes)).select(
        *BAR_KEY,
        "close_price",
        "daily_return",
        "sma_20",
        "upper_band",
        "lower_band",
        col("rsi_strict").alias("rsi"),
        rsi_zone(col("rsi_strict")).alias("rsi_zone"),
        "macd",
        "signal_line",
    )
    return indicators_df.unionByName(
        pre_listing_df.select(*BAR_KEY), allowMissingColumns=True
    )
