"""Tests for technical indicators and gap filling on short series with known results."""

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    create_bars_df,
    collect_column,
    day,
    generate_random_walk,
    collect_sorted_tuples,
)
from tickertide.operators import bars, indicators, signals
from tickertide.operators.calendar import CalendarGrid
from tickertide.operators.windows import with_exponential_averages
from tickertide.settings import Period


def approx_list(*values):
    return pytest.approx(list(values), abs=1e-4)


def test_forward_fill_does_not_backfill(spark):
    bars_df = create_bars_df(spark, A=[None, 10, None, 11])
    filled_df = indicators.with_returns(CalendarGrid(bars_df).filled())
    assert collect_column(filled_df, "close_price") == [None, 10, 10, 11]
    assert collect_column(filled_df, "observed_on") == [None, day(1), day(1), day(3)]
    assert collect_column(filled_df, "daily_return") == approx_list(None, None, 0, 0.1)
    assert collect_sorted_tuples(CalendarGrid(bars_df).missing_after_fill()) == [
        (True, 4, 1, 1)
    ]


def test_calendar_grid_contains_only_trading_dates(spark):
    bars_df = create_bars_df(spark, A=[1, None, 3, None, 5], B=[None, None, 7]).dropna()
    assert collect_sorted_tuples(
        CalendarGrid(bars_df).aligned().filter("symbol = 'B'"), "trade_date", "has_bar"
    ) == [
        (day(0), False),
        (day(2), True),
        (day(4), False),
    ]


def test_rsi_warm_up_and_flat_windows(spark):
    rsi_df = indicators.with_rsi(
        create_bars_df(spark, A=[10, 11, 10, 12, 12, 12, 12, 11]), window=3
    )
    assert collect_column(rsi_df, "rsi") == approx_list(
        None, None, 50, 75, 66.6667, 100, None, 0
    )
    assert collect_column(rsi_df, "rsi_strict") == approx_list(
        None, None, None, 75, 66.6667, 100, None, 0
    )


def test_macd_starts_at_first_non_null_close(spark):
    macd_df = indicators.with_macd(
        create_bars_df(spark, A=[None, 10, 12, 11, 15]), fast=1, slow=3, signal=3
    )
    assert collect_column(macd_df, "ema_3") == approx_list(None, 10, 11, 11, 13)
    assert collect_column(macd_df, "macd") == approx_list(None, 0, 1, 0, 2)
    assert collect_column(macd_df, "signal_line") == approx_list(
        None, 0, 0.5, 0.25, 1.125
    )


def test_bollinger_bands_use_sample_standard_deviation(spark):
    bands_df = indicators.with_bollinger_bands(
        create_bars_df(spark, A=[1, 2, 3, 5]), window=3
    )
    assert collect_column(bands_df, "upper_band") == approx_list(None, None, 4, 6.3884)
    assert collect_column(bands_df, "lower_band") == approx_list(None, None, 0, 0.2783)


def test_exponential_averages_match_pandas_ewm_across_blocks(spark):
    closes = [None] * 1030 + generate_random_walk(0, 4000)
    closes[2047] = 1e9
    spans = (1.5, 2, 9, 26, 200)
    ema_specs = {f"ema_{i}": (col("close_price"), span) for i, span in enumerate(spans)}
    ema_df = with_exponential_averages(
        create_bars_df(spark, A=closes), ema_specs
    ).orderBy("trade_date")
    actual_pdf = ema_df.toPandas()
    for name, span in zip(ema_specs, spans):
        expected = pd.Series(closes, name=name).ewm(span=span, adjust=False).mean()
        pd.testing.assert_series_equal(actual_pdf[name], expected, rtol=1e-12, atol=0)


def test_indicator_rows_exclude_warm_up_and_trading_halts(spark):
    indicators_df = indicators.build_indicator_rows(
        create_bars_df(spark, A=range(1, 20), B=range(1, 21), C=[5] * 40)
    )
    assert collect_sorted_tuples(indicators_df, "symbol", "trade_date", "rsi") == [
        ("B", day(19), 100)
    ]


def test_indicators_have_no_lookahead_and_ignore_input_order(spark):
    bars_df = create_bars_df(
        spark, A=generate_random_walk(1, 90), B=generate_random_walk(2, 70)
    )
    in_period = Period(last=day(49)).contains("trade_date")
    shuffled_df = bars_df.orderBy(F.hash("close_price")).repartition(7)
    actual_df = indicators.build_indicator_rows(shuffled_df).filter(in_period)
    assert_same_rows(
        actual_df,
        indicators.build_indicator_rows(bars_df.filter(in_period)),
        tolerance=0,
    )


def test_large_constant_price_has_no_band_breakouts(spark):
    bands_df = indicators.with_bollinger_bands(
        create_bars_df(spark, A=[123456789012.345] * 30)
    )
    assert signals.find_band_breakouts(bands_df).isEmpty()


def test_pivot_by_symbol_preserves_requested_column_order(spark):
    pivoted_df = bars.pivot_by_symbol(
        create_bars_df(spark, A=[1, 2], B=[3], C=[9]), ["B", "X.Y", "A", "B"]
    )
    assert pivoted_df.columns == ["trade_date", "B", "X.Y", "A"]
    assert sorted(pivoted_df.collect()) == [
        (day(0), 3, None, 1),
        (day(1), None, None, 2),
    ]


def test_period_bounds_are_inclusive(spark):
    period = Period.ending_before(day(1), day(3))
    assert period.exclusive_end == day(3)
    assert collect_column(
        bars.distinct(create_bars_df(spark, A=[1, 2, 3, 4]), period), "close_price"
    ) == [2, 3]
    with pytest.raises(ValueError, match="before it starts"):
        Period(day(1), day(0))


def test_large_constant_price_has_zero_macd(spark):
    macd_df = indicators.with_macd(create_bars_df(spark, A=[1e8] * 1500))
    assert collect_sorted_tuples(macd_df.select("macd", "signal_line").distinct()) == [
        (0, 0)
    ]
