"""Jobs for loading and auditing price bars, computing indicators and signals, and analyzing returns.

Queries that accept ``symbols`` read only those symbols' bars, or all bars if it is empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tickertide.functions.labels import rsi_zone
from tickertide.operators import (
    bars,
    indicators,
    portfolios,
    returns,
    signals,
    summaries,
    watchlists,
)
from tickertide.operators.calendar import CalendarGrid
from tickertide.operators.distribution import broadcast_if_small
from tickertide.plans import inputs
from tickertide.settings import BAR_KEY, PANEL_PERIOD, STUDY_PERIOD, Period
from tickertide.sources.outputs import JobOutput
from tickertide.sources.storage import materialize
from tickertide.sources.tables import read_table


def load_price_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
    symbols: Sequence[str] = (),
) -> DataFrame:
    """Load the period's bars for the given symbols, defaulting to all watchlist symbols.

    Bars are deduplicated and NaN becomes null, but incomplete bars are retained. Requested symbols
    with no bars are written to the ``symbols_without_data`` report.
    """
    bars_df = inputs.load_distinct_bars(spark, data_dir, period, symbols)
    requested_df = inputs.requested_symbols(spark, data_dir, symbols)
    unmatched_df = requested_df.join(
        bars_df.select("symbol").distinct(), "symbol", "left_anti"
    )
    JobOutput(spark, output_dir, "load_price_history").report(
        "symbols_without_data", unmatched_df
    )
    return bars.filter_by_symbols(bars_df, requested_df)


def complete_bars(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    symbols: Sequence[str] = (),
) -> DataFrame:
    """Return bars suitable for modelling: one per symbol and day, with no missing fields.

    Null and NaN count as missing; a price or volume of zero does not.
    """
    return bars.get_complete_bars(
        inputs.load_raw_bars(spark, data_dir, symbols), period
    )


def unpack_price_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten downloaded panels to one quote per download, symbol and day.

    Entries without any value are padding and are dropped; ``is_complete`` marks quotes that have
    all five fields. Overlapping downloads are not reconciled here.
    """
    return bars.explode_distinct_quotes(read_table(spark, data_dir, "price_downloads"))


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview an upsert: report the bars that downloads would add, complete or revise per symbol."""
    latest_quotes_df = bars.get_latest_complete_quotes(
        read_table(spark, data_dir, "price_downloads")
    )
    return bars.audit_revisions(
        inputs.load_distinct_bars(spark, data_dir, Period()), latest_quotes_df
    )


def data_coverage(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Report the date coverage of each input to detect misaligned series.

    Returns one row per stored symbol, counting its complete bars in the period, and two rows for
    the sentiment series: one unfiltered and one filtered to the period.
    """
    valid_date = when(
        bars.is_complete() & period.contains("trade_date"), col("trade_date")
    )
    bars_df = read_table(spark, data_dir, "daily_bars").withColumnRenamed(
        "symbol", "series"
    )
    sentiment_df = read_table(spark, data_dir, "market_sentiment")
    bar_coverage_df = summaries.compute_date_coverage(
        bars_df, valid_date, by=["series"]
    )
    sentiment_coverage_df = summaries.compute_series_coverage(
        sentiment_df, "sentiment_date", period
    )
    return bar_coverage_df.select(lit("bars").alias("source"), "*").unionByName(
        sentiment_coverage_df.select(lit("sentiment").alias("source"), "*")
    )


def align_calendar(
    spark: SparkSession,
    data_dir: str,
    period: Period = PANEL_PERIOD,
    symbols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per symbol and market date, with nulls for missing bars.

    A market date is one on which any symbol has a row. Dates before a listing and after a
    delisting are included.
    """
    return _build_calendar_grid(spark, data_dir, period, symbols).aligned()


def missing_value_counts(
    spark: SparkSession,
    data_dir: str,
    period: Period = PANEL_PERIOD,
    symbols: Sequence[str] = (),
) -> DataFrame:
    """Count the market dates with a missing value, per symbol and field."""
    return _build_calendar_grid(spark, data_dir, period, symbols).missing_counts()


def forward_fill_closes(
    spark: SparkSession,
    data_dir: str,
    period: Period = PANEL_PERIOD,
    symbols: Sequence[str] = (),
) -> DataFrame:
    """Forward-fill each symbol's close across all market dates.

    ``observed_on`` is the source date of the close. Leading nulls are not backfilled.
    """
    return _build_calendar_grid(spark, data_dir, period, symbols).filled()


def filled_gaps(
    spark: SparkSession,
    data_dir: str,
    period: Period = PANEL_PERIOD,
    symbols: Sequence[str] = (),
) -> DataFrame:
    """List forward-filled gaps to distinguish them from periods of unchanged prices.

    Each gap has its length in market dates and, if trading resumed, the return across it.
    """
    return _build_calendar_grid(spark, data_dir, period, symbols).filled_gaps()


def missing_after_fill(
    spark: SparkSession,
    data_dir: str,
    period: Period = PANEL_PERIOD,
    symbols: Sequence[str] = (),
) -> DataFrame:
    """Summarize in one row the nulls left after forward fill: those before a symbol's first close."""
    return _build_calendar_grid(spark, data_dir, period, symbols).missing_after_fill()


def daily_returns(
    spark: SparkSession,
    data_dir: str,
    period: Period = PANEL_PERIOD,
    symbols: Sequence[str] = (),
) -> DataFrame:
    """Compute daily price changes and fractional returns from the forward-filled closes.

    Filled days have a return of 0, so the change across a gap is attributed to the day trading resumes.
    """
    filled_df = forward_fill_closes(spark, data_dir, period, symbols).select(
        *BAR_KEY, "close_price"
    )
    return indicators.with_returns(filled_df.filter("close_price IS NOT NULL"))


def indicator_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = PANEL_PERIOD,
    symbols: Sequence[str] = (),
) -> DataFrame:
    """Build a panel of forward-filled close, return, Bollinger Bands, RSI and MACD per market date.

    Warm-up rows are retained with nulls. Writes ``indicator_panel`` and the
    ``missing_before_fill`` and ``missing_after_fill`` reports.
    """
    output = JobOutput(spark, output_dir, "indicator_panel")
    grid = CalendarGrid(
        materialize(inputs.load_distinct_bars(spark, data_dir, period, symbols), "bars")
    )
    output.report("missing_before_fill", grid.missing_counts())
    output.report("missing_after_fill", grid.missing_after_fill())
    return output.publish(
        "indicator_panel",
        indicators.build_indicator_panel(grid.carried(), grid.unlisted()),
    )


def technical_indicators(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    symbols: Sequence[str] = (),
) -> DataFrame:
    """Compute the forecaster's price features: RSI, MACD and Bollinger Bands over complete bars.

    Gaps are skipped, not filled. A symbol's first 19 bars, and bars with no price change in the
    last 14, lack an indicator and are dropped.
    """
    return indicators.build_indicator_rows(
        inputs.load_price_histories(spark, data_dir, period, symbols)
    )


def bollinger_bands(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    symbols: Sequence[str] = (),
) -> DataFrame:
    """Compute Bollinger Bands: the 20-bar SMA of the close +/- two sample standard deviations.

    A symbol's first 19 bars have no bands.
    """
    bands_df = indicators.with_bollinger_bands(
        inputs.load_price_histories(spark, data_dir, period, symbols)
    )
    return bands_df.select(
        *BAR_KEY, "close_price", "sma_20", "std_20", "upper_band", "lower_band"
    )


def relative_strength(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    symbols: Sequence[str] = (),
) -> DataFrame:
    """Compute the relative strength index (RSI), from 0 to 100, over the last 14 price changes.

    ``rsi`` starts on a symbol's 14th bar and ``rsi_strict`` on its 15th. ``rsi_zone`` classifies
    the latter as overbought above 70 and oversold below 30.
    """
    rsi_df = indicators.with_rsi(
        inputs.load_price_histories(spark, data_dir, period, symbols)
    )
    zone = rsi_zone(col("rsi_strict")).alias("rsi_zone")
    return rsi_df.select(*BAR_KEY, "gain", "loss", "rsi", "rsi_strict", zone)


def macd_lines(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    symbols: Sequence[str] = (),
) -> DataFrame:
    """Compute each symbol's MACD as the difference between its 12- and 26-bar EMAs.

    ``signal_line`` is the 9-bar EMA of the MACD. Both start at 0 on the first bar.
    """
    macd_df = indicators.with_macd(
        inputs.load_price_histories(spark, data_dir, period, symbols)
    )
    return macd_df.select(*BAR_KEY, "ema_12", "ema_26", "macd", "signal_line")


def rsi_zone_episodes(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    symbols: Sequence[str] = (),
) -> DataFrame:
    """Group consecutive overbought or oversold bars into episodes with their length and peak.

    ``is_open`` marks an episode that reaches the symbol's last bar.
    """
    return signals.find_rsi_zone_episodes(
        relative_strength(spark, data_dir, period, symbols)
    )


def bollinger_breakouts(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    symbols: Sequence[str] = (),
) -> DataFrame:
    """Report the first close of each Bollinger Band breakout, with its five-bar forward return."""
    return signals.find_band_breakouts(
        bollinger_bands(spark, data_dir, period, symbols)
    )


def macd_crossovers(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    symbols: Sequence[str] = (),
) -> DataFrame:
    """Report each bullish or bearish MACD signal line crossover, along with the previous one."""
    return signals.find_macd_crossovers(macd_lines(spark, data_dir, period, symbols))


def latest_indicator_screen(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    symbols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per symbol with its latest indicators and position within the Bollinger Bands.

    ``days_stale`` is the age of the indicators at the end of the period, which helps identify
    halted and delisted symbols.
    """
    return signals.screen_latest_indicators(
        technical_indicators(spark, data_dir, period, symbols), as_of=period.last
    )


def most_volatile_symbols(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD, count: int = 10
) -> DataFrame:
    """Rank each year's top ``count`` symbols by the standard deviation of their daily returns.

    A symbol needs at least 20 returns in a year to be ranked. Volatility is not annualised.
    """
    return returns.rank_by_volatility(
        inputs.bar_returns(spark, data_dir, period), count
    )


def approx_return_quantiles(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Approximate the yearly median and tail percentiles of pooled returns to measure market risk.

    Each percentile is an observed return from that year, with at most 0.1% rank error.
    """
    returns_df = inputs.bar_returns(spark, data_dir, period)
    percentiles_df = summaries.compute_approx_percentiles(
        returns_df,
        "trade_year",
        "daily_return",
        percentiles=(1, 5, 50, 95, 99),
        rank_error=0.001,
    )
    return percentiles_df.withColumnRenamed("count", "return_count")


def sentiment_return_correlation(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD, max_lag: int = 5
) -> DataFrame:
    """Correlate each symbol's returns with sentiment lagged by 0 to ``max_lag`` days.

    A correlation at a positive lag suggests that sentiment leads prices. Lags are calendar days,
    so weekend sentiment is included.
    """
    returns_df = inputs.bar_returns(spark, data_dir, period)
    sentiment_df = read_table(spark, data_dir, "market_sentiment")
    return returns.compute_sentiment_correlation(returns_df, sentiment_df, max_lag)


def headline_price_reaction(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Average the first return after each tagged headline, by symbol and sentiment polarity.

    The return must occur within seven days. Headlines are weighted equally.
    """
    scored_df = inputs.load_scored_tagged_headlines(spark, data_dir)
    return returns.compute_headline_reaction(
        inputs.bar_returns(spark, data_dir, period), scored_df
    )


def close_table(
    spark: SparkSession,
    data_dir: str,
    period: Period = PANEL_PERIOD,
    symbols: Sequence[str] = (),
    count: int = 4,
) -> DataFrame:
    """Pivot the closes of a few symbols into a row per date and a column per symbol, for charting.

    Without ``symbols``, uses the ``count`` symbols that have bars and appear on the most watchlists.
    """
    bars_df = inputs.load_distinct_bars(spark, data_dir, period)
    if not symbols:
        symbols = watchlists.most_followed(
            inputs.load_watchlists(spark, data_dir), bars_df, count
        )
    return bars.pivot_by_symbol(bars_df, symbols)


def watchlist_close_matrix(
    spark: SparkSession, data_dir: str, period: Period = PANEL_PERIOD
) -> DataFrame:
    """Collect the closes of each watchlist's symbols into one row per watchlist and date.

    The user's symbol order is preserved, and missing closes are null.
    """
    watchlists_df = read_table(spark, data_dir, "watchlists")
    return watchlists.close_matrix(
        watchlists_df, inputs.load_distinct_bars(spark, data_dir, period)
    )


def watchlist_return_correlations(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Compute pairwise return correlations for symbols that share a watchlist.

    High correlations indicate poor diversification. Symbol pairs are deduplicated across
    watchlists.
    """
    watchlists_df = read_table(spark, data_dir, "watchlists")
    pairs_df = materialize(watchlists.followed_together(watchlists_df), "symbol-pairs")
    prices_df = bars.get_price_histories(
        _load_watchlist_bars(spark, data_dir, watchlists_df), period
    )
    return watchlists.with_return_correlation(pairs_df, returns.bar_returns(prices_df))


def watchlist_price_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = PANEL_PERIOD,
    symbols: Sequence[str] = (),
    lists: DataFrame | None = None,
) -> DataFrame:
    """Build an indicator panel for each watchlist over the dates on which its own symbols traded.

    Uses ``lists`` if given, then ``symbols`` as a single watchlist, then the stored watchlists.
    Writes ``watchlist_panels``, sorted by watchlist within partitions, and the
    ``members_without_data``, ``missing_before_fill`` and ``missing_after_fill`` reports.
    """
    output = JobOutput(spark, output_dir, "watchlist_price_analysis")
    lists = inputs.load_watchlists(spark, data_dir, symbols) if lists is None else lists
    bars_df = materialize(
        bars.distinct(_load_watchlist_bars(spark, data_dir, lists), period), "bars"
    )
    grid_df = materialize(portfolios.list_cells(lists, bars_df), "list-cells")

    coverage_df = materialize(
        portfolios.member_coverage(lists, bars_df, grid_df), "member-coverage"
    )
    output.report("members_without_data", portfolios.without_data(coverage_df))
    output.report("missing_before_fill", portfolios.missing_counts(coverage_df))
    output.report("missing_after_fill", portfolios.missing_after_fill(coverage_df))
    panels_df = portfolios.list_panels(grid_df, bars_df).sortWithinPartitions(
        "watchlist_id", *BAR_KEY
    )
    return output.publish("watchlist_panels", panels_df, compression="zstd")


def watchlist_portfolio_risk(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    symbols: Sequence[str] = (),
) -> DataFrame:
    """Compute yearly return, volatility and downside risk for each equal-weighted watchlist.

    ``value_at_risk`` is the one-day 95% VaR, and ``max_drawdown`` is the largest peak-to-trough
    decline within the year. Non-positive closes are excluded.
    """
    watchlists_df = inputs.load_watchlists(spark, data_dir, symbols)
    prices_df = bars.get_price_histories(
        _load_watchlist_bars(spark, data_dir, watchlists_df).filter("close_price > 0"),
        period,
    )
    return portfolios.yearly_risk(watchlists_df, returns.bar_returns(prices_df))


def _load_watchlist_bars(
    spark: SparkSession, data_dir: str, lists: DataFrame
) -> DataFrame:
    symbols_df = materialize(watchlists.requested_symbols(lists), "listed-symbols")
    return bars.filter_by_symbols(
        inputs.load_raw_bars(spark, data_dir), broadcast_if_small(symbols_df)
    )


def _build_calendar_grid(
    spark: SparkSession, data_dir: str, period: Period, symbols: Sequence[str]
) -> CalendarGrid:
    return CalendarGrid(inputs.load_distinct_bars(spark, data_dir, period, symbols))
