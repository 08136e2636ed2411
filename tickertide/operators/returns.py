"""Analysis of bar-to-bar returns: volatility and relationship to news sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    date_sub,
    datediff,
    explode,
    least,
    lit,
    sequence,
    stddev_samp,
    year,
)

from tickertide.functions.labels import tone
from tickertide.functions.numeric import correlation
from tickertide.operators.distribution import broadcast_if_small, top_n_per_group
from tickertide.operators.indicators import with_returns
from tickertide.operators.windows import lag_by_symbol
from tickertide.settings import BAR_KEY


def bar_returns(complete_bars: DataFrame) -> DataFrame:
    """Compute ``daily_return`` and ``trade_year`` for each bar, dropping null returns."""
    return (
        with_returns(complete_bars)
        .filter(col("daily_return").isNotNull())
        .select(*BAR_KEY, year("trade_date").alias("trade_year"), "daily_return")
    )


def rank_by_volatility(
    returns: DataFrame, top_n: int = 10, min_returns: int = 20
) -> DataFrame:
    """Return the ``top_n`` symbols per year by sample standard deviation of returns."""
    volatility_df = (
        returns.groupBy("trade_year", "symbol")
        .agg(
            count("*").alias("return_count"),
            stddev_samp("daily_return").alias("volatility"),
        )
        .filter(col("return_count") >= min_returns)
    )
    # Round to nine decimals so that floating-point noise does not break ties.
    order_by = [F.round("volatility", 9).desc(), asc("symbol")]
    ranked_df = top_n_per_group(volatility_df, ["trade_year"], order_by, top_n)
    return ranked_df.select(
        "trade_year", "place", "symbol", "return_count", "volatility"
    )


def compute_sentiment_correlation(
    returns: DataFrame, daily_sentiment: DataFrame, max_lag: int = 5
) -> DataFrame:
    """Correlate each symbol's returns with sentiment lagged by 0 to ``max_lag`` calendar days."""
    daily_return = col("daily_return")
    sentiment = col("sentiment")
    return (
        returns.withColumn("lag_days", explode(lit(list(range(max_lag + 1)))))
        .withColumn("sentiment_date", date_sub("trade_date", "lag_days"))
        .join(broadcast_if_small(daily_sentiment), "sentiment_date", "left")
        .groupBy("symbol", "lag_days")
        .agg(
            count(sentiment).alias("pair_count"),
            correlation(daily_return, sentiment).alias("correlation"),
        )
    )


def compute_headline_reaction(
    returns: DataFrame, scored_headlines: DataFrame, max_days: int = 7
) -> DataFrame:
    """Average the first return within ``max_days`` after each headline, by symbol and tone.

    The as-of join is implemented as an equi-join: each return is exploded over the few news
    dates for which it is the next return. Headlines are pre-aggregated by day, so both sides
    have at most three rows per join key regardless of skew in symbols or dates.
    """
    gap_days = datediff("trade_date", lag_by_symbol("trade_date"))
    exploded_returns_df = (
        returns.withColumn("reach", least(gap_days, lit(max_days)))
        .withColumn("days_after", explode(sequence(lit(1), "reach")))
        .withColumn("news_date", date_sub("trade_date", "days_after"))
    )
    headline_counts_df = scored_headlines.groupBy(
        col("stock_symbol").alias("symbol"),
        "news_date",
        tone(col("score")).alias("tone"),
    ).count()
    counts_per_return_df = (
        headline_counts_df.join(exploded_returns_df, ["symbol", "news_date"])
        .groupBy("symbol", "tone", "trade_date", "daily_return")
        .agg(F.sum("count").alias("count"))
    )
    return counts_per_return_df.groupBy("symbol", "tone").agg(
        F.sum("count").alias("headline_count"),
        count("*").alias("trading_days"),
        (F.sum(col("count") * col("daily_return")) / F.sum("count")).alias(
            "mean_return"
        ),
    )
