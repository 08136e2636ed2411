"""Score and aggregate the headline stream using the same operators as the batch jobs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from tickertide.operators import headlines, scoring, sentiment
from tickertide.operators.distribution import repartition_if_small
from tickertide.operators.scoring import Lexicon
from tickertide.sources.versions import VersionedTable
from tickertide.streaming.sinks import each_batch, is_new, merging


def build_scoring_writer(
    news: DataFrame,
    lexicon: Lexicon,
    accepted_table: VersionedTable,
    rejected_table: VersionedTable,
    checkpoint: str,
) -> DataStreamWriter:
    """Build a writer that appends each incoming row exactly once.

    Valid rows go to ``accepted_table`` with a score, invalid ones to ``rejected_table`` with a reason.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_new(rejected_table, batch_id):
            rejected_table.append(
                headlines.get_rejected_rows(batch_df), progress=batch_id
            )
        if is_new(accepted_table, batch_id):
            passthrough_columns = ["published_at", "received_at", "stock_symbol"]
            accepted_table.append(
                scoring.score(
                    _get_valid_headlines(batch_df), lexicon, passthrough_columns
                ),
                progress=batch_id,
            )

    return each_batch(news, process_batch, checkpoint)


def build_daily_totals_writer(
    news: DataFrame, lexicon: Lexicon, table: VersionedTable, checkpoint: str
) -> DataStreamWriter:
    """Build a writer that upserts sentiment totals per publication date, with no late-data cutoff."""
    group_keys = ["news_date"]
    return merging(
        news.select("news_id", "published_raw", "title"),
        lambda batch_df: sentiment.totals(
            scoring.score(_get_valid_headlines(batch_df), lexicon, group_keys),
            group_keys,
        ),
        lambda df: sentiment.add_totals(df, group_keys),
        table,
        checkpoint,
    )


def build_sliding_totals_writer(
    news: DataFrame,
    lexicon: Lexicon,
    table: VersionedTable,
    checkpoint: str,
    window_days: int = 7,
    max_delay: timedelta = timedelta(hours=168),
) -> DataStreamWriter:
    """Build a writer that upserts sentiment totals per stock symbol and sliding window.

    A headline counts if it arrived no earlier than its publication time and at most ``max_delay``
    after it. Unlike a watermark, this rule does not depend on micro-batch boundaries.
    """
    delay = unix_micros("received_at") - unix_micros("published_at")
    is_on_time = delay.between(0, max_delay // timedelta(microseconds=1))

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        on_time_df = _get_valid_headlines(batch_df).filter(is_on_time)
        scored_df = scoring.score(on_time_df, lexicon, ["stock_symbol", "news_date"])
        return sentiment.sliding_totals(scored_df, window_days)

    return merging(
        select_tagged_headlines(news),
        aggregate_batch,
        lambda df: sentiment.add_totals(df, ["stock_symbol", "window_start"]),
        table,
        checkpoint,
    )


def select_tagged_headlines(news: DataFrame) -> DataFrame:
    """Return headlines with a stock symbol and a non-blank title, dropping ``publisher``."""
    return (
        headlines.drop_blank_titles(news)
        .filter(col("stock_symbol").isNotNull())
        .drop("publisher")
    )


def _get_valid_headlines(batch_df: DataFrame) -> DataFrame:
    return headlines.drop_undated(
        headlines.clean_news(repartition_if_small(batch_df, "news_id"))
    )
