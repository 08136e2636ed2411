"""Data quality checks, cleaning, ranking and sampling for raw headlines."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    bit_or,
    broadcast,
    ceil,
    col,
    count_if,
    desc_nulls_last,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    log1p,
    shiftrightunsigned,
    trunc,
    when,
    xxhash64,
)

from tickertide.functions.arrays import evaluate_once
from tickertide.functions.text import has_text, is_blank
from tickertide.functions.times import parse_timestamp, to_utc_date
from tickertide.operators.distribution import with_global_row_number, top_n_per_group
from tickertide.sources.storage import materialize

logger = logging.getLogger(__name__)

# Default limit on the number of most recent headlines that the news job scores.
MAX_HEADLINES = 15_000_000
# 2**14 registers keep the HyperLogLog standard error below one percent.
_SKETCH_BITS = 14
CUTOFF_SCHEMA = (
    "rows_kept bigint, rows_cut bigint, oldest_day date, cut_from_oldest_day bigint"
)


class Cutoff(NamedTuple):
    """Counts of rows kept and dropped by a limit. The oldest day kept may be partial."""

    rows_kept: int
    rows_cut: int
    oldest_day: date | None
    cut_from_oldest_day: int


def summarize_title_quality(news: DataFrame) -> DataFrame:
    """Return one row counting invalid titles by cause and kept rows with no valid timestamp."""
    title = col("title")
    is_undated = parse_timestamp(col("published_raw")).isNull()
    return news.agg(
        F.count("*").alias("total_rows"),
        count_if(title.isNull()).alias("null_titles"),
        count_if(title == "").alias("empty_titles"),
        count_if((title != "") & is_blank(title)).alias("blank_titles"),
        count_if(has_text(title)).alias("kept_rows"),
        count_if(has_text(title) & is_undated).alias("undated_rows"),
    )


def with_publication_time(news: DataFrame) -> DataFrame:
    """Add ``published_at`` and its UTC date ``news_date``; both are null if parsing fails."""
    published_at = evaluate_once(parse_timestamp(col("published_raw")))
    parsed_df = news.withColumn("published_at", published_at)
    return parsed_df.withColumn("news_date", to_utc_date(col("published_at")))


def drop_blank_titles(news: DataFrame) -> DataFrame:
    """Drop headlines whose title is null, empty or only whitespace."""
    return news.filter(has_text(col("title")))


def clean_news(news: DataFrame) -> DataFrame:
    """Drop headlines with blank titles and parse publication times. Titles are not modified."""
    return with_publication_time(drop_blank_titles(news))


def drop_undated(headlines: DataFrame) -> DataFrame:
    """Drop cleaned headlines whose publication time could not be parsed."""
    return headlines.filter(col("published_at").isNotNull())


def get_rejected_rows(news: DataFrame) -> DataFrame:
    """Return the raw rows dropped by ``clean_news`` and ``drop_undated``.

    The added ``reason`` column is either ``no_title`` or ``bad_time``.
    """
    reason = when(~has_text(col("title")), "no_title").when(
        col("published_at").isNull(), "bad_time"
    )
    flagged_df = with_publication_time(news).select(
        *news.columns, reason.alias("reason")
    )
    return flagged_df.filter(col("reason").isNotNull())


def rank_by_recency(
    headlines: DataFrame,
    limit: int | None = MAX_HEADLINES,
    key: Sequence[str] = ("news_id",),
) -> DataFrame:
    """Return the latest ``limit`` headlines (all if ``None``) with a 1-based ``recency_rank``.

    Undated headlines rank last. Ties are broken by the unique ``key`` in ascending order.
    """
    return _rank_within_cutoff(headlines, find_cutoff(headlines, limit), key)


def apply_cutoff(
    headlines: DataFrame, cutoff: Cutoff, key: Sequence[str] = ("news_id",)
) -> DataFrame:
    """Return the rows within ``cutoff``, skipping the sort if no rows are dropped."""
    return (
        _rank_within_cutoff(headlines, cutoff, key).drop("recency_rank")
        if cutoff.rows_cut
        else headlines
    )


def find_cutoff(headlines: DataFrame, limit: int | None) -> Cutoff:
    """Compute the cutoff for the latest ``limit`` headlines from daily row counts."""
    # Safe to collect: the valid year range bounds this to about 213,000 small rows, one per day.
    daily_counts = dict(headlines.groupBy("news_date").count().collect())
    total = sum(daily_counts.values())
    if limit is None or total <= limit:
        return Cutoff(total, 0, None, 0)
    days = sorted(filter(None, daily_counts), reverse=True)
    running_totals = zip(days, accumulate(daily_counts[day] for day in days))
    day, running_total = next(
        ((day, count) for day, count in running_totals if count >= limit), (None, limit)
    )
    cutoff = Cutoff(limit, total - limit, day, running_total - limit)
    logger.warning("only the newest headlines are kept: %s", cutoff)
    return cutoff


def _rank_within_cutoff(
    headlines: DataFrame, cutoff: Cutoff, key: Sequence[str]
) -> DataFrame:
    """Rank the headlines within ``cutoff``, filtering out older days before sorting."""
    if cutoff.oldest_day:
        headlines = materialize(
            headlines.filter(col("news_date") >= cutoff.oldest_day), "newest"
        )
    ranked_df = with_global_row_number(
        headlines, [desc_nulls_last("published_at"), *key], "recency_rank"
    )
    return ranked_df.filter(col("recency_rank") <= cutoff.rows_kept)


def sample_per_day(headlines: DataFrame, sample_size: int, seed: int = 0) -> DataFrame:
    """Sample up to ``sample_size`` dated headlines per day; ``day_total`` is the day's full count.

    Selecting the smallest ID hashes makes the sample uniform and deterministic. A first pass
    builds a log-scale histogram of each day's hashes. It identifies exactly which buckets can
    contain sampled rows, so only about twice the sample size is ever sorted or shuffled.
    """
    id_hash = shiftrightunsigned(xxhash64(lit(seed), "news_id"), 1)
    hashed_df = headlines.withColumn("_lot", id_hash).withColumn(
        "_magnitude", ceil(log1p("_lot"))
    )
    bucket_window = Window.partitionBy("news_date").orderBy("_magnitude")
    is_candidate_bucket = (
        F.sum("count").over(bucket_window) - col("count") < sample_size
    )
    # Safe to broadcast: one row per day, bounded to about 213,000 by the valid year range.
    thresholds_df = (
        hashed_df.groupBy("news_date", "_magnitude")
        .count()
        .withColumn("_winning", when(is_candidate_bucket, col("_magnitude")))
        .groupBy("news_date")
        .agg(F.sum("count").alias("day_total"), F.max("_winning").alias("_winning"))
    )
    candidates_df = hashed_df.join(broadcast(thresholds_df), "news_date").filter(
        "_magnitude <= _winning"
    )
    sampled_df = top_n_per_group(
        candidates_df, ["news_date"], [asc("_lot"), asc("news_id")], sample_size
    )
    return sampled_df.select(*headlines.columns, "day_total")


def compute_monthly_coverage(headlines: DataFrame) -> DataFrame:
    """Compute exact headline and day counts and approximate distinct counts per month."""

    def approx_distinct(column: str) -> Column:
        # Hash the values first because the HyperLogLog sketch ignores empty strings.
        value_hash = when(col(column).isNotNull(), xxhash64(column))
        return hll_sketch_estimate(hll_sketch_agg(value_hash, _SKETCH_BITS))

    day_bit = expr("shiftleft(1L, dayofmonth(news_date))")
    return headlines.groupBy(trunc("news_date", "month").alias("month_start")).agg(
        F.count("*").alias("headline_count"),
        bit_count(bit_or(day_bit)).cast("bigint").alias("news_days"),
        approx_distinct("title").alias("distinct_titles"),
        approx_distinct("stock_symbol").alias("distinct_symbols"),
        approx_distinct("publisher").alias("distinct_publishers"),
    )
