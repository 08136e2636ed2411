"""Jobs for loading, cleaning, scoring and summarizing headlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc

from tickertide.operators import features, headlines, scoring, sentiment, summaries
from tickertide.operators.distribution import broadcast_if_small, repartition_if_small
from tickertide.operators.headlines import MAX_HEADLINES
from tickertide.plans import inputs
from tickertide.settings import STUDY_PERIOD, Period
from tickertide.sources import news_csv, sentiment_csv
from tickertide.sources.outputs import JobOutput
from tickertide.sources.storage import materialize
from tickertide.sources.tables import create_local_table, read_table


def ingest_news_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the timestamp and title of each record from CSV exports of any layout.

    Records are numbered per file and otherwise unchanged, except that empty fields and markers
    such as ``NA`` become null. A malformed file is rejected entirely, so a partial load cannot
    skew a day's sentiment. Writes ``news_records`` and the ``rejected_files`` report.
    """
    output = JobOutput(spark, output_dir, "ingest_news_files")
    files_df = inputs.news_files(spark, data_dir)
    rejected_df = output.report(
        "rejected_files", news_csv.find_rejected_files(files_df)
    )
    # Input file sizes are heavily skewed; rebalance to avoid skewed output partitions.
    return output.publish(
        "news_records",
        news_csv.parse_file_records(files_df, rejected_df).hint("rebalance"),
    )


def news_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the CSV exports without ingesting them; return one status row per file.

    Valid files also include counts of records, missing titles and missing dates.
    """
    return news_csv.audit_files(inputs.news_files(spark, data_dir))


def news_files_to_daily_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: int | None = MAX_HEADLINES,
    separator: str = ",",
    export_path: str = "",
    multi_line: bool = True,
) -> DataFrame:
    """Compute daily mean sentiment from CSV exports and publish it as a file.

    Reads the ``news_files`` table, or the CSV files at ``export_path``. Only the latest ``limit``
    headlines are scored, or all if it is None; the ``headline_cut`` report records what was
    excluded and whether the oldest day is partial. Writes the ``daily_sentiment`` file and the
    ``title_quality`` report, and returns the published file's contents.
    """
    output = JobOutput(spark, output_dir, "news_files_to_daily_sentiment")
    if export_path:
        records_df = news_csv.read_news_csv(spark, export_path, multi_line)
        key_cols = ["news_id"]
    else:
        records_df = ingest_news_files(spark, data_dir, output.root)
        key_cols = ["file_id", "record_no"]
    quality = output.report(
        "title_quality", headlines.summarize_title_quality(records_df)
    ).first()

    # Undated records rank last and contribute to no daily mean, so drop them before the cutoff.
    dated_df = headlines.drop_undated(
        headlines.clean_news(repartition_if_small(records_df, *key_cols))
    )
    cutoff = headlines.Cutoff(quality.kept_rows - quality.undated_rows, 0, None, 0)
    if limit is not None and cutoff.rows_kept > limit:
        cutoff = headlines.find_cutoff(dated_df, limit)
    output.report(
        "headline_cut", create_local_table(spark, [cutoff], headlines.CUTOFF_SCHEMA)
    )
    latest_df = headlines.apply_cutoff(dated_df, cutoff, key_cols)
    scored_df = scoring.score(
        latest_df, inputs.lexicon(spark, data_dir), ["news_date"], key_cols
    )
    sentiment_df = sentiment.as_series(sentiment.by_day(scored_df))
    path = output.path("daily_sentiment")
    sentiment_csv.write_daily_sentiment(sentiment_df, path, separator)
    published_df = sentiment_csv.read_daily_sentiment(spark, path, separator)
    return sentiment_csv.to_export_schema(published_df)


def load_daily_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    separator: str = ";",
    period: Period = STUDY_PERIOD,
    sentiment_file: str = "",
) -> DataFrame:
    """Load daily sentiment from a CSV file and filter it to the period.

    Without a ``sentiment_file``, ``market_sentiment`` is exported to CSV and used instead. A missing
    column or an invalid date fails the job. The ``coverage`` report shows the date range and row
    count before and after filtering.
    """
    output = JobOutput(spark, output_dir, "load_daily_sentiment")
    path = sentiment_file or _write_market_sentiment(
        output, data_dir, "daily_sentiment", separator
    )
    sentiment_df = sentiment_csv.read_daily_sentiment(spark, path, separator)
    output.report(
        "coverage",
        summaries.compute_series_coverage(sentiment_df, "sentiment_date", period),
    )
    return sentiment_df.filter(period.contains("sentiment_date"))


def merge_sentiment_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    outside_file: str = "",
    outside_separator: str = ";",
    news_file: str = "",
    news_separator: str = ",",
    separator: str = ";",
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Fill missing days in an external sentiment file with news sentiment, then build features.

    Input files that are not provided are generated from ``market_sentiment`` and the headline feed.
    Writes ``merged_sentiment.csv`` and the ``features`` built from it, and returns each day's
    values with the number of matching feature rows.
    """
    output = JobOutput(spark, output_dir, "merge_sentiment_files")
    if not outside_file:
        outside_file = _write_market_sentiment(
            output, data_dir, "outside_sentiment", outside_separator
        )
    if not news_file:
        daily_df = sentiment.as_series(
            sentiment.by_day(inputs.load_scored_headlines(spark, data_dir))
        )
        news_path = output.path("news_sentiment")
        news_file = sentiment_csv.write_daily_sentiment(
            daily_df, news_path, news_separator
        )
    filled_df = sentiment.fill_series(
        sentiment_csv.read_daily_sentiment(spark, outside_file, outside_separator),
        sentiment_csv.read_daily_sentiment(spark, news_file, news_separator),
    )
    merged_df = materialize(
        filled_df.filter(period.contains("sentiment_date")), "merged-sentiment"
    )

    merged_path = sentiment_csv.write_daily_sentiment(
        merged_df, output.path("merged_sentiment"), separator
    )
    sentiment_df = sentiment_csv.read_daily_sentiment(spark, merged_path, separator)
    features_df = features.build_features(
        inputs.load_raw_bars(spark, data_dir), sentiment_df, period
    )
    by_date = output.publish("features", features_df).groupBy(
        col("trade_date").alias("sentiment_date")
    )
    counts_df = by_date.agg(F.count("*").alias("feature_rows"))
    return merged_df.join(counts_df, "sentiment_date", "left").fillna(
        {"feature_rows": 0}
    )


def preview_headlines(spark: SparkSession, data_dir: str, count: int = 50) -> DataFrame:
    """Return the ``count`` raw headline records with the lowest ids."""
    preview_df = summaries.preview(
        read_table(spark, data_dir, "news_articles"), ["news_id"], count
    )
    return preview_df.select("news_id", "row_no", "published_raw", "title")


def headline_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the records that cleaning would drop, by reason.

    Null, empty, blank and retained titles add up to the total. ``undated_rows`` counts retained
    rows whose timestamp cannot be parsed.
    """
    return headlines.summarize_title_quality(
        read_table(spark, data_dir, "news_articles")
    )


def clean_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-blank headlines with their publication timestamp and UTC date.

    Titles are unchanged. Headlines with unparseable timestamps are retained with both fields null.
    """
    cleaned_df = headlines.clean_news(read_table(spark, data_dir, "news_articles"))
    return cleaned_df.select("news_id", "title", "published_at", "news_date")


def latest_headlines(
    spark: SparkSession, data_dir: str, limit: int | None = MAX_HEADLINES
) -> DataFrame:
    """Rank headlines by recency and keep the latest ``limit`` to bound the cost of scoring.

    Undated headlines rank last, and ties are broken by ascending id.
    """
    ranked_df = headlines.rank_by_recency(clean_headlines(spark, data_dir), limit)
    return ranked_df.select("news_id", "recency_rank", "published_at", "title")


def score_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each headline's sentiment from -1 to 1, rounded to four decimal places.

    Scores are based on lexicon tokens, adjusted for capitalization, preceding modifiers, "but" and
    punctuation. A headline with no lexicon match scores 0.
    """
    cleaned_df = headlines.drop_blank_titles(inputs.load_news(spark, data_dir))
    return scoring.score(cleaned_df, inputs.lexicon(spark, data_dir))


def daily_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute market sentiment as the mean headline score per UTC day.

    Includes neutral and duplicate headlines but excludes undated ones. Writes the ``news_days``
    table and the ``daily_sentiment`` file that the price jobs accept as ``sentiment_file``.
    """
    output = JobOutput(spark, output_dir, "daily_sentiment")
    daily_df = output.publish(
        "news_days", sentiment.by_day(inputs.load_scored_headlines(spark, data_dir))
    )
    sentiment_csv.write_daily_sentiment(
        sentiment.as_series(daily_df), output.path("daily_sentiment")
    )
    return daily_df


def symbol_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by symbol tag and day, for models that use company-level news.

    Each row has the mean and standard deviation of the scores and the positive and negative counts.
    Tags are not normalized and need not have matching price data.
    """
    return sentiment.by_symbol_and_day(
        inputs.load_scored_tagged_headlines(spark, data_dir)
    )


def extreme_headlines_per_day(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return each day's ``count`` most positive and most negative headlines to explain its mean.

    Neutral headlines are excluded, and ties are broken by ascending id.
    """
    top_df = sentiment.extremes_per_day(
        inputs.load_scored_headlines(spark, data_dir), count
    )
    # Join titles after ranking to keep them out of the scoring shuffle.
    titles_df = read_table(spark, data_dir, "news_articles").select("news_id", "title")
    extremes_df = titles_df.join(
        broadcast_if_small(materialize(top_df, "extremes")), "news_id"
    )
    return extremes_df.select("news_date", "tone", "place", "news_id", "title", "score")


def lexicon_token_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each lexicon token to assess how well the lexicon fits the feed.

    Tokens that never occur are included with zero counts.
    """
    cleaned_df = headlines.drop_blank_titles(inputs.load_news(spark, data_dir))
    return scoring.token_usage(
        cleaned_df, read_table(spark, data_dir, "sentiment_lexicon")
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate percentiles of each month's scores, with at most 1% rank error.

    They distinguish mostly neutral months from polarized months whose scores cancel out.
    """
    scored_df = inputs.load_scored_headlines(spark, data_dir)
    monthly_df = scored_df.withColumn("month_start", trunc("news_date", "month"))
    percentiles_df = summaries.compute_approx_percentiles(
        monthly_df,
        "month_start",
        "score",
        percentiles=(5, 25, 50, 75, 95),
        rank_error=0.01,
    )
    return percentiles_df.withColumnRenamed("count", "headline_count")


def approx_news_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monthly news coverage: days covered and distinct titles, tags and outlets.

    Headline and day counts are exact; the other counts are approximate, with about 1% error.
    """
    return headlines.compute_monthly_coverage(
        inputs.load_dated_headlines(spark, data_dir)
    )


def sampled_daily_sentiment(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Estimate daily sentiment from a random sample of at most ``size`` headlines per day.

    This bounds the scoring cost and, unlike a recency cutoff, still covers every day. Days with at
    most ``size`` headlines are exact, and sampling is deterministic for a given ``seed``.
    """
    sampled_df = headlines.sample_per_day(
        inputs.load_dated_headlines(spark, data_dir), size, seed
    )
    group_cols = ["news_date", "day_total"]
    totals_df = sentiment.totals(
        scoring.score(sampled_df, inputs.lexicon(spark, data_dir), group_cols),
        group_cols,
    )
    return sentiment.with_mean(totals_df).select(
        "news_date",
        col("day_total").alias("headline_count"),
        col("headline_count").alias("sample_size"),
        "sentiment",
    )


def _write_market_sentiment(
    output: JobOutput, data_dir: str, name: str, separator: str
) -> str:
    sentiment_df = read_table(output.spark, data_dir, "market_sentiment")
    return sentiment_csv.write_daily_sentiment(
        sentiment_df, output.path(name), separator
    )
