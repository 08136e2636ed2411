"""Tests for headline scoring, ranking, sampling and approximate aggregates. The titles are synthetic."""

import random

import numpy as np
import pytest
from tests.odd_tables import make_news_rows
from tests.support import assert_same_rows, collect_column, run_reference_sql, table
from tickertide.operators import headlines
from tickertide.plans import news


@pytest.mark.parametrize("limit", [0, 1, 333, 850, 10_000])
def test_latest_headlines_matches_reference_for_any_limit(spark, odd, limit):
    ranked = run_reference_sql(odd, "latest_headlines").sort_by("recency_rank")
    assert_same_rows(news.latest_headlines(spark, odd, limit), ranked.slice(0, limit))


def test_sample_per_day_is_deterministic_and_unbiased(spark):
    dated_df = headlines.drop_undated(
        headlines.clean_news(table(spark, "news_articles", make_news_rows()))
    )
    peak_day_df = dated_df.filter("news_date = '2020-02-15'")

    def sample_ids(df, seed):
        return collect_column(
            headlines.sample_per_day(df, 100, seed), "news_id", ["news_id"]
        )

    assert len(set(sample_ids(peak_day_df, 0))) == 100
    assert (
        sample_ids(peak_day_df, 0)
        == sample_ids(peak_day_df.repartition(5), 0)
        != sample_ids(peak_day_df, 1)
    )
    all_ids = collect_column(peak_day_df, "news_id", ["news_id"])
    assert abs(np.mean(sample_ids(peak_day_df, 0)) - np.mean(all_ids)) < 0.3 * np.std(
        all_ids
    )


@pytest.fixture(scope="module", params=["odd", "small"])
def feed(request):
    data_dir = request.getfixturevalue(request.param)
    news_pdf = run_reference_sql(data_dir, "scored_news").to_pandas()
    news_pdf = news_pdf.merge(
        run_reference_sql(data_dir, "timed_news")
        .select(["news_id", "publisher"])
        .to_pandas()
    )
    return data_dir, news_pdf.assign(
        month=[day.replace(day=1) for day in news_pdf.news_date]
    )


def test_sampled_sentiment_is_exact_up_to_sample_size_and_within_tolerance_above(
    spark, feed
):
    data_dir, news_pdf = feed
    scores_by_day = news_pdf.groupby("news_date").score
    estimates = news.sampled_daily_sentiment(spark, data_dir)
    estimates = estimates.toPandas().set_index("news_date").sort_index()
    assert estimates.headline_count.to_dict() == scores_by_day.size().to_dict()
    assert (estimates.sample_size == scores_by_day.size().clip(upper=100)).all()
    tolerance = np.where(
        scores_by_day.size() > 100, 0.6 * scores_by_day.std(ddof=0), 1e-9
    )
    assert (abs(estimates.sentiment - scores_by_day.mean()) <= tolerance).all()


def test_score_quantiles_are_within_rank_error(spark, feed):
    data_dir, news_pdf = feed
    estimates = news.approx_score_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * news_pdf.month.nunique()
    for month, percentile, count, score in estimates:
        scores = news_pdf.score[news_pdf.month == month]
        target_rank = count * percentile / 100
        tolerance = 0.01 * count + 1
        assert count == len(scores) and score in set(scores)
        assert (
            (scores < score).sum() + 1 - tolerance
            <= target_rank
            <= (scores <= score).sum() + tolerance
        )


def test_distinct_counts_are_within_five_percent(spark, feed):
    data_dir, news_pdf = feed
    coverage_pdf = (
        news.approx_news_coverage(spark, data_dir).toPandas().set_index("month_start")
    )
    coverage_pdf = coverage_pdf.sort_index()
    news_by_month = news_pdf.groupby("month")
    assert coverage_pdf.headline_count.to_dict() == news_by_month.size().to_dict()
    assert (
        coverage_pdf.news_days.to_dict() == news_by_month.news_date.nunique().to_dict()
    )
    exact_counts = (
        news_by_month[["title", "stock_symbol", "publisher"]].nunique().to_numpy()
    )
    assert (
        abs(coverage_pdf.filter(like="distinct_").to_numpy() - exact_counts)
        <= 0.05 * exact_counts
    ).all()
