"""Tests for train/test splitting, feature scaling and sliding-window sample generation."""

import pytest
from pyspark.sql.functions import array, col

from tests.support import (
    assert_same_rows,
    collect_column,
    day,
    create_features_df,
    generate_random_walk,
    collect_sorted_tuples,
)
from tickertide.operators import features, scaling, sequences
from tickertide.plans import news, training_data
from tickertide.settings import BAR_KEY, Period, StudyConfig
from tickertide.sources.outputs import JobOutput


def test_scaling_fits_on_train_rows_only_and_is_invertible(spark):
    scaled_df = scaling.fit_and_scale(create_features_df(spark, A=range(10, 101, 10)))
    assert collect_column(scaled_df, "split") == ["train"] * 8 + ["test"] * 2
    assert collect_column(scaling.expand_feature_columns(scaled_df), "close_price") == [
        n / 7 for n in range(10)
    ]
    unscaled_df = scaled_df.withColumn(
        "price", scaling.unscale_close(col("features")[0])
    )
    assert collect_column(unscaled_df, "price") == pytest.approx(
        list(range(10, 101, 10))
    )


def test_constant_feature_is_scaled_with_unit_range(spark):
    scaled_df = scaling.fit_and_scale(create_features_df(spark, A=[5, 5, 5, 5, 7]))
    assert collect_column(scaling.expand_feature_columns(scaled_df), "close_price") == [
        0,
        0,
        0,
        0,
        2,
    ]


def test_apply_scalers_matches_fit_and_scale(spark):
    features_df = create_features_df(spark, A=generate_random_walk(0, 40), B=[3])
    scaled_df = scaling.apply_scalers(features_df, scaling.fit_scalers(features_df))
    assert_same_rows(
        scaled_df.drop("last_train_date"),
        scaling.fit_and_scale(features_df),
        tolerance=0,
    )


@pytest.mark.parametrize("size", [1, 2, 5, 128])
def test_samples_contain_rows_preceding_label_for_any_segment_size(spark, size):
    row_counts = {"A": 23, "ENOUGH": 5, "SHORT": 3}
    features_df = create_features_df(
        spark, **{symbol: range(count) for symbol, count in row_counts.items()}
    )
    scaled_df = scaling.fit_and_scale(features_df).withColumn(
        "features", array("close_price")
    )
    segments_df = sequences.to_segments(scaled_df, length=4, size=size)

    def collect_samples(split):
        samples_df = sequences.to_samples(sequences.filter_by_split(segments_df, split))
        return collect_sorted_tuples(samples_df, "symbol", "y", "x")

    def make_expected_samples(symbol, labels):
        return [(symbol, y, [[step] for step in range(y - 4, y)]) for y in labels]

    assert collect_samples("train") == make_expected_samples("A", range(4, 19))
    assert collect_samples("test") == make_expected_samples(
        "A", range(19, 23)
    ) + make_expected_samples("ENOUGH", [4])


def test_split_ratio_excludes_warm_up_rows(spark):
    features_df = create_features_df(spark, A=range(70), B=range(30))
    resplit_df = features.split_chronologically(features_df, warm_up=60)
    assert collect_sorted_tuples(
        resplit_df.select("symbol", "train_rows").distinct()
    ) == [("A", 68), ("B", 30)]


def test_feature_table_reads_sentiment_from_news_job_output(spark, odd, tmp_path):
    daily_sentiment = dict(
        collect_sorted_tuples(
            news.daily_sentiment(spark, odd, str(tmp_path)), "news_date", "sentiment"
        )
    )
    study = StudyConfig(sentiment_file=f"{tmp_path}/daily_sentiment")
    features_df = training_data.feature_table(spark, odd, study)
    joined_sentiment = dict(
        collect_sorted_tuples(features_df, "trade_date", "sentiment")
    )
    assert joined_sentiment and joined_sentiment.items() <= daily_sentiment.items()


def test_study_config_selects_symbols_period_and_semicolon_delimited_csv(
    spark, odd, tmp_path
):
    csv_path = tmp_path / "own.csv"
    lines = [
        "date;sentiment_score_mean_day",
        *(f"{day(offset)};0.5" for offset in range(99)),
    ]
    csv_path.write_text("\n".join(lines))
    study = StudyConfig(
        ("LONG", "IDLE"), Period(day(10), day(30)), str(csv_path), separator=";"
    )
    assert collect_sorted_tuples(
        training_data.feature_table(spark, odd, study), *BAR_KEY, "sentiment"
    ) == [
        (symbol, day(offset), 0.5) for symbol in ("IDLE", "LONG") for offset in (29, 30)
    ]


def test_prepare_training_data_applies_parameters_and_reports_skipped_symbols(
    spark, odd, tmp_path
):
    totals_df = training_data.prepare_training_data(
        spark, odd, str(tmp_path), ratio=0.5, length=3
    )
    split_counts = collect_sorted_tuples(
        totals_df, "symbol", "train_rows", "train_samples", "test_rows", "test_samples"
    )
    assert ("BRIEF", 3, 0, 3, 3) in split_counts
    assert all(row[2] == row[1] - 3 and row[4] == row[3] for row in split_counts)

    output = JobOutput(spark, str(tmp_path), "test")
    assert output.table("train_sequences").read().count() == sum(
        row[2] for row in split_counts
    )
    assert dict(
        collect_sorted_tuples(
            output.table("reports/skipped_symbols").read(), "symbol", "reason"
        )
    ) == {
        "OLD": "no_data",
        "VOID": "no_data",
        "EDGE": "no_indicators",
        "FLAT": "no_indicators",
        "ONE": "no_indicators",
        "UNHEARD": "no_sentiment",
        "TWENTY": "too_short",
    }
