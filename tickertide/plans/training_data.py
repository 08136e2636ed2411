"""Build features, scalers and training sequences from price bars and sentiment.

Each query takes a ``StudyConfig``: the symbols, the period and the sentiment series to use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, bool_or, lit, xxhash64

from tickertide.operators import features, indicators, scaling, sequences, watchlists
from tickertide.operators.features import SPLITS
from tickertide.plans import inputs
from tickertide.settings import (
    BAR_KEY,
    FEATURES,
    SEQUENCE_LENGTH,
    TRAIN_RATIO,
    StudyConfig,
)
from tickertide.sources.outputs import JobOutput

# Consecutive samples overlap in all but one time step. Plain encoding lets the compressor exploit
# that overlap, which makes the files about a third the size of dictionary-encoded ones.
_SEQUENCE_WRITE_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}


def feature_table(
    spark: SparkSession, data_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Build the eight model features per symbol and day, with a train/test split column.

    Days without sentiment are dropped. The first 80 percent of each symbol's remaining rows form
    its train split, so the cutoff date differs between symbols.
    """
    return inputs.load_features(spark, data_dir, study).select(
        *BAR_KEY, "split", *FEATURES
    )


def join_attrition(
    spark: SparkSession, data_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Count the indicator rows per symbol that are dropped by the join with daily sentiment."""
    indicators_df = indicators.build_indicator_rows(
        inputs.load_price_histories(spark, data_dir, study.period, study.symbols)
    )
    return features.compute_join_attrition(
        indicators_df, inputs.load_sentiment_series(spark, data_dir, study)
    )


def symbol_status(
    spark: SparkSession, data_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Report each symbol's row count at every stage, to diagnose missing forecasts.

    Covers every symbol that has stored bars or is on a watchlist. ``status`` is ``no_data``,
    ``no_indicators``, ``no_sentiment``, ``too_short`` or ``ok``.
    """
    raw_bars = inputs.load_raw_bars(spark, data_dir, study.symbols)
    requested_symbols = inputs.requested_symbols(spark, data_dir, study.symbols)
    symbols = (
        requested_symbols.withColumn("is_requested", lit(True))
        .unionByName(raw_bars.select("symbol", lit(False).alias("is_requested")))
        .groupBy("symbol")
        .agg(bool_or("is_requested").alias("is_requested"))
    )
    sentiment_df = inputs.load_sentiment_series(spark, data_dir, study)
    return features.with_status(symbols, raw_bars, sentiment_df, study.period)


def fit_scalers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Fit a min-max scaler per symbol and feature on the train split.

    Test rows are excluded to prevent data leakage. Writes ``scalers``.
    """
    scalers = scaling.fit_scalers(inputs.load_features(spark, data_dir, study))
    published_df = JobOutput(spark, output_dir, "fit_scalers").publish(
        "scalers", scalers
    )
    return published_df.drop("last_train_date")


def scaled_features(
    spark: SparkSession, data_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Min-max scale every feature to [0, 1] using its symbol's train range.

    Test values may fall outside that range.
    """
    return scaling.expand_feature_columns(
        inputs.load_scaled_features(spark, data_dir, study)
    )


def holdout_range_drift(
    spark: SparkSession, data_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Count, per symbol and feature, the test values below and above the train range.

    These inputs are out of distribution, which often explains poor evaluation metrics.
    """
    return scaling.compute_range_drift(
        inputs.load_scaled_features(spark, data_dir, study)
    )


def one_hot_symbols(
    spark: SparkSession, data_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Append a one-hot symbol encoding to each watchlist member's scaled features.

    This is the input to a watchlist's model. Symbols without data keep their one-hot index.
    """
    watchlists_df = inputs.load_watchlists(spark, data_dir, study.symbols)
    return watchlists.flagged_features(
        watchlists_df, inputs.load_scaled_features(spark, data_dir, study)
    )


def train_sequences(
    spark: SparkSession, data_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Build the training samples: 60 scaled rows as ``x``, and the next close as ``y``.

    All symbols are pooled, but a sample never mixes symbols or includes a test row.
    """
    segments = sequences.to_segments(
        inputs.load_scaled_features(spark, data_dir, study)
    )
    estimated_count = _estimate_bar_count(spark, data_dir, study) * TRAIN_RATIO
    return sequences.to_samples(
        sequences.filter_by_split(segments, "train"), estimated_count
    )


def holdout_sequences(
    spark: SparkSession, data_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Build the test samples: for each test row, the 60 observed rows before it and its close.

    Symbols with fewer than 60 train rows produce no samples.
    """
    segments = sequences.to_segments(
        inputs.load_scaled_features(spark, data_dir, study)
    )
    estimated_count = _estimate_bar_count(spark, data_dir, study) * (1 - TRAIN_RATIO)
    return sequences.to_samples(
        sequences.filter_by_split(segments, "test"), estimated_count
    )


def sequence_counts(
    spark: SparkSession, data_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Summarize each split's samples, symbols and dates without building the sequences."""
    return sequences.compute_split_shapes(inputs.load_features(spark, data_dir, study))


def prepare_training_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ratio: float = TRAIN_RATIO,
    length: int = SEQUENCE_LENGTH,
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Write all training inputs and return control totals per symbol.

    Writes ``features``, ``scalers``, ``train_sequences``, ``test_sequences`` and the report
    ``skipped_symbols``. The totals are computed from the written tables, so they reflect the
    data that downstream jobs will read.
    """
    output = JobOutput(spark, output_dir, "prepare_training_data")
    raw_bars = inputs.load_raw_bars(spark, data_dir, study.symbols)
    sentiment_df = inputs.load_sentiment_series(spark, data_dir, study)
    period = study.period
    output.report(
        "skipped_symbols",
        features.find_skipped_symbols(raw_bars, sentiment_df, period, ratio, length),
    )
    features_df = output.publish(
        "features", features.build_features(raw_bars, sentiment_df, period, ratio)
    )
    output.publish("scalers", scaling.fit_scalers(features_df))

    segments = sequences.materialize_segments(
        scaling.fit_and_scale(features_df), length
    )

    def publish_samples(split: str) -> DataFrame:
        samples = sequences.to_samples(sequences.filter_by_split(segments, split))
        published_df = output.publish(
            f"{split}_sequences", samples, **_SEQUENCE_WRITE_OPTIONS
        )
        return published_df.withColumn("split", lit(split))

    train_set, test_set = map(publish_samples, SPLITS)
    totals = sequences.compute_control_totals(train_set.unionByName(test_set))
    split_sizes = features.summarize_splits(
        features.filter_by_min_train_rows(features_df, length)
    )
    return split_sizes.join(totals, "symbol", "left").fillna(0, totals.columns)


def _estimate_bar_count(spark: SparkSession, data_dir: str, study: StudyConfig) -> int:
    """Estimate the number of distinct bars in the study; each yields at most one sample."""
    raw_bars = inputs.load_raw_bars(spark, data_dir, study.symbols)
    period_bars = raw_bars.filter(study.period.contains("trade_date"))
    return period_bars.agg(approx_count_distinct(xxhash64(*BAR_KEY))).collect()[0][0]
