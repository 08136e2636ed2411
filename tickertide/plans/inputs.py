"""Input loaders shared by multiple queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickertide.forecasting.network import Model
from tickertide.forecasting.store import ModelStore, load_model_from_tensors
from tickertide.operators import (
    bars,
    features,
    headlines,
    returns,
    scaling,
    scoring,
    watchlists,
)
from tickertide.operators.distribution import repartition_if_small
from tickertide.operators.scoring import Lexicon
from tickertide.settings import STUDY_PERIOD, Period, StudyConfig
from tickertide.sources.sentiment_csv import read_daily_sentiment
from tickertide.sources.storage import compute_files_fingerprint, compute_fingerprint
from tickertide.sources.tables import (
    SCHEMAS,
    create_local_table,
    read_table,
    table_path,
)


def load_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw headline feed."""
    return repartition_if_small(read_table(spark, data_dir, "news_articles"), "news_id")


def news_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw CSV exports, one file per row."""
    return repartition_if_small(read_table(spark, data_dir, "news_files"), "file_id")


def load_dated_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load headlines that have both a title and a parseable publication timestamp."""
    return headlines.drop_undated(headlines.clean_news(load_news(spark, data_dir)))


def lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Load the valence and modifier lookup tables used for sentiment scoring."""
    return Lexicon(
        valences=read_table(spark, data_dir, "sentiment_lexicon"),
        modifiers=read_table(spark, data_dir, "sentiment_modifiers"),
    )


def load_scored_headlines(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Return the date, sentiment score and ``extra_cols`` of every dated headline."""
    dated_df = load_dated_headlines(spark, data_dir)
    return scoring.score(dated_df, lexicon(spark, data_dir), ["news_date", *extra_cols])


def load_scored_tagged_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbol, date and sentiment score of every dated headline with a symbol tag."""
    tagged_df = load_dated_headlines(spark, data_dir).filter("stock_symbol IS NOT NULL")
    return scoring.score(
        tagged_df, lexicon(spark, data_dir), ["stock_symbol", "news_date"]
    )


def load_watchlists(
    spark: SparkSession, data_dir: str, symbols: Sequence[str] = ()
) -> DataFrame:
    """Load the stored watchlists, or build a single watchlist with id 0 from ``symbols``."""
    if symbols:
        return create_local_table(spark, [(0, list(symbols))], SCHEMAS["watchlists"])
    return read_table(spark, data_dir, "watchlists")


def requested_symbols(
    spark: SparkSession, data_dir: str, symbols: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct requested symbols, defaulting to all watchlist symbols."""
    return watchlists.requested_symbols(load_watchlists(spark, data_dir, symbols))


def load_raw_bars(
    spark: SparkSession, data_dir: str, symbols: Sequence[str] = ()
) -> DataFrame:
    """Load the raw daily bars. The optional ``symbols`` filter is pushed down to the scan."""
    bars_df = read_table(spark, data_dir, "daily_bars")
    return bars.filter_by_symbols(bars_df, symbols) if symbols else bars_df


def load_price_histories(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    symbols: Sequence[str] = (),
) -> DataFrame:
    """Load close and volume for the period's deduplicated bars with no missing fields."""
    return bars.get_price_histories(load_raw_bars(spark, data_dir, symbols), period)


def load_distinct_bars(
    spark: SparkSession, data_dir: str, period: Period, symbols: Sequence[str] = ()
) -> DataFrame:
    """Load the period's deduplicated bars, including those with missing values."""
    return bars.distinct(load_raw_bars(spark, data_dir, symbols), period)


def bar_returns(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    symbols: Sequence[str] = (),
) -> DataFrame:
    """Compute returns between consecutive complete bars."""
    return returns.bar_returns(load_price_histories(spark, data_dir, period, symbols))


def load_sentiment_series(
    spark: SparkSession, data_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Load daily sentiment from the study's file if set, otherwise from ``market_sentiment``."""
    if study.sentiment_file:
        return read_daily_sentiment(spark, study.sentiment_file, study.separator)
    return read_table(spark, data_dir, "market_sentiment")


def compute_study_fingerprint(
    spark: SparkSession, data_dir: str, study: StudyConfig
) -> str:
    """Compute a fingerprint of the study config and its bar and sentiment input files."""
    sentiment_path = study.sentiment_file or table_path(data_dir, "market_sentiment")
    files_fingerprint = compute_files_fingerprint(
        spark, table_path(data_dir, "daily_bars"), sentiment_path
    )
    return compute_fingerprint(study, files_fingerprint)


def load_features(
    spark: SparkSession, data_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Build indicator and market sentiment features per symbol and day, with a train/test split."""
    sentiment_df = load_sentiment_series(spark, data_dir, study)
    return features.build_features(
        load_raw_bars(spark, data_dir, study.symbols), sentiment_df, study.period
    )


def load_scaled_features(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = StudyConfig(),
    model_dir: str = "",
) -> DataFrame:
    """Load features and apply a saved model's scalers, or scalers fitted on the training split."""
    features_df = load_features(spark, data_dir, study)
    if model_dir:
        return scaling.apply_scalers(
            features_df, ModelStore(spark, model_dir).scalers()
        )
    return scaling.fit_and_scale(features_df)


def load_stored_model(spark: SparkSession, data_dir: str, model_dir: str = "") -> Model:
    """Load the model from ``model_dir`` or the ``network_weights`` table and validate its shapes."""
    if model_dir:
        return ModelStore(spark, model_dir).load()
    return load_model_from_tensors(read_table(spark, data_dir, "network_weights"))
