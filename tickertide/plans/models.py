"""Training jobs for the LSTM forecaster, its variants and lightweight baseline models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tickertide.forecasting import experiments, linear, smoothing, volatility
from tickertide.forecasting.per_watchlist import LIST_TRAINING
from tickertide.forecasting.run import ForecastRun
from tickertide.forecasting.shards import TrainingSettings
from tickertide.forecasting.store import ModelStore
from tickertide.forecasting.training import FINE_TUNING, fine_tune, sharded
from tickertide.forecasting.watchlist_run import WatchlistRun
from tickertide.operators import evaluation, features, scaling, sentiment, sequences
from tickertide.plans import inputs
from tickertide.settings import (
    BAR_KEY,
    SEQUENCE_LENGTH,
    STUDY_PERIOD,
    Period,
    StudyConfig,
)
from tickertide.sources import sentiment_csv
from tickertide.sources.outputs import JobOutput
from tickertide.sources.storage import (
    compute_files_fingerprint,
    compute_fingerprint,
    materialize,
)
from tickertide.sources.tables import create_local_table, table_path

_TUNING_SCHEMA = "split string, samples bigint, loss_before double, loss_after double"
_SEARCH_SCHEMA = (
    "layers string, time_steps int, fit_samples bigint, validation_samples bigint, "
    "baseline_loss double, val_loss double, is_best boolean"
)


def train_forecaster(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Train the LSTM forecaster on the pooled samples of all symbols; return each epoch's loss.

    The test set is evaluated after every epoch but does not affect training. Writes ``features``,
    ``model`` with its scalers, and ``loss_history``. An interrupted run resumes at its last epoch.
    """
    output = JobOutput(spark, output_dir, "train_forecaster")
    return _build_market_run(output, data_dir, settings, study).loss_history()


def forecast_holdout_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Train the forecaster, then predict each test-set close from the preceding 60 rows.

    ``baseline`` is the symbol's mean close in the training set. Writes ``predictions`` along with
    the outputs of ``train_forecaster``, whose model it reuses if given the same ``output_dir``.
    """
    output = JobOutput(spark, output_dir, "forecast_holdout_prices")
    predictions_df = _build_market_run(output, data_dir, settings, study).predictions()
    return predictions_df.select(
        *BAR_KEY, "close_price", "baseline", "scaled_prediction", "prediction"
    )


def forecast_from_news_and_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
    period: Period = STUDY_PERIOD,
    symbols: Sequence[str] = (),
) -> DataFrame:
    """Run the end-to-end pipeline from raw headlines and bars to the trained model's scorecard.

    The columns of all inputs are validated up front. In addition to the outputs of
    ``forecast_holdout_prices``, writes the ``daily_sentiment`` file, ``actual_vs_predicted``,
    ``scorecard`` and ``overall_rating``. A rerun skips completed stages.
    """
    output = JobOutput(spark, output_dir, "forecast_from_news_and_prices")
    daily_df = sentiment.by_day(inputs.load_scored_headlines(spark, data_dir))
    raw_bars_df = inputs.load_raw_bars(spark, data_dir, symbols)

    news_tables = ("news_articles", "sentiment_lexicon", "sentiment_modifiers")
    news_fingerprint = compute_files_fingerprint(
        spark, *(table_path(data_dir, name) for name in news_tables)
    )
    path = output.path("daily_sentiment")
    sentiment_csv.write_daily_sentiment(
        sentiment.as_series(daily_df), path, run=news_fingerprint
    )
    sentiment_df = sentiment_csv.read_daily_sentiment(spark, path)

    bars_fingerprint = compute_files_fingerprint(
        spark, table_path(data_dir, "daily_bars")
    )
    fingerprint = compute_fingerprint(
        news_fingerprint, bars_fingerprint, tuple(symbols)
    )
    return ForecastRun(
        output, raw_bars_df, sentiment_df, fingerprint, settings, period
    ).scorecard()


def fine_tune_stored_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = FINE_TUNING,
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Fine-tune the stored model on the training set; return train and test loss before and after.

    The new weights are saved as a version of ``model``; the original weights are unchanged. If no
    epoch lowers the training loss, no model is saved. The ``outcome`` report records whether one was.
    """
    output = JobOutput(spark, output_dir, "fine_tune_stored_model")
    base_model = inputs.load_stored_model(spark, data_dir)
    features_df = materialize(inputs.load_features(spark, data_dir, study), "features")
    segments = sequences.materialize_segments(scaling.fit_and_scale(features_df))
    with (
        sharded(segments, "train", settings) as train_data,
        sharded(segments, "test", settings) as test_data,
    ):
        result = fine_tune(train_data, base_model, settings)
        losses = [
            ("train", train_data.samples, result.loss_before, result.loss_after),
            ("test", test_data.samples, *test_data.losses(base_model, result.model)),
        ]
    if result.epochs_kept:
        store = ModelStore(spark, output.path("model"))
        store.save(
            result.model, scaling.fit_scalers(features_df), settings=asdict(settings)
        )
    outcome = [(result.epochs_kept, result.epochs_kept > 0)]
    output.report(
        "outcome",
        create_local_table(spark, outcome, "epochs_kept int, is_saved boolean"),
    )
    return create_local_table(spark, losses, _TUNING_SCHEMA)


def sentiment_ablation(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings = experiments.SHORT_TRAINING,
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Train the forecaster with and without sentiment, and evaluate both variants per symbol.

    The difference shows whether the news feed improves forecast accuracy.
    """
    features_df = evaluation.with_yardsticks(
        inputs.load_scaled_features(spark, data_dir, study)
    )
    segments = sequences.materialize_segments(features_df, carry=["baseline"])
    predictions_df = experiments.ablate_sentiment(segments, settings)
    return evaluation.errors(
        predictions_df, ["symbol", "variant"], evaluation.baseline_rmse()
    )


def tune_forecaster(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = experiments.SHORT_TRAINING,
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Run a grid search over two architectures and sequence lengths of 30 and 60.

    Validation uses the last 20% of each symbol's training samples, so the test set stays unseen.
    The model with the lowest validation loss is saved as ``model``.
    """
    train_df = sequences.filter_by_split(
        inputs.load_features(spark, data_dir, study), "train"
    )
    train_df = materialize(train_df, "train")
    # Split the training rows again to hold out the last 20% of their samples for validation.
    train_val_df = features.split_chronologically(
        scaling.fit_and_scale(train_df), warm_up=SEQUENCE_LENGTH
    )
    search = experiments.search_shapes(
        sequences.materialize_segments(train_val_df), settings=settings
    )
    if search is None:
        return create_local_table(spark, [], _SEARCH_SCHEMA)

    best_loss, best_model = search.trials[0]
    store = ModelStore(
        spark, JobOutput(spark, output_dir, "tune_forecaster").path("model")
    )
    store.save(
        best_model,
        scaling.fit_scalers(train_df),
        settings=asdict(settings),
        loss=best_loss,
    )
    trials = [
        (
            "-".join(map(str, model.architecture.lstm_units)),
            model.architecture.time_steps,
            search.fit_samples,
            search.validation_samples,
            search.baseline_loss,
            loss,
            model is best_model,
        )
        for loss, model in search.trials
    ]
    return create_local_table(spark, trials, _SEARCH_SCHEMA)


def watchlist_forecasters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = LIST_TRAINING,
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Train one model per watchlist on only its own symbols, and evaluate it per symbol.

    If set, ``study.symbols`` is used as the only watchlist. Writes ``scalers``, ``loss_history``,
    ``predictions``, ``models`` (each watchlist's tensors and one-hot symbol order) and the
    ``skipped`` report. An interrupted run resumes at its last epoch.
    """
    output = JobOutput(spark, output_dir, "watchlist_forecasters")
    predictions_df = _build_watchlist_run(
        output, data_dir, settings, study
    ).predictions()
    group_cols = ["watchlist_id", "symbol", "train_samples"]
    return evaluation.errors(predictions_df, group_cols, evaluation.baseline_rmse())


def serve_watchlist_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = LIST_TRAINING,
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Predict each symbol's test-set closes with its watchlist's saved model.

    Reuses the outputs of ``watchlist_forecasters`` under the same ``output_dir`` and trains only
    if they are missing. Writes ``actual_vs_predicted`` in addition to that job's outputs.
    """
    output = JobOutput(spark, output_dir, "serve_watchlist_models")
    run = _build_watchlist_run(output, data_dir, settings, study)
    run.chart()
    value_cols = (
        "symbol_index",
        "close_price",
        "baseline",
        "scaled_prediction",
        "prediction",
    )
    return run.predictions().select("watchlist_id", *BAR_KEY, *value_cols)


def linear_forecaster(
    spark: SparkSession, data_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Predict each test-set close by least-squares regression on the previous row's eight features.

    This baseline takes one pass over the data; a neural network must beat it to justify its cost.
    """
    return linear.forecast_next_close(
        inputs.load_scaled_features(spark, data_dir, study)
    )


def fit_smoothing_weight(
    spark: SparkSession, data_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Fit the smoothing weight that minimizes each symbol's one-step-ahead training error.

    A weight near 1 means the latest close dominates the forecast. Also reports the test error.
    """
    return smoothing.fit_smoothing_weights(
        features.filter_by_min_train_rows(inputs.load_features(spark, data_dir, study))
    )


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Run a walk-forward backtest, predicting each year with a linear model fitted on prior years.

    All symbols are split at the same calendar year boundary, which avoids look-ahead bias.
    """
    return linear.forecast_walk_forward(inputs.load_features(spark, data_dir, study))


def volatility_forecast(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    symbols: Sequence[str] = (),
    largest_move: float = volatility.MAX_ABS_RETURN,
) -> DataFrame:
    """Forecast each symbol's volatility over its next 20 returns from its historical volatility.

    Each test row also has the standard deviation of the last 20 returns and the realized
    volatility over the forecast horizon.
    """
    returns_df = inputs.bar_returns(spark, data_dir, period, symbols)
    return volatility.forecast_volatility(returns_df, largest_move=largest_move)


def _build_market_run(
    output: JobOutput, data_dir: str, settings: TrainingSettings, study: StudyConfig
) -> ForecastRun:
    spark = output.spark
    raw_bars_df = inputs.load_raw_bars(spark, data_dir, study.symbols)
    sentiment_df = inputs.load_sentiment_series(spark, data_dir, study)
    fingerprint = inputs.compute_study_fingerprint(spark, data_dir, study)
    return ForecastRun(
        output, raw_bars_df, sentiment_df, fingerprint, settings, study.period
    )


def _build_watchlist_run(
    output: JobOutput, data_dir: str, settings: TrainingSettings, study: StudyConfig
) -> WatchlistRun:
    spark = output.spark
    paths = [] if study.symbols else [table_path(data_dir, "watchlists")]
    fingerprint = inputs.compute_study_fingerprint(
        spark, data_dir, study
    ) + compute_files_fingerprint(spark, *paths)
    return WatchlistRun(
        output,
        inputs.load_watchlists(spark, data_dir, study.symbols),
        inputs.load_raw_bars(spark, data_dir, study.symbols),
        inputs.load_sentiment_series(spark, data_dir, study),
        fingerprint,
        settings,
        study.period,
    )
