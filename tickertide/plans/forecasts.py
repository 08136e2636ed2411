"""Baseline and pretrained-model forecasts, and reports on their accuracy.

By default, the stored model is loaded from the ``network_weights`` table. Set ``model_dir`` to
a training job's ``model`` directory to use that job's model and scalers instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertide.forecasting import inference
from tickertide.forecasting.network import Model
from tickertide.operators import evaluation, features, portfolios, sequences
from tickertide.plans import inputs
from tickertide.settings import BAR_KEY, StudyConfig
from tickertide.sources.outputs import JobOutput

_FORECAST_COLUMNS = (*BAR_KEY, "close_price", "prediction")
_SCORECARD_COLUMNS = (
    "symbol",
    "test_rows",
    "scored_rows",
    "mae",
    "rmse",
    "r2",
    "quality",
    "sentiment_mean",
    "sentiment_std",
)


def moving_average_forecast(
    spark: SparkSession, data_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Forecast each test close as the mean of the previous 20 closes, as a baseline for models."""
    forecast_df = _build_moving_average_forecast(spark, data_dir, study)
    return sequences.filter_by_split(forecast_df, "test").select(*_FORECAST_COLUMNS)


def forecast_scorecard(
    spark: SparkSession, data_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Evaluate the moving-average forecast for each symbol using MAE, RMSE and R squared.

    Errors are in price units. Sentiment statistics for the test days are included for context.
    """
    test_df = sequences.filter_by_split(
        _build_moving_average_forecast(spark, data_dir, study), "test"
    )
    return evaluation.scorecard(test_df).select(*_SCORECARD_COLUMNS)


def overall_rating(
    spark: SparkSession, data_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Aggregate the moving-average scorecard into one rating, weighting all symbols equally."""
    return evaluation.overall_rating(forecast_scorecard(spark, data_dir, study))


def forecast_intervals(
    spark: SparkSession, data_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Add 90% prediction intervals, calibrated on training data, to the moving-average forecasts.

    ``is_covered`` indicates whether the actual close falls within the interval.
    """
    intervals_df = evaluation.with_intervals(
        _build_moving_average_forecast(spark, data_dir, study)
    )
    return intervals_df.select(
        *_FORECAST_COLUMNS, "lower_bound", "upper_bound", "is_covered"
    )


def stored_model_predictions(
    spark: SparkSession,
    data_dir: str,
    model_dir: str = "",
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Forecast every test close with the stored model, in price units."""
    scaled_df, model = _load_serving_inputs(spark, data_dir, model_dir, study)
    return inference.predict_holdout(scaled_df, model).select(*_FORECAST_COLUMNS)


def stored_model_loss(
    spark: SparkSession,
    data_dir: str,
    model_dir: str = "",
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Compute the stored model's mean squared error, in scaled units, on both splits.

    A test loss far above the training loss indicates that the model needs retraining.
    """
    scaled_df, model = _load_serving_inputs(spark, data_dir, model_dir, study)
    segments = sequences.to_segments(scaled_df, model.architecture.time_steps)
    return inference.compute_loss_by_split(segments, model)


def stored_model_scorecard(
    spark: SparkSession,
    data_dir: str,
    model_dir: str = "",
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Evaluate the stored model for each symbol to check that it is still suitable for serving."""
    scaled_df, model = _load_serving_inputs(spark, data_dir, model_dir, study)
    predictions_df = inference.predict_holdout(scaled_df, model, ["sentiment"])
    return evaluation.scorecard(predictions_df).select(*_SCORECARD_COLUMNS)


def actual_vs_predicted(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str = "",
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Write each symbol's actual and predicted closes for plotting.

    Training rows have no prediction. Writes ``actual_vs_predicted``, sorted by symbol and date.
    """
    scaled_df, model = _load_serving_inputs(spark, data_dir, model_dir, study)
    chart_df = evaluation.chart_rows(
        scaled_df, inference.predict_holdout(scaled_df, model)
    )
    return JobOutput(spark, output_dir, "actual_vs_predicted").publish(
        "actual_vs_predicted", chart_df
    )


def compare_forecasters(
    spark: SparkSession,
    data_dir: str,
    model_dir: str = "",
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Compare the stored model with the moving-average and last-close baselines per symbol.

    All three are evaluated on the same rows. An ``rmse_ratio`` below 1 means the forecaster
    outperforms the last-close baseline.
    """
    scaled_df, model = _load_serving_inputs(spark, data_dir, model_dir, study)
    baseline_cols = ["moving_average", "last_close"]
    predictions_df = inference.predict_holdout(
        evaluation.with_yardsticks(scaled_df), model, baseline_cols
    )
    forecast_df = predictions_df.withColumnRenamed("prediction", "stored_network")
    return evaluation.compare(
        forecast_df, ["stored_network", *baseline_cols], yardstick="last_close"
    )


def forecast_trading_returns(
    spark: SparkSession,
    data_dir: str,
    model_dir: str = "",
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Backtest holding each symbol on the test days for which the model predicts a price increase.

    Transaction costs are ignored. ``buy_hold_return`` is the return from holding on every test day.
    """
    scaled_df, model = _load_serving_inputs(spark, data_dir, model_dir, study)
    predictions_df = inference.predict_holdout(
        evaluation.with_yardsticks(scaled_df), model, ["last_close"]
    )
    return portfolios.trading_outcome(predictions_df)


def multi_step_forecast(
    spark: SparkSession,
    data_dir: str,
    model_dir: str = "",
    horizon: int = 10,
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Recursively forecast the next ``horizon`` closes after each symbol's last row."""
    return inference.forecast_recursively(
        *_load_serving_inputs(spark, data_dir, model_dir, study), horizon
    )


def _load_serving_inputs(
    spark: SparkSession, data_dir: str, model_dir: str, study: StudyConfig
) -> tuple[DataFrame, Model]:
    """Load the scaled features of symbols with enough training rows, and the stored model."""
    model = inputs.load_stored_model(spark, data_dir, model_dir)
    scaled_df = inputs.load_scaled_features(spark, data_dir, study, model_dir)
    return (
        features.filter_by_min_train_rows(scaled_df, model.architecture.time_steps),
        model,
    )


def _build_moving_average_forecast(
    spark: SparkSession, data_dir: str, study: StudyConfig
) -> DataFrame:
    baselines_df = evaluation.with_yardsticks(
        inputs.load_features(spark, data_dir, study)
    )
    return baselines_df.withColumnRenamed("moving_average", "prediction")
