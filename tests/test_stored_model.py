"""Tests for stored-model queries against a reference forward pass over samples built in SQL."""

from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from tests import plain
from tests.support import (
    assert_same_rows,
    day,
    run_reference_sql,
    load_reference_samples,
    open_output_table,
)
from tickertide.plans import forecasts

KEY_COLUMNS = ["symbol", "trade_date"]


@pytest.fixture(scope="module")
def tensors(odd):
    return plain.read_tensors(f"{odd}/network_weights.parquet")


@pytest.fixture(scope="module")
def samples(odd, tensors):
    rows, x = load_reference_samples(odd)
    rows["output"] = plain.compute_network_outputs(tensors, x)
    return rows.assign(prediction=rows.output * rows.close_range + rows.close_min)


@pytest.fixture(scope="module")
def holdout(samples):
    return samples[samples.split == "test"]


@pytest.fixture(scope="module")
def outlook(odd, tensors, holdout):
    """Return the expected recursive forecast for ten steps past each symbol's last row."""
    scaled = (
        run_reference_sql(odd, "scaled_features").to_pandas().sort_values(KEY_COLUMNS)
    )
    rows = []
    for last_row in holdout.groupby("symbol").tail(1).itertuples():
        window = scaled[scaled.symbol == last_row.symbol].iloc[-60:, 3:].to_numpy()
        for step in range(1, 11):
            (output,) = plain.compute_network_outputs(tensors, window[None])
            window = np.vstack([window[1:], [output, *window[-1, 1:]]])
            price = output * last_row.close_range + last_row.close_min
            rows.append(
                (
                    last_row.symbol,
                    step,
                    last_row.trade_date,
                    last_row.close_price,
                    price,
                )
            )
    return pd.DataFrame(
        rows, columns=["symbol", "step", "as_of_date", "close_price", "prediction"]
    )


def assert_matches(actual, expected):
    actual = actual.toArrow()
    assert_same_rows(
        actual, pa.Table.from_pandas(expected, actual.schema, preserve_index=False)
    )


def compute_error_metrics(rows, prediction_column):
    errors = (rows.close_price - rows[prediction_column]).groupby(rows.symbol)
    rmse = errors.apply(lambda values: np.sqrt(np.mean(values**2)))
    r2 = 1 - rmse**2 / rows.groupby("symbol").close_price.var(ddof=0)
    mae = errors.apply(lambda values: values.abs().mean())
    return pd.DataFrame(
        {"test_rows": errors.size(), "mae": mae, "rmse": rmse, "r2": r2}
    )


def test_predictions_match_reference(spark, odd, holdout):
    assert_matches(forecasts.stored_model_predictions(spark, odd), holdout)


def test_sample_network_predictions_match_reference(spark, tiny):
    rows, x = load_reference_samples(tiny)
    outputs = plain.compute_network_outputs(
        plain.read_tensors(f"{tiny}/network_weights.parquet"), x
    )
    rows["prediction"] = outputs * rows.close_range + rows.close_min
    assert_matches(
        forecasts.stored_model_predictions(spark, tiny), rows[rows.split == "test"]
    )


def test_loss_matches_reference(spark, odd, samples):
    squared_errors = ((samples.output - samples.y) ** 2).groupby(samples.split)
    expected = squared_errors.agg(samples="size", loss="mean").reset_index()
    assert_matches(forecasts.stored_model_loss(spark, odd), expected)


def test_actual_vs_predicted_matches_reference(spark, odd, holdout):
    rows = run_reference_sql(odd, "feature_table").to_pandas()
    expected = rows[rows.symbol.isin(holdout.symbol)].merge(
        holdout[[*KEY_COLUMNS, "prediction"]], "left"
    )
    assert_matches(forecasts.actual_vs_predicted(spark, odd), expected)


def test_scorecard_matches_reference(spark, odd, holdout):
    expected = compute_error_metrics(holdout, "prediction")
    expected["sentiment_std"] = holdout.groupby("symbol").sentiment.std()
    scorecard_df = forecasts.stored_model_scorecard(spark, odd).select(
        "symbol", *expected.columns
    )
    assert_matches(scorecard_df, expected.reset_index())


def test_baseline_comparison_matches_reference(spark, odd, holdout):
    rows = run_reference_sql(odd, "feature_table").to_pandas().sort_values(KEY_COLUMNS)
    closes = rows.groupby("symbol").close_price
    rows["last_close"] = closes.shift()
    rows["moving_average"] = closes.transform(
        lambda values: values.shift().rolling(20).mean()
    )
    rows = rows.merge(holdout[KEY_COLUMNS].assign(stored_network=holdout.prediction))
    models = ("stored_network", "moving_average", "last_close")
    expected = pd.concat(
        {model: compute_error_metrics(rows, model) for model in models}, names=["model"]
    )
    expected["rmse_ratio"] = expected.rmse / expected.rmse["last_close"]
    assert_matches(forecasts.compare_forecasters(spark, odd), expected.reset_index())


def test_multi_step_forecast_matches_reference(spark, odd, outlook):
    assert_matches(forecasts.multi_step_forecast(spark, odd), outlook)


def test_trading_returns_match_reference(spark, odd, holdout):
    rows = run_reference_sql(odd, "feature_table").to_pandas().sort_values(KEY_COLUMNS)
    rows["before"] = rows.groupby("symbol").close_price.shift()
    rows = rows.merge(holdout[[*KEY_COLUMNS, "prediction"]]).query(
        "close_price > 0 and before > 0"
    )

    def compute_trading_metrics(symbol, bars):
        daily_return = bars.close_price / bars.before - 1
        is_long = bars.prediction > bars.before
        equity = (1 + daily_return * is_long).cumprod()
        drawdown = 1 - equity / equity.cummax().clip(lower=1)
        returns = equity.iloc[-1] - 1, (1 + daily_return).prod() - 1
        return (
            symbol,
            len(bars),
            is_long.sum(),
            (is_long == (daily_return > 0)).mean(),
            *returns,
            drawdown.max(),
        )

    actual = forecasts.forecast_trading_returns(spark, odd)
    expected = [compute_trading_metrics(*group) for group in rows.groupby("symbol")]
    assert_matches(actual, pd.DataFrame(expected, columns=actual.columns))
