"""Tests for the training jobs: holdout accuracy, saved artifacts and data leakage."""

from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests import plain
from tests.support import (
    assert_same_rows,
    create_bars_df,
    collect_column,
    create_features_df,
    generate_random_walk,
    run_reference_sql,
    load_reference_samples,
    collect_sorted_tuples,
)
from tickertide.forecasting import linear, volatility
from tickertide.forecasting.shards import TrainingSettings
from tickertide.forecasting.store import ModelStore
from tickertide.operators import returns
from tickertide.plans import forecasts, models

KEY_COLUMNS = ["symbol", "trade_date"]
ONE_EPOCH = TrainingSettings(epochs=1)


def read_saved_tensors(spark, output_dir):
    version = ModelStore(spark, f"{output_dir}/model").versions.current()
    return plain.read_tensors(f"{version.path}/network_weights.parquet")


def test_training_beats_baseline_and_saved_model_reproduces_results(
    spark, tiny, tmp_path
):
    rows, x = load_reference_samples(tiny)
    is_test = (rows.split == "test").to_numpy()
    history = (
        models.train_forecaster(spark, tiny, str(tmp_path)).orderBy("epoch").toPandas()
    )
    assert history.epoch.tolist() == list(range(1, 31))
    assert {*zip(history.train_samples, history.test_samples)} == {
        (sum(~is_test), sum(is_test))
    }
    assert history.loss.iloc[-1] < min(history.loss[0], rows.y[~is_test].var(ddof=0))

    holdout_rows = rows[is_test]
    outputs = plain.compute_network_outputs(
        read_saved_tensors(spark, tmp_path), x[is_test]
    )
    assert history.val_loss.iloc[-1] == pytest.approx(
        np.mean((outputs - holdout_rows.y) ** 2)
    )
    scalers = ModelStore(spark, f"{tmp_path}/model").scalers()
    assert_same_rows(
        scalers.drop("last_train_date"), run_reference_sql(tiny, "fit_scalers")
    )

    actual = (
        models.forecast_holdout_prices(spark, tiny, str(tmp_path))
        .orderBy(*KEY_COLUMNS)
        .toPandas()
    )
    expected_prices = outputs * holdout_rows.close_range + holdout_rows.close_min
    np.testing.assert_allclose(actual.prediction, expected_prices)
    np.testing.assert_allclose(actual.baseline, holdout_rows.baseline)
    baseline_errors = (
        holdout_rows.baseline - holdout_rows.close_price
    ) / holdout_rows.close_range
    assert history.val_loss.iloc[-1] < np.mean(baseline_errors**2)

    predictions_df = forecasts.stored_model_predictions(
        spark, tiny, model_dir=f"{tmp_path}/model"
    )
    np.testing.assert_allclose(
        collect_column(predictions_df, "prediction"), actual.prediction
    )


def test_changed_settings_do_not_resume_previous_run(spark, tiny, tmp_path):
    for epochs in (1, 2):
        history = models.train_forecaster(
            spark, tiny, str(tmp_path), TrainingSettings(epochs)
        )
        assert history.count() == epochs


def test_fine_tuning_lowers_train_loss_and_saves_weights(spark, tiny, tmp_path):
    rows, x = load_reference_samples(tiny)
    actual = (
        models.fine_tune_stored_model(spark, tiny, str(tmp_path))
        .orderBy("split")
        .toPandas()
    )
    weights = {
        "loss_before": plain.read_tensors(f"{tiny}/network_weights.parquet"),
        "loss_after": read_saved_tensors(spark, tmp_path),
    }
    for loss_column, tensors in weights.items():
        squared_errors = (plain.compute_network_outputs(tensors, x) - rows.y) ** 2
        np.testing.assert_allclose(
            actual[loss_column], squared_errors.groupby(rows.split).mean()
        )
    assert actual.loss_after[1] < actual.loss_before[1]


def test_both_ablation_variants_beat_baseline(spark, small):
    actual = models.sentiment_ablation(spark, small).toPandas()
    win_rates = (actual.rmse < actual.baseline_rmse).groupby(actual.variant).mean()
    assert (
        list(win_rates.index) == ["with_sentiment", "without_sentiment"]
        and (win_rates >= 0.5).all()
    )
    assert (
        actual.test_rows.sum()
        == 2 * run_reference_sql(small, "holdout_sequences").num_rows
    )


def test_hyperparameter_search_validates_on_end_of_train_set(spark, tiny, tmp_path):
    rows, x = load_reference_samples(tiny)
    train_rows = rows[rows.split == "train"]
    by_symbol = train_rows.groupby("symbol").y
    validation_rows = train_rows[
        by_symbol.cumcount() >= (4 * by_symbol.transform("size") + 4) // 5
    ]
    fit_rows = train_rows.drop(validation_rows.index)

    trials_df = models.tune_forecaster(spark, tiny, str(tmp_path))
    assert collect_sorted_tuples(trials_df, "layers", "time_steps") == [
        (layers, steps) for layers in ("50-50-50", "64-32") for steps in (30, 60)
    ]
    (best,) = trials_df.filter("is_best").collect()
    assert (best.fit_samples, best.validation_samples) == (
        len(fit_rows),
        len(validation_rows),
    )
    assert best.baseline_loss == pytest.approx(
        np.mean((validation_rows.y - fit_rows.y.mean()) ** 2)
    )
    assert (
        best.val_loss
        == collect_sorted_tuples(trials_df, "val_loss")[0][0]
        < best.baseline_loss
    )
    inputs = x[validation_rows.index, -best.time_steps :]
    outputs = plain.compute_network_outputs(read_saved_tensors(spark, tmp_path), inputs)
    assert best.val_loss == pytest.approx(np.mean((outputs - validation_rows.y) ** 2))


def test_linear_forecaster_matches_least_squares_fit(spark, odd):
    rows, x = load_reference_samples(odd)
    design_matrix = np.c_[np.ones(len(x)), x[:, -1]]
    is_test = (rows.split == "test").to_numpy()
    coefficients = np.linalg.lstsq(design_matrix[~is_test], rows.y[~is_test])[0]
    expected = (design_matrix @ coefficients * rows.close_range + rows.close_min)[
        is_test
    ]
    actual = models.linear_forecaster(spark, odd).orderBy(*KEY_COLUMNS).toPandas()
    np.testing.assert_allclose(actual.prediction, expected, rtol=1e-7)


def test_rank_deficient_fit_returns_minimum_norm_solution(spark):
    x = col("id") / 7
    fit = linear.fit_least_squares(
        spark.range(50), [x, x, lit(1.0), lit(0.0)], 4 * x + 6
    )
    assert fit[()] == pytest.approx([3, 2, 2, 3, 0])


def test_smoothing_weights_match_or_beat_grid_search(spark, odd):
    rows = run_reference_sql(odd, "feature_table").to_pandas().sort_values(KEY_COLUMNS)
    train_counts = (rows.split == "train").groupby(rows.symbol).sum()
    fits = models.fit_smoothing_weight(spark, odd).collect()
    assert {fit.symbol: fit.train_rows for fit in fits} == train_counts[
        train_counts >= 60
    ].to_dict()
    for fit in fits:
        closes = rows.close_price[rows.symbol == fit.symbol].to_numpy()
        split_errors = np.split(
            plain.compute_smoothing_errors(closes, fit.alpha), [fit.train_rows - 1]
        )
        assert 0.01 <= fit.alpha <= 1 and fit.test_rows == len(split_errors[1])
        expected = [np.sqrt(np.mean(errors**2)) for errors in split_errors]
        assert [fit.train_rmse, fit.test_rmse] == pytest.approx(expected)
        grid_errors = plain.compute_smoothing_errors(
            closes[: fit.train_rows], np.linspace(0.01, 1, 5000)
        )
        assert fit.train_rmse <= np.sqrt(np.mean(grid_errors**2, axis=0)).min() * (
            1 + 1e-6
        )


def test_backtest_covers_all_rows_with_enough_history_and_beats_baseline(spark, small):
    rows = (
        run_reference_sql(small, "feature_table").to_pandas().sort_values(KEY_COLUMNS)
    )
    rows["year"] = [day.year for day in rows.trade_date]
    yearly_totals = rows.groupby(["symbol", "year"]).close_price.agg(
        rows="size", total="sum"
    )
    prior_totals = (
        (yearly_totals.groupby("symbol").cumsum() - yearly_totals)
        .query("rows >= 61")
        .reset_index()
    )
    expected = rows.merge(prior_totals)

    actual = models.walk_forward_backtest(spark, small).orderBy(*KEY_COLUMNS).toPandas()
    assert (
        actual[[*KEY_COLUMNS, "fold_year"]].values.tolist()
        == expected[[*KEY_COLUMNS, "year"]].values.tolist()
    )
    np.testing.assert_allclose(actual.baseline, expected.total / expected.rows)
    errors = (
        actual[["prediction", "baseline"]]
        .div(actual.close_price, axis=0)
        .sub(1)
        .abs()
        .median()
    )
    assert errors.prediction < errors.baseline / 5


def test_backtest_has_no_lookahead_bias(spark):
    features_df = create_features_df(
        spark, A=generate_random_walk(0, 1000), B=generate_random_walk(1, 1000)
    )
    cutoff = lit(date(2021, 3, 1))
    # B stops trading before the cutoff; whether it resumes must not affect the forecasts either.
    features_df = features_df.filter(
        "symbol = 'A' OR trade_date NOT BETWEEN '2020-11-01' AND '2021-06-01'"
    )
    perturbed_close = when(col("trade_date") < cutoff, 1).otherwise(3) * col(
        "close_price"
    )
    perturbed_df = features_df.filter(col("trade_date") <= cutoff).withColumn(
        "close_price", perturbed_close
    )
    results = (
        linear.forecast_walk_forward(df).drop("close_price")
        for df in (features_df, perturbed_df)
    )
    assert_same_rows(
        *(result_df.filter(col("trade_date") <= cutoff) for result_df in results)
    )


def test_volatility_forecast_beats_trailing_volatility(spark, small):
    rows = run_reference_sql(small, "bar_returns").to_pandas().sort_values(KEY_COLUMNS)
    returns_by_symbol = rows.groupby("symbol").daily_return
    rows["trailing"] = returns_by_symbol.transform(
        lambda values: values.rolling(20).std()
    )
    rows["realized"] = rows.groupby("symbol").trailing.shift(-20)
    expected = rows[
        returns_by_symbol.cumcount()
        >= (4 * returns_by_symbol.transform("size") + 4) // 5
    ].dropna()

    actual = models.volatility_forecast(spark, small).orderBy(*KEY_COLUMNS).toPandas()
    np.testing.assert_allclose(actual.trailing_vol, expected.trailing, atol=1e-7)
    np.testing.assert_allclose(actual.realized_vol, expected.realized, atol=1e-7)
    errors = (
        actual[["predicted_vol", "trailing_vol"]]
        .sub(actual.realized_vol, axis=0)
        .abs()
        .mean()
    )
    assert (
        errors.predicted_vol < errors.trailing_vol and actual.predicted_vol.min() >= 0
    )


def test_volatility_forecast_has_no_lookahead_bias(spark):
    def get_first_forecast(closes):
        forecast_df = volatility.forecast_volatility(
            returns.bar_returns(create_bars_df(spark, A=closes))
        )
        return forecast_df.orderBy("trade_date").first()

    closes = generate_random_walk(0, 501)
    original = get_first_forecast(closes)
    perturbed = get_first_forecast(closes[:402] + [10.0, 90.0, 40.0] * 33)
    assert perturbed.realized_vol > original.realized_vol
    assert (
        perturbed.predicted_vol
        == pytest.approx(original.predicted_vol)
        != original.trailing_vol
    )


def test_volatility_model_is_fitted_on_short_history(spark):
    returns_df = returns.bar_returns(
        create_bars_df(spark, A=generate_random_walk(0, 150))
    )
    actual = volatility.forecast_volatility(returns_df).collect()
    assert actual and all(
        row.predicted_vol != pytest.approx(row.trailing_vol) for row in actual
    )
