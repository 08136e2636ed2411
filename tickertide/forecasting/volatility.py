"""A pooled forecast of realized volatility over the next bars.

The model is linear in trailing volatility and in mean absolute returns over several horizons
(after Corsi, "A Simple Approximate Long-Memory Model of Realized Volatility", 2009). Crashes
and bad ticks would dominate a squared loss, so the model minimizes absolute error with a few
rounds of iteratively reweighted least squares (IRLS).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, least, lit, stddev_samp

from tickertide.forecasting.linear import predict_linear, fit_least_squares
from tickertide.operators.features import split_chronologically
from tickertide.operators.sequences import filter_by_split
from tickertide.operators.windows import history, rolling, expanding_window
from tickertide.settings import BAR_KEY, TRAIN_RATIO
from tickertide.sources.storage import materialize

# A week, a month and a quarter of trading days.
_LOOKBACK_PERIODS = (5, 20, 60)
MAX_ABS_RETURN = 0.2
# Lower bound on absolute residuals, which keeps the IRLS weights finite.
_MIN_RESIDUAL = 1e-3


def forecast_volatility(
    returns_df: DataFrame,
    horizon: int = 20,
    train_ratio: float = TRAIN_RATIO,
    iterations: int = 3,
    largest_move: float = MAX_ABS_RETURN,
) -> DataFrame:
    """Return trailing, realized and predicted volatility for each test row.

    Trailing and realized volatility are the standard deviations of the last and next ``horizon``
    returns. The fit uses only rows whose whole horizon lies in the training split; if there are
    none, the forecast falls back to trailing volatility. Returns are clipped to ``largest_move``
    in the mean absolute return features, but never in the two standard deviations.
    """
    abs_return = least(F.abs("daily_return"), lit(largest_move))
    feature_exprs = {
        "trailing_vol": rolling(stddev_samp, "daily_return", horizon),
        **{
            f"move_{n}": avg(abs_return).over(history().rowsBetween(1 - n, 0))
            for n in _LOOKBACK_PERIODS
        },
        "move_ever": avg(abs_return).over(expanding_window()),
    }
    forward_vol = rolling(stddev_samp, "daily_return", horizon, offset=horizon)
    features_df = split_chronologically(returns_df, train_ratio).withColumns(
        {**feature_exprs, "realized_vol": forward_vol}
    )
    samples_df = materialize(
        features_df.dropna(subset=["trailing_vol", "realized_vol"]), "volatility"
    )

    train_df = samples_df.filter(col("row_no") + horizon <= col("train_rows"))
    features = [col(name) for name in feature_exprs]
    label = col("realized_vol")
    coefficients = [0.0, *(float(name == "trailing_vol") for name in feature_exprs)]
    for _ in range(iterations):
        residual = F.abs(label - predict_linear(features, coefficients))
        weight = 1 / greatest(residual, lit(_MIN_RESIDUAL))
        coefficients = fit_least_squares(train_df, features, label, weight=weight).get(
            (), coefficients
        )

    prediction = greatest(predict_linear(features, coefficients), lit(0.0))
    return filter_by_split(samples_df, "test").select(
        *BAR_KEY, "trailing_vol", "realized_vol", prediction.alias("predicted_vol")
    )
