"""Linear next-close models, fitted in closed form with a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, expr, lit, sequence

from tickertide.operators.features import filter_by_min_train_rows
from tickertide.operators.scaling import min_max_scale, unscale_close
from tickertide.operators.sequences import filter_by_split
from tickertide.operators.windows import lag_by_symbol
from tickertide.settings import BAR_KEY, FEATURES, SEQUENCE_LENGTH
from tickertide.sources.storage import materialize
from tickertide.sources.tables import create_local_table

# Singular values of the normal equations below this fraction of the largest are treated as noise.
_RANK_TOLERANCE = 1e-13


def fit_least_squares(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    by: Sequence[str] = (),
    weight: Column | None = None,
) -> dict[tuple, list[float]]:
    """Return the least-squares intercept and coefficients for each of a small number of groups.

    Spark sums the pairwise products of all terms, so only one small matrix per group is collected.
    Rank-deficient systems get the minimum-norm solution. Empty groups are omitted from the
    result; without ``by`` the only key is ``()``.
    """
    terms = [lit(1.0), *features, label]
    terms_df = df.select(
        *by,
        (lit(1.0) if weight is None else weight).alias("weight"),
        *(term.alias(f"term_{index}") for index, term in enumerate(terms)),
    )
    upper = np.triu_indices(len(terms))
    products = (expr(f"sum(weight * term_{i} * term_{j})") for i, j in zip(*upper))
    fits = {}
    for *key, count, sums in (
        terms_df.groupBy(*by).agg(F.count("*"), array(*products)).collect()
    ):
        if count:
            moments = np.empty((len(terms), len(terms)))
            moments[upper] = moments.T[upper] = sums
            solution = np.linalg.lstsq(
                moments[:-1, :-1], moments[:-1, -1], _RANK_TOLERANCE
            )[0]
            fits[tuple(key)] = solution.tolist()
    return fits


def predict_linear(
    features: Sequence[Column], coefficients: Column | Sequence[float]
) -> Column:
    """Return a linear model's prediction, using the first coefficient as the intercept."""
    return sum(
        (term * coefficients[i] for i, term in enumerate(features, 1)), coefficients[0]
    )


def forecast_next_close(
    scaled_df: DataFrame, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Fit on the last time step of the LSTM's training samples and predict its test samples."""
    lagged_df = filter_by_min_train_rows(scaled_df, sequence_length).withColumn(
        "newest", lag_by_symbol("features")
    )
    samples_df = materialize(
        lagged_df.filter(col("row_no") > sequence_length).select(
            *BAR_KEY, "split", "close_price", "close_min", "close_range", "newest"
        ),
        "linear-samples",
    )
    features = _unpack_features("newest")
    fit = fit_least_squares(
        filter_by_split(samples_df, "train"), features, _scale_close("close_price")
    )
    scaled_prediction = predict_linear(
        features, fit.get((), [0.0] * (len(features) + 1))
    )
    predictions_df = filter_by_split(samples_df, "test").select(
        *BAR_KEY, "close_price", unscale_close(scaled_prediction).alias("prediction")
    )
    return predictions_df if fit else predictions_df.limit(0)


def forecast_walk_forward(
    df: DataFrame, min_rows: int = SEQUENCE_LENGTH + 1
) -> DataFrame:
    """Predict each year's closes with scalers and a pooled model fitted on earlier years only.

    A symbol is included in a fold once it has ``min_rows`` earlier rows. Delisted symbols stay in
    later training sets to avoid survivorship bias. All folds are fitted in one pass: each row is
    joined to the scaler of every later year and aggregated immediately.
    """
    # Pair each target close with the previous row's features.
    lagged_df = df.select(
        *BAR_KEY,
        F.year("trade_date").alias("year"),
        *(col(name).alias(f"own_{name}") for name in FEATURES),
        *(lag_by_symbol(name).alias(name) for name in FEATURES),
    )
    lagged_df = materialize(lagged_df, "backtest-rows")
    scalers_df = materialize(
        _fit_yearly_scalers(lagged_df, min_rows), "backtest-scalers"
    )
    scaled_df = min_max_scale(
        lagged_df.dropna(subset=["close_price"]).join(scalers_df, "symbol")
    )

    features = _unpack_features("features")
    label = _scale_close("own_close_price")
    train_df = scaled_df.filter(col("year") < col("fold_year"))
    fits = fit_least_squares(train_df, features, label, by=["fold_year"])
    # One row per calendar year, so it is safe to broadcast.
    models_df = create_local_table(
        df.sparkSession,
        [(year, coefficients) for (year,), coefficients in fits.items()],
        "fold_year int, coefficients array<double>",
    )
    return (
        scaled_df.filter(col("year") == col("fold_year"))
        .join(broadcast(models_df), "fold_year")
        .select(
            *BAR_KEY,
            "fold_year",
            col("own_close_price").alias("close_price"),
            "baseline",
            unscale_close(predict_linear(features, col("coefficients"))).alias(
                "prediction"
            ),
        )
    )


def _fit_yearly_scalers(lagged_df: DataFrame, min_rows: int) -> DataFrame:
    """Compute feature min/max and mean close over all prior years, per symbol and ``fold_year``."""
    agg_funcs = {"low": F.min, "high": F.max}
    bounds = [
        (name, f"{name}_{suffix}", agg)
        for name in FEATURES
        for suffix, agg in agg_funcs.items()
    ]
    yearly_df = lagged_df.groupBy("symbol", "year").agg(
        F.count("*").alias("rows"),
        F.sum("own_close_price").alias("close_sum"),
        *(agg(f"own_{name}").alias(bound_col) for name, bound_col, agg in bounds),
    )
    last_year = lagged_df.agg(F.max("year")).scalar()
    return (
        yearly_df.withColumn("years", sequence("year", last_year))
        .withColumn("fold_year", explode("years"))
        .filter(col("year") < col("fold_year"))
        .groupBy("symbol", "fold_year")
        .agg(
            F.sum("rows").alias("earlier_rows"),
            (F.sum("close_sum") / F.sum("rows")).alias("baseline"),
            *(agg(bound_col).alias(bound_col) for _, bound_col, agg in bounds),
        )
        .filter(col("earlier_rows") >= min_rows)
    )


def _unpack_features(array_col: str) -> list[Column]:
    return [col(array_col)[index] for index in range(len(FEATURES))]


def _scale_close(close_col: str) -> Column:
    return (col(close_col) - col("close_min")) / col("close_range")
