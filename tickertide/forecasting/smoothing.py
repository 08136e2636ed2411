"""Exponential smoothing with a smoothing factor fitted per symbol.

Window functions cannot evaluate a recurrence for hundreds of candidate factors, so each
symbol's closes (at most one per calendar day) are processed with NumPy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickertide.operators.distribution import estimate_task_count

MIN_ALPHA = 0.01
_GRID_POINTS = 256
_SCHEMA = (
    "symbol string, train_rows bigint, test_rows bigint, "
    "alpha double, train_rmse double, test_rmse double"
)


def fit_smoothing_weights(rows: DataFrame) -> DataFrame:
    """Find the ``alpha`` that minimizes each symbol's one-step-ahead training error.

    Expects feature rows with a train/test split. The error can have several local minima, so a
    grid search covers 0.01 to 1 in steps of two percent, then refines around the best value.
    """
    closes_df = rows.filter("train_rows > 1").select(
        "symbol", "row_no", "train_rows", "close_price"
    )
    partitioned_df = closes_df.repartition(estimate_task_count(rows), "symbol")
    return partitioned_df.groupBy("symbol").applyInArrow(_fit_symbol, _SCHEMA)


def _fit_symbol(rows: pa.Table) -> pa.Table:
    closes = rows.sort_by("row_no")["close_price"].to_numpy()
    train_size = rows["train_rows"][0].as_py()
    low, high = MIN_ALPHA, 1.0
    for _ in ("coarse", "fine"):
        alphas = np.geomspace(low, high, _GRID_POINTS).clip(low, high)
        train_rmse, levels = _evaluate_smoothing(
            closes[1:train_size], alphas, closes[0]
        )
        best = int(train_rmse.argmin())
        low = alphas[max(best - 1, 0)]
        high = alphas[min(best + 1, _GRID_POINTS - 1)]
    test_closes = closes[train_size:]
    test_rmse = (
        _evaluate_smoothing(test_closes, alphas[best], levels[best])[0]
        if len(test_closes)
        else None
    )
    return pa.table(
        {
            "symbol": rows["symbol"][:1],
            "train_rows": [train_size],
            "test_rows": [len(test_closes)],
            "alpha": [alphas[best]],
            "train_rmse": [train_rmse[best]],
            "test_rmse": pa.array([test_rmse], pa.float64()),
        }
    )


def _evaluate_smoothing(
    closes: np.ndarray, alphas: np.ndarray, level: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the one-step-ahead RMSE and the final level, vectorized over ``alphas``."""
    squared_error = 0.0
    for close in closes:
        error = close - level
        squared_error += error * error
        level = level + alphas * error
    return np.sqrt(squared_error / len(closes)), level
