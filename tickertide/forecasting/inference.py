"""Batch inference on segments. Weights are sent to the tasks; samples stay on the executors."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lag,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from tickertide.forecasting.network import Model, Network
from tickertide.forecasting.shards import INFERENCE_BATCH_SIZE, predict_shard
from tickertide.operators.distribution import estimate_task_count, top_n_per_group
from tickertide.operators.scaling import unscale_close
from tickertide.operators.sequences import (
    TARGET_COLUMNS,
    repartition_segments,
    fill_missing_splits,
    filter_by_split,
    to_segments,
)
from tickertide.operators.windows import lead_by_symbol, history, unbounded_window


def predict_segment_outputs(model: Model) -> Column:
    """Return an array column with one network output for each sample in a segment."""
    model.architecture.require_broadcastable()

    @arrow_udf("array<double>")
    def network_outputs(steps: pa.Array, sample_counts: pa.Array) -> pa.Array:
        return predict_shard(
            pa.table({"steps": steps, "samples": sample_counts}), model
        )

    return network_outputs("steps", "samples")


def predict(segments_df: DataFrame, model: Model) -> DataFrame:
    """Return one row per sample with target columns, ``scaled_prediction`` and ``prediction``."""
    return unpack_predictions(
        repartition_segments(segments_df).withColumn(
            "outputs", predict_segment_outputs(model)
        ),
        "symbol",
    )


def predict_holdout(
    scaled_df: DataFrame, model: Model, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Run ``predict`` on the test split of ``scaled_df``, keeping ``passthrough_columns``."""
    segments_df = to_segments(
        scaled_df, model.architecture.time_steps, passthrough_columns
    )
    return predict(filter_by_split(segments_df, "test"), model)


def predict_next(scaled_df: DataFrame, model: Model, start_date: date) -> DataFrame:
    """Forecast the next close for each row on or after ``start_date`` with a full input window.

    Each row's target is shifted to the following row, and a placeholder row is appended per
    symbol to hold the last one, so the standard segmentation logic can be reused.
    """
    time_steps = model.architecture.time_steps
    is_last = lead_by_symbol("trade_date").isNull()
    numbered_df = scaled_df.select(
        "symbol",
        "features",
        *TARGET_COLUMNS,
        row_number().over(history()).alias("number"),
        count_if(col("trade_date") < start_date)
        .over(unbounded_window())
        .alias("earlier"),
        sequence(lit(0), is_last.cast("int")).alias("stand_ins"),
    ).withColumn("stand_in", explode("stand_ins"))

    symbol_window = Window.partitionBy("symbol").orderBy("trade_date", "stand_in")
    shifted_columns = {
        "row_no": col("number") + col("stand_in"),
        "train_rows": greatest(col("earlier") + 1, lit(time_steps)),
        "next_close": when(col("stand_in") == 0, col("close_price")),
        "as_of": lag(struct("trade_date", "close_price")).over(symbol_window),
    }
    return predict_holdout(
        numbered_df.withColumns(shifted_columns), model, ["as_of", "next_close"]
    ).select(
        "symbol",
        col("as_of.trade_date").alias("as_of_date"),
        "as_of.close_price",
        "prediction",
        "next_close",
    )


def unpack_predictions(scored_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode segment ``outputs`` to one row per sample, unscaled to a price by its own scaler."""
    return (
        scored_df.select(*passthrough_columns, inline(arrays_zip("targets", "outputs")))
        .select(
            *passthrough_columns, "targets.*", col("outputs").alias("scaled_prediction")
        )
        .withColumn("prediction", unscale_close(col("scaled_prediction")))
    )


def mean_squared_error(outputs_column: str = "outputs") -> Column:
    """Return an aggregate for the MSE of ``outputs_column`` across segments, in scaled units."""
    label_steps = F.slice("steps", -col("samples"), col("samples"))
    errors = zip_with(
        label_steps, outputs_column, lambda step, output: step[0] - output
    )
    squared_error_sum = aggregate(
        errors, lit(0.0), lambda acc, error: acc + error * error
    )
    return (F.sum(squared_error_sum) / F.sum("samples")).alias("loss")


def compute_loss_by_split(segments_df: DataFrame, model: Model) -> DataFrame:
    """Return the number of ``samples`` and the model's ``loss`` for the train and test splits."""
    loss_df = (
        repartition_segments(segments_df)
        .withColumn("outputs", predict_segment_outputs(model))
        .groupBy("split")
        .agg(F.sum("samples").alias("samples"), mean_squared_error())
    )
    return fill_missing_splits(loss_df, counts=["samples"])


def forecast_recursively(
    scaled_df: DataFrame, model: Model, horizon: int = 10
) -> DataFrame:
    """Forecast ``horizon`` closes past each symbol's last row by feeding predictions back in.

    Each step drops the oldest row and appends a copy of the latest row with the predicted close;
    the other features keep their last observed values.
    """
    architecture = model.architecture
    architecture.require_broadcastable()

    @arrow_udf("array<double>")
    def future_outputs(steps: pa.Array) -> pa.Array:
        values = np.asarray(pc.list_flatten(steps, recursive=True))
        windows = values.reshape(len(steps), architecture.time_steps, -1)
        sequences = np.pad(
            windows[..., : architecture.inputs], ((0, 0), (0, horizon), (0, 0)), "edge"
        )
        network = Network(architecture, model.weights)
        for batch_start in range(0, len(sequences), INFERENCE_BATCH_SIZE):
            batch = sequences[batch_start : batch_start + INFERENCE_BATCH_SIZE]
            for end in range(architecture.time_steps, sequences.shape[1]):
                batch[:, end, 0] = network.predict(
                    batch[:, end - architecture.time_steps : end]
                )
        return pa.array(list(sequences[:, -horizon:, 0]), pa.list_(pa.float64()))

    latest_df = top_n_per_group(
        scaled_df, ["symbol"], [desc("trade_date")], architecture.time_steps
    )
    return (
        latest_df.groupBy("symbol", "close_min", "close_range")
        .agg(
            F.max("trade_date").alias("as_of_date"),
            sort_array(collect_list(struct("trade_date", "features"))).alias("rows"),
        )
        .filter(size("rows") == architecture.time_steps)
        .repartition(estimate_task_count(scaled_df), "symbol")
        .select(
            "*", posexplode(future_outputs("rows.features")).alias("index", "output")
        )
        .select(
            "symbol",
            (col("index") + 1).alias("step"),
            "as_of_date",
            unscale_close(col("output")).alias("prediction"),
        )
    )
