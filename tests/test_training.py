"""Tests for distributed training of a small network on sine waves."""

from dataclasses import replace

import numpy as np
import pytest

from tests.support import create_features_df, table
from tickertide.forecasting import store
from tickertide.forecasting.network import Architecture, Model
from tickertide.forecasting.shards import TrainingSettings, predict_shard
from tickertide.operators import scaling, sequences

ARCHITECTURE = Architecture(lstm_units=(8, 4), dense_units=(4, 1), time_steps=10)
INITIAL_MODEL = Model.untrained(ARCHITECTURE)
SETTINGS = TrainingSettings(epochs=4, learning_rate=0.02, shard_samples=520)


@pytest.fixture(scope="module")
def segments(spark):
    waves = {
        f"S{phase}": (20 + np.sin(np.arange(500) / 6 + phase)).tolist()
        for phase in range(4)
    }
    scaled_df = scaling.fit_and_scale(create_features_df(spark, **waves))
    return sequences.materialize_segments(scaled_df, ARCHITECTURE.time_steps)


@pytest.mark.parametrize("too_large", [{"time_steps": 11}, {"inputs": 9}])
def test_rejects_input_shape_larger_than_samples(segments, too_large):
    with pytest.raises(ValueError, match="too small"):
        predict_shard(
            segments.toArrow(), Model.untrained(replace(ARCHITECTURE, **too_large))
        )


def test_rejects_invalid_or_mismatched_tensors(spark):
    rows = store.to_tensor_rows(INITIAL_MODEL)
    cases = [
        (rows, replace(ARCHITECTURE, inputs=12)),
        (rows[:-1], ARCHITECTURE),
        (rows + rows[:1], ARCHITECTURE),
        ([*rows[:-1], ("dense2_bias", 1, 1, [float("nan")])], ARCHITECTURE),
        ([*rows[:-1], ("dense2_bias", 1, 1, [])], ARCHITECTURE),
    ]
    for tensors, architecture in cases:
        with pytest.raises(ValueError, match="tensor"):
            store.load_model_from_tensors(
                table(spark, "network_weights", tensors), architecture
            )
