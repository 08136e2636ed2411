"""Per-task inference and single-epoch training on a shard of segments."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickertide.forecasting.network import Architecture, Model, Network

# Adam's moment decay rates (beta1, beta2), and the epsilon that prevents division by zero.
_FIRST_DECAY = 0.9
_SECOND_DECAY = 0.999
_EPSILON = 1e-7
INFERENCE_BATCH_SIZE = 96

STATE_SCHEMA = (
    "shard bigint, vectors binary, updates bigint, samples bigint, loss double"
)


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters.

    The learning rate is multiplied by ``rate_decay`` after each epoch, which helps short runs
    converge. ``seed`` fixes sample order and dropout. Each epoch averages shards of about
    ``shard_samples`` samples: larger shards give more sequential updates, smaller ones more
    parallelism. No other setting, including cluster size, affects the weights.
    """

    epochs: int = 30
    batch_size: int = 32
    learning_rate: float = 0.001
    rate_decay: float = 1.0
    seed: int = 0
    shard_samples: int = 2048

    def __post_init__(self) -> None:
        if min(self.epochs, self.batch_size, self.learning_rate, self.rate_decay) <= 0:
            raise ValueError(
                "epochs, batch size, learning rate and its decay must be above 0"
            )
        if self.shard_samples < 1:
            raise ValueError("a shard must hold at least one sample")

    def after(self, epochs: int) -> TrainingSettings:
        """Return a copy with the learning rate decayed for the given number of epochs."""
        return replace(self, learning_rate=self.learning_rate * self.rate_decay**epochs)


class Samples:
    """Sliding-window samples, built from the segments' shared rows one batch at a time.

    If the segments have a ``symbol_index``, its one-hot encoding is appended to every time step,
    sized to fill the network's remaining inputs.
    """

    def __init__(self, segments: pa.Table, dtype: type) -> None:
        steps = segments["steps"]
        counts = segments["samples"].to_numpy()
        ends = np.cumsum(pc.list_value_length(steps))
        self._rows = np.asarray(pc.list_flatten(steps, recursive=True), dtype).reshape(
            ends[-1], -1
        )
        self._targets = np.repeat(ends - np.cumsum(counts), counts) + np.arange(
            counts.sum()
        )
        self._length = int(self._targets[0])
        has_symbol_index = "symbol_index" in segments.column_names
        self._flags = (
            np.repeat(segments["symbol_index"].to_numpy(), counts)
            if has_symbol_index
            else None
        )

    def __len__(self) -> int:
        return len(self._targets)

    def inputs(
        self, indices: np.ndarray | slice, architecture: Architecture
    ) -> np.ndarray:
        """Return input windows, trimmed to the last steps and first features the network uses."""
        steps = min(architecture.time_steps, self._length)
        input_size = architecture.inputs
        x = self._rows[self._targets[indices, None] + np.arange(-steps, 0), :input_size]
        if self._flags is not None:
            one_hot = self._flags[indices, None, None] == np.arange(
                input_size - x.shape[2]
            )
            x = np.concatenate([x, one_hot.repeat(steps, axis=1)], axis=2)
        if x.shape[1:] != (architecture.time_steps, input_size):
            raise ValueError(
                f"samples of shape {x.shape[1:]} are too small for {architecture}"
            )
        return x

    def labels(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return the scaled target closes for the selected samples."""
        return self._rows[self._targets[indices], 0]


@dataclass(frozen=True, eq=False)
class TrainingState:
    """Weights and Adam's two moments, stacked in ``vectors``, with the last epoch's statistics."""

    vectors: np.ndarray
    updates: int = 0
    samples: int = 0
    loss: float = 0.0

    @classmethod
    def starting_from(cls, weights: np.ndarray) -> TrainingState:
        """Create an initial state with the given weights and zero moments."""
        vectors = np.zeros((3, len(weights)), np.float32)
        vectors[0] = weights
        return cls(vectors)

    @classmethod
    def from_row(cls, row: dict) -> TrainingState:
        """Deserialize a state from a ``STATE_SCHEMA`` row."""
        vectors = np.frombuffer(row["vectors"], np.float32).reshape(3, -1)
        return cls(vectors, row["updates"], row["samples"], row["loss"])

    @classmethod
    def average(cls, rows: Iterable[dict]) -> TrainingState:
        """Average serialized shard states, weighted by sample count."""
        states = [
            cls.from_row(row) for row in sorted(rows, key=lambda row: row["shard"])
        ]
        sample_counts = [state.samples for state in states]
        vectors = np.average(
            [state.vectors for state in states], axis=0, weights=sample_counts
        )
        return cls(
            vectors=vectors.astype(np.float32),
            updates=int(
                np.average([state.updates for state in states], weights=sample_counts)
            ),
            samples=sum(sample_counts),
            loss=float(
                np.average([state.loss for state in states], weights=sample_counts)
            ),
        )

    def as_row(self, shard: int) -> dict:
        """Serialize the state to a ``STATE_SCHEMA`` row."""
        return {"shard": shard, **vars(self), "vectors": self.vectors.tobytes()}

    def model(self, architecture: Architecture, dtype: type = np.float64) -> Model:
        """Build a model from the weights, cast to the ``dtype`` to use for inference."""
        return Model(architecture, self.vectors[0].astype(dtype))


def train_shard(
    segments: pa.Table,
    architecture: Architecture,
    initial_state: TrainingState,
    settings: TrainingSettings,
    shard: int,
) -> TrainingState:
    """Run one epoch of mini-batch Adam over a shard's samples, in shuffled order."""
    segments = segments.sort_by([("symbol", "ascending"), ("segment_no", "ascending")])
    samples = Samples(segments, np.float32)
    rng = np.random.default_rng([settings.seed, shard, initial_state.updates])
    vectors = initial_state.vectors.copy()
    weights, moment1, moment2 = vectors
    network = Network(architecture, weights)

    updates = initial_state.updates
    squared_error = 0.0
    order = rng.permutation(len(samples))
    for start in range(0, len(order), settings.batch_size):
        batch_indices = order[start : start + settings.batch_size]
        x = samples.inputs(batch_indices, architecture)
        y = samples.labels(batch_indices)
        loss, gradient = network.loss_and_gradient(x, y, rng)
        updates += 1
        squared_error += loss * len(batch_indices)
        moment1 += (1 - _FIRST_DECAY) * (gradient - moment1)
        moment2 += (1 - _SECOND_DECAY) * (gradient * gradient - moment2)
        bias_correction = (1 - _SECOND_DECAY**updates) ** 0.5 / (
            1 - _FIRST_DECAY**updates
        )
        weights -= (
            settings.learning_rate
            * bias_correction
            * moment1
            / (np.sqrt(moment2) + _EPSILON)
        )
    return TrainingState(vectors, updates, len(samples), squared_error / len(samples))


def predict_shard(segments: pa.Table, model: Model) -> pa.Array:
    """Return a list of per-sample predictions for each segment."""
    samples = Samples(segments, model.weights.dtype)
    network = Network(model.architecture, model.weights)
    outputs = [
        network.predict(
            samples.inputs(
                slice(start, start + INFERENCE_BATCH_SIZE), model.architecture
            )
        )
        for start in range(0, len(samples), INFERENCE_BATCH_SIZE)
    ]
    offsets = np.concatenate([[0], np.cumsum(segments["samples"])])
    return pa.ListArray.from_arrays(offsets, np.concatenate(outputs, dtype=np.float64))
