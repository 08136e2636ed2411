"""Model serialization to tables of named tensors, and versioned storage of models and scalers."""

from __future__ import annotations

from dataclasses import asdict
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tickertide.forecasting.network import Architecture, Model
from tickertide.sources.tables import SCHEMAS, create_local_table
from tickertide.sources.versions import Version, VersionedFolder

TENSOR_SCHEMA = SCHEMAS["network_weights"]


def load_model_from_tensors(
    tensors_df: DataFrame, architecture: Architecture = Architecture()
) -> Model:
    """Load a model, validating that its tensors are finite and match the architecture exactly."""
    expected = architecture.tensor_shapes()
    rows = tensors_df.limit(len(expected) + 1).collect()
    actual = sorted((row.tensor_name, (row.n_rows, row.n_cols)) for row in rows)
    if actual != sorted(expected.items()):
        raise ValueError(
            f"the stored tensors {actual} do not fit a network with {expected}"
        )
    values = {row.tensor_name: np.array(row.weights, dtype=float) for row in rows}
    for name, (n_rows, n_cols) in expected.items():
        if values[name].size != n_rows * n_cols or not np.isfinite(values[name]).all():
            raise ValueError(
                f"tensor {name} must hold {n_rows} x {n_cols} finite values"
            )
    return Model(architecture, np.concatenate([values[name] for name in expected]))


def to_tensor_rows(model: Model) -> list[tuple[str, int, int, np.ndarray]]:
    """Convert a model's tensors to ``TENSOR_SCHEMA`` rows, flattened in row-major order."""
    rows, start = [], 0
    for name, (n_rows, n_cols) in model.architecture.tensor_shapes().items():
        rows.append(
            (name, n_rows, n_cols, model.weights[start : start + n_rows * n_cols])
        )
        start += n_rows * n_cols
    return rows


class ModelStore:
    """Versioned storage for one model. Saving adds a version and leaves earlier ones intact."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.versions = VersionedFolder(spark, path)

    def save(
        self, model: Model, scalers: DataFrame | None = None, **metadata: Any
    ) -> Version:
        """Publish weights, scalers and ``metadata``, such as training settings, in one commit.

        If ``scalers`` is omitted, the new version reuses the previous version's scalers.
        """
        previous = self.versions.current()
        draft = self.versions.draft()
        tensors_df = create_local_table(
            self.spark, to_tensor_rows(model), TENSOR_SCHEMA
        )
        tensors_df.coalesce(1).write.parquet(f"{draft.path}/network_weights.parquet")
        scalers_version = previous.details["scalers_in"] if previous else None
        if scalers is not None:
            scalers.write.parquet(f"{draft.path}/scalers.parquet")
            scalers_version = draft.name
        config = asdict(model.architecture)
        return self.versions.commit(
            draft, architecture=config, scalers_in=scalers_version, **metadata
        )

    def load(self, version: str = "") -> Model:
        """Load the given model version, defaulting to the current one."""
        resolved_version = self.versions.version(version)
        config = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in resolved_version.details["architecture"].items()
        }
        reader = self.spark.read.schema(TENSOR_SCHEMA)
        tensors_df = reader.parquet(f"{resolved_version.path}/network_weights.parquet")
        return load_model_from_tensors(tensors_df, Architecture(**config))

    def scalers(self, version: str = "") -> DataFrame:
        """Load the scalers for the given version, defaulting to the current one."""
        scalers_version = self.versions.version(version).details["scalers_in"]
        if scalers_version is None:
            raise FileNotFoundError(
                f"the model at {self.versions.path} was saved without scalers"
            )
        return self.spark.read.parquet(
            f"{self.versions.path}/{scalers_version}/scalers.parquet"
        )
