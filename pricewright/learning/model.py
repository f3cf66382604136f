"""A trained network with its scaler and feature order, usable as a column expression."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, lit
from pyspark.sql.types import DoubleType

from pricewright.learning import network
from pricewright.operators.scaling import Scaler

MODEL_SCHEMA = "features array<string>, layers array<int>, weights array<double>, means array<double>, stds array<double>"

# Maps an array of shape (n_columns, n_rows) to predictions. NaN represents null in both input and output.
Predictor = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True, eq=False)
class Model:
    """A network bundled with its scaler, so training and scoring always use the same feature scaling."""

    scaler: Scaler
    layers: tuple[int, ...]
    weights: np.ndarray

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> Model:
        """Load a valid `run_models` row. Missing means default to 0, missing or zero standard deviations to 1."""
        identity_scaler = Scaler.identity(record["features"])
        scales = tuple(std or 1.0 for std in record["stds"] or identity_scaler.scales)
        scaler = Scaler(
            identity_scaler.features,
            tuple(record["means"] or identity_scaler.means),
            scales,
        )
        return cls(
            scaler, tuple(record["layers"]), np.array(record["weights"], dtype=float)
        )

    def to_record(self) -> dict[str, list]:
        return {
            "features": list(self.features),
            "layers": list(self.layers),
            "weights": self.weights.tolist(),
            "means": list(self.scaler.means),
            "stds": list(self.scaler.scales),
        }

    @property
    def features(self) -> tuple[str, ...]:
        return self.scaler.features

    def can_score(self, available_columns: Collection[str]) -> bool:
        return set(self.features) <= set(available_columns)

    def predict(self, available_columns: Collection[str]) -> Column:
        """Return a prediction column computed from the unscaled feature columns, matched by name.

        It is null for rows with a missing feature value, and for all rows if a feature is not in `available_columns`.
        """
        return (
            _apply_predictor(self.predictor(self.features), self.features)
            if self.can_score(available_columns)
            else null_prediction()
        )

    def predictor(self, columns: Sequence[str]) -> Predictor:
        """Return a prediction function over `columns` that executors can run without this package installed."""
        layers = self.layers
        weights = self.weights
        forward = network.predict
        feature_indices = [columns.index(name) for name in self.features]
        means = np.array([self.scaler.means]).T
        scales = np.array([self.scaler.scales]).T

        def predict_batch(values: np.ndarray) -> np.ndarray:
            inputs = values[feature_indices]
            outputs = forward(layers, weights, (inputs - means) / scales)
            return np.where(np.isfinite(inputs).all(axis=0), outputs, np.nan)

        return predict_batch

    def blind_to(self, feature: str) -> Model:
        """Return a copy with `feature` ablated, equivalent to fixing it at its mean."""
        weights = self.weights.copy()
        network.layer_matrices(self.layers, weights)[0][:-1][
            np.equal(self.features, feature)
        ] = 0
        return replace(self, weights=weights)

    def rebased(self, scaler: Scaler) -> Model:
        """Return a copy that uses another scaler of the same features, adjusting weights to preserve predictions."""
        old_scales = np.array(self.scaler.scales)
        weights = self.weights.copy()
        first_layer = network.layer_matrices(self.layers, weights)[0]
        first_layer[-1] += (
            np.subtract(scaler.means, self.scaler.means) / old_scales
        ) @ first_layer[:-1]
        first_layer[:-1] *= (np.array(scaler.scales) / old_scales)[:, None]
        return replace(self, scaler=scaler, weights=weights)


def predict_by_model_index(
    models: Sequence[Model], index_column: str, available_columns: Sequence[str]
) -> Column:
    """Score each row with the model selected by `index_column`. Return null if no model matches."""
    predictors = [model.predictor(available_columns) for model in models]

    def predict_batch(values: np.ndarray) -> np.ndarray:
        outputs = np.full(values.shape[1], np.nan)
        for index, predictor in enumerate(predictors):
            mask = values[-1] == index
            if mask.any():
                outputs[mask] = predictor(values[:, mask])
        return outputs

    return _apply_predictor(predict_batch, [*available_columns, index_column])


def null_prediction() -> Column:
    return lit(None).cast("double")


def _apply_predictor(predictor: Predictor, columns: Sequence[str]) -> Column:
    def predict_batch(*arrays: pa.Array) -> pa.Array:
        with np.errstate(all="ignore"):
            outputs = predictor(
                np.array([array.to_numpy(zero_copy_only=False) for array in arrays])
            )
        return pa.array(outputs, mask=~np.isfinite(outputs))

    # Mark the UDF nondeterministic so a downstream filter on the prediction does not evaluate it twice.
    predict_udf = arrow_udf(predict_batch, DoubleType()).asNondeterministic()
    return predict_udf(*(col(name).cast("double") for name in columns))
