"""Model registry for loading stored models by name, version and stage."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, max_by

from pricewright.errors import ModelUnavailableError
from pricewright.functions.models import is_valid_model
from pricewright.learning.model import Model, null_prediction
from pricewright.parameters import SCORING_STAGES, check_stage

MODELS_PER_PAGE = 16


@dataclass(frozen=True)
class ModelVersion:
    """A registered model version. `model` is None if the run's model is missing or invalid."""

    version: int
    stage: str
    run_id: str
    model: Model | None


def predict_with_version(
    version: ModelVersion | None, available_features: Sequence[str]
) -> Column:
    """Return the version's prediction column, or a null column if the version or its model is missing."""
    return (
        version.model.predict(available_features)
        if version and version.model
        else null_prediction()
    )


@dataclass(frozen=True)
class ModelRegistry:
    """Loads models from the `model_registry` and `run_models` tables. Names and stages must match exactly."""

    versions: DataFrame
    models: DataFrame

    def load_stage(self, name: str, stage: str) -> ModelVersion:
        """Load the latest version in a stage. Raise if it is missing or has no valid model."""
        return self._load_highest(
            name, col("model_stage") == check_stage(stage), f"in stage {stage}"
        )

    def load_version(self, name: str, version: int) -> ModelVersion:
        """Load a specific version regardless of stage. Raise if it is missing or has no valid model."""
        return self._load_highest(
            name, col("model_version") == version, f"numbered {version}"
        )

    def load_stages(self, name: str) -> dict[str, ModelVersion]:
        """Load the latest version in each non-empty scoring stage, even if it has no valid model."""
        latest_versions = (
            self.versions_of(name)
            .filter(col("model_stage").isin(*SCORING_STAGES))
            .groupBy("model_stage")
            .agg(
                F.max("model_version").alias("model_version"),
                max_by("run_id", "model_version").alias("run_id"),
            )
        )
        return {
            version.stage: version for version in self.load(latest_versions.collect())
        }

    def pages(self, name: str) -> Iterator[list[ModelVersion]]:
        """Yield all versions of a model in ascending order, paginated to limit memory use."""
        remaining = self.versions_of(name)
        while rows := remaining.orderBy("model_version").take(MODELS_PER_PAGE):
            yield self.load(rows)
            if len(rows) < MODELS_PER_PAGE:
                break
            remaining = self.versions_of(name).filter(
                col("model_version") > rows[-1].model_version
            )

    def versions_of(self, name: str) -> DataFrame:
        return self.versions.filter(col("model_name") == name)

    def load(self, rows: Sequence[Row]) -> list[ModelVersion]:
        """Load the models for a small number of registry rows."""
        valid_models_df = self.models.filter(
            col("run_id").isin([row.run_id for row in rows]) & is_valid_model()
        )
        models = {
            record.run_id: Model.from_record(record)
            for record in valid_models_df.collect()
        }
        return [
            ModelVersion(
                row.model_version, row.model_stage, row.run_id, models.get(row.run_id)
            )
            for row in rows
        ]

    def _load_highest(
        self, name: str, condition: Column, condition_description: str
    ) -> ModelVersion:
        matches = self.load(
            self.versions_of(name)
            .filter(condition)
            .orderBy(desc("model_version"))
            .take(1)
        )
        if not matches:
            raise ModelUnavailableError(
                f"{name!r} has no version {condition_description}"
            )
        if matches[0].model is None:
            raise ModelUnavailableError(
                f"version {matches[0].version} of {name!r} has no sound model"
            )
        return matches[0]
