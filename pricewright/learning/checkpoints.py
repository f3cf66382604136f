"""Per-step training checkpoints, stored as table rows."""

from __future__ import annotations

import time
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from pricewright.learning.model import MODEL_SCHEMA, Model
from pricewright.learning.network import Learner
from pricewright.operators.scaling import Scaler
from pricewright.sources.records import create_dataframe
from pricewright.sources.workspace import Table

CHECKPOINT_SCHEMA = f"""
    run_id string, step_no int, loss double, val_loss double, {MODEL_SCHEMA},
    optimizer string, learning_rate double, moments array<array<double>>, updates bigint
"""
SECONDS_BETWEEN_WRITES = 2


@dataclass(frozen=True, eq=False)
class TrainingStep:
    """Learner state after `number` epochs, with the training and validation MSE if computed."""

    number: int
    learner: Learner
    loss: float | None = None
    val_loss: float | None = None


@dataclass(frozen=True)
class CheckpointStore:
    """Checkpoint storage for one run. Each write produces a single file, so it is atomic.

    A row holds a step's losses, its model in the `run_models` format, and the optimizer state.
    """

    table: Table
    run_id: str

    def save(self, steps: Sequence[TrainingStep], scaler: Scaler) -> None:
        records = [
            {
                "run_id": self.run_id,
                "step_no": step.number,
                "loss": step.loss,
                "val_loss": step.val_loss,
                **Model(scaler, step.learner.layers, step.learner.weights).to_record(),
                "optimizer": step.learner.optimizer,
                "learning_rate": step.learner.learning_rate,
                "moments": step.learner.moments.tolist(),
                "updates": step.learner.updates,
            }
            for step in steps
        ]
        self.table.append(
            create_dataframe(self.table.spark, records, CHECKPOINT_SCHEMA)
        )

    def saving(
        self, steps: Iterable[TrainingStep], scaler: Scaler
    ) -> Iterator[TrainingStep]:
        """Yield and checkpoint every step. Writes are buffered and flushed periodically and on exit."""
        buffer, last_write_time = [], time.monotonic()
        try:
            for step in steps:
                buffer.append(step)
                if time.monotonic() - last_write_time >= SECONDS_BETWEEN_WRITES:
                    self.save(buffer, scaler)
                    buffer, last_write_time = [], time.monotonic()
                yield step
        finally:
            if buffer:
                self.save(buffer, scaler)

    def rows(self) -> DataFrame:
        return self.table.read().filter(col("run_id") == self.run_id)

    def best_model(self) -> Model:
        """Return the model with the lowest validation loss, breaking ties by earliest step."""
        return Model.from_record(
            self.rows().orderBy(asc_nulls_last("val_loss"), "step_no").first()
        )

    def load(self) -> list[TrainingStep]:
        """Load the saved steps in order, stopping at the first missing step."""
        rows_by_step = (
            {row.step_no: row for row in self.rows().collect()}
            if self.table.exists()
            else {}
        )
        steps = []
        while row := rows_by_step.get(len(steps) + 1):
            weights = np.array(row.weights)
            moments = np.array(row.moments)
            learner = Learner(
                tuple(row.layers),
                weights,
                row.optimizer,
                row.learning_rate,
                moments,
                row.updates,
            )
            steps.append(TrainingStep(row.step_no, learner, row.loss, row.val_loss))
        return steps
