"""Incremental model training on streaming sales."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit, monotonically_increasing_id

from pricewright.learning.model import MODEL_SCHEMA, Model
from pricewright.learning.training import Schedule, fine_tune_model
from pricewright.parameters import (
    PRE_SCORING_WINDOW,
    DEFAULT_SEED,
    SCORING_WINDOW,
    DateWindow,
)
from pricewright.plans.inputs import HousingData
from pricewright.sources.records import create_dataframe
from pricewright.sources.schemas import SALE_INPUTS
from pricewright.sources.scratch import materialized
from pricewright.sources.workspace import TRACKING, Table, Workspace
from pricewright.streaming.batches import FILES_PER_BATCH, process_available_files


class Snapshot(NamedTuple):
    """The model state after a batch, with the cumulative number of training rows."""

    batch_id: int
    trained_rows: int
    model: Model

    @classmethod
    def latest(cls, table: Table) -> Snapshot:
        row = table.read().orderBy(desc("batch_id")).first()
        return cls(row.batch_id, row.trained_rows, Model.from_record(row))

    def save(self, table: Table) -> None:
        record = {
            "batch_id": self.batch_id,
            "trained_rows": self.trained_rows,
            **self.model.to_record(),
        }
        table.append(
            create_dataframe(
                table.spark,
                [record],
                f"batch_id bigint, trained_rows bigint, {MODEL_SCHEMA}",
            )
        )


def stream_continued_training(
    spark: SparkSession,
    data_dir: str,
    *,
    training_window: DateWindow = PRE_SCORING_WINDOW,
    scoring_window: DateWindow = SCORING_WINDOW,
    learning_rate: float = 0.003,
    schedule: Schedule = Schedule(max_epochs=3),
    seed: int = DEFAULT_SEED,
    files_per_batch: int = FILES_PER_BATCH,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Fine-tune the Production model on each batch of sales and compare predictions before and after.

    The model and its batch ID are saved in a single row, so replayed batches are detected and
    skipped. Earlier batches are never reread, so to limit catastrophic forgetting the learning rate
    is scaled by the square root of the batch's share of all training rows so far. `schedule`
    applies to each batch separately.
    """
    data = HousingData(spark, data_dir, workspace)
    initial_model = data.trainable_production().model
    snapshots = (workspace or Workspace.isolated(spark)).table(
        TRACKING, "streamed_models"
    )
    if not snapshots.exists():
        Snapshot(batch_id=-1, trained_rows=0, model=initial_model).save(snapshots)

    def train_on_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id, trained_rows, model = Snapshot.latest(snapshots)
        if batch_id <= last_batch_id:
            return
        sales = data.with_inputs(batch_df.filter(training_window.contains("sale_date")))
        # Duplicates are kept; a unique row ID distributes them across shards like any other rows.
        training_df = sales.select(
            monotonically_increasing_id().alias("row_id"), *SALE_INPUTS, "price"
        )
        with materialized(training_df.dropna()) as examples:
            if example_count := examples.count():
                scaled_rate = learning_rate * math.sqrt(
                    example_count / (trained_rows + example_count)
                )
                model = fine_tune_model(
                    model,
                    examples,
                    "row_id",
                    "price",
                    seed + batch_id,
                    schedule,
                    scaled_rate,
                ).model
        Snapshot(batch_id, trained_rows + example_count, model).save(snapshots)

    process_available_files(
        data, "house_sells", snapshots, train_on_batch, files_per_batch
    )
    final_snapshot = Snapshot.latest(snapshots)
    return data.complete_sales(scoring_window).select(
        "sale_id",
        "price",
        lit(final_snapshot.trained_rows).cast("bigint").alias("trained_rows"),
        initial_model.predict(SALE_INPUTS).alias("prediction_before"),
        final_snapshot.model.predict(SALE_INPUTS).alias("prediction_after"),
    )
