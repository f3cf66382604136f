"""Deterministic full-batch optimizer runs initialized from the Production model."""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from itertools import product
from uuid import NAMESPACE_OID, uuid5

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pricewright.learning.descent import (
    run_gradient_descent,
    run_gradient_descent_with_checkpoints,
)
from pricewright.learning.model import Model
from pricewright.learning.network import OPTIMIZERS, Learner
from pricewright.learning.shards import ShardedExamples, shard_examples
from pricewright.learning.training import Schedule
from pricewright.operators.splits import TRAIN
from pricewright.parameters import (
    EXPERIMENT,
    TRAINING_WINDOW,
    DateWindow,
    require_positive,
)
from pricewright.plans.inputs import HousingData, materialize_examples
from pricewright.sources.records import create_dataframe
from pricewright.sources.workspace import Workspace
from pricewright.tracking.tracker import Run


def resume_stopped_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateWindow = TRAINING_WINDOW,
    learning_rate: float = 0.001,
    steps: int = 10,
    shard_rows: int = Schedule.shard_rows,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Run Adam with a checkpoint after each step, resuming from the latest checkpoint if one exists.

    Calls with the same model, sales, window and learning rate share a run ID. Returns the initial and
    final value of each weight, identical to those of an uninterrupted run.
    """
    source = HousingData(spark, data_dir, workspace)
    production = source.trainable_production()
    tracker = source.tracker()
    model = production.model
    params = {
        "window": window,
        "optimizer": "Adam",
        "learning_rate": learning_rate,
        "source": source.sales_fingerprint(),
    }
    run_id = uuid5(NAMESPACE_OID, f"descent from {production.run_id} with {params}").hex
    run = Run(
        tracker.experiment(EXPERIMENT),
        params,
        init_run_id=production.run_id,
        run_id=run_id,
    )
    initial_state = Learner.starting_at(
        model.layers, model.weights, "Adam", learning_rate
    )
    with _shard_sale_examples(
        source, window, model, shard_rows
    ) as examples, tracker.running(run):
        final_state = run_gradient_descent_with_checkpoints(
            examples, initial_state, steps, tracker.checkpoints(run_id)
        )

    weight_rows = (
        {
            "weight_no": weight_no,
            "start_weight": start_weight,
            "final_weight": final_weight,
        }
        for weight_no, (start_weight, final_weight) in enumerate(
            zip(model.weights, final_state.weights)
        )
    )
    return create_dataframe(
        spark, weight_rows, "weight_no int, start_weight double, final_weight double"
    )


def optimizer_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateWindow = TRAINING_WINDOW,
    learning_rates: Sequence[float] = (0.01, 0.1, 1.0),
    steps: int = 10,
    shard_rows: int = Schedule.shard_rows,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Compare both optimizers at several learning rates, sharing the initial weights and each pass over the data.

    Returns the loss at the start and after each step; it is null once a fit has diverged.
    """
    source = HousingData(spark, data_dir, workspace)
    model = source.trainable_production().model
    param_grid = list(product(OPTIMIZERS, learning_rates))
    learners = [
        Learner.starting_at(model.layers, model.weights, *params)
        for params in param_grid
    ]
    with _shard_sale_examples(source, window, model, shard_rows) as examples:
        histories = list(zip(*run_gradient_descent(examples, learners, steps)))

    rows = []
    for (optimizer, learning_rate), history in zip(param_grid, histories):
        diverged = False
        for step in history:
            diverged = diverged or not math.isfinite(step.loss)
            loss = None if diverged else step.loss
            rows.append(
                {
                    "optimizer": optimizer,
                    "learning_rate": learning_rate,
                    "step_no": step.number,
                    "loss": loss,
                }
            )
    return create_dataframe(
        spark, rows, "optimizer string, learning_rate double, step_no int, loss double"
    )


def _shard_sale_examples(
    source: HousingData, window: DateWindow, model: Model, shard_rows: int
) -> AbstractContextManager[ShardedExamples]:
    require_positive(shard_rows=shard_rows)
    sales = materialize_examples(source.complete_sales(window)).withColumn(
        "split", lit(TRAIN)
    )
    return shard_examples(
        sales, "sale_id", model.scaler, "price", shard_rows, precision=np.float64
    )
