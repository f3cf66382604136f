"""Shared helpers for training jobs: labeled dataset preparation, evaluation and run logging."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, greatest, isnan, isnull

from pricewright.errors import TrainingError
from pricewright.learning.model import Model
from pricewright.learning.shards import ShardedExamples, shard_examples
from pricewright.learning.training import NetworkSettings, Schedule, fit_training_scaler
from pricewright.operators.splits import HOLDOUT_SHARE, TEST, exact_split, split_sizes
from pricewright.sources.files import read_table
from pricewright.sources.schemas import HOUSE_COLUMNS
from pricewright.tracking.tracker import Run, Tracker

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LabeledDataset:
    """Complete rows with a key, features, `price` and `split`, plus the row count of each split."""

    rows: DataFrame
    key: str
    features: Sequence[str]
    sizes: dict[str, int]
    left_out: int

    @classmethod
    def prepare(
        cls,
        df: DataFrame,
        key: str,
        features: Sequence[str],
        holdouts: Sequence[str],
        seed: int,
    ) -> LabeledDataset:
        """Drop incomplete rows, then assign each holdout split in turn a random 20% of the remaining rows.

        `df` is scanned several times, so it should be a materialized table rather than a join.
        """
        required_columns = [*features, "price"]
        is_incomplete = greatest(*map(isnull, required_columns))
        is_invalid = greatest(isnull(key), *map(isnan, required_columns))
        total_count, incomplete_count, invalid_count = df.agg(
            count("*"), count_if(is_incomplete), count_if(is_invalid)
        ).first()
        if incomplete_count:
            log.warning(
                "left out %d of %d rows that lack an input or the price",
                incomplete_count,
                total_count,
            )
        if incomplete_count == total_count:
            raise TrainingError("there are no complete rows to train on")
        split_fractions = dict.fromkeys(holdouts, HOLDOUT_SHARE)
        # Filter only when needed: even a no-op dropna would prevent column pruning in key-only scans.
        selected_df = df.select(key, *required_columns)
        split_df = exact_split(
            selected_df.dropna() if incomplete_count or invalid_count else selected_df,
            key,
            split_fractions,
            seed,
        )
        return cls(
            split_df,
            key,
            features,
            split_sizes(total_count - incomplete_count, split_fractions),
            incomplete_count,
        )

    @classmethod
    def of_source_records(
        cls, spark: SparkSession, data_dir: str, holdouts: Sequence[str], seed: int
    ) -> LabeledDataset:
        """Build a dataset from the source records, using all eight house columns as features."""
        return cls.prepare(
            read_table(spark, data_dir, "housing_raw"),
            "record_id",
            HOUSE_COLUMNS,
            holdouts,
            seed,
        )

    def sharded(
        self, shard_rows: int, with_test: bool = False
    ) -> AbstractContextManager[ShardedExamples]:
        """Shard the rows into training examples, standardized with a scaler fitted on the non-test rows.

        Test rows are excluded unless `with_test` is set, since only hyperparameter search needs them.
        """
        sizes = {
            split: size
            for split, size in self.sizes.items()
            if with_test or split != TEST
        }
        df = self.rows.filter(col("split").isin(*sizes))
        return shard_examples(
            df,
            self.key,
            fit_training_scaler(self.rows, self.features),
            "price",
            shard_rows,
            sizes,
        )

    def predicted_by(self, model: Model, split: str | None = None) -> DataFrame:
        """Return the key, `split`, `price` and `predicted_price` for all rows or for a single split."""
        df = self.rows.filter(col("split") == split) if split else self.rows
        return df.select(
            self.key,
            "split",
            "price",
            model.predict(self.features).alias("predicted_price"),
        )


def build_fit_params(
    settings: NetworkSettings, schedule: Schedule, **extra_params: Any
) -> dict[str, Any]:
    """Build the initial parameters to log for a training run."""
    return asdict(settings) | asdict(schedule) | extra_params


def evaluate_and_log_model(
    tracker: Tracker, run: Run, model: Model, dataset: LabeledDataset
) -> float:
    """Attach the model to the run, log its test predictions, and record and return the test MSE."""
    test_predictions = tracker.log_predictions(
        run.run_id, dataset.predicted_by(model, TEST).drop("split")
    )
    test_mse = test_predictions.agg(
        avg((col("predicted") - col("observed")) ** 2)
    ).first()[0]
    run.model = model
    run.params |= {"eval_result": test_mse, "rows_left_out": dataset.left_out}
    return test_mse
