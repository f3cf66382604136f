"""Data-parallel training by local updates and weight averaging (McDonald, Hall and Mann, 2010).

Each epoch is one Spark job. Every shard starts from the same weights and runs mini-batch updates
over its rows; the results are averaged, weighted by row count. Multiple networks can be trained in
the same pass. Batch and shard sizes are set by a `Schedule` and never depend on the data.
"""

from __future__ import annotations

import logging
import math
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pricewright.errors import ParameterError, TrainingError
from pricewright.learning import network
from pricewright.learning.checkpoints import CheckpointStore, TrainingStep
from pricewright.learning.model import Model
from pricewright.learning.network import OPTIMIZERS, Learner
from pricewright.learning.shards import Shard, ShardedExamples, jointly, shard_examples
from pricewright.operators.scaling import Scaler
from pricewright.operators.splits import TEST, TRAIN, VALIDATION
from pricewright.parameters import require_positive
from pricewright.session import prefetched

log = logging.getLogger(__name__)

PATIENCE = 3
# Maximum number of epochs to prefetch while an earlier epoch is being checkpointed and reported.
LOOK_AHEAD_EPOCHS = 4


@dataclass(frozen=True)
class Schedule:
    """Stopping criteria, batch size and shard size for a training run.

    Training stops after `max_epochs`, or after `patience` consecutive epochs without a lower training loss.
    Each epoch runs one update per `batch_rows` rows of a shard. A task holds at least one shard of
    `shard_rows` rows, at about 40 bytes per row; small shards share a task and are trained together.
    Both sizes affect the model: the same rows, seed and schedule give the same weights on any cluster.
    """

    max_epochs: int = 35
    patience: int = PATIENCE
    batch_rows: int = 32
    shard_rows: int = 25_000

    def __post_init__(self) -> None:
        require_positive(**asdict(self))


@dataclass(frozen=True)
class NetworkSettings:
    """Widths of the two hidden layers and the optimizer settings."""

    dense_l1: int = 20
    dense_l2: int = 20
    learning_rate: float = 0.001
    optimizer: str = "Adam"

    def __post_init__(self) -> None:
        if (
            self.optimizer not in OPTIMIZERS
            or min(self.dense_l1, self.dense_l2, self.learning_rate) <= 0
        ):
            raise ParameterError(f"no network can be trained with {self}")

    def new_learner(self, n_inputs: int, seed: int, trial_id: int = 0) -> Learner:
        layers = (n_inputs, self.dense_l1, self.dense_l2, 1)
        weights = network.initialize_weights(
            layers, np.random.default_rng(derive_seed(seed, "weights", trial_id))
        )
        return Learner.starting_at(layers, weights, self.optimizer, self.learning_rate)


@dataclass(frozen=True)
class FitResult:
    """The ordered epoch history of a training run and the final model."""

    epochs: list[TrainingStep]
    model: Model

    @property
    def learner(self) -> Learner:
        return self.epochs[-1].learner

    @property
    def best_epoch(self) -> TrainingStep | None:
        """The epoch with the lowest validation loss (earliest on ties), or None without validation."""
        validated = [epoch for epoch in self.epochs if epoch.val_loss is not None]
        return min(validated, key=lambda epoch: epoch.val_loss, default=None)


def derive_seed(seed: int, purpose: str, index: int) -> list[int]:
    """Derive a NumPy seed that gives an independent random stream for each `purpose` and `index`."""
    return [seed % 2**64, zlib.crc32(purpose.encode()), index]


def fit_training_scaler(rows: DataFrame, features: Sequence[str]) -> Scaler:
    """Fit a scaler on all rows outside the test split."""
    scaler = Scaler.fit(rows.filter(col("split") != TEST), features)
    if None in scaler.means:
        raise TrainingError("there are no complete rows to train on")
    return scaler.rounded()


def fit_network(
    examples: ShardedExamples,
    learner: Learner,
    seed: int,
    schedule: Schedule = Schedule(),
    validate: bool = True,
    checkpoints: CheckpointStore | None = None,
    on_epoch: Callable[[TrainingStep], None] | None = None,
    look_ahead: bool = True,
) -> FitResult:
    """Train until a stopping criterion is met, calling `on_epoch` as soon as each epoch is evaluated.

    If `validate` is false, validation rows are also used for training. With `checkpoints`, every epoch
    is saved and an interrupted run resumes from the latest checkpoint. With `look_ahead`, training
    continues while an epoch is checkpointed and reported; see also `run_epochs`.
    """
    restored_epochs = checkpoints.load() if checkpoints else []
    initial_learner = restored_epochs[-1].learner if restored_epochs else learner
    epoch_numbers = range(len(restored_epochs) + 1, schedule.max_epochs + 1)
    epoch_results = run_epochs(
        examples,
        [initial_learner],
        seed,
        epoch_numbers,
        schedule.batch_rows,
        validate,
        look_ahead,
    )
    epochs = []
    prefetch_depth = LOOK_AHEAD_EPOCHS if look_ahead else 0
    with prefetched(
        examples.blocks.sparkSession,
        _iter_epochs_with_early_stopping(epoch_results, restored_epochs, schedule),
        prefetch_depth,
    ) as new_epochs:
        for epoch in chain(
            restored_epochs,
            (
                checkpoints.saving(new_epochs, examples.scaler)
                if checkpoints
                else new_epochs
            ),
        ):
            epochs.append(epoch)
            if on_epoch:
                on_epoch(epoch)
    last_epoch = epochs[-1]
    log.info(
        "fit ended after %d epochs with a training loss of %.6g",
        last_epoch.number,
        last_epoch.loss,
    )
    return FitResult(
        epochs,
        Model(examples.scaler, last_epoch.learner.layers, last_epoch.learner.weights),
    )


def fit_new_network(
    rows: DataFrame,
    key: str,
    features: Sequence[str],
    label: str,
    seed: int,
    settings: NetworkSettings = NetworkSettings(),
    schedule: Schedule = Schedule(),
    on_epoch: Callable[[TrainingStep], None] | None = None,
) -> FitResult:
    """Train a new network on all `rows`, standardising features with a scaler fitted on the same rows."""
    rows = rows.withColumn("split", lit(TRAIN))
    with shard_examples(
        rows, key, fit_training_scaler(rows, features), label, schedule.shard_rows
    ) as examples:
        return fit_network(
            examples,
            settings.new_learner(len(features), seed),
            seed,
            schedule,
            on_epoch=on_epoch,
        )


def fine_tune_model(
    model: Model,
    rows: DataFrame,
    key: str,
    label: str,
    seed: int,
    schedule: Schedule = Schedule(),
    learning_rate: float = NetworkSettings.learning_rate,
    on_epoch: Callable[[TrainingStep], None] | None = None,
) -> FitResult:
    """Fine-tune a stored model with Adam on all `rows`, preserving its layers, scaler and feature order.

    The stored scaler may be absent or fit these rows poorly, and Adam updates all weights at about the
    same rate. The model is therefore reparameterised for centred features with at most unit variance,
    trained, and converted back. A feature that varies less than the stored scaler expects, such as the
    date within one month, is learned proportionally more slowly, because its weights also affect
    predictions far outside the range of these rows.
    """
    rows = rows.withColumn("split", lit(TRAIN))
    data_scaler = fit_training_scaler(rows, model.features)
    scales = tuple(
        max(data_scale, stored_scale**2 / data_scale)
        for data_scale, stored_scale in zip(data_scaler.scales, model.scaler.scales)
    )
    rescaled_model = model.rebased(replace(data_scaler, scales=scales))
    learner = Learner.starting_at(
        model.layers, rescaled_model.weights, "Adam", learning_rate
    )
    with shard_examples(
        rows, key, rescaled_model.scaler, label, schedule.shard_rows
    ) as examples:
        result = fit_network(examples, learner, seed, schedule, on_epoch=on_epoch)
    return replace(result, model=result.model.rebased(model.scaler))


def has_plateaued(losses: Sequence[float], patience: int = PATIENCE) -> bool:
    """Return True if none of the last `patience` losses improves on the best earlier loss."""
    return len(losses) > patience and min(losses[-patience:]) >= min(losses[:-patience])


def run_epochs(
    examples: ShardedExamples,
    learners: Sequence[Learner],
    seed: int,
    epoch_numbers: range,
    batch_rows: int,
    validate: bool = True,
    look_ahead: bool = True,
) -> Iterator[list[TrainingStep]]:
    """Train all learners together, yielding their state and losses after each epoch.

    Losses are computed exactly, using the averaged weights. With `look_ahead`, evaluation needs no extra
    pass: it shares the next epoch's training pass, whose updates are discarded if the caller stops.
    Otherwise, an epoch starts only after the caller has consumed the previous one. Results are identical.
    """
    prefetched_learners = None
    for epoch_number in epoch_numbers:
        epoch_seed = derive_seed(seed, "shuffle", epoch_number)
        learners = (
            prefetched_learners
            or _run_pass(
                examples, learners, epoch_seed, batch_rows, validate, measure=False
            )[0]
        )
        next_seed = (
            derive_seed(seed, "shuffle", epoch_number + 1)
            if look_ahead and epoch_number + 1 in epoch_numbers
            else None
        )
        next_learners, losses = _run_pass(
            examples, learners, next_seed, batch_rows, validate
        )
        prefetched_learners = next_learners if next_seed else None
        yield [
            TrainingStep(epoch_number, learner, *loss_pair)
            for learner, loss_pair in zip(learners, losses)
        ]


def mean_squared_errors(
    examples: ShardedExamples, learners: Sequence[Learner], split: str
) -> list[float]:
    """Compute each learner's mean squared error on `split` in a single pass, or NaN if the split is empty."""
    squared_errors = network.squared_errors
    sums = examples.sum(lambda _, shard: squared_errors(learners, shard[split]))
    return [
        float(total) / examples.counts[split] if examples.counts[split] else math.nan
        for total in sums
    ]


def _iter_epochs_with_early_stopping(
    epoch_results: Iterator[list[TrainingStep]],
    completed_epochs: Sequence[TrainingStep],
    schedule: Schedule,
) -> Iterator[TrainingStep]:
    losses = [epoch.loss for epoch in completed_epochs]
    while len(losses) < schedule.max_epochs and not has_plateaued(
        losses, schedule.patience
    ):
        (epoch,) = next(epoch_results)
        if not math.isfinite(epoch.loss):
            raise TrainingError(f"the fit diverged in epoch {epoch.number}")
        log.debug(
            "epoch %d: loss %s, val_loss %s", epoch.number, epoch.loss, epoch.val_loss
        )
        losses.append(epoch.loss)
        yield epoch


def _run_pass(
    examples: ShardedExamples,
    learners: Sequence[Learner],
    shuffle_seed: list[int] | None,
    batch_rows: int,
    validate: bool,
    measure: bool = True,
) -> tuple[list[Learner], list[tuple[float, float | None]]]:
    """Compute the learners' losses (NaN unless `measure`), then train for one epoch if `shuffle_seed` is set."""
    train_splits = (TRAIN,) if validate else (TRAIN, VALIDATION)
    n_train = sum(examples.counts[split] for split in train_splits)
    n_val = examples.counts[VALIDATION] if validate else 0
    squared_errors = network.squared_errors
    trained_per_shard = network.trained_per_shard
    learner_groups: dict[tuple, list[int]] = {}
    for index, learner in enumerate(learners):
        learner_groups.setdefault(
            (len(learner.layers), learner.optimizer, learner.updates), []
        ).append(index)

    def shuffle_rows(shard_id: int, train_rows: np.ndarray) -> np.ndarray:
        return train_rows.take(
            np.random.default_rng([*shuffle_seed, shard_id]).permutation(
                len(train_rows)
            ),
            axis=0,
        )

    def compute_errors(rows: np.ndarray) -> list[float]:
        return squared_errors(learners, rows) if measure else [np.nan] * len(learners)

    def pack_shard_result(
        rows: int,
        errors: Iterable[tuple[float, float]],
        trained_learners: Iterable[Learner],
    ) -> np.ndarray:
        results = []
        for error_pair, trained in zip(errors, trained_learners):
            results += [
                error_pair,
                rows
                * np.concatenate(
                    [[trained.updates], trained.weights, trained.moments], axis=None
                ),
            ]
        return np.concatenate(results)

    @jointly
    def process_shards(shards: Iterable[tuple[int, Shard]]) -> dict[int, np.ndarray]:
        shard_metrics, shuffled_shards = {}, []
        # Evaluate and shuffle each shard while it is in the CPU cache, keeping only the shuffled copy.
        for shard_id, shard in shards:
            train_rows = (
                shard[TRAIN]
                if validate
                else np.concatenate([shard[split] for split in train_splits])
            )
            val_rows = shard[VALIDATION] if validate else shard[VALIDATION][:0]
            shard_metrics[shard_id] = len(train_rows), list(
                zip(compute_errors(train_rows), compute_errors(val_rows))
            )
            if shuffle_seed:
                shuffled_shards.append(shuffle_rows(shard_id, train_rows))
        learners_by_shard = [dict(enumerate(learners)) for _ in shard_metrics]
        for group in learner_groups.values():
            for shard_learners, trained in zip(
                learners_by_shard,
                trained_per_shard(
                    [learners[i] for i in group], shuffled_shards, batch_rows
                ),
            ):
                shard_learners.update(zip(group, trained))
        return {
            shard_id: pack_shard_result(
                *shard_metrics[shard_id], shard_learners.values()
            )
            for shard_id, shard_learners in zip(shard_metrics, learners_by_shard)
        }

    end_offsets = np.cumsum([3 + 3 * len(learner.weights) for learner in learners])
    averaged_learners, losses = [], []
    for learner, sums in zip(
        learners, np.split(examples.sum(process_shards), end_offsets[:-1])
    ):
        state = sums[3:].reshape(3, -1) / n_train
        averaged_learners.append(
            learner._replace(
                weights=state[0], moments=state[1:], updates=round(sums[2] / n_train)
            )
        )
        losses.append(
            (float(sums[0] / n_train), float(sums[1] / n_val) if n_val else None)
        )
    return averaged_learners, losses
