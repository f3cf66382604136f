"""Network hyperparameter search. Trials train together, so the data is read once per epoch, not once per trial."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np

from pricewright.errors import ParameterError
from pricewright.learning.checkpoints import TrainingStep
from pricewright.learning.network import OPTIMIZERS
from pricewright.learning.shards import ShardedExamples
from pricewright.learning.training import (
    NetworkSettings,
    Schedule,
    derive_seed,
    mean_squared_errors,
    run_epochs,
)
from pricewright.operators.splits import TEST, VALIDATION

# Search space: hidden layer widths and the natural logarithm of the learning rate.
WIDTH_RANGE = (10, 30)
LOG_LEARNING_RATE_RANGE = (-5, 0)

# Trials per search and epochs per trial.
NUM_TRIALS = 30
TRIAL_EPOCHS = 10
# Limits the data sent to and from each task to about a megabyte per pass.
TRIALS_PER_PASS = 32

# Parzen estimator parameters: fraction of trials considered good, kernel bandwidth and candidates per proposal.
GOOD_TRIAL_FRACTION = 0.25
BANDWIDTH = 0.2
NUM_CANDIDATES = 24

SETTINGS_SCHEMA = "dense_l1 int, dense_l2 int, learning_rate double, optimizer string"


@dataclass(frozen=True)
class Trial:
    """The result of evaluating one hyperparameter configuration. `loss` is None if the trial diverged."""

    number: int
    settings: NetworkSettings
    epochs: Sequence[TrainingStep]
    loss: float | None

    @property
    def status(self) -> str:
        return "fail" if self.loss is None else "ok"


def sample_settings(seed: int, trial_nos: Iterable[int]) -> dict[int, NetworkSettings]:
    """Sample settings uniformly from the search space, independently for each trial number."""
    return {
        trial_no: _decode_settings(_create_trial_rng(seed, trial_no).random(4))
        for trial_no in trial_nos
    }


def propose_settings(
    seed: int, trial_nos: Iterable[int], previous_trials: Sequence[Trial]
) -> dict[int, NetworkSettings]:
    """Propose settings close to the best previous trials using TPE-style sampling (Bergstra et al., 2011).

    Candidates are sampled around the good trials, and the one with the highest ratio of good to bad
    density is selected. Falls back to random sampling until a trial has succeeded.
    """
    ranked_trials = sorted(
        previous_trials,
        key=lambda trial: math.inf if trial.loss is None else trial.loss,
    )
    if not ranked_trials or ranked_trials[0].loss is None:
        return sample_settings(seed, trial_nos)
    points = np.array([_encode_settings(trial.settings) for trial in ranked_trials])
    num_successful = sum(trial.loss is not None for trial in ranked_trials)
    good, bad = np.split(points, [math.ceil(GOOD_TRIAL_FRACTION * num_successful)])

    proposals = {}
    for trial_no in trial_nos:
        rng = _create_trial_rng(seed, trial_no)
        samples = rng.normal(rng.choice(good, NUM_CANDIDATES), BANDWIDTH)
        # Reflect out-of-range samples into the unit cube to avoid a bias towards its boundary.
        candidates = np.abs((samples + 1) % 2 - 1)
        proposals[trial_no] = _decode_settings(
            candidates[
                np.argmax(
                    _estimate_density(candidates, good)
                    / _estimate_density(candidates, bad)
                )
            ]
        )
    return proposals


def run_trials(
    examples: ShardedExamples,
    settings: Mapping[int, NetworkSettings],
    seed: int,
    objective: str = TEST,
    batch_rows: int = Schedule.batch_rows,
    on_epoch: Callable[[Mapping[int, TrainingStep]], None] | None = None,
) -> list[Trial]:
    """Train one network per entry in `settings` and evaluate each on the `objective` split.

    `on_epoch` receives the latest training steps keyed by trial number. A diverging trial produces NaN
    only in its own slice of each pass's result and does not affect the other trials.
    """
    if objective not in (TEST, VALIDATION):
        raise ParameterError(
            f"trials are judged on {TEST!r} or {VALIDATION!r}, not {objective!r}"
        )
    num_features = len(examples.scaler.features)
    trials = []
    for trial_nos in batched(settings, TRIALS_PER_PASS):
        learners = [
            settings[trial_no].new_learner(num_features, seed, trial_no)
            for trial_no in trial_nos
        ]
        steps_by_epoch = []
        for steps in run_epochs(
            examples, learners, seed, range(1, TRIAL_EPOCHS + 1), batch_rows
        ):
            steps_by_epoch.append(steps)
            if on_epoch:
                on_epoch(dict(zip(trial_nos, steps)))
        histories = list(zip(*steps_by_epoch))
        losses = mean_squared_errors(
            examples, [history[-1].learner for history in histories], objective
        )
        for trial_no, history, loss in zip(trial_nos, histories, losses):
            trials.append(
                Trial(
                    trial_no,
                    settings[trial_no],
                    history,
                    loss if math.isfinite(loss) else None,
                )
            )
    return trials


def get_best_trial(trials: Iterable[Trial]) -> Trial | None:
    """Return the trial with the lowest loss, breaking ties by lowest trial number, or None if all failed."""
    successful_trials = (trial for trial in trials if trial.loss is not None)
    return min(
        successful_trials, key=lambda trial: (trial.loss, trial.number), default=None
    )


def _create_trial_rng(seed: int, trial_no: int) -> np.random.Generator:
    return np.random.default_rng(derive_seed(seed, "settings", trial_no))


def _decode_settings(point: np.ndarray) -> NetworkSettings:
    """Convert a point in the normalised search space (the unit cube) to network settings."""
    dense_l1, dense_l2 = np.rint(np.interp(point[:2], (0, 1), WIDTH_RANGE))
    learning_rate = math.exp(np.interp(point[2], (0, 1), LOG_LEARNING_RATE_RANGE))
    optimizer_idx = min(int(point[3] * len(OPTIMIZERS)), len(OPTIMIZERS) - 1)
    return NetworkSettings(
        int(dense_l1), int(dense_l2), learning_rate, OPTIMIZERS[optimizer_idx]
    )


def _encode_settings(settings: NetworkSettings) -> list[float]:
    return [
        *np.interp([settings.dense_l1, settings.dense_l2], WIDTH_RANGE, (0, 1)),
        np.interp(math.log(settings.learning_rate), LOG_LEARNING_RATE_RANGE, (0, 1)),
        (OPTIMIZERS.index(settings.optimizer) + 0.5) / len(OPTIMIZERS),
    ]


def _estimate_density(candidates: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return a Parzen density estimate: one Gaussian kernel per centre plus a uniform prior, all equally weighted."""
    squared_distances = np.square(candidates[:, None] - centres[None]).sum(axis=2)
    kernels = (
        np.exp(-squared_distances / (2 * BANDWIDTH**2))
        / (BANDWIDTH * math.sqrt(math.tau)) ** candidates.shape[1]
    )
    return (1 + kernels.sum(axis=1)) / (1 + len(centres))
