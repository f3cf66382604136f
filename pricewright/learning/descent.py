"""Deterministic full-batch gradient descent, with one pass over the training data per update."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from pricewright.learning import network
from pricewright.learning.checkpoints import CheckpointStore, TrainingStep
from pricewright.learning.network import Learner
from pricewright.learning.shards import ShardedExamples
from pricewright.operators.splits import TRAIN
from pricewright.session import background


def run_gradient_descent(
    examples: ShardedExamples, learners: Sequence[Learner], last_step: int
) -> Iterator[list[TrainingStep]]:
    """Yield each learner's state and loss, initially and after each update through `last_step`.

    All learners must have the same update count. They share each pass over the data.
    """
    for step_no in range(learners[0].updates, last_step + 1):
        results = _compute_losses_and_gradients(examples, learners)
        yield [
            TrainingStep(step_no, learner, loss)
            for learner, (loss, _) in zip(learners, results)
        ]
        with np.errstate(all="ignore"):
            learners = [
                learner.stepped(gradient)
                for learner, (_, gradient) in zip(learners, results)
            ]


def run_gradient_descent_with_checkpoints(
    examples: ShardedExamples,
    initial_learner: Learner,
    last_step: int,
    checkpoints: CheckpointStore,
) -> Learner:
    """Train through `last_step`, checkpointing each step and resuming from any existing checkpoints."""
    saved_steps = checkpoints.load()[:last_step]
    learner = saved_steps[-1].learner if saved_steps else initial_learner
    if learner.updates < last_step:
        with background(examples.blocks.sparkSession) as submit:
            for (step,) in run_gradient_descent(examples, [learner], last_step):
                if step.number > learner.updates:
                    submit(checkpoints.save, [step], examples.scaler)
                    learner = step.learner
    return learner


def _compute_losses_and_gradients(
    examples: ShardedExamples, learners: Sequence[Learner]
) -> list[tuple[float, np.ndarray]]:
    networks = [(learner.layers, learner.weights) for learner in learners]
    error_and_gradient = network.error_and_gradient

    def compute_shard_sums(_shard_no: int, shard: dict[str, np.ndarray]) -> np.ndarray:
        return np.concatenate(
            [
                np.append(*error_and_gradient(*params, shard[TRAIN]))
                for params in networks
            ]
        )

    end_offsets = np.cumsum([1 + len(weights) for _, weights in networks])
    means = np.split(
        examples.sum(compute_shard_sums) / examples.counts[TRAIN], end_offsets[:-1]
    )
    return [(float(mean[0]), mean[1:]) for mean in means]
