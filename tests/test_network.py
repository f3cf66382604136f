"""Tests for neural network numerics, optimizers and hyperparameter search that run without Spark."""

from __future__ import annotations

import math

import numpy as np
import pytest

from pricewright.errors import ParameterError
from pricewright.learning import network
from pricewright.learning.model import Model
from pricewright.learning.network import Learner
from pricewright.learning.search import (
    Trial,
    get_best_trial,
    sample_settings,
    propose_settings,
)
from pricewright.learning.training import NetworkSettings, has_plateaued
from pricewright.operators.scaling import Scaler
from tests.support import reference_forward_pass

SHAPES = [(3, 1), (3, 4, 1), (3, 5, 1, 2, 1)]


@pytest.fixture
def random():
    return np.random.default_rng(0)


def random_weights(layers, rng):
    return rng.normal(0.2, 1, network.initialize_weights(layers, rng).shape)


@pytest.mark.parametrize("layers", SHAPES)
def test_predictions_match_reference_forward_pass(layers, random):
    weights = random_weights(layers, random)
    inputs = random.normal(size=(1500, 3))
    expected = [reference_forward_pass(layers, weights, row) for row in inputs]
    assert network.predict(layers, weights, inputs.T) == pytest.approx(expected)


def test_predictions_are_independent_of_batching(random):
    layers = (7, 20, 20, 1)
    weights = random_weights(layers, random)
    inputs = random.normal(size=(7, 3000))
    all_predictions = network.predict(layers, weights, inputs)
    for batch_size in (0, 1, 7, 1025):
        indices = random.permutation(3000)[:batch_size]
        assert np.array_equal(
            network.predict(layers, weights, inputs[:, indices]),
            all_predictions[indices],
        )


@pytest.mark.parametrize("layers", SHAPES)
def test_gradient_matches_finite_differences(layers, random):
    weights = random_weights(layers, random)
    inputs = random.normal(size=(1500, 3))
    labels = random.normal(size=1500)
    examples = np.column_stack([inputs, np.ones(1500), labels])

    def compute_error(params):
        return np.square(network.predict(layers, params, inputs.T) - labels).sum()

    numerical_gradient = [
        (compute_error(weights + h) - compute_error(weights - h)) / 2e-7
        for h in 1e-7 * np.eye(len(weights))
    ]
    error, gradient = network.error_and_gradient(layers, weights, examples)
    assert [error, network.squared_error(layers, weights, examples)] == pytest.approx(
        [compute_error(weights)] * 2
    )
    assert gradient == pytest.approx(numerical_gradient, rel=1e-5, abs=1e-3)


def test_adam_first_step_size_equals_learning_rate():
    learner = Learner.starting_at((1, 1), np.zeros(2), "Adam", 0.1).stepped(
        np.array([500.0, -0.5])
    )
    assert learner.weights == pytest.approx([-0.1, 0.1])


@pytest.mark.parametrize("optimizer", network.OPTIMIZERS)
def test_stacked_networks_of_different_widths_match_individual_training(
    optimizer, random
):
    shapes = [(3, 4, 2, 1), (3, 2, 5, 1)]
    learners = [
        Learner.starting_at(
            shape, random_weights(shape, random), optimizer, 0.01 * shape[1]
        )
        for shape in shapes
    ]
    batches = random.normal(size=(70, 8, 5))
    batches[..., -2] = 1
    for standalone, stacked in zip(
        learners, network.train_learners(learners, batches.astype(np.float32))
    ):
        for batch in batches:
            standalone = standalone.stepped(
                network.error_and_gradient(
                    standalone.layers, standalone.weights, batch
                )[1]
                / len(batch)
            )
        assert stacked.updates == 70 and stacked.weights == pytest.approx(
            standalone.weights, abs=1e-4
        )


@pytest.mark.parametrize("optimizer", network.OPTIMIZERS)
@pytest.mark.parametrize(
    "shapes",
    [*([shape] for shape in SHAPES), [(3, 20, 12, 1), (3, 11, 30, 1)]],
    ids=str,
)
def test_stacked_shards_of_different_sizes_exactly_match_individual_training(
    shapes, optimizer, random
):
    learners = [
        Learner.starting_at(shape, random_weights(shape, random), optimizer, 0.01)
        for shape in shapes
    ]
    shards = [
        random.normal(size=(num_rows, 5)).astype(np.float32)
        for num_rows in (2200, 1, 2240, 0, 33, 2113)
    ]
    for shard, shard_learners in zip(
        shards, network.trained_per_shard(learners, shards, 32), strict=True
    ):
        batches = (
            np.array_split(shard, math.ceil(len(shard) / 32)) if len(shard) else []
        )
        for standalone, stacked in zip(
            network.train_learners(learners, batches), shard_learners, strict=True
        ):
            assert stacked.updates == len(batches)
            assert np.array_equal(
                stacked.weights, standalone.weights
            ) and np.array_equal(stacked.moments, standalone.moments)


def test_narrow_network_updates_are_not_padded_to_max_width(random, monkeypatch):
    gradient_sizes = []
    original_update = network.UPDATE_RULES["Adam"]

    def update_spy(gradient, *args):
        gradient_sizes.append(gradient.size)
        return original_update(gradient, *args)

    monkeypatch.setitem(network.UPDATE_RULES, "Adam", update_spy)
    shapes = [(8, 10, 10, 1), (8, 30, 10, 1), (8, 10, 30, 1)]
    learners = [
        Learner.starting_at(shape, random_weights(shape, random), "Adam", 0.01)
        for shape in shapes
    ]
    network.trained_per_shard(
        learners, [random.normal(size=(32, 10)).astype(np.float32)], 32
    )
    assert (
        1
        <= sum(gradient_sizes) / sum(len(learner.weights) for learner in learners)
        < 1.1
    )


def test_exhausted_shards_are_excluded_from_updates(random, monkeypatch):
    update_counts = []
    original_update = network.UPDATE_RULES["Adam"]

    def update_spy(gradient, *args):
        update_counts.append(len(gradient))
        return original_update(gradient, *args)

    monkeypatch.setitem(network.UPDATE_RULES, "Adam", update_spy)
    learner = Learner.starting_at(
        SHAPES[1], random_weights(SHAPES[1], random), "Adam", 0.01
    )
    shards = [
        random.normal(size=(32 * num_batches, 5)).astype(np.float32)
        for num_batches in (2, 9, 2, 5)
    ]
    learners_by_shard = network.trained_per_shard([learner], shards, 32)
    assert [trained.updates for (trained,) in learners_by_shard] == [
        2,
        9,
        2,
        5,
    ] and sum(update_counts) == 18


@pytest.mark.parametrize("layers", SHAPES)
def test_stacked_update_matches_gradient_at_zero_activations(layers, random):
    learner = Learner.starting_at(
        layers, np.abs(network.initialize_weights(layers, random)), "Adam", 0.01
    )
    batch = random.normal(size=(32, 5))
    batch[:8, :3], batch[:, -2] = 0, 1
    standalone = learner.stepped(
        network.error_and_gradient(layers, learner.weights, batch)[1] / len(batch)
    )
    (stacked,) = network.train_learners([learner], [batch.astype(np.float32)])
    assert stacked.moments == pytest.approx(standalone.moments, rel=1e-4)


@pytest.mark.parametrize("optimizer", network.OPTIMIZERS)
@pytest.mark.parametrize("stack_weights", [1, 1000, 4000])
def test_results_are_identical_across_stack_sizes(
    optimizer, stack_weights, random, monkeypatch
):
    def train_and_get_state():
        learners_by_shard = network.trained_per_shard(learners, shards, 32)
        return np.hstack(
            [
                [learner.weights, *learner.moments]
                for group in learners_by_shard
                for learner in group
            ]
        )

    shapes = [(8, 13, 10, 1), (8, 30, 17, 1), (8, 10, 29, 1)]
    learners = [
        Learner.starting_at(
            shape, random_weights(shape, random), optimizer, 0.001 * shape[1]
        )
        for shape in shapes
    ]
    shards = [
        random.normal(size=(num_rows, 10)).astype(np.float32)
        for num_rows in (2200, 2113, 40)
    ]
    for shard in shards:
        shard[:, -2] = 1
    single_stack_state = train_and_get_state()
    monkeypatch.setattr(network, "STACK_WEIGHTS", stack_weights)
    assert np.array_equal(train_and_get_state(), single_stack_state)


@pytest.mark.parametrize("layers", [(7, 20, 20, 1), (8, 13, 30, 1), (8, 29, 10, 1)])
def test_stacked_update_exactly_matches_batch_first_backpropagation(layers, random):
    learner = Learner.starting_at(
        layers, random_weights(layers, random).astype(np.float32), "Adam", 0.01
    )
    batch = random.normal(size=(32, layers[0] + 2)).astype(np.float32)
    batch[:, -2] = 1
    w1, w2, w_out = network.layer_matrices(layers, learner.weights)
    hidden1 = np.insert(np.maximum(batch[:, :-1] @ w1, 0), layers[1], 1, axis=1)
    hidden2 = np.maximum(hidden1 @ w2, 0)
    output_gradient = (hidden2 @ w_out[:-1] + w_out[-1] - batch[:, -1:]) * (
        2 / len(batch)
    )
    w2_gradient = hidden1.T @ (output_gradient * w_out[:-1].T * (hidden2 > 0))
    (stacked,) = network.train_learners([learner], [batch])
    assert np.array_equal(
        network.layer_matrices(layers, stacked.moments[0])[1],
        w2_gradient * (1 - network.ADAM_BETAS[0]),
    )


@pytest.mark.parametrize("rows", [0, 1, 33, network.CHUNK_ROWS + 1, 3000])
def test_multi_network_errors_exactly_match_individual_evaluation(rows, random):
    shapes = [*SHAPES, (3, 1, 4, 1), (3, 20, 30, 1)]
    learners = [
        Learner.starting_at(shape, random_weights(shape, random), "Adam", 0.01)
        for shape in shapes
    ]
    examples = random.normal(size=(rows, 5)).astype(np.float32)
    expected = [
        network.squared_error(learner.layers, learner.weights, examples)
        for learner in learners
    ]
    assert network.squared_errors(learners, examples) == expected


def test_rebasing_onto_new_scaler_preserves_predictions(random):
    feature_names = ("a", "b", "c")
    model = Model(
        Scaler(feature_names, (1.0, 2.0, 3.0), (0.5, -2.0, 1.0)),
        SHAPES[1],
        random_weights(SHAPES[1], random),
    )
    rebased = model.rebased(Scaler(feature_names, (-4.0, 0.0, 9.0), (3.0, 1.0, 0.1)))
    inputs = random.normal(size=(3, 50))
    assert rebased.predictor(feature_names)(inputs) == pytest.approx(
        model.predictor(feature_names)(inputs)
    )


@pytest.mark.parametrize(
    ("losses", "stalled"),
    [
        ([5, 4, 4, 4], False),
        ([5, 4, 4, 4, 4], True),
        ([1, 9, 8, 7], True),
        ([5, 6, 7, 4.9], False),
        ([1, 1, 1], False),
    ],
)
def test_plateau_is_detected_after_three_epochs_without_improvement(losses, stalled):
    assert has_plateaued(losses) is stalled


@pytest.mark.parametrize(
    "faulty", [{"optimizer": "SGD"}, {"dense_l1": 0}, {"learning_rate": -0.1}], ids=str
)
def test_invalid_settings_raise_parameter_error(faulty):
    with pytest.raises(ParameterError):
        NetworkSettings(**faulty)


def test_sampled_settings_cover_search_space():
    sampled = sample_settings(1, range(4000))
    settings = list(sampled.values())
    log_learning_rates = [math.log(sample.learning_rate) for sample in settings]
    assert (
        {sample.dense_l1 for sample in settings}
        == {sample.dense_l2 for sample in settings}
        == set(range(10, 31))
    )
    assert np.quantile(log_learning_rates, [0, 0.25, 0.5, 1]) == pytest.approx(
        [-5, -3.75, -2.5, 0], abs=0.12
    )
    assert sum(sample.optimizer == "Adam" for sample in settings) == pytest.approx(
        2000, abs=120
    )
    assert sample_settings(1, [17])[17] == sampled[17] != sample_settings(2, [17])[17]


def test_proposed_settings_outperform_random_sampling():
    def loss(settings):
        return abs(math.log(settings.learning_rate) + 4) + (
            settings.optimizer != "Adam"
        )

    prior_trials = [
        Trial(number, sample, [], loss(sample))
        for number, sample in sample_settings(1, range(20)).items()
    ]
    proposed = propose_settings(1, range(20, 120), prior_trials).values()
    sampled = sample_settings(1, range(20, 120)).values()
    assert sum(map(loss, proposed)) < 0.6 * sum(map(loss, sampled))


def test_best_trial_has_lowest_loss_with_ties_broken_by_number():
    trials = [
        Trial(number, NetworkSettings(), [], loss)
        for number, loss in [(7, 0.5), (1, None), (3, 0.5), (2, 0.6)]
    ]
    assert get_best_trial(trials).number == 3
    assert get_best_trial(trials[1:2]) is None
