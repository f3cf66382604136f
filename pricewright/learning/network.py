"""NumPy routines that run within a single task for a dense network with ReLU hidden layers.

Weights are stored as one flat vector, layer by layer: the inputs-by-units matrix in row-major
order, then the biases. An example is a row of standardised inputs, a constant 1 and the label;
the dtype of the examples determines the precision of the matrix products.

This module imports nothing from the package and is pickled by value, so the package does not
have to be installed on the executors.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched, groupby, pairwise
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Decay rates for the two optimizers, and the epsilon that prevents division by zero.
ADAM_BETAS = (0.9, 0.999)
ADADELTA_DECAY = 0.95
EPSILON = 1e-7

# Rows per chunk: small enough to fit in the CPU cache, and a multiple of the usual BLAS tile widths.
CHUNK_ROWS = 1152
# The moments of a dead ReLU unit decay towards subnormal floats, which are very slow, so they are flushed to zero.
_NEGLIGIBLE_MOMENT = 1e-30
_UPDATES_BETWEEN_FLUSHES = 64
# Weights updated at a time: enough to amortise NumPy call overhead, few enough to fit in the CPU cache.
STACK_WEIGHTS = 30_000
# Number of float32 values per CPU cache line.
_FLOATS_PER_CACHE_LINE = 16


def layer_matrices(layers: Sequence[int], weights: np.ndarray) -> list[np.ndarray]:
    """Return per-layer views of a flat weight vector, or stack of vectors, with one row per input and biases last."""
    matrices, start = [], 0
    for fan_in, fan_out in pairwise(layers):
        stop = start + (fan_in + 1) * fan_out
        matrices.append(
            weights[..., start:stop].reshape(*weights.shape[:-1], fan_in + 1, fan_out)
        )
        start = stop
    return matrices


def initialize_weights(layers: Sequence[int], rng: np.random.Generator) -> np.ndarray:
    """Return Glorot uniform weights (Glorot and Bengio, 2010) with zero biases."""
    weights = np.zeros(
        sum((fan_in + 1) * fan_out for fan_in, fan_out in pairwise(layers))
    )
    for matrix, shape in zip(layer_matrices(layers, weights), pairwise(layers)):
        matrix[:-1] = rng.uniform(-1, 1, shape) * np.sqrt(6 / sum(shape))
    return weights


def predict(
    layers: Sequence[int], weights: np.ndarray, inputs: np.ndarray
) -> np.ndarray:
    """Return the prediction for each column of `inputs`.

    A matrix product sums partial tiles in a different order than full ones. Padding every chunk
    to full size avoids partial tiles, so equal inputs give bit-identical results in any batch.
    """
    num_examples = inputs.shape[1]
    matrices = layer_matrices(layers, weights)
    examples = np.zeros(
        ((num_examples // CHUNK_ROWS + 1) * CHUNK_ROWS, len(inputs) + 2), order="F"
    )
    examples[:num_examples, :-2], examples[:, -2] = inputs.T, 1
    return np.concatenate([outputs[0] for _, outputs in _forward(matrices, examples)])[
        :num_examples
    ]


def squared_error(
    layers: Sequence[int], weights: np.ndarray, examples: np.ndarray
) -> float:
    """Return the sum of squared errors over the examples. Fastest when they are in column-major order."""
    if not len(examples):
        return 0.0
    matrices = layer_matrices(layers, weights.astype(examples.dtype))
    residuals = (
        np.concatenate([outputs[0] for _, outputs in _forward(matrices, examples)])
        - examples[:, -1]
    )
    return sum(
        map(np.add.reduce, _split_into_chunks(np.square(residuals, dtype=float)))
    )


def squared_errors(learners: Sequence[Learner], examples: np.ndarray) -> list[float]:
    """Return each learner's `squared_error`, bit for bit, sharing one column-major copy of the examples."""
    column_major = np.asfortranarray(examples)
    # If the first layer has a single unit, changing the layout would change the BLAS summation order.
    return [
        squared_error(
            model.layers,
            model.weights,
            column_major if model.layers[1] > 1 else examples,
        )
        for model in learners
    ]


def error_and_gradient(
    layers: Sequence[int], weights: np.ndarray, examples: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the sum of squared errors and its gradient. The ReLU derivative at 0 is taken as 0."""
    matrices = layer_matrices(layers, weights.astype(examples.dtype))
    error, half_gradient = 0.0, np.zeros(len(weights))
    for (layer_inputs, outputs), labels in zip(
        _forward(matrices, examples), _split_into_chunks(examples[:, -1])
    ):
        delta = outputs - labels
        error += float(np.vdot(delta, delta))
        layer_grads = []
        for depth in reversed(range(len(matrices))):
            layer_grads.append(np.dot(layer_inputs[depth], delta.T))
            if depth:
                delta = np.dot(matrices[depth][:-1], delta)
                delta *= layer_inputs[depth][:-1] > 0
        half_gradient += np.concatenate(layer_grads[::-1], axis=None)
    return error, 2 * half_gradient


def _forward(
    matrices: list[np.ndarray], examples: np.ndarray
) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Run the forward pass, yielding each chunk's layer inputs and network outputs with one column per example.

    Every layer's input ends in a row of ones, so a single matrix product applies weights and biases.
    The layer inputs are overwritten by the next chunk.
    """
    for num_rows, chunks in groupby(_split_into_chunks(examples), len):
        hidden = [
            np.ones((matrix.shape[1] + 1, num_rows), examples.dtype)
            for matrix in matrices[:-1]
        ]
        # NumPy compares against an array of zeros several times faster than against the scalar 0.
        zeros = np.zeros((max(map(len, hidden), default=0), num_rows), examples.dtype)
        operands = [
            (matrix.T, layer[:-1], zeros[: len(layer) - 1])
            for matrix, layer in zip(matrices, hidden)
        ]
        for chunk in chunks:
            layer_inputs = [chunk[:, :-1].T, *hidden]
            for layer_input, (weights, activations, lower_bound) in zip(
                layer_inputs, operands
            ):
                np.maximum(
                    np.matmul(weights, layer_input, out=activations),
                    lower_bound,
                    out=activations,
                )
            yield layer_inputs, matrices[-1].T @ layer_inputs[-1]


def _split_into_chunks(examples: np.ndarray) -> list[np.ndarray]:
    return [
        examples[start : start + CHUNK_ROWS]
        for start in range(0, len(examples), CHUNK_ROWS)
    ]


def _adam(
    slope: np.ndarray, moments: np.ndarray, step_nos: Sequence[int], spare: np.ndarray
) -> np.ndarray:
    """Compute the Adam update (Kingma and Ba, 2015). Moments are running means of the gradient and its square."""
    (beta1, beta2), first_moment, second_moment = ADAM_BETAS, moments[0], moments[1]
    _update_running_mean(second_moment, np.square(slope, out=spare), beta2)
    np.sqrt(_correct_bias(second_moment, beta2, step_nos, spare), out=spare)
    spare += EPSILON
    _update_running_mean(first_moment, slope, beta1)
    return np.divide(
        _correct_bias(first_moment, beta1, step_nos, slope), spare, out=slope
    )


def _adadelta(
    slope: np.ndarray, moments: np.ndarray, _step_nos: Sequence[int], spare: np.ndarray
) -> np.ndarray:
    """Compute the Adadelta update (Zeiler, 2012). Moments are running means of the squared gradient and squared update."""
    _update_running_mean(moments[0], np.square(slope, out=spare), ADADELTA_DECAY)
    slope *= np.sqrt(np.add(moments[1], EPSILON, out=spare), out=spare)
    slope /= np.sqrt(np.add(moments[0], EPSILON, out=spare), out=spare)
    _update_running_mean(moments[1], np.square(slope, out=spare), ADADELTA_DECAY)
    return slope


def _update_running_mean(
    running_mean: np.ndarray, new_value: np.ndarray, decay: float
) -> None:
    """Update the exponential moving average in place. Overwrites `new_value`."""
    running_mean *= decay
    new_value *= 1 - decay
    running_mean += new_value


def _correct_bias(
    running_mean: np.ndarray, decay: float, step_nos: Sequence[int], spare: np.ndarray
) -> np.ndarray:
    """Return the bias-corrected running mean, given a single step number or one per row."""
    min_correction = running_mean.dtype.type(1 - decay ** min(step_nos))
    if min_correction == 1:
        return running_mean
    correction = (
        min_correction
        if len(step_nos) == 1
        else np.array([[1 - decay**step] for step in step_nos], running_mean.dtype)
    )
    return np.divide(running_mean, correction, out=spare)


# Each rule updates the moments in place and returns the weight update. It overwrites the gradient (`slope`) and a
# scratch buffer of the same shape (`spare`). Order matters: logged searches may refer to optimizers by index.
UPDATE_RULES = {"Adadelta": _adadelta, "Adam": _adam}
OPTIMIZERS = tuple(UPDATE_RULES)


class Learner(NamedTuple):
    """A network and the optimizer state needed to resume training."""

    layers: tuple[int, ...]
    weights: np.ndarray
    optimizer: str
    learning_rate: float
    moments: np.ndarray
    updates: int

    @classmethod
    def starting_at(
        cls,
        layers: Sequence[int],
        weights: np.ndarray,
        optimizer: str,
        learning_rate: float,
    ) -> Learner:
        return cls(
            tuple(layers),
            weights,
            optimizer,
            learning_rate,
            np.zeros((2, len(weights))),
            0,
        )

    def stepped(self, slope: np.ndarray) -> Learner:
        """Return a new learner after one optimizer step with the gradient `slope`."""
        moments = self.moments.astype(float)
        weight_update = UPDATE_RULES[self.optimizer](
            slope.copy(), moments, [self.updates + 1], np.empty_like(slope)
        )
        weights = self.weights - self.learning_rate * weight_update
        return Learner(
            self.layers,
            weights,
            self.optimizer,
            self.learning_rate,
            moments,
            self.updates + 1,
        )


def train_learners(
    learners: Sequence[Learner], batches: Iterable[np.ndarray]
) -> list[Learner]:
    """Return the learners after one optimizer step on the mean squared error of each batch.

    All learners must have the same depth, optimizer and update count.
    """
    stack = _LearnerStack(
        learners, copies=1, top_width=max(learner.layers[-2] for learner in learners)
    )
    for _, same_size_batches in groupby(batches, len):
        stack.train(_StackedBatches.of({0: np.array(list(same_size_batches))}))
    return stack.learners(0)


def trained_per_shard(
    learners: Sequence[Learner], shards: Sequence[np.ndarray], batch_rows: int
) -> list[list[Learner]]:
    """Train the learners on each shard independently, with results bit-identical to `train_learners`.

    Each shard is split as evenly as possible into the fewest batches of at most `batch_rows`, larger batches first.
    A stack is filled with shards before a second learner is added, because all its calls are vectorised over shards.
    """
    top_width = max(learner.layers[-2] for learner in learners)
    capacity = math.ceil(
        STACK_WEIGHTS / np.mean([len(learner.weights) for learner in learners])
    )
    shard_batches = [_group_batches_by_size(shard, batch_rows) for shard in shards]
    trained = [[] for _ in shards]
    for shard_indices in batched(range(len(shards)), capacity):
        copy_batches = [shard_batches[shard_idx] for shard_idx in shard_indices]
        batches_by_size = [
            _StackedBatches.of(
                {
                    copy_idx: batches[size]
                    for copy_idx, batches in enumerate(copy_batches)
                    if size in batches
                }
            )
            for size in sorted(set().union(*copy_batches), reverse=True)
        ]
        for learner_group in batched(
            learners, math.ceil(capacity / len(shard_indices))
        ):
            stack = _LearnerStack(learner_group, len(shard_indices), top_width)
            for steps in batches_by_size:
                stack.train(steps)
            for copy_idx, shard_idx in enumerate(shard_indices):
                trained[shard_idx] += stack.learners(copy_idx)
    return trained


def _group_batches_by_size(
    examples: np.ndarray, batch_rows: int
) -> dict[int, np.ndarray]:
    if not len(examples):
        return {}
    base_size, remainder = divmod(len(examples), math.ceil(len(examples) / batch_rows))
    groups = zip(
        (base_size + 1, base_size), np.split(examples, [remainder * (base_size + 1)])
    )
    return {
        size: group.reshape(-1, size, group.shape[1])
        for size, group in groups
        if len(group)
    }


def _aligned_zeros(*shape: int) -> np.ndarray:
    """Allocate float32 zeros aligned to a cache line, where SIMD instructions are fastest."""
    buffer = np.zeros(math.prod(shape) + _FLOATS_PER_CACHE_LINE, np.float32)
    offset = -(buffer.ctypes.data // buffer.itemsize) % _FLOATS_PER_CACHE_LINE
    return buffer[offset : offset + math.prod(shape)].reshape(shape)


def _padded_row_size(width: int) -> int:
    """Round `width` up to whole cache lines if the padding is small, since aligned rows speed up matrix products."""
    padding = -width % _FLOATS_PER_CACHE_LINE
    return width + padding if 4 * padding <= width else width


def _reshape_buffer(buffer: np.ndarray, *shape: int) -> np.ndarray:
    return buffer[: math.prod(shape)].reshape(shape)


class _StackedBatches(NamedTuple):
    """Equal-sized batches for the stack copies listed in `copies`, laid out so each step reads contiguous memory.

    `batches[n]` holds the n-th batch of every copy that has one. Copies are sorted by `counts` in descending order.
    """

    copies: list[int]
    counts: list[int]
    batches: np.ndarray

    @classmethod
    def of(cls, batches_by_copy: Mapping[int, np.ndarray]) -> _StackedBatches:
        copies = sorted(
            batches_by_copy,
            key=lambda copy_idx: len(batches_by_copy[copy_idx]),
            reverse=True,
        )
        counts = [len(batches_by_copy[copy_idx]) for copy_idx in copies]
        batches = np.empty(
            (counts[0], len(copies), *batches_by_copy[copies[0]].shape[1:]), np.float32
        )
        for slot, (copy_idx, count) in enumerate(zip(copies, counts)):
            batches[:count, slot] = batches_by_copy[copy_idx]
        return cls(copies, counts, batches)


class _LearnerStack:
    """Copies of a group of learners, stacked to vectorise NumPy calls. Each copy trains on its own batches.

    A copy stores every learner's hidden layers unpadded, followed by all output layers. Only the output layers
    are padded, to `top_width` inputs, with zero weights whose gradient is always zero. A network's matrices have
    the same memory layout regardless of stack size, because the layout determines the BLAS summation order.
    """

    def __init__(
        self, learners: Sequence[Learner], copies: int, top_width: int
    ) -> None:
        self.team = learners
        self.top_width = top_width
        self.updates = np.full(copies, learners[0].updates)
        hidden_sizes = [
            len(learner.weights) - learner.layers[-2] - 1 for learner in learners
        ]
        self.ends = np.cumsum([*hidden_sizes, len(learners) * (top_width + 1)])
        size = (
            math.ceil(self.ends[-1] / _FLOATS_PER_CACHE_LINE) * _FLOATS_PER_CACHE_LINE
        )
        self.places = [
            np.concatenate(
                [hidden, output[: learner.layers[-2]], output[-1]], axis=None
            )
            for learner, hidden, output in zip(learners, *self._parts(np.arange(size)))
        ]
        # The state holds the weights and both moments, each indexed by copy.
        self.state = np.zeros((3, copies, size), np.float32)
        self.rates = np.zeros(size, np.float32)
        for learner, indices in zip(learners, self.places):
            self.state[..., indices] = np.array([learner.weights, *learner.moments])[
                :, None
            ]
            self.rates[indices] = learner.learning_rate

    def learners(self, copy_idx: int) -> list[Learner]:
        state = self.state[:, copy_idx]
        updates = int(self.updates[copy_idx])
        return [
            learner._replace(
                weights=state[0, indices], moments=state[1:, indices], updates=updates
            )
            for learner, indices in zip(self.team, self.places)
        ]

    def train(self, steps: _StackedBatches) -> None:
        """Run one optimizer step per batch for each copy.

        A copy's state is saved after its last batch. Its slot keeps computing unused results until half the slots
        are finished, at which point rebuilding the operations for a smaller stack is worth the setup cost.
        """
        num_active = len(steps.copies)
        updates = self.updates[steps.copies]
        batch_buffer = None
        # Axis 0 holds the weights, both moments and zero padding.
        state = _aligned_zeros(4, num_active, len(self.rates))
        state[:3] = self.state[:, steps.copies]
        for step_no, batches in enumerate(steps.batches, start=1):
            if batch_buffer is None or 2 * num_active <= len(batch_buffer):
                batch_buffer = _aligned_zeros(num_active, *batches.shape[1:])
                train_step = self._update_function(
                    state[:, :num_active], updates[:num_active], batch_buffer
                )
            batch_buffer[:num_active] = batches[:num_active]
            train_step(step_no)
            while num_active and steps.counts[num_active - 1] == step_no:
                num_active -= 1
                self.state[:, steps.copies[num_active]] = state[:3, num_active]
        self.updates[steps.copies] += steps.counts

    def _parts(self, values: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Return views of each learner's hidden layers as a flat vector and of all output layers as column vectors."""
        *hidden, output, _ = np.split(values, self.ends, axis=-1)
        return hidden, output.reshape(*values.shape[:-1], len(self.team), -1, 1)

    def _update_function(
        self, state: np.ndarray, prior_updates: np.ndarray, batches: np.ndarray
    ) -> Callable[[int], None]:
        """Return a function that runs step n after each copy's `prior_updates`, reading `batches` at call time."""
        weights = state[0]
        moments = state[1:3]
        grads = _aligned_zeros(*state.shape[1:])
        max_width = max(
            _padded_row_size(self.top_width),
            *(max(learner.layers) + 1 for learner in self.team),
        )
        # Reuse one buffer for all intermediate results so that it stays in the CPU cache.
        buffer = _aligned_zeros(
            max(grads.size, math.prod(batches.shape[:2]) * len(self.team) * max_width)
        )
        grad_ops = self._slope_calls(state[::3], batches, grads, buffer)
        scratch = _reshape_buffer(buffer, *grads.shape)
        update_rule = UPDATE_RULES[self.team[0].optimizer]
        learning_rates = (
            self.rates[0]
            if len(self.team) == 1
            else np.tile(self.rates, (len(weights), 1))
        )
        step_offsets = (
            prior_updates if np.ptp(prior_updates) else prior_updates[:1]
        ).tolist()
        flush_phases = -prior_updates % _UPDATES_BETWEEN_FLUSHES
        flush_masks = {
            phase: (flush_phases == phase)[:, None]
            for phase in set(flush_phases.tolist())
        }

        def train_step(step_no: int) -> None:
            for op in grad_ops:
                op()
            weight_update = update_rule(
                grads, moments, [offset + step_no for offset in step_offsets], scratch
            )
            weight_update *= learning_rates
            np.subtract(weights, weight_update, out=weights)
            if (phase := step_no % _UPDATES_BETWEEN_FLUSHES) in flush_masks:
                moments[(np.abs(moments) < _NEGLIGIBLE_MOMENT) & flush_masks[phase]] = 0

        return train_step

    def _slope_calls(
        self,
        padded_weights: np.ndarray,
        batches: np.ndarray,
        grads: np.ndarray,
        buffer: np.ndarray,
    ) -> list[Callable]:
        """Return the operations that fill `grads` with the gradient of each copy's mean squared error on its batch.

        `padded_weights` holds the weights followed by as many zeros. Backpropagation overwrites each layer's
        activations with their deltas. No matrix product reduces along the contiguous axis of both operands:
        on some CPUs, BLAS has a separate kernel for that case, which is slower and sums in a different order.
        """
        (hidden, output), (hidden_grads, output_grads) = self._parts(
            padded_weights[0]
        ), self._parts(grads)
        shapes, (copies, rows) = [
            learner.layers[:-1] for learner in self.team
        ], batches.shape[:2]
        matrices, grad_matrices = (
            list(zip(*map(layer_matrices, shapes, vectors)))
            for vectors in (hidden, hidden_grads)
        )
        zeros = _aligned_zeros(len(buffer))
        top_buffer = _aligned_zeros(
            copies, len(shapes), rows, _padded_row_size(self.top_width)
        )
        top_activations = (
            top_buffer[..., : self.top_width] if matrices else batches[:, None, :, :-2]
        )
        layer_outputs = [batches[..., :-1]] * len(shapes)
        forward_ops = []
        backward_ops = []
        mask_ops = []
        for depth, (layer_weights, layer_grads) in enumerate(
            zip(matrices, grad_matrices), start=1
        ):
            layer_inputs = layer_outputs
            widths = [shape[depth] for shape in shapes]
            is_top = depth == len(matrices)
            layer, layer_outputs = (
                (top_buffer.ravel(), top_activations.swapaxes(0, 1))
                if is_top
                else _allocate_hidden_layer(copies, rows, widths)
            )
            # Viewed as unsigned integers, ReLU outputs are 0 or at least 1, so one `sign` call gives the gradient mask.
            bits = layer.view(np.uint32)
            relu_mask = buffer[: len(layer)].view(np.uint32)
            layer_grad_ops = [partial(np.multiply, bits, relu_mask, bits)]
            propagate_ops = []
            transpose_buffer = _aligned_zeros(
                copies
                * max(widths)
                * _padded_row_size(max(shape[depth - 1] for shape in shapes))
            )
            for layer_input, matrix, grad_matrix, layer_output, width in zip(
                layer_inputs, layer_weights, layer_grads, layer_outputs, widths
            ):
                activations = layer_output[..., :width]
                fan_in = layer_input.shape[-1] - 1
                forward_ops.append(partial(np.matmul, layer_input, matrix, activations))
                layer_grad_ops.append(
                    partial(np.matmul, layer_input.mT, activations, grad_matrix)
                )
                if depth > 1:
                    transposed = _reshape_buffer(
                        transpose_buffer, copies, width, _padded_row_size(fan_in)
                    )[..., :fan_in]
                    propagate_ops.append(
                        partial(np.copyto, transposed, matrix[:, :-1].mT)
                    )
                    propagate_ops.append(
                        partial(
                            np.matmul, activations, transposed, layer_input[..., :-1]
                        )
                    )
            forward_ops.append(
                partial(np.maximum, layer, zeros[: len(layer)], out=layer)
            )
            backward_ops = layer_grad_ops + mask_ops + propagate_ops + backward_ops
            mask_ops = [partial(np.sign, bits, relu_mask)]

        # `matmul` is slow when the inner dimension is 1 (an outer product), so zero-pad that dimension to 2.
        padded_delta = _aligned_zeros(2, copies, len(shapes), rows)
        output_weights = self._parts(padded_weights)[1][..., :-1, 0]
        delta = padded_delta[0, ..., None]
        forward_ops += [
            partial(np.matmul, top_activations, output[..., :-1, :], delta),
            partial(np.add, delta, output[..., -1:, :], delta),
            partial(np.subtract, delta, batches[:, None, :, -1:], delta),
            partial(np.multiply, delta, np.array(2 / rows, np.float32), delta),
            partial(np.matmul, top_activations.mT, delta, output_grads[..., :-1, :]),
            partial(
                np.add.reduce,
                delta,
                axis=-2,
                keepdims=True,
                out=output_grads[..., -1:, :],
            ),
        ]
        propagate_ops = [
            partial(
                np.matmul,
                np.moveaxis(padded_delta, 0, -1),
                np.moveaxis(output_weights, 0, -2),
                top_activations,
            )
        ]
        return (
            forward_ops + mask_ops + propagate_ops + backward_ops
            if backward_ops
            else forward_ops
        )


def _allocate_hidden_layer(
    copies: int, rows: int, widths: Sequence[int]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Allocate one hidden layer's activation buffer for all learners, and return it with a view per learner.

    Each view ends in a column of ones, so the matrix products also apply the biases.
    """
    end_offsets = np.cumsum([copies * rows * (width + 1) for width in widths])
    buffer = _aligned_zeros(end_offsets[-1])
    buffer.fill(1)
    return buffer, [
        view.reshape(copies, rows, -1) for view in np.split(buffer, end_offsets[:-1])
    ]
