"""NumPy implementation of a small stacked LSTM with a linear head, for use inside Spark tasks.

Weights are stored in one flat float32 vector. Arrays are laid out as (units, models, windows), so that each gate is
contiguous; ``gates`` refers to the input, forget and output gates.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of windows per batch, which bounds activation memory.
WINDOWS_AT_ONCE = 1024

_CACHE_LINE_BYTES = 64


@dataclass(frozen=True)
class Network:
    """An LSTM with ``layers`` layers of ``units`` hidden units that predicts the next value from ``inputs`` values.

    The head has a skip connection from the last input, so training can start from the best linear fit on that input.
    """

    inputs: int
    units: int
    layers: int

    def initial_weights(
        self, seed: int, slope: float = 1.0, intercept: float = 0.0
    ) -> np.ndarray:
        """Return small random weights, with the head initialized near the given linear fit on the last input.

        Exactly at the best fit, the gradient would be rounding noise, which Adam scales up to a full step.
        """
        num_weights = sum(rows * columns for rows, columns in self._shapes())
        weights = np.random.default_rng(seed).uniform(-1, 1, num_weights) / np.sqrt(
            self.units
        )
        weights[-self.units - 2 :] = [
            *weights[-self.units - 2 : -2] / 20,
            slope,
            intercept,
        ]
        return weights.astype(np.float32)

    def predict(self, weights: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Predict the next value for each row of ``windows``. Both arguments may have a leading model axis."""
        buffers = _ActivationBuffers(
            self, (math.prod(weights.shape[:-1]), windows.shape[-2]), weights.dtype
        )
        matrices = self._matrices(np.atleast_2d(weights))
        inputs = buffers.inputs(windows.reshape(*buffers.shape, self.inputs))
        return buffers.forward(matrices, *inputs).reshape(windows.shape[:-1])

    def extend(
        self, weights: np.ndarray, initial_windows: np.ndarray, steps: int
    ) -> np.ndarray:
        """Autoregressively forecast ``steps`` values for each row of ``weights`` from its initial window."""
        sequences = np.concatenate(
            [initial_windows, np.zeros((len(initial_windows), steps))], axis=1
        )
        for step in range(steps):
            sequences[:, step + self.inputs] = self.predict(
                weights, sequences[:, None, step : step + self.inputs]
            )[:, 0]
        return sequences[:, self.inputs :]

    def error_and_gradient(
        self, weights: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sum of squared errors and its gradient over all but the last window of ``values``.

        Both arguments may have a leading model axis, in which case shorter series must be right-padded with NaN.
        """
        gradient = np.zeros_like(weights)
        matrices, gradients = (
            self._matrices(np.atleast_2d(flat_params))
            for flat_params in (weights, gradient)
        )
        return (
            _accumulate_loss_and_gradients(
                self._chunks(values, weights.dtype), matrices, gradients
            ).reshape(weights.shape[:-1]),
            gradient,
        )

    def train(
        self, weights: np.ndarray, series: list[np.ndarray], learning_rates: list[float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train one row of ``weights`` per series, vectorized, with one full-batch Adam step per learning rate.

        Returns the trained weights and each series' mean squared error before every step and after the last.
        """
        padded_series = np.full(
            (len(series), max(map(len, series))), np.nan, weights.dtype
        )
        for row, values in zip(padded_series, series):
            row[: len(values)] = values
        window_counts = np.array(
            [len(values) - self.inputs - 1 for values in series], weights.dtype
        )
        batches = self._chunks(padded_series, weights.dtype)
        state = init_adam_state(weights)
        losses = []
        gradient = np.empty_like(weights)
        matrices = self._matrices(state[0])
        gradients = self._matrices(gradient)
        for epoch, learning_rate in enumerate([*learning_rates, 0.0], start=1):
            gradient.fill(0)
            losses.append(
                _accumulate_loss_and_gradients(
                    batches,
                    matrices,
                    gradients if epoch <= len(learning_rates) else None,
                )
            )
            state[:] = adam_step(
                state, gradient / window_counts[:, None], epoch, learning_rate
            )
        return state[0], (np.stack(losses) / window_counts).T

    def _shapes(self) -> list[tuple[int, int]]:
        input_sizes = [1] + [self.units] * (self.layers - 1)
        return [
            *(
                (4 * self.units, self.units + input_size + 1)
                for input_size in input_sizes
            ),
            (1, self.units + 2),
        ]

    def _matrices(self, flat_params: np.ndarray) -> list[np.ndarray]:
        """Return matrix views of ``flat_params`` for each layer's four gates, then the head, over (state, input, 1)."""
        views, offset = [], 0
        for rows, columns in self._shapes():
            views.append(
                flat_params[..., offset : offset + rows * columns].reshape(
                    *flat_params.shape[:-1], rows, columns
                )
            )
            offset += rows * columns
        return views

    def _chunks(self, values: np.ndarray, dtype: np.dtype) -> list[_WindowBatch]:
        """Split the sliding windows of ``values`` into batches. Batches of equal shape share activation buffers."""
        values = np.atleast_2d(values)
        valid_mask = (~np.isnan(values[:, self.inputs + 1 :])).astype(dtype)
        windows = sliding_window_view(
            np.nan_to_num(values[:, :-1]).astype(dtype), self.inputs + 1, axis=-1
        )
        split_indices = range(WINDOWS_AT_ONCE, windows.shape[1], WINDOWS_AT_ONCE)
        batches = list(
            zip(
                np.split(windows, split_indices, axis=1),
                np.split(valid_mask, split_indices, axis=1),
            )
        )
        buffers_by_shape = {
            shape: _ActivationBuffers(self, shape, dtype)
            for shape in {mask.shape for _, mask in batches}
        }
        return [
            _WindowBatch(
                buffers_by_shape[mask.shape],
                *buffers_by_shape[mask.shape].inputs(batch[..., :-1]),
                batch[..., -1].copy(),
                mask,
            )
            for batch, mask in batches
        ]


class _WindowBatch(NamedTuple):
    """A batch of windows reused across epochs. ``counted`` is a mask that is 0 for padded windows."""

    tape: _ActivationBuffers
    signals: np.ndarray
    top: np.ndarray
    targets: np.ndarray
    counted: np.ndarray


def _accumulate_loss_and_gradients(
    batches: list[_WindowBatch],
    matrices: list[np.ndarray],
    gradients: list[np.ndarray] | None,
) -> np.ndarray:
    """Return each model's sum of squared errors, accumulating its gradient into ``gradients`` if provided."""
    squared_error = np.zeros(len(matrices[0]))
    for buffers, inputs, top, targets, mask in batches:
        error = (buffers.forward(matrices, inputs, top) - targets) * mask
        squared_error += (error * error).sum(axis=-1)
        if gradients:
            buffers.backward(matrices, gradients, 2 * error[:, None, :], top)
    return squared_error


class _ActivationBuffers:
    """A network's activation buffers for a ``shape`` of (models, windows).

    They are allocated once and overwritten every epoch, because allocation costs more than the computation.
    """

    def __init__(
        self, network: Network, shape: tuple[int, int], dtype: np.dtype
    ) -> None:
        input_sizes = [1] + [network.units] * (network.layers - 1)
        self.shape = shape
        self.units = network.units
        self.dtype = dtype
        self.layers = [
            _LayerBuffers(network.inputs, network.units, input_size, shape, dtype)
            for input_size in input_sizes
        ]

    def inputs(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first layer's input and the head's input, ``top``, with space for the final hidden state."""
        top = np.ones(
            (len(windows), self.units + 2, windows.shape[1]),
            np.result_type(self.dtype, windows),
        )
        top[:, -2] = windows[..., -1]
        # Rescale from [0, 1] to [-2, 2], which lets the gates learn in far fewer epochs.
        return np.ascontiguousarray(4 * windows.transpose(2, 0, 1)[:, None] - 2), top

    def forward(
        self, matrices: list[np.ndarray], activations: np.ndarray, top: np.ndarray
    ) -> np.ndarray:
        """Run the forward pass on the arrays from :meth:`inputs` and return the predictions."""
        for layer, matrix in zip(self.layers, matrices):
            activations = layer.forward(matrix, activations)
        top[:, :-2] = _swap_unit_and_model_axes(activations[-1])
        return (matrices[-1] @ top)[:, 0]

    def backward(
        self,
        matrices: list[np.ndarray],
        gradients: list[np.ndarray],
        d_output: np.ndarray,
        top: np.ndarray,
    ) -> None:
        """Backpropagate ``d_output`` through time for the latest forward pass, accumulating into ``gradients``."""
        gradients[-1] += d_output @ top.mT
        d_upstream = _swap_unit_and_model_axes(
            matrices[-1][..., : self.units].mT * d_output
        )[None]
        for layer_index, layer in reversed(list(enumerate(self.layers))):
            d_upstream = layer.backward(
                matrices[layer_index],
                gradients[layer_index],
                d_upstream,
                passes_down=layer_index > 0,
            )


class _LayerBuffers:
    """One layer's buffers for all time steps. ``stacked`` concatenates the hidden state, input and a 1 for the bias."""

    def __init__(
        self,
        steps: int,
        units: int,
        input_size: int,
        shape: tuple[int, int],
        dtype: np.dtype,
    ) -> None:
        self.units = units
        self.one = np.array(1, dtype)
        self.half = np.array(0.5, dtype)
        self.stacked = _aligned_zeros(
            (steps + 1, units + input_size + 1, *shape), dtype
        )
        self.stacked[:, -1] = 1
        self.d_signals = np.empty((steps, input_size, *shape), dtype)
        # Scratch rows: four pre-activations or their gradients, the hidden and cell state gradients, five temporaries.
        self.work = _aligned_zeros((11, units * math.prod(shape)), dtype)
        self.rows = tuple(self.work)
        self.sums = _swap_unit_and_model_axes(self.work[:4].reshape(-1, *shape))
        self.d_state = _swap_unit_and_model_axes(self.work[4].reshape(-1, *shape))
        # The accumulated gradient and each time step's contribution, transposed for a faster matmul.
        self.d_matrix = np.zeros(
            (steps + 1, shape[0], units + input_size + 1, 4 * units), dtype
        )
        # Per time step: the three gates, the candidate, tanh of the new cell state, and the previous cell state.
        activation_cache = _aligned_zeros(
            (steps + 1, 6, units * math.prod(shape)), dtype
        )
        self.steps = [
            (
                _swap_unit_and_model_axes(stacked),
                step_cache[:5],
                step_cache[:4],
                step_cache[:3],
                *step_cache,
                cell,
                hidden.ravel(),
            )
            for stacked, step_cache, cell, hidden in zip(
                self.stacked,
                activation_cache,
                activation_cache[1:, 5],
                self.stacked[1:, :units],
            )
        ]

    def forward(self, matrix: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Return the hidden state after each time step of ``inputs``."""
        self.stacked[:-1, self.units : -1] = inputs
        # sigmoid(x) = (tanh(x / 2) + 1) / 2, so one tanh call covers both the gates and the candidate.
        scaled_matrix = matrix.copy()
        half = self.half
        preactivations = self.work[:4]
        scratch = self.rows[0]
        scaled_matrix[:, : 3 * self.units] *= half
        for step, buffers in enumerate(self.steps):
            (
                stacked,
                _,
                activations,
                gates,
                input_gate,
                forget_gate,
                output_gate,
                candidate,
                cell_tanh,
                prev_cell,
                cell,
                hidden,
            ) = buffers
            # All steps share one pre-activation buffer, because matmul is fastest when its output is in the CPU cache.
            if step:
                np.matmul(scaled_matrix, stacked, self.sums)
                np.tanh(preactivations, activations)
            else:
                # The hidden and cell states start at zero, so skip the recurrent weights and the forget gate.
                np.matmul(
                    scaled_matrix[..., self.units :],
                    stacked[:, self.units :],
                    self.sums,
                )
                np.tanh(preactivations[0], input_gate)
                np.tanh(preactivations[2:], activations[2:])
            gates *= half
            gates += half
            np.multiply(input_gate, candidate, cell)
            if step:
                cell += np.multiply(forget_gate, prev_cell, scratch)
            np.multiply(output_gate, np.tanh(cell, cell_tanh), hidden)
        return self.stacked[1:, : self.units]

    def backward(
        self,
        matrix: np.ndarray,
        gradient: np.ndarray,
        d_upstream: np.ndarray,
        passes_down: bool,
    ) -> np.ndarray:
        """Backpropagate ``d_upstream``, the gradients of the last hidden states, accumulating into ``gradient``.

        Returns the input gradients, which are only computed if ``passes_down`` is true.
        """
        (
            d_input_gate,
            d_forget_gate,
            d_output_gate,
            d_candidate,
            d_hidden,
            d_cell,
            *_,
            cell_tanh_derivative,
        ) = self.rows
        d_preactivations = self.work[:4]
        derivatives = self.work[6:]
        gate_derivatives = self.work[6:9]
        tanh_derivatives = self.work[9:]
        recurrent_weights = matrix[..., : self.units].mT
        input_weights = matrix[..., self.units : -1].mT
        self.work[4:6], self.d_matrix[0], pending_gradients = (
            0,
            gradient.mT,
            list(d_upstream),
        )
        for step, d_matrix in zip(reversed(range(len(self.steps))), self.d_matrix[1:]):
            (
                stacked,
                activations,
                _,
                gates,
                input_gate,
                forget_gate,
                output_gate,
                candidate,
                cell_tanh,
                prev_cell,
                _,
                _,
            ) = self.steps[step]
            if pending_gradients:
                d_hidden += pending_gradients.pop().ravel()
            np.square(activations, derivatives)
            np.subtract(self.one, tanh_derivatives, tanh_derivatives)
            np.subtract(gates, gate_derivatives, gate_derivatives)
            np.multiply(d_hidden, cell_tanh, d_output_gate)
            d_hidden *= output_gate
            d_hidden *= cell_tanh_derivative
            d_cell += d_hidden
            np.multiply(d_cell, prev_cell, d_forget_gate)
            np.multiply(d_cell, candidate, d_input_gate)
            np.multiply(d_cell, input_gate, d_candidate)
            d_preactivations *= derivatives[:4]
            if step:
                np.matmul(stacked, self.sums.mT, d_matrix)
                d_cell *= forget_gate
                np.matmul(recurrent_weights, self.sums, self.d_state)
            else:
                np.matmul(
                    stacked[:, self.units :], self.sums.mT, d_matrix[:, self.units :]
                )
            if passes_down:
                np.matmul(
                    input_weights,
                    self.sums,
                    _swap_unit_and_model_axes(self.d_signals[step]),
                )
        gradient[:] = self.d_matrix.sum(axis=0).mT
        return self.d_signals


def _swap_unit_and_model_axes(array: np.ndarray) -> np.ndarray:
    """Convert between (units, models, windows) and (models, units, windows) without copying."""
    return array.swapaxes(0, 1)


def _aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate a zeroed, cache-line-aligned array, so that SIMD accesses do not cross cache lines."""
    size_bytes = math.prod(shape) * dtype.itemsize
    buffer = np.zeros(size_bytes + _CACHE_LINE_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][:size_bytes]
        .view(dtype)
        .reshape(shape)
    )


def adam_step(
    state: np.ndarray, gradient: np.ndarray, epoch: int, learning_rate: float
) -> np.ndarray:
    """Return ``state`` (weights, first moment, second moment) after one Adam update. ``epoch`` is 1-based."""
    weights, first_moment, second_moment = state
    first_moment = 0.9 * first_moment + 0.1 * gradient
    second_moment = 0.999 * second_moment + 0.001 * gradient * gradient
    update = (
        first_moment
        / (1 - 0.9**epoch)
        / (np.sqrt(second_moment / (1 - 0.999**epoch)) + 1e-8)
    )
    return np.array([weights - learning_rate * update, first_moment, second_moment])


def init_adam_state(weights: np.ndarray) -> np.ndarray:
    """Return the initial ``state`` for :func:`adam_step`, with both moments set to zero."""
    return np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)])
