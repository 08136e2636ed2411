"""Mini-batch forward and backward passes for stacked LSTM layers with a linear head.

Weights are stored in one flat vector, so that Spark can broadcast, average and store them as a
single value. Within the vector each layer is one matrix whose rows are, in order, its input kernel,
its recurrent kernel (LSTM layers only) and its bias. LSTM columns are four equal blocks: input
gate, forget gate, candidate and output gate.

Activations are laid out as ``[step, unit, sample]``, which keeps every gate contiguous.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import as_strided

MAX_BROADCAST_PARAMETERS = 1_000_000
_CACHE_LINE_BYTES = 64
# Matrix products with an inner dimension of exactly 256 are slow, so the gates are zero-padded.
_PADDING = 4


@dataclass(frozen=True)
class Architecture:
    """Layer sizes of a network; ``dropout`` holds the rate applied after each LSTM layer."""

    inputs: int = 8
    lstm_units: tuple[int, ...] = (64, 32)
    dropout: tuple[float, ...] = (0.2, 0.2)
    dense_units: tuple[int, ...] = (16, 1)
    time_steps: int = 60

    def __post_init__(self) -> None:
        if not self.lstm_units or len(self.dropout) != len(self.lstm_units):
            raise ValueError(
                "a network needs at least one LSTM layer and a dropout rate for each"
            )
        if self.dense_units[-1:] != (1,):
            raise ValueError("the last dense layer must have exactly one unit")

    @property
    def parameters(self) -> int:
        """The total parameter count, which is the length of the flat weight vector."""
        return sum(rows * columns for rows, columns in self.tensor_shapes().values())

    def require_broadcastable(self) -> None:
        """Raise ``ValueError`` if the parameter count exceeds the broadcast limit."""
        if self.parameters > MAX_BROADCAST_PARAMETERS:
            raise ValueError(
                f"{self.parameters} weights are too many to send with every task"
            )

    def tensor_shapes(self) -> dict[str, tuple[int, int]]:
        """Return each tensor's shape by name, ordered by position in the flat vector."""
        shapes, input_size = {}, self.inputs
        for layer_no, units in enumerate(self.lstm_units, start=1):
            shapes[f"lstm{layer_no}_kernel"] = (input_size, 4 * units)
            shapes[f"lstm{layer_no}_recurrent"] = (units, 4 * units)
            shapes[f"lstm{layer_no}_bias"] = (1, 4 * units)
            input_size = units
        for layer_no, units in enumerate(self.dense_units, start=1):
            shapes[f"dense{layer_no}_kernel"] = (input_size, units)
            shapes[f"dense{layer_no}_bias"] = (1, units)
            input_size = units
        return shapes

    def layers(self, weights: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Return the LSTM and dense layer matrices as views of a flat vector."""
        matrices, start, end = [], 0, 0
        for name, (rows, columns) in self.tensor_shapes().items():
            end += rows * columns
            if name.endswith("_bias"):
                matrices.append(weights[start:end].reshape(-1, columns))
                start = end
        num_lstm_layers = len(self.lstm_units)
        return matrices[:num_lstm_layers], matrices[num_lstm_layers:]

    def initial_weights(self, seed: int) -> np.ndarray:
        """Initialize Glorot-uniform kernels and orthogonal recurrent kernels.

        Biases start at 0, except for the forget gate bias, which starts at 1.
        """
        rng = np.random.default_rng(seed)
        tensors = []
        for name, (rows, columns) in self.tensor_shapes().items():
            if name.endswith("_kernel"):
                tensor = rng.uniform(-1, 1, (rows, columns)) * np.sqrt(
                    6 / (rows + columns)
                )
            elif name.endswith("_recurrent"):
                q, r = np.linalg.qr(rng.standard_normal((columns, rows)))
                tensor = (q * np.sign(np.diag(r))).T
            elif name.startswith("lstm"):
                tensor = np.repeat([0.0, 1.0, 0.0, 0.0], columns // 4)
            else:
                tensor = np.zeros(columns)
            tensors.append(tensor.ravel())
        return np.concatenate(tensors)


@dataclass(frozen=True, eq=False)
class Model:
    """A network architecture and its flat weight vector."""

    architecture: Architecture
    weights: np.ndarray

    @classmethod
    def untrained(cls, architecture: Architecture, seed: int = 0) -> Model:
        """Create a model with randomly initialized weights."""
        return cls(architecture, architecture.initial_weights(seed))


class Network:
    """Runs forward and backward passes on mini-batches, using the weight vector's dtype.

    The weights are not copied, so an optimizer may update them in place between batches. Work
    buffers are reused across batches.
    """

    def __init__(self, architecture: Architecture, weights: np.ndarray) -> None:
        self._architecture = architecture
        self._weights = weights
        self._recurrent, self._dense = architecture.layers(weights)
        self._layers: list[_LstmLayer] = []
        self._layers_made_for: tuple = ()

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Run inference, without dropout, on inputs of shape ``[sample, step, feature]``."""
        hidden = x.transpose(1, 2, 0)
        if self._weights.dtype == np.float64:
            return self._head(_compute_final_output(self._recurrent, hidden).T)[-1][
                :, 0
            ]
        for layer in self._lstm_layers(x, remember=False):
            hidden = layer.forward(hidden)
        return self._head(hidden[-1].T)[-1][:, 0]

    def loss_and_gradient(
        self, x: np.ndarray, y: np.ndarray, rng: np.random.Generator
    ) -> tuple[float, np.ndarray]:
        """Return a batch's mean squared error with dropout, and its gradient as a flat vector."""
        layers = self._lstm_layers(x, remember=True)
        dtype = self._weights.dtype.type
        hidden = x.transpose(1, 2, 0)
        mask = None
        masks = []
        for layer, rate in zip(layers, self._architecture.dropout):
            outputs = layer.forward(hidden, mask)
            hidden = outputs[-1:] if layer is layers[-1] else outputs
            mask = None
            if rate:
                draws = rng.random(hidden.shape, np.float32)
                mask = draws.astype(dtype, copy=False)
                np.multiply(draws >= rate, dtype(1 / (1 - rate)), out=mask)
            masks.append(mask)
        *activations, output = self._head(
            (hidden if mask is None else hidden * mask)[-1].T
        )
        error = output - y[:, None]

        gradient = np.empty_like(self._weights)
        d_recurrent, d_dense = self._architecture.layers(gradient)
        d_hidden = error * (2 / len(y))
        for matrix, d_matrix, inputs in reversed(
            list(zip(self._dense, d_dense, activations))
        ):
            d_matrix[:-1], d_matrix[-1] = inputs.T @ d_hidden, d_hidden.sum(axis=0)
            d_hidden = d_hidden @ matrix[:-1].T
        d_outputs = d_hidden.T[None]
        for layer, mask, d_matrix in reversed(list(zip(layers, masks, d_recurrent))):
            if mask is not None:
                d_outputs *= mask
            d_outputs = layer.backward(
                d_outputs, d_matrix, to_inputs=layer is not layers[0]
            )
        return float(np.mean(np.square(error))), gradient

    def _lstm_layers(self, x: np.ndarray, remember: bool) -> list[_LstmLayer]:
        cache_key = (x.shape[1], len(x), remember)
        if cache_key != self._layers_made_for:
            self._layers = [
                _LstmLayer(matrix, *cache_key) for matrix in self._recurrent
            ]
            self._layers_made_for = cache_key
        return self._layers

    def _head(self, inputs: np.ndarray) -> list[np.ndarray]:
        activations = [inputs]
        for matrix in self._dense:
            activations.append(activations[-1] @ matrix[:-1] + matrix[-1])
        return activations


class _LstmLayer:
    """An LSTM layer with preallocated buffers for a fixed batch shape.

    If ``remember`` is set, every step's activations are stored for ``backward``. Otherwise all
    steps share one gate buffer, which stays in the CPU cache. Per-step arrays are so small that
    NumPy call overhead dominates, so views are created once and ``out`` is passed positionally.
    """

    def __init__(
        self, matrix: np.ndarray, steps: int, samples: int, remember: bool
    ) -> None:
        rows = len(matrix)
        units = matrix.shape[1] // 4
        zeros = partial(_allocate_aligned_zeros, matrix.dtype)

        def allocate_steps(num_steps: int, num_rows: int) -> np.ndarray:
            if remember:
                return zeros(num_steps, num_rows, samples)
            shared = zeros(num_rows, samples)
            return as_strided(shared, (num_steps, *shared.shape), (0, *shared.strides))

        self._matrix = matrix
        self._width = rows - units - 1
        # Each step multiplies the matrix by [input, previous output, 1] in a single call.
        self._operands = zeros(steps + 1, rows, samples)
        self._operands[:, -1] = 1
        self._d_operands = allocate_steps(steps + 1, rows - 1)
        # sigmoid(z) = tanh(z / 2) / 2 + 1 / 2, so one tanh call covers all four blocks.
        self._halving = np.repeat(
            np.array([[0.5], [0.5], [1], [0.5]], matrix.dtype), units, axis=0
        )
        self._halved = zeros(4 * units, rows)
        self._d_step = zeros(rows, 4 * units)
        self._kernels = zeros(rows - 1, 4 * units + _PADDING)
        self._d_padded = zeros(4 * units + _PADDING, samples)
        self._d_by_sample = zeros(samples, 4 * units)
        self._scratch = zeros(4 * units, samples)
        self._d_state = zeros(2, units, samples)

        gates = allocate_steps(steps, 4 * units)
        cells = allocate_steps(steps + 1, units)
        self._first_cell, self._outputs = cells[0], self._operands[1:, self._width : -1]
        blocks = (gates, gates[:, : 2 * units], *np.split(gates, 4, axis=1))
        states = (cells, cells[1:], allocate_steps(steps, units), self._outputs)
        self._steps = list(zip(self._operands, zip(*blocks), zip(*states)))

    def forward(self, inputs: np.ndarray, mask: np.ndarray | None = None) -> np.ndarray:
        """Apply the dropout ``mask`` to the inputs and return all outputs, from a zero state."""
        if mask is None:
            self._operands[:-1, : self._width] = inputs
        else:
            np.multiply(inputs, mask, out=self._operands[:-1, : self._width])
        self._first_cell[:] = 0
        scaled_weights = np.multiply(self._matrix.T, self._halving, out=self._halved)
        half = np.array(0.5, scaled_weights.dtype)
        add = np.add
        multiply = np.multiply
        tanh = np.tanh
        for operand, blocks, (prev_cell, cell, tanh_cell, output) in self._steps:
            gates, in_forget_gates, in_gate, forget_gate, candidate, out_gate = blocks
            # Unlike the stored per-step gates, the scratch buffer is already in the CPU cache.
            tanh(scaled_weights.dot(operand, self._scratch), gates)
            for sigmoid in (in_forget_gates, out_gate):
                add(multiply(sigmoid, half, sigmoid), half, sigmoid)
            add(
                multiply(forget_gate, prev_cell, cell),
                multiply(in_gate, candidate, tanh_cell),
                cell,
            )
            multiply(out_gate, tanh(cell, tanh_cell), output)
        return self._outputs

    def backward(
        self, d_outputs: np.ndarray, d_matrix: np.ndarray, to_inputs: bool
    ) -> np.ndarray | None:
        """Backpropagate through time into ``d_matrix``; return input gradients if ``to_inputs``.

        ``d_outputs`` may cover only the last steps if the earlier outputs were unused.
        """
        d_padded, factors, (d_cell, d_hidden) = (
            self._d_padded,
            self._scratch,
            self._d_state,
        )
        d_gates = d_padded[:-_PADDING]
        add = np.add
        multiply = np.multiply
        subtract = np.subtract
        in_factor, forget_factor, candidate_factor, out_factor = factors.reshape(
            4, *d_cell.shape
        )
        one = np.array(1, d_matrix.dtype)
        recurrent = self._kernels[self._width :]
        self._kernels[:, :-_PADDING], d_matrix[:], self._d_state[:] = (
            self._matrix[:-1],
            0,
            0,
        )
        first_used_step = len(self._steps) - len(d_outputs)
        d_by_sample = self._d_by_sample
        for step in reversed(range(len(self._steps))):
            operand, blocks, (prev_cell, _, tanh_cell, output) = self._steps[step]
            gates, _, in_gate, forget_gate, candidate, out_gate = blocks
            if step >= first_used_step:
                add(d_hidden, d_outputs[step - first_used_step], d_hidden)
            # The derivative is (1 - s) * s for a sigmoid s, and (1 - t) * (1 + t) for a tanh t.
            subtract(one, gates, d_gates)
            subtract(out_gate, multiply(output, tanh_cell, out_factor), out_factor)
            add(d_cell, multiply(d_hidden, out_factor, out_factor), d_cell)

            multiply(d_hidden, output, out_factor)
            multiply(d_cell, in_gate, candidate_factor)
            add(
                candidate_factor,
                multiply(candidate_factor, candidate, in_factor),
                candidate_factor,
            )
            multiply(multiply(d_cell, forget_gate, d_cell), prev_cell, forget_factor)
            multiply(d_gates, factors, d_gates)

            if to_inputs:
                d_hidden = self._kernels.dot(d_padded, self._d_operands[step])[
                    self._width :
                ]
            elif step:
                recurrent.dot(d_padded, d_hidden)
            # Copying to a contiguous buffer first is faster than multiplying by a transposed view.
            d_by_sample[:] = d_gates.T
            add(d_matrix, operand.dot(d_by_sample, self._d_step), d_matrix)
        return self._d_operands[:-1, : self._width] if to_inputs else None


def _compute_final_output(matrices: list[np.ndarray], inputs: np.ndarray) -> np.ndarray:
    """Compute the final output of stacked LSTM layers in float64, storing only the current step.

    All layers share one array of ``[input, 1, first output, 1, second output, ...]``, in which each
    layer's operand is a contiguous slice. At this precision ``exp2`` costs half as much as tanh.
    With ``k = -2 / ln 2``, a gate therefore divides by ``1 + 2**(k * z / 2)``, and ``tanh(z)`` is
    ``2 / (1 + 2**(k * z)) - 1``. Cell states are scaled by ``k``. Overflow saturates to the
    correct limit.

    Each gate uses a separate matrix product. BLAS computes such small products in place, whereas
    a fused product of all four would copy the weights at every step.
    """
    (_, input_size, samples), zeros = inputs.shape, partial(
        _allocate_aligned_zeros, matrices[0].dtype
    )
    state = zeros(
        input_size + sum(matrix.shape[1] // 4 + 1 for matrix in matrices), samples
    )
    layers, start, k = [], 0, -2 / math.log(2)
    for matrix in matrices:
        units = matrix.shape[1] // 4
        operand = state[start : start + len(matrix)]
        factors = np.repeat([k / 2, k / 2, k, k / 2], units)
        kernel, recurrent, bias = np.split(matrix * factors, [-units - 1, -1])
        scaled = zeros(4, units, len(matrix))
        gates = zeros(4, units, samples)
        scaled[:] = np.vstack([kernel, bias, recurrent]).T.reshape(scaled.shape)
        operand[len(kernel)], start = 1, start + len(kernel) + 1
        cell = zeros(units, samples)
        output = operand[-units:]
        layers.append((scaled, operand, gates, *gates, cell, output))

    with np.errstate(over="ignore"):
        for step_input in inputs:
            state[:input_size] = step_input
            for (
                scaled,
                operand,
                gates,
                in_gate,
                forget_gate,
                candidate,
                out_gate,
                cell,
                output,
            ) in layers:
                np.exp2(np.matmul(scaled, operand, out=gates), out=gates)
                gates += 1.0
                np.subtract(
                    np.divide(2 * k, candidate, out=candidate), k, out=candidate
                )
                cell /= forget_gate
                cell += np.divide(candidate, in_gate, out=candidate)
                np.add(np.exp2(cell, out=output), 1.0, out=output)
                np.subtract(np.divide(2.0, output, out=output), 1.0, out=output)
                output /= out_gate
    return state[start:]


def _allocate_aligned_zeros(dtype: np.dtype, *shape: int) -> np.ndarray:
    """Allocate a zeroed array aligned to a cache line for faster SIMD reads."""
    num_bytes = math.prod(shape) * dtype.itemsize
    buffer = np.zeros(num_bytes + _CACHE_LINE_BYTES, np.uint8)
    offset = -buffer.ctypes.data % _CACHE_LINE_BYTES
    return buffer[offset : offset + num_bytes].view(dtype).reshape(shape)
