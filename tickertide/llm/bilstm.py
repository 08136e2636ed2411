"""Forward and backward passes of a small character-level BiLSTM-CRF.

Both directions are computed together in one stacked array, with the windows of a batch along the
last axis, so each time step takes about a dozen array operations regardless of batch size.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tickertide.llm import crf

# Maximum fraction of the cell state retained per character. This prevents state drift in windows
# longer than those seen in training, and lets a window's margin cover nearly all relevant context.
MAX_RETENTION = 0.95


class Network(NamedTuple):
    """BiLSTM-CRF parameters, or their gradients.

    ``gates[direction]`` maps hidden state, embedding and a constant 1 to the input, forget and
    output gates and the cell candidate. ``readout[direction]`` maps hidden state to label scores.
    """

    embedding: np.ndarray
    gates: np.ndarray
    readout: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls,
        vocab_size: int,
        embed_dim: int,
        units: int,
        n_labels: int,
        rng: np.random.Generator,
    ) -> Network:
        """Create a network with random weights and a positive forget gate bias."""
        gates = rng.normal(
            0, 0.5 / np.sqrt(units + embed_dim), (2, 4 * units, units + embed_dim + 1)
        )
        gates[:, units : 2 * units, -1] = 0.7
        params = (
            rng.normal(0, 0.3, (embed_dim, vocab_size)),
            gates,
            rng.normal(0, 0.3, (2, n_labels, units)),
            np.zeros((n_labels, 1)),
            np.zeros((n_labels, n_labels)),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def scores(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Compute emission scores ``[step, label, window]`` for symbols ``[step, window]``.

        If ``cache`` is given, each step's activations are appended to it for backpropagation.
        """
        (n_steps, n_windows), (_, n_labels, units) = symbols.shape, self.readout.shape
        # Direction is the middle axis so each gate is contiguous in memory across both directions.
        input_ids = np.stack([symbols, symbols[::-1]], axis=1).copy()
        inputs = np.ones((self.gates.shape[2], 2, n_windows), self.gates.dtype)
        activations = np.empty((4 * units, 2, n_windows), inputs.dtype)
        hidden, (cell, scratch) = inputs[:units], np.zeros(
            (2, units, 2, n_windows), inputs.dtype
        )
        hidden[:] = 0
        gates, (in_gate, forget_gate, out_gate, candidate) = activations[
            : 3 * units
        ], np.split(activations, 4)
        dir_inputs, dir_activations, dir_cell = (
            x.swapaxes(0, 1) for x in (inputs, activations, cell)
        )
        embedding_table = self.embedding.T.copy()
        embedded = inputs[units:-1].transpose(1, 2, 0)
        scores = np.broadcast_to(self.bias, (n_steps, n_labels, n_windows)).copy()

        for step in range(n_steps):
            embedded[:] = embedding_table.take(input_ids[step], axis=0)
            np.matmul(self.gates, dir_inputs, out=dir_activations)
            np.tanh(activations, out=activations)
            gates += 1
            gates *= 0.5
            cell *= MAX_RETENTION
            if cache is not None:
                cache.append(
                    (dir_inputs.copy(), dir_activations.copy(), dir_cell.copy())
                )
            cell *= forget_gate
            cell += np.multiply(in_gate, candidate, out=scratch)
            np.multiply(out_gate, np.tanh(cell, out=scratch), out=hidden)
            forward, backward = self.readout @ dir_inputs[:, :units]
            scores[step] += forward
            scores[~step] += backward
        return scores

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> Network:
        """Compute gradients of the negative log-likelihood of labels ``[step, window]``."""
        cache: list = []
        scores = self.scores(symbols, cache)
        (n_steps, n_labels, n_windows), units = scores.shape, self.readout.shape[2]
        d_scores, d_transitions = crf.compute_loss_gradients(
            scores.transpose(2, 0, 1).reshape(-1, n_labels),
            np.full(n_windows, n_steps),
            self.transitions,
            labels.T.ravel(),
        )
        d_scores = d_scores.reshape(n_windows, n_steps, n_labels).transpose(1, 2, 0)
        d_outputs = np.stack([d_scores, d_scores[::-1]], axis=1).copy()

        d_gates = np.zeros_like(self.gates)
        d_readout = np.zeros_like(self.readout)
        d_embedded = np.zeros((len(self.embedding), n_steps, n_windows), scores.dtype)
        d_hidden = d_cell = 0
        for step in reversed(range(n_steps)):
            inputs, activations, prev_cell = cache[step]
            in_gate, forget_gate, out_gate, candidate = activations.reshape(
                2, 4, units, -1
            ).swapaxes(0, 1)
            tanh_cell = np.tanh(forget_gate * prev_cell + in_gate * candidate)
            d_readout += d_outputs[step] @ (out_gate * tanh_cell).swapaxes(1, 2)
            d_hidden = d_hidden + self.readout.swapaxes(1, 2) @ d_outputs[step]
            d_cell = d_cell + d_hidden * out_gate * (1 - tanh_cell * tanh_cell)
            gate_grads = (
                d_cell * candidate,
                d_cell * prev_cell,
                d_hidden * tanh_cell,
                d_cell * in_gate,
            )
            d_activations = np.concatenate(gate_grads, axis=1)
            gates = activations[:, : 3 * units]
            d_activations[:, : 3 * units] *= 2 * gates * (1 - gates)
            d_activations[:, 3 * units :] *= 1 - candidate * candidate
            d_gates += d_activations @ inputs.swapaxes(1, 2)
            d_inputs = self.gates.swapaxes(1, 2) @ d_activations
            d_hidden = d_inputs[:, :units]
            d_cell = d_cell * forget_gate * MAX_RETENTION
            d_embedded[:, step] += d_inputs[0, units:-1]
            d_embedded[:, ~step] += d_inputs[1, units:-1]

        vocab_size = self.embedding.shape[1]
        d_embedding = [
            np.bincount(symbols.ravel(), row.ravel(), vocab_size) for row in d_embedded
        ]
        d_bias = d_scores.sum(axis=(0, 2))[:, None]
        return Network(np.array(d_embedding), d_gates, d_readout, d_bias, d_transitions)
