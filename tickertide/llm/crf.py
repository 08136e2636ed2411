"""Batched inference for linear-chain conditional random fields (CRFs)."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from tickertide.llm.batches import concat_ranges


class _Lattice:
    """Forward and backward messages for a batch of sequences, rescaled at each step.

    Items are packed in time-major order, longest sequence first, so that each step is one slice.
    """

    def __init__(
        self, scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
    ) -> None:
        self._running = batch_sizes = (len(lengths) - np.bincount(lengths).cumsum())[
            :-1
        ]
        seq_starts = (lengths.cumsum() - lengths)[np.argsort(-lengths, kind="stable")]
        self._items = seq_starts[concat_ranges(batch_sizes)] + np.repeat(
            np.arange(len(batch_sizes)), batch_sizes
        )
        step_starts = (batch_sizes.cumsum() - batch_sizes).tolist()
        steps = list(zip(step_starts, step_starts[1:], batch_sizes[1:].tolist()))

        likelihood = np.exp(scores - scores.max(axis=1, keepdims=True)).take(
            self._items, axis=0
        )
        exp_transitions = np.exp(transitions - transitions.max()).astype(scores.dtype)
        ones = np.ones_like(exp_transitions)
        forward = likelihood.copy()
        backward = np.ones_like(likelihood)
        for prev, curr, size in steps:
            forward_msg = forward[prev : prev + size].dot(exp_transitions)
            forward[curr : curr + size] *= forward_msg / forward_msg.dot(ones)
        for prev, curr, size in reversed(steps):
            backward_msg = (
                backward[curr : curr + size] * likelihood[curr : curr + size]
            ).dot(exp_transitions.T)
            backward[prev : prev + size] = backward_msg / backward_msg.dot(ones)
        self._likelihood = likelihood
        self._moves = exp_transitions
        self._summing = ones
        self._forward, self._backward = forward, backward

    def label_probabilities(self) -> np.ndarray:
        joint = self._forward * self._backward
        inverse_order = np.empty_like(self._items)
        inverse_order[self._items] = np.arange(len(inverse_order))
        return (joint / joint.dot(self._summing)).take(inverse_order, axis=0)

    def expected_transitions(self) -> np.ndarray:
        batch_sizes = self._running
        target_idx = np.arange(batch_sizes[:1].sum(), batch_sizes.sum())
        source_weights = self._forward[
            target_idx - np.repeat(batch_sizes[:-1], batch_sizes[1:])
        ]
        target_weights = self._backward[target_idx] * self._likelihood[target_idx]
        target_weights /= (
            source_weights @ self._moves * target_weights
        ) @ self._summing
        return source_weights.T @ target_weights * self._moves


def label_probabilities(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute each item's marginal label probabilities with the forward-backward algorithm.

    ``scores`` has one row per item and one column per label, with the sequences concatenated.
    ``transitions[a, b]`` is the score of a transition from label a to label b.
    """
    return _Lattice(scores, lengths, transitions).label_probabilities()


def compute_loss_gradients(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute negative log-likelihood gradients with respect to the scores and transitions."""
    lattice = _Lattice(scores, lengths, transitions)
    d_scores = lattice.label_probabilities()
    expected_counts = lattice.expected_transitions()
    d_scores[np.arange(len(labels)), labels] -= 1
    target_idx = np.flatnonzero(concat_ranges(lengths))
    n_labels = len(transitions)
    observed_counts = np.bincount(
        labels[target_idx - 1] * n_labels + labels[target_idx],
        minlength=n_labels * n_labels,
    )
    return d_scores, expected_counts - observed_counts.reshape(n_labels, n_labels)


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Decode the most likely labels ``[step, sequence]`` for scores ``[step, label, sequence]``."""
    path_scores = scores.copy()
    for step in range(1, len(path_scores)):
        path_scores[step] += (
            path_scores[step - 1][:, None] + transitions[:, :, None]
        ).max(axis=0)
    labels = np.empty((len(path_scores), path_scores.shape[2]), np.int8)
    labels[-1] = path_scores[-1].argmax(axis=0)
    for step in range(len(path_scores) - 2, -1, -1):
        labels[step] = (path_scores[step] + transitions[:, labels[step + 1]]).argmax(
            axis=0
        )
    return labels


def may_have_nonzero_labels(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask that is False for sequences whose Viterbi path is provably all zeros.

    That holds if no span of nonzero labels improves on the all-zero path, even with the best
    nonzero label at each step and the best transitions into, within and out of the span.
    """
    gain = transitions - transitions[0, 0]
    entry_gain = gain[0, 1:].max()
    inner_gain = gain[1:, 1:].max()
    exit_gain = gain[1:, 0].max()
    upper_bounds = scores[:, 1:].max(axis=1) - scores[:, 0]
    for prev, curr in pairwise(upper_bounds):
        curr += np.maximum(prev + inner_gain, entry_gain)
    upper_bounds[:-1] += exit_gain
    return upper_bounds.max(axis=0) >= 0
