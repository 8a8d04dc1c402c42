"""A small convolutional network that classifies fixed-length windows of bytes.

It consists of a byte embedding, convolution filters of several widths, global max pooling, and a softmax layer
that turns the pooled values into class probabilities.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_SIZE = 64
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)

# All filters are stored as columns of one matrix, with narrower filters zero-padded to the maximum width.
_FILTER_MASK = (
    np.arange(MAX_FILTER_WIDTH * EMBEDDING_SIZE)[:, None]
    < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH) * EMBEDDING_SIZE
)
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_BATCH_SIZE = 128
_LEARNING_RATE = 0.02


class ByteNetwork(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per window."""
        return self._classify(self._convolve(windows)[1].max(axis=0))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Compute gradients of the mean cross-entropy loss. Max pooling backpropagates only to each filter's argmax."""
        inputs, feature_maps = self._convolve(windows)
        max_positions = feature_maps.argmax(axis=0)
        batch_indices = np.arange(len(windows))
        hidden, logit_grad = self._classify(feature_maps.max(axis=0))
        logit_grad[batch_indices, labels] -= 1
        logit_grad /= len(windows)
        pooled_grad = (logit_grad @ self.weights.T) * (hidden > 0)
        filter_grad = (
            np.einsum(
                "wf,wfi->if", pooled_grad, inputs[max_positions, batch_indices[:, None]]
            )
            * _FILTER_MASK
        )
        input_bytes = windows[
            batch_indices[:, None, None],
            max_positions[:, :, None] + np.arange(MAX_FILTER_WIDTH),
        ].ravel()
        input_grad = (pooled_grad[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        embedding_grad = np.stack(
            [np.bincount(input_bytes, column, 256) for column in input_grad.T], axis=1
        )
        return ByteNetwork(
            embedding_grad,
            filter_grad,
            pooled_grad.sum(axis=0),
            hidden.T @ logit_grad,
            logit_grad.sum(axis=0),
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the convolution inputs and feature maps, indexed by position and window."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(
            embedded, MAX_FILTER_WIDTH * EMBEDDING_SIZE, axis=1
        )[:, ::EMBEDDING_SIZE]
        inputs = np.ascontiguousarray(patches.transpose(1, 0, 2))
        return inputs, (inputs.reshape(-1, len(self.filters)) @ self.filters).reshape(
            WINDOW_SIZE, len(windows), -1
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.weights + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def extract_windows(
    data: np.ndarray, starts: np.ndarray, text_starts: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    """Return one row of lowercased bytes per start offset, padded with spaces outside the bounds of its text.

    Each row begins one byte before its offset and extends past ``WINDOW_SIZE`` enough to fit the widest filter.
    """
    positions = starts[:, None] + np.arange(-1, WINDOW_SIZE + MAX_FILTER_WIDTH - 2)
    in_bounds = (positions >= text_starts[:, None]) & (positions < text_ends[:, None])
    return np.where(
        in_bounds,
        _LOWER_CASE.take(data.take(positions, mode="clip")),
        np.uint8(ord(" ")),
    )


def fit_network(
    data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train with Adam on random windows of the texts delimited by ``offsets``, truncating some to mimic short texts."""
    rng = np.random.default_rng(seed)
    filter_count = _FILTER_MASK.shape[1]
    class_count = labels.max() + 1
    initial_params = (
        rng.normal(0, 0.3, (256, EMBEDDING_SIZE)),
        rng.normal(0, 0.2, _FILTER_MASK.shape) * _FILTER_MASK,
        np.zeros(filter_count),
        rng.normal(0, 0.1, (filter_count, class_count)),
        np.zeros(class_count),
    )
    network = ByteNetwork(*(param.astype(np.float32) for param in initial_params))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        text_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        text_starts = offsets[text_indices]
        text_ends = offsets[text_indices + 1]
        starts = rng.integers(
            text_starts, np.maximum(text_ends - WINDOW_SIZE, text_starts) + 1
        )
        ends = np.minimum(
            text_ends,
            starts + rng.integers(WINDOW_SIZE // 8, 2 * WINDOW_SIZE, _BATCH_SIZE),
        )
        gradients = network.gradients(
            extract_windows(data, starts, text_starts, ends), labels[text_indices]
        )
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
