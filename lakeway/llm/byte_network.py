"""A small convolutional network that classifies windows of bytes (Kim, 2014; Zhang et al., 2015).

The network consists of a byte embedding, convolutions of several widths, global max pooling, and a
softmax output layer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Padding token: the first ID after the 256 byte values.
PAD_ID = 256

_WINDOWS_PER_BATCH = 48
_MIN_CROP_LENGTH = 6
# Trained embeddings and filters are quantized to this step so their dot products are exact in any summation order.
_WEIGHT_QUANTIZATION_STEP = 2.0**-7


@dataclass(frozen=True)
class TrainingConfig:
    """Network and training hyperparameters. Training uses Adam with a learning rate that decays linearly to zero."""

    widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 16
    embedding_size: int = 8
    steps: int = 800
    batch_size: int = 48
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class ByteNetwork:
    """The network weights. Filters are stored as columns of one matrix, zero-padded to the maximum filter width."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @property
    def parameters(self) -> tuple[np.ndarray, ...]:
        """All weights, in the same order as ``gradients``."""
        return (
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each row of ``windows``."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            pooled[batch] = self._responses(self._patches(windows[batch])).max(axis=0)
        return self._classify(np.maximum(pooled + self.filter_bias, 0))

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute gradients of the mean cross-entropy loss. They flow only through patches selected by max pooling."""
        patches = self._patches(windows)
        feature_maps = self._responses(patches)
        argmax_patches = patches[
            feature_maps.argmax(axis=0), np.arange(len(windows))[:, None]
        ]
        features = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)

        grad_logits = self._classify(features)
        grad_logits[np.arange(len(windows)), labels] -= 1
        grad_logits /= len(windows)
        grad_features = grad_logits @ self.output.T * (features > 0)
        embedded = self.embedding[argmax_patches].reshape(*grad_features.shape, -1)
        grad_embedded = (grad_features[:, :, None] * self.filters.T).reshape(
            -1, self.embedding.shape[1]
        )
        grad_embedding = [
            np.bincount(argmax_patches.ravel(), col, len(self.embedding))
            for col in grad_embedded.T
        ]
        return (
            np.stack(grad_embedding, axis=1),
            np.einsum("wfk,wf->kf", embedded, grad_features),
            grad_features.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return sliding patches of token IDs with shape (positions, windows, maximum filter width)."""
        width = len(self.filters) // self.embedding.shape[1]
        padded = np.full((windows.shape[1] + width - 1, len(windows)), PAD_ID, np.intp)
        padded[: windows.shape[1]] = windows.T
        return sliding_window_view(padded, width, axis=0)

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        embedded = self.embedding.take(patches, axis=0).reshape(-1, len(self.filters))
        return (embedded @ self.filters).reshape(*patches.shape[:2], -1)

    def _classify(self, features: np.ndarray) -> np.ndarray:
        # Avoid matmul: its rounding depends on the batch shape, so identical texts could get different scores.
        logits = np.einsum("wf,fc->wc", features, self.output) + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_network(
    windows: np.ndarray, labels: np.ndarray, n_classes: int, config: TrainingConfig
) -> ByteNetwork:
    """Train a network on labelled windows. About half of each batch is cropped so it also learns short texts."""
    rng = np.random.default_rng(config.seed)
    fan_in = np.repeat(config.widths, config.filters_per_width) * config.embedding_size
    filter_mask = np.arange(fan_in.max())[:, None] < fan_in
    initial_weights = (
        rng.normal(0, 0.3, (PAD_ID + 1, config.embedding_size)),
        rng.normal(0, fan_in**-0.5, filter_mask.shape) * filter_mask,
        np.zeros(len(fan_in)),
        rng.normal(0, len(fan_in) ** -0.5, (len(fan_in), n_classes)),
        np.zeros(n_classes),
    )
    network = ByteNetwork(*(weights.astype(np.float32) for weights in initial_weights))
    moments = [
        (np.zeros_like(weights), np.zeros_like(weights))
        for weights in network.parameters
    ]

    length = windows.shape[1]
    for step in range(1, config.steps + 1):
        batch = rng.integers(len(windows), size=config.batch_size)
        crop_lengths = rng.integers(
            min(_MIN_CROP_LENGTH, length), 2 * length, size=(config.batch_size, 1)
        )
        gradients = network.gradients(
            np.where(np.arange(length) < crop_lengths, windows[batch], PAD_ID),
            labels[batch],
        )
        lr = (
            config.learning_rate
            * (1 - (step - 1) / config.steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            network.parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            weights -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
        network.filters[~filter_mask] = 0
    for weights in (network.embedding, network.filters):
        weights[:] = (
            np.sign(weights)
            * np.ceil(np.abs(weights) / _WEIGHT_QUANTIZATION_STEP)
            * _WEIGHT_QUANTIZATION_STEP
        )
    return network
