"""A small byte-level convolutional neural network.

Each text is split into overlapping chunks. Each chunk passes through a 1D convolution, max pooling and a hidden
layer. The hidden activations are averaged across chunks, and a logistic output unit produces one probability per
text. Pooling per chunk makes the result independent of text length and lets the network detect repetitive passages,
which activate few filters.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from tillmart.llm.batches import RaggedArray, ranges

CHUNK_BYTES = 256
CHUNK_STRIDE = 240
_PADDING = 256
_CHUNKS_PER_BATCH = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training hyperparameters. Each step samples random chunks from a mini-batch of texts."""

    filters: int = 32
    filter_bytes: int = 4
    hidden_units: int = 32
    steps: int = 500
    texts_per_step: int = 32
    chunks_per_text: int = 2
    learning_rate: float = 0.02
    seed: int = 0


def count_chunks(texts: RaggedArray) -> np.ndarray:
    """Return the number of chunks per text. An empty text has a single chunk of padding."""
    return -(-np.maximum(texts.sizes - CHUNK_BYTES, 0) // CHUNK_STRIDE) + 1


def encode_chunks(
    texts: RaggedArray, text_idx: np.ndarray, chunk_idx: np.ndarray
) -> np.ndarray:
    """Encode the given chunks as byte IDs, one chunk per column. A text's last chunk is aligned to its end."""
    text_start = texts.offsets[text_idx]
    text_end = texts.offsets[text_idx + 1]
    chunk_start = np.maximum(
        np.minimum(text_start + chunk_idx * CHUNK_STRIDE, text_end - CHUNK_BYTES),
        text_start,
    )
    positions = chunk_start + np.arange(CHUNK_BYTES)[:, None]
    if not len(texts.values):
        return np.full(positions.shape, _PADDING)
    return np.where(
        positions < text_end,
        texts.values.take(positions, mode="clip"),
        np.intp(_PADDING),
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class ByteNetwork(NamedTuple):
    """Network weights. ``filters[offset, byte]`` holds each filter's weight for that byte at that window offset."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, config: TrainingConfig, rng: np.random.Generator) -> Self:
        """Initialize a network that predicts 0.5 for every text."""
        weights = (
            rng.normal(0, 0.1, (config.filter_bytes, _PADDING + 1, config.filters)),
            rng.normal(0, config.filters**-0.5, (config.filters, config.hidden_units)),
            np.zeros(config.hidden_units),
            np.zeros(config.hidden_units),
            np.zeros(1),
        )
        return cls(*(param.astype(np.float32) for param in weights))

    def _responses(self, byte_ids: np.ndarray) -> np.ndarray:
        num_windows = CHUNK_BYTES - len(self.filters) + 1
        activations = self.filters[0].take(byte_ids[:num_windows], axis=0)
        for offset in range(1, len(self.filters)):
            activations += self.filters[offset].take(
                byte_ids[offset : offset + num_windows], axis=0
            )
        return activations

    def probabilities(self, texts: RaggedArray) -> np.ndarray:
        """Predict one probability per text, using all of its chunks."""
        chunk_counts = count_chunks(texts)
        text_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        chunk_idx = ranges(0, chunk_counts)
        pooled = np.empty((len(text_idx), self.filters.shape[2]))
        for start in range(0, len(text_idx), _CHUNKS_PER_BATCH):
            batch = slice(start, start + _CHUNKS_PER_BATCH)
            pooled[batch] = self._responses(
                encode_chunks(texts, text_idx[batch], chunk_idx[batch])
            ).max(axis=0)
        chunk_logits = (
            np.tanh(np.einsum("cf,fh->ch", pooled, self.hidden) + self.hidden_bias)
            @ self.output
        )
        return _logistic(
            np.bincount(text_idx, chunk_logits, len(chunk_counts)) / chunk_counts
            + self.output_bias
        )

    def gradient(self, byte_ids: np.ndarray, labels: np.ndarray) -> Self:
        """Compute the mean log loss gradient. ``byte_ids`` holds the same number of consecutive chunks per label."""
        activations = self._responses(byte_ids)
        pooled = activations.max(axis=0)
        hidden = np.tanh(pooled @ self.hidden + self.hidden_bias)
        chunks_per_text = len(hidden) // len(labels)
        mean_hidden = hidden.reshape(len(labels), chunks_per_text, -1).mean(axis=1)
        d_logits = (
            _logistic(mean_hidden @ self.output + self.output_bias) - labels
        ) / len(labels)
        d_hidden = (
            np.repeat(d_logits / chunks_per_text, chunks_per_text)[:, None]
            * self.output
            * (1 - hidden**2)
        )
        d_pooled = d_hidden @ self.hidden.T

        # Max pooling backpropagates only through the window with the highest activation for each filter.
        window_idx, pooled_idx = np.divmod(
            np.flatnonzero(activations == pooled), pooled.size
        )
        argmax_windows = np.empty(pooled.size, np.intp)
        argmax_windows[pooled_idx] = window_idx
        chunk_idx, filter_idx = np.divmod(np.arange(pooled.size), pooled.shape[1])
        d_filters = np.zeros_like(self.filters)
        for offset, d_weights in enumerate(d_filters):
            np.add.at(
                d_weights,
                (byte_ids[argmax_windows + offset, chunk_idx], filter_idx),
                d_pooled.ravel(),
            )
        return type(self)(
            d_filters,
            pooled.T @ d_hidden,
            d_hidden.sum(0),
            d_logits @ mean_hidden,
            d_logits.sum()[None],
        )


def fit_network(
    texts: RaggedArray, labels: np.ndarray, config: TrainingConfig
) -> ByteNetwork:
    """Fit a network to labels in [0, 1] with Adam. Training is deterministic for the same texts in the same order."""
    rng = np.random.default_rng(config.seed)
    network = ByteNetwork.untrained(config, rng)
    chunk_counts = count_chunks(texts)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, config.steps + 1 if len(labels) else 0):
        batch_idx = rng.integers(len(labels), size=config.texts_per_step)
        text_idx = np.repeat(batch_idx, config.chunks_per_text)
        grads = network.gradient(
            encode_chunks(texts, text_idx, rng.integers(chunk_counts[text_idx])),
            labels[batch_idx],
        )
        lr = config.learning_rate * (1 - (step - 1) / config.steps)
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= (
                lr
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
    return network
