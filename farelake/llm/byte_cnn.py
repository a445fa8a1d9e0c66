"""A byte-level convolutional network in NumPy.

Each text is split into overlapping chunks that cover it fully. Each chunk's byte embeddings pass
through a convolution, max pooling and a hidden layer. The hidden activations are averaged over the
chunks to produce one probability per text.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from farelake.llm.arrays import concat_ranges

CHUNK_BYTES = 96
CHUNK_STRIDE = 88
FILTER_BYTES = 4
FILTERS = 32
EMBEDDING_DIM = 8
HIDDEN_DIM = 16

TEXTS_PER_STEP = 48
CHUNKS_PER_TEXT_AND_STEP = 4
LEARNING_RATE = 0.006

_CHUNKS_PER_BATCH = 48


class Chunks:
    """Fixed-size chunks of concatenated texts. Short texts are repeated to fill a chunk."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = np.append(data, np.uint8(0))
        self.offsets = offsets
        self.lengths = np.diff(offsets)
        self.last_starts = np.maximum(self.lengths - CHUNK_BYTES, 0)
        self.counts = 1 - (-self.last_starts // CHUNK_STRIDE)

    def read(self, text_idx: np.ndarray, chunk_idx: np.ndarray) -> np.ndarray:
        """Return the bytes of the given chunks, one chunk per column. Empty texts yield zeros."""
        starts = np.minimum(chunk_idx * CHUNK_STRIDE, self.last_starts[text_idx])
        positions = starts + np.arange(CHUNK_BYTES)[:, None]
        lengths = self.lengths[text_idx]
        is_short = lengths < CHUNK_BYTES
        positions[:, is_short] %= np.maximum(lengths[is_short], 1)
        return self.data.take(positions + self.offsets[text_idx]) * (lengths > 0)


@dataclass(frozen=True)
class ByteCNN:
    """Byte-level CNN binary classifier with about 4,000 parameters."""

    embeddings: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, seed: int) -> "ByteCNN":
        """Initialize a model with random weights and a zero output layer, so all scores are 0.5."""
        rng = np.random.default_rng(seed)
        fan_in = FILTER_BYTES * EMBEDDING_DIM
        # Pooled activations are all positive, so zero-mean weights avoid saturating this layer.
        hidden = rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_DIM))
        weights = (
            rng.normal(0, 0.5, (256, EMBEDDING_DIM)),
            rng.normal(0, fan_in**-0.5, (fan_in, FILTERS)),
            hidden - hidden.mean(axis=0),
            np.zeros(HIDDEN_DIM),
            np.zeros(HIDDEN_DIM),
            np.zeros(1),
        )
        return cls(*(param.astype(np.float32) for param in weights))

    @classmethod
    def fit(
        cls, chunks: Chunks, labels: np.ndarray, steps: int, seed: int
    ) -> "ByteCNN":
        """Minimize cross-entropy with Adam. Each step samples texts and random chunks of each."""
        model = cls.untrained(seed)
        rng = np.random.default_rng(seed)
        weights = list(vars(model).values())
        moments = [(np.zeros_like(param), np.zeros_like(param)) for param in weights]
        for step in range(1, steps + 1) if len(labels) else ():
            batch_idx = rng.integers(len(labels), size=TEXTS_PER_STEP)
            text_idx = np.repeat(batch_idx, CHUNKS_PER_TEXT_AND_STEP)
            chunk_bytes = chunks.read(text_idx, rng.integers(chunks.counts[text_idx]))
            learning_rate = LEARNING_RATE * min(step / 20, 1.01 - step / steps)
            gradients = model.gradients(chunk_bytes, labels[batch_idx])
            for param, (first_moment, second_moment), gradient in zip(
                weights, moments, gradients
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6
                param -= learning_rate * first_moment / (1 - 0.9**step) / denominator
        return model

    def probabilities(self, chunks: Chunks) -> np.ndarray:
        """Predict the probability of label 1 for each text, using all of its chunks."""
        text_idx = np.repeat(np.arange(len(chunks.counts)), chunks.counts)
        chunk_idx = concat_ranges(np.zeros_like(chunks.counts), chunks.counts)
        logits = np.empty(len(text_idx))
        for start in range(0, len(text_idx), _CHUNKS_PER_BATCH):
            batch = slice(start, start + _CHUNKS_PER_BATCH)
            _, activations = self._convolve(
                chunks.read(text_idx[batch], chunk_idx[batch])
            )
            logits[batch] = (
                self._hidden_layer(activations.max(axis=0).astype(float)) @ self.output
            )
        return _sigmoid(
            np.bincount(text_idx, logits) / chunks.counts + self.output_bias
        )

    def gradients(
        self, chunk_bytes: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss.

        Each text must have the same number of chunks, in adjacent columns of ``chunk_bytes``.
        """
        windows, activations = self._convolve(chunk_bytes)
        pooled = activations.max(axis=0)
        hidden = self._hidden_layer(pooled)
        logits = (hidden @ self.output).reshape(len(labels), -1).mean(
            axis=1
        ) + self.output_bias
        error = np.repeat(
            (_sigmoid(logits) - labels) / len(hidden), len(hidden) // len(labels)
        )
        grad_hidden = np.outer(error, self.output) * (1 - hidden**2)
        grad_pooled = (grad_hidden @ self.hidden.T).T.astype(pooled.dtype)

        # Max pooling backpropagates only to each filter's argmax window.
        max_windows = windows[activations.argmax(axis=0).T, np.arange(len(hidden))]
        bins = (
            np.arange(FILTERS * FILTER_BYTES).reshape(FILTERS, 1, FILTER_BYTES) * 256
            + max_windows
        )
        bin_weights = np.repeat(grad_pooled, FILTER_BYTES)
        grad_by_byte = np.bincount(
            bins.ravel(), bin_weights, FILTERS * FILTER_BYTES * 256
        ).reshape(-1, 256)
        return [
            grad_by_byte.T @ self.filters.T.reshape(-1, EMBEDDING_DIM),
            (grad_by_byte @ self.embeddings).reshape(FILTERS, -1).T,
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            error @ hidden,
            error.sum(keepdims=True),
        ]

    def _convolve(self, chunk_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte windows and filter activations, indexed by position and chunk."""
        windows = sliding_window_view(chunk_bytes, FILTER_BYTES, axis=0)
        inputs = self.embeddings.take(windows, axis=0).reshape(*windows.shape[:2], -1)
        return windows, inputs @ self.filters

    def _hidden_layer(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden + self.hidden_bias)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
