"""A small byte-level convolutional network for text classification.

Each text is split into overlapping chunks that cover all of it. The bytes are embedded, convolved and max-pooled
within each chunk. The mean and maximum of these activations across chunks feed a single logistic output. The maximum
detects patterns that occur anywhere; the mean captures patterns that are consistently present or absent.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from skytally.llm.arrays import expand_ranges, start_offsets

CHUNK_BYTES = 256
CHUNK_STRIDE = 240
FILTERS = 32
FILTER_BYTES = 5
EMBEDDING_SIZE = 8

_PADDING = 256
# Sized so that a batch's activations fit in the CPU cache.
_CHUNKS_PER_BATCH = 16


class Chunks(NamedTuple):
    """Chunked texts as one row of byte values per chunk, plus the number of chunks per text."""

    tokens: np.ndarray
    counts: np.ndarray


def split_into_chunks(texts: Sequence[bytes]) -> Chunks:
    """Split each text into overlapping chunks, aligning the last chunk with the end of the text.

    Only texts shorter than one chunk are padded.
    """
    sizes = np.array([len(text) for text in texts], np.int64)
    last_start = np.maximum(sizes - CHUNK_BYTES, 0)
    counts = -(-last_start // CHUNK_STRIDE) + 1
    text_indices, chunk_indices = expand_ranges(np.zeros_like(counts), counts)
    starts = start_offsets(sizes)[text_indices] + np.minimum(
        chunk_indices * CHUNK_STRIDE, last_start[text_indices]
    )
    data = np.frombuffer(b"".join([*texts, bytes(CHUNK_BYTES)]), np.uint8)
    tokens = sliding_window_view(data, CHUNK_BYTES)[starts].astype(np.uint16)
    tokens[np.arange(CHUNK_BYTES) >= sizes[text_indices, None]] = _PADDING
    return Chunks(tokens, counts)


class ByteNetwork(NamedTuple):
    """The weights of the network, or a gradient with respect to them."""

    embedding: np.ndarray
    filters: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize random embeddings and filters, with a zero output layer that predicts 0.5 for every input."""
        fan_in = FILTER_BYTES * EMBEDDING_SIZE
        return cls(
            rng.standard_normal((_PADDING + 1, EMBEDDING_SIZE), np.float32) / 4,
            rng.standard_normal((FILTERS, fan_in), np.float32) / fan_in**0.5,
            np.zeros(2 * FILTERS, np.float32),
            np.zeros(1, np.float32),
        )

    def _pool(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convolve each chunk and return every filter's maximum activation and its position."""
        pooled = np.empty((len(tokens), FILTERS), self.filters.dtype)
        positions = np.empty((len(tokens), FILTERS), np.int16)
        for start in range(0, len(tokens), _CHUNKS_PER_BATCH):
            batch = slice(start, start + _CHUNKS_PER_BATCH)
            embedded = self.embedding.take(tokens[batch], axis=0).reshape(
                -1, CHUNK_BYTES * EMBEDDING_SIZE
            )
            patches = sliding_window_view(embedded, self.filters.shape[1], axis=1)[
                :, ::EMBEDDING_SIZE
            ]
            activations = self.filters @ np.ascontiguousarray(patches).transpose(
                0, 2, 1
            )
            positions[batch] = activations.argmax(axis=2)
            pooled[batch] = np.take_along_axis(
                activations, positions[batch, :, None], axis=2
            )[..., 0]
        return pooled, positions

    def _combine(
        self, pooled: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Aggregate the chunk activations and return each text's features and predicted probability."""
        starts = start_offsets(counts)
        means = np.add.reduceat(pooled, starts, dtype=np.float64) / counts[:, None]
        features = np.hstack([means, np.maximum.reduceat(pooled, starts)])
        logits = (features * self.output).sum(axis=1) + self.bias
        return features, np.exp(-np.logaddexp(0, -logits))

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the predicted probability of label 1 for each text."""
        tokens, counts = split_into_chunks(texts)
        return self._combine(self._pool(tokens)[0], counts)[1]

    def gradient(self, texts: Sequence[bytes], labels: np.ndarray) -> "ByteNetwork":
        """Return the gradient of the mean log loss. Max pooling backpropagates only through the argmax positions."""
        tokens, counts = split_into_chunks(texts)
        pooled, positions = self._pool(tokens)
        features, probabilities = self._combine(pooled, counts)
        logit_grads = (probabilities - labels) / len(labels)

        text_indices = np.repeat(np.arange(len(counts)), counts)
        is_max = pooled == features[text_indices, FILTERS:]
        max_pool_weights = (
            is_max
            / np.add.reduceat(is_max, start_offsets(counts), dtype=np.int64)[
                text_indices
            ]
        )
        local_grads = (
            self.output[:FILTERS] / counts[text_indices, None]
            + self.output[FILTERS:] * max_pool_weights
        )
        pooled_grads = logit_grads[text_indices, None] * local_grads

        # Sum the activation gradients by filter, offset within the filter and byte value.
        max_windows = sliding_window_view(tokens, FILTER_BYTES, axis=1)[
            np.arange(len(tokens))[:, None], positions
        ]
        num_taps = FILTERS * FILTER_BYTES
        vocab_size = len(self.embedding)
        bins = max_windows.reshape(-1, num_taps) + np.arange(num_taps) * vocab_size
        tap_grads = np.bincount(
            bins.ravel(), np.repeat(pooled_grads, FILTER_BYTES), num_taps * vocab_size
        ).reshape(num_taps, vocab_size)
        return ByteNetwork(
            tap_grads.T @ self.filters.reshape(num_taps, EMBEDDING_SIZE),
            (tap_grads @ self.embedding).reshape(self.filters.shape),
            logit_grads @ features,
            logit_grads.sum(keepdims=True),
        )


def train(
    texts: Sequence[bytes],
    labels: np.ndarray,
    steps: int,
    seed: int,
    batch_size: int = 32,
    learning_rate: float = 0.02,
) -> ByteNetwork:
    """Train all weights with Adam on random batches of whole texts, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    moments = [
        (np.zeros(weights.shape), np.zeros(weights.shape)) for weights in network
    ]
    for step in range(1, steps + 1 if texts else 0):
        batch = rng.integers(len(texts), size=batch_size)
        gradients = network.gradient([texts[row] for row in batch], labels[batch])
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
