"""A byte-level convolutional network for binary text classification.

Each text is split into overlapping chunks. A chunk passes through a byte embedding, a 1D
convolution, global max pooling and a hidden layer to produce a logit. The logit of a text is the
mean of its chunk logits.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from commitloom.llm.arrays import lengths_to_offsets, parent_row_indices, concat_ranges
from commitloom.llm.texts import utf8_buffers

CHUNK_BYTES = 256
OVERLAP_BYTES = 16
# Pads texts that are shorter than a chunk. This byte never appears in valid UTF-8.
PADDING_BYTE = 0xFF

EMBEDDING_SIZE = 6
FILTER_BYTES = 8
FILTER_STRIDE = 2
N_FILTERS = 32
N_HIDDEN = 16

INFERENCE_BATCH_CHUNKS = 16
GRADIENT_BATCH_SIZE = 128
BATCH_TEXTS = 32
LEARNING_RATE = 0.02


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return overlapping chunks (one per row) and the chunk count of each text (at least one)."""
    data, offsets = utf8_buffers(texts)
    lengths = np.diff(offsets)
    stride = CHUNK_BYTES - OVERLAP_BYTES
    last_start = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = 1 + -(-last_start // stride)
    text_idx = parent_row_indices(counts)
    starts = offsets[text_idx] + np.minimum(
        stride * concat_ranges(0, counts), last_start[text_idx]
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[starts]
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_idx, None]] = PADDING_BYTE
    return chunks, counts


def _split_into_batches(
    rows: np.ndarray, batch_size: int = INFERENCE_BATCH_CHUNKS
) -> list[np.ndarray]:
    return np.split(rows, range(batch_size, len(rows), batch_size))


class ByteNetwork(NamedTuple):
    """The weights of the network, or their gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, prior: float, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize a network that predicts the probability ``prior`` for every text."""
        n_inputs = FILTER_BYTES * EMBEDDING_SIZE
        hidden = rng.normal(0, N_FILTERS**-0.5, (N_FILTERS, N_HIDDEN))
        weights = (
            rng.normal(0, 0.5, (256, EMBEDDING_SIZE)),
            rng.normal(0, n_inputs**-0.5, (n_inputs, N_FILTERS)),
            # Max-pooled features are all positive, so zero-center the weights to avoid saturation.
            hidden - hidden.mean(axis=0),
            np.zeros(N_HIDDEN),
            np.zeros(N_HIDDEN),
            np.log([prior / (1 - prior)]),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, chunks: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        pooled = np.concatenate(
            [self._convolve(batch).max(axis=0) for batch in _split_into_batches(chunks)]
        )
        chunk_logits = self._activate(pooled) @ self.output + self.output_bias
        logits = np.bincount(parent_row_indices(counts), chunk_logits) / counts
        return (1 + np.tanh(logits / 2)) / 2

    def gradient(
        self, chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> "ByteNetwork":
        """Compute the gradient of the mean cross-entropy loss, accumulated over chunk batches."""
        probabilities = self.probabilities(chunks, counts)
        d_logit = np.repeat((probabilities - labels) / counts / len(counts), counts)
        batches = (
            _split_into_batches(rows, GRADIENT_BATCH_SIZE) for rows in (chunks, d_logit)
        )
        return ByteNetwork(*map(sum, zip(*map(self._backward, *batches))))

    def _backward(self, chunks: np.ndarray, d_logit: np.ndarray) -> "ByteNetwork":
        """Backpropagate the logit gradients of a batch of chunks to the weights."""
        feature_maps = self._convolve(chunks)
        pooled = feature_maps.max(axis=0)
        max_indices = feature_maps.argmax(axis=0)
        activations = self._activate(pooled)

        d_hidden = np.outer(d_logit, self.output) * (1 - activations**2)
        d_pooled = d_hidden @ self.hidden.T
        # Max pooling passes gradients only to the bytes in each filter's argmax window.
        byte_positions = FILTER_STRIDE * max_indices[..., None] + np.arange(
            FILTER_BYTES
        )
        byte_ids = chunks[np.arange(len(chunks))[:, None, None], byte_positions]
        inputs = self.embedding.take(byte_ids, axis=0).reshape(
            len(chunks), N_FILTERS, -1
        )
        d_inputs = (d_pooled[..., None] * self.filters.T).reshape(-1, EMBEDDING_SIZE)
        return ByteNetwork(
            np.column_stack(
                [np.bincount(byte_ids.ravel(), column, 256) for column in d_inputs.T]
            ),
            np.einsum("cfi,cf->if", inputs, d_pooled),
            pooled.T @ d_hidden,
            d_hidden.sum(axis=0),
            activations.T @ d_logit,
            d_logit.sum(keepdims=True),
        )

    def _convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Embed and convolve chunks into feature maps of shape (positions, chunks, filters)."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, len(self.filters), axis=1)
        windows = windows[:, :: FILTER_STRIDE * EMBEDDING_SIZE].swapaxes(0, 1)
        feature_maps = windows.reshape(-1, len(self.filters)) @ self.filters
        return feature_maps.reshape(-1, len(chunks), N_FILTERS)

    def _activate(self, pooled: np.ndarray) -> np.ndarray:
        """Compute the hidden layer activations for each chunk."""
        return np.tanh(pooled @ self.hidden + self.hidden_bias)


def fit(
    chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray, n_steps: int
) -> ByteNetwork:
    """Train with Adam and a fixed seed. With fewer than two classes, only the prior is learned."""
    rng = np.random.default_rng(0)
    network = ByteNetwork.untrained((labels.sum() + 1) / (len(labels) + 2), rng)
    if len(np.unique(labels)) < 2:
        return network
    chunk_offsets = lengths_to_offsets(counts)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        batch = rng.integers(len(labels), size=BATCH_TEXTS)
        batch_chunks = chunks[concat_ranges(chunk_offsets[batch], counts[batch])]
        grads = network.gradient(batch_chunks, counts[batch], labels[batch])
        lr = LEARNING_RATE * min(10 * step / n_steps, 1 - (step - 1) / n_steps)
        for param, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return network
