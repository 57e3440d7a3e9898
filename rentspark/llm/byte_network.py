"""A small byte-level convolutional neural network implemented in NumPy.

Each text is split into overlapping chunks. A chunk's byte embeddings go through a convolution, global max pooling
and a hidden layer to produce a logit. The text's logit is the mean of its chunk logits.

The filters are too narrow to detect repetition, so a learned vector is added to each byte that starts a recent repeat.
"""

from typing import NamedTuple, Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rentspark.llm import arrays

CHUNK_BYTES, FILTER_BYTES = 256, 6
_EMBEDDING, _FILTERS, _HIDDEN = 8, 32, 16
# Pads texts shorter than one chunk. This byte never occurs in UTF-8.
_PADDING = 0xFF
# A byte is flagged as a repeat if the 4-gram starting there also starts at most this many bytes earlier.
_REPEAT_LOOKBACK = 20
# Sized so that the convolution outputs fit in the CPU cache.
_CHUNKS_PER_STEP = 16

_BATCH_TEXTS, _DRAWN_CHUNKS = 32, 2
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.05


def split_into_chunks(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all chunks, one per row, and the chunk offsets per text. Chunks overlap to cover every filter window."""
    lengths = np.diff(offsets)
    max_start = (lengths - CHUNK_BYTES).clip(0)
    num_strides = -(-max_start // (CHUNK_BYTES - FILTER_BYTES + 1))
    chunk_offsets = arrays.lengths_to_offsets(num_strides + 1)
    text_idx = arrays.parent_indices(chunk_offsets)
    starts = offsets[text_idx] + (
        np.arange(len(text_idx)) - chunk_offsets[text_idx]
    ) * max_start[text_idx] // num_strides[text_idx].clip(1)
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[starts]
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_idx, None]] = _PADDING
    return chunks, chunk_offsets


class ByteNetwork(NamedTuple):
    """Weights of the byte-level CNN. `echo` is the embedding added to bytes flagged as repeats."""

    embedding: np.ndarray
    echo: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> Self:
        """Initialise a network that predicts 0.5 for every text."""
        fan_in = FILTER_BYTES * _EMBEDDING
        return cls(
            embedding=rng.normal(0, 0.5, (256, _EMBEDDING)).astype(np.float32),
            echo=rng.normal(0, 0.5, _EMBEDDING).astype(np.float32),
            filters=rng.normal(0, fan_in**-0.5, (fan_in, _FILTERS)).astype(np.float32),
            hidden=rng.normal(0, _FILTERS**-0.5, (_FILTERS, _HIDDEN)),
            hidden_bias=np.zeros(_HIDDEN),
            output=np.zeros(_HIDDEN),
            output_bias=np.zeros(1),
        )

    def probabilities(self, chunks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        windows = _windows(chunks)
        pooled = np.empty((len(chunks), _FILTERS))
        for start in range(0, len(chunks), _CHUNKS_PER_STEP):
            batch = slice(start, start + _CHUNKS_PER_STEP)
            pooled[batch] = self._responses(windows[:, batch]).max(axis=0)
        return self._combine(self._activations(pooled), offsets)

    def gradients(
        self,
        chunks: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
    ) -> Self:
        """Compute gradients of the weighted cross-entropy loss. They flow only through each filter's argmax window."""
        windows = _windows(chunks)
        argmax_windows = windows[
            self._responses(windows).argmax(axis=0), np.arange(len(chunks))[:, None]
        ]
        embedded = self._embedded(argmax_windows).reshape(len(chunks), _FILTERS, -1)
        pooled = np.einsum("cfi,if->cf", embedded, self.filters)
        activations = self._activations(pooled)

        chunk_counts = np.diff(offsets)
        grad_logits = np.repeat(
            sample_weights
            * (self._combine(activations, offsets) - labels)
            / chunk_counts,
            chunk_counts,
        )
        grad_hidden = grad_logits[:, None] * self.output * (1 - activations**2)
        grad_pooled = grad_hidden @ self.hidden.T
        grad_embedded = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING
        )
        grad_symbols = np.stack(
            [
                np.bincount(argmax_windows.ravel(), column, 512)
                for column in grad_embedded.T
            ],
            axis=1,
        )
        return self._replace(
            embedding=grad_symbols[:256] + grad_symbols[256:],
            echo=grad_symbols[256:].sum(axis=0),
            filters=np.einsum("cfi,cf->if", embedded, grad_pooled),
            hidden=pooled.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=grad_logits @ activations,
            output_bias=grad_logits.sum(keepdims=True),
        )

    def _embedded(self, symbols: np.ndarray) -> np.ndarray:
        return np.concatenate([self.embedding, self.embedding + self.echo]).take(
            symbols, axis=0
        )

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        embedded = self._embedded(windows).reshape(-1, len(self.filters))
        return (embedded @ self.filters).reshape(*windows.shape[:2], _FILTERS)

    def _activations(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden + self.hidden_bias)

    def _combine(self, activations: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        logits = (
            np.add.reduceat(activations @ self.output, offsets[:-1]) / np.diff(offsets)
            + self.output_bias
        )
        return 1 / (1 + np.exp(-logits))


def train(
    chunks: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train a network with Adam. Each step samples a mini-batch of texts and a few chunks from each.

    Sampling is class-balanced so that the minority class is learned early. Importance weights restore the true class
    proportions to keep the predicted probabilities calibrated.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    if not len(labels):
        return network
    sampling_probs = 1 / np.bincount(labels)[labels]
    sampling_probs /= sampling_probs.sum()
    first_moments, second_moments = (
        [np.zeros(param.shape) for param in network] for _ in range(2)
    )
    batch_offsets = np.arange(_BATCH_TEXTS + 1) * _DRAWN_CHUNKS
    for step in range(1, steps + 1):
        text_idx = rng.choice(len(labels), _BATCH_TEXTS, p=sampling_probs)
        chunk_idx = rng.integers(
            offsets[text_idx].repeat(_DRAWN_CHUNKS),
            offsets[text_idx + 1].repeat(_DRAWN_CHUNKS),
        )
        sample_weights = 1 / (sampling_probs[text_idx] * len(labels) * _BATCH_TEXTS)
        gradients = network.gradients(
            chunks[chunk_idx], batch_offsets, labels[text_idx], sample_weights
        )
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
        for param, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            param -= learning_rate * (update + _WEIGHT_DECAY * param)
    return network


def _windows(chunks: np.ndarray) -> np.ndarray:
    """Return filter-width windows of symbols, indexed by (position, chunk). A symbol is a byte, plus 256 if a repeat."""
    four_grams = np.ascontiguousarray(
        sliding_window_view(chunks, 4, axis=1).view(np.uint32)[:, :, 0].T
    )
    is_repeat = np.zeros(chunks.shape[::-1], bool)
    for lag in range(1, _REPEAT_LOOKBACK + 1):
        is_repeat[lag : len(four_grams)] |= four_grams[lag:] == four_grams[:-lag]
    return sliding_window_view(
        chunks.T + np.uint16(256) * is_repeat, FILTER_BYTES, axis=0
    )
