"""A small byte-level convolutional network, implemented in NumPy.

Each text is split into overlapping chunks. Bytes are embedded, convolved with learned filters and
max-pooled within each chunk. The chunk features are then mean- and max-pooled per text and passed
through one hidden layer to produce a probability. Max pooling detects a pattern anywhere in the
text, while mean pooling captures how varied the text is overall.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm import arrays

CHUNK_BYTES = 128
FILTER_BYTES = 4
# Adjacent chunks overlap by more than the filter width, so no window is lost at a chunk boundary.
CHUNK_STRIDE = CHUNK_BYTES - 2 * FILTER_BYTES

_PADDING_ID = 256
_EMBEDDING_SIZE = 8
_NUM_FILTERS = 32
_HIDDEN_UNITS = 16
_CHUNKS_PER_BATCH = 32

_TEXTS_PER_BATCH = 32
_LEARNING_RATE = 0.01
_ADAM_BETAS = (0.9, 0.99)


def chunk_texts(
    texts: pa.Array, max_chunks: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into chunks, one per row, and return them with per-text offsets.

    Chunks are evenly spaced from the first byte to the last. Short or null texts are padded to one
    chunk. ``max_chunks`` caps the number of chunks per text and is intended for training.
    """
    data, byte_offsets = arrays.flatten_texts(texts)
    lengths = np.diff(byte_offsets)
    max_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = 1 - (-max_starts // CHUNK_STRIDE)
    if max_chunks:
        counts = np.minimum(counts, max_chunks)
    offsets = arrays.lengths_to_offsets(counts)
    text_idx = arrays.parent_indices(offsets)
    chunk_idx = arrays.concat_ranges(np.zeros_like(counts), counts)
    starts = (
        byte_offsets[text_idx]
        + chunk_idx * max_starts[text_idx] // np.maximum(counts - 1, 1)[text_idx]
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[starts]
    chunks = chunks.astype(np.uint16)
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_idx][:, None]] = _PADDING_ID
    return chunks, offsets


class ByteNetwork:
    """A byte-level binary text classifier. An unfitted model scores every text 0.5."""

    def __init__(self, seed: int = 0):
        self._seed = seed
        rng = np.random.default_rng(seed)

        def init_layer(fan_in: int, fan_out: int) -> np.ndarray:
            return rng.standard_normal((fan_in, fan_out), np.float32) / np.float32(
                fan_in**0.5
            )

        self.weights = {
            "embedding": rng.standard_normal(
                (_PADDING_ID + 1, _EMBEDDING_SIZE), np.float32
            ),
            "filters": init_layer(FILTER_BYTES * _EMBEDDING_SIZE, _NUM_FILTERS),
            # With random weights, a chunk's maximum activation is near 2; this bias centres it.
            "filter_bias": np.full(_NUM_FILTERS, -2, np.float32),
            "hidden": init_layer(2 * _NUM_FILTERS, _HIDDEN_UNITS),
            "hidden_bias": np.zeros(_HIDDEN_UNITS, np.float32),
            "output": np.zeros(_HIDDEN_UNITS, np.float32),
            "output_bias": np.zeros(1, np.float32),
        }

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncation."""
        chunks, offsets = chunk_texts(texts)
        chunk_maxima = [
            self._responses(
                self._windows(chunks[start : start + _CHUNKS_PER_BATCH])
            ).max(axis=0)
            for start in range(0, len(chunks), _CHUNKS_PER_BATCH)
        ]
        features = np.tanh(np.concatenate(chunk_maxima) + self.weights["filter_bias"])
        return self._head(features.astype(np.float64), offsets)[-1]

    def fit(
        self, examples: Sequence[np.ndarray], labels: np.ndarray, steps: int
    ) -> "ByteNetwork":
        """Minimise cross-entropy with Adam. Each example holds the chunks of one text."""
        rng = np.random.default_rng(self._seed)
        moments = {
            name: np.zeros((2, *w.shape), np.float32)
            for name, w in self.weights.items()
        }
        for step in range(1, steps + 1 if len(labels) else 0):
            batch_indices = rng.integers(len(labels), size=_TEXTS_PER_BATCH)
            chunks = [examples[i] for i in batch_indices]
            offsets = arrays.lengths_to_offsets([*map(len, chunks)])
            gradients = self.gradients(
                np.concatenate(chunks), offsets, labels[batch_indices]
            )
            learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
            for name, gradient in gradients.items():
                unbiased = []
                for power, (moment, beta) in enumerate(
                    zip(moments[name], _ADAM_BETAS), 1
                ):
                    moment += (1 - beta) * (gradient**power - moment)
                    unbiased.append(moment / (1 - beta**step))
                self.weights[name] -= (
                    learning_rate * unbiased[0] / (np.sqrt(unbiased[1]) + 1e-8)
                )
        return self

    def gradients(
        self, chunks: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradients of a batch's mean cross-entropy, keyed by weight name."""
        weights = self.weights
        windows = self._windows(chunks)
        activations = self._responses(windows)
        features = np.tanh(activations.max(axis=0) + weights["filter_bias"])
        pooled, hidden, scores = self._head(features, offsets)

        d_logit = (scores - labels) / len(labels)
        d_hidden = np.outer(d_logit, weights["output"]) * (1 - hidden**2)
        d_mean, d_max = np.split(d_hidden @ weights["hidden"].T, 2, axis=1)
        text_idx = arrays.parent_indices(offsets)
        is_max = features == pooled[text_idx, _NUM_FILTERS:]
        d_features = (d_mean / np.diff(offsets)[:, None])[text_idx]
        d_features += (d_max / np.add.reduceat(is_max, offsets[:-1], dtype=int))[
            text_idx
        ] * is_max
        d_chunk_max = (d_features * (1 - features**2)).astype(features.dtype)

        # Max pooling propagates the gradient only to each filter's argmax window in a chunk.
        argmax_windows = windows[
            activations.argmax(axis=0), np.arange(len(chunks))[:, None]
        ]
        flat_idx = (
            argmax_windows + np.arange(FILTER_BYTES) * (_PADDING_ID + 1)
        ) * _NUM_FILTERS
        flat_idx += np.arange(_NUM_FILTERS)[:, None]
        shape = (FILTER_BYTES, _PADDING_ID + 1, _NUM_FILTERS)
        d_by_byte = np.bincount(
            flat_idx.ravel(), d_chunk_max.repeat(FILTER_BYTES), np.prod(shape)
        )
        d_by_byte = d_by_byte.reshape(shape).astype(features.dtype)
        filters = weights["filters"].reshape(
            FILTER_BYTES, _EMBEDDING_SIZE, _NUM_FILTERS
        )
        return {
            "embedding": (d_by_byte @ filters.transpose(0, 2, 1)).sum(axis=0),
            "filters": (weights["embedding"].T @ d_by_byte).reshape(-1, _NUM_FILTERS),
            "filter_bias": d_chunk_max.sum(axis=0),
            "hidden": pooled.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": d_logit @ hidden,
            "output_bias": d_logit.sum(keepdims=True),
        }

    @staticmethod
    def _windows(chunks: np.ndarray) -> np.ndarray:
        """Return filter-width sliding windows, indexed by position and chunk."""
        return sliding_window_view(chunks.T, FILTER_BYTES, axis=0)

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        """Return the convolution output, indexed by position, chunk and filter."""
        embedded = self.weights["embedding"].take(windows, axis=0)
        activations = (
            embedded.reshape(-1, FILTER_BYTES * _EMBEDDING_SIZE)
            @ self.weights["filters"]
        )
        return activations.reshape(*windows.shape[:2], _NUM_FILTERS)

    def _head(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each text's pooled features, hidden activations and probability."""
        means = np.add.reduceat(features, offsets[:-1]) / np.diff(offsets)[:, None]
        pooled = np.hstack([means, np.maximum.reduceat(features, offsets[:-1])])
        hidden = np.tanh(pooled @ self.weights["hidden"] + self.weights["hidden_bias"])
        logits = hidden @ self.weights["output"] + self.weights["output_bias"]
        return pooled, hidden, 1 / (1 + np.exp(-logits))
