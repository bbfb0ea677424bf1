"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from collections.abc import Container

import numpy as np
import pyarrow as pa

from tillhouse.llm import arrays

_SPACE = 0x20
_CHUNK = 8


def build_translation_table(separators: Container[int]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII ``separators`` to spaces."""
    return bytes(
        _SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


class WordBatch:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    ``data`` stores each word followed by one space, and word ``i`` starts at byte ``edges[i]``.
    Text ``t`` spans word indices ``bounds[t]`` to ``bounds[t + 1]``, exclusive.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        raw, byte_offsets = arrays.flatten_texts(texts, suffix=b" ")
        normalized = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
        in_word = normalized != _SPACE
        is_word_end = np.zeros_like(in_word)
        np.greater(in_word[:-1], in_word[1:], out=is_word_end[1:])
        self.bounds = np.searchsorted(np.flatnonzero(is_word_end), byte_offsets)
        self.data = np.pad(normalized[in_word | is_word_end], (0, _CHUNK))
        self.edges = np.concatenate([[0], np.flatnonzero(self.data == _SPACE) + 1])

    def __len__(self) -> int:
        return len(self.edges) - 1

    def hashes(self, word_indices: np.ndarray, n: int) -> np.ndarray:
        """Return a 64-bit hash of the n-gram at each word index, reading 8 bytes at a time."""
        starts = self.edges[word_indices]
        lengths = self.edges[word_indices + n] - starts
        chunk_counts = (lengths + _CHUNK - 1) // _CHUNK
        offsets = arrays.lengths_to_offsets(chunk_counts)
        chunk_indices = arrays.concat_ranges(np.zeros_like(starts), chunk_counts)
        sliding_windows = np.ndarray(
            len(self.data) - _CHUNK + 1, "<u8", self.data, strides=(1,)
        )
        chunks = sliding_windows[
            np.repeat(starts, chunk_counts) + _CHUNK * chunk_indices
        ]
        chunks[offsets[1:] - 1] &= ~np.uint64(0) >> (8 * (-lengths % _CHUNK)).view(
            np.uint64
        )
        chunks += chunk_indices.view(np.uint64) * arrays.GOLDEN_GAMMA
        return np.diff(
            np.cumsum(arrays.mix64(chunks))[offsets[1:] - 1], prepend=np.uint64(0)
        )

    def runs(self, word_indices: np.ndarray, n: int) -> pa.Array:
        """Return the bytes of the n-gram starting at each word index."""
        starts = self.edges[word_indices]
        lengths = self.edges[word_indices + n] - starts
        data = self.data[arrays.concat_ranges(starts, lengths)]
        return arrays.to_binary_array(data, arrays.lengths_to_offsets(lengths))
