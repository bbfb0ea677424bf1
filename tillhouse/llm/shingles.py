"""Text shingling, with hashes for signatures and integer codes for exact comparison."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa

from tillhouse.llm import arrays
from tillhouse.llm.words import WordBatch, build_translation_table

# (values, offsets): one integer per shingle, including duplicates, and per-text offsets.
Shingles = tuple[np.ndarray, np.ndarray]

_WHITESPACE_TRANSLATION = build_translation_table(b" \t\n\x0b\x0c\r")


class ShingleStrategy(Protocol):
    """Strategy for splitting texts into overlapping n-grams."""

    def hashes(self, texts: pa.Array) -> Shingles:
        """Return shingle hashes that are stable across batches."""

    def codes(self, texts: pa.Array) -> Shingles:
        """Return collision-free shingle codes that are valid only within this batch."""


@dataclass(frozen=True)
class WordShingles:
    """Word n-grams of size ``width``, split on ASCII whitespace and with A-Z lowercased.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """

    width: int

    def hashes(self, texts: pa.Array) -> Shingles:
        words = WordBatch(texts, _WHITESPACE_TRANSLATION)
        return _encode_ngrams(
            words.hashes(np.arange(len(words)), 1),
            words.bounds,
            self.width,
            _polynomial_hash,
        )

    def codes(self, texts: pa.Array) -> Shingles:
        words = WordBatch(texts, _WHITESPACE_TRANSLATION)
        word_ids = (
            _dictionary_encode(arrays.to_binary_array(words.data, words.edges)) + 1
        )
        return _encode_ngrams(word_ids, words.bounds, self.width, _pack_symbols)


@dataclass(frozen=True)
class CharacterShingles:
    """Character n-grams of size ``width`` over the trimmed, lowercased text.

    A non-empty text shorter than ``width`` produces one shingle.
    """

    width: int

    def hashes(self, texts: pa.Array) -> Shingles:
        return _encode_ngrams(*self._characters(texts), self.width, _polynomial_hash)

    def codes(self, texts: pa.Array) -> Shingles:
        code_points, offsets = self._characters(texts)
        char_ids = np.cumsum(np.bincount(code_points) > 0, dtype=np.uint64)
        return _encode_ngrams(
            char_ids.take(code_points), offsets, self.width, _pack_symbols
        )

    @staticmethod
    def _characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = texts.cast(pa.large_binary()).to_numpy(False)
        normalized = [text.strip().decode(errors="replace").lower() for text in encoded]
        code_points = np.frombuffer("".join(normalized).encode("utf-32-le"), "<u4")
        return code_points, arrays.lengths_to_offsets([*map(len, normalized)])


def deduplicate_shingles(values: np.ndarray, offsets: np.ndarray) -> Shingles:
    """Sort and deduplicate the shingle values within each text."""
    sorted_values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        sorted_values[start:end].sort()
    is_first = np.ones(len(sorted_values) + 1, bool)
    is_first[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_first[offsets] = True
    return sorted_values[is_first[:-1]], offsets - np.searchsorted(
        np.flatnonzero(~is_first), offsets
    )


def _encode_ngrams(
    symbols: np.ndarray,
    offsets: np.ndarray,
    width: int,
    combine: Callable[[list[np.ndarray]], np.ndarray],
) -> Shingles:
    """Encode each n-gram of ``width`` symbols as an integer, zero-padding shorter sequences."""
    lengths = np.diff(offsets)
    if not len(symbols):
        return symbols, offsets
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    if padding.any():
        symbols = np.insert(symbols, np.repeat(offsets[1:], padding), 0)
        lengths = lengths + padding
    num_ngrams = len(symbols) - width + 1
    ngrams = combine([symbols[shift : shift + num_ngrams] for shift in range(width)])
    text_boundaries = np.cumsum(lengths[lengths > 0])[:-1]
    cross_text_indices = (text_boundaries[:, None] - np.arange(1, width)).ravel()
    return np.delete(ngrams, cross_text_indices), arrays.lengths_to_offsets(
        np.maximum(lengths - width + 1, 0)
    )


def _polynomial_hash(places: list[np.ndarray]) -> np.ndarray:
    """Compute a bit-mixed polynomial hash of each n-gram, with the same dtype as its symbols."""
    multiplier = arrays.GOLDEN_GAMMA.astype(places[0].dtype)
    hashes = places[0] * multiplier
    for symbols in places[1:]:
        hashes += symbols
        hashes *= multiplier
    hashes ^= hashes >> (4 * hashes.itemsize)
    hashes *= multiplier
    return hashes


def _pack_symbols(places: list[np.ndarray]) -> np.ndarray:
    """Pack each n-gram's symbols as the digits of one integer.

    Partial codes are dictionary-encoded whenever another digit could overflow 64 bits.
    """
    base = int(max(places[0].max(), *(symbols[-1] for symbols in places))) + 1
    codes, upper_bound = places[0].copy(), base
    for symbols in places[1:]:
        if upper_bound * base > 2**64:
            codes, upper_bound = _dictionary_encode(pa.array(codes)), len(codes)
        codes *= base
        codes += symbols
        upper_bound *= base
    return codes


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.uint64)
