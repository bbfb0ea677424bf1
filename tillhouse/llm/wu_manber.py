"""Wu-Manber multi-pattern search for fixed-length n-grams, with words as the alphabet.

See Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching", 1994. Each cursor hashes the
block of words ending at its position. The shift table gives how far it can advance without missing
a match. When the shift is zero, the block's hash selects a bucket of patterns with that suffix, and
candidates are verified by byte comparison.
"""

import numpy as np
import pyarrow.compute as pc

from tillhouse.llm import arrays
from tillhouse.llm.words import WordBatch

_BLOCK_WORDS = 3
_WORDS_PER_CURSOR = 128
_SLOTS_PER_BLOCK = 16
_MAX_TABLE_BITS = 26
_COMPARISON_BATCH_SIZE = 1 << 14


class PatternTable:
    """An index of the ``length``-word patterns at word indices ``starts`` in ``source``.

    Patterns are deduplicated; ``pattern_of`` maps each entry of ``starts`` to its pattern ID.
    """

    def __init__(self, source: WordBatch, starts: np.ndarray, length: int):
        self.length = length
        self._source = source
        self._block = min(_BLOCK_WORDS, length)
        max_shift = length - self._block + 1
        bits = min(
            (len(starts) * max_shift * _SLOTS_PER_BLOCK).bit_length(), _MAX_TABLE_BITS
        )
        self._spare_bits = 64 - bits

        self._shifts = np.full(1 << bits, min(max_shift, 255), np.uint8)
        for shift in reversed(range(min(max_shift, 255))):
            self._shifts[self._slots(source, starts + length - shift)] = shift

        # Sorting by key buckets patterns by suffix and orders each bucket by full-pattern hash.
        keys = self._keys(source, starts)
        _, first_indices, inverse = np.unique(
            keys, return_index=True, return_inverse=True
        )
        representatives = first_indices[inverse]
        is_duplicate = self._equal(source, starts, starts[representatives])
        distinct, self.pattern_of = np.unique(
            np.where(is_duplicate, representatives, np.arange(len(starts))),
            return_inverse=True,
        )
        self._firsts = starts[distinct]
        self._by_key = np.argsort(keys[distinct])
        self._sorted_keys = keys[distinct][self._by_key]

    def search(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's starting word index and pattern ID. Matches never span texts."""
        starts = self._stops(words) - self.length
        keys = self._keys(words, starts)
        left = np.searchsorted(self._sorted_keys, keys, "left")
        counts = np.searchsorted(self._sorted_keys, keys, "right") - left
        starts = np.repeat(starts, counts)
        pattern_ids = self._by_key[arrays.concat_ranges(left, counts)]
        is_match = self._equal(words, starts, self._firsts[pattern_ids])
        return starts[is_match], pattern_ids[is_match]

    def _stops(self, words: WordBatch) -> np.ndarray:
        """Find end positions with zero shift, in a vectorized scan with one cursor per segment."""
        first_ends = words.bounds[:-1] + self.length
        text_limits = words.bounds[1:] + 1
        counts = -(np.minimum(first_ends - text_limits, 0) // _WORDS_PER_CURSOR)
        segment_indices = arrays.concat_ranges(np.zeros_like(counts), counts)
        cursors = np.repeat(first_ends, counts) + segment_indices * _WORDS_PER_CURSOR
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, np.repeat(text_limits, counts))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(words, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidate_ends)

    def _slots(self, words: WordBatch, ends: np.ndarray) -> np.ndarray:
        return words.hashes(ends - self._block, self._block) >> self._spare_bits

    def _keys(self, words: WordBatch, starts: np.ndarray) -> np.ndarray:
        suffix_hash = self._slots(words, starts + self.length) << self._spare_bits
        return suffix_hash | words.hashes(starts, self.length) >> (
            64 - self._spare_bits
        )

    def _equal(
        self, words: WordBatch, starts: np.ndarray, pattern_starts: np.ndarray
    ) -> np.ndarray:
        is_equal = np.empty(len(starts), bool)
        for offset in range(0, len(starts), _COMPARISON_BATCH_SIZE):
            batch_slice = slice(offset, offset + _COMPARISON_BATCH_SIZE)
            candidates = words.runs(starts[batch_slice], self.length)
            patterns = self._source.runs(pattern_starts[batch_slice], self.length)
            is_equal[batch_slice] = pc.equal(candidates, patterns).to_numpy(False)
        return is_equal
