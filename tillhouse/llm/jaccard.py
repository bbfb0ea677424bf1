"""Exact Jaccard matching within a block of candidate sets, each a sorted numeric array."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from tillhouse.llm import arrays

_BITS_PER_ELEMENT = 4
_BITMAP_THRESHOLD = 6


def is_similar(left: np.ndarray, right: np.ndarray, threshold: Fraction) -> bool:
    """Return whether the Jaccard similarity meets ``threshold``, using integer arithmetic."""
    numerator, denominator = threshold.as_integer_ratio()
    if (
        min(len(left), len(right)) * denominator
        < max(len(left), len(right), 1) * numerator
    ):
        return False
    merged = np.concatenate((left, right))
    merged.sort(stable=True)
    intersection_size = int(np.count_nonzero(merged[1:] == merged[:-1]))
    return (
        intersection_size * denominator >= (len(merged) - intersection_size) * numerator
    )


def find_similarity_components(
    sets: Sequence[np.ndarray], threshold: Fraction
) -> list[int]:
    """Label each set with the lowest index in its connected component of similar sets.

    Every set is compared with the first, the star's centre, which usually resolves the block.
    Each unmatched set then acts as the centre for the sets outside its own component.
    """
    unmatched = [
        i for i in range(1, len(sets)) if not is_similar(sets[0], sets[i], threshold)
    ]
    labels = np.zeros(len(sets), np.int64)
    labels[unmatched] = unmatched
    if len(sets) < 3 or not unmatched:
        return labels.tolist()

    bitmaps = _Bitmaps(sets, threshold) if len(sets) >= _BITMAP_THRESHOLD else None
    unvisited = np.arange(len(sets)) > 0
    for centre in unmatched:
        unvisited[centre] = False
        candidates = np.flatnonzero(unvisited & (labels != labels[centre]))
        for candidate in (
            bitmaps.may_be_similar(centre, candidates) if bitmaps else candidates
        ):
            min_label, max_label = sorted((labels[centre], labels[candidate]))
            if min_label != max_label and is_similar(
                sets[centre], sets[candidate], threshold
            ):
                labels[labels == max_label] = min_label
    return labels.tolist()


class _Bitmaps:
    """A bitmap prefilter: Hamming distance is a lower bound on the symmetric difference size."""

    def __init__(self, sets: Sequence[np.ndarray], threshold: Fraction):
        self._sizes = np.array([len(elements) for elements in sets])
        self._may_differ = float((1 - threshold) / (1 + threshold))
        width = 64 * (int(self._sizes.mean()) * _BITS_PER_ELEMENT // 64 + 1)
        bits = np.zeros((len(sets), width), bool)
        set_indices = np.repeat(np.arange(len(sets)), self._sizes)
        bits[set_indices, (arrays.mix64(np.concatenate(sets)) >> 32) * width >> 32] = (
            True
        )
        self._words = np.packbits(bits, axis=1).view(np.uint64)

    def may_be_similar(self, centre: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` that the bitmap and size bounds allow to match ``centre``."""
        sizes = self._sizes[candidates]
        centre_size = self._sizes[centre]
        hamming = np.bitwise_count(self._words[candidates] ^ self._words[centre]).sum(
            axis=1, dtype=int
        )
        min_difference = np.maximum(hamming, np.abs(sizes - centre_size))
        return candidates[
            min_difference <= np.ceil((sizes + centre_size) * self._may_differ)
        ]
