"""MinHash signatures and locality-sensitive hashing (LSH) band keys for hashed sets.

Two signatures match at a given position with probability ``s``, the Jaccard similarity of their
sets. With ``b`` bands of ``r`` rows, the probability that they share no band key is approximately
``(1 - s**r) ** b``.
"""

from functools import cache

import numpy as np

from tillhouse.llm import arrays


def compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Compute one-permutation MinHash signatures with ``size`` bins in a single pass.

    Each empty bin copies the first non-empty bin in its own random probe order, which is the same
    for all sets (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017).
    The signature of an empty set is not meaningful.
    """
    set_sizes = np.diff(offsets)
    sentinel = np.iinfo(hashes.dtype).max
    half_bits = 4 * hashes.itemsize
    slots = np.repeat(np.arange(len(set_sizes)) * size, set_sizes)
    np.add(
        slots,
        (hashes >> half_bits) * size >> half_bits,
        out=slots,
        dtype=np.int64,
        casting="unsafe",
    )
    minima = np.full(len(set_sizes) * size, sentinel, hashes.dtype)
    np.minimum.at(minima, slots, hashes >> 1)

    signatures = minima.copy()
    empty_slots = np.flatnonzero((minima == sentinel) & np.repeat(set_sizes > 0, size))
    bins = np.tile(np.arange(size), len(set_sizes)).take(empty_slots)
    for probe_offsets in _densification_offsets(size):
        if not len(empty_slots):
            break
        signatures[empty_slots] = probed = minima.take(
            empty_slots + probe_offsets.take(bins)
        )
        (still_empty,) = (probed == sentinel).nonzero()
        empty_slots = empty_slots.take(still_empty)
        bins = bins.take(still_empty)
    return signatures.reshape(-1, size)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one signed 64-bit key per set and band, hashing each band independently."""
    num_sets, size = signatures.shape
    weights = (arrays.deterministic_random(size) | 1).reshape(num_bands, -1)
    banded = signatures.astype(np.uint64, copy=False).reshape(num_sets, *weights.shape)
    return arrays.mix64(np.einsum("sbr,br->sb", banded, weights)).view(np.int64)


@cache
def _densification_offsets(size: int) -> np.ndarray:
    """Return relative probe offsets indexed by attempt and bin; no bin repeats a probe."""
    return arrays.deterministic_random(size * size).reshape(size, size).argsort(
        axis=0
    ) - np.arange(size)
