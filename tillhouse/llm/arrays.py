"""NumPy ragged array utilities for vectorized processing of text batches.

Sequences are concatenated into one flat array. ``offsets`` has one more entry than there are
sequences, and sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 that decorrelates similar inputs."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def deterministic_random(count: int) -> np.ndarray:
    """Generate pseudorandom 64-bit integers that are reproducible across machines."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + lengths[i])``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def flatten_texts(
    texts: pa.Array, prefix: bytes = b"", suffix: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten texts into bytes and offsets, wrapping each in ``prefix`` and ``suffix``.

    Nulls are treated as empty strings.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if prefix or suffix:
        prefix_scalar, suffix_scalar, separator = pa.array(
            [prefix, suffix, b""], texts.type
        )
        texts = pc.binary_join_element_wise(
            prefix_scalar, texts, suffix_scalar, separator
        )
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten lists into values and offsets, treating nulls as empty lists."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from bytes and offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(
    values: np.ndarray | pa.Array,
    offsets: np.ndarray,
    null_mask: pa.Array | None = None,
) -> pa.Array:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=null_mask
    )


def iter_slices(column: pa.Array, chunk_size: int) -> Iterator[slice]:
    """Split a text or list column into row slices of about ``chunk_size`` bytes or elements.

    Intermediate arrays are many times larger than their input, so tasks process a batch in chunks.
    Rows are never split: a slice exceeds ``chunk_size`` by at most the length of its last row.
    """
    is_list = isinstance(column, pa.ListArray | pa.LargeListArray)
    lengths = pc.list_value_length(column) if is_list else pc.binary_length(column)
    starts = lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1]
    boundaries = run_offsets(starts // chunk_size).tolist()
    return map(slice, boundaries[:-1], boundaries[1:])
