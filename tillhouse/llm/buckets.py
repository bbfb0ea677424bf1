"""Find LSH buckets shared by multiple texts and build a star graph for each bucket.

Each text has dozens of band keys, nearly all of them unique in the corpus. The keys are therefore
shuffled as packed arrays, and only shared buckets are expanded into rows.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm import arrays
from tillhouse.llm.frames import (
    Batches,
    map_batches,
    get_shuffle_partitions,
    iter_sorted_groups,
    store_order_dependent,
)

# One 64-bit handle and one row of band keys per text. Identical texts have the same handle.
KeyedArrays = tuple[np.ndarray, np.ndarray]

_ENTRY_BYTES = 16
_ENTRIES_PER_SLOT = 1_000_000
_MIN_ENTRIES_PER_TASK = 20_000
_MAX_OWNER_ENTRIES_PER_BUCKET = 8


def shared_buckets(
    rows: DataFrame,
    keys_of: Callable[[pa.RecordBatch], Iterable[KeyedArrays]],
    key_count: int,
) -> DataFrame:
    """Return the ``bucket`` and ``handle`` of each text that shares a bucket with a different text.

    One handle per bucket is its ``centre``; the column is null for a hot bucket's overflow rows.
    A text with exact duplicates also gets a row flagged ``is_copy``. ``keys_of`` yields the handles
    and band keys for a batch of ``rows``. ``key_count`` estimates the total number of band keys.
    """
    num_partitions = min(
        key_count // _MIN_ENTRIES_PER_TASK + 1, get_shuffle_partitions(rows)
    )
    num_slots = num_partitions * (key_count // (num_partitions * _ENTRIES_PER_SLOT) + 1)

    def pack_batches(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for handles, keys in keys_of(batch):
                yield _pack_entries_by_slot(handles, keys, num_slots)

    def find_shared_entries(batches: Batches) -> Iterator[tuple]:
        return map(_shared_in_slot, iter_sorted_groups(batches, "slot"))

    packed_df = map_batches(rows, pack_batches, "slot int, entries binary")
    partitioned_df = packed_df.repartitionById(
        num_partitions, "slot"
    ).sortWithinPartitions("slot")
    schema = "bucket long, handle long, centre long"
    members_df = store_order_dependent(
        map_batches(partitioned_df, find_shared_entries, schema), "buckets"
    )
    return members_df.withColumn("is_copy", col("bucket") == col("handle"))


def build_star_edges(buckets_df: DataFrame) -> DataFrame:
    """Link each shared bucket's ``centre`` to every ``handle`` in it, including a self-loop."""
    assigned_df = buckets_df.filter("centre IS NOT NULL AND NOT is_copy")
    centres_df = assigned_df.filter("handle = centre").select("bucket", "centre")
    overflow_df = (
        buckets_df.filter("centre IS NULL")
        .select("bucket", "handle")
        .join(centres_df, "bucket")
    )
    return assigned_df.select("handle", "centre").union(
        overflow_df.select("handle", "centre")
    )


def _pack_entries_by_slot(
    handles: np.ndarray, keys: np.ndarray, num_slots: int
) -> tuple[np.ndarray, pa.Array]:
    """Range-partition (bucket, handle) entries into slots by bucket and pack each slot as binary.

    To limit skew, each call sends only a few entries per bucket to the slot that owns it. Overflow
    goes to a pseudorandom negative slot. Each handle is also used as a bucket key to detect exact
    duplicates.
    """
    handles, first_indices, counts = np.unique(
        handles, return_index=True, return_counts=True
    )
    keys = np.column_stack([keys[first_indices], handles])
    entry_handles = np.append(np.repeat(handles, keys.shape[1]), handles[counts > 1])
    keys = np.append(keys, handles[counts > 1])
    order, _ = _argsort_by_high_bits(keys)
    entries = np.column_stack([keys.take(order), entry_handles.take(order)])

    repeat_indices = np.flatnonzero(entries[1:, 0] == entries[:-1, 0]) + 1
    run_offsets = arrays.run_offsets(repeat_indices - np.arange(len(repeat_indices)))
    rank_in_bucket = arrays.concat_ranges(
        np.ones(len(run_offsets) - 1, int), np.diff(run_offsets)
    )
    overflow_indices = repeat_indices[rank_in_bucket >= _MAX_OWNER_ENTRIES_PER_BUCKET]
    capped_entries = entries.take(
        np.delete(np.arange(len(entries)), overflow_indices), axis=0
    )

    slot_ids = ((capped_entries[:, 0].view(np.uint64) >> 32) * num_slots >> 32).view(
        np.int64
    )
    slot_offsets = arrays.run_offsets(slot_ids)
    packed_bytes = (
        np.concatenate([capped_entries, entries[overflow_indices]])
        .ravel()
        .view(np.uint8)
    )
    return (
        np.append(
            slot_ids[slot_offsets[:-1]], -1 - np.bitwise_xor.reduce(handles) % num_slots
        ),
        arrays.to_binary_array(
            packed_bytes, np.append(slot_offsets, len(entries)) * _ENTRY_BYTES
        ),
    )


def _shared_in_slot(packets: pa.RecordBatch) -> tuple:
    """Return the buckets, handles and centres of entries that share a bucket within one slot."""
    entries = arrays.flatten_texts(packets["entries"])[0].view("<i8").reshape(-1, 2)
    if packets["slot"][0].as_py() < 0:
        return *entries.T, pa.nulls(len(entries), pa.int64())

    order, high_bits = _argsort_by_high_bits(entries[:, 0])
    run_lengths = np.diff(arrays.run_offsets(high_bits))
    entries = entries[order[np.repeat(run_lengths > 1, run_lengths)]]
    buckets, handles = entries[np.lexsort(entries.T[::-1])].T
    offsets = arrays.run_offsets(buckets)
    centres, max_handles = (
        np.repeat(handles[indices], np.diff(offsets))
        for indices in (offsets[:-1], offsets[1:] - 1)
    )
    is_duplicate = np.zeros(len(buckets), bool)
    is_duplicate[1:] = (buckets[1:] == buckets[:-1]) & (handles[1:] == handles[:-1])
    keep_mask = np.where(is_duplicate, buckets == handles, centres != max_handles)
    return buckets[keep_mask], handles[keep_mask], centres[keep_mask]


def _argsort_by_high_bits(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys`` by their high bits, and the sorted high bits.

    Packing each index into the low bits and sorting the values is much faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    packed_keys = keys.view(np.uint64) >> index_bits << index_bits | np.arange(
        len(keys), dtype=np.uint64
    )
    packed_keys.sort()
    return (packed_keys & (1 << index_bits) - 1).view(
        np.int64
    ), packed_keys >> index_bits
