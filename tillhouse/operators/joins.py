"""Join utilities that handle skewed join keys."""

import heapq
from collections.abc import Sequence
from functools import cached_property, reduce
from itertools import pairwise
from operator import or_
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, lit, octet_length

from tillhouse.session import checkpoint

MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_HASHED_ROW = 64
_MAX_KEY_RANGES = 16
_NO_PARTITION_LIMIT = 1 << 24
# The minimum support that Spark's freqItems accepts.
_MIN_SUPPORT = 1e-4


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that was just aggregated by ``on``.

    Spark would run the final aggregation in the same stage as the join, which prevents adaptive
    query execution (AQE) from splitting skewed partitions. A no-op coalesce puts the join in
    its own stage.
    """
    return df.join(lookup_df.coalesce(_NO_PARTITION_LIMIT), list(on), how)


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return all non-null values of ``key`` frequent enough to fill half a shuffle partition.

    The result may include false positives, but never exceeds two values per partition.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent_values = df.freqItems(
        [key], max(0.5 / num_partitions, _MIN_SUPPORT)
    ).first()[0]
    return [value for value in frequent_values if value is not None]


class KeySet:
    """A set of join keys for filtering large tables with a semi join.

    The size of the keys is estimated eagerly, so they should be cheap to re-read. Keys within
    the broadcast threshold are broadcast to avoid shuffling the table, and their ranges are
    pushed down to the scan, which enables data skipping on tables stored in key order.
    Otherwise both sides are shuffled.
    """

    def __init__(
        self, keys_df: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ):
        row_bytes = (
            octet_length(concat_ws("", *keys_df.columns)) + _BYTES_PER_HASHED_ROW
        )
        self._keys = keys_df
        self._max_broadcast_bytes = max_broadcast_bytes
        self._is_small = (
            keys_df.agg(F.sum(row_bytes)).first()[0] or 0
        ) <= max_broadcast_bytes

    def narrowed_to(self, df: DataFrame) -> "KeySet":
        """Return a key set that matches the same rows of ``df`` but is more likely to be broadcast.

        If the keys exceed the broadcast threshold, those absent from ``df`` are dropped. This
        shuffles only distinct keys, and is worthwhile when most of the keys are not in ``df``.
        """
        if self._is_small:
            return self
        existing_keys = df.select(*self._keys.columns).distinct()
        matched_keys = existing_keys.join(
            self._keys.distinct(), self._keys.columns, "left_semi"
        )
        return KeySet(checkpoint(matched_keys), self._max_broadcast_bytes)

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that match a key in this set."""
        if self._is_small:
            pruned_df = df.filter(self._within_ranges)
            return pruned_df.join(
                broadcast(self._keys), self._keys.columns, "left_semi"
            )
        return lookup_join(df, self._keys.distinct(), self._keys.columns, "left_semi")

    @cached_property
    def _within_ranges(self) -> Column:
        """Range filter on the first key column, split where adjacent keys share the shortest prefix."""
        key = col(self._keys.columns[0])
        key_array = self._keys.select(key).dropna().toArrow().column(0)
        values = key_array.unique().sort().to_numpy(zero_copy_only=False).tolist()
        prefix_lens = [len(commonprefix(pair)) for pair in pairwise(map(str, values))]
        splits = heapq.nsmallest(
            _MAX_KEY_RANGES - 1, range(len(prefix_lens)), prefix_lens.__getitem__
        )
        ends = sorted({-1, *splits, len(values) - 1})
        ranges = (
            key.between(values[prev_end + 1], values[end])
            for prev_end, end in pairwise(ends)
        )
        return reduce(or_, ranges, lit(False))
