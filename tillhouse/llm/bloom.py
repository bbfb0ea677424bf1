"""A blocked Bloom filter, built with a Spark aggregation and probed on executors.

A key sets one bit in each of the eight words of a single block, so a probe touches one cache line
(Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    expr,
    shiftrightunsigned,
)

from tillhouse.shipping import ship_package

_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 4 * _WORDS_PER_BLOCK
# Five hash bits select the bit position in each word; the remaining 24 select the block.
_BLOCK_SHIFT = 5 * _WORDS_PER_BLOCK


class BlockedBloomFilter:
    """A Bloom filter over the 64-bit values in the ``hash`` column.

    Allocates ``bits_per_key`` bits per distinct key, capped at ``max_bytes``. At 16 bits per key
    the false positive rate is about 0.1%. Hitting the cap raises that rate, but there are never
    false negatives.
    """

    def __init__(
        self, hashes_df: DataFrame, bits_per_key: int = 16, max_bytes: int = 64 << 20
    ):
        distinct_count = hashes_df.agg(approx_count_distinct("hash")).first()[0]
        num_bytes = min(distinct_count * bits_per_key // 8, max_bytes)
        self._blocks = np.zeros(
            (max(num_bytes // _BLOCK_BYTES, 1), _WORDS_PER_BLOCK), np.int32
        )
        block_index = shiftrightunsigned("hash", _BLOCK_SHIFT) % len(self._blocks)
        word_exprs = [
            expr(f"bit_or(shiftleft(1, int(shiftright(hash, {5 * word_index}) & 31)))")
            for word_index in range(_WORDS_PER_BLOCK)
        ]
        block_indices, *word_columns = (
            hashes_df.groupBy(block_index).agg(*word_exprs).toArrow().columns
        )
        self._blocks[block_indices.to_numpy()] = np.column_stack(word_columns)

    @property
    def size_bytes(self) -> int:
        return self._blocks.nbytes

    def may_contain(self, hashes: np.ndarray) -> np.ndarray:
        """Test signed 64-bit hashes for membership. False means definitely absent."""
        blocks = self._blocks[
            (hashes.view(np.uint64) >> _BLOCK_SHIFT) % len(self._blocks)
        ]
        bit_positions = hashes[:, None] >> (5 * np.arange(_WORDS_PER_BLOCK)) & 31
        return (blocks >> bit_positions & 1).all(axis=1)

    def passing(self, df: DataFrame, hash_column: str) -> DataFrame:
        """Return the rows whose hash may be in the filter. ``hash_column`` must be non-null."""
        ship_package(df.sparkSession)
        broadcast_filter = df.sparkSession.sparkContext.broadcast(self)

        @arrow_udf("boolean")
        def may_contain_udf(hashes: pa.Array) -> pa.Array:
            return pa.array(broadcast_filter.value.may_contain(hashes.to_numpy()))

        return df.filter(may_contain_udf(hash_column))
