"""Read and write token ids as ORC files sorted by ascending ``doc_id``.

A token directory contains two tables. ``tokens`` has one row per document and one file per shard
(a ``doc_id`` range). ORC run-length encodes the integers and stores statistics and a ``doc_id``
Bloom filter for each row group, so readers can skip row groups and split large files by stripe.
``shards`` has one row per shard with the global offset of its first token.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, left, lit, spark_partition_id

from tillhouse.llm import arrays
from tillhouse.llm.byte_bpe import encoder_for
from tillhouse.llm.frames import Batches, map_batches
from tillhouse.sources import paths

_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings. Stripes control read parallelism and row groups control data skipping."""

    stripe_bytes: int = 32 << 20
    rows_per_index: int = 1_000
    bloom_false_positives: float = 0.01

    def options(self) -> dict[str, str]:
        return {
            "compression": "zstd",
            "orc.compression.zstd.level": "1",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": "128",
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.rows_per_index),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_false_positives),
        }


def write_token_files(
    docs: DataFrame,
    token_dir: str,
    tokenizer_file: str | Path,
    eos_id: int = 0,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each full ``text``, append ``eos_id`` and write the ids to a new ``token_dir``.

    Only ``doc_id`` and ``text`` are read. Rows are sorted before tokenization to avoid shuffling
    the larger token arrays. Null or empty text produces only the EOS token. All rows are written,
    including duplicates. Null ``doc_id`` values sort first, and ties are broken by text.
    Empty input produces files with no rows.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode_shard(batches: Batches) -> Iterator[tuple]:
        tokens_written = 0
        for batch in batches:
            for row_slice in arrays.iter_slices(batch["text"], _SLICE_BYTES):
                doc_ids, texts, shards = batch[row_slice].columns
                ids, offsets = encoder_for(broadcast_tokenizer.value).encode(texts)
                ids = np.insert(ids, offsets[1:], eos_id)
                offsets = offsets + np.arange(len(offsets))
                id_lists = arrays.to_list_array(ids, offsets)
                yield doc_ids, shards, tokens_written + offsets[:-1], np.diff(
                    offsets
                ), id_lists
                tokens_written += offsets[-1]

    sorted_docs = (
        docs.select(col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id", left("text", lit(32)))
        .sortWithinPartitions("doc_id", "text")
        .withColumn("shard", spark_partition_id())
    )
    schema = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
    tokens = map_batches(sorted_docs, encode_shard, schema)
    tokens.write.options(**layout.options()).orc(f"{token_dir}/tokens")

    shard_sizes = (
        _table(docs.sparkSession, token_dir, "tokens").groupBy("shard").sum("n_tokens")
    )
    shard_sizes = shard_sizes.toDF("shard", "size")
    shard_offset = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_sizes.withColumn("first", shard_offset).write.orc(f"{token_dir}/shards")


def read_token_files(spark: SparkSession, token_dir: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` per document.

    Filters on ``doc_id`` are pushed down to the ORC indexes. The shard table is broadcast, as it
    has only one row per task that wrote a file.
    """
    shards = broadcast(_table(spark, token_dir, "shards"))
    start = (col("first") + col("offset")).alias("start")
    tokens = _table(spark, token_dir, "tokens").join(shards, "shard")
    return tokens.select("doc_id", start, "n_tokens", "ids")


def _table(spark: SparkSession, token_dir: str, name: str) -> DataFrame:
    return spark.read.orc(paths.escape_glob(f"{token_dir}/{name}"))
