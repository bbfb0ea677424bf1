"""Detect benchmark contamination in documents with Wu-Manber multi-pattern search."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tillhouse.llm import arrays
from tillhouse.llm.frames import (
    digest,
    pack_row,
    store,
    unpack_row,
    with_computed_columns,
)
from tillhouse.llm.words import WordBatch, build_translation_table
from tillhouse.llm.wu_manber import PatternTable
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup_join

_PUNCTUATION_FOLDING = build_translation_table(
    {byte for byte in range(128) if not chr(byte).isalnum()}
)
_SLICE_BYTES = 1 << 21
_BYTES_PER_ITEM = 32

_SPANS_TYPE = "array<struct<start:long,end:long>>"
_FINDINGS_SCHEMA = (
    f"n_words long, n_hit long, hit_spans {_SPANS_TYPE}, item_ids array<string>"
)


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = 13,
    min_hit_percent: int = 5,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Annotate each document with the n-gram overlap between its full ``text`` and the benchmark.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Every
    ``ngram_size`` consecutive words of an item's ``text`` form an n-gram; shorter items are matched
    whole. A word inside a matching n-gram counts as a hit. These columns are added or replaced:

    - ``n_words`` and ``n_hit``: the total and matched word counts
    - ``hit_spans``: ranges of matched words, zero-based and end-exclusive
    - ``item_ids``: the distinct ``item_id`` values with a matching n-gram, as sorted strings
    - ``contaminated``: whether there are hits and they cover at least ``min_hit_percent`` of words

    The benchmark is sized and broadcast in shards of about ``shard_bytes``. With one shard the
    documents are never shuffled; each extra shard adds a scan and materializes only its hits.

    Null and empty texts have no words, in either input. Items with a null id still match but are
    not listed. Duplicate rows get identical results, and either DataFrame may be empty.
    """
    *earlier_shards, last_shard = _shard_benchmark(benchmark_df, shard_bytes)
    packed_df = pack_row(docs_df, digest=digest("text"))
    if earlier_shards:
        hits_df = union_by_name(
            _materialize_hits(packed_df, shard, ngram_size) for shard in earlier_shards
        )
        agg_exprs = [
            flatten(collect_set(name)).alias(name) for name in ("hit_spans", "item_ids")
        ]
        packed_df = lookup_join(
            packed_df, hits_df.groupBy("digest").agg(*agg_exprs), ["digest"], "left"
        )

    meets_threshold = 100 * col("n_hit") >= min_hit_percent * col("n_words")
    return unpack_row(
        _scan(packed_df, last_shard, ngram_size),
        **{name: col(name) for name in ("n_words", "n_hit", "hit_spans", "item_ids")},
        contaminated=(col("n_hit") > 0) & meets_threshold,
    )


def _shard_benchmark(benchmark_df: DataFrame, shard_bytes: int) -> Iterator[DataFrame]:
    """Deduplicate benchmark items and hash-partition them into shards of about ``shard_bytes``."""
    items_df = (
        benchmark_df.select(col("item_id").cast("string"), "text")
        .filter("text != ''")
        .distinct()
    )
    item_bytes = octet_length(concat_ws("", "item_id", "text")) + _BYTES_PER_ITEM
    num_shards = (items_df.agg(F.sum(item_bytes)).first()[0] or 0) // shard_bytes + 1
    shard_id = pmod(xxhash64("item_id", "text"), lit(num_shards))
    return (items_df.filter(shard_id == i) for i in range(num_shards))


def _materialize_hits(
    packed_df: DataFrame, items_df: DataFrame, ngram_size: int
) -> DataFrame:
    hits_df = _scan(packed_df, items_df, ngram_size).filter("n_hit > 0")
    return store(hits_df.select("digest", "hit_spans", "item_ids"), "hits")


def _scan(packed_df: DataFrame, items_df: DataFrame, ngram_size: int) -> DataFrame:
    """Search packed rows for one shard's n-grams, merging in any hits from earlier shards."""
    broadcast_index = packed_df.sparkSession.sparkContext.broadcast(
        _WindowIndex(items_df.toArrow(), ngram_size)
    )
    prior_hit_cols = [
        col(name) for name in ("hit_spans", "item_ids") if name in packed_df.columns
    ]

    def find_hits(*columns: pa.Array) -> tuple:
        return broadcast_index.value.findings(*columns)

    return with_computed_columns(
        packed_df,
        find_hits,
        [col("row.text"), *prior_hit_cols],
        _FINDINGS_SCHEMA,
        _SLICE_BYTES,
    )


class _WindowIndex:
    """An index of benchmark n-grams: one pattern table per length, with each pattern's item ids."""

    def __init__(self, items: pa.Table, ngram_size: int):
        item_words = WordBatch(items["text"].combine_chunks(), _PUNCTUATION_FOLDING)
        item_ids = np.array(items["item_id"].to_pylist(), object)
        word_counts = np.diff(item_words.bounds)
        lengths = np.minimum(word_counts, ngram_size)
        self._tables = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            ngram_counts = np.where(lengths == length, word_counts - length + 1, 0)
            table = PatternTable(
                item_words,
                arrays.concat_ranges(item_words.bounds[:-1], ngram_counts),
                length,
            )
            postings = np.repeat(item_ids, ngram_counts)[np.argsort(table.pattern_of)]
            self._tables.append(
                (
                    table,
                    postings,
                    arrays.lengths_to_offsets(np.bincount(table.pattern_of)),
                )
            )

    def findings(
        self,
        texts: pa.Array,
        prior_spans: pa.Array | None = None,
        prior_item_ids: pa.Array | None = None,
    ) -> tuple:
        words = WordBatch(texts, _PUNCTUATION_FOLDING)
        # Leave a one-position gap after each text so that spans never merge across texts.
        text_starts = words.bounds + np.arange(len(words.bounds))
        starts = [text_starts[:0]]
        ends = [text_starts[:0]]
        item_ids = [set() for _ in range(len(texts))]
        if prior_spans is not None:
            spans, span_offsets = arrays.flatten_lists(prior_spans)
            for positions, field in ((starts, "start"), (ends, "end")):
                positions.append(
                    spans.field(field).to_numpy()
                    + text_starts[arrays.parent_indices(span_offsets)]
                )
            item_ids = [set(ids or ()) for ids in prior_item_ids.to_pylist()]

        for table, postings, posting_offsets in self._tables:
            match_starts, patterns = table.search(words)
            text_indices = np.searchsorted(words.bounds, match_starts, "right") - 1
            starts.append(match_starts + text_indices)
            ends.append(match_starts + text_indices + table.length)
            for text_index, pattern in set(
                zip(text_indices.tolist(), patterns.tolist())
            ):
                item_ids[text_index].update(
                    postings[posting_offsets[pattern] : posting_offsets[pattern + 1]]
                )

        starts, ends = _merge_intervals(np.concatenate(starts), np.concatenate(ends))
        span_offsets = np.searchsorted(starts, text_starts)
        base = text_starts[arrays.parent_indices(span_offsets)]
        spans = pa.StructArray.from_arrays(
            [starts - base, ends - base], ["start", "end"]
        )
        return (
            np.diff(words.bounds),
            np.diff(arrays.lengths_to_offsets(ends - starts)[span_offsets]),
            arrays.to_list_array(spans, span_offsets),
            [sorted(ids - {None}) for ids in item_ids],
        )


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]
