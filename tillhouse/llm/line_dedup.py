"""Corpus-wide removal of exact and near-duplicate lines.

Each line gets a MinHash signature of its character shingles. Lines that share an LSH band are
verified on their full shingle sets, matches are merged into connected components by distributed
union-find, and the first line of each component is kept.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    collect_set,
    get,
    isnotnull,
    isnull,
    lit,
    octet_length,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from xxhash import xxh3_64_intdigest

from tillhouse.llm import arrays, minhash
from tillhouse.llm.bloom import BlockedBloomFilter
from tillhouse.llm.buckets import KeyedArrays, shared_buckets
from tillhouse.llm.frames import (
    Batches,
    compute_digest,
    document_key,
    map_batches,
    pack_row,
    store,
    unpack_row,
)
from tillhouse.llm.linking import find_verified_components
from tillhouse.llm.shingles import CharacterShingles
from tillhouse.operators.joins import lookup_join

_SPLIT_BATCH_BYTES = 4 << 20
_KEY_BATCH_LINES = 20_000
_SIGNATURE_BATCH_BYTES = 1 << 18


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and LSH settings for line deduplication.

    Two lines match when their character shingle sets have a Jaccard similarity of at least
    ``threshold``, ignoring case and surrounding whitespace. Seven-character shingles span more
    than a short word, so unrelated prose rarely collides in a bucket. The default bands give 99.9%
    recall at a similarity of exactly 0.8, and higher recall above it. Each task compares about
    ``block_bytes`` of text at a time.
    """

    shingle_characters: int = 7
    threshold: float = 0.8
    bands: int = 24
    rows_per_band: int = 6
    block_bytes: int = 2 << 20


def drop_repeated_lines(
    docs: DataFrame, config: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return every row of ``docs`` with exact and near-duplicate lines removed from ``text``.

    Texts are split on line feeds. The first occurrence is kept, ordered by ``doc_id`` (nulls last)
    and then by position, so duplicates within a document are also removed. Adds or replaces
    ``removed_lines``, the zero-based positions of the removed lines. Other columns pass through.

    Lines are compared in full regardless of length, and blank lines are always kept. Null and
    empty texts are unchanged, and a text with every line removed becomes empty. Rows with the same
    id and text are treated as one document and get identical results; rows that share only an id
    are ordered by a hash of their text. Empty input returns an empty result.
    """
    shingler = CharacterShingles(config.shingle_characters)
    buckets = _build_lsh_buckets(docs, shingler, config)
    candidates = store(_find_candidate_lines(docs, buckets), "lines")
    lines_to_verify = candidates.dropna(subset="text")
    components = find_verified_components(
        buckets, lines_to_verify, shingler, config.threshold, config.block_bytes
    )
    removals = store(_find_lines_to_remove(candidates, components), "removals")

    rows = pack_row(docs, document=document_key()).join(removals, "document", "left")
    lines = when(isnotnull("removed"), split("row.text", "\n"))
    return unpack_row(
        rows.withColumn("lines", lines),
        text=coalesce(_remove_lines("lines", "removed"), "row.text"),
        removed_lines=coalesce("removed", array().cast("array<int>")),
    )


class _LineBatch:
    """Non-blank lines of a batch of texts, with hashes (``handles``), source rows and positions."""

    def __init__(self, texts: pa.Array):
        split_texts = [
            text.split(b"\n") for text in texts.cast(pa.large_binary()).to_numpy(False)
        ]
        lines = [line for text_lines in split_texts for line in text_lines]
        non_blank_indices = [
            i for i, line in enumerate(lines) if line and not line.isspace()
        ]
        offsets = arrays.lengths_to_offsets([*map(len, split_texts)])
        lines = [lines[i] for i in non_blank_indices]
        self.texts = pa.array(lines, pa.large_binary())
        self.handles = np.fromiter(map(xxh3_64_intdigest, lines), np.uint64).view(
            np.int64
        )
        self.rows = arrays.parent_indices(offsets)[non_blank_indices]
        self.positions = np.array(non_blank_indices, np.int64) - offsets[self.rows]


def _build_lsh_buckets(
    docs: DataFrame, shingler: CharacterShingles, config: LineSimilarity
) -> DataFrame:
    def iter_band_keys(texts: pa.Array) -> Iterator[np.ndarray]:
        for chunk in arrays.iter_slices(texts, _SIGNATURE_BATCH_BYTES):
            signature_size = config.bands * config.rows_per_band
            signatures = minhash.compute_signatures(
                *shingler.hashes(texts[chunk]), signature_size
            )
            yield minhash.compute_band_keys(signatures, config.bands)

    def extract_keys(batch: pa.RecordBatch) -> Iterator[KeyedArrays]:
        for rows in arrays.iter_slices(batch["text"], _SPLIT_BATCH_BYTES):
            lines = _LineBatch(batch["text"][rows])
            for start in range(0, len(lines.texts), _KEY_BATCH_LINES):
                chunk = slice(start, start + _KEY_BATCH_LINES)
                yield lines.handles[chunk], np.concatenate(
                    [*iter_band_keys(lines.texts[chunk])]
                )

    texts = docs.select("text").dropna()
    newline_count = octet_length("text") - octet_length(replace("text", lit("\n")))
    line_count = texts.agg(F.sum(newline_count + 1)).first()[0] or 0
    return shared_buckets(texts, extract_keys, line_count * config.bands)


def _find_candidate_lines(docs: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return all occurrences of candidate duplicates, with ``text`` only if it needs verification.

    A bounded-size Bloom filter drops the other lines before any shuffle. False positives are
    harmless because they match nothing downstream.
    """
    # Exact and near duplicates share one filter; exact ones use the handle's bitwise complement.
    hashes = buckets.selectExpr("if(is_copy, ~handle, handle) AS hash")
    bloom = docs.sparkSession.sparkContext.broadcast(BlockedBloomFilter(hashes))

    def filter_candidates(batches: Batches) -> Iterator[list]:
        for batch in batches:
            for rows in arrays.iter_slices(batch["text"], _SPLIT_BATCH_BYTES):
                lines = _LineBatch(batch["text"][rows])
                should_verify = bloom.value.may_contain(lines.handles)
                indices = np.flatnonzero(
                    should_verify | bloom.value.may_contain(~lines.handles)
                )
                yield [
                    *batch[rows]
                    .select(["doc_id", "document"])
                    .take(lines.rows[indices])
                    .columns,
                    lines.positions[indices],
                    lines.handles[indices],
                    lines.texts.take(pa.array(indices, mask=~should_verify[indices])),
                    [
                        compute_digest(text)
                        for text in lines.texts.take(indices).to_numpy(False)
                    ],
                ]

    df = docs.select("doc_id", document_key().alias("document"), "text").dropna(
        subset="text"
    )
    key_ddl = df.drop("text").schema.toDDL()
    return map_batches(
        df,
        filter_candidates,
        f"{key_ddl}, line int, handle long, text binary, digest binary",
    )


def _find_lines_to_remove(candidates: DataFrame, components: DataFrame) -> DataFrame:
    """Return the ``removed`` line positions for each ``document`` with lines to remove."""
    sort_key = struct(isnull("doc_id").alias("has_no_id"), "doc_id", "document", "line")
    labelled = candidates.join(components, "digest", "left").select(
        sort_key.alias("place"), coalesce("component", "digest").alias("component")
    )
    first_lines = labelled.groupBy("component").agg(F.min("place").alias("first"))
    duplicates = lookup_join(labelled, first_lines, ["component"], "inner").filter(
        "place != first"
    )
    return duplicates.groupBy("place.document").agg(
        sort_array(collect_set("place.line")).alias("removed")
    )


def _remove_lines(lines_col: str, removed_col: str) -> Column:
    positions = array_except(sequence(lit(0), array_size(lines_col) - 1), removed_col)
    return array_join(
        transform(positions, lambda position: get(lines_col, position)), "\n"
    )
