"""Near-duplicate document detection using one-permutation MinHash, LSH and star graphs."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when, xxhash64

from tillhouse.llm import minhash
from tillhouse.llm.bloom import BlockedBloomFilter
from tillhouse.llm.buckets import KeyedArrays, shared_buckets
from tillhouse.llm.frames import (
    digest,
    document_key,
    pack_row,
    store,
    unpack_row,
    with_computed_columns,
)
from tillhouse.llm.linking import find_verified_components
from tillhouse.llm.shingles import WordShingles, deduplicate_shingles
from tillhouse.operators.joins import lookup_join

_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class DocumentSimilarity:
    """Similarity threshold and LSH settings for document deduplication.

    Two documents match when their word shingle sets have a Jaccard similarity of at least
    ``threshold``. With the default bands, the false negative rate is three in a million at exactly
    0.8 and negligible at 0.9. Each task compares about ``block_bytes`` of text at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows_per_band: int = 5
    block_bytes: int = 4 << 20


def find_near_duplicate_groups(
    docs: DataFrame, config: DocumentSimilarity = DocumentSimilarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` connected by verified matches, and that document is
    marked ``kept``. Only ``doc_id`` and ``text`` are read, and texts are never truncated.
    A text that is null or has no words has no shingles and matches nothing, even identical texts.
    Duplicate rows get identical results; rows that share only an id are evaluated separately.
    Rows with a null id are matched normally, but kept only if their component has no non-null id.
    Empty input returns an empty result.
    """
    return _assign_duplicate_groups(docs, config).drop("document")


def drop_near_duplicates(
    docs: DataFrame, config: DocumentSimilarity = DocumentSimilarity()
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks ``kept``, with all their columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    kept_keys = (
        _assign_duplicate_groups(docs, config)
        .filter("kept")
        .select("document")
        .distinct()
    )
    rows = pack_row(docs, document=document_key()).dropDuplicates(["document"])
    return unpack_row(rows.join(kept_keys, "document", "left_semi"))


def _assign_duplicate_groups(docs: DataFrame, config: DocumentSimilarity) -> DataFrame:
    shingler = WordShingles(config.shingle_words)
    fingerprints = store(_fingerprint_documents(docs, shingler, config), "signatures")
    non_empty = fingerprints.filter("n_shingles > 0")

    def extract_keys(batch: pa.RecordBatch) -> Iterator[KeyedArrays]:
        yield batch["handle"].to_numpy(), batch["keys"].flatten().to_numpy().reshape(
            len(batch), -1
        )

    key_count = fingerprints.count() * config.bands
    buckets = shared_buckets(
        non_empty.select("handle", "keys"), extract_keys, key_count
    )
    texts = docs.select(xxhash64("text").alias("handle"), "text")
    texts = BlockedBloomFilter(
        buckets.filter("NOT is_copy").selectExpr("handle AS hash")
    ).passing(texts, "handle")
    components = find_verified_components(
        buckets, texts, shingler, config.threshold, config.block_bytes
    )

    labelled = fingerprints.join(components, "digest", "left").withColumn(
        "component", coalesce("component", "digest")
    )
    min_doc_id = F.min(when(col("n_shingles") > 0, col("doc_id"))).alias("smallest_id")
    canonical_ids = labelled.groupBy("component").agg(min_doc_id)
    component_id = coalesce("smallest_id", "doc_id")
    return lookup_join(labelled, canonical_ids, ["component"], "left").select(
        "document",
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _fingerprint_documents(
    docs: DataFrame, shingler: WordShingles, config: DocumentSimilarity
) -> DataFrame:
    """Replace each document's text with its digests, distinct shingle count and LSH band keys."""

    def fingerprint(texts: pa.Array) -> tuple:
        hashes, offsets = deduplicate_shingles(*shingler.hashes(texts))
        signature_size = config.bands * config.rows_per_band
        signatures = minhash.compute_signatures(hashes, offsets, signature_size)
        band_keys = minhash.compute_band_keys(signatures, config.bands)
        return np.diff(offsets), pa.FixedSizeListArray.from_arrays(
            band_keys.ravel(), config.bands
        )

    hashed_docs = docs.select(
        "doc_id",
        "text",
        document_key().alias("document"),
        digest("text").alias("digest"),
        xxhash64("text").alias("handle"),
    )
    schema = "n_shingles long, keys array<long>"
    return with_computed_columns(
        hashed_docs, fingerprint, [col("text")], schema, _SLICE_BYTES
    ).drop("text")
