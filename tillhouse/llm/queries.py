"""Ready-made corpus queries for a folder of tables such as ``documents.parquet``."""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    sha2,
    size,
    transform,
)

from tillhouse.llm import arrays, quality
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.frames import with_computed_columns
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.line_dedup import drop_repeated_lines
from tillhouse.llm.near_duplicates import DocumentSimilarity, find_near_duplicate_groups
from tillhouse.llm.neighbours import nearest_neighbours
from tillhouse.llm.pieces import sample_pieces
from tillhouse.llm.secrets import find_secrets
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.url_filter import classify_urls
from tillhouse.llm.vocabularies import BYTE_BPE, SENTENCEPIECE, resolve_vocabulary_path
from tillhouse.operators.frames import create_local_dataframe
from tillhouse.session import new_scratch_path
from tillhouse.sources.dataset import Dataset

# Crawl policy rules as (verdict, host, path prefix).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

_SLICE_IDS = 1 << 22


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop near-duplicates of earlier lines from each document and report which were dropped."""
    return drop_repeated_lines(_read_documents(spark, data_dir))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    benchmark = Dataset(spark, data_dir).read("benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = Dataset(spark, data_dir).read("embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 50 = 0"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the 20% holdout set."""
    docs = _read_documents(spark, data_dir)
    train_labels = (
        Dataset(spark, data_dir).read("labels").filter(~quality.is_held_out())
    )
    return quality.classify(docs, quality.fit_classifier(docs, train_labels)).select(
        "doc_id", quality.is_held_out().alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict and matching rule for each page's URL under ``URL_RULES``."""
    rules = create_local_dataframe(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    pages = Dataset(spark, data_dir).read("pages").select("page_id", "url")
    return classify_urls(pages, rules).drop("url")


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), DocumentSimilarity(shingle_words=4)
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, plus counts and a digest of the strong spans.

    Strong spans cover the full match, so an assignment includes both the name and the value.
    """

    def count_spans(kind: str) -> Column:
        spans = F.filter("secrets", lambda span: span["kind"] == kind)
        return size(spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    strong_spans = F.filter("secrets", lambda span: ~span["is_weak"])
    return find_secrets(_read_documents(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        sha2(format_spans(strong_spans), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def orc_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, read them back and return each document's token range and checksum."""

    def compute_checksums(id_lists: pa.Array) -> tuple[list[int]]:
        ids, offsets = arrays.flatten_lists(id_lists)
        ids = ids.to_numpy().astype("<i4", copy=False)
        return (
            [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())],
        )

    output_dir = new_scratch_path(spark, "token-files")
    write_token_files(
        _read_documents(spark, data_dir), output_dir, resolve_vocabulary_path(BYTE_BPE)
    )
    tokens = read_token_files(spark, output_dir)
    checksummed = with_computed_columns(
        tokens, compute_checksums, [col("ids")], "ids_crc32 long", _SLICE_IDS
    )
    return checksummed.drop("ids")


def sampled_sentencepiece(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a segmentation of each document and report whether it decodes to the original text."""
    docs = _read_documents(spark, data_dir)
    model_file = resolve_vocabulary_path(SENTENCEPIECE)
    return sample_pieces(docs, model_file, verify=True).select(
        "doc_id", array_size("piece_ids").alias("n_pieces"), "piece_ids", "round_trip"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest, full-text license match and declared licenses."""
    return scan_licenses(_read_documents(spark, data_dir)).drop("text")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("documents").select("doc_id", "text")
