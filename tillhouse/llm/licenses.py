"""Detect licences by hashing their canonical text, using built-in Spark functions.

Texts are normalized to remove permitted variations, roughly following the SPDX matching
guidelines, then hashed and joined to the digests of known licences.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    isnotnull,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    when,
)

from tillhouse.llm.frames import digest, with_join_hint, pack_row, store, unpack_row
from tillhouse.llm.license_catalogue import load_common_licenses
from tillhouse.operators.joins import lookup_join

# Spelling variants and their canonical forms, applied after removing whitespace and punctuation.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practis": "practic",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Comment markers and indentation at the start of a line.
_LINE_PREFIX_PATTERN = r"[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT_LINE_PATTERN = (
    r"(?:copyright\b[\x20\t:]*+(?:\(c\)|©|[<\[{]|\d{4}|(?=[^\n]{0,60}\b(?:19|20)\d\d\b[^\p{L}]*$))"
    r"|©|\(c\)\x20*+\d{4})[^\n]*+"
    rf"(?:\n{_LINE_PREFIX_PATTERN}all rights reserved[^\p{{L}}\n]*+$)?"
)
_LIST_NUMBER_PATTERN = r"\(?(?:\d{1,2}|[a-h]|i{1,3})[.)](?=[\x20\t]++\S)"
_IGNORABLE_TEXT_PATTERN = (
    rf"(?md)^{_LINE_PREFIX_PATTERN}(?:{_COPYRIGHT_LINE_PATTERN}|{_LIST_NUMBER_PATTERN})"
)
# A heading such as "The MIT License (MIT)", followed by a blank line or a copyright line.
_TITLE_PATTERN = (
    r"\A\W*+(?![^\n]*under)[\w\x20\"'.-]{0,50}licen[cs]e(?:\x20\([\w.-]+\))?"
    r"[^\p{L}\p{N}\n]*+(?=\n[^\p{L}\p{N}\n]*+(?:\n|copyright))"
)


def scan_licenses(
    docs_df: DataFrame, licenses_df: DataFrame | None = None
) -> DataFrame:
    """Annotate each row with the licences matching its full ``text``, a paragraph or a line.

    ``licenses_df`` has ``license_id`` and ``text``, and defaults to ``load_common_licenses``.
    Matching ignores case, whitespace, punctuation, a title, copyright lines, list numbers and
    ``EQUIVALENT_SPELLINGS`` variants. These columns are added or replaced; others pass through:

    - ``canonical_sha256``: the digest of the full canonical text
    - ``license_id``: the licence matching the full text (the first by name if several), or null
    - ``licenses``: all licences matching the full text, a paragraph or a line, sorted

    Null texts are treated as empty, and a text whose canonical form is empty matches nothing.
    Duplicate rows get identical results, and either DataFrame may be empty. Texts are never
    truncated, and the lookup shuffles only their digests.
    """
    licenses_df = (
        load_common_licenses(docs_df.sparkSession)
        if licenses_df is None
        else licenses_df
    )
    lookup_df = with_join_hint(
        store(_hash_known_licenses(licenses_df), "license-digests")
    )

    text = coalesce("text", lit(""))
    is_full_text = col("position") == 0
    matches_df = (
        _hash_text_segments(docs_df.select(text.alias("text")))
        .join(lookup_df, "sha256", "left")
        .filter(is_full_text | isnotnull("license_id"))
        .groupBy("digest")
        .agg(
            F.min(when(is_full_text, col("sha256"))).alias("canonical_sha256"),
            F.min(when(is_full_text, col("license_id"))).alias("license_id"),
            sort_array(collect_set("license_id")).alias("licenses"),
        )
    )
    joined_df = lookup_join(
        pack_row(docs_df, digest=digest(text)), matches_df, ["digest"], "left"
    )
    return unpack_row(joined_df, **{name: col(name) for name in matches_df.columns[1:]})


def _hash_known_licenses(licenses_df: DataFrame) -> DataFrame:
    canonical_df = licenses_df.select(
        "license_id", _canonicalize_text(_normalize_lines("text")).alias("text")
    )
    valid_df = canonical_df.filter("text != '' AND license_id IS NOT NULL")
    return valid_df.select(sha2("text", 256).alias("sha256"), "license_id").distinct()


def _hash_text_segments(texts_df: DataFrame) -> DataFrame:
    """Compute the ``sha256`` of each full text (``position`` 0) and of its paragraphs and lines."""
    normalized_df = texts_df.select(
        digest("text").alias("digest"), _normalize_lines("text").alias("bare")
    )
    segments = concat(array("bare"), split("bare", "\n\n"), split("bare", "\n"))
    distinct_segments = posexplode(array_distinct(segments)).alias("position", "unit")
    segments_df = normalized_df.select("digest", distinct_segments)
    return segments_df.select(
        "digest", "position", sha2(_canonicalize_text("unit"), 256).alias("sha256")
    )


def _normalize_lines(text_col: str) -> Column:
    """Lowercase, strip the title and ignorable text, and keep only letters, digits and newlines."""
    lowercased = replace(lower(text_col), lit("&"), lit("and"))
    terms = regexp_replace(
        regexp_replace(lowercased, _TITLE_PATTERN, ""), _IGNORABLE_TEXT_PATTERN, ""
    )
    return regexp_replace(terms, r"[^\p{L}\p{N}\n]+", "")


def _canonicalize_text(normalized_lines: Column | str) -> Column:
    """Join lines so that wrapping does not affect matching, then standardize spellings."""
    text = replace(normalized_lines, lit("\n"))
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return text
