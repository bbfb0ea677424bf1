"""Detect credentials, including multi-part ones that are only recognizable in context.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong matches are
always reported. A weak match, such as a username, a host or a 40-character Base64 string, is
reported only if an interval join finds a complementary part nearby in the same paragraph.
Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillhouse.llm.frames import digest, pack_row, store, unpack_row
from tillhouse.operators.joins import lookup_join


@dataclass(frozen=True)
class SpanPattern:
    """A rule that extracts capture ``group`` from each leftmost, non-overlapping ``pattern`` match.

    The group must end where the match ends. Spans shorter than ``min_length`` characters are
    ignored. ``role`` is identifier, secret or endpoint.
    """

    kind: str
    role: str
    pattern: str
    group: int = 0
    min_length: int = 1
    is_weak: bool = False


def _build_assignment_pattern(*names: str) -> str:
    """Build a regex that captures the value assigned to any of ``names``.

    Matching starts at the ``:`` or ``=``, which is more selective, and looks behind for the name.
    """
    name_pattern = rf"""(?i:{"|".join(names)})["']?\x20{{0,8}}"""
    return rf"""[:=](?<={name_pattern}.)\x20*["']?([^\s"',;]+)"""


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""

# Pattern order breaks ties between spans with the same start offset.
CREDENTIAL_PATTERNS = (
    SpanPattern(
        "assign",
        "secret",
        rf"(?i)(?=[psta])(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SpanPattern("access", "identifier", r"AKIA[A-Z0-9]{16,}"),
    SpanPattern("hex", "secret", r"[0-9a-f]{24,}"),
    SpanPattern("key", "secret", r"[A-Za-z0-9+/]{40,}={0,2}", is_weak=True),
    SpanPattern(
        "passphrase",
        "secret",
        _build_assignment_pattern(
            "pass", "passwd", "password", "passphrase", "pwd", "key"
        ),
        group=1,
        min_length=3,
        is_weak=True,
    ),
    SpanPattern(
        "url_password",
        "secret",
        r"://[^\s:/@]*+:([^\s/@]++)(?=@)",
        group=1,
        is_weak=True,
    ),
    SpanPattern(
        "user",
        "identifier",
        _build_assignment_pattern("user", "username", "login", "account", "_id"),
        group=1,
        is_weak=True,
    ),
    SpanPattern(
        "url_user",
        "identifier",
        r"://([^\s:/@]++)(?=:[^\s/@]++@)",
        group=1,
        is_weak=True,
    ),
    SpanPattern(
        "host",
        "endpoint",
        _build_assignment_pattern("host", "hostname", "server", "endpoint"),
        group=1,
        is_weak=True,
    ),
    SpanPattern(
        "url_host",
        "endpoint",
        r"://(?:[^\s/@]*+@)?([\w.-]+(?::\d+)?)",
        group=1,
        is_weak=True,
    ),
)

_BLANK_LINE = SpanPattern("blank_line", "boundary", r"\n[\x20\t\r]*+\n")
_SPANS_SCHEMA = "array<struct<kind:string,start:long,end:long,is_weak:boolean>>"


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[SpanPattern] = CREDENTIAL_PATTERNS,
    max_gap: int = 200,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` array with the ``kind``, ``start``, ``end`` and ``is_weak`` of each span.

    Offsets are zero-based code point positions in the full ``text``, with exclusive ends. Spans are
    sorted by start, then by their order in ``patterns``. A weak secret requires an identifier or
    endpoint within ``max_gap`` characters with no blank line in between; a weak identifier or
    endpoint likewise requires a secret. Weak spans contained in a strong span are dropped.

    If ``whole_matches`` is set, strong spans cover the full regex match, so an assignment starts at
    the name instead of the value. Weak spans are unaffected.

    Null and empty texts have no spans. The interval join runs once per distinct text, and
    duplicates get the same result. An existing ``secrets`` column is overwritten and other columns
    are preserved. Empty input returns an empty DataFrame.
    """
    matches = store(_locate_matches(docs, patterns), "secret-parts")
    strong_spans = matches.filter("NOT is_weak")
    if whole_matches:
        strong_spans = strong_spans.withColumn("start", col("match_start"))
    reported_spans = strong_spans.unionByName(
        _find_corroborated_weak_spans(matches, max_gap)
    )
    sorted_spans = sort_array(collect_list(struct("start", "part", "end", "is_weak")))
    kinds = lit([pattern.kind for pattern in patterns])

    def to_output_span(span: Column) -> Column:
        fields = (span[name].alias(name) for name in ("start", "end", "is_weak"))
        return struct(get(kinds, span["part"]).alias("kind"), *fields)

    spans_by_digest = reported_spans.groupBy("digest").agg(
        transform(sorted_spans, to_output_span).alias("spans")
    )
    joined = lookup_join(
        pack_row(docs, digest=digest("text")), spans_by_digest, ["digest"], "left"
    )
    return unpack_row(joined, secrets=coalesce("spans", array().cast(_SPANS_SCHEMA)))


def _locate_matches(docs: DataFrame, patterns: Sequence[SpanPattern]) -> DataFrame:
    """Return one row per match in each distinct text that may contain a credential.

    ``scope`` is the paragraph index. Spark's regex functions do not return the offsets of all
    matches, so these are computed as running sums of the match and gap lengths. Only the lengths
    are shuffled, not the text.
    """
    patterns = [*patterns, _BLANK_LINE]
    prefilter_indices = [
        index
        for index, pattern in enumerate(patterns[:-1])
        if pattern.role == "secret" or not pattern.is_weak
    ]
    remaining_indices = [
        index for index in range(len(patterns)) if index not in prefilter_indices
    ]

    def match_patterns(indices: list[int]) -> Column:
        return concat(
            *(_relative_match_offsets(patterns[index], index) for index in indices)
        )

    # explode() blocks predicate pushdown, which would make Spark evaluate the patterns twice.
    candidates = docs.select(
        "text", explode(array(match_patterns(prefilter_indices))).alias("steps")
    )
    relative_offsets = (
        candidates.filter("size(steps) > 0")
        .select(
            digest("text").alias("digest"),
            inline(concat("steps", match_patterns(remaining_indices))),
        )
        .distinct()
    )
    metadata = get(array(*map(_pattern_metadata, patterns)), "part")
    pattern_window = Window.partitionBy("digest", "part").orderBy("ordinal")
    text_window = Window.partitionBy("digest").orderBy("start")
    offset_cols = (
        "start",
        "end",
        (col("end") - col("match_length")).alias("match_start"),
    )
    return (
        relative_offsets.repartition("digest")
        .withColumn("end", F.sum("advance").over(pattern_window))
        .withColumns({"start": col("end") - col("length"), "properties": metadata})
        .withColumn(
            "scope", count_if(col("properties.role") == "boundary").over(text_window)
        )
        .filter("properties.role != 'boundary' AND length >= properties.min_length")
        .select(
            "digest",
            "scope",
            "part",
            *offset_cols,
            "properties.role",
            "properties.is_weak",
        )
    )


def _pattern_metadata(part: SpanPattern) -> Column:
    return struct(
        *(
            lit(getattr(part, name)).alias(name)
            for name in ("role", "min_length", "is_weak")
        )
    )


def _relative_match_offsets(part: SpanPattern, pattern_index: int) -> Column:
    """Return each match's end offset relative to the previous end, and its match and span lengths."""
    pattern = lit(part.pattern)
    segments = arrays_zip(
        split("text", part.pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, part.group).alias("span"),
    )

    def to_offset_struct(segment: Column, ordinal: Column) -> Column:
        return struct(
            lit(pattern_index).alias("part"),
            ordinal.alias("ordinal"),
            (length(segment["gap"]) + length(segment["match"])).alias("advance"),
            length(segment["match"]).alias("match_length"),
            length(segment["span"]).alias("length"),
        )

    offsets = transform(
        F.filter(segments, lambda segment: segment["match"].isNotNull()),
        to_offset_struct,
    )
    return when(col("text").rlike(part.pattern), offsets).otherwise(array())


def _find_corroborated_weak_spans(matches: DataFrame, max_gap: int) -> DataFrame:
    """Return weak spans that have a complementary part nearby and are not inside a strong span.

    The interval join is an equi-join on the bins of ``max_gap + 1`` characters that each interval
    overlaps. The number of spans per bin is bounded, so the join stays linear regardless of how
    many spans a paragraph contains.
    """

    def explode_bins(margin: int) -> Column:
        low = col("start") - margin
        high = col("end") + margin
        return explode(
            sequence(floor(low / (max_gap + 1)), floor(high / (max_gap + 1)))
        )

    weak_spans = matches.filter("is_weak").withColumn("stretch", explode_bins(max_gap))
    other_span = struct("start", "end", "role", "is_weak").alias("other")
    other_spans = matches.select(
        "digest", "scope", explode_bins(0).alias("stretch"), other_span
    )
    gap = greatest(col("other.start") - col("end"), col("start") - col("other.end"))
    is_corroborated = expr(
        "(role = 'secret') != (other.role = 'secret')"
    ) & gap.between(0, max_gap)
    is_covered = expr("NOT other.is_weak AND other.start <= start AND other.end >= end")
    return (
        weak_spans.join(other_spans, ["digest", "scope", "stretch"])
        .filter(is_corroborated | is_covered)
        .groupBy(*matches.columns)
        .agg(bool_or(is_covered).alias("is_covered"))
        .filter("NOT is_covered")
        .drop("is_covered")
    )
