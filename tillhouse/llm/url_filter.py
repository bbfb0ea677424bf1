"""Classify pages against arbitrarily large allowlists and blocklists of canonical URLs.

Each page URL is expanded into a few canonical lookup keys. A blocked Bloom filter built from the
lists rules out most pages without a shuffle. Only the remaining candidates go through an exact hash
join with the lists, which removes false positives.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_join,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    isnotnull,
    left,
    lit,
    nullif,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tillhouse.llm import arrays
from tillhouse.llm.bloom import BlockedBloomFilter
from tillhouse.llm.frames import pack_row, store, unpack_row, with_computed_columns
from tillhouse.operators.joins import lookup_join

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Tracking parameters identify the traffic source, not the page.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"
_KEYS_PER_SLICE = 1 << 18


def canonicalize_url(url: Column | str) -> Column:
    """Normalize a URL to its host, path and sorted query, or null if it has no host.

    The scheme, fragment and tracking parameters are removed.
    """
    params = split(regexp_extract(url, _URL_PATTERN, 3), "&")
    filtered_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    path = coalesce(nullif(_extract_path(url), lit("")), lit("/"))
    query = array_join(sort_array(filtered_params), "&")
    return when(
        _extract_host(url) != "", concat(_extract_host(url), path, lit("?"), query)
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame | None = None,
    max_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns for each ``url`` in ``pages``.

    ``rules`` has ``host``, ``path`` and a ``verdict`` of allow or block. A rule matches URLs on its
    host or any subdomain by path prefix. The longest rule takes precedence, with ties going to the
    longer host and then to block. If no rule matches, ``rule`` is null and the page is allowed
    unless its canonical URL equals that of a ``url`` in ``blocked_urls``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased.
    A URL that is null or lacks ``://`` gets an empty host and path, and is allowed. Rules missing a
    host or verdict are ignored. Duplicate rows get the same result, existing columns with the four
    output names are overwritten, and any input may be empty. ``max_filter_bytes`` limits the size
    of the broadcast Bloom filter.
    """
    rule_lookup = store(_build_rule_lookup(rules, blocked_urls), "listed-urls")
    lookup_hashes = rule_lookup.selectExpr("xxhash64(key) AS hash")
    bloom = BlockedBloomFilter(lookup_hashes, max_bytes=max_filter_bytes)
    broadcast_bloom = pages.sparkSession.sparkContext.broadcast(bloom)

    def probe_bloom_filter(hash_lists: pa.Array) -> tuple[pa.Array]:
        hashes, offsets = arrays.flatten_lists(hash_lists)
        hits = np.flatnonzero(broadcast_bloom.value.may_contain(hashes.to_numpy()))
        key_indices = hits - offsets[arrays.parent_indices(offsets)[hits]]
        return (
            arrays.to_list_array(
                key_indices.astype(np.int32), np.searchsorted(hits, offsets)
            ),
        )

    df = pack_row(pages, host=_extract_host("url"), path=_extract_path("url"))
    keys = _candidate_rule_keys(rule_lookup)
    if blocked_urls is not None:
        keys = array_compact(array_append(keys, canonicalize_url("row.url")))
    hashes = transform("keys", lambda key: xxhash64(key))
    df = with_computed_columns(
        df.withColumn("keys", keys),
        probe_bloom_filter,
        [hashes],
        "hits array<int>",
        _KEYS_PER_SLICE,
    ).select(
        "row",
        "host",
        "path",
        transform("hits", lambda index: get("keys", index)).alias("keys"),
    )

    unmatched = df.filter("size(keys) = 0")
    candidates = df.filter("size(keys) > 0")
    resolved = lookup_join(
        candidates, _resolve_rule_matches(candidates, rule_lookup), ["keys"], "left"
    )
    return unpack_row(
        resolved.unionByName(unmatched, allowMissingColumns=True),
        host=col("host"),
        path=col("path"),
        rule=col("rule"),
        verdict=coalesce("verdict", lit("allow")),
    )


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _extract_host(url: Column | str) -> Column:
    return _lower_ascii(coalesce(regexp_extract(url, _URL_PATTERN, 1), lit("")))


def _extract_path(url: Column | str) -> Column:
    return coalesce(regexp_extract(url, _URL_PATTERN, 2), lit(""))


def _build_rule_lookup(rules: DataFrame, blocked_urls: DataFrame | None) -> DataFrame:
    """Build a lookup table of rules and blocked URLs, deduplicated by ``key``.

    Rule keys never contain ``?``, while full URL keys always do.
    """
    entries = rules.filter("host != '' AND verdict IN ('allow', 'block')").select(
        concat_ws("", _lower_ascii("host"), "path").alias("key"),
        size(split("host", r"\.")).alias("labels"),
        coalesce(F.length("path"), lit(0)).alias("path_length"),
        "verdict",
    )
    if blocked_urls is not None:
        url_keys = blocked_urls.select(canonicalize_url("url").alias("key")).dropna()
        blocked_entries = url_keys.withColumn("verdict", lit("block"))
        entries = entries.unionByName(blocked_entries, allowMissingColumns=True)
    return entries.groupBy("key", "labels", "path_length").agg(
        F.max("verdict").alias("verdict")
    )


def _candidate_rule_keys(rule_lookup: DataFrame) -> Column:
    """Build host-suffix and path-prefix keys for each domain depth and path length in the rules."""
    depths, lengths = rule_lookup.agg(
        collect_set("labels"), collect_set("path_length")
    ).first()
    depths, lengths = (
        lit(sorted(values)).cast("array<int>") for values in (depths, lengths)
    )

    def build_keys_at_depth(depth: Column) -> Column:
        domain = call_function("substring_index", col("host"), lit("."), -depth)
        return transform(lengths, lambda length: concat(domain, left("path", length)))

    return array_distinct(flatten(transform(depths, build_keys_at_depth)))


def _resolve_rule_matches(candidates: DataFrame, rule_lookup: DataFrame) -> DataFrame:
    """Return the highest-priority match for each distinct set of candidate keys.

    Pages on a hot host share the same key sets, so deduplicating them first limits join skew.
    """
    candidate_keys = (
        candidates.select("keys").distinct().withColumn("key", explode("keys"))
    )
    rule = when(isnotnull("labels"), col("key"))
    priority = struct(F.length(rule), "labels", "verdict", rule.alias("rule"))
    return (
        candidate_keys.join(rule_lookup.hint("shuffle_hash"), "key")
        .groupBy("keys")
        .agg(F.max(priority).alias("winner"))
        .select("keys", "winner.rule", "winner.verdict")
    )
