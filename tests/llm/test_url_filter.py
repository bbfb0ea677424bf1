"""Tests for URL classification against brute-force matching, including with a saturated Bloom filter."""

import random
import re

import numpy as np
import pytest

from tests.llm.support import assert_extra_columns_preserved, with_extra_columns
from tests.support import collect_dicts, collect_sorted_tuples
from tillhouse.llm.bloom import BlockedBloomFilter
from tillhouse.llm.queries import URL_RULES
from tillhouse.llm.url_filter import classify_urls
from tillhouse.operators.frames import create_local_dataframe

# All URLs in this file are synthetic.
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://example.org",
    "http://example.org?/es/",
    "HTTP://WWW.Example.ORG/es/a#b",
    "http://example.org/ES/",
    "http://notexample.org/es/",
    "http://example.org:80/es/",
    "http://É.org/\n?q=http://a.com/de/",
    "http://org/",
    "http://a.example.org/en/1" + "0" * 100_000,
    "http://" + "a." * 20_000 + "com/de/",
]


def make_pages_df(spark, urls):
    return create_local_dataframe(
        spark, enumerate(urls), "page_id long, url string"
    ).repartition(3)


def make_rules_df(spark, rules):
    return create_local_dataframe(
        spark, rules, "verdict string, host string, path string"
    )


def expected_verdict(url, rules):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for verdict, domain, path_prefix in rules
        if verdict
        and domain
        and f".{host}".endswith(f".{domain}")
        and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


@pytest.mark.parametrize("max_filter_bytes", [1 << 20, 1])
def test_longest_matching_rule_takes_precedence(spark, max_filter_bytes):
    rng = random.Random(12)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "cc", "net"], k=rng.randint(2, 5)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(1, 6)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(600)
    ]
    rules += [
        *URL_RULES,
        ("block", None, "/"),
        (None, "a", "/"),
        ("block", "b.b.b", ""),
    ]
    urls = [
        "https://{}{}?q=1".format(*generate_host_and_path()) for _ in range(1_000)
    ] + EDGE_CASE_URLS * 2
    pages_df = with_extra_columns(make_pages_df(spark, urls), "keys", "HOST", "verdict")
    actual = collect_dicts(
        classify_urls(pages_df, make_rules_df(spark, rules), None, max_filter_bytes)
    )

    assert sorted(row["page_id"] for row in actual) == list(range(len(urls)))
    assert_extra_columns_preserved(actual, "keys")
    for row in actual:
        verdict = row["host"], row["path"], row["rule"], row["verdict"]
        assert verdict == expected_verdict(row["url"], rules)


def test_blocklist_matches_normalized_urls_unless_rule_applies(spark):
    blocklist = [
        "http://bad.test/p?a=1&b=2",
        "http://home.test",
        "http://a.org/x",
        None,
        "junk",
    ]
    cases = {
        "HTTPS://BAD.test/p?b=2&utm_source=feed&a=1#top": "block",
        "http://home.test/": "block",
        "http://bad.test/p?a=1": "allow",
        "http://www.bad.test/p?a=1&b=2": "allow",
        "http://a.org/x": "allow",
        "junk": "allow",
    }
    pages_df = make_pages_df(spark, cases)
    rules_df = make_rules_df(spark, URL_RULES)
    classified_df = classify_urls(pages_df, rules_df, make_pages_df(spark, blocklist))
    assert dict(collect_sorted_tuples(classified_df, "url", "verdict")) == cases


def test_handles_empty_rules_or_pages(spark):
    classified_df = classify_urls(
        make_pages_df(spark, ["http://a.org/"]), make_rules_df(spark, [])
    )
    assert collect_sorted_tuples(classified_df, "rule", "verdict") == [(None, "allow")]
    assert (
        classify_urls(
            make_pages_df(spark, []), make_rules_df(spark, URL_RULES)
        ).collect()
        == []
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    members_df = spark.range(50_000).selectExpr("xxhash64(id) AS hash")
    bloom = BlockedBloomFilter(members_df)
    non_members = np.random.default_rng(13).integers(-(2**63), 2**63, 100_000)
    assert bloom.may_contain(members_df.toArrow()["hash"].to_numpy()).all()
    assert bloom.may_contain(non_members).mean() < 0.003
    assert BlockedBloomFilter(members_df, max_bytes=4_096).size_bytes == 4_096
