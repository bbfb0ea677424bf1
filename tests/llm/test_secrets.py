"""Tests for secret detection, using Python regexes as the reference. All credentials are fake."""

import random
import re

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    with_extra_columns,
)
from tests.support import collect_dicts, collect_sorted_tuples
from tillhouse.llm.secrets import find_secrets

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "Made/Up+For/This/Test/" + "Zz9" * 6
STRONG_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def expected_strong_spans(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in STRONG_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_strong_spans_are_leftmost_matches_with_code_point_offsets(spark):
    rng = random.Random(14)
    fragments = [
        *"password PassWD ſecret toKen token API_KEY apikey = = : \" ' abc x-y.z 😀 é AKIA".split(),
        *(
            " ",
            "  ",
            "\n",
            "\n\n",
            "0123456789ab",
            "token=",
            "secret: ",
            FAKE_ACCESS_KEY_ID,
            FAKE_ACCESS_KEY_ID[:-1],
        ),
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts += [texts[0], "token=token=abcdef", "😀" * 200_000 + f" {FAKE_ACCESS_KEY_ID}"]
    texts.append("token=abcdef " * 20_000)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual = collect_dicts(
        find_secrets(with_extra_columns(documents(spark, rows), "spans", "Secrets"))
    )
    assert len(actual) == len(rows)
    assert_extra_columns_preserved(actual, "spans")
    for row in actual:
        strong_spans = [
            (s["kind"], s["start"], s["end"])
            for s in row["secrets"]
            if not s["is_weak"]
        ]
        assert strong_spans == expected_strong_spans(row["text"])


def test_weak_spans_require_nearby_related_match_in_same_paragraph(spark):
    cases = {
        f"checksum {FAKE_SECRET_KEY}": [],
        "user = ann, host = db.test, see https://docs.test/": [],
        f"{FAKE_SECRET_KEY} pwd=abc": [],
        f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("key", FAKE_SECRET_KEY),
        ],
        f"{FAKE_SECRET_KEY}{' ' * 200}{FAKE_ACCESS_KEY_ID}": [
            ("key", FAKE_SECRET_KEY),
            ("access", FAKE_ACCESS_KEY_ID),
        ],
        f"{FAKE_SECRET_KEY}{' ' * 201}{FAKE_ACCESS_KEY_ID}": [
            ("access", FAKE_ACCESS_KEY_ID)
        ],
        f"{FAKE_ACCESS_KEY_ID}\n \n{FAKE_SECRET_KEY}": [("access", FAKE_ACCESS_KEY_ID)],
        "😀 User: ann\nPWD: a!c\nhost=db.test": [
            ("user", "ann"),
            ("passphrase", "a!c"),
            ("host", "db.test"),
        ],
        "login=ann password=long-enough": [("user", "ann"), ("assign", "long-enough")],
        "sql://ann:pw@db.test:5432/shop": [
            ("url_user", "ann"),
            ("url_password", "pw"),
            ("url_host", "db.test:5432"),
        ],
    }
    scanned_df = find_secrets(documents(spark, enumerate(cases)))
    actual = {
        text: [(span["kind"], text[span["start"] : span["end"]]) for span in spans]
        for text, spans in collect_sorted_tuples(scanned_df, "text", "secrets")
    }
    assert actual == cases


def test_whole_matches_expands_only_strong_spans(spark):
    cases = {
        f"user=ann{' ' * 194}token=abcdef": [
            ("user", "ann"),
            ("assign", "token=abcdef"),
        ],
        f"user=ann{' ' * 195}token=abcdef": [("assign", "token=abcdef")],
        "password=abcdef!g host=db.test": [
            ("assign", "password=abcdef"),
            ("passphrase", "abcdef!g"),
            ("host", "db.test"),
        ],
    }
    scanned_df = find_secrets(documents(spark, enumerate(cases)), whole_matches=True)
    actual = {
        text: [(span["kind"], text[span["start"] : span["end"]]) for span in spans]
        for text, spans in collect_sorted_tuples(scanned_df, "text", "secrets")
    }
    assert actual == cases


def test_reports_all_weak_spans_in_large_paragraph(spark):
    (row,) = collect_dicts(
        find_secrets(documents(spark, [(1, "user=ann pwd=abc " * 10_000)]))
    )
    assert len(row["secrets"]) == 20_000


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).collect() == []
