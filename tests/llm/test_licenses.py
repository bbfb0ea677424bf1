"""Test that license detection tolerates formatting changes but rejects wording changes."""

import hashlib
import textwrap

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    with_extra_columns,
)
from tests.support import collect_dicts, collect_sorted_tuples
from tillhouse.llm.license_catalogue import load_common_licenses, read_licenses
from tillhouse.llm.licenses import scan_licenses


@pytest.fixture(scope="module")
def full_texts(spark):
    return dict(
        collect_sorted_tuples(load_common_licenses(spark).filter("length(text) > 180"))
    )


def run_license_scan(spark, texts, catalogue_df=None):
    result_df = scan_licenses(documents(spark, enumerate(texts)), catalogue_df)
    return [
        row[1:]
        for row in collect_sorted_tuples(result_df, "doc_id", "license_id", "licenses")
    ]


def reformat_license(text):
    """Yield realistic formatting variants of a license. The copyright holders are fictitious."""
    yield text.upper().replace("\n", "\r\n")
    yield f"The Example License (EX)\n\nCopyright (c) 2020 Example\nAll rights reserved.\n\n{text}"
    yield textwrap.indent(
        f"© 1999 Example\nCopyright Example Ltd, 2001.\n{text}", " * "
    )
    yield text.replace("icense", "icence").replace(" and ", " & ").replace(
        "http:", "https:"
    )
    yield text.replace('"', "“").replace("\n1. ", "\n* ").replace("\n2. ", "\n(b) ")
    for width in range(30, 80, 7):
        yield "\n\n".join(
            textwrap.fill(paragraph, width) for paragraph in text.split("\n\n")
        )


def test_detects_reformatted_licenses(spark, full_texts):
    cases = [
        (license_id, variant)
        for license_id, text in full_texts.items()
        for variant in reformat_license(text)
    ]
    actual = run_license_scan(spark, [variant for _, variant in cases])
    assert actual == [(license_id, [license_id]) for license_id, _ in cases]


def test_modified_license_terms_do_not_match(spark, full_texts):
    mit_text = full_texts["MIT"]
    modified_texts = [
        mit_text.replace("free of charge", "for a fee"),
        mit_text + "Except on Sundays.",
        mit_text[:-30],
    ]
    assert run_license_scan(spark, modified_texts) == [(None, [])] * 3


def test_detects_notices_embedded_as_lines_or_paragraphs(spark, full_texts):
    filler = "Some words.\n" * 50_000
    texts = [
        f"{filler}Released under the MIT Licence!\nlicensed under CC BY-NC 4.0",
        f"Intro.\n\n{full_texts['MPL-2.0']}\nOutro.",
        "Text.\nAll rights reserved.",
        "Text.\nNot released under the MIT License.",
    ]
    assert run_license_scan(spark, texts) == [
        (None, ["CC-BY-NC-4.0", "MIT"]),
        (None, ["MPL-2.0"]),
        (None, ["LicenseRef-All-Rights-Reserved"]),
        (None, []),
    ]


def test_uses_catalogue_loaded_from_directory(spark, tmp_path):
    for filename, text in {
        "B.txt": "Do as you like.",
        "A": "DO AS YOU LIKE",
        "Void": "...",
    }.items():
        (tmp_path / filename).write_text(text)
    catalogue_df = read_licenses(spark, str(tmp_path))
    assert run_license_scan(spark, ["do as\nyou like", "!", None], catalogue_df) == [
        ("A", ["A", "B"]),
        (None, []),
        (None, []),
    ]


def test_computes_digest_for_every_edge_case_row(spark):
    docs = with_extra_columns(documents(spark, EDGE_CASE_ROWS), "LICENSE_ID", "sha256")
    result_rows = collect_dicts(
        scan_licenses(docs, load_common_licenses(spark).limit(0))
    )
    assert len(result_rows) == len(EDGE_CASE_ROWS)
    assert_extra_columns_preserved(result_rows, "sha256")
    digests = {row["text"]: row["canonical_sha256"] for row in result_rows}
    assert digests[None] == digests[""] == hashlib.sha256(b"").hexdigest()
    assert (
        digests["one id with this text"]
        == hashlib.sha256(b"oneidwiththistext").hexdigest()
    )


def test_empty_input_returns_no_rows(spark):
    assert run_license_scan(spark, []) == []
