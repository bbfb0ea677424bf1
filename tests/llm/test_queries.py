"""Tests for the built-in corpus queries on realistic datasets."""

import hashlib
import zlib
from importlib.resources import files

import numpy as np
import pytest

from tests.llm.support import documents
from tests.llm.test_near_duplicates import expected_groups
from tests.llm.test_secrets import FAKE_ACCESS_KEY_ID, expected_strong_spans
from tests.llm.test_token_files import library_ids
from tests.support import (
    assert_same_rows,
    collect_dicts,
    run_duckdb_sql,
    collect_sorted_tuples,
)
from tillhouse.llm import queries
from tillhouse.llm.centroid_graph import l2_normalize
from tillhouse.sources import parquet


@pytest.fixture(scope="module")
def folder(data_dirs):
    return data_dirs["medium"]


@pytest.fixture(scope="module")
def texts(folder):
    rows = run_duckdb_sql(folder, "SELECT doc_id, text FROM documents ORDER BY doc_id")
    return {row["doc_id"]: row["text"] for row in rows}


@pytest.mark.parametrize("name", ["benchmark_decontamination", "url_verdicts"])
def test_query_matches_reference_sql(spark, folder, name):
    statement = (files("tillhouse.llm") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    assert_same_rows(
        collect_dicts(getattr(queries, name)(spark, folder)),
        run_duckdb_sql(folder, statement),
    )


def test_minhash_dedup_matches_brute_force(spark, folder, texts):
    expected = list(expected_groups(list(texts.items()), 4))
    assert collect_sorted_tuples(queries.minhash_near_dedup(spark, folder)) == expected


def test_approximate_neighbours_meet_recall_target(spark, data_dirs):
    rows = run_duckdb_sql(
        data_dirs["large"], "SELECT vec_id, embedding FROM embeddings"
    )
    ids = np.array([row["vec_id"] for row in rows])
    vectors = l2_normalize(np.array([row["embedding"] for row in rows]))
    expected = {
        (query_id, vec_id)
        for query_id, query in zip(ids[ids % 50 == 0], vectors[ids % 50 == 0])
        for vec_id in ids[
            np.lexsort((ids, -(vectors * query).sum(axis=1), ids == query_id))[:5]
        ]
    }
    actual = collect_sorted_tuples(
        queries.approximate_neighbours(spark, data_dirs["large"]), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_quality_classifier_predicts_held_out_labels(spark, data_dirs):
    labels = run_duckdb_sql(data_dirs["large"], "SELECT doc_id, quality FROM labels")
    actual = collect_dicts(queries.quality_scores(spark, data_dirs["large"]))
    scores = {row["doc_id"]: row for row in actual}
    for doc_id, row in scores.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
    for quality in (0, 1):
        rows = [
            scores[label["doc_id"]] for label in labels if label["quality"] == quality
        ]
        assert (
            np.mean([row["predicted"] == quality for row in rows if row["held_out"]])
            >= 0.95
        )


def test_secret_scan_digests_and_counts_match_strong_spans(spark, folder, texts):
    actual = collect_dicts(queries.secret_scan(spark, folder))
    assert len(actual) == len(texts)
    for row in actual:
        spans = expected_strong_spans(texts[row["doc_id"]], whole_matches=True)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)


def test_secret_assignment_span_starts_at_key_name(spark, tmp_path):
    # All credentials in this test are fake.
    cases = [
        (None, (0, 0, 0), ""),
        ("password = abcde", (0, 0, 0), ""),
        ("token=abcdef", (1, 0, 0), "assign:0:12"),
        ("token=token=abcdef", (1, 0, 0), "assign:0:18"),
        (
            "😀 'API_Key' : 'abcdef' token=abc secret:abcdef",
            (2, 0, 0),
            "assign:3:21,assign:33:46",
        ),
        (f'token = "{"0f" * 12}"', (1, 0, 1), "assign:0:33,hex:9:33"),
        (
            f"{FAKE_ACCESS_KEY_ID}TOKEN={FAKE_ACCESS_KEY_ID}",
            (1, 2, 0),
            "access:0:25,assign:20:46,access:26:46",
        ),
        ("login=ann password=long-enough", (1, 0, 0), "user:6:9,assign:10:30"),
    ]
    rows = enumerate(text for text, _, _ in cases)
    parquet.write(documents(spark, rows), str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, (_, counts, spans) in enumerate(cases):
        strong_spans = ",".join(
            span for span in spans.split(",") if not span.startswith("user")
        )
        expected.append(
            (doc_id, *counts, hashlib.sha256(strong_spans.encode()).hexdigest(), spans)
        )
    assert collect_sorted_tuples(queries.secret_scan(spark, str(tmp_path))) == expected


def test_token_checksums_match_reference_tokenizer(spark, folder, texts):
    expected, offset = [], 0
    for doc_id, text in texts.items():
        ids = np.array([*library_ids(text), 0], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert collect_sorted_tuples(queries.orc_token_files(spark, folder)) == expected


def test_sampled_segmentations_round_trip(spark, folder, texts):
    actual = collect_sorted_tuples(
        queries.sampled_sentencepiece(spark, folder), "doc_id", "round_trip"
    )
    assert actual == [(doc_id, True) for doc_id in texts]


def test_fuzzy_line_dedup_removes_duplicate_lines(spark, folder, texts):
    actual = collect_dicts(queries.fuzzy_line_dedup(spark, folder))
    output_lines = [
        line
        for row in actual
        for line in (row["text"] or "").split("\n")
        if line.strip()
    ]
    input_lines = {line for text in texts.values() for line in (text or "").split("\n")}
    assert len(actual) == len(texts)
    assert (
        len(output_lines) == len(set(output_lines)) > 0.9 * len(input_lines)
        and set(output_lines) <= input_lines
    )


def test_license_scan_detects_mit_notices(spark, folder, texts):
    licenses_by_doc = dict(
        collect_sorted_tuples(queries.license_scan(spark, folder), "doc_id", "licenses")
    )
    for doc_id, text in texts.items():
        has_mit_notice = "Released under the MIT License." in (text or "").split("\n")
        assert (
            has_mit_notice
            <= ("MIT" in licenses_by_doc[doc_id])
            <= ("mit licen" in (text or "").lower())
        )


@pytest.mark.parametrize("query", [queries.secret_scan, queries.license_scan])
def test_scan_plans_avoid_python_udfs_and_nested_loop_joins(
    spark, data_dirs, monkeypatch, query
):
    captured_dfs, original_write = [], parquet.write

    def capture_and_write(df, *args, **kwargs):
        captured_dfs.append(df)
        return original_write(df, *args, **kwargs)

    monkeypatch.setattr(parquet, "write", capture_and_write)
    captured_dfs.append(query(spark, data_dirs["small"]))
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
    )
    assert not any(
        node in plans for node in ("Python", "Arrow", "Pandas", "RDD", "NestedLoop")
    )
