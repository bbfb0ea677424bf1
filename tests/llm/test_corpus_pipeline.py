"""Test that each pipeline stage removes the injected bad data it targets and preserves the rest."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_extra_columns,
)
from tests.support import collect_dicts, collect_sorted_tuples
from tillhouse.llm.pieces import decode_pieces
from tillhouse.llm.vocabularies import SENTENCEPIECE, resolve_vocabulary_path
from tillhouse.operators.frames import create_local_dataframe

RNG = random.Random(19)
CLEAN_DOCS = {n: "\n".join(generate_text(RNG, 30) for _ in range(4)) for n in range(60)}
# Deliberately corrupted text, used as negative training examples for the classifier.
LOW_QUALITY_DOCS = {
    n: generate_text(RNG, 80).replace(" ", "### ") for n in range(60, 90)
}
ITEM = generate_text(RNG, 40)
OWN_LINE = generate_text(RNG, 40)
INJECTED_DOCS = {
    100: CLEAN_DOCS[0],
    101: CLEAN_DOCS[1].replace("\n", " "),
    102: f"{CLEAN_DOCS[2].splitlines()[0]}\n{OWN_LINE}",
    103: f"{generate_text(RNG, 100)} {ITEM}",
}


def write_tables(spark, output_dir: Path, rows) -> str:
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
    ]
    tables = {
        "documents": with_char_counts(documents(spark, rows)),
        "labels": create_local_dataframe(spark, labels, "doc_id long, quality int"),
        "benchmark": create_local_dataframe(
            spark, [(1, ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def with_char_counts(docs):
    return docs.withColumn("n_chars", length("text").cast("long"))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        (CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items(),
    )


def test_only_clean_text_is_encoded(spark, folder):
    decoded_df = decode_pieces(
        corpus_pipeline.run(spark, folder), resolve_vocabulary_path(SENTENCEPIECE)
    )
    expected = [
        (doc_id, text, len(text))
        for doc_id, text in (CLEAN_DOCS | {102: OWN_LINE}).items()
    ]
    assert collect_sorted_tuples(decoded_df, "doc_id", "decoded", "n_chars") == expected


@pytest.mark.parametrize(
    "stage", [stage for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]]
)
def test_stage_preserves_columns_for_edge_case_documents(spark, folder, stage):
    conflicting_columns = (
        "score",
        "predicted",
        "removed_lines",
        "kept",
        "n_hit",
        "contaminated",
    )
    docs = with_extra_columns(
        with_char_counts(documents(spark, [*CLEAN_DOCS.items(), *EDGE_CASE_ROWS])),
        *conflicting_columns,
    )
    result_df = stage(spark, docs, folder)
    assert result_df.dtypes == docs.dtypes
    rows = collect_dicts(result_df)
    assert_extra_columns_preserved(rows, *conflicting_columns)
    expected_unchanged = {
        *CLEAN_DOCS.items(),
        *([] if stage is corpus_pipeline.keep_good_quality else EDGE_CASE_ROWS),
    }
    assert {(row["doc_id"], row["text"]) for row in rows} >= expected_unchanged


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
