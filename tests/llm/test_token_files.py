"""Tests for token files, checked against the tokenizers library and PyArrow's ORC reader."""

import random
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_extra_columns,
)
from tests.support import collect_sorted_tuples
from tillhouse import session
from tillhouse.llm import byte_bpe
from tillhouse.llm.token_files import OrcLayout, read_token_files, write_token_files
from tillhouse.llm.vocabularies import BYTE_BPE, resolve_vocabulary_path

VOCABULARY_PATH = resolve_vocabulary_path(BYTE_BPE)
REFERENCE_TOKENIZER = Tokenizer.from_file(str(VOCABULARY_PATH))
EDGE_CASE_FRAGMENTS = [
    *"a Z 1 ² é 日 😀 ' 's 'll . ! < | <|endoftext|> — \u0301".split(" "),
    *" \n\t\r\x00\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000",
    "  ",
]


def library_ids(text, tokenizer=REFERENCE_TOKENIZER):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(max_examples=300, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_splitting_texts_preserves_token_ids(texts):
    encoder = byte_bpe.encoder_for(VOCABULARY_PATH.read_text(encoding="utf-8"))
    assert encode_texts(encoder, texts) == [*map(library_ids, texts)]


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json"])
def test_encoder_with_full_cache_matches_reference_tokenizers(monkeypatch, name):
    monkeypatch.setattr(byte_bpe, "_MAX_REMEMBERED_FRAGMENTS", 3)
    tokenizer_json = resolve_vocabulary_path(name).read_text(encoding="utf-8")
    encoder = byte_bpe.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(15)
    for _ in range(4):
        texts = [generate_text(rng, 50) + "." for _ in range(5)]
        assert encode_texts(encoder, texts) == [
            library_ids(text, tokenizer) for text in texts
        ]


def test_token_files_contain_all_documents_in_order(spark, tmp_path):
    rng = random.Random(16)
    rows = [(n, generate_text(rng, 20)) for n in rng.sample(range(5_000), 300)]
    rows += [*EDGE_CASE_ROWS, (6_000, generate_text(rng, 100_000))]
    docs_df = with_extra_columns(documents(spark, rows), "shard", "ids")
    with session.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(docs_df, str(tmp_path), VOCABULARY_PATH)

    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""))
    expected_ids = [[*library_ids(text), 0] for _, text in rows]
    offsets = accumulate(map(len, expected_ids), initial=0)
    actual = collect_sorted_tuples(
        read_token_files(spark, str(tmp_path)), "start", "doc_id", "n_tokens", "ids"
    )
    assert actual == [
        (offset, row[0], len(ids), ids)
        for offset, row, ids in zip(offsets, rows, expected_ids)
    ]

    orc_files = sorted((tmp_path / "tokens").glob("*.orc"))
    assert len(orc_files) > 1
    assert (
        pa.concat_tables(map(orc.read_table, orc_files))["ids"].to_pylist()
        == expected_ids
    )


def test_orc_stripes_support_parallel_reads_and_predicate_pushdown(spark, tmp_path):
    docs_df = spark.range(0, 40_000, 2).selectExpr(
        "id AS doc_id", "sha2(string(id), 256) AS text"
    )
    with session.settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        layout = OrcLayout(stripe_bytes=1 << 16, bloom_false_positives=0.0001)
        write_token_files(docs_df, str(tmp_path), VOCABULARY_PATH, layout=layout)
    (orc_file,) = (tmp_path / "tokens").glob("*.orc")
    assert orc.ORCFile(orc_file).nstripes > 2

    def count_scanned_rows(doc_id):
        filtered_df = spark.read.orc(str(orc_file)).filter(f"doc_id = {doc_id}")
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(10_500) <= layout.rows_per_index
    assert count_scanned_rows(10_501) == 0
    with session.settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        partition_ids_df = read_token_files(spark, str(tmp_path)).selectExpr(
            "spark_partition_id()"
        )
        assert partition_ids_df.distinct().count() > 2


def test_empty_input_round_trips_and_overwrite_is_rejected(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), VOCABULARY_PATH)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(documents(spark, []), str(tmp_path), VOCABULARY_PATH)
