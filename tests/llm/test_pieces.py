"""Test SentencePiece sampling: distribution, reproducibility and round-trip decoding."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings, strategies
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_extra_columns,
)
from tests.support import collect_dicts, collect_sorted_tuples
from tillhouse.llm.piece_lattice import vocabulary_for
from tillhouse.llm.pieces import decode_pieces, sample_pieces
from tillhouse.llm.vocabularies import SENTENCEPIECE, resolve_vocabulary_path
from tillhouse.operators.frames import create_local_dataframe

MODEL_PATH = resolve_vocabulary_path(SENTENCEPIECE)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=str(MODEL_PATH))


def sample_piece_ids(texts, alpha=0.2):
    vocabulary = vocabulary_for(MODEL_PATH.read_bytes())
    ids, offsets = vocabulary.sample(
        pa.array(texts, pa.string()), np.arange(len(texts)), alpha
    )
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def all_segmentations(text):
    if not text:
        yield ()
    for size in range(1, len(text) + 1):
        if piece_id := REFERENCE_TOKENIZER.piece_to_id(text[:size]):
            yield from (
                (piece_id, *suffix_ids) for suffix_ids in all_segmentations(text[size:])
            )


@pytest.mark.parametrize("alpha", [0, 0.2, 1])
def test_sample_frequencies_match_segmentation_probabilities(alpha):
    num_samples = 100_000
    counts = Counter(map(tuple, sample_piece_ids(["then é a"] * num_samples, alpha)))
    segmentations = list(all_segmentations("▁then▁é▁a"))
    log_probs = vocabulary_for(MODEL_PATH.read_bytes()).log_probabilities
    weights = np.exp(
        [alpha * log_probs[list(segmentation)].sum() for segmentation in segmentations]
    )
    assert set(counts) <= set(segmentations)
    for segmentation, expected in zip(
        segmentations, num_samples * weights / weights.sum()
    ):
        assert abs(counts[segmentation] - expected) <= 5 * expected**0.5 + 2


@settings(max_examples=200, deadline=None, database=None)
@example(["é"])
@given(strategies.lists(strategies.text() | strategies.text(" ▁\n\ra<s>é"), min_size=1))
def test_reference_tokenizer_decodes_samples_to_original_text(texts):
    assert [REFERENCE_TOKENIZER.decode(ids) for ids in sample_piece_ids(texts)] == texts


def test_encode_decode_round_trip_is_lossless(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(random.Random(17), 200_000)),
        (2, "a" * 20_000 + " " * 1_000),
    ]
    docs = with_extra_columns(documents(spark, rows), "PIECE_IDS", "decoded")
    result_rows = collect_dicts(
        decode_pieces(sample_pieces(docs, MODEL_PATH), MODEL_PATH)
    )
    assert Counter((row["doc_id"], row["decoded"]) for row in result_rows) == Counter(
        rows
    )
    assert_extra_columns_preserved(result_rows)
    ids_by_text = {row["text"]: row["piece_ids"] for row in result_rows}
    assert ids_by_text[None] is None and ids_by_text[""] == []


def test_sampling_varies_only_with_key_and_seed(spark):
    text = generate_text(random.Random(18), 60)
    rows = [(doc_id, text) for doc_id in (None, *range(20))]

    def collect_samples(docs, seed=0):
        return collect_sorted_tuples(
            sample_pieces(docs, MODEL_PATH, seed=seed), "doc_id", "piece_ids"
        )

    baseline = collect_samples(documents(spark, rows, 1))
    assert collect_samples(documents(spark, rows[::-1] * 2, 7))[::2] == baseline
    reseeded = collect_samples(documents(spark, rows), seed=1)
    assert len({tuple(ids) for _, ids in baseline + reseeded}) == 2 * len(rows)


def test_decode_skips_control_null_and_out_of_range_ids(spark):
    ids = [
        1,
        *REFERENCE_TOKENIZER.encode("some words"),
        None,
        2,
        -5,
        10**6,
        REFERENCE_TOKENIZER.piece_to_id("<0xFF>"),
    ]
    encoded_df = create_local_dataframe(spark, [(ids,)], "piece_ids array<int>")
    assert collect_sorted_tuples(decode_pieces(encoded_df, MODEL_PATH), "decoded") == [
        ("some words\ufffd",)
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        decode_pieces(
            sample_pieces(documents(spark, []), MODEL_PATH), MODEL_PATH
        ).collect()
        == []
    )
