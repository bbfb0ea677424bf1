"""Test the byte-level quality classifier's gradients, input coverage and accuracy on unseen documents."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import desc

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_extra_columns,
)
from tests.support import collect_dicts, collect_sorted_tuples
from tillhouse.llm.byte_network import FILTER_BYTES, ByteNetwork, chunk_texts
from tillhouse.llm.quality import classify, fit_classifier
from tillhouse.operators.frames import create_local_dataframe


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, quality int")


def generate_labelled_text(rng, is_high_quality):
    """Generate text, corrupting it with symbols unless ``is_high_quality`` is true."""
    text = generate_text(rng, rng.randint(20, 200))
    return (
        text
        if is_high_quality
        else text.replace(" ", rng.choice(["### ", " | ", "!! "]))
    )


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(8)
    rows = [(n, generate_labelled_text(rng, n % 3 > 0)) for n in range(150)]
    labels = [(n, int(n % 3 > 0)) for n in range(150)]
    edge_case_labels = [
        (None, 1),
        (9001, 0),
        (9005, 1),
        (9005, 1),
        (9006, None),
        (9004, 7),
        (555, 0),
    ]
    return documents(spark, [*rows, *EDGE_CASE_ROWS]), make_labels_df(
        spark, [*labels, *edge_case_labels]
    )


@pytest.fixture(scope="module")
def network(training):
    return fit_classifier(
        *(with_extra_columns(df, "label") for df in training), steps=120
    )


def test_classifies_unseen_documents(spark, network):
    rng = random.Random(9)
    docs = documents(
        spark, [(n, generate_labelled_text(rng, n % 2)) for n in range(60)]
    )
    assert collect_sorted_tuples(classify(docs, network), "doc_id", "predicted") == [
        (n, n % 2) for n in range(60)
    ]


def test_corrupted_suffix_lowers_score_of_long_text(network):
    rng = random.Random(10)
    clean_text = generate_text(rng, 100_000)
    clean_score, corrupted_score = network.score(
        pa.array([clean_text, clean_text + generate_labelled_text(rng, False)])
    )
    assert corrupted_score < clean_score


def test_computes_probability_for_every_edge_case_row(spark, network):
    docs = with_extra_columns(documents(spark, EDGE_CASE_ROWS), "SCORE", "predicted")
    result_rows = collect_dicts(classify(docs, network))
    assert Counter((row["doc_id"], row["text"]) for row in result_rows) == Counter(
        EDGE_CASE_ROWS
    )
    assert_extra_columns_preserved(result_rows)
    for row in result_rows:
        assert row["score"] == pytest.approx(
            network.score(pa.array([row["text"] or ""]))[0]
        )
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)


def test_training_sample_is_independent_of_partitioning(training):
    docs, labels = training
    baseline_weights, repartitioned_weights = (
        fit_classifier(df, labels, max_rows=40, steps=5).weights
        for df in (docs, docs.orderBy(desc("doc_id")).coalesce(1))
    )
    assert all(
        np.array_equal(baseline_weights[name], repartitioned_weights[name])
        for name in baseline_weights
    )


def test_untrained_classifier_scores_one_half(spark):
    untrained_network = fit_classifier(documents(spark, []), make_labels_df(spark, []))
    assert collect_sorted_tuples(
        classify(documents(spark, [(1, "text")]), untrained_network), "score"
    ) == [(0.5,)]
    assert classify(documents(spark, []), untrained_network).collect() == []


@pytest.mark.parametrize("length", [4, 127, 128, 129, 248, 249, 5_000])
def test_chunks_cover_every_byte_window(length):
    text = random.Random(length).randbytes(length)
    chunks, _ = chunk_texts(pa.array([text]))
    windows = np.lib.stride_tricks.sliding_window_view(chunks, FILTER_BYTES, axis=1)
    actual = {
        tuple(window)
        for window in windows.reshape(-1, FILTER_BYTES).tolist()
        if max(window) < 256
    }
    assert actual == {
        tuple(text[i : i + FILTER_BYTES]) for i in range(length - FILTER_BYTES + 1)
    }


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(11)
    network = ByteNetwork()
    network.weights = {
        n: w + rng.normal(0, 0.1, w.shape) for n, w in network.weights.items()
    }
    texts = pa.array([rng.bytes(size) for size in (0, 50, 700)])
    labels = np.array([0, 1, 1])

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.score(texts))).mean()

    for name, gradient in network.gradients(*chunk_texts(texts), labels).items():
        perturbation = rng.normal(0, 1e-8, gradient.shape)
        loss_before = compute_loss()
        network.weights[name] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
