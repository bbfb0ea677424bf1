"""Test text embeddings, exact search and the approximate index against brute-force results."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from tests.support import evaluate_expression, collect_dicts, collect_sorted_tuples
from tillhouse.models.encoding import embed_text, hashed_words, unit_vectors
from tillhouse.operators.cell_index import build_index, search_index
from tillhouse.operators.frames import create_local_dataframe
from tillhouse.operators.similarity import SearchConfig, find_nearest_neighbors
from tillhouse.queries import assistant


def make_vectors_df(spark, id_column, vectors):
    rows = [(row_id, vector.tolist()) for row_id, vector in enumerate(vectors)]
    return create_local_dataframe(
        spark, rows, f"{id_column} bigint, embedding array<float>"
    ).repartition(5)


def brute_force_top_k(query_vectors, doc_vectors, k):
    hits = []
    for question_id, query_vector in enumerate(query_vectors.astype(float)):
        scores = (doc_vectors.astype(float) * query_vector).sum(axis=1)
        valid_ids = [
            doc_id for doc_id, score in enumerate(scores) if np.isfinite(score)
        ]
        top_ids = sorted(valid_ids, key=lambda doc_id: (-scores[doc_id], doc_id))[:k]
        hits += [
            (question_id, rank, doc_id) for rank, doc_id in enumerate(top_ids, start=1)
        ]
    return hits


def compute_recall(approx_hits, exact_hits):
    ranked_hits = sorted(exact_hits, key=lambda hit: hit["hit_rank"])
    cutoff_scores = {hit["question_id"]: hit["score"] for hit in ranked_hits}
    assert len(approx_hits) == len(exact_hits)
    return np.mean(
        [
            hit["score"] >= cutoff_scores[hit["question_id"]] - 1e-9
            for hit in approx_hits
        ]
    )


@pytest.mark.parametrize("questions_per_block", [100, 4], ids=["broadcast", "blocks"])
@pytest.mark.parametrize("k", [5, 400])
def test_exact_search_matches_brute_force_with_duplicate_vectors(
    spark, questions_per_block, k
):
    rng = np.random.default_rng(0)
    doc_vectors = rng.normal(size=(300, 19)).astype(np.float32)
    doc_vectors[::3] = doc_vectors[0]
    doc_vectors[7, 2] = np.inf
    query_vectors = np.vstack([doc_vectors[:9], doc_vectors[:1]])
    hits_df = find_nearest_neighbors(
        make_vectors_df(spark, "question_id", query_vectors),
        make_vectors_df(spark, "doc_id", doc_vectors),
        SearchConfig(k),
        questions_per_block,
    )
    assert collect_sorted_tuples(
        hits_df, "question_id", "hit_rank", "doc_id"
    ) == brute_force_top_k(query_vectors, doc_vectors, k)


@pytest.mark.parametrize("questions_per_block", [100, 1], ids=["broadcast", "blocks"])
def test_documents_can_be_encoded_during_search(spark, questions_per_block):
    documents_df = create_local_dataframe(
        spark,
        enumerate(["red kettle", "blue lamp", "green saw"]),
        "doc_id bigint, text string",
    )
    questions_df = create_local_dataframe(
        spark, enumerate(["Any LAMP?", "the saw"]), "question_id bigint, text string"
    ).select("question_id", embed_text("text").alias("embedding"))
    config = SearchConfig(1, encode=partial(unit_vectors, hashed_words))
    hits_df = find_nearest_neighbors(
        questions_df, documents_df, config, questions_per_block
    )
    assert collect_sorted_tuples(hits_df, "question_id", "text") == [
        (0, "blue lamp"),
        (1, "green saw"),
    ]


@pytest.mark.parametrize(
    "spread, most_visited", [(0.2, 0.2), (50.0, 1.0)], ids=["clusters", "noise"]
)
def test_index_tunes_probe_count_to_meet_target_recall(spark, spread, most_visited):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(40, 32))
    vectors = centroids[rng.integers(40, size=6300)] + spread * rng.normal(
        size=(6300, 32)
    )
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    documents_df = make_vectors_df(spark, "doc_id", vectors[340:])
    calibration_df = make_vectors_df(spark, "question_id", vectors[:40])
    holdout_df = make_vectors_df(spark, "question_id", vectors[40:340])

    index = build_index(documents_df, calibration_df, k=12, dimensions=32)

    exact_hits = collect_dicts(
        find_nearest_neighbors(holdout_df, documents_df, SearchConfig(12))
    )
    assert (
        compute_recall(collect_dicts(search_index(index, holdout_df, 12)), exact_hits)
        >= 0.9
    )
    assert index.cells.first().probes <= most_visited * index.cells.count()


@pytest.mark.parametrize("inputs", ["small", "large", "awkward"])
def test_approximate_retrieval_has_high_recall_and_is_deterministic(
    spark, data_dirs, inputs
):
    exact_hits = collect_dicts(assistant.top_k_retrieval(spark, data_dirs[inputs]))
    first_df, second_df = (
        assistant.approx_top_k_retrieval(spark, data_dirs[inputs]) for _ in range(2)
    )
    assert compute_recall(collect_dicts(first_df), exact_hits) >= 0.9
    assert collect_sorted_tuples(first_df) == collect_sorted_tuples(second_df)


def test_second_search_reuses_stored_index(spark, data_dirs, warehouse, monkeypatch):
    first_df = assistant.approx_top_k_retrieval(
        spark, data_dirs["small"], warehouse=warehouse
    )
    monkeypatch.setattr(assistant, "build_index", lambda *_: 1 / 0)
    second_df = assistant.approx_top_k_retrieval(
        spark, data_dirs["small"], warehouse=warehouse
    )
    assert collect_sorted_tuples(first_df) == collect_sorted_tuples(second_df)
    with pytest.raises(ZeroDivisionError):
        assistant.approx_top_k_retrieval(
            spark, data_dirs["awkward"], warehouse=warehouse
        )


def test_empty_index_returns_no_hits(spark, data_dirs):
    assert assistant.approx_top_k_retrieval(spark, data_dirs["empty"]).count() == 0


def test_embeddings_are_unit_length_and_independent_of_other_rows(spark):
    texts = ["red kettle", "", None, "12.5 ?", "靴 " * 9000, "red kettle"]
    vectors = np.array(evaluate_expression(spark, embed_text("value"), texts))
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1, abs=1e-6)
    assert (vectors[0] == vectors[-1]).all()


def test_custom_encoder_output_is_normalized(spark):
    embedding_col = embed_text(
        "value", lambda texts: [[3, len(text)] for text in texts]
    )
    assert evaluate_expression(spark, embedding_col, ["four"])[0] == pytest.approx(
        [0.6, 0.8]
    )


@pytest.mark.parametrize("result", [[[1.0]], [[np.nan], [1.0]], [1.0, 2.0]])
def test_invalid_encoder_output_raises(result):
    with pytest.raises(ValueError, match="one vector"):
        unit_vectors(lambda texts: result, pa.array(["a", "b"]))


def test_same_product_documents_have_higher_similarity(spark, data_dirs):
    corpus_df = assistant.embed_documents(spark, data_dirs["small"])
    rows = collect_dicts(corpus_df.filter("doc_type = 'product'"))
    vectors = np.array([row["embedding"] for row in rows])
    keys = np.array([row["entity_key"] for row in rows])
    scores = vectors @ vectors.T
    same_product = keys[:, None] == keys
    assert (
        scores[same_product & ~np.eye(len(keys), dtype=bool)].mean()
        > scores[~same_product].mean() + 0.1
    )
