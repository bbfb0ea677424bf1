"""Test approximate nearest-neighbour search against brute-force search."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import with_extra_columns
from tests.support import collect_sorted_tuples
from tillhouse.llm import frames, neighbours
from tillhouse.llm.centroid_graph import (
    CentroidGraph,
    fit_balanced_centroids,
    l2_normalize,
)
from tillhouse.llm.neighbours import IndexSettings, PostingIndex, nearest_neighbours
from tillhouse.operators.frames import create_local_dataframe


def table(spark, rows, element_type="float"):
    return create_local_dataframe(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    ).repartition(3)


def generate_vectors(distribution):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((4_000, 32))
    if distribution != "uniform":
        vectors += 3 * rng.standard_normal((40, 32))[rng.integers(40, size=4_000)]
    if distribution == "hot":
        vectors[::3] = vectors[0]
    return vectors.astype(np.float32)


@pytest.mark.parametrize("shape", ["uniform", "clustered", "hot"])
def test_recall_is_high_and_scores_are_exact(spark, shape):
    vectors = generate_vectors(shape)
    vectors_df = table(spark, enumerate(vectors.tolist()))
    index = PostingIndex(
        vectors_df, IndexSettings(list_size=50, sample_size=2_000, tile_rows=20)
    )
    ratio, measured_recall = index.calibrate(5, 0.98)
    result_rows = collect_sorted_tuples(
        index.search(vectors_df.filter("vec_id % 50 = 0"), 5, ratio)
    )

    unit_vectors = l2_normalize(vectors.astype(np.float64))
    similarities = (unit_vectors[::50, None] * unit_vectors).sum(axis=2)
    similarities[np.arange(80), np.arange(0, 4_000, 50)] = -np.inf
    ground_truth = np.argsort(-similarities, axis=1, stable=True)[:, :5]
    assert [row[:2] for row in result_rows] == [
        (query_id, rank) for query_id in range(0, 4_000, 50) for rank in range(1, 6)
    ]
    assert (
        np.mean(
            [
                vec_id in ground_truth[query_id // 50]
                for query_id, _, vec_id, _ in result_rows
            ]
        )
        >= 0.93
    )
    for query_id, _, vec_id, score in result_rows:
        assert score == pytest.approx(similarities[query_id // 50, vec_id], abs=1e-14)
    assert measured_recall >= 0.98
    assert index.postings.filter("is_home").count() == 4_000
    if shape == "uniform":
        assert index.postings.count() > 6_000


def test_vector_storage_is_not_duplicated_per_posting_list(spark, monkeypatch):
    stored_tables = {}

    def store_spy(df, label):
        stored_tables[label] = frames.store(df, label)
        return stored_tables[label]

    monkeypatch.setattr(neighbours, "store", store_spy)
    rows = list(enumerate(generate_vectors("uniform")[:1_000].tolist()))
    vectors_df = table(
        spark, [*rows, rows[7], (None, rows[8][1]), (1_000, None), (1_001, [])]
    )
    index = PostingIndex(vectors_df, IndexSettings(list_size=20))
    index.search(vectors_df.filter("vec_id = 0"), 5, np.inf)

    assert (
        stored_tables["postings"].count()
        == index.postings.filter("is_home").count()
        == 1_001
    )
    assert index.postings.count() > 1_001
    assert collect_sorted_tuples(stored_tables["probes"], "lists") == [
        (list(range(32)),),
        (list(range(32, 50)),),
    ]


def make_vector_batch(ids, vectors, element_type):
    embeddings = pa.array(vectors.tolist(), pa.list_(element_type))
    return pa.record_batch(
        {"vec_id": pa.array(ids, pa.int64()), "embedding": embeddings}
    )


def test_skips_sort_for_tile_without_duplicates_or_ties(monkeypatch):
    batch = make_vector_batch(
        range(200), generate_vectors("uniform")[:200], pa.float32()
    )
    for name in ("_best", "_row_bytes"):
        monkeypatch.setattr(
            neighbours, name, lambda *_: pytest.fail("The tile was sorted.")
        )
    query_ids, _, _ = neighbours._nearest_in_tile(batch[:10], batch, 5)
    assert np.bincount(query_ids).tolist() == [5] * 10


def test_merged_tiles_return_same_distinct_top_k_for_float_and_double():
    vectors = generate_vectors("hot")[:300]
    vectors[1::3] *= np.float32(1e37)
    vectors[2::3] *= np.float32(1e-40)
    ids = np.arange(300) % 280

    def search(element_type):
        batch = make_vector_batch(ids, vectors, element_type)
        tiles = (batch[:0], batch[:3], batch[:100], batch)
        tile_hits = (neighbours._nearest_in_tile(batch[:30], tile, 5) for tile in tiles)
        (hits,) = neighbours._merge_top_k(tile_hits, 5)
        return list(zip(*hits))

    unit_vectors = l2_normalize(vectors.astype(np.float64))
    expected = []
    for query_id in range(30):
        ranked_ids = ids[
            np.lexsort((ids, -(unit_vectors * unit_vectors[query_id]).sum(axis=1)))
        ]
        expected += [
            (query_id, vec_id)
            for vec_id in dict.fromkeys(ranked_ids)
            if vec_id != query_id
        ][:5]
    assert [hit[:2] for hit in search(pa.float32())] == expected
    assert search(pa.float32()) == search(pa.float64())


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    nan, infinity = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [nan, 1.0],
        [-infinity, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [(0, [1.0, 0.0]), (3, [1e300, 0.0]), (2, [1e-300, 0.0]), (1, [0.0, 1.0])]
    rows += [(4, [-1.0, 0.0]), (4, [-1.0, 0.0]), (1, [3.0, 4.0]), (None, [1.0, 0.0])]
    rows += enumerate(invalid_vectors, 10)
    vectors_df = with_extra_columns(table(spark, rows, "double"), "list", "score")
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert collect_sorted_tuples(result_df) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 1, 0.6),
        (0, 4, 4, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_rows_without_candidates_or_queries(spark, rows):
    vectors_df = table(spark, rows)
    result_df = nearest_neighbours(vectors_df, vectors_df.filter("vec_id = 0"))
    assert result_df.collect() == []
    expected_dtypes = {
        "query_id": "bigint",
        "rank": "int",
        "vec_id": "bigint",
        "score": "double",
    }
    assert result_df.dtypes == list(expected_dtypes.items())


def test_posting_lists_are_balanced_and_graph_finds_nearest_with_few_probes():
    vectors = l2_normalize(
        np.random.default_rng(7).standard_normal((20_000, 6)).astype(np.float32)
    )
    graph = CentroidGraph(fit_balanced_centroids(vectors, 400))
    _, list_ids, is_primary = graph.assign(vectors, 8, 1.1)
    list_sizes = np.bincount(list_ids[is_primary])
    assert 15 < list_sizes.min() and list_sizes.max() < 100

    probes = set(zip(*graph.select(vectors[:500], 1.1, 1)))
    assert probes >= set(enumerate(list_ids[is_primary][:500]))
    assert len(probes) < 500 * 10
