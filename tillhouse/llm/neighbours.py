"""Approximate nearest neighbour search by cosine similarity over balanced posting lists.

Each vector is assigned to the posting list of its nearest centroid, and boundary vectors are
replicated to several lists. A query searches the centroid graph and probes the lists within a
distance ratio, which is calibrated against brute-force search. Posting lists and queries are then
co-partitioned into bounded-size tiles for scoring.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from tillhouse.llm import arrays
from tillhouse.llm.centroid_graph import (
    CentroidGraph,
    fit_balanced_centroids,
    row_blocks,
    l2_normalize,
)
from tillhouse.llm.frames import Batches, map_batches, iter_sorted_groups, store
from tillhouse.operators.frames import create_local_dataframe

# Parallel arrays of query ids, neighbour ids and scores.
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]

_SAMPLES_PER_LIST = 8
# A query may probe thousands of lists, so cap the list ids per stored row to keep rows small.
_PROBES_PER_ROW = 32
_MERGE_BATCH_SIZE = 1_000_000
_HITS_SCHEMA = "query_id long, vec_id long, score double"
_PROBE_RATIOS = (*(1 + 0.01 * 1.15**step for step in range(40)), np.inf)


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching an index.

    The index has one posting list per ``list_size`` vectors. Centroids are fitted on a hash-based
    sample of at most ``sample_size`` vectors, which caps the list count at an eighth of the sample.
    Lists or query sets that exceed ``tile_rows``, due to that cap or to duplicates, are split.
    ``calibration_size`` vectors are searched by brute force to measure recall.
    """

    list_size: int = 128
    max_replicas: int = 8
    replica_ratio: float = 1.1
    sample_size: int = 100_000
    calibration_size: int = 256
    tile_rows: int = 2_048


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    target_recall: float = 0.98,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the
    double-precision cosine similarity of the original vectors, with ties broken by smaller id. A
    query never matches its own id, and gets fewer than ``k`` results only if candidates run out.

    Rows are skipped if the id is null, or if the vector is null, is all zeros, contains a null or
    non-finite value, or does not have the most common dimension. Rows that share an id are
    deduplicated, keeping the best score. Empty input returns an empty result.
    """
    if _filter_valid_vectors(vectors).isEmpty():
        return _rank_top_k(
            create_local_dataframe(vectors.sparkSession, [], _HITS_SCHEMA), k
        )
    index = PostingIndex(vectors, settings)
    return index.search(queries, k, index.calibrate(k, target_recall)[0])


class PostingIndex:
    """A reusable inverted file (IVF) index of all valid vectors. Requires at least one."""

    def __init__(self, vectors: DataFrame, settings: IndexSettings = IndexSettings()):
        self._settings = settings
        dim_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(size("embedding").alias("length"))
            .count()
        )
        self._length, num_vectors = dim_counts.orderBy(desc("count"), "length").first()
        self._vectors = self._fitting(vectors)

        row_hash = xxhash64("vec_id", "embedding")
        is_sampled = row_hash / 2.0**64 + 0.5 < 2 * settings.sample_size / num_vectors
        sample = (
            self._vectors.filter(is_sampled)
            .orderBy(row_hash)
            .limit(settings.sample_size)
            .toArrow()
        )
        if not len(sample):
            sample = self._vectors.limit(1).toArrow()
        sample = pa.concat_batches(sample.to_batches())
        unit_vectors = _to_unit_vectors(sample["embedding"])
        unique_rows = np.sort(np.unique(_row_bytes(unit_vectors), return_index=True)[1])
        self._trials = sample.take(unique_rows[: settings.calibration_size])
        num_lists = min(
            num_vectors // settings.list_size, len(unique_rows) // _SAMPLES_PER_LIST
        )
        self.graph = CentroidGraph(
            fit_balanced_centroids(unit_vectors[unique_rows], max(num_lists, 1))
        )
        self._shared_graph = vectors.sparkSession.sparkContext.broadcast(self.graph)

        # Store each vector once and explode it into its posting lists on read.
        self.postings = (
            store(self._filed(), "postings")
            .select("*", posexplode("lists").alias("place", "list"))
            .select("vec_id", "embedding", "list", (col("place") == 0).alias("is_home"))
        )
        primary_count = count_distinct(when(col("is_home"), col("vec_id"))).alias(
            "homes"
        )
        list_sizes = self.postings.groupBy("list").agg(
            count("*").alias("count"), primary_count
        )
        self._sizes = list_sizes.toArrow()

    def calibrate(self, k: int, target_recall: float) -> tuple[float, float]:
        """Return the smallest distance ratio that meets ``target_recall``, and its measured recall.

        Ground truth comes from a brute-force search of all rows for the sampled vectors. A true
        neighbour counts as found if any of its lists is probed, since those are searched exactly.
        """
        queries = self._trials
        min_lists = self._min_lists(k)

        def search_exact(batches: Batches) -> Iterator[Hits]:
            return _merge_top_k(
                (_nearest_in_tile(queries, batch, k) for batch in batches), k
            )

        ground_truth = _rank_top_k(
            map_batches(self._vectors, search_exact, _HITS_SCHEMA), k
        )
        by_pair = self.postings.join(broadcast(ground_truth), "vec_id").groupBy(
            "query_id", "vec_id"
        )
        expected = by_pair.agg(collect_set("list")).collect()
        for ratio in _PROBE_RATIOS:
            probed = set()
            for rows, list_ids in _iter_probes(self.graph, queries, ratio, min_lists):
                probed.update(
                    zip(queries["vec_id"].to_numpy()[rows].tolist(), list_ids.tolist())
                )
            found = [
                any((query_id, list_id) in probed for list_id in list_ids)
                for query_id, _, list_ids in expected
            ]
            recall = sum(found) / len(found) if found else 1.0
            if recall >= target_recall:
                break
        return ratio, recall

    def search(self, queries: DataFrame, k: int, ratio: float) -> DataFrame:
        """Search the posting lists within ``ratio`` times the nearest centroid distance.

        See ``nearest_neighbours`` for the input and output formats.
        """
        graph = self._shared_graph
        min_lists = self._min_lists(k)

        def route_queries(batches: Batches) -> Iterator[tuple]:
            for batch in batches:
                for rows, list_ids in _iter_probes(
                    graph.value, batch, ratio, min_lists
                ):
                    for chunk in row_blocks(len(rows), graph.value.centroids.shape[1]):
                        yield _attach_list_ids(
                            batch, rows[chunk], list_ids[chunk], _PROBES_PER_ROW
                        )

        def search_tiles(batches: Batches) -> Iterator[Hits]:
            pairs = (
                (
                    tile.filter(tile["is_query"]),
                    tile.filter(pc.invert(tile["is_query"])),
                )
                for tile in iter_sorted_groups(batches, "tile")
            )
            return _merge_top_k(
                (
                    _nearest_in_tile(query_batch, vector_batch, k)
                    for query_batch, vector_batch in pairs
                ),
                k,
            )

        queries = self._fitting(queries)
        routed = map_batches(
            queries, route_queries, f"{queries.schema.toDDL()}, lists array<long>"
        )
        probes = (
            store(routed, "probes").withColumn("list", explode("lists")).drop("lists")
        )
        vector_splits = self._split(
            queries.sparkSession.createDataFrame(self._sizes), "parts"
        )
        query_splits = self._split(probes.groupBy("list").count(), "lanes")
        # Safe to broadcast: one row per list, and the sample size bounds the number of lists.
        layout = broadcast(query_splits.join(vector_splits, "list"))
        query_tiles = _assign_tiles(
            probes.join(layout, "list"), dealt="lane", copied="part"
        )
        vector_tiles = _assign_tiles(
            self.postings.join(layout, "list"), dealt="part", copied="lane"
        )
        tiles = (
            query_tiles.union(vector_tiles)
            .repartition("tile")
            .sortWithinPartitions("tile")
        )
        return _rank_top_k(map_batches(tiles, search_tiles, _HITS_SCHEMA), k)

    def _fitting(self, vectors: DataFrame) -> DataFrame:
        return _filter_valid_vectors(vectors).filter(size("embedding") == self._length)

    def _filed(self) -> DataFrame:
        """Return each vector with its assigned posting lists, nearest first."""
        graph = self._shared_graph
        settings = self._settings

        def assign_lists(batches: Batches) -> Iterator[tuple]:
            row_width = (
                len(graph.value)
                + settings.max_replicas * graph.value.centroids.shape[1]
            )
            for batch in batches:
                for chunk in row_blocks(len(batch), row_width):
                    rows, list_ids, _ = graph.value.assign(
                        _to_unit_vectors(batch["embedding"][chunk]),
                        settings.max_replicas,
                        settings.replica_ratio,
                    )
                    yield _attach_list_ids(
                        batch[chunk], rows, list_ids, settings.max_replicas
                    )

        schema = f"{self._vectors.schema.toDDL()}, lists array<long>"
        return map_batches(self._vectors, assign_lists, schema)

    def _min_lists(self, k: int) -> int:
        """Return how many lists must be probed to guarantee ``k`` vectors other than the query."""
        primary_counts = np.sort(self._sizes["homes"].to_numpy())
        return (
            len(self.graph)
            - len(primary_counts)
            + int(np.searchsorted(primary_counts.cumsum(), k + 1))
            + 1
        )

    def _split(self, counts: DataFrame, name: str) -> DataFrame:
        return counts.select(
            "list", ceil(col("count") / self._settings.tile_rows).alias(name)
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.abs(value) < float("inf")

    is_zero = (array_min("embedding") == 0) & (array_max("embedding") == 0)
    df = vectors.select(col("vec_id").cast("long"), "embedding")
    return df.filter(isnotnull("vec_id") & forall("embedding", is_finite) & ~is_zero)


def _attach_list_ids(
    vectors: pa.RecordBatch, rows: np.ndarray, list_ids: np.ndarray, max_per_row: int
) -> tuple:
    """Group row-sorted (row, list id) pairs into vector rows of up to ``max_per_row`` list ids."""
    positions = np.arange(len(rows)) - np.searchsorted(rows, rows)
    starts = np.flatnonzero(positions % max_per_row == 0)
    grouped_ids = arrays.to_list_array(list_ids, np.append(starts, len(rows)))
    return *vectors.take(rows[starts]).columns, grouped_ids


def _assign_tiles(df: DataFrame, dealt: str, copied: str) -> DataFrame:
    """Tile each list by hash-partitioning rows along ``dealt`` and replicating along ``copied``."""
    tiled = df.withColumn(dealt, pmod(xxhash64("vec_id", "embedding"), f"{dealt}s"))
    tiled = tiled.withColumn(copied, explode(sequence(lit(0), col(f"{copied}s") - 1)))
    tile_id = xxhash64("list", "part", "lane").alias("tile")
    return tiled.select(
        tile_id, lit(dealt == "lane").alias("is_query"), "vec_id", "embedding"
    )


def _merge_top_k(hit_batches: Iterable[Hits], k: int) -> Iterator[Hits]:
    """Pre-aggregate hits across tiles to the top ``k`` per query to reduce shuffle size."""
    buffer, buffered_count = [], 0
    for hits in hit_batches:
        buffer.append(hits)
        buffered_count += len(hits[0])
        if buffered_count > _MERGE_BATCH_SIZE:
            yield _best(buffer, k)
            buffer, buffered_count = [], 0
    yield _best(buffer, k)


def _best(hit_batches: Sequence[Hits], k: int) -> Hits:
    """Return the top ``k`` hits for each query, deduplicated by neighbour id."""
    empty_hits = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    query_ids, ids, scores = map(np.concatenate, zip(empty_hits, *hit_batches))
    order = np.lexsort((ids, query_ids))
    query_ids, ids = query_ids[order], ids[order]
    is_first = np.ones(len(ids), bool)
    is_first[1:] = (query_ids[1:] != query_ids[:-1]) | (ids[1:] != ids[:-1])
    query_ids = query_ids[is_first]
    ids = ids[is_first]
    scores = np.maximum.reduceat(scores[order], np.flatnonzero(is_first))
    order = np.lexsort((-scores, query_ids))
    top_indices = order[_first_n_per_run(query_ids[order], k)]
    return query_ids[top_indices], ids[top_indices], scores[top_indices]


def _first_n_per_run(values: np.ndarray, n: int) -> np.ndarray:
    offsets = arrays.run_offsets(values)
    return arrays.concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), n))


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    max_scores = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return max_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _iter_probes(
    graph: CentroidGraph, queries: pa.RecordBatch, ratio: float, min_lists: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for chunk in row_blocks(len(queries), len(graph)):
        rows, list_ids = graph.select(
            _to_unit_vectors(queries["embedding"][chunk]), ratio, min_lists
        )
        yield rows + chunk.start, list_ids


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert embeddings to a float64 matrix, scaling each row by a power of two.

    This preserves cosine similarity exactly and prevents overflow when squaring. float32 input
    needs no scaling, because its square always fits in a float64.
    """
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    if embeddings.type.value_type == pa.float32():
        return matrix
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(embeddings: pa.Array) -> np.ndarray:
    return l2_normalize(_to_scaled_matrix(embeddings)).astype(np.float32)


def _row_bytes(matrix: np.ndarray) -> np.ndarray:
    return matrix.view(f"V{matrix.itemsize * matrix.shape[1]}").ravel()


def _nearest_in_tile(
    query_batch: pa.RecordBatch, vector_batch: pa.RecordBatch, k: int
) -> Hits:
    """Return at most ``k * len(query_batch)`` hits, covering each query's top ``k`` in the tile."""
    hits = []
    if len(query_batch) and len(vector_batch):
        query_ids = query_batch["vec_id"].to_numpy()
        queries = _to_scaled_matrix(query_batch["embedding"])
        ids, vectors = _limit_duplicate_vectors(vector_batch, k + 1)
        unit_vectors = l2_normalize(vectors)
        num_candidates = min(k + len(ids) - len(np.unique(ids)), len(ids))
        for chunk in row_blocks(len(queries), len(ids)):
            approx_scores = l2_normalize(queries[chunk]) @ unit_vectors.T
            approx_scores[query_ids[chunk, None] == ids] = -np.inf
            # Matrix product rounding varies by position, so use it only to select candidates.
            cutoff = (
                np.partition(approx_scores, -num_candidates, axis=1)[
                    :, -num_candidates, None
                ]
                - 1e-12
            )
            rows, columns = np.divmod(np.flatnonzero(approx_scores > cutoff), len(ids))
            for pairs in row_blocks(len(rows), vectors.shape[1]):
                left = queries[chunk][rows[pairs]]
                right = vectors[columns[pairs]]
                norm_products = np.linalg.norm(left, axis=1) * np.linalg.norm(
                    right, axis=1
                )
                scores = (left * right).sum(axis=1) / norm_products
                hits.append(
                    (query_ids[chunk][rows[pairs]], ids[columns[pairs]], scores)
                )
    # Ranking happens when tiles are merged, so a single batch is trimmed only if ties inflated it.
    if len(hits) == 1 and len(hits[0][0]) <= k * len(query_batch):
        return hits[0]
    return _best(hits, k)


def _limit_duplicate_vectors(
    batch: pa.RecordBatch, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and vectors, keeping the ``limit`` smallest ids for each distinct vector.

    Ties are broken by smaller id, so the dropped duplicates can never outrank these.
    """
    ids = batch["vec_id"].to_numpy()
    vectors = _to_scaled_matrix(batch["embedding"])
    # Fast path: distinct sums imply distinct vectors, and sums are much cheaper to sort.
    if len(np.unique(vectors.sum(axis=1))) == len(ids):
        return ids, vectors
    group_ids = np.unique(_row_bytes(vectors), return_inverse=True)[1]
    order = np.unique(np.column_stack([group_ids, ids]), axis=0, return_index=True)[1]
    keep_indices = order[_first_n_per_run(group_ids[order], limit)]
    return ids[keep_indices], vectors[keep_indices]
