"""Approximate top-k search with an inverted file (IVF) index.

Documents are assigned to cells, and each query probes only some of them. The cells are k-means
clusters of all documents, fitted from per-task partial sums. The number of probes needed depends on
how clustered the vectors are, so it is calibrated against an exact search rather than fixed. For
unclustered vectors, the search degrades to a full scan.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, percentile, xxhash64

from tillhouse.operators.similarity import (
    SearchConfig,
    finite_vectors,
    find_nearest_neighbors,
)
from tillhouse.session import checkpoint

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TARGET_RECALL = 0.98

_KMEANS_ITERATIONS = 3
_MAX_SCORES_PER_BATCH = 1 << 22
# Coordinates are summed as integer multiples of this step, so sums are order-independent.
_QUANTIZATION_STEP = 2.0**-20


@dataclass(frozen=True)
class CoarseQuantizer:
    """Cell centroids, document counts per cell, and the number of cells to probe per query."""

    centres: np.ndarray
    sizes: np.ndarray
    probes: int

    def plan_visits(
        self, batches: Iterator[pa.RecordBatch], k: int
    ) -> Iterator[pa.RecordBatch]:
        """Add the nearest ``cells`` for each valid query, extended until they cover k documents."""
        for rows, vectors in map(finite_vectors, batches):
            if len(rows):
                ranked = _rank_centroids(vectors, self.centres)
                num_below_k = (np.cumsum(self.sizes[ranked], axis=1) < k).sum(axis=1)
                counts = np.maximum(self.probes, num_below_k + 1)
                probe_lists = [
                    cells[:count] for cells, count in zip(ranked, counts, strict=True)
                ]
                yield rows.append_column(
                    "cells", pa.array(probe_lists, pa.list_(pa.int64()))
                )


@dataclass(frozen=True)
class IvfIndex:
    """Documents with their ``cell``, and one metadata row per cell. Persist both for reuse."""

    documents: DataFrame
    cells: DataFrame


def build_index(
    documents: DataFrame,
    sample_questions: DataFrame,
    k: int,
    dimensions: int,
    target_recall: float = TARGET_RECALL,
    num_cells: int | None = None,
) -> IvfIndex:
    """Build an IVF index, tuning the probe count to reach the target recall across the sample.

    There are ``num_cells`` cells, by default the square root of the document count, and only their
    centroids are collected to the driver. Documents are clustered by cell, with large cells split
    across partitions, so searches on the stored index can skip cells that are not probed.
    """
    num_cells = num_cells or math.isqrt(documents.count()) + 1
    centres = _fit_centroids(documents, num_cells, dimensions)
    schema = documents.withColumn("cell", lit(None).cast("bigint")).schema
    indexed_df = checkpoint(documents.mapInArrow(partial(_file, centres), schema))

    sizes = np.zeros(len(centres), np.int64)
    cells, counts = indexed_df.groupBy("cell").count().toArrow().columns
    sizes[cells.to_numpy()] = counts
    num_probes = _estimate_probe_count(
        sample_questions, indexed_df, centres, k, target_recall
    )
    cell_metadata = {
        "cell": np.arange(len(centres)),
        "centre": list(centres),
        "size": sizes,
        "probes": np.full(len(centres), num_probes),
    }
    return IvfIndex(
        indexed_df.hint("rebalance", "cell").sortWithinPartitions("cell"),
        documents.sparkSession.createDataFrame(pa.table(cell_metadata)),
    )


def search_index(index: IvfIndex, questions: DataFrame, k: int) -> DataFrame:
    """Return the top k documents from each query's probed cells, with exact scores."""
    cell_metadata = index.cells.toArrow().sort_by("cell")
    quantizer = CoarseQuantizer(
        np.array(cell_metadata["centre"].to_pylist()),
        cell_metadata["size"].to_numpy(),
        cell_metadata["probes"][0].as_py(),
    )
    schema = questions.withColumn("cells", lit(None).cast("array<bigint>")).schema
    probes = checkpoint(
        questions.mapInArrow(lambda batches: quantizer.plan_visits(batches, k), schema)
    )
    probed_cells = [
        cell for (cell,) in probes.select(explode("cells")).distinct().collect()
    ]
    documents = index.documents.filter(col("cell").isin(probed_cells))
    return find_nearest_neighbors(
        probes, documents, SearchConfig(k, pairing=_group_by_cell)
    ).drop("cell")


def _fit_centroids(documents: DataFrame, num_cells: int, dimensions: int) -> np.ndarray:
    """Fit spherical k-means, seeded by lowest ``doc_id`` hash. Empty cells are dropped."""
    seeds = documents.orderBy(xxhash64("doc_id"), "doc_id").limit(num_cells).toArrow()
    centres = _l2_normalize(finite_vectors(seeds)[1]).reshape(-1, dimensions)
    for _ in range(_KMEANS_ITERATIONS if len(centres) else 0):
        partial_sums = documents.select("embedding").mapInArrow(
            partial(_sum_by_cell, centres), "coordinate bigint, total bigint"
        )
        coordinates, totals = (
            partial_sums.groupBy("coordinate").sum("total").toArrow().columns
        )
        sums = np.zeros(centres.shape)
        sums.flat[coordinates.to_numpy()] = totals
        if sums.any():
            centres = _l2_normalize(sums[sums.any(axis=1)])
    return centres if len(centres) else np.zeros((1, dimensions))


def _sum_by_cell(
    centres: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(centres.shape, np.int64)
    for rows, vectors in map(finite_vectors, batches):
        if len(rows):
            quantized = np.rint(_l2_normalize(vectors) / _QUANTIZATION_STEP).astype(
                np.int64
            )
            np.add.at(sums, _nearest_centroid(vectors, centres), quantized)
    yield pa.record_batch(
        {"coordinate": np.flatnonzero(sums), "total": sums[sums != 0]}
    )


def _file(
    centres: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, vectors in map(finite_vectors, batches):
        if len(rows):
            yield rows.append_column("cell", _nearest_centroid(vectors, centres))


def _estimate_probe_count(
    questions: DataFrame,
    indexed_df: DataFrame,
    centres: np.ndarray,
    k: int,
    target_recall: float,
) -> int:
    """Estimate how many cells to probe to reach the target recall against an exact search."""

    def rank_hit_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, vectors in map(finite_vectors, batches):
            for chunk in _batch_slices(len(rows), centres):
                scores = vectors[chunk] @ centres.T
                cell_score = np.take_along_axis(
                    scores, rows["cell"].to_numpy()[chunk, None], axis=1
                )
                yield pa.record_batch({"place": (scores >= cell_score).sum(axis=1)})

    hits = find_nearest_neighbors(questions, indexed_df, SearchConfig(k)).join(
        questions, "question_id"
    )
    ranks = hits.select("cell", "embedding").mapInArrow(rank_hit_cells, "place bigint")
    return math.ceil(
        ranks.agg(percentile("place", target_recall)).first()[0] or len(centres)
    )


def _group_by_cell(
    questions: pa.Table, documents: pa.Table
) -> Iterator[tuple[pa.Table, pa.Table]]:
    query_indices = pc.list_parent_indices(questions["cells"]).to_numpy()
    probed_cells = pc.list_flatten(questions["cells"]).to_numpy()
    doc_cells = documents["cell"].to_numpy()
    for cell in np.intersect1d(probed_cells, doc_cells):
        yield questions.take(query_indices[probed_cells == cell]), documents.filter(
            doc_cells == cell
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1.0)


def _nearest_centroid(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    chunks = _batch_slices(len(vectors), centres)
    return np.concatenate(
        [np.argmax(vectors[chunk] @ centres.T, axis=1) for chunk in chunks]
    )


def _batch_slices(num_rows: int, centres: np.ndarray) -> list[slice]:
    batch_size = _MAX_SCORES_PER_BATCH // len(centres) + 1
    return [
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    ]


def _rank_centroids(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argsort(-vectors @ centres.T, axis=1, kind="stable")
