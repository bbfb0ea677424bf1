"""The in-memory part of a posting-list index: balanced centroids and their search graph.

See Chen et al., "SPANN: Highly-efficient Billion-scale Approximate Nearest Neighbor Search", 2021.
All vectors have unit length, so Euclidean and cosine distance give the same ranking.
"""

import numpy as np

_SPLIT_PASSES = 4
_REFINING_PASSES = 2
_GRAPH_DEGREE = 16
_MIN_BEAM_WIDTH = 8
_MAX_CELLS_PER_BLOCK = 1 << 21


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length, leaving zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def row_blocks(num_rows: int, cells_per_row: int) -> list[slice]:
    """Return row slices that bound the size of intermediate arrays."""
    block_size = max(_MAX_CELLS_PER_BLOCK // max(cells_per_row, 1), 1)
    return [
        slice(start, start + block_size) for start in range(0, num_rows, block_size)
    ]


def fit_balanced_centroids(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    """Compute the centroids of equal-sized clusters, then refine them with a few k-means passes."""
    centroids = l2_normalize(np.array(_split(sample, num_clusters)))
    for _ in range(_REFINING_PASSES):
        sums = centroids.copy()
        for block in row_blocks(len(sample), num_clusters):
            np.add.at(sums, (sample[block] @ centroids.T).argmax(axis=1), sample[block])
        centroids = l2_normalize(sums)
    return centroids


def _split(vectors: np.ndarray, num_clusters: int) -> list[np.ndarray]:
    """Recursively bisect with 2-means, sizing each side in proportion to its cluster count."""
    if num_clusters == 1:
        return [vectors.mean(axis=0)]
    left_size = len(vectors) * (num_clusters // 2) // num_clusters
    direction = vectors[0] - vectors[-1]
    for _ in range(_SPLIT_PASSES):
        left, right = np.split(
            vectors[np.argsort(vectors @ direction, stable=True)], [left_size]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _split(left, num_clusters // 2) + _split(
        right, num_clusters - num_clusters // 2
    )


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 1e-12))


class CentroidGraph:
    """A k-nearest-neighbour graph of centroids, with ring edges to guarantee connectivity."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        count = len(centroids)
        neighbours = [
            self._nearest(centroids[block], _GRAPH_DEGREE + 1)[0]
            for block in row_blocks(count, count)
        ]
        self._links = np.column_stack(
            [np.concatenate(neighbours), np.roll(np.arange(count), -1)]
        )
        self._entries = np.arange(0, count, max(int(count**0.5), 1))

    def __len__(self) -> int:
        return len(self.centroids)

    def assign(
        self, vectors: np.ndarray, max_replicas: int, ratio: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each posting's row index, list id and whether that list is the vector's nearest.

        A vector near a boundary is replicated to lists within ``ratio`` times its minimum distance.
        A list is pruned if its centroid is closer to an already assigned one than to the vector.
        """
        list_ids, distances = self._nearest(vectors, max_replicas)
        is_assigned = distances <= ratio * distances[:, :1]
        candidates = self.centroids[list_ids]
        pair_distances = _cosine_to_euclidean(
            candidates @ candidates.transpose(0, 2, 1)
        )
        for rank in range(1, list_ids.shape[1]):
            is_occluded = is_assigned[:, :rank] & (
                pair_distances[:, rank, :rank] < distances[:, rank, None]
            )
            is_assigned[:, rank] &= ~is_occluded.any(axis=1)
        rows, ranks = np.nonzero(is_assigned)
        return rows, list_ids[rows, ranks], ranks == 0

    def select(
        self, queries: np.ndarray, ratio: float, min_lists: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query row index and list id of every posting list to probe.

        Selects lists within ``ratio`` times the query's minimum distance, and always the nearest
        ``min_lists`` found. The beam search starts from a few entry points and computes further
        distances only for neighbours of currently selected centroids.
        """
        beam_width = min(max(min_lists, _MIN_BEAM_WIDTH), len(self))
        distances = np.full((len(queries), len(self)), np.inf, np.float32)
        expanded = np.zeros(distances.shape, bool)
        discovered = expanded.copy()
        discovered[:, self._entries] = True
        while True:
            rows, list_ids = np.nonzero(discovered & np.isinf(distances))
            for block in row_blocks(len(rows), queries.shape[1]):
                cosines = np.vecdot(
                    queries[rows[block]], self.centroids[list_ids[block]]
                )
                distances[rows[block], list_ids[block]] = _cosine_to_euclidean(cosines)
            beam_cutoff = np.partition(distances, beam_width - 1, axis=1)[
                :, beam_width - 1
            ]
            max_distance = np.maximum(ratio * distances.min(axis=1), beam_cutoff)
            selected = discovered & (distances <= max_distance[:, None])
            rows, list_ids = np.nonzero(selected & ~expanded)
            if not len(rows):
                return np.nonzero(selected)
            expanded[rows, list_ids] = True
            discovered[rows[:, None], self._links[list_ids]] = True

    def _nearest(self, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of each vector's ``k`` nearest centroids, nearest first."""
        k = min(k, len(self))
        cosines = vectors @ self.centroids.T
        list_ids = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        distances = _cosine_to_euclidean(np.take_along_axis(cosines, list_ids, axis=1))
        order = np.argsort(distances, axis=1, stable=True)
        return np.take_along_axis(list_ids, order, 1), np.take_along_axis(
            distances, order, 1
        )
