"""Connected components for graphs of any size, including long chains and high-degree nodes.

Alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014) turn each component into a star rooted at its smallest node. The iteration count
grows logarithmically with chain length. Between iterations, each task also contracts its local
edges, so most small components converge early.
"""

import sys
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillhouse.operators.joins import lookup_join
from tillhouse.session import new_scratch_path
from tillhouse.sources import parquet

cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_CHUNK = 500_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by its smallest node."""
    non_roots = non_root_components(edges, edges_per_chunk)
    return non_roots.union(
        non_roots.selectExpr("component AS node", "component").distinct()
    )


def non_root_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each non-root ``node`` with its ``component``, identified by its smallest node.

    ``edges`` has two columns of the same type; direction and duplicates are ignored. There is one
    task per ``edges_per_chunk`` edges, which roughly bounds the edges a task holds in memory. Each
    iteration is written to shared storage to truncate lineage and survive executor loss.
    """
    scratch_dir = new_scratch_path(edges.sparkSession, "components")
    endpoints = edges.toDF("one", "other").filter("one != other")
    parent_edges = endpoints.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS parent"
    )
    parent_edges = parquet.write(parent_edges, f"{scratch_dir}/edges")
    num_tasks = parent_edges.count() // edges_per_chunk + 1
    for iteration in count():
        contracted = _contract_edges_locally(parent_edges, num_tasks, edges_per_chunk)
        parent_edges = parquet.write(contracted, f"{scratch_dir}/{iteration}")
        if _is_star_forest(parent_edges):
            return parent_edges.withColumnRenamed("parent", "component")
        parent_edges = _small_star(_large_star(parent_edges))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one incident edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    status = endpoints.groupBy("node").agg(
        expr("count(*) > 1 AND any(has_parent) AS unsettled")
    )
    return status.filter("unsettled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node to its parent's smallest parent, if there is one."""
    min_parents = edges.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("smallest")
    )
    return lookup_join(edges, min_parents, ["parent"], "left").selectExpr(
        "node", "coalesce(smallest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and all its other parents to its smallest parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    return (
        lookup_join(edges, min_parents, ["node"], "inner")
        .selectExpr("if(parent = smallest, node, parent) AS node", "smallest AS parent")
        .distinct()
    )


def _contract_edges_locally(
    edges: DataFrame, num_tasks: int, edges_per_chunk: int
) -> DataFrame:
    """Contract each chunk of edges into stars. Rebalancing splits skewed parents across tasks."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_per_chunk:
                yield _union_find(pa.Table.from_batches(chunk))
                chunk = []
        if chunk:
            yield _union_find(pa.Table.from_batches(chunk))

    return (
        edges.hint("rebalance", "parent")
        .coalesce(num_tasks)
        .mapInArrow(contract, edges.schema)
    )


def _union_find(edges: pa.Table) -> pa.RecordBatch:
    """Run vectorized union-find. Nodes are indexed in sorted order, so each root is the minimum."""
    nodes = (
        pa.chunked_array(edges["node"].chunks + edges["parent"].chunks).unique().sort()
    )
    endpoints = np.stack(
        [pc.index_in(column, nodes).to_numpy() for column in edges.columns]
    )
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(leaves), "parent": nodes.take(root[leaves])}
    )
