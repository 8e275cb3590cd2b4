"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.joins import lookup_join
from patronage.sources.workspace import materialize

EDGE_BATCH_SIZE = 1_000_000


def connected_components(
    edges: DataFrame, edges_at_once: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves have no row.

    ``edges`` has two bigint columns. Each iteration contracts edges within partitions and then applies pointer jumping,
    so the iteration count is logarithmic in the longest path length. A task holds about ``edges_at_once`` edges in
    memory, regardless of partition size or node degree.
    """
    edges = edges.toDF("node", "root")
    contract = partial(_contract_edges, edges_at_once=edges_at_once)
    while True:
        sorted_edges = edges.repartition("node").sortWithinPartitions("node")
        star_edges = materialize(
            sorted_edges.mapInArrow(contract, "node bigint, root bigint")
        )
        if _has_converged(star_edges):
            return star_edges
        next_roots = (
            star_edges.groupBy("node").agg(F.min("root")).toDF("root", "next_root")
        )
        edges = lookup_join(star_edges, next_roots, "root", "left").select(
            "node", F.coalesce("next_root", "root").alias("root")
        )


def _has_converged(edges: DataFrame) -> bool:
    """Check that every node has a single root and that no root points to another root."""
    endpoints = edges.selectExpr("stack(2, node, false, root, true) AS (id, is_root)")
    node_stats = endpoints.groupBy("id").agg(
        F.count_if(~F.col("is_root")).alias("roots"),
        F.bool_or("is_root").alias("is_root"),
    )
    return node_stats.filter("roots > 1 OR (roots = 1 AND is_root)").isEmpty()


def _contract_edges(
    batches: Iterator[pa.RecordBatch], edges_at_once: int
) -> Iterator[pa.RecordBatch]:
    """Contract edges sorted by node into star graphs, one chunk at a time.

    The last node of a chunk may have more edges in the next chunk, so its star edge is carried over and merged there.
    """
    buffer = []
    for batch in batches:
        buffer.append(np.array([column.to_numpy() for column in batch.columns]))
        if sum(edges.shape[1] for edges in buffer) >= edges_at_once:
            star_edges = _to_star_edges(np.hstack(buffer))
            is_last_node = star_edges[0] == buffer[-1][0, -1]
            yield pa.record_batch(
                list(star_edges[:, ~is_last_node]), names=["node", "root"]
            )
            buffer = [star_edges[:, is_last_node]]
    if buffer:
        yield pa.record_batch(
            list(_to_star_edges(np.hstack(buffer))), names=["node", "root"]
        )


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Replace the edges with one edge from each non-root node to the smallest node in its component."""
    nodes, indices = np.unique(edges, return_inverse=True)
    roots = nodes[
        union_components(np.arange(len(nodes)), *indices.reshape(edges.shape))
    ]
    return np.array([nodes, roots])[:, roots != nodes]


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to a fully path-compressed union-find in which each component's root is its smallest index."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return roots
