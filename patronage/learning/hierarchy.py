"""Ward hierarchical clustering (1963) over a fixed number of micro-clusters that cover all rows.

Agglomerative merging is sequential, so it cannot run on individual rows. Spark reduces them to a few weighted centres,
for which Ward's criterion is the same as for the underlying rows, and only those centres are merged.
"""

import numpy as np
from pyspark.sql import DataFrame

from patronage.functions.draws import SEED
from patronage.learning.kmeans import (
    compute_cluster_stats,
    fit_centres,
    nearest_cluster,
)
from patronage.sources.workspace import create_small_table

NUM_LEAVES = 200
_LEAF_ITERATIONS = 10
_SCHEMA = "node_id int, left_node int, right_node int, distance double, size bigint, centre array<double>"


def build_ward_tree(
    points: DataFrame, key: str, num_leaves: int = NUM_LEAVES, seed: int = SEED
) -> DataFrame:
    """Build the dendrogram with one row per node: the leaves, then each merge of the two closest unmerged nodes."""
    nodes = []
    if len(centres := fit_centres(points, key, num_leaves, seed, _LEAF_ITERATIONS)):
        stats = compute_cluster_stats(points, nearest_cluster(centres))
        nodes = _merge_clusters(stats.sizes, stats.means)
    return create_small_table(points.sparkSession, nodes, _SCHEMA)


def _merge_clusters(sizes: np.ndarray, centres: np.ndarray) -> list[tuple]:
    nodes = [
        (node_id, None, None, None, *leaf)
        for node_id, leaf in enumerate(zip(sizes.tolist(), centres.tolist()))
    ]
    active_ids, sizes, height = np.arange(len(sizes)), sizes.astype(float), 0.0
    while len(active_ids) > 1:
        weights = 2 * np.outer(sizes, sizes) / np.add.outer(sizes, sizes)
        costs = weights * np.square(centres[:, None] - centres).sum(axis=2)
        np.fill_diagonal(costs, np.inf)
        pair = sorted(np.unravel_index(costs.argmin(), costs.shape))
        # Ward distances are non-decreasing; guard against floating-point rounding on ties.
        height = max(height, float(np.sqrt(costs.min())))
        size = sizes[pair].sum()
        centre = np.average(centres[pair], axis=0, weights=sizes[pair])
        nodes.append(
            (len(nodes), *active_ids[pair].tolist(), height, int(size), centre.tolist())
        )
        active_ids = np.append(np.delete(active_ids, pair), len(nodes) - 1)
        sizes = np.append(np.delete(sizes, pair), size)
        centres = np.vstack([np.delete(centres, pair, axis=0), centre])
    return nodes
