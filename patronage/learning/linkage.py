"""Single-linkage clustering at a fixed radius, without enumerating all neighbour pairs in dense regions.

Points are bucketed into grid cells small enough that all points in a cell are neighbours (Gan and Tao, 2015), and the
graph is built over cells. The cell count depends on the volume the data occupy, not on the row count. Nearly all edges
are found by comparing each cell's most central point; only the remaining candidates need point-level comparisons.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.vectors import distance, norm, to_matrix
from patronage.learning import kdtree
from patronage.learning.components import connected_components, union_components
from patronage.learning.distances import MARGIN, lengths
from patronage.learning.regions import Regions
from patronage.operators.joins import lookup_join, disable_broadcast
from patronage.sources.workspace import materialize

_CELLS_PER_LEAF = 128
_EDGES_PER_MERGE = 200_000
_POINTS_PER_CHUNK = 2_000


def cluster_within_radius(points: DataFrame, radius: float) -> DataFrame:
    """Return each point's ``id``, ``features`` and ``cluster``: the minimum id reachable by hops within ``radius``."""
    first_row = points.first()
    if first_row is None:
        return points.select("id", "features", F.col("id").alias("cluster"))
    dimensions = len(first_row.features)
    cell_size = radius * (1 - MARGIN) / dimensions**0.5
    coords = [F.get("features", axis) for axis in range(dimensions)]
    cell_points = materialize(
        points.select(
            "id",
            "features",
            F.array(*(F.floor(x / cell_size) for x in coords)).alias("cell"),
        )
    )

    # Aggregate each axis separately to keep this a hash aggregate; aggregating whole vectors would require a sort.
    squared_offset = sum(
        (x / cell_size - F.floor(x / cell_size) - 0.5) ** 2 for x in coords
    )
    cells = materialize(
        cell_points.groupBy("cell").agg(
            F.min("id").alias("id"),
            F.array(*(F.min_by(x, squared_offset) for x in coords)).alias("features"),
            F.array(*map(F.min, coords)).alias("low"),
            F.array(*map(F.max, coords)).alias("high"),
            F.ceil(F.count("*") / _POINTS_PER_CHUNK).alias("chunks"),
        )
    )
    cell_pairs = materialize(_find_cell_edges(cells, radius))
    edges = cell_pairs.filter("sure").select("a", "b")
    candidates = cell_pairs.filter("NOT sure").select("a", "b")
    if not candidates.isEmpty():
        edges = edges.unionByName(
            _verify_cell_pairs(candidates, cells, cell_points, radius)
        )
    cell_roots = disable_broadcast(cells).join(
        connected_components(edges), F.col("id") == F.col("node"), "left"
    )
    clusters = cell_roots.select("cell", F.coalesce("root", "id").alias("cluster"))
    return lookup_join(disable_broadcast(cell_points), clusters, "cell").select(
        "id", "features", "cluster"
    )


def _find_cell_edges(cells: DataFrame, radius: float) -> DataFrame:
    """Return cell pairs ``(a, b)``, with ``sure`` true for confirmed edges and false for candidates to verify.

    Each cell is represented by its most central point, and its other points lie within ``spread`` of it. If two cells
    contain a pair of neighbouring points, both cells are replicated to the region containing that pair's midpoint.
    """
    extent = F.transform(
        "features",
        lambda x, axis: F.greatest(x - F.get("low", axis), F.get("high", axis) - x),
    )
    boxes = cells.select("id", "features", "low", "high", norm(extent).alias("spread"))
    regions = Regions.fit(cells)
    by_region = regions.grouped(
        boxes, F.explode(regions.within(F.col("spread") + radius / 2))
    )
    edges = by_region.applyInArrow(
        lambda region: _find_region_edges(region, radius),
        "a bigint, b bigint, sure boolean",
    )
    return edges.distinct()


def _find_region_edges(cells: pa.Table, radius: float) -> pa.Table:
    """Return a confirmed edge from each cell to its component root, plus candidate edges between components."""
    ids = cells["id"].to_numpy()
    spread = cells["spread"].to_numpy()
    centres, low, high = (
        to_matrix(cells[name]) for name in ("features", "low", "high")
    )
    tree = kdtree.build(centres, _CELLS_PER_LEAF)

    def build_edges(a: np.ndarray, b: np.ndarray, confirmed: bool) -> pa.Table:
        endpoints = np.sort([ids[a], ids[b]], axis=0)
        return pa.table(
            {"a": endpoints[1], "b": endpoints[0], "sure": np.full(len(a), confirmed)}
        )

    roots = _label_components(
        kdtree.pairs_within(tree, centres, centres, np.full(len(ids), radius)), len(ids)
    )
    non_roots = np.flatnonzero(roots != np.arange(len(ids)))
    edge_tables = [build_edges(non_roots, roots[non_roots], confirmed=True)]

    # Any pair that is not yet connected has a cell outside the largest component, so query only those cells.
    query_cells = np.flatnonzero(roots != np.bincount(roots).argmax())
    search_radii = (radius + spread[query_cells] + spread.max()) * (1 + MARGIN)
    for query_idx, neighbour_idx, _ in kdtree.pairs_within(
        tree, centres, centres[query_cells], search_radii
    ):
        is_disconnected = roots[query_cells[query_idx]] != roots[neighbour_idx]
        a, b = query_cells[query_idx[is_disconnected]], neighbour_idx[is_disconnected]
        gaps = np.maximum(np.maximum(low[a] - high[b], low[b] - high[a]), 0)
        within_radius = lengths(gaps) <= radius * (1 + MARGIN)
        edge_tables.append(
            build_edges(a[within_radius], b[within_radius], confirmed=False)
        )
    return pa.concat_tables(edge_tables).combine_chunks()


def _label_components(pairs: Iterable[kdtree.Pairs], nodes: int) -> np.ndarray:
    """Return each node's component root. Edges are merged in batches, skipping those within a known component."""
    roots = np.arange(nodes)
    edges = [np.empty((2, 0), int)]
    num_pending = 0
    for left, right, _ in pairs:
        edges.append(np.array([left, right])[:, roots[left] > roots[right]])
        num_pending += edges[-1].shape[1]
        if num_pending > _EDGES_PER_MERGE:
            roots = union_components(roots, *np.hstack(edges))
            edges = edges[:1]
            num_pending = 0
    return union_components(roots, *np.hstack(edges))


def _verify_cell_pairs(
    pairs: DataFrame, cells: DataFrame, cell_points: DataFrame, radius: float
) -> DataFrame:
    """Filter candidate cell pairs to those with at least one pair of points within ``radius``.

    Only points within ``radius`` of the other cell's bounding box are compared. The join is salted by chunk to avoid
    skew, so no single task receives all of a dense cell.
    """
    box = F.struct("cell", "low", "high", "chunks")
    for endpoint in "ab":
        pairs = pairs.join(
            disable_broadcast(
                cells.select(F.col("id").alias(endpoint), box.alias(f"{endpoint}_box"))
            ),
            endpoint,
        )
    pairs = materialize(pairs)
    candidate_cells = (
        pairs.select(F.inline(F.array("a_box", "b_box")))
        .select("cell", "chunks")
        .distinct()
    )
    chunk = F.pmod(F.xxhash64("id"), "chunks").alias("chunk")
    chunked = materialize(
        lookup_join(disable_broadcast(cell_points), candidate_cells, "cell").select(
            "cell", chunk, "features"
        )
    )

    def build_join_side(side: str, other_side: str) -> DataFrame:
        """Select this side's points within ``radius`` of the other cell's box, replicated per chunk of that cell."""
        side_box = F.col(f"{side}_box")
        other_box = F.col(f"{other_side}_box")

        def axis_distance(x: Column, axis: Column) -> Column:
            return F.greatest(
                F.get(other_box["low"], axis) - x,
                x - F.get(other_box["high"], axis),
                F.lit(0.0),
            )

        return (
            pairs.select(
                "*",
                side_box["cell"].alias("cell"),
                _explode_chunk_ids(side_box).alias("chunk"),
            )
            .join(disable_broadcast(chunked), ["cell", "chunk"])
            .filter(
                norm(F.transform("features", axis_distance)) <= radius * (1 + MARGIN)
            )
            .select(
                "a",
                "b",
                "features",
                "chunk",
                _explode_chunk_ids(other_box).alias("other_chunk"),
            )
            .toDF("a", "b", f"{side}_point", f"{side}_chunk", f"{other_side}_chunk")
            .alias(f"{side}_side")
        )

    keys_match = [
        F.expr(f"a_side.{name} = b_side.{name}")
        for name in ("a", "b", "a_chunk", "b_chunk")
    ]
    within_radius = distance("a_point", "b_point") <= radius
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), [*keys_match, within_radius], "left_semi")
        .select("a", "b")
        .distinct()
    )


def _explode_chunk_ids(box: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), box["chunks"] - 1))
