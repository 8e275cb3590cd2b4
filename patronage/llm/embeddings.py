"""Near-duplicate vector detection using locality-sensitive hashing (LSH) with collision counting (Huang et al., 2015).

Unit vectors are sorted along each of many random projections. Two vectors *collide* in a projection if one lies in the
window centred on the other. Pairs that reach a minimum collision count are verified by exact cosine similarity. That
minimum is derived from the binomial distribution so that a pair at the threshold is found with the target recall.

Collisions are counted in *tiles* of bounded size, each of which emits edge counts and a spanning forest, never pairs.
Windows cover a fixed fraction of a label's vectors, so counting alone is quadratic. When it is cheaper, a label is
first bucketed into *cells* by sign random projections, using multiple hash tables; the recall accounts for this too.
"""

from dataclasses import dataclass
from functools import partial
from math import acos, ceil, comb, erf, log, pi, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.draws import SEED
from patronage.learning.components import union_components
from patronage.llm.groups import with_component_minimums
from patronage.sources.workspace import ScratchSpace, materialize, scratch_space

COSINE_THRESHOLD = 0.93
TARGET_RECALL = 0.9999
NUM_PROJECTIONS = 40
TILE_VECTORS = 2_048

# Window half-width, in units of the distance between two vectors at the threshold.
_WINDOW = 2.0
_MAX_SIGN_BITS = 32
_QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class LSHParams:
    """LSH parameters for a threshold and recall. Bucketing and counting each get half the false-negative budget."""

    threshold: float
    recall: float
    seed: int

    @property
    def half_window(self) -> float:
        """The maximum projected distance at which two vectors collide."""
        return _WINDOW * sqrt(2 - 2 * self.threshold)

    @property
    def least_collisions(self) -> int:
        """The highest collision cutoff that keeps a pair at the threshold within the false-negative budget."""
        p_collision = erf(_WINDOW / sqrt(2))
        count = -1
        p_miss = 0.0
        while p_miss <= (1 - self.recall) / 2:
            count += 1
            p_miss += (
                comb(NUM_PROJECTIONS, count)
                * p_collision**count
                * (1 - p_collision) ** (NUM_PROJECTIONS - count)
            )
        return count

    def splits(self, num_bits: int) -> int:
        """Return how many ``num_bits``-bit hash tables keep a threshold pair within the false-negative budget."""
        p_same_cell = (1 - acos(self.threshold) / pi) ** num_bits
        return (
            ceil(log((1 - self.recall) / 2) / log(1 - p_same_cell)) if num_bits else 1
        )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    recall: float = TARGET_RECALL,
    tile_vectors: int = TILE_VECTORS,
    seed: int = SEED,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each ``(vec_id, embedding, label)`` row.

    Vectors with the same label and dimension are linked if their double-precision cosine similarity is at least
    ``threshold``. There are no false positives, and each qualifying pair is found with probability at least ``recall``.
    ``n_links`` counts the other directly linked rows, including exact duplicates. ``component_id`` is the minimum id in
    the connected component, and ``kept`` flags the rows with that id. A row is never linked if its label is null or its
    vector is null, empty, all zeros, or contains a null, NaN or infinity.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("the threshold and the recall must lie between 0 and 1")
    params = LSHParams(threshold, recall, seed)
    vector = F.col("embedding").cast("array<double>")
    is_valid = F.forall(vector, lambda x: F.abs(x) < float("inf")) & F.exists(
        vector, lambda x: x != 0
    )
    blocking_key = F.struct("label", F.size(vector).alias("length")).alias("space")
    node = F.when(
        is_valid & F.col("label").isNotNull(), F.xxhash64("label", vector)
    ).alias("node")
    with scratch_space(vectors.sparkSession) as scratch:
        rows = scratch.stage(
            vectors.select("vec_id", node, blocking_key, vector.alias("vector"))
        )
        # Deduplicate identical vectors so that each is searched only once.
        first_exprs = (F.first(name).alias(name) for name in ("space", "vector"))
        nodes = scratch.stage(
            rows.dropna(subset="node")
            .groupBy("node")
            .agg(*first_exprs, F.count("*").alias("copies"))
        )
        tiles = _tiles(
            _cells(nodes, params, tile_vectors, scratch), tile_vectors, scratch
        )
        matches = tiles.groupBy("cell", "row", "column").applyInArrow(
            lambda tile: _find_tile_edges(tile, params),
            "node bigint, root bigint, n_links bigint",
        )
        matches = scratch.stage(matches)
        duplicate_counts = nodes.select("node", (F.col("copies") - 1).alias("n_links"))
        link_counts = (
            duplicate_counts.unionByName(matches.drop("root"))
            .groupBy("node")
            .agg(F.sum("n_links").alias("n_links"))
        )
        edges = matches.filter("node != root").select("node", "root")
        components = with_component_minimums(
            rows.select("vec_id", "node"),
            edges,
            {"component_id": F.col("vec_id")},
            scratch,
        )
        result = components.join(scratch.stage(link_counts), "node", "left").fillna(
            {"n_links": 0}
        )
        is_canonical = F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")
        return materialize(
            result.select("vec_id", "n_links", "component_id", is_canonical)
        )


def _cells(
    nodes: DataFrame, params: LSHParams, tile_vectors: int, scratch: ScratchSpace
) -> DataFrame:
    """Return one row per vector and hash table, with its ``cell`` and its hash ``codes`` from all earlier tables."""

    def estimate_cost(num_bits: int) -> Column:
        tiles_per_vector = params.splits(num_bits) * (
            1 + F.col("count") / float(tile_vectors << num_bits)
        )
        return F.struct(tiles_per_vector.alias("cost"), F.lit(num_bits).alias("signs"))

    best_num_bits = F.array_min(
        F.array(*map(estimate_cost, range(_MAX_SIGN_BITS + 1)))
    ).signs
    bits_by_space = scratch.stage(
        nodes.groupBy("space").count().select("space", best_num_bits.alias("signs"))
    )

    def hash_vectors(vectors: pa.Array, bit_counts: pa.Array) -> pa.Array:
        return _compute_sign_hashes(vectors, bit_counts, params)

    # Mark the UDF as non-deterministic so Catalyst does not evaluate it again to filter out empty arrays.
    hashed = nodes.join(bits_by_space, "space").withColumn(
        "codes",
        F.arrow_udf(hash_vectors, "array<bigint>").asNondeterministic()(
            "vector", "signs"
        ),
    )
    exploded = scratch.stage(hashed).select(
        "*", F.posexplode("codes").alias("split", "code")
    )
    previous_codes = F.slice("codes", 1, F.col("split")).alias("codes")
    return exploded.select(
        "node",
        "vector",
        "copies",
        F.struct("space", "split", "code").alias("cell"),
        previous_codes,
    )


def _tiles(
    cell_vectors: DataFrame, tile_vectors: int, scratch: ScratchSpace
) -> DataFrame:
    """Split each cell into chunks and replicate each vector to every tile (pair of chunks) that includes its chunk."""
    chunk_counts = scratch.stage(
        cell_vectors.groupBy("cell").agg(
            F.ceil(F.count("*") / tile_vectors).alias("parts")
        )
    )
    chunked = cell_vectors.join(chunk_counts, "cell").withColumn(
        "part", F.pmod("node", "parts")
    )
    replicated = chunked.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    return replicated.withColumns(
        {"row": F.least("part", "other"), "column": F.greatest("part", "other")}
    )


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _normalize_vectors(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize vectors. Pre-scaling by a power of two is exact and avoids overflow or underflow when squaring."""
    vectors = _to_matrix(list_array)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _project(vectors: np.ndarray, lines: int, *seed: int) -> np.ndarray:
    return vectors @ np.random.default_rng(seed).standard_normal(
        (vectors.shape[1], lines)
    )


def _compute_sign_hashes(
    vectors: pa.Array, bit_counts: pa.Array, params: LSHParams
) -> pa.Array:
    shapes = np.column_stack([pc.list_value_length(vectors), bit_counts])
    codes = np.empty(len(vectors), object)
    for dimensions, num_bits in np.unique(shapes, axis=0).tolist():
        indices = np.flatnonzero((shapes == (dimensions, num_bits)).all(axis=1))
        project = partial(
            _project, _normalize_vectors(vectors.take(indices)), num_bits, params.seed
        )
        table_codes = [
            (project(i + 1) > 0) @ (1 << np.arange(num_bits))
            for i in range(params.splits(num_bits))
        ]
        for vector_idx, vector_codes in zip(indices, np.column_stack(table_codes)):
            codes[vector_idx] = vector_codes
    return pa.array(codes, pa.list_(pa.int64()))


def _find_tile_edges(tile: pa.Table, params: LSHParams) -> pa.Table:
    """Count collisions and verify candidate pairs between a tile's two chunks, or within one for a diagonal tile."""
    nodes, copies, chunk_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "part")
    )
    vectors = _normalize_vectors(tile["vector"])
    previous_codes = _to_matrix(tile["codes"])
    queries, targets = (
        np.flatnonzero(chunk_ids == tile[side][0].as_py()) for side in ("row", "column")
    )
    projections = _project(vectors, NUM_PROJECTIONS, params.seed, 0).T
    ranks, starts, widths = _compute_query_windows(
        projections[:, queries], projections[:, targets], params.half_window
    )
    roots = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    min_collisions = params.least_collisions
    for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(offset, offset + _QUERY_BATCH_SIZE)
        collisions = np.zeros((len(queries[batch]), len(targets)), np.uint8)
        for rank, start, width in zip(
            ranks, starts[:, batch, None], widths[:, batch, None]
        ):
            # Unsigned subtraction wraps around for ranks before the window start, so one comparison checks both bounds.
            collisions += rank - start < width
        is_candidate = collisions >= min_collisions
        # Pairs within the same chunk appear in both orders; count each only once.
        is_candidate &= (chunk_ids[queries[batch], None] != chunk_ids[targets]) | (
            queries[batch, None] < targets
        )
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        left = queries[batch][row_mask]
        right = targets[column_mask]
        is_match = is_candidate[np.ix_(row_mask, column_mask)] & (
            vectors[left] @ vectors[right].T >= params.threshold
        )
        for code in previous_codes.T:
            is_match &= code[left, None] != code[right]
        n_links[left] += is_match @ copies[right]
        n_links[right] += copies[left] @ is_match
        row_indices, column_indices = np.nonzero(is_match)
        roots = union_components(roots, left[row_indices], right[column_indices])
    return pa.table({"node": nodes, "root": nodes[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def _compute_query_windows(
    queries: np.ndarray, targets: np.ndarray, half_width: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return, per projection, each target's rank and the start rank and size of each query's window."""
    dtype = np.min_scalar_type(2 * targets.shape[1])
    order = np.argsort(targets, axis=1)
    projections = list(zip(np.take_along_axis(targets, order, axis=1), queries))
    starts = np.array(
        [
            np.searchsorted(values, centres - half_width, "left")
            for values, centres in projections
        ],
        dtype,
    )
    ends = np.array(
        [
            np.searchsorted(values, centres + half_width, "right")
            for values, centres in projections
        ],
        dtype,
    )
    return np.argsort(order, axis=1).astype(dtype), starts, ends - starts
