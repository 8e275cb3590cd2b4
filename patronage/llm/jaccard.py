"""Exact Jaccard self-join on word shingles that groups near duplicates without enumerating all similar pairs.

1. Each distinct shingle set (a *node*) is indexed and probed as described in ``segments``.
2. Posting lists shared by two or more nodes are grouped into *cells*, keyed by their smallest probing node.
3. Each cell is split into *tiles* of bounded size, where intersections are computed exactly. A tile emits only a
   spanning forest of its edges. A cell too large for one tile is first compared in a ring of tiles, which connects a
   large near-duplicate group in linear time. All candidate pairs not within that group are then verified in a tile grid.
4. If match counts are requested, the nodes of each group are compared again in tiles that emit per-node counts.

Words, shingles and sets are compared by 64-bit hashes.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.learning.components import connected_components, union_components
from patronage.llm.blocks import PACKETS, Block, Corpus, sum_by_key, build_corpus
from patronage.llm.groups import with_component_minimums
from patronage.llm.rows import replicate_rows
from patronage.llm.segments import Sets, Signatures, build_shingle_sets
from patronage.llm.texts import lengths_to_offsets
from patronage.sources.workspace import ScratchSpace, materialize, scratch_space

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8

# Shingle budget for one side of a tile. Each set has a minimum weight, which also bounds the number of sets.
TILE_SHINGLES = 400_000
_MIN_WEIGHT = 400

# Shingles that occur in more than this many sets of a tile are counted by a matrix product instead of pairwise.
_RARE_SHINGLE_THRESHOLD = 16
_COLUMNS_PER_PRODUCT = 2_048


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its group) for each input row.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``threshold``. A-Z are lowercased,
    and a text of fewer than ``shingle_words`` words forms one shingle. A null text or one without words has no shingles
    and no matches, even with its own duplicates. A null id is never the ``component_id`` of a group with a non-null id.
    ``tile_shingles`` bounds memory per task and does not affect the result.
    """
    with _self_join(docs, threshold, shingle_words, tile_shingles) as join:
        groups = join.grouped_rows({"component_id": F.col("key.doc_id")})
        return materialize(groups.select("key.doc_id", "n_shingles", "component_id"))


def similarity_join(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``near_duplicate_groups`` plus ``n_links``, the exact number of other rows each row directly matches.

    Duplicate texts and rows are counted, and a text without words gets 0. Identical sets are deduplicated before
    comparison. Memory stays bounded, but runtime is quadratic in the number of distinct texts in a group, so prefer
    ``near_duplicate_groups`` when the counts are not needed.
    """
    with _self_join(docs, threshold, shingle_words, tile_shingles) as join:
        with_counts = join.counted_rows({"component_id": F.col("key.doc_id")})
        return materialize(
            with_counts.select("key.doc_id", "n_shingles", "component_id", "n_links")
        )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep one row with the smallest id from each group of ``near_duplicate_groups``, preserving all columns."""
    sort_key = F.struct(F.col("key.doc_id").isNull(), "key")
    with _self_join(docs, threshold, shingle_words, TILE_SHINGLES) as join:
        groups = materialize(
            join.grouped_rows({"first": sort_key}).select("first", "n_shingles")
        )
    n_empty = F.count_if(F.col("n_shingles") == 0)
    return replicate_rows(
        docs, _row_key(), groups.groupBy("first.key").agg(F.greatest(n_empty, F.lit(1)))
    )


def _row_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("digest"))


@contextmanager
def _self_join(
    docs: DataFrame, threshold: float, width: int, tile_shingles: int
) -> Iterator["_SelfJoin"]:
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must lie in (0, 1], and a shingle needs at least one word"
        )
    with scratch_space(docs.sparkSession) as scratch:
        corpus = build_corpus(docs, [_row_key().alias("key")], scratch)
        yield _SelfJoin(
            corpus,
            scratch,
            Fraction(threshold).limit_denominator(10_000),
            width,
            tile_shingles,
        )


class _SelfJoin:
    """Builds an edge set with the same connected components as the corpus's full similarity graph."""

    def __init__(
        self,
        corpus: Corpus,
        scratch: ScratchSpace,
        threshold: Fraction,
        width: int,
        tile_shingles: int,
    ) -> None:
        self._corpus = corpus
        self._scratch = scratch
        self._stage = scratch.stage
        self._threshold = threshold
        self._width = width
        self._tile_shingles = tile_shingles

    def grouped_rows(self, minimums: Mapping[str, Column]) -> DataFrame:
        """Return each row's ``key``, ``n_shingles``, ``node`` and ``block``, with the ``minimums`` of its group."""
        metadata_schema = StructType.fromDDL(
            "n_shingles bigint, node bigint, block bigint"
        )
        schema = StructType([*self._corpus.row_type, *metadata_schema])
        rows = self._stage(
            self._corpus.map(partial(_extract_row_metadata, width=self._width), schema)
        )
        return with_component_minimums(rows, self._links(rows), minimums, self._scratch)

    def counted_rows(self, minimums: Mapping[str, Column]) -> DataFrame:
        """Add ``n_links`` to ``grouped_rows``. Edges never cross groups; each pair is counted in exactly one tile."""
        rows = self._stage(self.grouped_rows({**minimums, "group": F.col("node")}))
        nonempty = rows.filter(F.col("node").isNotNull())
        threshold = self._threshold
        nodes = self._stage(
            nonempty.groupBy("group", "node").agg(
                *_node_location_aggs(), F.count("*").alias("copies")
            )
        )
        sizes = nodes.groupBy("group").agg(
            self._parts_for(F.lit(True)).alias("parts"), F.count("*").alias("nodes")
        )
        assigned = nodes.join(
            self._stage(sizes.filter("nodes > 1")), "group"
        ).withColumn("part", _partition_id("parts"))
        paired = assigned.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        )
        tile_id = F.xxhash64(
            "group", F.least("part", "other"), F.greatest("part", "other")
        ).alias("tile")
        tiles = self._tiles(
            paired.select("block", "node", tile_id, "part", "other", "copies")
        )
        matches = tiles.applyInArrow(
            lambda tile: _count_tile_matches(tile, threshold),
            "node bigint, n_links bigint",
        )
        exact_matches = nodes.select("node", (F.col("copies") - 1).alias("n_links"))
        counts = self._stage(
            matches.union(exact_matches)
            .groupBy("node")
            .agg(F.sum("n_links").alias("n_links"))
        )
        empty = rows.filter(F.col("node").isNull()).withColumn("n_links", F.lit(0))
        return nonempty.join(counts, "node").unionByName(empty)

    def _links(self, rows: DataFrame) -> DataFrame:
        """Return edges that connect similar nodes."""
        members = self._stage(
            self._cells().join(rows.groupBy("node").agg(*_node_location_aggs()), "node")
        )
        sizes = self._stage(
            members.groupBy("cell").agg(self._parts_for(F.lit(True)).alias("parts"))
        )
        # Two partitions fit in one tile. Larger cells pair each partition with the next, forming a ring.
        part = _partition_id("parts")
        is_large = F.col("parts") > 2
        tile_indices = F.when(
            is_large, F.array(part, (part + 1) % F.col("parts"))
        ).otherwise(F.array(F.lit(0)))
        edges = self._verify(
            members.join(sizes, "cell").withColumn("place", F.explode(tile_indices)),
            ["place"],
        )
        large_cells = sizes.filter(is_large)
        if large_cells.isEmpty():
            return edges
        return edges.union(
            self._remaining_links(
                members.join(large_cells.select("cell"), "cell"), edges
            )
        )

    def _cells(self) -> DataFrame:
        """Return ``(cell, node, probes, indexed)``. Every similar pair shares a cell as probing and indexed nodes."""
        kwargs = {"threshold": self._threshold, "width": self._width}
        totals = self._stage(
            sum_by_key(self._corpus.map(partial(_count_signatures, **kwargs), PACKETS))
        )
        schema = "list bigint, probes boolean, nodes array<bigint>"
        entries = self._stage(
            self._corpus.map(partial(_build_index_entries, **kwargs), schema, totals)
        )
        min_node = F.array_min("nodes")
        max_node = F.array_max("nodes")
        list_stats = entries.groupBy("list").agg(
            F.min(F.when(F.col("probes"), min_node)).alias("cell"),
            (F.min(min_node) < F.max(max_node)).alias("shared"),
        )
        list_cells = self._stage(
            list_stats.filter(F.col("shared") & F.col("cell").isNotNull()).select(
                "list", "cell"
            )
        )
        candidates = entries.join(list_cells, "list").select(
            "cell", "probes", F.explode("nodes").alias("node")
        )
        role_aggs = F.bool_or("probes").alias("probes"), F.bool_or(
            ~F.col("probes")
        ).alias("indexed")
        return candidates.groupBy("cell", "node").agg(*role_aggs)

    def _remaining_links(self, members: DataFrame, edges: DataFrame) -> DataFrame:
        """Verify each cell's probing nodes against its indexed nodes, unless both are in its largest component."""
        labelled = members.join(connected_components(edges), "node", "left")
        labelled = self._stage(labelled.withColumn("root", F.coalesce("root", "node")))
        groups = labelled.groupBy("cell", "root").agg(F.sum("weight").alias("weight"))
        largest = self._stage(
            groups.groupBy("cell").agg(
                F.max_by("root", F.struct("weight", "root")).alias("main")
            )
        )
        outside_largest = F.col("root") != F.col("main")
        is_probe = F.col("probes")
        is_indexed = F.col("indexed")
        grids = [
            (is_probe & outside_largest, is_indexed),
            (is_probe & ~outside_largest, is_indexed & outside_largest),
        ]
        sides = F.array(
            *(
                F.struct(left.alias("left"), right.alias("right"))
                for left, right in grids
            )
        )
        nodes = labelled.join(largest, "cell").select(
            "*", F.posexplode(sides).alias("grid", "side")
        )
        nodes = self._stage(
            nodes.select("cell", "grid", "node", "block", "weight", "side.*")
        )
        shapes = nodes.groupBy("cell", "grid").agg(
            self._parts_for(F.col("left")).alias("rows"),
            self._parts_for(F.col("right")).alias("columns"),
        )
        n_rows, n_cols = F.col("rows"), F.col("columns")
        grid_row = F.sequence(
            _partition_id("rows") * n_cols, (_partition_id("rows") + 1) * n_cols - 1
        )
        grid_col = F.sequence(_partition_id("columns"), n_rows * n_cols - 1, n_cols)
        tile_indices = F.array_union(
            F.when(F.col("left"), grid_row).otherwise(F.array()),
            F.when(F.col("right"), grid_col).otherwise(F.array()),
        )
        tiled = nodes.join(self._stage(shapes.dropna()), ["cell", "grid"]).withColumn(
            "place", F.explode(tile_indices)
        )
        return self._verify(tiled, ["grid", "place"])

    def _parts_for(self, condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("weight"))) / self._tile_shingles)

    def _verify(self, tiled: DataFrame, tile_key_cols: Sequence[str]) -> DataFrame:
        """Return edges that connect the similar sets within each tile."""
        tiles = self._tiles(
            tiled.select(
                "block", "node", F.xxhash64("cell", *tile_key_cols).alias("tile")
            )
        )
        threshold = self._threshold
        return self._stage(
            tiles.applyInArrow(
                lambda tile: _find_tile_components(tile, threshold),
                "node bigint, root bigint",
            )
        )

    def _tiles(self, requests: DataFrame) -> GroupedData:
        """Look up the ``set`` of each ``node`` in its ``block`` and group by ``tile``, keeping the other columns."""
        schema = StructType(
            [
                *requests.drop("block").schema.toNullable(),
                *StructType.fromDDL("set binary"),
            ]
        )
        return self._corpus.map(
            partial(_attach_shingle_sets, width=self._width), schema, requests
        ).groupBy("tile")


def _node_location_aggs() -> list[Column]:
    """Return per-node aggregations: a ``block`` that contains its set, and its ``weight`` in a tile."""
    return [
        F.min("block").alias("block"),
        F.greatest(F.min("n_shingles"), F.lit(_MIN_WEIGHT)).alias("weight"),
    ]


def _partition_id(n_partitions_col: str) -> Column:
    return F.pmod("node", n_partitions_col)


def _build_block_shingle_sets(block: Block, width: int) -> Sets:
    return build_shingle_sets(block.words(), block.lengths, width)


def _extract_row_metadata(block: Block, width: int) -> pa.Table:
    sets = _build_block_shingle_sets(block, width)
    nodes = pa.array(sets.fingerprints(), mask=sets.sizes == 0)
    block_ids = np.full(len(sets.sizes), block.number)
    return pa.table(
        {
            "key": block.rows["key"],
            "n_shingles": sets.sizes,
            "node": nodes,
            "block": block_ids,
        }
    )


def _count_signatures(block: Block, threshold: Fraction, width: int) -> pa.Table:
    signatures = Signatures(
        _build_block_shingle_sets(block, width).distinct(), threshold
    )
    return block.packets(0, signatures.keys, signatures.tallies())


def _build_index_entries(block: Block, threshold: Fraction, width: int) -> pa.Table:
    """Return the block's indexed nodes and probing nodes as separate rows for each potentially shared posting list."""
    sets = _build_block_shingle_sets(block, width).distinct()
    signatures = Signatures(sets, threshold)
    list_ids, set_ids, is_probe = signatures.entries(
        block.answer(0) if len(sets.sizes) else signatures.tallies()
    )
    order = np.lexsort((is_probe, list_ids))
    list_ids = list_ids[order].view(np.int64)
    is_probe = is_probe[order]
    is_first = np.ones(len(list_ids), bool)
    is_first[1:] = (list_ids[1:] != list_ids[:-1]) | (is_probe[1:] != is_probe[:-1])
    offsets = np.append(np.flatnonzero(is_first), len(list_ids))
    nodes = pa.ListArray.from_arrays(offsets, sets.fingerprints()[set_ids[order]])
    return pa.table(
        {"list": list_ids[is_first], "probes": is_probe[is_first], "nodes": nodes}
    )


def _attach_shingle_sets(block: Block, width: int) -> pa.Table:
    requests, serialized = block.answers, []
    if len(requests):
        sets = _build_block_shingle_sets(block, width).distinct()
        offsets = lengths_to_offsets(sets.sizes)
        ids = np.searchsorted(sets.fingerprints(), requests["node"].to_numpy())
        serialized = [sets.elements[offsets[i] : offsets[i + 1]].tobytes() for i in ids]
    return requests.drop_columns("block").append_column(
        "set", pa.array(serialized, pa.binary())
    )


def _find_tile_components(tile: pa.Table, threshold: Fraction) -> pa.Table:
    nodes = tile["node"].to_numpy()
    roots = nodes[
        union_components(
            np.arange(len(nodes)),
            *np.nonzero(_compute_similarity_mask(tile, threshold)),
        )
    ]
    return pa.table({"node": nodes[roots != nodes], "root": roots[roots != nodes]})


def _count_tile_matches(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Count each node's matching rows in ``other``, the partition it is paired with in this tile."""
    nodes, part, other_part, row_counts = (
        tile[name].to_numpy() for name in ("node", "part", "other", "copies")
    )
    is_match = _compute_similarity_mask(tile, threshold) & (other_part[:, None] == part)
    n_links = is_match @ row_counts + row_counts @ is_match
    return pa.table({"node": nodes, "n_links": n_links}).filter(n_links > 0)


def _compute_similarity_mask(tile: pa.Table, threshold: Fraction) -> np.ndarray:
    """Return a strictly upper triangular boolean matrix marking the tile's similar pairs."""
    serialized = tile["set"].to_pylist()
    sets = Sets(
        np.frombuffer(b"".join(serialized), np.uint64),
        np.array([len(buffer) // 8 for buffer in serialized]),
    )
    overlap = _compute_intersection_sizes(sets)
    is_match = (
        overlap * threshold.denominator
        >= (np.add.outer(sets.sizes, sets.sizes) - overlap) * threshold.numerator
    )
    return np.triu(is_match, 1)


def _compute_intersection_sizes(sets: Sets) -> np.ndarray:
    """Return a matrix with the pairwise intersection sizes above its diagonal."""
    n_sets = len(sets.sizes)
    order = np.argsort(sets.elements, kind="stable")
    elements = sets.elements[order]
    set_ids = np.repeat(np.arange(n_sets), sets.sizes)[order]
    freqs = np.diff(
        np.flatnonzero(np.concatenate([[True], elements[1:] != elements[:-1], [True]]))
    )
    overlap = np.zeros((n_sets, n_sets), np.int64)

    is_rare = np.repeat((freqs > 1) & (freqs <= _RARE_SHINGLE_THRESHOLD), freqs)
    rare_elements = elements[is_rare]
    rare_set_ids = set_ids[is_rare]
    for lag in range(1, min(_RARE_SHINGLE_THRESHOLD, n_sets)):
        indices = np.flatnonzero(rare_elements[lag:] == rare_elements[:-lag])
        np.add.at(
            overlap.reshape(-1),
            rare_set_ids[indices] * n_sets + rare_set_ids[indices + lag],
            1,
        )

    common_freqs = freqs[freqs > _RARE_SHINGLE_THRESHOLD]
    row_ids = set_ids[np.repeat(freqs > _RARE_SHINGLE_THRESHOLD, freqs)]
    offsets = lengths_to_offsets(common_freqs)
    for start in range(0, len(common_freqs), _COLUMNS_PER_PRODUCT):
        chunk = common_freqs[start : start + _COLUMNS_PER_PRODUCT]
        incidence = np.zeros((n_sets, len(chunk)), np.float32)
        incidence[
            row_ids[offsets[start] : offsets[start + len(chunk)]],
            np.repeat(np.arange(len(chunk)), chunk),
        ] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return overlap
