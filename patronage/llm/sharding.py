"""Shard data along a Hilbert curve so that filters on any of several metadata columns can skip most files."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import and_
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.names import named
from patronage.llm.rows import unique_column_names, with_offsets
from patronage.session import concurrent_map
from patronage.sources.workspace import materialize

BITS_PER_DIMENSION = 8

# Limits the size of the broadcast table of shard start offsets.
MAX_SHARDS = 1_000_000


def with_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    ties: Sequence[Column | str] = ("doc_id",),
    balance: Column | Literal["rows"] = "rows",
    bits: int = BITS_PER_DIMENSION,
) -> DataFrame:
    """Add ``curve`` (Hilbert index), ``shard`` (zero-based) and ``slot`` (contiguous zero-based position in the shard).

    Each dimension can be any orderable type and is bucketed by exact quantiles into ``2 ** bits`` cells, nulls first.
    Rows are sorted by Hilbert index, then by ``ties``, and split into contiguous shards. By default, shard sizes differ
    by at most one row. If ``balance`` is a weight column (nulls count as 0), shard weights differ by less than twice
    the largest row weight. Tied or duplicate rows may span a shard boundary. If there are fewer rows than shards, some
    shards are empty.
    """
    if not 0 < num_shards <= MAX_SHARDS or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            f"choose 1 to {MAX_SHARDS:,} shards, and 1 to 63 bits over all dimensions"
        )
    weight_col, row_index_col, offset_col, start_col = unique_column_names(
        df, "weight", "row", "before", "first"
    )
    weight = F.lit(1) if isinstance(balance, str) else F.coalesce(balance, F.lit(0))
    weighted = materialize(df.withColumn(weight_col, weight.cast("bigint")))
    row_count, total_weight = weighted.agg(F.count("*"), F.sum(weight_col)).first()
    cells = concurrent_map(
        df.sparkSession,
        partial(_quantize_dimension, weighted, row_count, bits),
        dimensions,
    )

    def compute_curve_index(*coordinates: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(
                np.array([axis.to_numpy() for axis in coordinates], np.int64), bits
            )
        )

    indexed = weighted.withColumn(
        "curve", F.arrow_udf(compute_curve_index, "bigint")(*cells.values())
    )
    ordered = with_offsets(
        indexed,
        ["curve", *ties],
        {row_index_col: F.lit(1), offset_col: F.col(weight_col)},
    )
    shard_id = F.expr(
        f"CAST({offset_col} AS decimal(19, 0)) * {num_shards} div {total_weight or 1}"
    )
    sharded = materialize(
        ordered.withColumn(
            "shard", F.least(shard_id, F.lit(num_shards - 1)).cast("int")
        )
    )
    shard_starts = sharded.groupBy("shard").agg(F.min(row_index_col).alias(start_col))
    joined = sharded.join(F.broadcast(shard_starts), "shard").select(
        *map(named, sharded.columns), start_col
    )
    return joined.withColumn("slot", F.col(row_index_col) - F.col(start_col)).drop(
        weight_col, row_index_col, offset_col, start_col
    )


def write_shards(sharded: DataFrame, dimensions: Sequence[str], path: str) -> None:
    """Write one Parquet file per shard, sorted by slot, plus a manifest of per-shard min/max values for each dimension.

    ``path`` must be a new location. Each shard is written by a single task, so the shard count controls file size.
    """
    by_shard = sharded.repartition("shard").sortWithinPartitions("shard", "slot")
    by_shard.write.partitionBy("shard").parquet(f"{path}/shards")
    bounds = [
        F.struct(*(agg_func(named(name)).alias(name) for name in dimensions))
        for agg_func in (F.min, F.max)
    ]
    manifest = sharded.groupBy("shard").agg(
        F.count("*").alias("rows"), bounds[0].alias("low"), bounds[1].alias("high")
    )
    manifest.write.parquet(f"{path}/manifest")


def read_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple]
) -> DataFrame:
    """Read rows whose dimensions fall in the inclusive ``(low, high)`` ranges, using the manifest to prune shards."""
    overlaps = [
        (F.col("low")[name] <= high) & (F.col("high")[name] >= low)
        for name, (low, high) in ranges.items()
    ]
    manifest = spark.read.parquet(f"{path}/manifest").filter(
        reduce(and_, overlaps, F.lit(True))
    )
    shard_filter = F.col("shard").isin(
        [row.shard for row in manifest.select("shard").collect()]
    )
    range_filters = [
        named(name).between(low, high) for name, (low, high) in ranges.items()
    ]
    return spark.read.parquet(f"{path}/shards").filter(
        reduce(and_, range_filters, shard_filter)
    )


def hilbert_index(axes: np.ndarray, bits: int) -> np.ndarray:
    """Compute each point's Hilbert index using Skilling's algorithm (2004). ``axes`` has one row per axis."""
    axes = axes.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    # Interleaving the axis bits gives the Gray code of the index.
    index = np.zeros_like(axes[0])
    parity = np.zeros_like(axes[0])
    for level in reversed(range(bits)):
        for axis in axes:
            parity ^= (axis >> level) & 1
            index = (index << 1) | parity
    return index


def _quantize_dimension(
    rows: DataFrame, count: int, bits: int, dimension: str
) -> Column:
    """Build an expression mapping each value to its cell: its midrank among all rows, scaled to ``2 ** bits``."""
    value_counts = rows.groupBy(named(dimension).alias("value")).agg(
        F.count("*").alias("rows")
    )
    ranked = with_offsets(value_counts, ["value"], {"before": F.col("rows")}).dropna()
    cell = F.expr(f"(2 * before + rows) * {1 << bits} div {2 * count or 1}").alias(
        "cell"
    )
    cell_edges = sorted(ranked.groupBy(cell).agg(F.min("value")).collect())
    value = named(dimension)
    data_type = value_counts.schema["value"].dataType

    def binary_search(edges: list[tuple]) -> Column:
        if len(edges) == 1:
            return F.lit(edges[0][0])
        mid = len(edges) // 2
        return F.when(
            value >= F.lit(edges[mid][1]).cast(data_type), binary_search(edges[mid:])
        ).otherwise(binary_search(edges[:mid]))

    return binary_search([(0, None), *cell_edges])
