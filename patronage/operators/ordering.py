"""Row numbers, running totals and lags over groups too large for one task.

A window function processes each group in a single task. These operators instead range-partition the ordered rows into
slices, process each slice independently, and then carry a small summary record over from one slice to the next.
"""

from collections import Counter
from collections.abc import Sequence
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from patronage.functions.names import named
from patronage.operators.joins import build_hot_key_filter
from patronage.session import shuffle_partitions
from patronage.sources.workspace import collect_at_most, materialize, create_small_table

Order = Sequence[Column | str]

_SLICE_ID_COL = "_slice"
_ROW_ID_COL = "_row"
_MAX_SLICE_GROUPS = 1_000_000


def _range_partition_with_ids(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition and sort the rows, adding a slice ID and a row ID that is consecutive within each slice.

    Range boundaries are sampled, so the result is materialized to keep the IDs stable for downstream steps.
    """
    id_cols = {
        _SLICE_ID_COL: F.spark_partition_id(),
        _ROW_ID_COL: F.monotonically_increasing_id(),
    }
    return materialize(
        df.repartitionByRange(*order).sortWithinPartitions(*order).withColumns(id_cols)
    )


def with_row_number(
    df: DataFrame,
    order: Order,
    output_col: str,
    group_col: str | None = None,
    group_size_col: str | None = None,
) -> DataFrame:
    """Add consecutive row numbers starting at 1. ``order`` must have no ties.

    Numbering restarts for each value of ``group_col``, which is intended for a few large groups such as class labels.
    If ``group_size_col`` is set, also add the row count of each row's group.
    """
    partitioned = _range_partition_with_ids(
        df, [group_col, *order] if group_col else order
    )
    group_key = F.col(group_col).cast("string") if group_col else F.lit("")
    slice_stats = partitioned.groupBy(_SLICE_ID_COL, group_key).agg(
        F.min(_ROW_ID_COL).alias(_ROW_ID_COL), F.count("*")
    )
    sorted_stats = sorted(
        collect_at_most(slice_stats, _MAX_SLICE_GROUPS, "groups to number"),
        key=itemgetter(_ROW_ID_COL),
    )
    group_sizes, offsets = Counter(), []
    for slice_id, group, first_row_id, row_count in sorted_stats:
        offsets.append((slice_id, group, group_sizes[group] + 1 - first_row_id))
        group_sizes[group] += row_count
    offset_lookup = create_small_table(
        df.sparkSession,
        [
            (slice_id, group, offset, group_sizes[group])
            for slice_id, group, offset in offsets
        ],
        "_into int, _group string, _shift bigint, _size bigint",
    )
    joined = partitioned.join(
        F.broadcast(offset_lookup),
        [F.col(_SLICE_ID_COL) == F.col("_into"), group_key.eqNullSafe(F.col("_group"))],
    )
    new_cols = [
        (F.col(_ROW_ID_COL) + F.col("_shift")).alias(output_col),
        *([F.col("_size").alias(group_size_col)] if group_size_col else []),
    ]
    return joined.select(*map(named, df.columns), *new_cols)


def top_k(df: DataFrame, order: Order, k: int, rank_col: str) -> DataFrame:
    """Return the first ``k`` rows, ranked from 1. ``order`` must have no ties. Each task emits at most ``k`` rows."""
    return (
        df.orderBy(*order)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), "*")
    )


def with_running_total_and_lags(
    df: DataFrame,
    key: str,
    order: Order,
    value_col: str,
    total_col: str,
    lag_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the running total of ``value_col`` per key, and its lags at offsets 1, 2, ... as ``lag_cols``.

    The total includes the current row and ignores nulls. Rows with a null key form their own group. Hot keys are
    range-partitioned; all other keys use a regular window.
    """
    is_hot = build_hot_key_filter(df, key)
    window = Window.partitionBy(key).orderBy(*order)
    if is_hot is None:
        return df.withColumns(
            _running_total_and_lag_columns(window, value_col, total_col, lag_cols)
        )
    non_skewed = df.filter(~is_hot).withColumns(
        _running_total_and_lag_columns(window, value_col, total_col, lag_cols)
    )
    return non_skewed.unionByName(
        _range_partitioned_total_and_lags(
            df.filter(is_hot), key, order, value_col, total_col, lag_cols
        )
    )


def _running_total_and_lag_columns(
    window: WindowSpec, value_col: str, total_col: str, lag_cols: Sequence[str]
) -> dict[str, Column]:
    running_total = F.sum(F.coalesce(value_col, F.lit(0))).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return {total_col: running_total} | {
        name: F.lag(value_col, offset).over(window)
        for offset, name in enumerate(lag_cols, 1)
    }


def _range_partitioned_total_and_lags(
    df: DataFrame,
    key: str,
    order: Order,
    value_col: str,
    total_col: str,
    lag_cols: Sequence[str],
) -> DataFrame:
    partitioned = _range_partition_with_ids(df, [key, *order])
    window = Window.partitionBy(key, _SLICE_ID_COL).orderBy(_ROW_ID_COL)
    window_cols = _running_total_and_lag_columns(
        window, value_col, total_col, lag_cols
    ) | {"_place": F.row_number().over(window)}
    # Partition directly by slice ID: hash partitioning would give some tasks several slices and others none.
    slice_results = partitioned.repartitionById(
        shuffle_partitions(df.sparkSession), F.col(_SLICE_ID_COL)
    ).withColumns(window_cols)

    # Safe to broadcast: one row per hot key and slice, at most the number of slices plus the number of hot keys.
    carryover = _compute_slice_carryover(partitioned, key, value_col, len(lag_cols))
    joined = slice_results.join(
        F.broadcast(carryover),
        F.col(key).eqNullSafe(F.col("_key")) & (F.col(_SLICE_ID_COL) == F.col("_into")),
    )
    lags = {
        name: F.when(F.col("_place") > offset, F.col(name)).otherwise(
            F.get("_recent", offset - F.col("_place"))
        )
        for offset, name in enumerate(lag_cols, 1)
    }
    adjusted = joined.withColumns(
        {total_col: F.col("_before") + F.col(total_col)} | lags
    )
    return adjusted.select(*map(named, df.columns), total_col, *lag_cols)


def _compute_slice_carryover(
    partitioned: DataFrame, key: str, value_col: str, num_lags: int
) -> DataFrame:
    """For each key and slice, return the total and last ``num_lags`` values (latest first) of the preceding slices."""
    slice_stats = partitioned.groupBy(key, _SLICE_ID_COL).agg(
        F.sum(value_col).alias("_total"), F.max(_ROW_ID_COL).alias("_last")
    )
    # Row IDs are unique across slices, so the last rows of each slice can be looked up by ID.
    tail_row_ids = slice_stats.select(
        F.col(key).alias("_key"),
        F.col(_SLICE_ID_COL).alias("_into"),
        "_total",
        F.explode(F.sequence(F.col("_last") - max(num_lags - 1, 0), "_last")).alias(
            _ROW_ID_COL
        ),
    )
    slice_tails = (
        partitioned.join(F.broadcast(tail_row_ids), _ROW_ID_COL)
        .filter(F.col(key).eqNullSafe(F.col("_key")))
        .groupBy("_key", "_into", "_total")
        .agg(
            F.sort_array(F.collect_list(F.struct(_ROW_ID_COL, value_col)), asc=False)[
                value_col
            ].alias("_end")
        )
    )
    window = Window.partitionBy("_key").orderBy("_into")
    preceding_total = F.coalesce(
        F.sum("_total").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    preceding_tails = [
        F.coalesce(F.lag("_end", offset).over(window), F.array())
        for offset in range(1, max(num_lags, 1) + 1)
    ]
    return slice_tails.select(
        "_key",
        "_into",
        preceding_total.alias("_before"),
        F.concat(*preceding_tails).alias("_recent"),
    )
