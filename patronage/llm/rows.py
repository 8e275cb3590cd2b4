"""Schema-agnostic helpers for adding columns, computing row offsets and replicating rows."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.names import named
from patronage.sources.workspace import materialize


def unique_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with existing columns."""
    prefix = "_"
    while any(name.startswith(prefix) for name in df.columns):
        prefix += "_"
    return [prefix + name for name in base_names]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlining it in a lambda would evaluate it for each element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Compute a struct once per row and add its fields as columns."""
    (struct_col,) = unique_column_names(df, "record")
    df = df.withColumn(struct_col, struct_expr)
    return df.withColumns(
        {name: F.col(struct_col)[name] for name in df.schema[struct_col].dataType.names}
    ).drop(struct_col)


def with_offsets(
    df: DataFrame,
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum column for each entry in ``amounts``, with rows sorted by ``order``.

    The sums restart for each group defined by the ``within`` columns. Each task processes only one range partition,
    regardless of group size or the number of tied rows.
    """
    tiebreaker_col, partition_col, *base_cols = unique_column_names(
        df, "tie", "part", *(f"before_{name}" for name in amounts)
    )
    indexed = materialize(
        df.withColumn(tiebreaker_col, F.monotonically_increasing_id())
    )
    partition_key = F.struct(
        F.struct(F.lit(0), *map(named, within)).alias("group"),
        F.spark_partition_id().alias("slice"),
    )
    # Range boundaries are sampled, so materialize the partitions before anything depends on them.
    partitioned = materialize(
        indexed.repartitionByRange(
            *map(named, within), *order, tiebreaker_col
        ).withColumn(partition_col, partition_key)
    )

    def sum_preceding(
        amount: Column, partition_by: Column, *order_by: Column | str
    ) -> Column:
        window = (
            Window.partitionBy(partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(amount).over(window), F.lit(0))

    totals = partitioned.groupBy(partition_col).agg(
        *(
            F.sum(amount).alias(name)
            for name, amount in zip(base_cols, amounts.values())
        )
    )
    group_key = F.col(partition_col).group
    partition_id = F.col(partition_col).slice
    base_offsets = totals.withColumns(
        {
            name: sum_preceding(F.col(name), group_key, partition_id)
            for name in base_cols
        }
    )
    offsets = {
        name: F.col(base_col)
        + sum_preceding(amount, F.col(partition_col), *order, tiebreaker_col)
        for base_col, (name, amount) in zip(base_cols, amounts.items())
    }
    return (
        partitioned.join(base_offsets, partition_col)
        .withColumns(offsets)
        .drop(tiebreaker_col, partition_col, *base_cols)
    )


def replicate_rows(df: DataFrame, key: Column, copy_counts: DataFrame) -> DataFrame:
    """For each ``(key, count)`` in ``copy_counts``, return ``count`` copies of one row with that key.

    All other rows are dropped. Callers can compute the counts on narrow rows, so the text is shuffled only once, here.
    """
    key_col, count_col, copy_col = unique_column_names(df, "key", "copies", "copy")
    positive_counts = copy_counts.toDF(key_col, count_col).filter(F.col(count_col) > 0)
    matched = (
        df.withColumn(key_col, key)
        .dropDuplicates([key_col])
        .join(positive_counts, key_col)
    )
    return matched.withColumn(
        copy_col, F.explode(F.sequence(F.lit(1), count_col))
    ).select(*map(named, df.columns))
