"""Column profiling. Each profile covers all its columns in one scan and returns a small DataFrame."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.names import named, quoted
from patronage.operators.columns import (
    restore_column_names,
    unpivot_columns,
    union_by_name,
)
from patronage.operators.quantiles import QUARTILES, summarize
from patronage.sources.workspace import create_small_table

# A HyperLogLog sketch with 2^14 registers estimates distinct counts with a standard error below 1%.
_SKETCH_BITS = 14
# A single task merges all partial sketches, so very large tables are coalesced into fewer, longer scan tasks.
MAX_SKETCHING_TASKS = 10_000


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``row_count``, ``null_count`` and ``null_share`` per column. ``null_share`` is null for empty input."""
    count_exprs = ", ".join(f"count({quoted(name)})" for name in columns)
    totals = df.selectExpr(
        "count(*) AS row_count",
        f"CAST(array({count_exprs}) AS array<bigint>) AS filled",
    )
    column_counts = totals.selectExpr(
        "posexplode(filled) AS (column_no, filled)", "row_count"
    )
    return restore_column_names(column_counts, columns).selectExpr(
        "column_name",
        "row_count",
        "row_count - filled AS null_count",
        "try_divide(row_count - filled, row_count) AS null_share",
    )


def column_overview(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, and exact row, null, non-null and distinct counts."""

    def profile_columns_of_type(data_type: str) -> DataFrame:
        names = [name for name, column_type in df.dtypes if column_type == data_type]
        frequencies = (
            unpivot_columns(df, names, data_type).groupBy("column_no", "value").count()
        )
        column_counts = frequencies.groupBy("column_no").agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(count) FILTER (WHERE value IS NULL) AS null_count"),
            F.expr("sum(count) FILTER (WHERE value IS NOT NULL) AS non_null_count"),
            F.count("value").alias("distinct_count"),
        )
        return restore_column_names(column_counts, names)

    # Group columns by data type, because comparing numbers as strings is slow. Each column is still read only once.
    counts = union_by_name(
        map(profile_columns_of_type, sorted({data_type for _, data_type in df.dtypes}))
    )
    column_metadata = create_small_table(
        df.sparkSession,
        [
            (name, column_no, data_type)
            for column_no, (name, data_type) in enumerate(df.dtypes, 1)
        ],
        "column_name string, column_no int, data_type string",
    )
    return column_metadata.join(counts, "column_name", "left").fillna(0)


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Return each column's exact ``non_null_count`` and a ``distinct_estimate``, shuffling only fixed-size sketches."""

    def build_counts_struct(name: str) -> Column:
        sketch = F.hll_sketch_agg(
            F.when(named(name).isNotNull(), F.xxhash64(named(name))), _SKETCH_BITS
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(named(name)).alias("non_null_count"),
            F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )

    aggregated = df.coalesce(MAX_SKETCHING_TASKS).agg(
        F.array(*map(build_counts_struct, df.columns)).alias("counts")
    )
    return aggregated.select(F.inline("counts"))


def describe_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min, max and exact quartiles, ignoring nulls."""
    rows = [
        (
            name,
            stats.count,
            stats.mean,
            stats.sample_deviation,
            stats.minimum,
            *stats.quantiles.values(),
            stats.maximum,
        )
        for name, stats in summarize(df, columns, list(QUARTILES.values())).items()
    ]
    stats_schema = ", ".join(
        f"{name} double"
        for name in ("mean", "std", "min_value", *QUARTILES, "max_value")
    )
    return create_small_table(
        df.sparkSession, rows, f"column_name string, value_count bigint, {stats_schema}"
    )


def describe_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count, distinct count and mode, breaking ties by the smallest value."""
    frequencies = (
        unpivot_columns(df, columns, "string")
        .filter("value IS NOT NULL")
        .groupBy("column_no", "value")
        .count()
    )
    # Add a zero-count row per column so that all-null columns still appear in the result.
    placeholders = create_small_table(
        df.sparkSession,
        [(column_no, 0) for column_no in range(len(columns))],
        "column_no int, count bigint",
    )
    column_stats = (
        frequencies.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("value_count"),
            F.count("value").alias("distinct_count"),
            F.min(F.struct(-F.col("count"), "value"))["value"].alias("top_value"),
            F.nullifzero(F.max("count")).alias("top_count"),
        )
    )
    return restore_column_names(column_stats, columns)


def value_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return value counts per column, including nulls, with each value's share of all rows and of non-null rows."""
    counts = (
        unpivot_columns(df, columns, "string")
        .groupBy("column_no", "value")
        .agg(F.count("*").alias("row_count"))
    )
    non_null_count = F.when(F.col("value").isNotNull(), F.col("row_count"))
    totals = counts.groupBy("column_no").agg(
        F.sum("row_count").alias("rows"), F.sum(non_null_count).alias("values")
    )
    return restore_column_names(
        counts.join(F.broadcast(totals), "column_no"), columns
    ).select(
        "column_name",
        "value",
        "row_count",
        (F.col("row_count") / F.col("rows")).alias("share_of_rows"),
        (non_null_count / F.col("values")).alias("share_of_values"),
    )


def stack_dimensions(
    df: DataFrame, dimensions: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Unpivot the dimension columns into ``dimension`` and ``dimension_value``, dropping null values."""
    dimension_map = F.create_map(
        *(
            expr
            for name in dimensions
            for expr in (F.lit(name), named(name).cast("string"))
        )
    )
    unpivoted = df.select(
        F.explode(dimension_map).alias("dimension", "dimension_value"), *keep
    )
    return unpivoted.filter("dimension_value IS NOT NULL")
