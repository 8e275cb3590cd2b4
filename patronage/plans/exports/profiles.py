"""Data profiling for a directory of CSV exports with arbitrary schemas.

All files are exploded into one long-format table of cells, keyed by ``column``: a struct of file path and column
number. This keeps the number of Spark jobs independent of the number of files and columns.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.functions.parsing import parse_integer, parse_number
from patronage.functions.records import field_at
from patronage.operators.correlation import compute_grouped_correlations
from patronage.operators.distributions import box_plots, compute_grouped_histograms
from patronage.operators.keys import top_n_per_key
from patronage.plans.customers import LABEL
from patronage.plans.exports.checks import infer_column_types
from patronage.plans.job import (
    JobResult,
    finalize_job,
    frees_staged_tables,
    write_csv_with_preview,
)
from patronage.session import concurrent_map, run_concurrently
from patronage.sources.exports import (
    hidden_exports,
    index_of,
    read_export_lines,
    read_headers,
    with_fields,
)
from patronage.sources.tables import table_path, write_table
from patronage.sources.workspace import materialize, new_scratch_path, stage_table

HISTOGRAM_BINS = 20
PREVIEW_ROWS = 5

_COLUMN_KEYS = ["file_path", "column_no"]


def _parse_typed_lines(
    lines: DataFrame, headers: DataFrame, column_types: DataFrame
) -> DataFrame:
    """Parse each data line into a ``cells`` array with one entry per column, or null if the line is malformed.

    A cell holds a ``number`` or ``text``, depending on its column's type. Integers are also stored losslessly in ``exact``.
    """
    ordered_types = F.sort_array(
        F.collect_list(F.struct("column_no", "inferred_type"))
    )["inferred_type"]
    typed_headers = headers.join(
        column_types.groupBy("file_path").agg(ordered_types.alias("types")),
        "file_path",
        "left",
    )
    cells = F.transform(
        F.transform(
            "types",
            lambda dtype, index: F.struct(
                dtype.alias("kind"), field_at("fields", index).alias("raw")
            ),
        ),
        lambda cell: F.struct(
            F.when(cell.kind.isin("bigint", "double"), parse_number(cell.raw)).alias(
                "number"
            ),
            F.when(cell.kind == "bigint", parse_integer(cell.raw)).alias("exact"),
            F.when(cell.kind == "string", cell.raw)
            .when(cell.kind == "boolean", F.lower(cell.raw))
            .alias("text"),
        ),
    )
    data_lines = with_fields(
        lines, typed_headers.withColumn("label_index", index_of(LABEL))
    ).filter("is_data")
    return data_lines.select(
        "file_path",
        "line_no",
        "content",
        "label_index",
        F.when(data_lines.well_formed, cells).alias("cells"),
    )


def _file_counts(headers: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    line_counts = parsed_lines.groupBy("file_path").agg(
        F.count("cells").alias("row_count"),
        F.count_if(F.isnull("cells")).alias("malformed_lines"),
    )
    column_counts = headers.select(
        "file_path", F.array_size("names").alias("column_count")
    )
    return column_counts.join(line_counts, "file_path", "left").fillna(
        0, ["row_count", "malformed_lines"]
    )


def _build_column_profiles(
    column_types: DataFrame,
    file_stats: DataFrame,
    cells: DataFrame,
    box_stats: DataFrame,
) -> DataFrame:
    is_constant = F.min("number") == F.max("number")
    numeric_stats = cells.groupBy("column").agg(
        F.when(is_constant, F.min("number")).otherwise(F.avg("number")).alias("mean"),
        F.when(
            F.count("number") > 1,
            F.when(is_constant, 0.0).otherwise(F.stddev("number")),
        ).alias("std"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )
    most_frequent = F.min(
        F.when(
            F.isnotnull("text"),
            F.struct((-F.col("count")).alias("rank"), "text", "count"),
        )
    )
    frequency_stats = (
        cells.groupBy("column", "number", "exact", "text")
        .count()
        .groupBy("column")
        .agg(F.count("*").alias("distinct_count"), most_frequent.alias("top"))
    )
    profiles = column_types.join(file_stats, "file_path").withColumn(
        "column", F.struct(*_COLUMN_KEYS)
    )
    for stats in (numeric_stats, frequency_stats, box_stats):
        profiles = profiles.join(stats, "column", "left")
    return profiles.selectExpr(
        *(*_COLUMN_KEYS, "column_name", "inferred_type", "row_count"),
        "row_count - non_null_count AS null_count",
        "coalesce(distinct_count, 0) AS distinct_count",
        *("mean", "std", "min_value", "q1", "median", "q3", "max_value"),
        "top.text AS top_value",
        "top.count AS top_count",
    )


def _compute_correlations(valid_rows: DataFrame) -> DataFrame:
    correlations = compute_grouped_correlations(
        valid_rows.withColumn("numbers", F.col("cells.number")),
        "numbers",
        by="file_path",
    )
    return correlations.selectExpr(
        "file_path",
        "a + 1 AS column_no_a",
        "b + 1 AS column_no_b",
        "pair_count",
        "correlation",
    )


def _churn_class_distribution(valid_rows: DataFrame) -> DataFrame:
    label_cell = F.get("cells", "label_index")
    label = F.coalesce(
        label_cell.text,
        label_cell.exact.cast("string"),
        label_cell.number.cast("string"),
    ).alias(LABEL)
    counts = (
        valid_rows.filter("label_index IS NOT NULL")
        .groupBy("file_path", label)
        .agg(F.count("*").alias("row_count"))
    )
    return counts.withColumn(
        "share",
        F.col("row_count") / F.sum("row_count").over(Window.partitionBy("file_path")),
    )


@frees_staged_tables
def run_csv_profile(spark: SparkSession, exports: str, output: str) -> JobResult:
    """Profile every column of every CSV file under a directory, without sampling, and write the result to ``profile``.

    Numeric columns also get ``histograms``, ``box_plots`` and ``correlations``. The report lists each file's shape,
    malformed line count, first five rows and, if it has a churn column, class distribution. Malformed lines are
    excluded from all other statistics.
    """
    lines = read_export_lines(spark, exports)
    headers = read_headers(lines)
    column_types = stage_table(infer_column_types(lines))
    parsed_lines = stage_table(_parse_typed_lines(lines, headers, column_types))
    valid_rows = parsed_lines.filter("cells IS NOT NULL")
    file_stats = _file_counts(headers, parsed_lines)
    cells = (
        valid_rows.select("file_path", F.posexplode("cells").alias("index", "cell"))
        .select(
            F.struct("file_path", (F.col("index") + 1).alias("column_no")).alias(
                "column"
            ),
            "cell.*",
        )
        .filter("number IS NOT NULL OR text IS NOT NULL")
    )
    box_stats, histograms = run_concurrently(
        spark,
        lambda: materialize(box_plots(cells, "number", by="column")),
        lambda: compute_grouped_histograms(cells, "number", "column", HISTOGRAM_BINS),
    )
    tables = {
        "profile": _build_column_profiles(column_types, file_stats, cells, box_stats),
        "histograms": histograms.select("column.*", "*").drop("column"),
        "box_plots": box_stats.select("column.*", "*").drop("column"),
        "correlations": _compute_correlations(valid_rows),
    }
    first_rows = top_n_per_key(
        valid_rows.select("file_path", "line_no", "content"),
        ["file_path"],
        ["line_no"],
        PREVIEW_ROWS,
    )
    csv_reports = {
        "files": file_stats,
        "first_rows": first_rows.drop("_place"),
        "churn_classes": _churn_class_distribution(valid_rows),
    }
    written, previews = run_concurrently(
        spark,
        lambda: concurrent_map(
            spark, lambda name: write_table(tables[name], f"{output}/{name}"), tables
        ),
        lambda: concurrent_map(
            spark,
            lambda name: write_csv_with_preview(csv_reports[name], f"{output}/{name}"),
            csv_reports,
        ),
    )
    shapes = {name: table.shape for name, table in written.items()}
    return finalize_job(
        written["profile"].table,
        output,
        **shapes,
        **previews,
        hidden_files=hidden_exports(spark, exports),
    )


def csv_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``run_csv_profile`` and return each export column's type, null count, distinct count and statistics."""
    return run_csv_profile(
        spark, table_path(data_dir, "export_lines"), new_scratch_path(spark, "profile")
    ).table
