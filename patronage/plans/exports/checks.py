"""Data quality checks for CSV exports: type inference, key validation and bad line detection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.parsing import parse_integer, parse_number, parse_whole
from patronage.functions.records import field_at, unquote
from patronage.functions.text import trim
from patronage.plans.job import (
    JobResult,
    finalize_job,
    frees_staged_tables,
    write_csv_with_preview,
)
from patronage.session import run_concurrently
from patronage.sources.exports import (
    hidden_exports,
    index_of,
    read_export_lines,
    read_headers,
    typed_rows,
    with_fields,
)
from patronage.sources.schemas import Schema
from patronage.sources.tables import table_path, write_csv
from patronage.sources.workspace import materialize, new_scratch_path

# Normalized names of the columns that must contain integers.
INTEGER_COLUMNS = ("customer_id", "customerid", "churn")
_MAX_FILES_IN_ERROR = 20


class RejectedFileError(ValueError):
    """Raised when a file fails validation during a strict load."""


def _is_invalid_integer(field: Column) -> Column:
    return field.isNotNull() & parse_whole(field).isNull()


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Return the non-null count and the narrowest type that fits all values, per file and column."""
    headers = read_headers(lines).filter("names IS NOT NULL")
    value = F.col("value")
    value_type = (
        F.when(parse_integer(value).isNotNull(), "bigint")
        .when(parse_number(value).isNotNull(), "double")
        .when(value.rlike(r"(?i)\A(true|false)\z"), "boolean")
        .otherwise("string")
    )
    cells = (
        with_fields(lines, headers)
        .filter("is_data AND well_formed")
        .select("file_path", F.posexplode("fields").alias("index", "field"))
        .withColumn("value", unquote(F.col("field")))
        .filter(value != "")
        .select("file_path", "index", value_type.alias("type"))
    )
    # Union the header fields in as rows with a null type, so columns with no values still appear in the aggregate.
    column_names = headers.select(
        "file_path", F.posexplode("written").alias("index", "name")
    )
    type_counts = (
        cells.groupBy("file_path", "index", "type")
        .count()
        .unionByName(column_names, allowMissingColumns=True)
    )
    return type_counts.groupBy(
        "file_path", (F.col("index") + 1).alias("column_no")
    ).agg(
        F.max("name").alias("column_name"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("non_null_count"),
        F.when(F.count("type") == 0, "empty")
        .when(F.count("type") == 1, F.max("type"))
        .when(F.bool_and(F.col("type").isin("bigint", "double")), "double")
        .otherwise("string")
        .alias("inferred_type"),
    )


def validate_files(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Count malformed lines and missing or invalid customer keys per file with a valid header, and add a ``status``."""
    valid_headers = headers.filter("names IS NOT NULL").withColumn(
        "key_index", index_of("customer_id")
    )
    key = field_at("fields", F.col("key_index"))
    is_data = F.col("is_data")
    well_formed = F.col("well_formed")
    has_key_column = F.col("key_index").isNotNull()
    counts = (
        with_fields(lines, valid_headers)
        .groupBy("file_path", "key_index")
        .agg(
            F.count_if(is_data).alias("data_lines"),
            F.count_if(is_data & ~well_formed).alias("malformed_lines"),
            F.count_if(is_data & well_formed & has_key_column & key.isNull()).alias(
                "missing_keys"
            ),
            F.count_if(is_data & well_formed & _is_invalid_integer(key)).alias(
                "bad_keys"
            ),
        )
    )
    status = (
        F.when(~has_key_column, "no_key_column")
        .when(F.col("malformed_lines") > 0, "malformed")
        .when(F.col("bad_keys") > 0, "bad_keys")
        .otherwise("accepted")
    )
    return counts.withColumn("status", status).drop("key_index")


def load_strict(
    spark: SparkSession, exports: str, schema: Schema, name_prefix: str = ""
) -> DataFrame:
    """Load all exports, or raise ``RejectedFileError`` naming the files that are hidden or fail validation."""
    if hidden := hidden_exports(spark, exports, name_prefix)[:_MAX_FILES_IN_ERROR]:
        raise RejectedFileError(
            "cannot load " + ", ".join(f"{path} (hidden name)" for path in hidden)
        )
    lines = read_export_lines(spark, exports, name_prefix)
    headers = read_headers(lines)
    statuses = headers.join(validate_files(lines, headers), "file_path", "left").fillna(
        "bad_header", ["status"]
    )
    if (
        rejected := statuses.filter("status != 'accepted'")
        .orderBy("file_path")
        .take(_MAX_FILES_IN_ERROR)
    ):
        raise RejectedFileError(
            "cannot load "
            + ", ".join(f"{row.file_path} ({row.status})" for row in rejected)
        )
    return typed_rows(lines, headers, schema)


def find_bad_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return each bad line with the first matching ``reason``. Empty data lines are ignored."""
    integer_indices = F.transform(
        "names", lambda name, index: F.when(name.isin(*INTEGER_COLUMNS), index)
    )
    field_count = F.array_size("fields")
    header_width = F.col("header_width")
    reason = (
        F.when(header_width.isNull(), "bad_header")
        .when(~F.col("is_data"), None)
        .when(F.col("fields").isNull(), "quoting")
        .when(field_count > header_width, "too_many_fields")
        .when(field_count < header_width, "too_few_fields")
        .when(
            F.exists(
                "whole", lambda index: _is_invalid_integer(field_at("fields", index))
            ),
            "bad_number",
        )
    )
    return (
        with_fields(
            lines.filter("content != ''"),
            headers.withColumn("whole", F.array_compact(integer_indices)),
        )
        .select(
            "file_path",
            "line_no",
            reason.alias("reason"),
            trim(F.col("content")).alias("content"),
        )
        .filter("reason IS NOT NULL")
    )


@frees_staged_tables
def run_bad_row_audit(spark: SparkSession, exports: str, output: str) -> JobResult:
    """Validate every CSV export line, write bad lines to ``quarantine``, and count good and bad lines per file."""
    lines = read_export_lines(spark, exports)
    bad_lines = materialize(find_bad_lines(lines, read_headers(lines)))
    line_counts = (
        lines.selectExpr("file_path", "int(content != '') AS checked", "0 AS bad")
        .unionByName(bad_lines.selectExpr("file_path", "0 AS checked", "1 AS bad"))
        .groupBy("file_path")
        .agg(
            F.expr("sum(checked - bad) AS good_lines"), F.expr("sum(bad) AS bad_lines")
        )
    )
    quarantine, files = run_concurrently(
        spark,
        lambda: write_csv(bad_lines, f"{output}/quarantine"),
        lambda: write_csv_with_preview(line_counts, f"{output}/line_counts"),
    )
    return finalize_job(
        bad_lines,
        output,
        bad_lines=quarantine.rows,
        files=files,
        hidden_files=hidden_exports(spark, exports),
    )


def bad_row_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``run_bad_row_audit`` and return each quarantined line with its line number and reason."""
    return run_bad_row_audit(
        spark, table_path(data_dir, "export_lines"), new_scratch_path(spark, "audit")
    ).table


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV export from all its values, without sampling."""
    return infer_column_types(
        read_export_lines(spark, table_path(data_dir, "export_lines"))
    )


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether ``load_strict`` would accept each CSV export, and the reason if not."""
    lines = read_export_lines(spark, table_path(data_dir, "export_lines"))
    return validate_files(lines, read_headers(lines))
