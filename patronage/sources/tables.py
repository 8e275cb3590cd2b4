"""Batch readers and writers for Parquet and CSV tables."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.operators.columns import (
    coerce_columns,
    normalize_names,
    rename_aliases,
    require_columns,
)
from patronage.operators.ordering import with_row_number
from patronage.session import WIDE_TABLE_SETTINGS, unless_set
from patronage.sources.files import (
    escape_glob,
    exists,
    has_extension,
    has_non_spark_files,
    replacement,
)
from patronage.sources.schemas import ALIASES, TABLES, Schema

BYTE_ORDER_MARK = "\ufeff"
MULTI_LINE_SETTING = "spark.patronage.csvMultiLine"

# Multiline CSV files cannot be split across tasks, so cap the size of each file.
ROWS_PER_CSV_FILE = 1_000_000

# RFC 4180 quoting. Spark's defaults escape with backslash and NUL, trim values and truncate timestamps to milliseconds.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_WRITE_OPTIONS = {
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "maxRecordsPerFile": ROWS_PER_CSV_FILE,
}
_OUTPUT_LINE_SEPARATOR = "\n"

# Matches a line whose last field has an unclosed quote.
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)


class UnclosedQuoteError(ValueError):
    """Raised when a CSV file has an unclosed quote that would merge subsequent rows into one field."""


@dataclass(frozen=True)
class WriteResult:
    """The result of a write: a DataFrame that reads the output, and its row count."""

    table: DataFrame
    rows: int

    @property
    def shape(self) -> dict[str, int]:
        """Row and column counts for reporting."""
        return {"rows": self.rows, "columns": len(self.table.columns)}


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the named table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a CRM table from ``<name>.parquet`` in ``data_dir``, falling back to ``<name>.csv``."""
    required_columns = ["row_no"] if "row_no" in TABLES[name] else []
    return read_table(
        spark, table_path(data_dir, name), TABLES[name], required=required_columns
    )


def read_table(
    spark: SparkSession, path: str, schema: Schema, required: Collection[str] = ()
) -> DataFrame:
    """Read a Parquet table, or CSV files with a header, and conform the result to ``schema``.

    A missing ``required`` column raises an error, except for ``row_no`` (the row's position in its export), which is
    generated in file order. Falls back to ``x.csv`` if ``x.parquet`` does not exist.
    """
    if path.endswith(".parquet") and not exists(spark, path):
        csv_path = f"{path.removesuffix('.parquet')}.csv"
        path = csv_path if exists(spark, csv_path) else path
    raw_df = (
        read_csv(spark, path)
        if has_extension(spark, path, ".csv")
        else spark.read.parquet(path)
    )
    if "row_no" in required and "row_no" not in normalize_names(raw_df).columns:
        raw_df = _with_row_numbers(raw_df)
    conformed_df = conform_to_schema(raw_df, schema)
    require_columns(conformed_df, required, path)
    return conformed_df


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Normalize column names and cast to the declared types. Unparseable values, NaN and infinity become null."""
    return coerce_columns(rename_aliases(normalize_names(df), ALIASES), schema)


def _with_row_numbers(df: DataFrame) -> DataFrame:
    sort_key = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    return with_row_number(
        df.withColumn("_place", sort_key), ["_place"], "row_no"
    ).drop("_place")


def read_csv(
    spark: SparkSession,
    path: str,
    infer_types: bool = False,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read CSV files with a common header. Columns are strings unless ``infer_types`` infers types from all rows.

    By default each line is a record, so large files are split across tasks. With ``multi_line``, which defaults to the
    session's ``csvMultiLine`` setting, quoted values may contain line breaks and each file is read by a single task.
    In both modes, a validation scan rejects files with an unclosed quote.
    """
    if multi_line is None:
        multi_line = spark.conf.get(MULTI_LINE_SETTING, "false").lower() == "true"
    quoted_df = (
        spark.read.text(path)
        .filter(F.col("value").contains('"'))
        .select("_metadata.file_path", "value")
    )
    if multi_line:
        quote_counts = quoted_df.groupBy("file_path").agg(
            F.sum(F.regexp_count("value", F.lit('"'))).alias("quotes")
        )
        malformed_df = quote_counts.filter("quotes % 2 = 1")
        reason = "a quote is never closed"
    else:
        malformed_df = quoted_df.filter(F.col("value").rlike(_UNCLOSED_QUOTE_PATTERN))
        reason = f"a line ends inside quotes; set {MULTI_LINE_SETTING} if values are meant to span lines"
    if malformed_row := malformed_df.first():
        raise UnclosedQuoteError(f"in {malformed_row.file_path}, {reason}")
    reader = spark.read.options(**_CSV_DIALECT)
    return reader.csv(
        path, multiLine=multi_line, inferSchema=infer_types, enforceSchema=False
    )


def write_csv(df: DataFrame, path: str, byte_order_mark: bool = False) -> WriteResult:
    """Write ``df`` as UTF-8 CSV with a header, replacing existing output. Nulls and empty strings become empty fields.

    Spreadsheets need the byte-order mark to recognize UTF-8.
    """
    first_column, *other_columns = df.columns
    output_df = (
        df.toDF(BYTE_ORDER_MARK + first_column, *other_columns)
        if byte_order_mark
        else df
    )
    row_count = _write(
        output_df,
        path,
        "csv",
        **_CSV_DIALECT,
        **_CSV_WRITE_OPTIONS,
        lineSep=_OUTPUT_LINE_SEPARATOR,
    )
    return WriteResult(read_written_csv(df.sparkSession, path, df.schema), row_count)


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read ``write_csv`` output, which needs no quote validation. Without a schema, all columns are strings."""
    # An explicit line separator preserves carriage returns inside values.
    return spark.read.options(
        **_CSV_DIALECT, multiLine=True, lineSep=_OUTPUT_LINE_SEPARATOR
    ).csv(escape_glob(path), schema)


def write_table(df: DataFrame, path: str) -> WriteResult:
    """Write ``df`` as Parquet, replacing existing output."""
    row_count = _write(df, path, "parquet")
    return WriteResult(
        df.sparkSession.read.schema(df.schema).parquet(escape_glob(path)), row_count
    )


def _write(df: DataFrame, path: str, file_format: str, **options: object) -> int:
    """Write ``df`` and return its row count in a single pass. Fail if the path contains non-Spark files."""
    if has_non_spark_files(df.sparkSession, path):
        raise FileExistsError(
            f"{path} holds files that are not an earlier output; choose another location"
        )
    observation = Observation()
    with replacement(df.sparkSession, path) as target, unless_set(
        df.sparkSession, WIDE_TABLE_SETTINGS
    ):
        df.observe(observation, F.count("*").alias("rows")).write.save(
            target, file_format, "append", **options
        )
    return observation.get["rows"]
