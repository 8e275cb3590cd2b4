"""Column profiling for the CRM tables."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.names import named
from patronage.operators.columns import numeric_columns, text_columns, union_by_name
from patronage.operators.correlation import correlations
from patronage.operators.profiling import (
    column_overview,
    describe_numeric_columns,
    describe_text_columns,
    estimate_distinct,
    value_shares,
)
from patronage.plans.job import JobResult, finalize_job
from patronage.plans.revenue.orders import load_orders
from patronage.session import concurrent_map, run_concurrently
from patronage.sources.schemas import CUSTOMER_IDENTITY
from patronage.sources.tables import load, write_table
from patronage.sources.workspace import new_scratch_path

MAIN_TABLES = ("fact_customers", "fact_transactions", "transaction_history")
ORDER_MEASURES = (
    "fiscal_year",
    "fiscal_quarter",
    "quantity",
    "unit_price",
    "revenue_usd",
)
PREVIEW_ROWS = 5


def _profile_tables(
    spark: SparkSession, profile_fn: Callable[[str], DataFrame], names: Iterable[str]
) -> DataFrame:
    profiles = concurrent_map(spark, profile_fn, names)
    return union_by_name(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in profiles.items()
    )


def preview(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``num_rows`` rows, ordered by the first column.

    That column is scanned on its own to find a cutoff, so predicate pushdown can skip most row groups in the full read.
    """
    sort_key = named(df.columns[0])
    smallest_keys = (
        df.select(sort_key)
        .filter(sort_key.isNotNull())
        .orderBy(sort_key)
        .take(num_rows)
    )
    candidates = (
        df.filter(sort_key <= smallest_keys[-1][0])
        if len(smallest_keys) == num_rows
        else df
    )
    return candidates.orderBy(sort_key.asc_nulls_last()).limit(num_rows)


def run_table_overview(spark: SparkSession, data_dir: str, output: str) -> JobResult:
    """Write column profiles of the main tables to ``columns``, and include each table's first rows in the report."""
    tables = concurrent_map(
        spark, lambda name: load(spark, data_dir, name), MAIN_TABLES
    )
    overview = _profile_tables(
        spark, lambda name: column_overview(tables[name]), tables
    )
    write_result, first_rows = run_concurrently(
        spark,
        lambda: write_table(overview, f"{output}/columns"),
        lambda: {
            name: [row.asDict() for row in preview(df).collect()]
            for name, df in tables.items()
        },
    )
    return finalize_job(write_result.table, output, first_rows=first_rows)


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and the row, null and exact distinct counts of every column in the main tables."""
    return run_table_overview(
        spark, data_dir, new_scratch_path(spark, "overview")
    ).table


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the numeric columns of the customer and order tables, excluding ids."""

    def describe_table(name: str) -> DataFrame:
        df = (
            load_orders(spark, data_dir)
            if name == "transaction_history"
            else load(spark, data_dir, name)
        )
        measures = [
            column
            for column in numeric_columns(df, exclude=["row_no"])
            if not column.endswith("_id")
        ]
        return describe_numeric_columns(df, measures)

    return _profile_tables(
        spark, describe_table, ["fact_customers", "transaction_history"]
    )


def describe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, distinct count and mode of every string column in the customer, order and event tables."""

    def describe_table(name: str) -> DataFrame:
        df = load(spark, data_dir, name)
        return describe_text_columns(df, text_columns(df))

    return _profile_tables(
        spark,
        describe_table,
        ["fact_customers", "transaction_history", "fact_engagement_events"],
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and proportion of each churn label, event type and channel, with and without nulls."""
    label_counts = value_shares(load(spark, data_dir, "fact_customers"), ["churn"])
    return label_counts.unionByName(
        value_shares(
            load(spark, data_dir, "fact_engagement_events"), ["event_type", "channel"]
        )
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column in the billing export, the largest table."""
    return estimate_distinct(load(spark, data_dir, "fact_transactions"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of all numeric customer measures and the churn label."""
    customers = load(spark, data_dir, "fact_customers")
    return correlations(
        customers, numeric_columns(customers, exclude=CUSTOMER_IDENTITY)
    )


def order_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of the fiscal period, quantity, price and revenue of order lines."""
    return correlations(load_orders(spark, data_dir), ORDER_MEASURES)
