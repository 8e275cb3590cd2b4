"""Deduplication, null imputation, text normalization, skew correction and outlier capping."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.cleaning import (
    clip_outliers,
    fill_nulls,
    fit_outlier_bounds,
    fit_medians,
    fit_modes,
    fit_skew_corrections,
    reduce_skew,
    normalize_text_columns,
)
from patronage.operators.columns import union_by_name
from patronage.operators.keys import first_and_count_per_key
from patronage.operators.profiling import null_counts
from patronage.plans.churn.training_table import SPARSE_FROM as SPARSE_FOR_CHURN
from patronage.plans.job import JobResult, finalize_job
from patronage.plans.revenue.orders import load_orders
from patronage.plans.segments.clustering_table import (
    SPARSE_NULL_THRESHOLD as SPARSE_FOR_SEGMENTS,
)
from patronage.sources.schemas import CUSTOMERS, USAGE, USAGE_MEASURES
from patronage.sources.tables import load, read_table, table_path, write_table
from patronage.sources.workspace import (
    collect_at_most,
    new_scratch_path,
    create_small_table,
)

MEASURES = list(USAGE_MEASURES)


def _as_doubles(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select("row_no", *(F.col(name).cast("double") for name in columns))


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate usage by customer and month, keeping the first row and the row count for each key."""
    usage = load(spark, data_dir, "fact_usage_monthly")
    return first_and_count_per_key(
        usage, ["customer_id", "usage_month"], "row_no", "report_count"
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in each usage measure with its exact median."""
    usage = _as_doubles(load(spark, data_dir, "fact_usage_monthly"), MEASURES)
    return fill_nulls(usage, fit_medians(usage, MEASURES))


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null event types and channels with each column's mode."""
    columns = ["event_type", "channel"]
    events = load(spark, data_dir, "fact_engagement_events").select(
        "event_id", *columns
    )
    return fill_nulls(events, fit_modes(events, columns))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and title-case company names, account tiers and contract types."""
    columns = ["company_name", "account_tier", "contract_type"]
    return normalize_text_columns(
        load(spark, data_dir, "fact_customers").select("row_no", *columns), columns
    )


def correct_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a log or square root transform to right-skewed usage measures."""
    usage = _as_doubles(load(spark, data_dir, "fact_usage_monthly"), MEASURES)
    return reduce_skew(usage, fit_skew_corrections(usage, MEASURES))


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip order line quantities, prices and revenues to IQR bounds computed from exact quartiles."""
    columns = ["quantity", "unit_price", "revenue_usd"]
    orders = _as_doubles(load_orders(spark, data_dir), columns)
    return clip_outliers(orders, fit_outlier_bounds(orders, columns))


def run_sparse_column_check(
    spark: SparkSession, customers: str, usage: str, output: str
) -> JobResult:
    """Union customers and usage, check columns against the null-rate thresholds, and write those retained for churn.

    A column that exists in only one table is null in the other's rows, which makes most columns too sparse to model.
    """
    tables = [read_table(spark, customers, CUSTOMERS), read_table(spark, usage, USAGE)]
    combined = union_by_name(tables).drop("row_no")
    thresholds = {
        "kept_for_churn": SPARSE_FOR_CHURN,
        "kept_for_segments": SPARSE_FOR_SEGMENTS,
    }
    null_stats = null_counts(combined, combined.columns).withColumns(
        {
            name: (F.col("null_share") < threshold).eqNullSafe(True)
            for name, threshold in thresholds.items()
        }
    )
    rows = collect_at_most(null_stats, len(combined.columns), "columns")
    churn_columns = [row.column_name for row in rows if row.kept_for_churn]
    shape = (
        write_table(combined.select(churn_columns), f"{output}/stack").shape
        if churn_columns
        else None
    )
    return finalize_job(
        create_small_table(spark, rows, null_stats.schema),
        output,
        stack=shape,
        kept_for_churn=churn_columns,
    )


def stacked_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and sparsity check results for each column of the unioned customer and usage tables."""
    input_paths = table_path(data_dir, "fact_customers"), table_path(
        data_dir, "fact_usage_monthly"
    )
    return run_sparse_column_check(
        spark, *input_paths, new_scratch_path(spark, "stack")
    ).table
