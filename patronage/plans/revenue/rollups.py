"""Net revenue rollups by customer, quarter and market."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.arithmetic import total
from patronage.functions.text import format_dollars
from patronage.operators.columns import union_by_name
from patronage.operators.ordering import top_k
from patronage.plans.customers import load_customers
from patronage.plans.dimensions import with_dimension_attributes
from patronage.plans.job import JobResult, finalize_job
from patronage.plans.revenue.billing import (
    DEDUP_KEYS,
    clean_transactions,
    filter_valid_quarters,
    get_valid_transactions,
    load_categorized_transactions,
    revenue_by,
    with_year_and_quarter,
)
from patronage.session import concurrent_map
from patronage.sources.schemas import TRANSACTIONS
from patronage.sources.tables import read_table, table_path, write_csv, write_table
from patronage.sources.workspace import materialize, new_scratch_path

PLANNING_YEARS = (2023, 2024)


def filter_by_label_years(df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Keep rows whose ``fiscal_quarter`` contains any of ``years`` as a substring, so labels like ``FY2023`` match."""
    return df.filter(F.col("fiscal_quarter").rlike("|".join(map(str, years))))


def run_revenue_rollup(
    spark: SparkSession,
    transactions: str,
    output: str,
    years: Sequence[int] = PLANNING_YEARS,
) -> JobResult:
    """Clean the billing export and write net revenue by customer and quarter, by customer, and by quarter.

    Writes ``cleaned_transactions`` as Parquet and each summary as CSV. The result is the union of all summaries,
    identified by ``level``. Coarser levels roll up from the customer-quarter grain, so transactions are aggregated once.
    """
    raw = read_table(spark, transactions, TRANSACTIONS, required=DEDUP_KEYS)
    cleaned = write_table(get_valid_transactions(raw), f"{output}/cleaned_transactions")
    base_rollup = materialize(
        revenue_by(cleaned.table, "customer_id", "fiscal_quarter")
    )
    levels = {
        "customer_quarter": base_rollup,
        "customer": revenue_by(base_rollup, "customer_id"),
        "quarter": revenue_by(base_rollup, "fiscal_quarter"),
        "_".join(["quarter", *map(str, years)]): revenue_by(
            filter_by_label_years(base_rollup, years), "fiscal_quarter"
        ),
    }
    row_counts = concurrent_map(
        spark, lambda level: write_csv(levels[level], f"{output}/{level}").rows, levels
    )
    summaries = union_by_name(
        summary.select(F.lit(level).alias("level"), "*")
        for level, summary in levels.items()
    )
    return finalize_job(
        summaries, output, rows={"cleaned_transactions": cleaned.rows} | row_counts
    )


def revenue_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue by customer and quarter, by customer and by quarter from ``run_revenue_rollup``."""
    return run_revenue_rollup(
        spark,
        table_path(data_dir, "fact_transactions"),
        new_scratch_path(spark, "rollup"),
    ).table


def customer_quarter_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue per customer and quarter label."""
    return revenue_by(
        clean_transactions(spark, data_dir), "customer_id", "fiscal_quarter"
    )


def customer_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue per customer across all quarters."""
    return revenue_by(clean_transactions(spark, data_dir), "customer_id")


def quarter_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue per quarter label. Malformed labels are kept as separate rows, so no revenue is dropped."""
    totals = revenue_by(clean_transactions(spark, data_dir), "fiscal_quarter")
    return with_year_and_quarter(totals).select(
        "fiscal_quarter", "year", "quarter", "revenue_usd"
    )


def quarter_revenue_for_years(
    spark: SparkSession, data_dir: str, years: Sequence[int] = PLANNING_YEARS
) -> DataFrame:
    """Return net revenue for each quarter label that contains any of ``years``."""
    return revenue_by(
        filter_by_label_years(clean_transactions(spark, data_dir), years),
        "fiscal_quarter",
    )


def quarter_trend(
    spark: SparkSession, data_dir: str, years: Sequence[int] = PLANNING_YEARS
) -> DataFrame:
    """Return revenue and paying customer counts for each quarter of the planning years, numbered chronologically."""
    period_columns = ["fiscal_quarter", "year", "quarter"]
    quarters = (
        revenue_by(
            filter_valid_quarters(clean_transactions(spark, data_dir), *years),
            *period_columns,
            "customer_id",
        )
        .groupBy(*period_columns)
        .agg(
            total("revenue_usd").alias("revenue_usd"),
            F.count("*").alias("customer_count"),
        )
    )
    return top_k(quarters, ["year", "quarter"], 4 * len(years), "period_no").select(
        "fiscal_quarter",
        "period_no",
        "revenue_usd",
        "customer_count",
        format_dollars(F.col("revenue_usd")).alias("revenue_text"),
    )


def look_up_quarter(trend: DataFrame, label: str) -> DataFrame:
    """Return the ``quarter_trend`` row for ``label``, or an empty DataFrame if the label is unknown."""
    return trend.filter(F.col("fiscal_quarter") == label)


def revenue_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue and customer counts per quarter, region, industry sector and product category.

    Missing dimension attributes default to ``Unknown``, so the rows sum to total revenue. Transactions are
    pre-aggregated per customer before joining the customer table to avoid skew from hot keys.
    """
    totals = revenue_by(
        load_categorized_transactions(spark, data_dir),
        "customer_id",
        "fiscal_quarter",
        "category",
    )
    customers = load_customers(spark, data_dir, "geo_id", "industry_id")
    enriched = with_dimension_attributes(
        totals.join(customers, "customer_id", "left"), data_dir, "region", "sector"
    )
    return enriched.groupBy("fiscal_quarter", "region", "sector", "category").agg(
        total("revenue_usd").alias("revenue_usd"), F.count("*").alias("customer_count")
    )
