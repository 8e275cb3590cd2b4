"""Order line features, per-customer revenue history and revenue aggregates by sales dimension."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.arithmetic import row_mean, total
from patronage.functions.parsing import parse_timestamp
from patronage.functions.periods import tenure_months
from patronage.functions.revenue import order_revenue_usd
from patronage.operators.bootstrap import bootstrap_sum_intervals
from patronage.operators.columns import existing_columns, require_columns
from patronage.operators.ordering import with_running_total_and_lags, with_row_number
from patronage.operators.profiling import stack_dimensions
from patronage.plans.job import JobResult, finalize_job
from patronage.sources.schemas import ORDERS
from patronage.sources.tables import load, read_table, table_path, write_csv
from patronage.sources.workspace import materialize, new_scratch_path

DIMENSIONS = ("fiscal_year", "customer_segment", "region")
FEATURES = (
    "fiscal_year",
    "fiscal_quarter",
    "month",
    "revenue_usd",
    "prev_revenue_usd",
    "revenue_growth_usd",
    "rolling_revenue_usd",
    "lifetime_value_usd",
    "tenure_months",
)


def with_revenue(orders: DataFrame) -> DataFrame:
    """Add ``revenue_usd`` as quantity times unit price, unless the column already exists."""
    if "revenue_usd" in orders.columns:
        return orders
    require_columns(
        orders, ["quantity", "unit_price"], "an order table without revenue_usd"
    )
    return orders.withColumn("revenue_usd", order_revenue_usd())


def with_parsed_date(orders: DataFrame) -> DataFrame:
    """Parse ``transaction_date`` as a timestamp. Malformed or invalid dates become null."""
    return orders.withColumn(
        "transaction_date", parse_timestamp(F.col("transaction_date"))
    )


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order lines from ``data_dir``, including ``revenue_usd``."""
    return with_revenue(load(spark, data_dir, "transaction_history"))


def _date_sort_order() -> list[Column]:
    return [F.asc_nulls_last("transaction_date"), F.asc("row_no")]


def _customer_date_sort_order() -> list[Column]:
    return [F.asc_nulls_last("customer_id"), *_date_sort_order()]


def with_order_features(orders: DataFrame) -> DataFrame:
    """Add calendar fields, tenure, and each customer's previous revenue, growth, rolling mean and lifetime value.

    The rolling mean covers a customer's last three orders. Per-customer features are null when ``customer_id`` is null.
    """
    parsed = with_parsed_date(with_revenue(orders))
    history = with_running_total_and_lags(
        parsed,
        "customer_id",
        _date_sort_order(),
        "revenue_usd",
        "_running",
        ["_back1", "_back2"],
    )
    date = F.col("transaction_date")
    revenue = F.col("revenue_usd")
    prev_revenue = F.col("_back1")
    customer_features = {
        "prev_revenue_usd": prev_revenue,
        "revenue_growth_usd": revenue - prev_revenue,
        "rolling_revenue_usd": row_mean(F.col("_back2"), prev_revenue, revenue),
        "lifetime_value_usd": F.when(revenue.isNotNull(), F.col("_running")),
    }
    features = {
        "fiscal_year": F.year(date),
        "fiscal_quarter": F.quarter(date),
        "month": F.month(date),
    }
    features |= {
        name: F.when(F.col("customer_id").isNotNull(), value)
        for name, value in customer_features.items()
    }
    if "customer_since" in orders.columns:
        features["tenure_months"] = tenure_months(
            date, parse_timestamp(F.col("customer_since"))
        )
    return history.withColumns(features).drop("_running", "_back1", "_back2")


def run_transaction_features(
    spark: SparkSession, orders: str, output: str
) -> JobResult:
    """Write all order lines and their features to ``transactions`` as CSV, sorted by customer and date."""
    schema = ORDERS | {"revenue_usd": "double"}
    raw = read_table(
        spark, orders, schema, required=["row_no", "customer_id", "transaction_date"]
    )
    # Materialize first: orderBy samples its input before the shuffle, which would evaluate the windows twice.
    order_features = materialize(with_order_features(raw))
    write_result = write_csv(
        order_features.orderBy(*_customer_date_sort_order()), f"{output}/transactions"
    )
    return finalize_job(order_features, output, transactions=write_result.shape)


def transaction_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar, tenure and revenue history features per order line from ``run_transaction_features``."""
    result = run_transaction_features(
        spark,
        table_path(data_dir, "transaction_history"),
        new_scratch_path(spark, "orders"),
    )
    return result.table.select("row_no", "customer_id", "transaction_date", *FEATURES)


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential IDs to order lines by customer and date. ``new_id`` starts after the maximum ``row_no``."""
    orders = load(spark, data_dir, "transaction_history").select(
        "row_no", "customer_id", "transaction_date"
    )
    numbered = with_row_number(
        with_parsed_date(orders), _customer_date_sort_order(), "sort_position"
    )
    return numbered.withColumn(
        "new_id", F.col("sort_position") + orders.agg(F.max("row_no")).scalar()
    )


def revenue_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and order line counts by fiscal year, by customer segment and by region in a single scan."""
    orders = load_orders(spark, data_dir)
    return (
        stack_dimensions(orders, existing_columns(orders, DIMENSIONS), ["revenue_usd"])
        .groupBy("dimension", "dimension_value")
        .agg(total("revenue_usd").alias("revenue_usd"), F.count("*").alias("row_count"))
    )


def revenue_sum_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum order revenue by fiscal year, by customer segment and by region, with 95% bootstrap confidence intervals."""
    orders = load_orders(spark, data_dir)
    stacked = stack_dimensions(
        orders, existing_columns(orders, DIMENSIONS), ["row_no", "revenue_usd"]
    )
    intervals = bootstrap_sum_intervals(
        stacked, "row_no", "revenue_usd", by=["dimension", "dimension_value"]
    )
    return intervals.withColumnsRenamed(
        {"total": "revenue_usd", "lower": "lower_usd", "upper": "upper_usd"}
    )
