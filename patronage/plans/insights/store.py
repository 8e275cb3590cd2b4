"""The insights table: one row per customer with its revenue, churn probability, churn prediction and cluster.

Reports accept any table with this schema. It can be built from model outputs or from the values that sales staff enter
in the CRM: renewal probability, risk flag and manually assigned segment.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.arithmetic import total
from patronage.functions.labels import map_labels
from patronage.operators.columns import require_columns
from patronage.plans.customers import (
    KEY,
    SEGMENT_NAMES,
    UNKNOWN_SEGMENT,
    deduplicate_customers,
    load_customers,
)
from patronage.plans.job import JobResult, finalize_job
from patronage.plans.revenue.rollups import customer_total_revenue
from patronage.sources.tables import WriteResult, load, read_table, write_table
from patronage.sources.workspace import new_scratch_path

REVENUE_TOTALS_SCHEMA = {KEY: "bigint", "revenue_usd": "double"}
PREDICTIONS_SCHEMA = {
    KEY: "bigint",
    "churn_probability": "double",
    "churn_prediction": "bigint",
}
CLUSTERS_SCHEMA = {KEY: "bigint", "cluster": "int"}
INSIGHTS_SCHEMA = REVENUE_TOTALS_SCHEMA | PREDICTIONS_SCHEMA | CLUSTERS_SCHEMA

_STAFF_PREDICTION = (
    "1 - renewal_probability AS churn_probability",
    "renewal_risk_flag AS churn_prediction",
)


def segment_name(
    cluster_column: str = "cluster", names: Mapping[int, str] = SEGMENT_NAMES
) -> Column:
    """Map a cluster id to its business name, aliased as ``segment``. Unmapped clusters are labeled as unknown."""
    return map_labels(F.col(cluster_column), names, UNKNOWN_SEGMENT).alias("segment")


def status() -> Column:
    """Return ``Active`` if the churn prediction is 0, otherwise ``Churn`` (including for nulls)."""
    return (
        F.when(F.col("churn_prediction") == 0, "Active")
        .otherwise("Churn")
        .alias("status")
    )


def load_staff_insights(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Build insights for all paying customers from staff estimates, with any additional customer ``columns``."""
    customers = load_customers(
        spark,
        data_dir,
        "renewal_probability",
        "renewal_risk_flag",
        "segment_code",
        *columns,
    )
    estimates = customers.selectExpr(
        KEY, *_STAFF_PREDICTION, "segment_code AS cluster", *columns
    )
    return customer_total_revenue(spark, data_dir).join(estimates, KEY)


def merge_insights(
    revenue: DataFrame, predictions: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Inner-join the inputs into total revenue, mean probability and modal prediction and cluster per customer.

    The result is equivalent to joining before aggregating, where duplicate keys cause fan-out; ``joined_rows`` shows
    which customers are affected. Each input is pre-aggregated by customer, so the fan-out is never materialized.
    """

    def aggregate_by_customer(
        df: DataFrame, count_alias: str, *aggregates: Column
    ) -> DataFrame:
        return df.groupBy(KEY).agg(F.count("*").alias(count_alias), *aggregates)

    def mode_expr(name: str) -> Column:
        return F.mode(name, deterministic=True).alias(name)

    mean_probability = F.avg("churn_probability").alias("churn_probability")
    return (
        aggregate_by_customer(
            revenue, "revenue_rows", total("revenue_usd").alias("revenue_usd")
        )
        .join(
            aggregate_by_customer(
                predictions,
                "prediction_rows",
                mean_probability,
                mode_expr("churn_prediction"),
            ),
            KEY,
        )
        .join(
            aggregate_by_customer(clusters, "cluster_rows", mode_expr("cluster")), KEY
        )
        .selectExpr(
            KEY,
            "revenue_rows * prediction_rows * cluster_rows AS joined_rows",
            "revenue_usd * prediction_rows * cluster_rows AS revenue_usd",
            "churn_probability",
            "churn_prediction",
            "cluster",
        )
    )


def write_insights(insights: DataFrame, path: str) -> WriteResult:
    """Overwrite the insights table, range-partitioned by id so that a single-customer lookup reads only one file."""
    return write_table(insights.orderBy(KEY), path)


def merge_and_write_insights(
    revenue: DataFrame, predictions: DataFrame, clusters: DataFrame, output: str
) -> JobResult:
    """Validate required columns, merge the inputs into the ``insights`` table and read it back."""
    require_columns(revenue, REVENUE_TOTALS_SCHEMA, "the table of revenue totals")
    require_columns(predictions, PREDICTIONS_SCHEMA, "the table of predictions")
    require_columns(clusters, CLUSTERS_SCHEMA, "the table of clusters")
    write_result = write_insights(
        merge_insights(revenue, predictions, clusters), f"{output}/insights"
    )
    return finalize_job(write_result.table, output, insights=write_result.shape)


def run_customer_insights(
    spark: SparkSession, revenue: str, predictions: str, clusters: str, output: str
) -> JobResult:
    """Merge stored revenue totals, churn predictions and clusters into the ``insights`` table."""
    inputs = (
        (revenue, REVENUE_TOTALS_SCHEMA),
        (predictions, PREDICTIONS_SCHEMA),
        (clusters, CLUSTERS_SCHEMA),
    )
    return merge_and_write_insights(
        *(read_table(spark, path, schema) for path, schema in inputs), output
    )


def customer_insights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge revenue totals, per-record staff estimates and manual segments, then write and read back the result."""
    customer_records = load(spark, data_dir, "fact_customers")
    return merge_and_write_insights(
        customer_total_revenue(spark, data_dir),
        customer_records.selectExpr(KEY, *_STAFF_PREDICTION),
        deduplicate_customers(customer_records, "segment_code").toDF(*CLUSTERS_SCHEMA),
        new_scratch_path(spark, "insights"),
    ).table
