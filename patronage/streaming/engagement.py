"""Streaming jobs that maintain interaction counts and low-usage alerts from events and usage readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.arithmetic import total
from patronage.functions.engagement import (
    ADOPTION,
    USERS,
    is_support_ticket,
    low_usage_flag,
)
from patronage.functions.periods import truncate_to_month
from patronage.operators.columns import require_columns
from patronage.operators.keys import drop_rows_with_nulls
from patronage.plans.customers import KEY
from patronage.plans.job import JobResult, finalize_job
from patronage.sources.keyed_table import KeyedTable
from patronage.sources.schemas import CUSTOMERS, EVENTS, USAGE
from patronage.sources.tables import table_path
from patronage.sources.workspace import new_scratch_path
from patronage.streaming.runner import (
    read_parquet_stream,
    run_stream,
    build_upsert_writer,
    deduplicate_stream,
)

_MONTHLY_COUNTS_SCHEMA = {
    KEY: "bigint",
    "event_month": "date",
    "event_count": "bigint",
    "ticket_events": "bigint",
    "total_minutes": "double",
}
_ALERTS_SCHEMA = {
    KEY: "bigint",
    "usage_month": "date",
    USERS: "bigint",
    ADOPTION: "double",
    "acv_usd": "double",
}


def run_engagement_stream(
    spark: SparkSession,
    events: str,
    output: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> JobResult:
    """Keep each customer's interactions, support tickets and minutes per month up to date in ``counts``."""
    valid_events = drop_rows_with_nulls(
        read_parquet_stream(spark, events, EVENTS, files_per_batch), [KEY, "event_time"]
    )
    projected_events = valid_events.select(
        "event_id",
        KEY,
        truncate_to_month(F.col("event_time")).alias("event_month"),
        is_support_ticket().alias("ticket"),
        "duration_minutes",
    )
    monthly_counts = (
        deduplicate_stream(projected_events, ["event_id"])
        .groupBy(KEY, "event_month")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if("ticket").alias("ticket_events"),
            total("duration_minutes").alias("total_minutes"),
        )
    )
    table = KeyedTable(
        spark, f"{output}/counts", _MONTHLY_COUNTS_SCHEMA, [KEY, "event_month"]
    )
    run_stream(spark, build_upsert_writer(monthly_counts, table), output, every)
    return finalize_job(table.read(), output, batches=len(table.versions()))


def run_low_usage_stream(
    spark: SparkSession,
    usage: str,
    customers: str,
    output: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> JobResult:
    """Maintain ``alerts``: customers with low usage in their latest month, and the annual contract value at risk.

    A later month of normal usage clears the alert; late data for an older month has no effect. Customer records are
    also streamed from Parquet files. Each is read into the state store once, so a micro-batch processes only its own
    rows, and a customer record that arrives after the alert backfills its contract value.
    """
    require_columns(
        spark.read.parquet(customers), ["row_no", KEY, "acv_usd"], customers
    )
    customers_df = read_parquet_stream(spark, customers, CUSTOMERS).select(
        KEY, F.struct("row_no", "acv_usd").alias("record")
    )
    # Taking the max of this struct selects the latest month, breaking ties by the lowest row_no.
    reading = F.struct("usage_month", F.bitwise_not("row_no"), USERS, ADOPTION)
    usage_df = drop_rows_with_nulls(
        read_parquet_stream(spark, usage, USAGE, files_per_batch), ["usage_month"]
    )
    combined_df = usage_df.select(KEY, reading.alias("reading")).unionByName(
        customers_df, allowMissingColumns=True
    )
    latest_usage_df = (
        drop_rows_with_nulls(combined_df, [KEY])
        .groupBy(KEY)
        .agg(F.max("reading").alias("reading"), F.min("record").alias("record"))
        .filter(F.col("reading").isNotNull())
        .select(KEY, "reading.*", "record.acv_usd")
    )
    table = KeyedTable(spark, f"{output}/alerts", _ALERTS_SCHEMA, [KEY])

    def update_alerts(batch_df: DataFrame, version: int) -> None:
        table.upsert(batch_df, version, remove=low_usage_flag() == 0)

    run_stream(
        spark, build_upsert_writer(latest_usage_df, table, update_alerts), output, every
    )
    return finalize_job(table.read(), output, batches=len(table.versions()))


def stream_engagement_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``run_engagement_stream`` on all events and return monthly interactions, tickets and minutes per customer."""
    events_path = table_path(data_dir, "fact_engagement_events")
    return run_engagement_stream(
        spark, events_path, new_scratch_path(spark, "engagement-stream")
    ).table


def stream_low_usage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``run_low_usage_stream`` on all usage data and return the customers with low usage in their latest month."""
    input_paths = table_path(data_dir, "fact_usage_monthly"), table_path(
        data_dir, "fact_customers"
    )
    return run_low_usage_stream(
        spark, *input_paths, new_scratch_path(spark, "alert-stream")
    ).table
