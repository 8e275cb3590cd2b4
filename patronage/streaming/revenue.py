"""Streaming revenue aggregations over billing transactions and orders."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from patronage.functions.arithmetic import total
from patronage.functions.revenue import net_revenue_usd
from patronage.operators.keys import drop_rows_with_nulls
from patronage.plans.customers import KEY
from patronage.plans.job import JobResult, finalize_job
from patronage.plans.revenue.billing import DEDUP_KEYS, filter_complete_transactions
from patronage.plans.revenue.orders import with_parsed_date, with_revenue
from patronage.sources.files import is_file, read_text, write_text
from patronage.sources.keyed_table import KeyedTable
from patronage.sources.schemas import ORDERS, TRANSACTIONS, ddl
from patronage.sources.tables import table_path
from patronage.sources.workspace import new_scratch_path
from patronage.streaming.runner import (
    read_parquet_stream,
    run_stream,
    build_upsert_writer,
    deduplicate_stream,
)

NUM_RECENT_ORDERS = 3

# Passing one group and its state to Python costs as much as updating thousands of customers, so customers are bucketed.
NUM_CUSTOMER_BUCKETS = 4096

_QUARTER_TOTALS_SCHEMA = {
    "fiscal_quarter": "string",
    "transaction_count": "bigint",
    "revenue_usd": "double",
}
_CUSTOMER_VALUES_SCHEMA = {
    KEY: "bigint",
    "transaction_count": "bigint",
    "lifetime_value_usd": "double",
    "last_row_no": "bigint",
    "last_revenue_usd": "double",
    "revenue_growth_usd": "double",
    "rolling_revenue_usd": "double",
}
_ORDER_SUMMARY_SCHEMA = {
    KEY: "long",
    "date": "long",
    "row_no": "long",
    "revenue_usd": "double",
    "orders": "long",
    "total": "double",
}
_ORDER_SUMMARY_DTYPE = np.dtype(
    [
        (name, "<i8" if data_type == "long" else "<f8")
        for name, data_type in _ORDER_SUMMARY_SCHEMA.items()
    ]
)
_NULL_DATE_SENTINEL = np.iinfo(np.int64).max


def run_quarter_revenue_stream(
    spark: SparkSession,
    transactions: str,
    output: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> JobResult:
    """Upsert net revenue per quarter into ``totals``. Duplicates are dropped no matter how late they arrive."""
    transactions_df = filter_complete_transactions(
        read_parquet_stream(spark, transactions, TRANSACTIONS, files_per_batch)
    )
    totals_df = (
        deduplicate_stream(transactions_df.select(*DEDUP_KEYS), DEDUP_KEYS)
        .groupBy("fiscal_quarter")
        .agg(
            F.count("*").alias("transaction_count"),
            total(net_revenue_usd()).alias("revenue_usd"),
        )
    )
    table = KeyedTable(
        spark, f"{output}/totals", _QUARTER_TOTALS_SCHEMA, ["fiscal_quarter"]
    )
    run_stream(spark, build_upsert_writer(totals_df, table), output, every)
    return finalize_job(table.read(), output, batches=len(table.versions()))


def _summarize_orders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pre-aggregate each batch to each customer's last three orders, with the count and total on the latest one.

    These partial aggregates merge in any order, so the orders of a skewed key (such as a reseller) are never all
    shuffled to one task.
    """
    for orders in batches:
        sorted_orders = orders.sort_values(["date", "row_no"])
        revenue_by_customer = sorted_orders.groupby(KEY)["revenue_usd"]
        recency_rank = revenue_by_customer.cumcount(ascending=False)
        aggregates = {
            "orders": revenue_by_customer.transform("size"),
            "total": revenue_by_customer.transform("sum"),
        }
        yield sorted_orders.assign(
            **{
                name: value.where(recency_rank == 0, 0)
                for name, value in aggregates.items()
            }
        )[recency_rank < NUM_RECENT_ORDERS]


def _merge_summaries(summaries: np.ndarray) -> np.ndarray:
    """Return each customer's last three orders, latest first, with the overall count and total on the latest one."""
    sorted_summaries = summaries[
        np.lexsort((summaries["row_no"], summaries["date"], summaries[KEY]))[::-1]
    ]
    latest_indices = np.flatnonzero(
        np.append(True, sorted_summaries[KEY][1:] != sorted_summaries[KEY][:-1])
    )
    for name in ("orders", "total"):
        sums = np.add.reduceat(sorted_summaries[name], latest_indices)
        sorted_summaries[name] = 0
        sorted_summaries[name][latest_indices] = sums
    recency_rank = np.arange(len(sorted_summaries)) - latest_indices.repeat(
        np.diff(latest_indices, append=len(sorted_summaries))
    )
    return sorted_summaries[recency_rank < NUM_RECENT_ORDERS]


def _build_customer_values(
    summaries: np.ndarray, customer_ids: np.ndarray
) -> pd.DataFrame:
    """Build the output rows for the given customers. Missing revenue is NaN here and becomes null again in Spark."""
    latest_indices = np.flatnonzero(
        (summaries["orders"] > 0) & np.isin(summaries[KEY], customer_ids)
    )
    latest = summaries[latest_indices]
    recency_rank = np.arange(NUM_RECENT_ORDERS)[:, None]
    recent_revenues = np.where(
        recency_rank < latest["orders"],
        summaries["revenue_usd"].take(latest_indices + recency_rank, mode="clip"),
        np.nan,
    )
    non_null_counts = (~np.isnan(recent_revenues)).sum(axis=0)
    revenue_metrics = (
        recent_revenues[0],
        recent_revenues[0] - recent_revenues[1],
        np.nansum(recent_revenues, axis=0)
        / np.where(non_null_counts, non_null_counts, np.nan),
    )
    columns = (
        latest[KEY],
        latest["orders"],
        latest["total"],
        latest["row_no"],
        *revenue_metrics,
    )
    return pd.DataFrame(dict(zip(_CUSTOMER_VALUES_SCHEMA, columns)))


def _update_bucket_state(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge a micro-batch's summaries into one bucket's state and yield updated rows for the affected customers."""
    merged = np.frombuffer(state.get[0] if state.exists else b"", _ORDER_SUMMARY_DTYPE)
    updated_ids = np.empty(0, np.int64)
    for batch in batches:
        new_summaries = np.empty(len(batch), _ORDER_SUMMARY_DTYPE)
        for name in _ORDER_SUMMARY_SCHEMA:
            new_summaries[name] = batch[name].to_numpy()
        merged = _merge_summaries(np.concatenate([merged, new_summaries]))
        updated_ids = np.union1d(updated_ids, new_summaries[KEY])
    state.update((merged.tobytes(),))
    yield _build_customer_values(merged, updated_ids)


def _resolve_bucket_count(
    spark: SparkSession, output: str, requested_count: int
) -> int:
    """Return the bucket count persisted on the stream's first run. Changing it would lose existing customer state."""
    if requested_count < 1:
        raise ValueError(f"groups must be at least 1, not {requested_count}")
    path = f"{output}/checkpoint/customer_groups"
    if not is_file(spark, path):
        write_text(spark, path, str(requested_count))
    return int(read_text(spark, path))


def run_customer_value_stream(
    spark: SparkSession,
    orders: str,
    output: str,
    files_per_batch: int | None = None,
    every: str | None = None,
    groups: int = NUM_CUSTOMER_BUCKETS,
) -> JobResult:
    """Upsert each customer's lifetime value, latest revenue, growth and rolling mean into ``values``.

    Orders are sorted by date, including late ones, so the result does not depend on arrival order. Each customer's
    count, total and last three orders are kept in streaming state, in one of ``groups`` hash buckets, so the cost of a
    micro-batch depends only on the buckets it touches. Use one bucket per few thousand customers. The bucket count is
    fixed after the first run.
    """
    orders_df = drop_rows_with_nulls(
        read_parquet_stream(spark, orders, ORDERS, files_per_batch), [KEY]
    )
    epoch_seconds = F.expr(
        "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', transaction_date)"
    )
    values_df = (
        with_parsed_date(with_revenue(orders_df))
        .select(
            KEY,
            F.coalesce(epoch_seconds, F.lit(_NULL_DATE_SENTINEL)).alias("date"),
            "row_no",
            "revenue_usd",
        )
        .mapInPandas(_summarize_orders, ddl(_ORDER_SUMMARY_SCHEMA))
        .withColumn(
            "group",
            F.pmod(
                F.xxhash64(KEY), F.lit(_resolve_bucket_count(spark, output, groups))
            ),
        )
        .groupBy("group")
        .applyInPandasWithState(
            _update_bucket_state,
            ddl(_CUSTOMER_VALUES_SCHEMA),
            "summaries binary",
            "update",
            "NoTimeout",
        )
    )
    table = KeyedTable(spark, f"{output}/values", _CUSTOMER_VALUES_SCHEMA, [KEY])
    run_stream(spark, build_upsert_writer(values_df, table), output, every)
    return finalize_job(table.read(), output, batches=len(table.versions()))


def stream_quarter_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``run_quarter_revenue_stream`` to completion and return the transaction count and net revenue per quarter."""
    source = table_path(data_dir, "fact_transactions")
    return run_quarter_revenue_stream(
        spark, source, new_scratch_path(spark, "quarter-stream")
    ).table


def stream_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``run_customer_value_stream`` to completion and return lifetime value and recent revenue per customer."""
    source = table_path(data_dir, "transaction_history")
    return run_customer_value_stream(
        spark, source, new_scratch_path(spark, "value-stream")
    ).table
