"""Tests that streaming jobs match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from patronage.sources.schemas import ORDERS
from patronage.sources.tables import load, table_path
from patronage.streaming import sql
from patronage.streaming.engagement import run_engagement_stream, run_low_usage_stream
from patronage.streaming.revenue import (
    run_customer_value_stream,
    run_quarter_revenue_stream,
)
from patronage.streaming.runner import deduplicate_stream
from patronage.streaming.scoring import run_churn_scoring_stream
from tests.support import assert_same_rows, rows, run_sql, write_rows


def shuffle_and_split(data_dir: str, table_name: str, num_parts: int) -> list[pa.Table]:
    table = pq.read_table(table_path(data_dir, table_name))
    return [
        table.take(indices)
        for indices in np.array_split(
            np.random.default_rng(0).permutation(table.num_rows), num_parts
        )
    ]


def write_stream_files(input_dir: Path, *parts: pa.Table) -> str:
    """Write each table as a Parquet file, using an atomic rename so a stream never reads a partial file."""
    input_dir.mkdir(exist_ok=True)
    for part in parts:
        pq.write_table(part, input_dir / "_arriving")
        (input_dir / "_arriving").rename(
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
        )
    return str(input_dir)


def delete_batch_commit(output_dir: Path, batch_id: int) -> None:
    """Delete a batch's commit log entry to simulate a failure between writing the batch and committing it."""
    for commit_file in (output_dir / "checkpoint" / "commits").glob(f"*{batch_id}*"):
        commit_file.unlink()


@pytest.mark.parametrize(
    ("job", "streamed", "static", "expected"),
    [
        (
            run_quarter_revenue_stream,
            "fact_transactions",
            [],
            sql.STREAM_QUARTER_REVENUE,
        ),
        (
            run_customer_value_stream,
            "transaction_history",
            [],
            sql.STREAM_CUSTOMER_VALUE,
        ),
        (
            run_engagement_stream,
            "fact_engagement_events",
            [],
            sql.STREAM_ENGAGEMENT_FREQUENCY,
        ),
        (
            run_low_usage_stream,
            "fact_usage_monthly",
            ["fact_customers"],
            sql.STREAM_LOW_USAGE_ALERTS,
        ),
    ],
    ids=["quarter revenue", "customer value", "engagement", "low usage"],
)
def test_out_of_order_stream_matches_batch_after_restart(
    spark, odd_data, tmp_path, job, streamed, static, expected
):
    first, second, third = shuffle_and_split(odd_data, streamed, 3)
    input_dir = tmp_path / "inbox"
    paths = [*(table_path(odd_data, name) for name in static), str(tmp_path)]
    assert job(
        spark, write_stream_files(input_dir, first, second), *paths, files_per_batch=1
    ).report == {"batches": 2}
    delete_batch_commit(tmp_path, 1)
    resumed = job(
        spark, write_stream_files(input_dir, third), *paths, files_per_batch=1
    )
    assert resumed.report == {"batches": 3}
    assert_same_rows(resumed.table, run_sql(expected, odd_data))


def test_customers_share_state_groups_and_only_changed_rows_are_written(
    spark, tmp_path
):
    def ingest_orders(file_name: str, orders: list[tuple], groups: int):
        columns = "row_no", "customer_id", "transaction_date", "unit_price"
        write_rows(
            tmp_path / "inbox" / file_name,
            ORDERS,
            [dict(zip(columns, order), quantity=1) for order in orders],
        )
        return run_customer_value_stream(
            spark, str(tmp_path / "inbox"), str(tmp_path), groups=groups
        ).table

    ingest_orders(
        "early.parquet", [(i, i, "2024-03-01", 8.0) for i in range(40)], groups=2
    )
    late_orders = [
        (40, 0, None, None),
        (41, 0, "1969-12-31", 1.0),
        (42, 0, "2024-01-01", 2.0),
        (43, 1, "2024-02-01", 3.0),
    ]
    values_df = ingest_orders("late.parquet", late_orders, groups=7)
    changed_rows = [(0, 4, 11.0, 40, None, None, 5.0), (1, 2, 11.0, 1, 8.0, 5.0, 5.5)]
    assert rows(values_df) == changed_rows + [
        (i, 1, 8.0, i, 8.0, None, 8.0) for i in range(2, 40)
    ]
    assert (
        rows(
            spark.read.parquet(str(tmp_path / "values" / "1.changes")).select(
                values_df.columns
            )
        )
        == changed_rows
    )
    assert (
        spark.read.format("statestore").load(str(tmp_path / "checkpoint")).count() == 2
    )


def test_late_arriving_customer_records_backfill_alert_acv(spark, small_data, tmp_path):
    early, late = shuffle_and_split(small_data, "fact_customers", 2)
    usage_path = table_path(small_data, "fact_usage_monthly")
    input_dir = tmp_path / "inbox"
    null_acv_df = run_low_usage_stream(
        spark, usage_path, write_stream_files(input_dir, early), str(tmp_path)
    ).table.filter("acv_usd IS NULL")
    alerts_df = run_low_usage_stream(
        spark, usage_path, write_stream_files(input_dir, late), str(tmp_path)
    ).table
    assert alerts_df.filter("acv_usd IS NULL").count() < null_acv_df.count()
    assert_same_rows(alerts_df, run_sql(sql.STREAM_LOW_USAGE_ALERTS, small_data))


def test_running_stream_processes_new_files(spark, odd_data, tmp_path):
    first, second = shuffle_and_split(odd_data, "fact_transactions", 2)
    input_dir = write_stream_files(tmp_path / "inbox", first)

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not (tmp_path / "checkpoint" / "commits" / str(batch_id)).exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            run_quarter_revenue_stream,
            spark,
            input_dir,
            str(tmp_path),
            every="1 second",
        )
        try:
            wait_for_batch(0)
            write_stream_files(tmp_path / "inbox", second)
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(
        future.result().table, run_sql(sql.STREAM_QUARTER_REVENUE, odd_data)
    )


def test_skewed_key_is_deduplicated_within_partitions_before_shuffle(
    spark, monkeypatch
):
    skewed_df = spark.range(0, 3_000, numPartitions=4).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS key"
    )
    monkeypatch.setattr(type(skewed_df), "dropDuplicates", lambda df, keys: df)
    assert deduplicate_stream(skewed_df, ["key"]).count() == 2_000 + 4
